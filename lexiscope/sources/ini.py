"""Shredding INI metadata documents into a long (glottocode, section, key, value) table.

The dialect: a leading byte-order mark is dropped and CRLF / CR become LF. A line whose first
non-blank character is '#' or ';' is a comment. '[name]' at column 0 opens a section (case kept).
Any other line at column 0 is an entry: the key is the text before the first '=' or ':', trimmed
and lower-cased, the value the rest, trimmed. Following lines that start with white space, or are
blank, continue the value: each is stripped and joined to it by LF, and trailing blank lines are
removed. '%%' reads as '%'.

A document is rejected, and yields no entries, when it has an entry before any section, a column-0
line that is neither comment, section nor entry, an empty key, a section twice, or a key twice in one
section. The reason is that of its first faulty line; a duplicate is faulty at its second occurrence.

A document stays one row while it is read: its text is split at section headers, and each section at the lines
that start an entry. Rows are made only of the entries of accepted documents. So shredding sorts and shuffles
nothing, and a task needs memory for one document at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

REASONS = ["entry_before_section", "malformed_line", "empty_key", "duplicate_section", "duplicate_key"]

_COMMENT = r"(?U)^\s*[#;]"
_SECTION = r"(?U)^\[([^\n]+)\][^\S\n]*(?:\n|\z)"
#: Line breaks before a section header, and before any line that starts at column 0.
_BEFORE_SECTION = r"(?U)\n(?=\[[^\n]+\][^\S\n]*(?:\n|\z))"
_BEFORE_HEAD = r"(?U)\n(?=\S)"
_KEY = r"^([^=:\n]*)[=:]"
_VALUE = r"(?s)^[^=:\n]*[=:](.*)\z"


def _strip(c):
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _entry_key(head: Column) -> Column:
    return F.lower(_strip(F.regexp_extract(head, _KEY, 1)))


def _entry_value(head: Column) -> Column:
    lines = F.transform(F.split(F.regexp_extract(head, _VALUE, 1), "\n", -1), _strip)
    return F.replace(F.regexp_replace(F.array_join(lines, "\n"), "\n+\\z", ""), F.lit("%%"), F.lit("%"))


def document_sections(docs: DataFrame, *key: str) -> DataFrame:
    """One row per document: the columns of key, which name it, and sections, an array of (section, heads).

    heads holds the section's entries and malformed lines, each with the lines that continue it. The first element
    of sections is what stands before any header; its name is NULL. Comments are left out.
    """
    body = F.regexp_replace(F.regexp_replace(F.col("body"), "^﻿", ""), "\r\n?", "\n")
    lines = F.filter(F.split(body, "\n", -1), lambda line: ~line.rlike(_COMMENT))
    # with a line break in front, the first line is found like any other
    parts = F.split(F.concat(F.lit("\n"), F.array_join(lines, "\n")), _BEFORE_SECTION, -1)

    def section(part: Column, i: Column) -> Column:
        pieces = F.split(part, _BEFORE_HEAD, -1)  # the first is the header, or blank
        return F.struct(F.when(i > 0, F.regexp_extract(part, _SECTION, 1)).alias("section"),
                        F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))).alias("heads"))

    return docs.select(*key, F.transform(parts, section).alias("sections"))


def flag_faults(documents: DataFrame, *key: str) -> DataFrame:
    """document_sections() with doc_fault, the reason of the document's first faulty line, or NULL."""

    def named(part: Column, n: Column) -> Column:
        """The names that the n-th section adds: its own, as one of section -1, and those of its entries."""
        def entry(head: Column) -> Column:
            name = _entry_key(head)
            fault = (F.when(~head.rlike(_KEY), "malformed_line").when(n == 0, "entry_before_section")
                     .when(name == "", "empty_key"))
            return F.struct(n.alias("n"), name.alias("name"), fault.alias("fault"))

        header = F.struct(F.lit(-1).alias("n"), part["section"].alias("name"), F.lit(None).cast("string").alias("fault"))
        return F.concat(F.array(header), F.transform(part["heads"], entry))

    names = documents.select(*key, "sections", F.flatten(F.transform("sections", named)).alias("names"))
    # sorted by section, name and place, a repeated name follows its first use
    ordered = names.select(*key, "sections", F.array_sort(F.transform("names", lambda x, i: F.struct(
        x["n"].alias("n"), x["name"].alias("name"), i.alias("at"), x["fault"].alias("fault")))).alias("names"))

    def fault(x: Column, i: Column) -> Column:
        before = F.get(F.col("names"), i - 1)
        repeated = (before["n"] == x["n"]) & (before["name"] == x["name"])
        reason = F.coalesce(x["fault"], F.when(repeated, F.when(x["n"] < 0, "duplicate_section").otherwise("duplicate_key")))
        return F.when(reason.isNotNull(), F.struct(x["at"].alias("at"), reason.alias("reason")))

    # made by a generator, the result is not worked out again by every filter on it
    judged = F.struct("sections", F.array_min(F.transform("names", fault))["reason"].alias("doc_fault"))
    return ordered.select(*key, F.inline(F.array(judged)))


def document_faults(flagged: DataFrame, *key: str) -> DataFrame:
    """The first fault of each rejected document: (key, reason)."""
    return flagged.where(F.col("doc_fault").isNotNull()).select(*key, F.col("doc_fault").alias("reason"))


def entries(flagged: DataFrame, *key: str) -> DataFrame:
    """Entries of accepted documents: (key, section, key, value)."""
    sections = flagged.where(F.col("doc_fault").isNull()).select(*key, F.inline("sections")).where(F.col("section").isNotNull())
    # a later filter on section is applied before the heads are taken apart
    heads = sections.select(*key, "section", F.explode("heads").alias("head"))
    return heads.select(*key, "section", _entry_key(F.col("head")).alias("key"), _entry_value(F.col("head")).alias("value"))


def shred(docs: DataFrame, *key: str) -> tuple[DataFrame, DataFrame]:
    """Both outputs of the dialect over (key, body) documents: (entries, first fault per rejected doc).

    The columns of key name a document: its glottocode, unless told otherwise."""
    key = key or ("glottocode",)
    flagged = flag_faults(document_sections(docs, *key), *key)
    return entries(flagged, *key), document_faults(flagged, *key)


def needed_lines(docs: DataFrame, sections: list[str], *key: str) -> DataFrame:
    """The lines that decide the entries of these sections, and the documents' faults, one row per document.

    They are few, so that a job which needs both outputs can save them and shred every document once:
    entries() and document_faults() give the same from them as from all lines."""
    flagged = flag_faults(document_sections(docs, *key), *key)
    wanted = F.when(F.col("doc_fault").isNull(), F.filter("sections", lambda part: part["section"].isin(sections)))
    return flagged.select(*key, wanted.alias("sections"), "doc_fault")
