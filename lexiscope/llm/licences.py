"""Licence scan by canonical digests.

Texts and known licences are brought to one canonical form: lower case, no punctuation, no copyright lines,
one spelling for words that have several. Equal forms have equal digests, so a hash join on the digest finds
every copy of a known text. Whole documents are looked up, and so is each of their lines, as a notice is
often a line of its own. Notices differ in the words around a licence's name, so only the name counts.
"""

from __future__ import annotations

import json
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lexiscope.llm.corpus import saved, table

#: Spellings that count as equal.
EQUIVALENT = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "acknowledgement": "acknowledgment",
    "favour": "favor", "noncommercial": "non commercial", "organisation": "organization", "sublicence": "sublicense",
    "https": "http", "ver": "version", "v2": "version 2", "v3": "version 3", "merchantibility": "merchantability",
}
#: What follows "copyright" in running text, where a line break may come before it, but not in a copyright line.
RUNNING = "holders?|owners?|notices?|laws?|licenses?|licences?|statements?|permission|and|or|also|interests?|in|is|on|to|treaty|disclaimer"
#: The words of a canonical notice before the licence's name, and after it.
BEFORE = (r"(?:(?:(?:this|the|all|our|unless otherwise noted this) )?(?:(?:source|original|entire|whole) )?(?:work|software|project|program|library|package|module|"
          r"script|code|repository|file|files|document|documentation|article|text|texts|content|contents|page|site|website|book|paper|images?|photos?|data|"
          r"dataset|database|materials?) (?:is|are) )?(?:(?:free software|open source) )?(?:(?:licensed|released|distributed|available|published|provided|shared|offered|covered|"
          r"made available|subject) (?:under|by|to) (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?|(?:spdx license identifier|license) )")
AFTER = r"(?: license)?(?: see .{1,100}| if a copy of .{1,200})?"
#: The longest notice, in characters.
NOTICE = 400
#: Instructions for users of a licence follow this line of its text; copies often end here or before it.
END = "END OF TERMS AND CONDITIONS"
#: Known digests sent to every executor, at about 100 bytes each. More are joined by a shuffle.
BROADCAST_DIGESTS = 200_000


def canonical(text: Column) -> Column:
    """Lower-case words between spaces, with the line breaks kept; null stays null."""
    lower = F.lower(text)
    marks = F.contains(lower, F.lit("copyright")) | F.contains(lower, F.lit("(c)")) | F.contains(lower, F.lit("©")) | F.contains(lower, F.lit("all rights reserved"))
    kept = F.when(marks, F.regexp_replace(lower, r"(?md)^[^\p{L}\p{N}\n]*+(?:copyright\b(?![^\p{L}\p{N}\n]*+(?:" + RUNNING + r")\b)|\(c\)|©|all rights reserved)[^\n]*+$", " ")).otherwise(lower)
    words = F.concat(F.lit(" "), F.replace(F.regexp_replace(kept, r"[^\p{L}\p{N}\n]++", " "), F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    # most texts hold none of these spellings and skip the replacements
    spelled = words
    for one, other in EQUIVALENT.items():
        spelled = F.replace(spelled, F.lit(f" {one} "), F.lit(f" {other} "))
    return F.when(words.rlike(f" (?:{'|'.join(EQUIVALENT)}) "), spelled).otherwise(words)


def one_line(form: Column) -> Column:
    """A canonical text without its line breaks."""
    return F.trim(F.regexp_replace(form, r" ++\n[ \n]*+", " "))


def notice(form: Column) -> Column:
    """A canonical line with only the name of the licence it is under; other lines stay as they are."""
    short = F.length(form) <= NOTICE
    return F.when(short & F.contains(form, F.lit("license")) | short & F.contains(form, F.lit(" under ")),
                  F.regexp_replace(form, f"^{BEFORE}(.+?){AFTER}$", "license $1")).otherwise(form)


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence_id, text) of the licences that come with this package; any table of this shape will do.

    A licence's text comes as it is, under each of its usual titles, and without the instructions at its
    end. The ids of notices end in -notice.
    """
    folder = resources.files("lexiscope.llm").joinpath("licences")
    rows = []
    for licence_id, known in json.loads(folder.joinpath("names.json").read_text("utf-8")).items():
        file = folder.joinpath(f"{licence_id}.txt")
        if file.is_file():
            text = file.read_text("utf-8")
            terms = text.partition(END)[0]
            bodies = [text, terms, terms + END] if END in text else [text]
            rows += [(licence_id, f"{title}\n\n{body}") for title in ("", *known["titles"]) for body in bodies]
        rows += [(f"{licence_id}-notice", f"License: {name}") for name in known["names"]]
    return spark.createDataFrame(rows, "licence_id string, text string")


def scan_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """One row per row of docs(doc_id, text, ...): doc_id, text_digest, licence_id, notices.

    licence_id is the known text that the whole document equals in canonical form, else null; notices lists
    those that one of its lines equals, whatever words lead to the licence's name. Texts without letters or digits equal nothing. Rows that repeat
    both id and text have the same result. Known texts with equal forms count as the first by name.
    """
    known = saved(licences.select(notice(one_line(canonical(F.col("text")))).alias("form"), "licence_id").where("form != ''")
                  .groupBy(F.sha2("form", 256).alias("digest")).agg(F.min("licence_id").alias("licence_id")))
    if known.count() <= BROADCAST_DIGESTS:
        known = F.broadcast(known)
    forms = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), canonical(F.col("text")).alias("form"))
    # place 0 holds the whole text, the others its lines
    parts = (forms.select("doc_id", "row_key", F.posexplode(F.concat(F.array(one_line(F.col("form"))), F.coalesce(F.split("form", "\n"), F.array()))).alias("place", "part"))
             .select("doc_id", "row_key", (F.col("place") == 0).alias("whole"), F.trim("part").alias("part"))
             .where("whole or part != ''")
             .select("doc_id", "row_key", "whole", F.when(F.col("part") != "", F.sha2(notice(F.col("part")), 256)).alias("digest"),
                     F.when(F.col("whole") & (F.col("part") != ""), F.sha2("part", 256)).alias("text_digest")))
    found = (parts.join(known, "digest", "left").where("whole or licence_id is not null").groupBy("doc_id", "row_key")
             .agg(F.max("text_digest").alias("text_digest"), F.max(F.when(F.col("whole"), F.col("licence_id"))).alias("licence_id"),
                  F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence_id")))).alias("notices"), F.count_if("whole").alias("copies")))
    return found.select("doc_id", "text_digest", "licence_id", "notices", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")


def scan_licences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known licence texts and notices in every document."""
    return scan_licences(table(spark, data_dir, "documents"), known_licences(spark))
