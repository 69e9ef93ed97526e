"""Text column functions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Unicode white space at either end of a string (Java's \s with UNICODE_CHARACTER_CLASS).
_EDGE_WS = r"(?U)^\s+|\s+$"
_ISO = r"^[a-z]{3}\z"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(c, _EDGE_WS, "")


def join_lines(c: Column) -> Column:
    """Split a multi-line value into lines, strip each, drop blank ones, join the rest with ','."""
    lines = F.transform(F.split(c, "\n"), strip_ws)
    return F.array_join(F.filter(lines, lambda x: x != F.lit("")), ",")


def glottocode_of_path(path: Column) -> Column:
    """Name of the folder that holds a metadata file: the second-to-last '/'-separated segment."""
    return F.try_element_at(F.split(path, "/"), F.lit(-2))


def is_iso_code(c: Column) -> Column:
    """Exactly three lowercase ASCII letters, nothing else (not even a trailing newline)."""
    return F.coalesce(c.rlike(_ISO), F.lit(False))


def is_resolved_label(c: Column) -> Column:
    """A label the label service resolved: non-empty and not starting with 'http'."""
    return F.coalesce((c != F.lit("")) & ~c.startswith("http"), F.lit(False))


def uri_tail(c: Column) -> Column:
    """Text after the last '/', or the whole text when there is none."""
    return F.substring_index(c, "/", -1)


def split_list(c: Column) -> Column:
    """Split a ','-packed list and trim spaces of each piece; an empty string gives no pieces."""
    return F.transform(F.split(F.nullif(c, F.lit("")), ","), lambda x: F.trim(x))


def quoted_list(arr: Column) -> Column:
    """Render an array of codes as '"a" "b"'."""
    return F.array_join(F.transform(arr, lambda x: F.concat(F.lit('"'), x, F.lit('"'))), " ")
