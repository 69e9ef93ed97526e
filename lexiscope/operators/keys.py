"""Lookup keys: the well-formed ISO 639-3 codes of the catalogue and operations on them.

There are at most 26^3 = 17,576 well-formed codes, so a key table is small by construction. That
bound is what makes broadcasting it, and numbering it in one partition, safe at any input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from lexiscope.functions import is_iso_code, percent_half_even, quoted_list, strip_ws

MAX_KEYS = 26 ** 3


def iso_keys(catalogue: DataFrame, col: str = "iso639_3") -> DataFrame:
    """Distinct stripped codes that are exactly three lowercase ASCII letters; 'nan' is a code."""
    code = strip_ws(F.col(col))
    return catalogue.select(code.alias("iso639_3")).where(is_iso_code(F.col("iso639_3"))).distinct()


def restrict_to_keys(df: DataFrame, keys: DataFrame, col: str) -> DataFrame:
    """Rows whose code is one of the keys (semi join; the key side is bounded, so broadcast)."""
    k = keys.select(F.col("iso639_3").alias(col))
    return df.join(F.broadcast(k), col, "left_semi")


def drop_keys(df: DataFrame, keys: DataFrame, col: str) -> DataFrame:
    """Rows whose code is not one of the keys (anti join; NULL codes are kept)."""
    k = keys.select(F.col("iso639_3").alias(col))
    return df.join(F.broadcast(k), col, "left_anti")


def key_batches(keys: DataFrame, size: int = 200) -> DataFrame:
    """Numbered lookup batches: (batch, n, codes) with codes as '"abc" "abd"', ascending.

    Key i (from 0, ascending in code-point order) goes to batch floor(i / size) + 1. The numbering runs
    in one partition, which the key bound above keeps small.
    """
    numbered = keys.select("iso639_3", F.row_number().over(Window.orderBy("iso639_3")).alias("i"))
    batched = numbered.select(F.floor((F.col("i") - 1) / size).cast("bigint") + 1, "iso639_3").toDF("batch", "code")
    return (batched.groupBy("batch")
            .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("code")).alias("c"))
            .select("batch", "n", quoted_list(F.col("c")).alias("codes")))


def coverage(keys: DataFrame, matched_rows: DataFrame, col: str = "iso639_3") -> DataFrame:
    """(matched, total, pct): keys with a matched row, all keys, and the share to one decimal."""
    # Restricting the hits to the keys first bounds them by the key bound, whatever the caller passes.
    codes = restrict_to_keys(matched_rows.select(F.col(col).alias("iso639_3")), keys, "iso639_3")
    hits = codes.distinct().withColumn("hit", F.lit(1))
    joined = keys.join(F.broadcast(hits), "iso639_3", "left")
    counts = joined.agg(F.count(F.col("hit")).alias("matched"), F.count(F.lit(1)).alias("total"))
    return counts.select("matched", "total", percent_half_even(F.col("matched"), F.col("total")).alias("pct"))
