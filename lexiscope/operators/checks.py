"""Load-time checks. Each returns the violating rows instead of failing the load.

Spark's catalog has no primary, unique or foreign keys and a cast to varchar(n) checks nothing, so
every declared constraint of the stored tables becomes a query.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F


def _explode_named(df: DataFrame, keep: Sequence[str], items: Sequence[tuple[str, Column]],
                   name_col: str, value_col: str) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(n).alias("n"), v.alias("v")) for n, v in items])
    return (df.select(*keep, F.explode(arr).alias("_x"))
            .select(*keep, F.col("_x.n").alias(name_col), F.col("_x.v").alias(value_col)))


def duplicate_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(key_column, key_value, occurrences) for every non-NULL value held by two or more rows.

    All columns are checked in one pass: one explode and one partially pre-aggregated count.
    """
    long = _explode_named(df, [], [(c, F.col(c).cast("string")) for c in cols], "key_column", "key_value")
    counts = (long.where(F.col("key_value").isNotNull())
              .groupBy("key_column", "key_value").agg(F.count(F.lit(1)).alias("occurrences")))
    return counts.where(F.col("occurrences") > 1)


def missing_values(df: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    """(id, column_name) for each required column that is NULL in a row. Empty strings are values."""
    flags = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull())
    return df.select(id_col, F.explode(flags).alias("column_name"))


def overlong_values(df: DataFrame, id_col: str, limits: Mapping[str, int]) -> DataFrame:
    """(id, column_name, length) for values longer, in characters, than their column allows."""
    if not limits:
        return df.select(id_col, F.lit(None).cast("string").alias("column_name"),
                         F.lit(None).cast("int").alias("length")).where(F.lit(False))
    items = [F.when(F.length(F.col(c)) > n, F.struct(F.lit(c).alias("column_name"),
                                                      F.length(F.col(c)).cast("int").alias("length")))
             for c, n in limits.items()]
    flags = F.filter(F.array(*items), lambda x: x.isNotNull())
    return df.select(id_col, F.inline(flags))


def orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose key has no parent row (foreign-key check)."""
    return child.join(parent.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")


def null_or_duplicate(df: DataFrame, key: str) -> DataFrame:
    """Primary-key check: rows whose key is NULL or shared: (key, occurrences)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col(key).isNull() | (F.col("occurrences") > 1))
