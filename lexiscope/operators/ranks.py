"""Ranks over all rows without ordering them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from lexiscope.operators.graph import materialize

#: Values ranked together. Running totals go over groups of so many values first.
GROUPS = 4_096


def ranked_by(rows: DataFrame, column: str) -> DataFrame:
    """Adds rank (INT): 1 + the number of rows with a smaller value in column, a count of 0 or more; equal values share a rank.

    Rows are counted per value, and values dealt by range into groups. Only the totals of the groups are summed up
    in one task, so neither the rows nor their distinct values pass through it.
    """
    counts = materialize(rows.groupBy(column).agg(F.count("*").alias("rows")))
    top = counts.agg(F.max(column)).first()[0] or 0
    group = F.floor(F.col(column) / (top // GROUPS + 1)).alias("group")
    before = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.groupBy(group).agg(F.sum("rows").alias("rows")).select("group", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("group").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn("group", group).join(F.broadcast(offsets), "group").select(
        column, (F.col("offset") + F.coalesce(F.sum("rows").over(within), F.lit(0)) + 1).cast("int").alias("rank"))
    return rows.join(ranks, column)
