"""The catalogue over time: every state that a language has had, and the trend of the reports.

A glottocode's row depends on its current file alone. So each version of a file is shredded once, whatever the
number of past times that are asked for, and its row holds until the next version changes it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lexiscope import schemas
from lexiscope.functions import glottocode_of_path, ratio_half_up, split_list
from lexiscope.operators.graph import materialize
from lexiscope.plans import catalogue as C
from lexiscope.sources import ini
from lexiscope.sources.tables import languoid_files


def document_versions(files: DataFrame) -> DataFrame:
    """The files that were current at some time: one per glottocode and modification time.

    The pick sorts the bodies, so they are dealt out first, as for the current files."""
    return (files.repartition("path", "modified_at").groupBy(glottocode_of_path(F.col("path")).alias("glottocode"), F.col("modified_at").alias("valid_from"))
            .agg(F.max(F.struct("path", "body"))["body"].alias("body")))


def catalogue_history(files: DataFrame) -> DataFrame:
    """Every state of every catalogue row, with the time it held: the catalogue's columns, valid_from, valid_to.

    valid_to is NULL for rows that still hold. Versions that change no column start no row, and a version that
    fails the load's checks ends one.
    """
    versions = document_versions(files)
    entries, _ = ini.shred(versions, "glottocode", "valid_from")
    rows = C.passing_candidates(C.catalogue_candidates(entries, "valid_from"), "valid_from")
    columns = [c for c in schemas.CATALOGUE_COLUMNS if c != "glottocode"]
    states = rows.select("glottocode", "valid_from", F.struct(*columns).alias("state"))
    ended = versions.select("glottocode", "valid_from", F.lit(None).cast(states.schema["state"].dataType).alias("state"))
    # every version counts, also those without a row; a row outranks the missing one of its own version
    timeline = states.unionByName(ended).groupBy("glottocode", "valid_from").agg(F.max("state").alias("state"))
    in_time = Window.partitionBy("glottocode").orderBy("valid_from")
    changes = timeline.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    periods = changes.withColumn("valid_to", F.lead("valid_from").over(in_time)).where("state is not null")
    return periods.select("glottocode", "state.*", "valid_from", "valid_to").select(*schemas.CATALOGUE_COLUMNS, "valid_from", "valid_to")


def catalogue_as_of(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The catalogue as it stood at a time, from its history."""
    at = F.lit(time)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*schemas.CATALOGUE_COLUMNS)


def preservation_trend(files: DataFrame) -> DataFrame:
    """Per calendar month (UTC) and country: the country's figures in the catalogue as it stood at the month's end.

    Columns: month (its first day), country, extinct, languages_in_total, preservation_coefficient, and change, the
    difference of that coefficient from the month before, NULL if the country had no language then. Countries
    without languages in a month have no row for it.

    A row of the history adds to its countries in the month that it begins in, and is taken off in the month
    that it ends in. So the work grows with the changes, not with months times languages.
    """
    def month(time):
        return F.trunc(F.to_utc_timestamp(time, F.current_timezone()), "month")

    def events(time: str, sign: int) -> DataFrame:
        status = F.col("status")
        return history.where(F.col(time).isNotNull()).select(
            F.explode(split_list(F.col("countries"))).alias("country"), month(F.col(time)).alias("month"), F.lit(sign).alias("languages_in_total"),
            F.when(status == "not endangered", sign).otherwise(0).alias("not_endangered"), F.when(status == "extinct", sign).otherwise(0).alias("extinct"))

    history = materialize(catalogue_history(files))
    counts = ("languages_in_total", "not_endangered", "extinct")
    changes = events("valid_from", 1).unionByName(events("valid_to", -1)).groupBy("country", "month").agg(*[F.sum(c).alias(c) for c in counts])
    last_month = files.select(month(F.max("modified_at"))).scalar()
    months = changes.groupBy("country").agg(F.min("month").alias("first")).select(
        "country", F.explode(F.sequence("first", last_month, F.expr("interval 1 month"))).alias("month"))
    in_time = Window.partitionBy("country").orderBy("month")
    totals = months.join(changes, ["country", "month"], "left").select("country", "month", *[F.coalesce(F.sum(c).over(in_time), F.lit(0)).alias(c) for c in counts])
    rated = totals.withColumn("preservation_coefficient", ratio_half_up(F.col("not_endangered"), F.col("languages_in_total")))
    change = F.round(F.col("preservation_coefficient") - F.lag("preservation_coefficient").over(in_time), 3)
    return rated.withColumn("change", change).where("languages_in_total > 0").select(
        "month", "country", "extinct", "languages_in_total", "preservation_coefficient", "change")


def catalogue_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each catalogue language has had, so that any past catalogue can be read back."""
    return catalogue_history(languoid_files(spark, data_dir))


def preservation_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the preservation of each country's languages changed month by month."""
    return preservation_trend(languoid_files(spark, data_dir))
