"""Languages and their neighbours on the map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiscope.operators.graph import materialize
from lexiscope.operators.nearest import nearest_points
from lexiscope.plans.catalogue import catalogue_rows_job


def nearest_safe_languages(catalogue: DataFrame) -> DataFrame:
    """(glottocode, nearest_glottocode, distance_km) for every endangered language still spoken: the nearest one not endangered.

    Languages without valid coordinates take no part. The distance is that of a great circle, in km to 3 decimals;
    among equal ones the smallest glottocode wins. Both columns are NULL if no language is safe.
    """
    placed = materialize(catalogue.where("latitude between -90 and 90 and longitude between -180 and 180")
                         .select("glottocode", "status", "latitude", "longitude"))
    safe = F.col("status") == "not endangered"
    asked = placed.where(~safe & (F.col("status") != "extinct")).withColumnRenamed("glottocode", "query")
    found = nearest_points(asked, placed.where(safe).withColumnRenamed("glottocode", "point"))
    return found.select(F.col("query").alias("glottocode"), F.col("point").alias("nearest_glottocode"), "distance_km")


def nearest_safe_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every endangered language still spoken, the neighbour its speakers may be shifting to."""
    return nearest_safe_languages(catalogue_rows_job(spark, data_dir))
