"""Reports over the catalogue: counts, endangerment by macroarea, the country view and the monitor.

Ratios are exact and rounded half up to three decimals. Rankings add a rank column and break ties
by the group key, so every ranking is total. All reports read only the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lexiscope import schemas
from lexiscope.functions import ratio_half_up

COUNTRY_VIEW = "language_countries"
MONITOR_VIEW = "preservation_monitor"


def is_endangered(status):
    """Status known and not 'not endangered' (extinct and unknown statuses count)."""
    return status.isNotNull() & (status != "not endangered")


def language_count(catalogue: DataFrame) -> DataFrame:
    return catalogue.agg(F.count(F.lit(1)).alias("languages"))


def status_counts(catalogue: DataFrame) -> DataFrame:
    return catalogue.groupBy("status").agg(F.count(F.lit(1)).alias("languages"))


def macroarea_counts(catalogue: DataFrame) -> DataFrame:
    return catalogue.groupBy("macroareas").agg(F.count(F.lit(1)).alias("languages"))


def _ranked(df: DataFrame, *order) -> DataFrame:
    """Add rank (INT from 1) in the given total order.

    A global rank needs one ordered pass; the inputs here are per-group aggregates (one row per
    macroarea string or country), whose size is bounded by the groups, not by the data.
    """
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def endangerment_by_macroarea(catalogue: DataFrame) -> DataFrame:
    agg = catalogue.groupBy("macroareas").agg(
        F.count(F.lit(1)).alias("total_languages"),
        F.count(F.when(is_endangered(F.col("status")), 1)).alias("endangered_languages"))
    agg = agg.withColumn("endangerment_coefficient",
                         ratio_half_up(F.col("endangered_languages"), F.col("total_languages")))
    ranked = _ranked(agg, F.desc("endangerment_coefficient"), F.asc("macroareas"))
    return ranked.select("rank", "macroareas", "total_languages", "endangered_languages", "endangerment_coefficient")


def language_countries(catalogue: DataFrame) -> DataFrame:
    """Country view: one row per language and listed country (space-trimmed), repeats kept.

    An empty countries string lists no country; empty pieces inside a list are the country ''.
    """
    pieces = F.split(F.nullif(F.col("countries"), F.lit("")), ",")
    exploded = catalogue.select(*[c for c in schemas.CATALOGUE_COLUMNS if c != "countries"],
                                F.explode(pieces).alias("piece"))
    return exploded.select("glottocode", "name", "level", F.trim(F.col("piece")).alias("country"),
                           "macroareas", "latitude", "longitude", "iso639_3", "status")


# Monitor columns counting each status, in the report's column order.
MONITOR_STATUS_COLUMNS = [
    ("not_endangered", "not endangered"),
    ("threatened", "threatened"),
    ("moribund", "moribund"),
    ("shifting", "shifting"),
    ("nearly_extinct", "nearly extinct"),
    ("extinct", "extinct"),
]
MONITOR_COLUMNS = ["country"] + [c for c, _ in MONITOR_STATUS_COLUMNS] + ["languages_in_total",
                                                                          "preservation_coefficient"]


def preservation_monitor(countries: DataFrame) -> DataFrame:
    """Per country: six status counts, all rows, and the share not endangered; one pass, filtered counts."""
    status = F.col("status")
    counts = [F.count(F.when(status == s, 1)).alias(c) for c, s in MONITOR_STATUS_COLUMNS]
    agg = countries.groupBy("country").agg(*counts, F.count(F.lit(1)).alias("languages_in_total"))
    return agg.withColumn("preservation_coefficient",
                          ratio_half_up(F.col("not_endangered"), F.col("languages_in_total")))


def richest_countries(monitor: DataFrame) -> DataFrame:
    ranked = _ranked(monitor, F.desc("languages_in_total"), F.asc("country"))
    return ranked.select("rank", *MONITOR_COLUMNS)


def best_preserved_countries(monitor: DataFrame) -> DataFrame:
    ranked = _ranked(monitor, F.desc("preservation_coefficient"), F.desc("languages_in_total"), F.asc("country"))
    return ranked.select("rank", *MONITOR_COLUMNS)


def extinction_ranking(monitor: DataFrame) -> DataFrame:
    rows = monitor.select("country", "extinct", "languages_in_total",
                          ratio_half_up(F.col("extinct"), F.col("languages_in_total")).alias("extinction_coefficient"))
    ranked = _ranked(rows, F.desc("extinction_coefficient"), F.desc("languages_in_total"), F.asc("country"))
    return ranked.select("rank", "country", "extinct", "languages_in_total", "extinction_coefficient")


def register_views(spark: SparkSession, catalogue: DataFrame) -> DataFrame:
    """Publish the country view and the monitor view for SQL users; return the monitor."""
    countries = language_countries(catalogue)
    countries.createOrReplaceTempView(COUNTRY_VIEW)
    monitor = preservation_monitor(spark.table(COUNTRY_VIEW))
    monitor.createOrReplaceTempView(MONITOR_VIEW)
    return spark.table(MONITOR_VIEW)


REPORTS = ["language_count", "status_counts", "macroarea_counts", "endangerment_by_macroarea",
           "richest_countries", "best_preserved_countries", "extinction_ranking"]


def all_reports(catalogue: DataFrame, monitor: DataFrame) -> dict[str, DataFrame]:
    """The seven catalogue reports; the three country rankings share one monitor."""
    return {
        "language_count": language_count(catalogue),
        "status_counts": status_counts(catalogue),
        "macroarea_counts": macroarea_counts(catalogue),
        "endangerment_by_macroarea": endangerment_by_macroarea(catalogue),
        "richest_countries": richest_countries(monitor),
        "best_preserved_countries": best_preserved_countries(monitor),
        "extinction_ranking": extinction_ranking(monitor),
    }


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder


def _catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    from lexiscope.plans.catalogue import catalogue_rows_job
    return catalogue_rows_job(spark, data_dir)


def language_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_count(_catalogue(spark, data_dir))


def status_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_counts(_catalogue(spark, data_dir))


def macroarea_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return macroarea_counts(_catalogue(spark, data_dir))


def endangerment_by_macroarea_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return endangerment_by_macroarea(_catalogue(spark, data_dir))


def language_countries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_countries(_catalogue(spark, data_dir))


def preservation_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return preservation_monitor(language_countries_job(spark, data_dir))


def richest_countries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return richest_countries(preservation_monitor_job(spark, data_dir))


def best_preserved_countries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_preserved_countries(preservation_monitor_job(spark, data_dir))


def extinction_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extinction_ranking(preservation_monitor_job(spark, data_dir))


def grid_endangerment(catalogue: DataFrame, cell_degrees: int = 10) -> DataFrame:
    """Languages per cell of a latitude/longitude grid, with endangered and extinct counts and share.

    Cells are cell_degrees wide, named by their south-west corner; rows without both coordinates
    are left out. One partially pre-aggregated group by cell.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    located = catalogue.where(lat.isNotNull() & lon.isNotNull())
    cells = located.select(
        (F.floor(lat / cell_degrees) * cell_degrees).cast("int").alias("lat_cell"),
        (F.floor(lon / cell_degrees) * cell_degrees).cast("int").alias("lon_cell"), "status")
    agg = cells.groupBy("lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("languages"),
        F.count(F.when(is_endangered(F.col("status")), 1)).alias("endangered"),
        F.count(F.when(F.col("status") == "extinct", 1)).alias("extinct"))
    return agg.withColumn("endangerment_coefficient", ratio_half_up(F.col("endangered"), F.col("languages")))


def grid_endangerment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_endangerment(_catalogue(spark, data_dir))
