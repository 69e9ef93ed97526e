"""People groups whose figures deserve a second look: populations out of line, and speakers of extinct languages.

Both read the latest record of each people group. One language may hold a large share of all groups, so nothing here
orders or gathers the groups of a language in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lexiscope.functions import is_iso_code, number_or_zero, truncate_to_long
from lexiscope.operators.graph import materialize
from lexiscope.plans import catalogue as C
from lexiscope.plans.speakers import normalize_code, people_group_latest
from lexiscope.sources.tables import languoid_files, people_groups


def speaking_groups(latest: DataFrame) -> DataFrame:
    """(PeopleID3, country_code, code, population) of the groups with a population above 0."""
    return latest.select("PeopleID3", F.col("ROG3").alias("country_code"), normalize_code(F.col("ROL3")).alias("code"),
                         number_or_zero(F.col("PopulationPGAC")).alias("population")).where("population > 0")


def population_quartiles(groups: DataFrame) -> DataFrame:
    """(code, q1, q3, total): exact quartiles, numbers ceil(n/4) and ceil(3n/4) of a code's n populations in order.

    Groups are counted per population, and populations dealt into steps of about one per cent. A running total over
    the steps, at most some nine thousand for a code, gives each its place; only the populations within a step are then put in order.
    """
    counts = materialize(groups.groupBy("code", "population").agg(F.count("*").alias("groups"))
                         .withColumn("step", F.floor(F.log(F.col("population").cast("double")) * 100)))
    steps = counts.groupBy("code", "step").agg(F.sum("groups").alias("groups"), F.sum(F.col("population") * F.col("groups")).alias("people"))
    code = Window.partitionBy("code")
    earlier = code.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    places = steps.select("code", "step", F.coalesce(F.sum("groups").over(earlier), F.lit(0)).alias("before"),
                          F.sum("groups").over(code).alias("n"), F.sum("people").over(code).alias("total"))
    within = Window.partitionBy("code", "step").orderBy("population").rowsBetween(Window.unboundedPreceding, 0)
    reached = counts.withColumn("upto", F.sum("groups").over(within)).join(places, ["code", "step"]).withColumn("upto", F.col("before") + F.col("upto"))
    return reached.groupBy("code").agg(F.min(F.when(F.expr("4 * upto >= n"), F.col("population"))).alias("q1"),
                                       F.min(F.when(F.expr("4 * upto >= 3 * n"), F.col("population"))).alias("q3"),
                                       F.first("total").alias("total"))


def implausible_populations(latest: DataFrame) -> DataFrame:
    """People groups whose population is far out of line with the other groups of their language.

    latest: people_group_latest(). Only well-formed codes and populations above 0 count. A population is implausible
    above upper_limit: the third quartile of its code times 10, or times the cube of the ratio of the quartiles where
    that is more, so that languages with groups of very different sizes get more room. Columns: PeopleID3, iso639_3,
    population, upper_limit and share, the group's part in its code's speakers, rounded half up to 6 decimals.
    """
    groups = materialize(speaking_groups(latest).where(is_iso_code(F.col("code"))))
    q1, q3 = F.col("q1").cast("double"), F.col("q3").cast("double")
    limits = population_quartiles(groups).select("code", "total", (q3 * F.greatest(F.lit(10.0), F.pow(q3 / q1, F.lit(3.0)))).alias("upper_limit"))
    # one row per well-formed code, 26^3 at most
    rows = groups.join(F.broadcast(limits), "code").where(F.col("population").cast("double") > F.col("upper_limit"))
    return rows.select("PeopleID3", F.col("code").alias("iso639_3"), "population", "upper_limit",
                       F.round(F.col("population") / F.col("total"), 6).cast("double").alias("share"))


def implausible_populations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populations that are probably wrong and would dominate a speaker count."""
    return implausible_populations(people_group_latest(people_groups(spark, data_dir)))


def extinct_languages_with_speakers(catalogue: DataFrame, latest: DataFrame) -> DataFrame:
    """Languages that the catalogue calls extinct though people groups still report speaking them.

    latest: people_group_latest(). Columns: glottocode, name, iso639_3, groups, speakers (their summed population) and
    country_codes, joined by ','. Languages that share a code each get its groups.
    """
    per_code = speaking_groups(latest).groupBy(F.col("code").alias("iso639_3")).agg(
        F.count("*").alias("groups"), truncate_to_long(F.sum("population")).alias("speakers"),
        F.array_join(F.array_sort(F.collect_set("country_code")), ",").alias("country_codes"))
    extinct = catalogue.where("status = 'extinct'").select("glottocode", "name", "iso639_3")
    return extinct.join(per_code, "iso639_3").select("glottocode", "name", "iso639_3", "groups", "speakers", "country_codes")


def extinct_languages_with_speakers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where to look for survivors of languages called extinct, or for wrong codes."""
    return extinct_languages_with_speakers(C.catalogue_from_files(languoid_files(spark, data_dir)), people_group_latest(people_groups(spark, data_dir)))
