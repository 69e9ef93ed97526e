"""The people groups' country codes linked to the catalogue's country names.

The two sources share no key for countries. The languages spoken in a country tell which code and which name mean the
same one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiscope.functions import ratio_half_up
from lexiscope.operators.graph import materialize
from lexiscope.operators.keys import iso_keys, restrict_to_keys
from lexiscope.plans import catalogue as C
from lexiscope.plans.reports import language_countries
from lexiscope.plans.speakers import normalize_code
from lexiscope.sources.tables import languoid_files, people_groups


def country_code_matching(catalogue: DataFrame, people: DataFrame) -> DataFrame:
    """(country_code, country, shared, similarity, mutual): for every country code, the name whose languages are most alike.

    similarity is the part of the languages of either that both have; ties go to the name with more shared languages,
    then to the smallest one. mutual tells whether the code is that name's best as well, so a name is mutual with one
    code at most. Codes that share no language with any name are left out. A language meets its countries only after
    repeated records are gone, so the join grows with the number of languages and countries, not of records.
    """
    keys = materialize(iso_keys(catalogue))
    coded = people.where("ROG3 is not null").select(F.col("ROG3").alias("country_code"), normalize_code(F.col("ROL3")).alias("iso639_3"))
    named = language_countries(catalogue).where("country != ''").select("country", "iso639_3")
    coded, named = (materialize(restrict_to_keys(rows, keys, "iso639_3").distinct()) for rows in (coded, named))
    pairs = coded.join(named, "iso639_3").groupBy("country_code", "country").agg(F.count("*").alias("shared"))
    sized = (pairs.join(coded.groupBy("country_code").agg(F.count("*").alias("of_code")), "country_code")
             .join(named.groupBy("country").agg(F.count("*").alias("of_name")), "country")
             .withColumn("either", F.col("of_code") + F.col("of_name") - F.col("shared")))
    # with so few languages, unequal fractions are unequal as DOUBLE, and equal ones equal
    sized = materialize(sized.withColumn("distance", -F.col("shared") / F.col("either")))
    best = sized.groupBy("country_code").agg(F.min(F.struct("distance", -F.col("shared"), "country", "shared", "either")).alias("best"))
    backward = sized.groupBy("country").agg(F.min(F.struct("distance", -F.col("shared"), "country_code")).alias("back"))
    chosen = best.select("country_code", "best.country", "best.shared", "best.either").join(backward, "country")
    return chosen.select("country_code", "country", "shared", ratio_half_up(F.col("shared"), F.col("either"), 6).alias("similarity"),
                         (F.col("back.country_code") == F.col("country_code")).alias("mutual"))


def country_code_matching_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which country name each country code of the people groups stands for."""
    catalogue = materialize(C.catalogue_from_files(languoid_files(spark, data_dir)))
    return country_code_matching(catalogue, people_groups(spark, data_dir))
