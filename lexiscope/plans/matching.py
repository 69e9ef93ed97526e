"""Attach people-group records without a usable code to a catalogue language by its name.

A name index maps normalised names (trimmed, inner white space collapsed, lower-cased) to codes.
It is built from the catalogue's names and from the names that well-coded people-group records give
for catalogue codes, and it is deduplicated per name before use, so the join with the records
cannot multiply them: a name that points to one code matches, a name that points to several is
reported as ambiguous and left unmatched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiscope.functions import strip_ws
from lexiscope.operators.keys import drop_keys, restrict_to_keys
from lexiscope.plans.speakers import normalize_code


def normalize_name(c):
    return F.lower(F.regexp_replace(strip_ws(c), r"(?U)\s+", " "))


def name_index(catalogue: DataFrame, coded_records: DataFrame) -> DataFrame:
    """(name_key, n_codes, iso639_3): codes per normalised name; iso639_3 only when unique."""
    names = (catalogue.select(normalize_name(F.col("name")).alias("name_key"), "iso639_3")
             .unionByName(coded_records.select(normalize_name(F.col("language_name")).alias("name_key"),
                                               F.col("code").alias("iso639_3"))))
    pairs = names.where(F.col("name_key").isNotNull() & (F.col("name_key") != "") & F.col("iso639_3").isNotNull())
    per_name = pairs.groupBy("name_key").agg(F.count_distinct("iso639_3").alias("n_codes"),
                                             F.min("iso639_3").alias("first_code"))
    return per_name.select("name_key", "n_codes",
                           F.when(F.col("n_codes") == 1, F.col("first_code")).alias("iso639_3"))


def name_to_code_matching(records: DataFrame, keys: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Records whose code is not a catalogue key, with the code their language name points to.

    Columns: PeopleID3, page_no, pos, code, language_name, matched_iso639_3, candidates (codes the
    name points to), match ('name', 'ambiguous' or 'none').
    """
    coded = restrict_to_keys(records, keys, "code")
    index = name_index(catalogue.join(F.broadcast(keys), "iso639_3", "left_semi"), coded)
    loose = drop_keys(records, keys, "code").withColumn("name_key", normalize_name(F.col("language_name")))
    # Records without a name cannot match; keeping them out of the join keeps their NULL key from
    # piling into one shuffle partition.
    named = loose.where(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
    nameless = loose.where(F.col("name_key").isNull() | (F.col("name_key") == "")).select(
        *loose.columns, F.lit(None).cast("bigint").alias("n_codes"), F.lit(None).cast("string").alias("iso639_3"))
    joined = named.join(index, "name_key", "left").unionByName(nameless)
    match = (F.when(F.col("n_codes") == 1, "name").when(F.col("n_codes") > 1, "ambiguous").otherwise("none"))
    return joined.select("PeopleID3", "page_no", "pos", "code", "language_name",
                         F.col("iso639_3").alias("matched_iso639_3"),
                         F.coalesce(F.col("n_codes"), F.lit(0)).cast("bigint").alias("candidates"),
                         match.alias("match"))


def name_to_code_matching_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from lexiscope.operators.keys import iso_keys
    from lexiscope.plans.catalogue import catalogue_checkpoint
    from lexiscope.plans.speakers import people_group_records_job
    catalogue = catalogue_checkpoint(spark, data_dir)
    return name_to_code_matching(people_group_records_job(spark, data_dir), iso_keys(catalogue), catalogue)


__all__ = ["normalize_code", "name_to_code_matching", "name_index"]
