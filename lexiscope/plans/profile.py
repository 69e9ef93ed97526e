"""The language profile (catalogue with both child tables attached) and the analyses built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiscope import schemas
from lexiscope.functions import ratio_half_up
from lexiscope.plans.reports import is_endangered, language_countries

PROFILE_EXTRA = ["wd_qid", "wd_label", "egids_status", "writing_systems", "language_family", "language_name",
                 "speaker_count"]


def language_profile(catalogue: DataFrame, enrichment: DataFrame, speakers: DataFrame) -> DataFrame:
    """Every catalogue row with its enrichment and speaker row (NULL where there is none).

    Both children have one row per code, so the left joins never multiply catalogue rows.
    """
    e = enrichment.select(*schemas.ENRICHMENT_COLUMNS)
    s = speakers.select(*schemas.SPEAKERS_COLUMNS)
    joined = catalogue.join(e, "iso639_3", "left").join(s, "iso639_3", "left")
    return joined.select(*schemas.CATALOGUE_COLUMNS, *PROFILE_EXTRA)


def speakers_by_status(profile: DataFrame) -> DataFrame:
    return profile.groupBy("status").agg(
        F.count(F.lit(1)).alias("languages"),
        F.count("speaker_count").alias("with_speakers"),
        F.coalesce(F.sum("speaker_count"), F.lit(0)).cast("bigint").alias("speakers"))


def _area_pieces(c):
    """Distinct non-empty macroarea pieces of a ','-packed list, spaces trimmed."""
    pieces = F.transform(F.split(F.nullif(c, F.lit("")), ","), lambda x: F.trim(x))
    return F.array_distinct(F.filter(pieces, lambda x: x != F.lit("")))


def speakers_by_macroarea(profile: DataFrame) -> DataFrame:
    rows = profile.select(F.explode(_area_pieces(F.col("macroareas"))).alias("macroarea"), "status", "speaker_count")
    return rows.groupBy("macroarea").agg(
        F.count(F.lit(1)).alias("languages"),
        F.count(F.when(is_endangered(F.col("status")), 1)).alias("endangered"),
        F.coalesce(F.sum("speaker_count"), F.lit(0)).cast("bigint").alias("speakers"))


def macroarea_split_counts(catalogue: DataFrame) -> DataFrame:
    rows = catalogue.select(F.explode(_area_pieces(F.col("macroareas"))).alias("macroarea"), "status")
    return rows.groupBy("macroarea").agg(
        F.count(F.lit(1)).alias("languages"),
        F.count(F.when(F.col("status") == "not endangered", 1)).alias("not_endangered"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("no_status"))


def egids_vs_status(profile: DataFrame) -> DataFrame:
    return profile.groupBy("status", "egids_status").agg(F.count(F.lit(1)).alias("languages"))


def family_sizes(profile: DataFrame) -> DataFrame:
    rows = profile.where(F.col("language_family").isNotNull() & (F.col("language_family") != ""))
    agg = rows.groupBy("language_family").agg(
        F.count(F.lit(1)).alias("languages"),
        F.count(F.when(is_endangered(F.col("status")), 1)).alias("endangered"))
    return agg.withColumn("endangerment_coefficient", ratio_half_up(F.col("endangered"), F.col("languages")))


def writing_system_counts(profile: DataFrame) -> DataFrame:
    pieces = F.split(F.nullif(F.col("writing_systems"), F.lit("")), "; ")
    rows = profile.select(F.explode(pieces).alias("writing_system"), "status")
    return rows.groupBy("writing_system").agg(
        F.count(F.lit(1)).alias("languages"),
        F.count(F.when(is_endangered(F.col("status")), 1)).alias("endangered"))


def country_pairs_shared(catalogue: DataFrame) -> DataFrame:
    """Unordered pairs of countries listed together by a language, with shared and endangered counts.

    Pairs are built inside each catalogue row from its own distinct country list, which the
    catalogue's 150-character limit on countries keeps short, then counted with one partial
    aggregate: no self join and no shuffle before the count.
    """
    pieces = F.transform(F.split(F.nullif(F.col("countries"), F.lit("")), ","), lambda x: F.trim(x))
    per_lang = catalogue.select(
        F.array_sort(F.array_distinct(F.filter(pieces, lambda x: x != F.lit("")))).alias("cs"), "status")
    n = F.size("cs")
    idx = F.sequence(F.lit(0), n - 1)
    pairs = F.flatten(F.transform(idx, lambda i: F.transform(
        F.slice(F.col("cs"), i + 2, F.greatest(n - i - 1, F.lit(0))),
        lambda b: F.struct(F.element_at("cs", i + 1).alias("country_a"), b.alias("country_b")))))
    rows = per_lang.where(n >= 2).select(F.inline(pairs), "status")
    return rows.groupBy("country_a", "country_b").agg(
        F.count(F.lit(1)).alias("languages"),
        F.count(F.when(is_endangered(F.col("status")), 1)).alias("endangered"))


def country_speaker_preservation(countries: DataFrame, speakers: DataFrame) -> DataFrame:
    """Per country: the share of speakers whose language is not endangered."""
    s = speakers.select("iso639_3", "speaker_count")
    rows = countries.join(s, "iso639_3", "left")
    sc = F.coalesce(F.col("speaker_count"), F.lit(0))
    agg = rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("languages"),
        F.sum(sc).cast("bigint").alias("speakers"),
        F.sum(F.when(F.col("status") == "not endangered", sc).otherwise(0)).cast("bigint").alias("safe_speakers"))
    return agg.withColumn("speaker_preservation", ratio_half_up(F.col("safe_speakers"), F.col("speakers")))


def family_endangerment(roots: DataFrame, catalogue: DataFrame, labels_en: DataFrame) -> DataFrame:
    """Per top-level family: distinct catalogue languages under it, endangered and extinct ones."""
    pairs = catalogue.select("glottocode", "iso639_3", "status").join(
        roots.select("iso639_3", "root").distinct(), "iso639_3")
    agg = pairs.groupBy("root").agg(
        F.count_distinct("glottocode").alias("languages"),
        F.count_distinct(F.when(is_endangered(F.col("status")), F.col("glottocode"))).alias("endangered"),
        F.count_distinct(F.when(F.col("status") == "extinct", F.col("glottocode"))).alias("extinct"))
    lab = labels_en.select(F.col("entity").alias("root"), F.col("label"))
    return (agg.join(lab, "root", "left")
            .select("root", F.coalesce(F.col("label"), F.col("root")).alias("root_label"),
                    "languages", "endangered", "extinct"))


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder


def profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile: the catalogue is built once (checkpointed) and its keys restrict both children."""
    from lexiscope.operators.keys import iso_keys
    from lexiscope.plans.catalogue import catalogue_checkpoint
    from lexiscope.plans.enrichment import enrichment_from_bindings, sparql_bindings_job
    from lexiscope.plans.speakers import people_group_records_job, speaker_counts
    catalogue = catalogue_checkpoint(spark, data_dir)
    keys = iso_keys(catalogue)
    return language_profile(catalogue, enrichment_from_bindings(sparql_bindings_job(spark, data_dir), keys),
                            speaker_counts(people_group_records_job(spark, data_dir), keys))


def language_profile_as_of(files: DataFrame, pages: DataFrame, people: DataFrame, cut) -> DataFrame:
    """The profile as it stood at `cut`: only files modified, responses and records fetched by then.

    Each source is filtered on its own time column before anything else runs, so the filters reach
    the Parquet scans; the catalogue, keys, enrichment and speaker counts are then built exactly as
    for the current profile. The result carries the cut as the column as_of.
    """
    from lexiscope.operators.graph import materialize
    from lexiscope.operators.keys import iso_keys
    from lexiscope.plans.catalogue import catalogue_from_files
    from lexiscope.plans.enrichment import enrichment_from_bindings
    from lexiscope.plans.speakers import people_group_records, speaker_counts
    from lexiscope.sources.pages import sparql_bindings
    at = F.lit(cut).cast("timestamp")
    catalogue = materialize(catalogue_from_files(files.where(F.col("modified_at") <= at)))
    keys = iso_keys(catalogue)
    enrichment = enrichment_from_bindings(sparql_bindings(pages.where(F.col("fetched_at") <= at)), keys)
    speakers = speaker_counts(people_group_records(people.where(F.col("fetched_at") <= at)), keys)
    return language_profile(catalogue, enrichment, speakers).withColumn("as_of", at)


def profile_as_of_job(spark: SparkSession, data_dir: str, cut=None) -> DataFrame:
    """The profile at `cut` (default: the same cut the status transitions compare against)."""
    from lexiscope.plans.catalogue import DEFAULT_TRANSITION_CUT
    from lexiscope.sources.tables import languoid_files, people_groups, sparql_pages
    return language_profile_as_of(languoid_files(spark, data_dir), sparql_pages(spark, data_dir),
                                  people_groups(spark, data_dir), cut or DEFAULT_TRANSITION_CUT)


def speakers_by_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return speakers_by_status(profile_job(spark, data_dir))


def speakers_by_macroarea_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return speakers_by_macroarea(profile_job(spark, data_dir))


def egids_vs_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return egids_vs_status(profile_job(spark, data_dir))


def family_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return family_sizes(profile_job(spark, data_dir))


def writing_system_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return writing_system_counts(profile_job(spark, data_dir))


def macroarea_split_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from lexiscope.plans.catalogue import catalogue_rows_job
    return macroarea_split_counts(catalogue_rows_job(spark, data_dir))


def country_pairs_shared_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from lexiscope.plans.catalogue import catalogue_rows_job
    return country_pairs_shared(catalogue_rows_job(spark, data_dir))


def country_speaker_preservation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from lexiscope.operators.keys import iso_keys
    from lexiscope.plans.catalogue import catalogue_checkpoint
    from lexiscope.plans.speakers import people_group_records_job, speaker_counts
    catalogue = catalogue_checkpoint(spark, data_dir)
    speakers = speaker_counts(people_group_records_job(spark, data_dir), iso_keys(catalogue))
    return country_speaker_preservation(language_countries(catalogue), speakers)


def family_endangerment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from lexiscope.operators.graph import english_labels
    from lexiscope.plans.catalogue import catalogue_checkpoint
    from lexiscope.plans.enrichment import family_roots_of
    from lexiscope.sources.tables import kg_labels
    catalogue = catalogue_checkpoint(spark, data_dir)
    return family_endangerment(family_roots_of(spark, data_dir, catalogue), catalogue,
                               english_labels(kg_labels(spark, data_dir)))


def orphan_rows(catalogue: DataFrame, enrichment_all: DataFrame, speakers_all: DataFrame) -> DataFrame:
    """Child rows, computed for every well-formed code they see, whose code has no catalogue row."""
    from lexiscope.operators.checks import orphan_rows as orphans
    e = orphans(enrichment_all.select("iso639_3").distinct(), catalogue, "iso639_3")
    s = orphans(speakers_all.select("iso639_3").distinct(), catalogue, "iso639_3")
    return (e.select(F.lit("enrichment").alias("child"), "iso639_3")
            .unionByName(s.select(F.lit("speakers").alias("child"), "iso639_3")))


def orphan_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from lexiscope.plans.catalogue import catalogue_rows_job
    # the catalogue is read once here (only its codes), so it is not checkpointed
    from lexiscope.plans.enrichment import enrichment_all_codes, sparql_bindings_job
    from lexiscope.plans.speakers import people_group_records_job, well_formed_speaker_counts
    return orphan_rows(catalogue_rows_job(spark, data_dir), enrichment_all_codes(sparql_bindings_job(spark, data_dir)),
                       well_formed_speaker_counts(people_group_records_job(spark, data_dir)))
