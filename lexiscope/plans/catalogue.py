"""The language catalogue: languoid files to a validated table keyed by glottocode.

languoid_files -> current file per glottocode -> INI entries -> candidates -> checks -> catalogue.
The file bodies are shuffled twice: to even parts, and by glottocode to pick the current files. Shredding
and the field projection reuse the second partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lexiscope import schemas
from lexiscope.functions import glottocode_of_path, is_decimal_text, join_lines
from lexiscope.operators import checks
from lexiscope.operators.keys import iso_keys, key_batches
from lexiscope.session import checkpoint_dir
from lexiscope.sources import ini
from lexiscope.sources.tables import languoid_files

# INI keys of the [core] section that the catalogue reads, by catalogue column.
CORE_FIELDS = {
    "name": "name",
    "level": "level",
    "iso639_3": "iso639-3",
    "countries": "countries",
    "macroareas": "macroareas",
    "latitude_text": "latitude",
    "longitude_text": "longitude",
}


# ---------------------------------------------------------------------------------------------
# DataFrame-level steps


def languoid_documents(files: DataFrame) -> DataFrame:
    """Current file per glottocode: the latest modified_at, ties to the greatest path, then body.

    The glottocode is the folder holding md.ini, whatever the path, so a moved folder resolves to
    its newest file. One max over a struct per group: partial aggregation makes it skew-proof. It sorts
    the bodies, so they are dealt out first: a task that reads a large part of a file can't hold them all.
    """
    picked = (files.repartition("path", "modified_at")
              .select(glottocode_of_path(F.col("path")).alias("glottocode"),
                      F.struct("modified_at", "path", "body").alias("f"))
              .groupBy("glottocode").agg(F.max("f").alias("f")))
    return picked.select("glottocode", "f.path", "f.modified_at", "f.body")


def shred_documents(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ini entries, ini rejects with path) of the current documents."""
    entries, faults = ini.shred(documents.select("glottocode", "body"))
    rejects = faults.join(documents.select("glottocode", "path"), "glottocode").select("glottocode", "path", "reason")
    return entries, rejects


def shred_catalogue_sections(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """shred_documents() for the sections that the catalogue reads, with each document shredded once.

    Both results come from one saved table of lines, so a job that uses both reads the bodies once. The
    rejects have no path."""
    checkpoint_dir(documents.sparkSession)
    lines = ini.needed_lines(documents.select("glottocode", "body"), ["core", "endangerment"], "glottocode").checkpoint(eager=True)
    faults = ini.document_faults(lines, "glottocode").where(F.col("glottocode").isNotNull())
    return ini.entries(lines, "glottocode"), faults


def catalogue_candidates(entries: DataFrame, *version: str) -> DataFrame:
    """Documents with a [core] level of exactly 'language' and a non-empty core iso639-3.

    Columns: the catalogue's, plus the raw coordinate texts latitude_text and longitude_text. version: columns
    that tell documents of one glottocode apart; they are kept.
    """
    section, key, value = F.col("section"), F.col("key"), F.col("value")
    wanted = entries.where(((section == "core") & key.isin(*CORE_FIELDS.values()))
                           | ((section == "endangerment") & (key == "status")))
    fields = [F.max(F.when((section == "core") & (key == k), value)).alias(c) for c, k in CORE_FIELDS.items()]
    fields.append(F.max(F.when((section == "endangerment") & (key == "status"), value)).alias("status"))
    docs = wanted.groupBy("glottocode", *version).agg(*fields)
    cand = docs.where((F.col("level") == "language") & (F.col("iso639_3") != ""))
    lat, lon = F.col("latitude_text"), F.col("longitude_text")
    return cand.select(
        "glottocode", "name", "level",
        F.coalesce(join_lines(F.col("countries")), F.lit("")).alias("countries"),
        F.coalesce(join_lines(F.col("macroareas")), F.lit("")).alias("macroareas"),
        F.when(is_decimal_text(lat), lat.cast("double")).alias("latitude"),
        F.when(is_decimal_text(lon), lon.cast("double")).alias("longitude"),
        "iso639_3", "status", "latitude_text", "longitude_text", *version,
    )


def _fault_array(c: DataFrame) -> F.Column:
    items = [F.when(F.col("name").isNull(), F.lit("missing_name"))]
    items += [F.when(F.length(F.col(col)) > n, F.lit(f"overlong:{col}"))
              for col, n in schemas.CATALOGUE_LIMITS.items()]
    for col in ("latitude", "longitude"):
        text = F.col(f"{col}_text")
        items.append(F.when(text.isNotNull() & ~F.coalesce(is_decimal_text(text), F.lit(False)),
                            F.lit(f"bad_coordinate:{col}")))
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def candidate_faults(candidates: DataFrame) -> DataFrame:
    """(glottocode, reason) per failed load check of a candidate."""
    return candidates.select("glottocode", F.explode(_fault_array(candidates)).alias("reason"))


def passing_candidates(candidates: DataFrame, *version: str) -> DataFrame:
    """Candidates without a fault, in catalogue columns and those of version."""
    return candidates.where(F.size(_fault_array(candidates)) == 0).select(*schemas.CATALOGUE_COLUMNS, *version)


def catalogue_from_files(files: DataFrame) -> DataFrame:
    """The catalogue rows of a set of languoid files."""
    entries, _ = shred_documents(languoid_documents(files))
    return passing_candidates(catalogue_candidates(entries))


def candidates_from_files(files: DataFrame) -> DataFrame:
    entries, _ = shred_documents(languoid_documents(files))
    return catalogue_candidates(entries)


def catalogue_rejects(candidates: DataFrame, ini_rejects: DataFrame) -> DataFrame:
    """Candidate faults plus 'ini:<reason>' for each rejected document."""
    ini_part = ini_rejects.select("glottocode", F.concat(F.lit("ini:"), F.col("reason")).alias("reason"))
    return candidate_faults(candidates).unionByName(ini_part).distinct()


def moved_languoids(files: DataFrame) -> DataFrame:
    """Glottocodes seen under two or more distinct paths, with their current path and first sighting.

    The current file's path is the path of the greatest (modified_at, path): the body only breaks
    ties between rows that already share both, so it is never read. One aggregate, one pass.
    """
    per_code = (files.select(glottocode_of_path(F.col("path")).alias("glottocode"), "path", "modified_at")
                .groupBy("glottocode")
                .agg(F.count_distinct("path").alias("n_paths"), F.min("modified_at").alias("first_seen"),
                     F.max(F.struct("modified_at", "path")).alias("cur")))
    return (per_code.where(F.col("n_paths") >= 2)
            .select("glottocode", F.col("n_paths").cast("bigint"), F.col("cur.path").alias("current_path"),
                    "first_seen"))


ABSENT = "<absent>"


def status_transitions(old: DataFrame, new: DataFrame) -> DataFrame:
    """(old_status, new_status, languages) over glottocodes whose status changed or that exist on one side."""
    o = old.select("glottocode", F.col("status").alias("old_status"), F.lit(True).alias("in_old"))
    n = new.select("glottocode", F.col("status").alias("new_status"), F.lit(True).alias("in_new"))
    paired = o.join(n, "glottocode", "full_outer")
    one_side = F.col("in_old").isNull() | F.col("in_new").isNull()
    changed = paired.where(one_side | ~F.col("old_status").eqNullSafe(F.col("new_status")))
    old_s = F.when(F.col("in_old").isNull(), F.lit(ABSENT)).otherwise(F.col("old_status"))
    new_s = F.when(F.col("in_new").isNull(), F.lit(ABSENT)).otherwise(F.col("new_status"))
    return (changed.select(old_s.alias("old_status"), new_s.alias("new_status"))
            .groupBy("old_status", "new_status").agg(F.count(F.lit(1)).alias("languages")))


def catalogue_preview(catalogue: DataFrame, n: int = 10) -> DataFrame:
    """First n catalogue rows by iso639_3 then glottocode, with rank 1..n (a top-n, not a full sort)."""
    top = catalogue.orderBy("iso639_3", "glottocode").limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy("iso639_3", "glottocode")).cast("int"))
    return ranked.select("rank", *schemas.CATALOGUE_COLUMNS)


def catalogue_duplicate_keys(candidates: DataFrame) -> DataFrame:
    return checks.duplicate_keys(candidates, ["glottocode", "iso639_3"])


def catalogue_missing_values(candidates: DataFrame) -> DataFrame:
    return checks.missing_values(candidates, "glottocode", schemas.CATALOGUE_REQUIRED)


def catalogue_overlong_values(candidates: DataFrame) -> DataFrame:
    return checks.overlong_values(candidates, "glottocode", schemas.CATALOGUE_LIMITS)


def catalogue_uncastable(candidates: DataFrame) -> DataFrame:
    """Coordinate texts that are present but not decimal numbers: (source, record_id, column_name, value)."""
    items = [F.when(F.col(f"{c}_text").isNotNull() & ~F.coalesce(is_decimal_text(F.col(f"{c}_text")), F.lit(False)),
                    F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_text").alias("value")))
             for c in ("latitude", "longitude")]
    bad = candidates.select("glottocode", F.inline(F.filter(F.array(*items), lambda x: x.isNotNull())))
    return bad.select(F.lit("catalogue").alias("source"), F.col("glottocode").alias("record_id"),
                      "column_name", "value")


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder


def languoid_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return languoid_documents(languoid_files(spark, data_dir))


def ini_entries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    entries, _ = shred_documents(languoid_documents_job(spark, data_dir))
    return entries


def ini_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rejects = shred_documents(languoid_documents_job(spark, data_dir))
    return rejects


def candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidates_from_files(languoid_files(spark, data_dir))


def catalogue_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue rows, computed without writing anything."""
    return catalogue_from_files(languoid_files(spark, data_dir))


def catalogue_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows computed once and checkpointed, for jobs that read them several times."""
    checkpoint_dir(spark)
    return catalogue_rows_job(spark, data_dir).checkpoint(eager=True)


def moved_languoids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return moved_languoids(languoid_files(spark, data_dir))


DEFAULT_TRANSITION_CUT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def status_transitions_job(spark: SparkSession, data_dir: str,
                           cut: dt.datetime = DEFAULT_TRANSITION_CUT) -> DataFrame:
    """Status changes between the catalogue as of `cut` (files modified at or before it) and now."""
    files = languoid_files(spark, data_dir)
    old = catalogue_from_files(files.where(F.col("modified_at") <= F.lit(cut)))
    return status_transitions(old, catalogue_from_files(files))


def catalogue_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue_preview(catalogue_rows_job(spark, data_dir))


def catalogue_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    entries, rejects = shred_catalogue_sections(languoid_documents_job(spark, data_dir))
    return catalogue_rejects(catalogue_candidates(entries), rejects)


def duplicate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue_duplicate_keys(candidates_job(spark, data_dir))


def missing_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue_missing_values(candidates_job(spark, data_dir))


def overlong_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue_overlong_values(candidates_job(spark, data_dir))


def iso_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return iso_keys(catalogue_rows_job(spark, data_dir))


def key_batches_job(spark: SparkSession, data_dir: str, size: int = 200) -> DataFrame:
    return key_batches(iso_keys_job(spark, data_dir), size)
