"""One complete record per language, from all sources, as JSON for an atlas or a search page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiscope.functions import number_or_zero, strip_ws, truncate_to_long
from lexiscope.operators.graph import materialize
from lexiscope.operators.keys import iso_keys
from lexiscope.plans import catalogue as C
from lexiscope.plans.enrichment import enrichment_from_bindings
from lexiscope.plans.lineages import TREE
from lexiscope.plans.refresh import store_for
from lexiscope.plans.speakers import normalize_code, people_group_latest
from lexiscope.sources import pages as P
from lexiscope.sources.tables import languoid_files, people_groups, sparql_pages

DOSSIER = ("glottocode string, name string, iso639_3 string, status string, latitude double, longitude double, lineage array<string>, "
           "other_names array<string>, writing_systems array<string>, speakers array<struct<country_code: string, speakers: bigint>>")


def lineages(documents: DataFrame, entries: DataFrame) -> DataFrame:
    """(glottocode, lineage): the names of the folders that enclose a language's own, outermost first.

    A folder is named by the document of its languoid, or by itself where that has no name.
    """
    inside = F.split(F.substring(F.col("path"), len(TREE) + 1, 1 << 30), "/")
    enclosing = F.slice(inside, 1, F.greatest(F.size(inside) - 2, F.lit(0)))
    folders = documents.where(F.col("path").startswith(TREE)).select("glottocode", F.posexplode(enclosing).alias("depth", "folder"))
    names = entries.where("section = 'core' and key = 'name' and value != ''").select(F.col("glottocode").alias("folder"), F.col("value").alias("called"))
    named = folders.join(names, "folder", "left").select("glottocode", F.struct("depth", F.coalesce("called", "folder").alias("name")).alias("step"))
    return named.groupBy("glottocode").agg(F.array_sort(F.collect_list("step")).getField("name").alias("lineage"))


def other_names(entries: DataFrame) -> DataFrame:
    """(glottocode, other_names): the distinct lines of a document's section 'altnames', in order."""
    lines = entries.where("section = 'altnames'").select("glottocode", F.explode(F.split("value", "\n")).alias("line")).where(strip_ws(F.col("line")) != "")
    return lines.groupBy("glottocode").agg(F.array_sort(F.collect_set("line")).alias("other_names"))


def speakers_by_country(latest: DataFrame) -> DataFrame:
    """(iso639_3, speakers): per code its countries with their speakers, most speakers first."""
    totals = latest.groupBy(normalize_code(F.col("ROL3")).alias("iso639_3"), F.col("ROG3").alias("country_code")).agg(
        truncate_to_long(F.sum(number_or_zero(F.col("PopulationPGAC")))).alias("speakers"))
    order = F.struct((-F.col("speakers")).alias("fewer"), F.col("country_code").isNull().alias("unknown"), "country_code", "speakers")
    return totals.groupBy("iso639_3").agg(F.transform(F.array_sort(F.collect_list(order)), lambda x: F.struct(
        x["country_code"].alias("country_code"), x["speakers"].alias("speakers"))).alias("speakers"))


def language_dossiers(documents: DataFrame, entries: DataFrame, catalogue: DataFrame, enrichment: DataFrame, latest: DataFrame) -> DataFrame:
    """One nested record per catalogue row; lists without entries are empty.

    documents and entries: the current documents and what they say; latest: people_group_latest(). Languages that share
    a code each get its scripts and speakers.
    """
    scripts = enrichment.select("iso639_3", F.split(F.nullif("writing_systems", F.lit("")), "; ").alias("writing_systems"))
    rows = (catalogue.select("glottocode", "name", "iso639_3", "status", "latitude", "longitude")
            .join(lineages(documents, entries), "glottocode", "left").join(other_names(entries), "glottocode", "left")
            .join(scripts, "iso639_3", "left").join(speakers_by_country(latest), "iso639_3", "left"))
    lists = ("lineage", "other_names", "writing_systems", "speakers")
    return rows.select("glottocode", "name", "iso639_3", "status", "latitude", "longitude", *[F.coalesce(c, F.array()).alias(c) for c in lists])


def write_dossiers(dossiers: DataFrame, path: str) -> DataFrame:
    """Replaces the export at path, one JSON record per line, and returns it read back."""
    dossiers.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return dossiers.sparkSession.read.schema(DOSSIER).json(path)


def language_dossiers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the record of every catalogue language."""
    documents = materialize(C.languoid_documents(languoid_files(spark, data_dir)))
    entries = materialize(C.shred_documents(documents)[0])
    catalogue = materialize(C.passing_candidates(C.catalogue_candidates(entries)))
    enrichment = enrichment_from_bindings(P.sparql_bindings(sparql_pages(spark, data_dir)), iso_keys(catalogue))
    dossiers = language_dossiers(documents, entries, catalogue, enrichment, people_group_latest(people_groups(spark, data_dir)))
    return write_dossiers(dossiers, store_for(spark, data_dir).path("exports", "language_dossiers"))
