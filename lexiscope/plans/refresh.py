"""Jobs that write: the catalogue load, the two child-table loads, the report refresh and their cascade.

Each job stages its new rows, runs its checks on the staged copy, and only then replaces its table
(see lexiscope.sinks.tables). Replacing the catalogue empties the speaker and enrichment tables, so no
child row ever points at a replaced catalogue. Side outputs (quarantines, check reports, CSV
hand-offs) go next to the tables under one root per input folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiscope import schemas
from lexiscope.functions import glottocode_of_path
from lexiscope.operators import checks, graph
from lexiscope.operators.keys import coverage, iso_keys
from lexiscope.plans import catalogue as C
from lexiscope.plans import enrichment as E
from lexiscope.plans import reports as R
from lexiscope.plans import speakers as S
from lexiscope.session import checkpoint_dir, job_dir
from lexiscope.sinks.csv import read_csv_text, write_csv
from lexiscope.sinks.tables import CheckFailed, TableStore, VersionedTable
from lexiscope.sources import pages as P
from lexiscope.sources.tables import kg_labels, kg_triples, languoid_files, people_groups, sparql_pages


def store_for(spark: SparkSession, data_dir: str) -> TableStore:
    """The tables of the catalogue built from data_dir."""
    return TableStore(spark, job_dir(spark, data_dir, "store"))


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------------------------------------
# Catalogue


def catalogue_checks() -> dict:
    return {
        "glottocode_key": lambda t: checks.null_or_duplicate(t, "glottocode"),
        "required_values": lambda t: checks.missing_values(t, "glottocode", schemas.CATALOGUE_REQUIRED),
        "length_limits": lambda t: checks.overlong_values(t, "glottocode", schemas.CATALOGUE_LIMITS),
    }


def load_catalogue(store: TableStore, files: DataFrame) -> DataFrame:
    """Languoid files to the catalogue table, with quarantine, key report, cascade and CSV hand-off.

    files must be read from storage: what they were is remembered by the names of their data files."""
    entries, ini_rejects = C.shred_catalogue_sections(C.languoid_documents(files))
    candidates = _checkpointed(C.catalogue_candidates(entries))
    store.write_side("quarantine", "catalogue_rejects", C.catalogue_rejects(candidates, ini_rejects))
    store.write_side("reports", "catalogue_duplicate_keys", C.catalogue_duplicate_keys(candidates))
    store.replace("catalogue", C.passing_candidates(candidates), catalogue_checks())
    store.write_side("reports", "catalogue_input", _fingerprint(files))
    table = store.read("catalogue")
    write_csv(table, store.path("exports", "catalogue_csv"))
    return table


def _fingerprint(files: DataFrame) -> DataFrame:
    """One row that tells whether two reads of a table find the same data files.

    It needs their names, sizes and times only, so no column is read."""
    read = files.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return read.agg(F.count("*").alias("files"), F.sum(F.xxhash64(*read.columns).cast("decimal(38,0)")).alias("checksum"))


def catalogue_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole catalogue job over data_dir; returns the catalogue table as stored."""
    return load_catalogue(store_for(spark, data_dir), languoid_files(spark, data_dir))


def stored_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored catalogue, loading it first unless it was made from the files as they are now."""
    store = store_for(spark, data_dir)
    now = _fingerprint(languoid_files(spark, data_dir))
    if store.exists("catalogue"):
        try:
            made_from = spark.read.schema(now.schema).parquet(store.path("reports", "catalogue_input")).first()
        except AnalysisException:
            made_from = None
        if made_from == now.first():
            return store.read("catalogue")
    return catalogue_load_job(spark, data_dir)


def catalogue_csv_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue rows as CSV with header (overwriting) and return them read back as text."""
    store = store_for(spark, data_dir)
    path = store.path("exports", "catalogue_csv")
    write_csv(C.catalogue_rows_job(spark, data_dir), path)
    return read_csv_text(spark, path, schemas.CATALOGUE_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Speakers


SNAPSHOT_COLUMNS = ["ROL3", "PrimaryLanguageName", "PopulationPGAC"]


def write_people_snapshot(store: TableStore, pg: DataFrame) -> DataFrame:
    """Save the three fetched fields exactly as received, before any aggregation; return them read back."""
    path = store.path("exports", "people_groups_raw_csv")
    write_csv(pg.select(*SNAPSHOT_COLUMNS), path)
    return read_csv_text(store.spark, path, SNAPSHOT_COLUMNS)


def people_group_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_people_snapshot(store_for(spark, data_dir), people_groups(spark, data_dir))


def child_checks(catalogue: DataFrame, limits: dict) -> dict:
    return {
        "iso639_3_key": lambda t: checks.null_or_duplicate(t, "iso639_3"),
        "in_catalogue": lambda t: checks.orphan_rows(t, catalogue, "iso639_3"),
        "length_limits": lambda t: checks.overlong_values(t, "iso639_3", limits),
    }


def load_speakers(store: TableStore, pg: DataFrame, catalogue: DataFrame) -> DataFrame:
    keys = _checkpointed(iso_keys(catalogue))
    write_people_snapshot(store, pg)
    counts = S.speaker_counts(S.people_group_records(pg), keys)
    store.write_side("quarantine", "people_groups", S.people_group_quarantine(pg))
    store.replace("speakers", counts, child_checks(catalogue, schemas.SPEAKERS_LIMITS))
    table = store.read("speakers")
    write_csv(table, store.path("exports", "speakers_csv"))
    store.write_side("reports", "speaker_coverage", coverage(keys, table))
    return table


def speaker_counts_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole speaker job: keys from the stored catalogue, checked load of the speaker table."""
    store = store_for(spark, data_dir)
    return load_speakers(store, people_groups(spark, data_dir), stored_catalogue(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Enrichment


def load_enrichment(store: TableStore, pages: DataFrame, catalogue: DataFrame) -> DataFrame:
    keys = _checkpointed(iso_keys(catalogue))
    store.write_side("quarantine", "sparql_pages", P.page_rejects(pages))
    rows = E.enrichment_from_bindings(P.sparql_bindings(pages), keys)
    store.replace("enrichment", rows, child_checks(catalogue, schemas.ENRICHMENT_LIMITS))
    table = store.read("enrichment")
    write_csv(table, store.path("exports", "enrichment_csv"))
    store.write_side("reports", "enrichment_coverage", coverage(keys, table))
    return table


def load_graph_enrichment(store: TableStore, triples: DataFrame, labels: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Enrichment from the graph's own statements, for every code of its language entities.

    The rows replace the enrichment table if they pass its checks. If not, as with labels beyond the
    length limits, the table keeps its old rows, and the report enrichment_failures counts the bad ones.
    That is no error, unlike with saved responses: labels in the graph can have any length, and the
    computed rows are of use without the table.
    """
    keys = _checkpointed(iso_keys(catalogue))
    closure = graph.subclass_closure(store.spark, triples)
    entities = _checkpointed(graph.language_entities(triples, keys, closure))
    rows = _checkpointed(E.enrichment_from_graph(triples, labels, entities))
    result = store.replace("enrichment", rows, child_checks(catalogue, schemas.ENRICHMENT_LIMITS), raise_on_failure=False)
    store.write_side("reports", "enrichment_failures",
                     store.spark.createDataFrame(list(result.failures.items()), "check_name string, bad_rows bigint"))
    if result.replaced:
        write_csv(rows, store.path("exports", "enrichment_csv"))
        store.write_side("reports", "enrichment_coverage", coverage(keys, rows))
    return rows


def graph_enrichment_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_graph_enrichment(store_for(spark, data_dir), kg_triples(spark, data_dir), kg_labels(spark, data_dir),
                                 stored_catalogue(spark, data_dir))


def enrichment_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = store_for(spark, data_dir)
    return load_enrichment(store, sparql_pages(spark, data_dir), stored_catalogue(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Reports


def refresh_reports(store: TableStore, catalogue: DataFrame) -> DataFrame:
    """Publish both views and write the seven reports; the monitor is computed once and reused."""
    spark = store.spark
    R.language_countries(catalogue).createOrReplaceTempView(R.COUNTRY_VIEW)
    monitor = store.write_side("reports", "preservation_monitor",
                               R.preservation_monitor(spark.table(R.COUNTRY_VIEW)))
    monitor.createOrReplaceTempView(R.MONITOR_VIEW)
    for name, df in R.all_reports(catalogue, monitor).items():
        store.write_side("reports", name, df)
    return monitor


def reports_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = store_for(spark, data_dir)
    return refresh_reports(store, stored_catalogue(spark, data_dir))


def report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A report written by the last report refresh."""
    return spark.read.parquet(store_for(spark, data_dir).path("reports", name))


# ---------------------------------------------------------------------------------------------
# Cascade


def refresh_cascade(store: TableStore, files: DataFrame, pg: DataFrame, pages: DataFrame) -> DataFrame:
    """Catalogue, then speakers and enrichment against it, then reports; stop at the first failed check."""
    spark = store.spark
    for name in ("catalogue", "speakers", "enrichment"):
        store.ensure(name)
    counts = []
    catalogue = load_catalogue(store, files)
    counts.append(("catalogue", catalogue.count()))
    counts.append(("speakers", load_speakers(store, pg, catalogue).count()))
    counts.append(("enrichment", load_enrichment(store, pages, catalogue).count()))
    counts.append(("monitor", refresh_reports(store, catalogue).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def catalogue_refresh_cascade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_cascade(store_for(spark, data_dir), languoid_files(spark, data_dir),
                           people_groups(spark, data_dir), sparql_pages(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Incremental merge


DOC_SCHEMA = "glottocode string, path string, modified_at timestamp, body string"


def merge_documents(current: DataFrame, arrived: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new current documents, documents of the glottocodes that arrived)."""
    incoming = C.languoid_documents(arrived)
    merged = C.languoid_documents(current.select("path", "modified_at", "body").unionByName(
        incoming.select("path", "modified_at", "body")))
    touched = merged.join(incoming.select("glottocode"), "glottocode", "left_semi")
    return merged, touched


def upsert_catalogue(catalogue: DataFrame, touched_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace, insert or delete the catalogue rows of the touched glottocodes: (catalogue, ini rejects)."""
    entries, faults = C.shred_catalogue_sections(touched_docs)
    rejects = faults.join(touched_docs.select("glottocode", "path"), "glottocode").select("glottocode", "path", "reason")
    rows = C.passing_candidates(C.catalogue_candidates(entries))
    touched = touched_docs.select(F.col("glottocode").alias("_g"))
    kept = catalogue.join(touched, catalogue["glottocode"].eqNullSafe(touched["_g"]), "left_anti")
    return kept.unionByName(rows), rejects


def changed_files(files: DataFrame, documents: DataFrame) -> DataFrame:
    """The files that would replace a current document or add one, whatever their modification time."""
    known = documents.select("glottocode", F.struct("modified_at", "path", "body").alias("known"))
    coded = files.withColumn("glottocode", glottocode_of_path(F.col("path")))
    return (coded.join(known, coded["glottocode"].eqNullSafe(known["glottocode"]), "left")
            .where(F.col("known").isNull() | (F.struct("modified_at", "path", "body") > F.col("known"))).select(*files.columns))


def incremental_merge(spark: SparkSession, files: DataFrame, cuts: Sequence[dt.datetime], root: str) -> DataFrame:
    """Merge files run by run, each taking the files modified since the last run and up to the next cut.

    The high-water mark is stored with each committed run, so a later call continues from it, and a
    restarted one redoes the interrupted run from the same rows. Files that arrive late, with a
    modification time below the mark, are merged first.
    """
    docs_t = VersionedTable(spark, f"{root}/documents", _schema(DOC_SCHEMA))
    cat_t = VersionedTable(spark, f"{root}/catalogue", schemas.CATALOGUE)
    done, mark = cat_t.latest_version(), cat_t.mark()
    run = 0 if done is None else done + 1
    # Spark returns stored times in local time without a zone
    cuts = [cut.astimezone().replace(tzinfo=None) if cut.tzinfo else cut for cut in cuts]
    cuts = [cut for cut in cuts if mark is None or cut > mark]
    windows = list(zip([mark, *cuts], cuts))
    if mark is not None:
        windows.insert(0, (None, mark))
    for low, high in windows:
        arrived = files.where(F.col("modified_at") <= F.lit(high))
        if low is not None:
            arrived = arrived.where(F.col("modified_at") > F.lit(low))
        documents = docs_t.read(below=run)
        arrived = _checkpointed(changed_files(arrived, documents))
        if arrived.isEmpty() and high == mark:
            continue
        merged, touched = merge_documents(documents, arrived)
        touched = _checkpointed(touched)
        catalogue, rejects = upsert_catalogue(cat_t.read(below=run), touched)
        rejects.write.mode("overwrite").parquet(f"{root}/quarantine/run={run}")
        docs_t.commit(run, merged)
        cat_t.commit(run, catalogue, mark=high)
        run += 1
    return cat_t.read()


def _schema(ddl: str):
    from pyspark.sql.types import _parse_datatype_string
    return _parse_datatype_string(ddl)


def default_cuts(files: DataFrame, runs: int = 4) -> list[dt.datetime]:
    """`runs` equal-width cut times over the files' modification times, the last at the greatest."""
    row = files.agg(F.min("modified_at").alias("lo"), F.max("modified_at").alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return []
    step = (hi - lo) / runs
    return [lo + step * (i + 1) for i in range(runs - 1)] + [hi]


def catalogue_incremental_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    files = languoid_files(spark, data_dir)
    root = job_dir(spark, data_dir, "incremental_merge")
    return incremental_merge(spark, files, default_cuts(files), root)


__all__ = ["CheckFailed"]
