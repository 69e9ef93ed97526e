"""Streaming catalogue: languoid files arrive in any order and the catalogue table is upserted.

State per glottocode is its current file (the greatest (modified_at, path, body)), kept by a
streaming max aggregate, so an older file arriving later never wins. Each micro-batch hands the
glottocodes whose current file changed to foreachBatch, which recomputes their catalogue rows and
upserts them (replace, insert, or delete when the new current file yields no row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiscope import schemas
from lexiscope.functions import glottocode_of_path
from lexiscope.plans.refresh import upsert_catalogue
from lexiscope.session import job_dir
from lexiscope.sinks.tables import VersionedTable
from lexiscope.streaming.common import file_stream, run_until_caught_up


def current_files(stream: DataFrame) -> DataFrame:
    # dealt out first, as the pick sorts the bodies
    picked = (stream.repartition("path", "modified_at")
              .select(glottocode_of_path(F.col("path")).alias("glottocode"),
                      F.struct("modified_at", "path", "body").alias("f"))
              .groupBy("glottocode").agg(F.max("f").alias("f")))
    return picked.select("glottocode", "f.path", "f.modified_at", "f.body")


def ingest(spark: SparkSession, source_folder: str, root: str, max_files: int | None = None) -> DataFrame:
    """Run the stream over what is available and return the catalogue table."""
    table = VersionedTable(spark, f"{root}/catalogue", schemas.CATALOGUE)

    def upsert(changed: DataFrame, batch_id: int) -> None:
        catalogue, rejects = upsert_catalogue(table.read(below=batch_id), changed)
        rejects.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        table.commit(batch_id, catalogue)

    stream = file_stream(spark, source_folder, "languoid_files", max_files=max_files)
    run_until_caught_up(current_files(stream), upsert, f"{root}/_progress")
    return table.read()


def catalogue_stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest(spark, data_dir, job_dir(spark, data_dir, "catalogue_stream"))
