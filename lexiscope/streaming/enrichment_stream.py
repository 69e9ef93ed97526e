"""Streaming enrichment: saved lookup responses arrive in any order; each batch keeps its newest good page.

Unusable responses are quarantined as they arrive. State per batch_no is the good page with the
greatest (fetched_at, page_id), body included, so an older response arriving later never replaces
it. The table of current pages is upserted per micro-batch, and the enrichment rows are the batch
job's fold over the current pages' bindings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiscope.plans.enrichment import enrichment_from_bindings
from lexiscope.session import checkpoint_dir, job_dir
from lexiscope.sinks.tables import VersionedTable
from lexiscope.sources import pages as P
from lexiscope.streaming.common import file_stream, run_until_caught_up

CURRENT = "batch_no bigint, page_id bigint, fetched_at timestamp, body string"


def _schema(ddl: str):
    from pyspark.sql.types import _parse_datatype_string
    return _parse_datatype_string(ddl)


def enrichment_page_stream(spark: SparkSession, source_folder: str, keys: DataFrame, root: str,
                           max_files: int | None = None) -> DataFrame:
    table = VersionedTable(spark, f"{root}/current_pages", _schema(CURRENT))
    pages = file_stream(spark, source_folder, "sparql_pages", max_files=max_files)
    classified = P.judged_pages(pages)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("reason").isNotNull()).select("page_id", "batch_no", "reason") \
            .write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        good = batch.where(F.col("reason").isNull())
        best = (good.groupBy("batch_no").agg(F.max(F.struct("fetched_at", "page_id", "body")).alias("b"))
                .select("batch_no", "b.page_id", "b.fetched_at", "b.body"))
        old = table.read(below=batch_id)
        both = old.unionByName(best)
        merged = (both.groupBy("batch_no").agg(F.max(F.struct("fetched_at", "page_id", "body")).alias("b"))
                  .select("batch_no", "b.page_id", "b.fetched_at", "b.body"))
        table.commit(batch_id, merged)

    run_until_caught_up(classified, handle, f"{root}/_progress", output_mode="append")
    current = table.read()
    return enrichment_from_bindings(P.page_bindings(current.select("page_id", "batch_no", "body")).drop("page_id"), keys)


def enrichment_page_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from lexiscope.plans.catalogue import iso_keys_job
    checkpoint_dir(spark)
    keys = iso_keys_job(spark, data_dir).checkpoint(eager=True)
    return enrichment_page_stream(spark, data_dir, keys, job_dir(spark, data_dir, "enrichment_stream"))
