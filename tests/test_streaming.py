import os

from pyspark.sql import Window, functions as F

from lexiscope.plans import catalogue as C
from lexiscope.plans import enrichment as E
from lexiscope.sources.tables import languoid_files, sparql_pages
from lexiscope.streaming import catalogue_stream, enrichment_stream
from tests.conftest import data_dir, rows


def write_chunks(df, folder, table, order_col, chunks, descending=True):
    """Write df as `chunks` files, one write each, newest rows first, so later files hold older rows."""
    path = os.path.join(folder, table)
    order = [F.desc(order_col) if descending else F.col(order_col)] + [F.col(c) for c in df.columns]
    ranked = df.withColumn("_b", F.ntile(chunks).over(Window.orderBy(*order))).checkpoint(eager=True)
    for b in range(1, chunks + 1):
        ranked.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(path)
    return path


def test_catalogue_stream_equals_batch_with_late_files_and_restart(spark, out_dir):
    d = data_dir("sf0.01")
    files = languoid_files(spark, d)
    src = os.path.join(out_dir, "src")
    first = files.where(F.col("modified_at") > "2026-01-01")
    second = files.where(F.col("modified_at") <= "2026-01-01")
    write_chunks(first, src, "languoid_files", "modified_at", 3)
    root = os.path.join(out_dir, "state")
    catalogue_stream.ingest(spark, os.path.join(src, "languoid_files"), root, max_files=1)
    write_chunks(second, src, "languoid_files", "modified_at", 2)
    result = catalogue_stream.ingest(spark, os.path.join(src, "languoid_files"), root, max_files=1)
    assert rows(result) == rows(C.catalogue_rows_job(spark, d))
    again = catalogue_stream.ingest(spark, os.path.join(src, "languoid_files"), root, max_files=1)
    assert rows(again) == rows(result)


def test_enrichment_stream_equals_batch(spark, out_dir):
    d = data_dir("sf0.01")
    pages = sparql_pages(spark, d)
    src = os.path.join(out_dir, "src")
    write_chunks(pages, src, "sparql_pages", "fetched_at", 3)
    keys = C.iso_keys_job(spark, d).checkpoint(eager=True)
    root = os.path.join(out_dir, "state")
    result = enrichment_stream.enrichment_page_stream(spark, os.path.join(src, "sparql_pages"), keys, root, max_files=1)
    assert rows(result) == rows(E.enrichment_rows_job(spark, d))
