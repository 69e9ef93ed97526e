import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lexiscope import schemas
from lexiscope.plans import catalogue as C
from lexiscope.plans import refresh
from lexiscope.sinks.csv import read_csv_text, write_csv
from lexiscope.sources.tables import  languoid_files
from tests.conftest import data_dir, rows


def test_csv_round_trip_keeps_null_empty_and_special_text(spark, out_dir):
    # made-up rows with the characters CSV must quote
    df = spark.createDataFrame([("a", None, 1.5), ("", 'q"t, x', None), ("line\nbreak", " pad ", 29.99826)],
                               "s string, t string, d double")
    write_csv(df, os.path.join(out_dir, "x"))
    write_csv(df, os.path.join(out_dir, "x"))
    back = read_csv_text(spark, os.path.join(out_dir, "x"), ["s", "t", "d"])
    assert rows(back) == rows(df.select("s", "t", F.col("d").cast("string").alias("d")))


def test_csv_export_query_returns_the_catalogue_as_text(spark):
    d = data_dir("sf0.001")
    back = refresh.catalogue_csv_export_job(spark, d)
    cat = C.catalogue_rows_job(spark, d)
    as_text = cat.select(*[F.col(c).cast("string").alias(c) for c in schemas.CATALOGUE_COLUMNS])
    assert rows(back) == rows(as_text)


@pytest.mark.parametrize("cuts", [
    ["2025-03-01", "2025-09-01", "2026-02-01", "2026-06-01", "2027-02-01"],
    ["2025-12-31", "2027-02-01"],
    ["2027-02-01"],
])
def test_incremental_merge_equals_full_load(spark, out_dir, cuts):
    d = data_dir("sf0.01")
    files = languoid_files(spark, d)
    times = [dt.datetime.fromisoformat(c).replace(tzinfo=dt.timezone.utc) for c in cuts]
    got = refresh.incremental_merge(spark, files, times, os.path.join(out_dir, "m"))
    assert rows(got) == rows(C.catalogue_rows_job(spark, d))


def test_incremental_merge_resumes_after_a_stop(spark, out_dir):
    d = data_dir("odd")
    files = languoid_files(spark, d)
    cuts = [dt.datetime(2025, m, 1, tzinfo=dt.timezone.utc) for m in (4, 8, 12)] + \
           [dt.datetime(2027, 2, 1, tzinfo=dt.timezone.utc)]
    root = os.path.join(out_dir, "m")
    refresh.incremental_merge(spark, files, cuts[:2], root)
    got = refresh.incremental_merge(spark, files, cuts, root)
    assert rows(got) == rows(C.catalogue_rows_job(spark, d))
