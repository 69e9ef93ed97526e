import datetime as dt

import pytest

from lexiscope.plans import catalogue as C
from lexiscope.plans import history as H
from lexiscope.plans import reports as R
from lexiscope.sources.tables import languoid_files
from tests import brute_force as B
from tests.conftest import data_dir, rows, sort_key
from tests.test_catalogue import load_files

SCHEMA = "path string, modified_at timestamp, body string"


def day(n):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=n)


def file(code, n, status, folder="languoids/tree"):
    """A metadata file that is made up for the test; without a status it isn't a language."""
    level = "language" if status else "dialect"
    return f"{folder}/{code}/md.ini", day(n), f"[core]\nname = {code}\nlevel = {level}\niso639-3 = abc\ncountries = X\n  Y\n[endangerment]\nstatus = {status}\n"


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_history_gives_the_catalogue_of_any_time(spark, name):
    files = load_files(name)
    history = H.catalogue_history(languoid_files(spark, data_dir(name))).cache()
    times = sorted({m for _, m, _ in files})
    for time in [times[0], times[len(times) // 3], times[len(times) // 2], times[-1]]:
        expected = sorted(B.catalogue([f for f in files if f[1] <= time]), key=sort_key)
        assert rows(H.catalogue_as_of(history, time)) == expected
    assert rows(history.where("valid_to is null").select(*B.CATALOGUE_COLUMNS)) == rows(C.catalogue_rows_job(spark, data_dir(name)))


def test_history_merges_equal_neighbours_and_ends_with_a_missing_row(spark):
    files = [file("aaaa1111", 0, "threatened"), file("aaaa1111", 1, "threatened", "languoids/tree/moved"), file("aaaa1111", 2, "extinct"),
             file("aaaa1111", 3, None), file("aaaa1111", 5, "threatened"), file("aaaa1111", 5, "threatened"),
             file("bbbb1111", 4, None), file("bbbb1111", 6, "moribund")]
    found = H.catalogue_history(spark.createDataFrame(files, SCHEMA)).select("glottocode", "status", "valid_from", "valid_to")
    assert rows(found) == [("aaaa1111", "extinct", day(2), day(3)), ("aaaa1111", "threatened", day(0), day(2)),
                           ("aaaa1111", "threatened", day(5), None), ("bbbb1111", "moribund", day(6), None)]


def test_trend_equals_the_monitor_of_every_month(spark):
    files = [file("aaaa1111", 0, "not endangered"), file("bbbb1111", 40, "extinct"), file("aaaa1111", 100, "threatened"),
             file("aaaa1111", 160, None), file("bbbb1111", 161, None), file("cccc1111", 200, "not endangered")]
    expected, before = [], {}
    for month in range(1, 8):
        end = dt.datetime(2025, month + 1, 1)
        current = C.catalogue_from_files(spark.createDataFrame([f for f in files if f[1] < end], SCHEMA))
        monitor = {r["country"]: r for r in R.preservation_monitor(R.language_countries(current)).collect()}
        for country, r in monitor.items():
            share = r["preservation_coefficient"]
            expected.append((dt.date(2025, month, 1), country, r["extinct"], r["languages_in_total"], share,
                             round(share - before[country], 3) if country in before else None))
        before = {country: r["preservation_coefficient"] for country, r in monitor.items()}
    assert rows(H.preservation_trend(spark.createDataFrame(files, SCHEMA))) == sorted(expected)


def test_trend_ends_with_the_current_monitor(spark):
    folder = data_dir("sf0.01")
    trend = H.preservation_trend_job(spark, folder).cache()
    last = max(r["month"] for r in trend.select("month").distinct().collect())
    columns = ["country", "extinct", "languages_in_total", "preservation_coefficient"]
    assert rows(trend.where(trend["month"] == last), columns) == rows(R.preservation_monitor_job(spark, folder), columns)


def test_no_files(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert H.catalogue_history(none).count() == 0
    assert H.preservation_trend(none).count() == 0
