import os

import pyarrow.parquet as pq
import pytest

from lexiscope.plans import catalogue as C
from lexiscope.plans import reports as R
from tests import brute_force as B
from tests.conftest import data_dir, rows, sort_key

SETS = ["sf0.001", "sf0.01", "odd"]


def load_files(name):
    t = pq.read_table(os.path.join(data_dir(name), "languoid_files.parquet"), columns=["path", "modified_at", "body"])
    return list(zip(*[t.column(c).to_pylist() for c in ["path", "modified_at", "body"]]))


@pytest.mark.parametrize("name", SETS)
def test_current_documents_match_brute_force(spark, name):
    files = load_files(name)
    expected = sorted(((g, p, m, b) for g, (p, m, b) in B.current_documents(files).items()), key=sort_key)
    got = rows(C.languoid_documents_job(spark, data_dir(name)), ["glottocode", "path", "modified_at", "body"])
    assert len(got) == len(expected)
    assert [(g, p, b) for g, p, _, b in got] == [(g, p, b) for g, p, _, b in expected]


@pytest.mark.parametrize("name", SETS)
def test_ini_shredding_matches_brute_force(spark, name):
    docs = B.current_documents(load_files(name))
    exp_entries, exp_rejects = [], []
    for g, (p, m, b) in docs.items():
        entries, fault = B.parse(b)
        if fault:
            exp_rejects.append((g, p, fault))
        else:
            exp_entries.extend((g, s, k, v) for s, k, v in entries)
    got_entries = rows(C.ini_entries_job(spark, data_dir(name)), ["glottocode", "section", "key", "value"])
    got_rejects = rows(C.ini_rejects_job(spark, data_dir(name)), ["glottocode", "path", "reason"])
    assert got_rejects == sorted(exp_rejects, key=sort_key)
    assert got_entries == sorted(exp_entries, key=sort_key)


@pytest.mark.parametrize("name", SETS)
def test_catalogue_matches_brute_force(spark, name):
    expected = sorted(B.catalogue(load_files(name)), key=sort_key)
    got = rows(C.catalogue_rows_job(spark, data_dir(name)), B.CATALOGUE_COLUMNS)
    assert got == expected


@pytest.mark.parametrize("name", SETS)
def test_rejects_cover_exactly_the_failed_candidates(spark, name):
    cands = B.candidates(B.current_documents(load_files(name)))
    expected = {(g, r) for g, c in cands.items() for r in B.faults(c)}
    got = C.catalogue_rejects_job(spark, data_dir(name))
    got_set = {(r.glottocode, r.reason) for r in got.collect() if not r.reason.startswith("ini:")}
    assert got_set == expected
    assert got.count() == got.distinct().count()


def test_reports_match_brute_force(spark):
    name = "odd"
    cat = B.catalogue(load_files(name))
    status = {}
    for row in cat:
        status[row[8]] = status.get(row[8], 0) + 1
    got = {r.status: r.languages for r in R.status_counts_job(spark, data_dir(name)).collect()}
    assert got == status
    assert R.language_count_job(spark, data_dir(name)).first().languages == len(cat)
    countries = []
    for row in cat:
        if row[3] != "":
            for piece in row[3].split(","):
                countries.append((piece.strip(" "), row[8]))
    monitor = {}
    for c, s in countries:
        m = monitor.setdefault(c, [0, 0])
        m[1] += 1
        m[0] += s == "not endangered"
    got = {r.country: (r.not_endangered, r.languages_in_total, r.preservation_coefficient)
           for r in R.preservation_monitor_job(spark, data_dir(name)).collect()}
    assert got == {c: (n, t, B.round_half_up(n, t)) for c, (n, t) in monitor.items()}


def test_rankings_are_total_orders(spark):
    d = data_dir("sf0.01")
    best = R.best_preserved_countries_job(spark, d).orderBy("rank").collect()
    keys = [(-r.preservation_coefficient, -r.languages_in_total, r.country) for r in best]
    assert keys == sorted(keys)
    assert [r.rank for r in best] == list(range(1, len(best) + 1))
    ext = R.extinction_ranking_job(spark, d).orderBy("rank").collect()
    assert [(-r.extinction_coefficient, -r.languages_in_total, r.country) for r in ext] == sorted(
        (-r.extinction_coefficient, -r.languages_in_total, r.country) for r in ext)


def test_preview_is_first_ten_by_code(spark):
    d = data_dir("sf0.01")
    cat = C.catalogue_rows_job(spark, d).orderBy("iso639_3", "glottocode").limit(10).collect()
    prev = C.catalogue_preview_job(spark, d).orderBy("rank").collect()
    assert [r.glottocode for r in prev] == [r.glottocode for r in cat]
    assert [r.rank for r in prev] == list(range(1, 11))


def test_grid_endangerment_matches_brute_force(spark):
    import math
    cat = B.catalogue(load_files("sf0.01"))
    cells = {}
    for row in cat:
        lat, lon, status = row[5], row[6], row[8]
        if lat is None or lon is None:
            continue
        c = cells.setdefault((math.floor(lat / 10) * 10, math.floor(lon / 10) * 10), [0, 0, 0])
        c[0] += 1
        c[1] += status is not None and status != "not endangered"
        c[2] += status == "extinct"
    got = {(r.lat_cell, r.lon_cell): (r.languages, r.endangered, r.extinct, r.endangerment_coefficient)
           for r in R.grid_endangerment_job(spark, data_dir("sf0.01")).collect()}
    assert got == {k: (n, e, x, B.round_half_up(e, n)) for k, (n, e, x) in cells.items()}


def test_sql_over_registered_views_matches_the_reports(spark):
    catalogue = C.catalogue_rows_job(spark, data_dir("sf0.01"))
    monitor = R.register_views(spark, catalogue)
    by_sql = spark.sql(f"""
        SELECT country, languages_in_total, preservation_coefficient FROM {R.MONITOR_VIEW}
        ORDER BY preservation_coefficient DESC, languages_in_total DESC, country""").collect()
    best = R.best_preserved_countries(monitor).orderBy("rank").collect()
    assert [tuple(r) for r in by_sql] == [(r.country, r.languages_in_total, r.preservation_coefficient) for r in best]
    per_country = spark.sql(f"SELECT country, count(*) AS n FROM {R.COUNTRY_VIEW} GROUP BY country").collect()
    assert sorted(tuple(r) for r in per_country) == sorted(
        (r.country, r.languages_in_total) for r in R.richest_countries(monitor).collect())
