import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from lexiscope import schemas
from lexiscope.plans import speakers as S


def pg_rows(spark, rows):
    """Made-up people-group rows: (PeopleID3, ROL3, PrimaryLanguageName, PopulationPGAC, page_no, pos, fetched_at)."""
    full = [(pid, "XX", "grp", rol, name, pop, page, pos, ts) for pid, rol, name, pop, page, pos, ts in rows]
    return spark.createDataFrame(full, schemas.PEOPLE_GROUPS)


T0 = dt.datetime(2025, 1, 1, 0, 0)


def keys(spark, *codes):
    return spark.createDataFrame([(c,) for c in codes], "iso639_3 string")


def test_speaker_count_example(spark):
    pg = pg_rows(spark, [(1, " ABC ", "B", "10.6", 0, 0, T0), (2, "abc", "A", "5.6", 0, 1, T0),
                         (3, "abc", None, "n/a", 0, 2, T0), (4, "zzz", "Z", "9", 0, 3, T0)])
    got = S.speaker_counts(S.people_group_records(pg), keys(spark, "abc")).collect()
    assert [(r.iso639_3, r.language_name, r.speaker_count) for r in got] == [("abc", "A", 16)]


def test_all_null_names_keep_the_row_and_negative_sums_truncate_toward_zero(spark):
    pg = pg_rows(spark, [(1, "abc", None, "-10.7", 0, 0, T0), (2, "abc", None, "3", 0, 1, T0)])
    got = S.speaker_counts(S.people_group_records(pg), keys(spark, "abc")).first()
    assert (got.language_name, got.speaker_count) == (None, -7)


def test_quarantine_reasons(spark):
    pg = pg_rows(spark, [(1, None, "A", "1,200", 0, 0, T0), (2, "ab", "A", "5", 0, 1, T0),
                         (3, " abc ", "A", "", 0, 2, T0), (4, "abc", "A", None, 0, 3, T0)])
    got = sorted((r.PeopleID3, r.reason, r.raw) for r in S.people_group_quarantine(pg).collect())
    assert got == [(1, "bad_code", None), (1, "bad_population", "1,200"), (2, "bad_code", "ab")]


def test_latest_record_tie_breaks(spark):
    later = T0 + dt.timedelta(days=3)
    pg = pg_rows(spark, [(1, "abc", "A", "1", 0, 0, T0), (1, "abc", "A", "2", 5, 0, later),
                         (2, "abc", "A", "1", 1, 0, T0), (2, "abc", "A", "2", 2, 0, T0),
                         (3, "abc", None, "1", 1, 0, T0), (3, "abc", "B", "1", 1, 0, T0)])
    got = {r.PeopleID3: (r.PopulationPGAC, r.page_no, r.PrimaryLanguageName)
           for r in S.people_group_latest(pg).collect()}
    assert got == {1: ("2", 5, "A"), 2: ("2", 2, "A"), 3: ("1", 1, "B")}


def test_unmatched_codes_include_null_as_one_row(spark):
    pg = pg_rows(spark, [(1, None, "A", "1", 0, 0, T0), (2, None, "A", "2", 0, 1, T0),
                         (3, "ABC", "A", "3", 0, 2, T0), (4, "xx1", "A", "4", 0, 3, T0)])
    got = sorted(((r.code, r.records, r.population, r.well_formed)
                  for r in S.unmatched_people_codes(S.people_group_records(pg), keys(spark, "abc")).collect()),
                 key=lambda t: (t[0] is not None, t[0]))
    assert got == [(None, 2, 3, False), ("xx1", 1, 4, False)]


def test_top_codes_bounds(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"c{i % 97:02d}", "A", "1", i // 100, i % 100, T0) for i in range(3000)]
    pg = pg_rows(spark, rows)
    got = {r.code: r.approx_records for r in S.top_codes(S.people_group_records(pg), 0.01).collect()}
    assert got["hot"] == 1000
    exact = S.people_group_records(pg).groupBy("code").count()
    for r in exact.collect():
        if r["count"] >= 30:
            assert r.code in got
        if r["count"] < 27:
            assert r.code not in got


def test_quantiles_lie_in_rank_window(spark):
    rows = [(i, "abc", "A", str(i), i // 100, i % 100, T0) for i in range(1, 1001)]
    got = S.population_quantiles_approx(S.people_group_records(pg_rows(spark, rows)), keys(spark, "abc")).first()
    assert got.records == 1000
    assert abs(got.p50 - 500) <= 10 and abs(got.p90 - 900) <= 10


def test_distinct_codes_scope_rows(spark):
    pg = pg_rows(spark, [(i, f"c{i % 50:02d}", "A", "1", 0, i % 100, T0) for i in range(500)])
    pg = pg.withColumn("ROG3", F.when(F.col("PeopleID3") % 2 == 0, "AA").otherwise(None))
    got = {(r.scope, r.country_code): r.approx_codes for r in S.distinct_codes_approx(pg).collect()}
    assert set(got) == {("all", None), ("country", "AA"), ("country", None)}
    assert abs(got[("all", None)] - 50) <= 2


def brute_refetch_changes(rows):
    """Plain-Python statement of the refetch check over pg_rows-style tuples."""
    def pop(t):
        t = (t or "").strip()
        return Decimal(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", t) else Decimal(0)

    groups = {}
    for pid, rol, _, p, page, pos, ts in rows:
        if pid is not None and ts is not None:
            groups.setdefault(pid, []).append((ts, page, pos, pop(p), rol.strip().lower()))
    out = {}
    for pid, recs in groups.items():
        recs.sort()
        pops = {r[3] for r in recs}
        if recs[0][0] < recs[-1][0] and len(pops) > 1:
            out[pid] = (recs[-1][4], len(recs), recs[0][3], recs[-1][3], min(pops), max(pops),
                        recs[-1][3] - recs[0][3])
    return out


def test_refetch_changes_match_brute_force(spark):
    t1, t2, t3 = T0 + dt.timedelta(days=3), T0 + dt.timedelta(days=5), T0 + dt.timedelta(days=9)
    rows = [(1, "abc", "A", "10", 0, 0, T0), (1, "abc", "A", "12", 7, 0, t1),            # changed on refetch
            (2, "abd", "B", "5", 0, 1, T0), (2, "abd", "B", " 5 ", 7, 1, t1),            # same value, padded
            (3, "abe", "C", "4", 0, 2, T0), (3, "abe", "C", "9", 0, 3, T0),              # two values, one fetch
            (4, "ABF", "D", "7", 0, 4, T0), (4, "abf", "D", "8", 7, 4, t1), (4, "abf", "D", "7", 9, 4, t3),
            (5, "abg", "E", "n/a", 0, 5, T0), (5, "abg", "E", "1,000", 7, 5, t2),        # both unparsable: 0
            (6, "abh", "F", "3", 0, 6, None), (6, "abh", "F", "6", 7, 6, t1),            # no fetch time
            (None, "abi", "G", "1", 0, 7, T0), (None, "abi", "G", "2", 7, 7, t1),        # no group id
            (7, "abj", "H", "2", 0, 8, T0), (7, "abj", "H", "2", 0, 8, T0), (7, "abj", "H", "-2", 7, 8, t2)]
    got = {r.PeopleID3: (r.iso639_3, r.fetches, r.first_population, r.last_population, r.low_population,
                         r.high_population, r.change)
           for r in S.population_refetch_changes(pg_rows(spark, rows)).collect()}
    expected = brute_refetch_changes(rows)
    assert set(expected) == {1, 4, 7}
    assert got == expected
    assert got[4][-1] == 0
