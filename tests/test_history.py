import datetime as dt
import os

import duckdb

from lexiscope.plans import profile
from lexiscope.plans.sql import load
from tests.conftest import data_dir, rows

CUT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_profile_after_every_timestamp_is_the_current_profile(spark):
    folder = data_dir("sf0.01")
    late = profile.profile_as_of_job(spark, folder, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc))
    current = profile.profile_job(spark, folder)
    assert rows(late.drop("as_of")) == rows(current)


def test_profile_before_every_timestamp_is_empty(spark):
    early = profile.profile_as_of_job(spark, data_dir("odd"), dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))
    assert early.count() == 0


def test_profile_as_of_counts_only_what_existed_at_the_cut(spark):
    folder = data_dir("sf0.01")
    got = profile.profile_as_of_job(spark, folder, CUT)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["languoid_files", "people_groups"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    con.execute("CREATE VIEW records AS " + load("people_group_records"))
    codes = sorted({r.iso639_3 for r in got.select("iso639_3").collect()})
    con.execute("CREATE TABLE keys AS SELECT unnest(?::VARCHAR[]) AS code", [codes])
    expected = dict(con.execute(
        "SELECT code, CAST(trunc(sum(population)) AS BIGINT) FROM records JOIN keys USING (code) "
        "WHERE fetched_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY code").fetchall())
    speakers = {r.iso639_3: r.speaker_count for r in got.where("speaker_count IS NOT NULL").collect()}
    assert speakers == expected
    old_enough = {r[0] for r in con.execute(
        "SELECT DISTINCT regexp_extract(path, '([^/]+)/md\\.ini$', 1) FROM languoid_files "
        "WHERE modified_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'").fetchall()}
    glottocodes = {r.glottocode for r in got.select("glottocode").collect()}
    assert glottocodes and glottocodes <= old_enough
    assert {r.as_of for r in got.select("as_of").distinct().collect()} == {CUT.replace(tzinfo=None)}
