import random

import pytest
from pyspark.sql import functions as F

from lexiscope import schemas
from lexiscope.operators.keys import iso_keys
from lexiscope.plans import catalogue as C
from lexiscope.plans import imputation as I
from lexiscope.plans import matching as M
from lexiscope.plans import profile as PR
from lexiscope.plans import speakers as S
from tests.conftest import data_dir


def test_name_matching_keeps_every_loose_record_and_is_precise(spark):
    d = data_dir("sf0.01")
    rec = S.people_group_records_job(spark, d)
    cat = C.catalogue_rows_job(spark, d)
    keys = iso_keys(cat)
    out = M.name_to_code_matching(rec, keys, cat)
    loose = rec.join(keys.select(F.col("iso639_3").alias("code")), "code", "left_anti")
    assert out.count() == loose.count()
    assert out.where((F.col("match") == "name") != F.col("matched_iso639_3").isNotNull()).count() == 0
    # held out: hide the codes of well-coded records on odd pages and match them by name
    coded = rec.join(keys.select(F.col("iso639_3").alias("code")), "code", "left_semi")
    train = coded.where(F.col("page_no") % 2 == 0)
    test = coded.where(F.col("page_no") % 2 == 1)
    index = M.name_index(cat, train)
    hit = (test.withColumn("name_key", M.normalize_name(F.col("language_name"))).join(index, "name_key")
           .where(F.col("n_codes") == 1))
    assert hit.agg(F.avg((F.col("iso639_3") == F.col("code")).cast("double"))).first()[0] >= 0.95


def test_speaker_count_estimates(spark):
    base = dict(name="n", level="language", countries="A", latitude=None, longitude=None, wd_qid="", wd_label="",
                egids_status="", writing_systems="", language_family="", language_name=None)
    # made-up profile rows: (glottocode, macroareas, status, speaker_count)
    items = [("g1", "Africa", "threatened", 10), ("g2", "Africa", "threatened", 30), ("g3", "Africa", "threatened", None),
             ("g4", "Eurasia", "threatened", None), ("g5", "Eurasia", "extinct", None), ("g6", "Africa", "extinct", 100)]
    rows = [dict(base, glottocode=g, macroareas=m, status=s, speaker_count=c, iso639_3=g[:3] + "x") for g, m, s, c in items]
    cols = schemas.CATALOGUE_COLUMNS + PR.PROFILE_EXTRA
    ddl = ", ".join(f"{c} {'double' if c in ('latitude', 'longitude') else 'bigint' if c == 'speaker_count' else 'string'}"
                    for c in cols)
    profile = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], ddl)
    got = {r.glottocode: (r.estimated_speakers, r.basis) for r in I.speaker_count_imputation(profile).collect()}
    assert got["g1"] == (10, "observed")
    assert got["g3"] == (10, "macroarea_status")
    assert got["g4"] == (10, "status")
    assert got["g5"] == (100, "status")


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_status_predictions_beat_the_most_frequent_status(spark, name):
    profile = PR.profile_job(spark, data_dir(name)).cache()
    predicted = I.status_imputation(profile)
    assert predicted.count() == profile.count()
    assert {r[0] for r in predicted.select("predicted_status").distinct().collect()} <= set(schemas.STATUSES)
    known = [r.glottocode for r in profile.where(F.col("status").isin(*schemas.STATUSES)).collect()]
    quality = {r.split: r for r in I.status_model_quality(profile).collect()}
    assert quality["all"].scored_rows == len(known) >= 200
    assert quality["all"].accuracy >= quality["all"].majority_share + 0.02
    assert {s: r.scored_rows for s, r in quality.items() if s != "all"} == {f"ending_{d}": sum(g[-1] == d for g in known) for d in {g[-1] for g in known}}


def test_statuses_of_a_fold_dont_change_its_predictions(spark):
    chance = random.Random(3)
    rows = [(f"lang{i:04}", chance.choice(["Africa", "Eurasia", None]), chance.choice([*schemas.STATUSES, None, "odd"])) for i in range(400)]
    schema = "glottocode string, macroareas string, status string"

    def predictions(rows):
        return {r[0]: r[1:] for r in I.status_imputation(spark.createDataFrame(rows, schema)).collect()}

    before = predictions(rows)
    fold = [i for i, r in enumerate(rows) if r[0].endswith("3") and r[2] in schemas.STATUSES]
    statuses = [rows[i][2] for i in fold]
    for i, status in zip(fold, sorted(statuses)):
        rows[i] = (*rows[i][:2], status)
    after = predictions(rows)
    assert sorted(statuses) != statuses
    assert all(before[rows[i][0]] == after[rows[i][0]] for i in fold)
    assert predictions([("aaaa1111", None, None)]) == {"aaaa1111": ("extinct", False)}
