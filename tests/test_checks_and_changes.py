import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from lexiscope.plans import catalogue as C
from lexiscope.plans import enrichment as E
from lexiscope.plans import refresh
from lexiscope.plans import speakers as S
from tests import brute_force as B
from tests.conftest import data_dir, rows, sort_key
from tests.test_catalogue import load_files
from tests.test_names import load


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_values_that_are_not_numbers(spark, name):
    expected = [("catalogue", g, c, d[f"{c}_text"]) for g, d in B.candidates(B.current_documents(load_files(name))).items()
                for c in ("latitude", "longitude") if d[f"{c}_text"] is not None and not B.NUMBER.fullmatch(d[f"{c}_text"])]
    expected += [("people_groups", str(i), "PopulationPGAC", p) for i, p in load(name, "people_groups", ["PeopleID3", "PopulationPGAC"])
                 if p and p.strip() and not B.NUMBER.fullmatch(p.strip())]
    assert rows(S.uncastable_values_job(spark, data_dir(name))) == sorted(expected, key=sort_key)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_status_transitions(spark, name):
    files = load_files(name)
    cut = dt.datetime(2026, 1, 1, tzinfo=files[0][1].tzinfo)
    old, new = ({r[0]: r[8] for r in B.catalogue(part)} for part in ([f for f in files if f[1] <= cut], files))
    changes = Counter((old.get(g, C.ABSENT), new.get(g, C.ABSENT)) for g in old.keys() | new.keys()
                      if g not in old or g not in new or old[g] != new[g])
    assert rows(C.status_transitions_job(spark, data_dir(name))) == sorted(((*k, n) for k, n in changes.items()), key=sort_key)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_snapshot_keeps_the_records_as_received(spark, name):
    columns = ["ROL3", "PrimaryLanguageName", "PopulationPGAC"]
    assert rows(refresh.people_group_snapshot_job(spark, data_dir(name))) == sorted(load(name, "people_groups", columns), key=sort_key)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_latest_speaker_counts(spark, name):
    keys = {r.iso639_3 for r in C.iso_keys_job(spark, data_dir(name)).collect()}
    latest = {}
    for person, fetched, page, pos, *values in load(name, "people_groups", ["PeopleID3", "fetched_at", "page_no", "pos", "ROL3", "PrimaryLanguageName", "PopulationPGAC"]):
        latest[person] = max(latest.get(person, ()), (fetched, page, pos, values), key=lambda r: r[:3])
    names, people = defaultdict(Counter), defaultdict(Decimal)
    for *_, (code, language, population) in latest.values():
        code, text = (code or "").strip().lower(), (population or "").strip()
        if code in keys:
            people[code] += Decimal(text) if B.NUMBER.fullmatch(text) else 0
            names[code].update([] if language is None else [language])
    expected = [(c, min(names[c], key=lambda n: (-names[c][n], n), default=None), int(p)) for c, p in people.items()]
    assert rows(S.speaker_counts_latest_job(spark, data_dir(name))) == sorted(expected)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_codes_that_several_entities_share(spark, name):
    labels = {e: text for e, lang, text in load(name, "kg_labels", ["entity", "lang", "label"]) if lang == "en"}
    entities = defaultdict(set)
    for r in E.language_entities_job(spark, data_dir(name)).collect():
        entities[r.iso639_3].add(r.entity)
    shared = {c: sorted(found, key=lambda e: int(e[1:])) for c, found in entities.items() if len(found) > 1}
    expected = sorted((c, len(ids), ",".join(ids), " | ".join(labels.get(e, e) for e in ids)) for c, ids in shared.items())
    assert rows(E.shared_code_entities_job(spark, data_dir(name))) == expected
    assert expected or name == "sf0.01"  # a small graph without shared codes
