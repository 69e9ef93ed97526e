"""Reports and checks against plain Python over made-up rows with nulls, empty lists and repeats."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from lexiscope.operators import checks
from lexiscope.plans import profile, reports

from .brute_force import round_half_up
from .conftest import rows, sort_key

COLUMNS = ["glottocode", "iso639_3", "countries", "macroareas", "status", "speaker_count", "egids_status", "language_family",
           "writing_systems"]
ROWS = [
    ("aaaa1111", "aaa", "AA,BB", "Eurasia", "not endangered", 1_000, "1", "Family A", "Latin; Greek"),
    ("bbbb1111", "bbb", "BB, AA,CC", "Eurasia,Africa", "extinct", None, "10", "Family A", "Latin"),
    ("cccc1111", "ccc", "", "", None, 7, None, None, None),
    ("dddd1111", "ddd", "AA,AA", " Africa,Eurasia, Africa", "threatened", 0, "6b", "", ""),
    ("eeee1111", "eee", "CC,,AA", "Eurasia", "moribund", 50, "1", "Family B", "Greek"),
    ("ffff1111", "fff", "DD", "Africa", "not endangered", None, None, "Family B", None),
]
LANGUAGES = [dict(zip(COLUMNS, row)) for row in ROWS]


@pytest.fixture(scope="module")
def languages(spark):
    types = {"speaker_count": "bigint"}
    return spark.createDataFrame(ROWS, ", ".join(f"{c} {types.get(c, 'string')}" for c in COLUMNS)).cache()


def endangered(row):
    return row["status"] not in (None, "not endangered")


def pieces(text, separator=","):
    return [p.strip() for p in text.split(separator)] if text else []


def grouped(groups_of):
    found = defaultdict(list)
    for row in LANGUAGES:
        for group in groups_of(row):
            found[group].append(row)
    return found


def expect(frame, expected):
    assert rows(frame) == sorted(expected, key=sort_key)


def areas(row):
    return {p for p in pieces(row["macroareas"]) if p}


def test_macroarea_strings(languages):
    groups = grouped(lambda r: [r["macroareas"]])
    expect(reports.macroarea_counts(languages), [(k, len(v)) for k, v in groups.items()])
    ranked = sorted(((-round_half_up(sum(map(endangered, v)), len(v)), k, len(v), sum(map(endangered, v))) for k, v in groups.items()))
    found = [(r[0], r[1], r[2], r[3], float(r[4])) for r in reports.endangerment_by_macroarea(languages).orderBy("rank").collect()]
    assert found == [(i, k, n, e, -c) for i, (c, k, n, e) in enumerate(ranked, 1)]


def test_single_macroareas(languages):
    groups = grouped(areas)
    expect(profile.speakers_by_macroarea(languages),
           [(k, len(v), sum(map(endangered, v)), sum(r["speaker_count"] or 0 for r in v)) for k, v in groups.items()])
    expect(profile.macroarea_split_counts(languages),
           [(k, len(v), sum(r["status"] == "not endangered" for r in v), sum(r["status"] is None for r in v)) for k, v in groups.items()])


def test_status_groups(languages):
    groups = grouped(lambda r: [r["status"]])
    expect(profile.speakers_by_status(languages),
           [(k, len(v), sum(r["speaker_count"] is not None for r in v), sum(r["speaker_count"] or 0 for r in v)) for k, v in groups.items()])
    expect(profile.egids_vs_status(languages), [(*k, n) for k, n in Counter((r["status"], r["egids_status"]) for r in LANGUAGES).items()])


def test_families_and_scripts(languages):
    families = grouped(lambda r: [r["language_family"]] if r["language_family"] else [])
    found = [(r[0], r[1], r[2], float(r[3])) for r in profile.family_sizes(languages).collect()]
    assert sorted(found) == sorted((k, len(v), n := sum(map(endangered, v)), round_half_up(n, len(v))) for k, v in families.items())
    scripts = grouped(lambda r: pieces(r["writing_systems"], ";"))
    expect(profile.writing_system_counts(languages), [(k, len(v), sum(map(endangered, v))) for k, v in scripts.items()])


def test_country_pairs(languages):
    pairs = grouped(lambda r: combinations(sorted({p for p in pieces(r["countries"]) if p}), 2))
    expect(profile.country_pairs_shared(languages), [(*k, len(v), sum(map(endangered, v))) for k, v in pairs.items()])


def test_speakers_of_safe_languages_by_country(spark, languages):
    countries = spark.createDataFrame([(p, r["iso639_3"], r["status"]) for r in LANGUAGES for p in pieces(r["countries"])],
                                      "country string, iso639_3 string, status string")
    expected = {}
    for country, group in grouped(lambda r: pieces(r["countries"])).items():
        total = sum(r["speaker_count"] or 0 for r in group)
        safe = sum(r["speaker_count"] or 0 for r in group if r["status"] == "not endangered")
        expected[country] = (len(group), total, safe, round_half_up(safe, total) if total else None)
    found = profile.country_speaker_preservation(countries, languages).collect()
    assert {r[0]: (r[1], r[2], r[3], None if r[4] is None else float(r[4])) for r in found} == expected


def test_families_by_root(spark, languages):
    # aaa reaches one root by two entities and another root as well; zzz is in no catalogue
    roots = spark.createDataFrame([("Q1", "aaa", "R1"), ("Q2", "aaa", "R1"), ("Q1", "aaa", "R2"), ("Q3", "bbb", "R1"), ("Q4", "zzz", "R3")],
                                  "wd string, iso639_3 string, root string")
    labels = spark.createDataFrame([("R1", "First")], "entity string, label string")
    expect(profile.family_endangerment(roots, languages, labels), [("R1", "First", 2, 1, 1), ("R2", "R2", 1, 0, 0)])


def test_checks(spark, languages):
    frame = spark.createDataFrame([("a", "x", "long"), ("a", None, ""), (None, "x", None), ("b", "y", "ok"), (None, None, "éééé")],
                                  "id string, code string, name string")
    expect(checks.duplicate_keys(frame, ["id", "code"]), [("id", "a", 2), ("code", "x", 2)])
    expect(checks.missing_values(frame, "id", ["code", "name"]), [("a", "code"), (None, "name"), (None, "code")])
    expect(checks.overlong_values(frame, "id", {"name": 3, "code": 1}), [("a", "name", 4), (None, "name", 4)])
    codes = spark.createDataFrame([("aaa",), ("zzz",), ("zzz",)], "iso639_3 string")
    expect(profile.orphan_rows(languages, codes, codes), [("enrichment", "zzz"), ("speakers", "zzz")])
