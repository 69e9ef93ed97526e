import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from lexiscope.plans import populations as P
from lexiscope.plans import speakers as S
from lexiscope.sources.tables import people_groups
from tests import brute_force as B
from tests.conftest import data_dir, rows
from tests.test_catalogue import load_files
from tests.test_speakers import T0, pg_rows


def latest_groups(spark, name):
    """(PeopleID3, country, code, population) of the latest records with a population above 0."""
    latest = S.people_group_latest(people_groups(spark, data_dir(name)))
    for r in latest.select("PeopleID3", "ROG3", "ROL3", "PopulationPGAC").collect():
        text = (r[3] or "").strip()
        population = Decimal(text) if B.NUMBER.fullmatch(text) else Decimal(0)
        if population > 0:
            yield r[0], r[1], None if r[2] is None else r[2].strip().lower(), population


def implausible(groups):
    by_code = defaultdict(list)
    for person, _, code, population in groups:
        if code is not None and len(code) == 3 and all("a" <= c <= "z" for c in code):
            by_code[code].append((population, person))
    for code, members in by_code.items():
        ordered = sorted(p for p, _ in members)
        q1, q3 = ordered[-(-len(ordered) // 4) - 1], ordered[-(-3 * len(ordered) // 4) - 1]
        limit = float(q3) * max(10.0, (float(q3) / float(q1)) ** 3)
        for population, person in members:
            if population > limit:
                share = (population / sum(ordered)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
                yield person, code, population, pytest.approx(limit), float(share)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_implausible_populations(spark, name):
    found = rows(P.implausible_populations_job(spark, data_dir(name)))
    assert found == sorted(implausible(latest_groups(spark, name)), key=lambda r: r[0])


def test_one_group_out_of_line(spark):
    people = [(i, " ABC", "A", p, 0, i, T0) for i, p in enumerate(["100", "200", "200", "300", "5000", "0", "n/a", None])]
    people += [(20 + i, "xyz", "X", p, 1, i, T0) for i, p in enumerate(["1", "1", "900000"])]
    people += [(30 + i, "ab", "short code", p, 2, i, T0) for i, p in enumerate(["1", "1", "1", "1", "900000"])]
    found = rows(P.implausible_populations(S.people_group_latest(pg_rows(spark, people))))
    assert found == [(4, "abc", Decimal(5000), 3000.0, 0.862069)]
    assert P.implausible_populations(S.people_group_latest(pg_rows(spark, []))).count() == 0


def test_quartiles_of_a_large_group_are_exact(spark):
    chance = random.Random(3)
    populations = sorted(Decimal(chance.choice([7, 50, chance.randint(1, 10 ** 9), chance.randint(1000, 1100)])) for _ in range(3001))
    groups = spark.createDataFrame([("abc", p) for p in populations], "code string, population decimal(38,6)")
    assert rows(P.population_quartiles(groups)) == [("abc", populations[750], populations[2250], sum(populations))]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_extinct_languages_with_speakers(spark, name):
    by_code = defaultdict(list)
    for _, country, code, population in latest_groups(spark, name):
        by_code[code].append((population, country))
    expected = [(r[0], r[1], r[7], len(by_code[r[7]]), int(sum(p for p, _ in by_code[r[7]])), ",".join(sorted({c for _, c in by_code[r[7]]} - {None})))
                for r in B.catalogue(load_files(name)) if r[8] == "extinct" and r[7] in by_code]
    assert rows(P.extinct_languages_with_speakers_job(spark, data_dir(name))) == sorted(expected)
