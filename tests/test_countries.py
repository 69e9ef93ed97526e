from collections import defaultdict
from fractions import Fraction

import pytest

from lexiscope import schemas
from lexiscope.plans import countries
from tests import brute_force as B
from tests.conftest import data_dir, rows
from tests.test_catalogue import load_files
from tests.test_names import load


def matches(coded, named):
    """coded, named: {country: its languages}."""
    def rank(code, name):
        both = len(coded[code] & named[name])
        return -Fraction(both, len(coded[code] | named[name])), -both

    linked = [(c, n) for c in coded for n in named if coded[c] & named[n]]
    best = {c: min((*rank(c, n), n) for d, n in linked if d == c)[2] for c, _ in linked}
    back = {n: min((*rank(c, n), c) for c, m in linked if m == n)[2] for _, n in linked}
    return sorted((c, n, -rank(c, n)[1], B.round_half_up(len(coded[c] & named[n]), len(coded[c] | named[n]), 6), back[n] == c) for c, n in best.items())


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_country_code_matching(spark, name):
    catalogue = B.catalogue(load_files(name))
    keys = {r[7].strip() for r in catalogue if len(r[7].strip()) == 3 and r[7].strip().isascii() and r[7].strip().isalpha() and r[7].strip().islower()}
    coded, named = defaultdict(set), defaultdict(set)
    for country, code in load(name, "people_groups", ["ROG3", "ROL3"]):
        if country is not None and code is not None and code.strip().lower() in keys:
            coded[country].add(code.strip().lower())
    for row in catalogue:
        for country in row[3].split(","):
            if country.strip(" ") and row[7] in keys:
                named[country.strip(" ")].add(row[7])
    found = rows(countries.country_code_matching_job(spark, data_dir(name)))
    assert found == matches(coded, named) and found


def test_ties_and_countries_without_a_partner(spark):
    names = {"B": "abc", "A": "abc", "C": "xyz"}
    catalogue = spark.createDataFrame([(f"g{i}", "n", "language", n, "", None, None, c, None) for i, (n, c) in enumerate(names.items())], schemas.CATALOGUE)
    people = spark.createDataFrame([("YY", " ABC"), ("XX", "abc"), ("XX", "abc"), (None, "abc"), ("ZZ", "qqq"), ("WW", None)], "ROG3 string, ROL3 string")
    assert rows(countries.country_code_matching(catalogue, people)) == [("XX", "A", 1, 1.0, True), ("YY", "A", 1, 1.0, False)]
