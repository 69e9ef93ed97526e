from collections import defaultdict
from decimal import Decimal

import pytest

from lexiscope.plans import dossiers
from lexiscope.plans.catalogue import iso_keys_job
from lexiscope.plans.enrichment import enrichment_from_bindings
from lexiscope.plans.speakers import people_group_latest
from lexiscope.sources.pages import sparql_bindings
from lexiscope.sources.tables import people_groups, sparql_pages
from tests import brute_force as B
from tests.conftest import data_dir
from tests.test_catalogue import load_files
from tests.test_names import documents

ROOT = "languoids/tree/"


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_dossiers_hold_what_every_source_says(spark, name):
    folder = data_dir(name)
    current, texts = B.current_documents(load_files(name)), documents(name)
    pages = enrichment_from_bindings(sparql_bindings(sparql_pages(spark, folder)), iso_keys_job(spark, folder))
    scripts = {r.iso639_3: [s for s in (r.writing_systems or "").split("; ") if s] for r in pages.collect()}
    totals = defaultdict(lambda: defaultdict(Decimal))
    for r in people_group_latest(people_groups(spark, folder)).collect():
        text = (r.PopulationPGAC or "").strip()
        totals[(r.ROL3 or "").strip().lower()][r.ROG3] += Decimal(text) if B.NUMBER.fullmatch(text) else 0
    expected = {}
    for row in B.catalogue(load_files(name)):
        code, path = row[0], current[row[0]][0]
        folders = path[len(ROOT):].split("/")[:-2] if path.startswith(ROOT) else []
        lines = {x for (section, _), value in texts[code].items() if section == "altnames" for x in value.split("\n") if x.strip()}
        speakers = sorted(((c, int(p)) for c, p in totals.get(row[7], {}).items()), key=lambda x: (-x[1], x[0] is None, x[0] or ""))
        expected[code] = (row[1], row[7], row[8], row[5], row[6], [texts.get(f, {}).get(("core", "name")) or f for f in folders],
                          sorted(lines), scripts.get(row[7], []), speakers)
    for _ in range(2):  # a second run replaces the first one's export
        found = dossiers.language_dossiers_job(spark, folder).collect()
        assert len(found) == len(expected)
        assert {r[0]: (*r[1:9], [tuple(s) for s in r[9]]) for r in found} == expected
