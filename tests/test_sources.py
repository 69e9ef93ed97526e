import datetime as dt
import os

import pytest

from lexiscope import schemas
from lexiscope.plans import catalogue as C
from lexiscope.sources import languoids
from lexiscope.sources.pages import judged_pages, people_group_pages
from tests.conftest import rows


def test_scan_tree_reads_every_md_ini_and_resolves_codes(spark, out_dir):
    # made-up languoid tree: two languoids, one moved to a second folder, and a file that is not md.ini
    root = os.path.join(out_dir, "languoids", "tree")
    files = {
        "fam1/abcd1234/md.ini": "[core]\nname = One\nlevel = language\niso639-3 = one\n",
        "fam1/abcd1234/efgh5678/md.ini": "[core]\nname = Two\nlevel = language\niso639-3 = two\n",
        "fam2/abcd1234/md.ini": "[core]\nname = One moved\nlevel = language\niso639-3 = one\n",
        "fam1/abcd1234/notes.txt": "not metadata",
    }
    for i, (rel, body) in enumerate(sorted(files.items())):
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(body)
        stamp = dt.datetime(2025, 1, 1 + i).timestamp()
        os.utime(path, (stamp, stamp))
    scanned = languoids.compact_tree(spark, root, os.path.join(out_dir, "compact"))
    assert sorted(r.path for r in scanned.collect()) == sorted(p for p in files if p.endswith("md.ini"))
    cat = C.catalogue_from_files(scanned)
    assert rows(cat, ["glottocode", "name", "iso639_3"]) == [("abcd1234", "One moved", "one"),
                                                             ("efgh5678", "Two", "two")]


@pytest.mark.parametrize("body, reason", [
    ('{"results": {"bindings": []}}', None),
    (' {"results": {"bindings": []}} \n', None),
    ('{"results": {"bindings": []}} {"results": {"bindings": []}}', "malformed_json"),
    ('{"results": {"bindings": []}}, 1', "malformed_json"),
    ('{"results": {"bindings": []}}], [1', "malformed_json"),
    ('{"a": 1, "a": 2, "results": {"bindings": []}}', None),
    ("[1] x", "malformed_json"), ("12 x", "malformed_json"), ("", "malformed_json"), (None, "malformed_json"),
    ('{"results": {"bindings": [', "malformed_json"),
    ("[1]", "wrong_shape"), ("12", "wrong_shape"), ("null", "wrong_shape"), ('{"results": {"bindings": {}}}', "wrong_shape"),
])
def test_judged_bodies(spark, body, reason):
    # made-up bodies, some of them damaged on purpose
    pages = spark.createDataFrame([(1, 1, 1, dt.datetime(2025, 1, 1), 200, body)], schemas.SPARQL_PAGES)
    assert judged_pages(pages).first()["reason"] == reason


def test_people_group_pages_to_records(spark):
    t = dt.datetime(2025, 1, 1)
    # made-up saved pages of the people-group pager
    pages = spark.createDataFrame([
        (1, t, '[{"ROL3": "abc", "PrimaryLanguageName": "A", "PopulationPGAC": "12"}, {"ROL3": "xyz"}]'),
        (2, t, "[]"),
        (3, t, '[{"ROL3": "abc", "PopulationPGAC": 5}'),
        (4, t, '{"error": "x"}'),
    ], "page_no bigint, fetched_at timestamp, body string")
    records, rejects = people_group_pages(pages)
    assert rows(records, ["page_no", "pos", "ROL3", "PrimaryLanguageName", "PopulationPGAC"]) == [
        (1, 0, "abc", "A", "12"), (1, 1, "xyz", None, None)]
    assert rows(rejects, ["page_no", "reason"]) == [(3, "malformed_json"), (4, "wrong_shape")]
