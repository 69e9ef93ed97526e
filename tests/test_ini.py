import pytest

from lexiscope.sources import ini
from tests import brute_force as B
from tests.conftest import rows


def shred(spark, docs):
    df = spark.createDataFrame(list(docs.items()), "glottocode string, body string")
    entries, faults = ini.shred(df)
    e = sorted((r.glottocode, r.section, r.key, r.value) for r in entries.collect())
    f = sorted((r.glottocode, r.reason) for r in faults.collect())
    return e, f


# Small made-up metadata documents exercising the dialect.
DOCS = {
    "delim": "[core]\nName: A = B\nlevel = language",
    "percent": "[core]\nname = 100%% X ; y",
    "bom_crlf": "﻿[core]\r\nname = x\r\ncountries =\r\n\tA\r\n\r\n  B \r\n\r\n",
    "cr_only": "[core]\rname = y\r[endangerment]\rstatus = extinct",
    "comments": "# top\n[core]\n; note\nmacroareas =\n  # inside\n\tAfrica\n\n\tEurasia\n\n",
    "case": "[Core]\nNAME = z\n[core]\nlevel = language",
    "indent_after_section": "[core]\n   stray\nname = w",
    "empty_value": "[core]\nname =\nlevel:",
    "before": "name = x\n[core]",
    "malformed": "[core]\nname = x\nthis line has no delimiter\n= y",
    "empty_key": "[core]\n= y\nname = x",
    "indented_key": "[core]\nname = x\n = y",
    "dup_section": "[core]\nname = x\n[sources]\n[core]\nname = y",
    "dup_key": "[core]\nname = x\nName = y",
    "first_fault": "[core]\nname = x\nname = y\nno delimiter",
    "blank": "",
    "only_comments": "# a\n; b",
}


def test_dialect_matches_written_rules(spark):
    entries, faults = shred(spark, DOCS)
    expected_e, expected_f = [], []
    for g, body in DOCS.items():
        e, fault = B.parse(body)
        if fault:
            expected_f.append((g, fault))
        else:
            expected_e.extend((g, s, k, v) for s, k, v in e)
    assert faults == sorted(expected_f)
    assert entries == sorted(expected_e)


@pytest.mark.parametrize("glottocode,section,key,value", [
    ("delim", "core", "name", "A = B"),
    ("percent", "core", "name", "100% X ; y"),
    ("bom_crlf", "core", "countries", "\nA\n\nB"),
    ("cr_only", "endangerment", "status", "extinct"),
    ("comments", "core", "macroareas", "\nAfrica\n\nEurasia"),
    ("case", "Core", "name", "z"),
    ("indent_after_section", "core", "name", "w"),
    ("empty_value", "core", "level", ""),
])
def test_entry_values(spark, glottocode, section, key, value):
    entries, _ = shred(spark, DOCS)
    assert (glottocode, section, key, value) in entries


@pytest.mark.parametrize("glottocode,reason", [
    ("before", "entry_before_section"), ("malformed", "malformed_line"), ("empty_key", "empty_key"),
    ("dup_section", "duplicate_section"), ("dup_key", "duplicate_key"), ("first_fault", "duplicate_key"),
])
def test_reject_reasons(spark, glottocode, reason):
    _, faults = shred(spark, DOCS)
    assert (glottocode, reason) in faults


def test_lines_of_the_needed_sections_give_the_same_result(spark):
    docs = spark.createDataFrame(list(DOCS.items()), "glottocode string, body string")
    entries, faults = ini.shred(docs)
    lines = ini.needed_lines(docs, ["core"], "glottocode")
    assert rows(ini.entries(lines, "glottocode")) == rows(entries.where("section = 'core'"))
    assert rows(ini.document_faults(lines, "glottocode")) == rows(faults)


def test_shredding_sorts_and_shuffles_nothing(spark):
    docs = spark.createDataFrame(list(DOCS.items()), "glottocode string, body string")
    for result in (*ini.shred(docs), ini.needed_lines(docs, ["core"], "glottocode")):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not [node for node in ("Exchange", "Window", "Sort", "Aggregate") if node in plan]


def test_long_documents_are_shredded_in_one_pass(spark):
    # made up for the test: many entries, and the last one repeats the first
    body = "[core]\n" + "\n".join(f"k{i} = {i}\n  more" for i in range(20_000))
    entries, faults = shred(spark, {"long": body, "repeated": body + "\nK0 = 1"})
    assert len(entries) == 20_000 and ("long", "core", "k7", "7\nmore") in entries
    assert faults == [("repeated", "duplicate_key")]
