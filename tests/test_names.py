import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from lexiscope.plans import names as N
from lexiscope.plans import priorities as P
from lexiscope.plans import speakers as S
from lexiscope.plans.enrichment import language_entities_job, subclass_closure_job
from tests import brute_force as B
from tests.conftest import data_dir, rows, sort_key
from tests.test_catalogue import load_files


def load(name, table, columns):
    t = pq.read_table(f"{data_dir(name)}/{table}.parquet", columns=columns)
    return list(zip(*[t.column(c).to_pylist() for c in columns]))


def documents(name):
    """{glottocode: {(section, key): value}} of the accepted current documents."""
    parsed = {g: B.parse(body)[0] for g, (_, _, body) in B.current_documents(load_files(name)).items()}
    return {g: {(s, k): v for s, k, v in entries} for g, entries in parsed.items() if entries is not None}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_name_index(spark, name):
    def key(text):
        return " ".join((text or "").split()).lower()

    catalogue, docs = B.catalogue(load_files(name)), documents(name)
    by_code = defaultdict(list)
    for row in catalogue:
        by_code[row[7]].append(row[0])
    found = defaultdict(set)
    for row in catalogue:
        found[key(row[1]), row[0]].add("catalogue")
        for (section, _), value in docs[row[0]].items():
            if section == "altnames":
                for line in value.split("\n"):
                    found[key(line), row[0]].add("altnames")
    labels = defaultdict(list)
    for entity, label in load(name, "kg_labels", ["entity", "label"]):
        labels[entity].append(label)
    for code, entity in rows(language_entities_job(spark, data_dir(name)), ["iso639_3", "entity"]):
        for glottocode in by_code[code]:
            for label in labels[entity]:
                found[key(label), glottocode].add("graph")
    for code, label in load(name, "people_groups", ["ROL3", "PrimaryLanguageName"]):
        for glottocode in by_code.get((code or "").strip().lower(), []):
            found[key(label), glottocode].add("people")
    found = {pair: sources for pair, sources in found.items() if pair[0]}
    languages = defaultdict(int)
    for text, _ in found:
        languages[text] += 1
    expected = sorted((k, g, ",".join(sorted(s)), languages[k]) for (k, g), s in found.items())
    assert rows(N.language_name_index_job(spark, data_dir(name))) == expected


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "odd"])
def test_missing_codes(spark, name):
    closure = {r[0] for r in subclass_closure_job(spark, data_dir(name)).collect()}
    triples = load(name, "kg_triples", ["s", "p", "o"])
    entities = {s for s, p, o in triples if p == "P31" and o in closure}
    taken = {row[7].lower() for row in B.catalogue(load_files(name))}
    named = defaultdict(set)
    for entity, lang, label in load(name, "kg_labels", ["entity", "lang", "label"]):
        if lang == "en":
            named[entity].add(label.strip().lower())
    codes = defaultdict(set)
    for s, p, o in triples:
        if p == "P220" and s in entities and re.fullmatch("[a-z]{3}", o) and o not in taken:
            for label in named[s]:
                codes[label].add(o)
    proposed = {}
    for glottocode, entries in documents(name).items():
        core = {k: v for (s, k), v in entries.items() if s == "core"}
        if core.get("level") == "language" and core.get("name") and not core.get("iso639-3"):
            for code in codes[core["name"].strip().lower()]:
                proposed[glottocode, code] = core["name"]
    expected = sorted((g, n, c, sum(g == x for x, _ in proposed), sum(c == x for _, x in proposed)) for (g, c), n in proposed.items())
    assert rows(N.missing_code_proposals_job(spark, data_dir(name))) == expected


def test_missing_codes_count_rivals(spark):
    languages = spark.createDataFrame([("aaaa1111", "Alba"), ("bbbb1111", " ALBA "), ("cccc1111", "Brena"), ("dddd1111", "Cora")], "glottocode string, name string")
    catalogue = spark.createDataFrame([("TKN",)], "iso639_3 string")
    coded = [("Q1", "aaa"), ("Q1", "aab"), ("Q2", "bbb"), ("Q2", "BBB"), ("Q3", "tkn"), ("Q4", "ddd")]
    triples = spark.createDataFrame([(e, "P220", c) for e, c in coded] * 2 + [(f"Q{n}", "P31", "C" if n < 4 else "D") for n in range(1, 5)], "s string, p string, o string")
    labels = spark.createDataFrame([("Q1", "en", "alba"), ("Q2", "en", "Brena"), ("Q3", "en", "Cora"), ("Q4", "en", "Cora"), ("Q2", "fr", "Cora")], "entity string, lang string, label string")
    closure = spark.createDataFrame([("C",)], "class_id string")
    assert rows(N.missing_code_proposals(languages, catalogue, triples, labels, closure)) == [
        ("aaaa1111", "Alba", "aaa", 2, 2), ("aaaa1111", "Alba", "aab", 2, 2), ("bbbb1111", " ALBA ", "aaa", 2, 2),
        ("bbbb1111", " ALBA ", "aab", 2, 2), ("cccc1111", "Brena", "bbb", 1, 1)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_documentation_priorities(spark, name):
    docs = documents(name)
    speakers = {r[0]: r[2] for r in rows(S.speaker_counts_latest_job(spark, data_dir(name)), ["iso639_3", "language_name", "speaker_count"])}
    wanted = []
    for row in B.catalogue(load_files(name)):
        if row[8] not in (None, "not endangered", "extinct"):
            lines = [x.strip() for (s, _), v in docs[row[0]].items() if s == "sources" for x in v.split("\n") if x.strip()]
            works = {x.split("**")[1].strip() if x.count("**") >= 2 else x for x in lines}
            wanted.append((row[0], row[1], row[8], len(works), speakers.get(row[7])))
    expected = [(1 + sum(x[3] < w[3] for x in wanted), *w) for w in wanted]
    assert rows(P.documentation_priorities_job(spark, data_dir(name))) == sorted(expected, key=sort_key)


def test_one_work_cited_twice_counts_once(spark):
    value = "**a:X:1990**:1-20\n**a:X:1990**:33\n\n**b:Y:2001**\nplain\n**half"
    entries = spark.createDataFrame([("aaaa1111", "sources", "glottolog", value), ("aaaa1111", "core", "name", "x")], "glottocode string, section string, key string, value string")
    assert rows(P.cited_works(entries)) == [("aaaa1111", 4)]


def test_diversity(spark):
    def group(n, country, code, people):
        return n, country, None, code, None, people, 1, n, None

    groups = [group(1, "AA", "aaa", "10"), group(2, "AA", " AAA ", "20"), group(3, "BB", "bbb", "7"), group(4, "BB", "aaa", "7"),
              group(5, None, "aaa", "999999999999999999999999"), group(6, None, "bbb", "1999999999999999999999998"), group(7, "CC", "aaa", "0"),
              group(8, "CC", "nan1", "5"), group(9, "DD", "aaa", "1"), group(10, "DD", "bbb", "1999"), group(11, "DD", "ccc", "n/a")]
    latest = spark.createDataFrame(groups, "PeopleID3 long, ROG3 string, PeopNameInCountry string, ROL3 string, PrimaryLanguageName string, "
                                           "PopulationPGAC string, page_no long, pos int, fetched_at timestamp")
    # DD: 1 - (1 + 1999^2) / 2000^2 = 0.0009995, which is half way
    assert rows(S.linguistic_diversity_index(latest)) == [(None, 2, 0.444444, "bbb", 0.666667), ("AA", 1, 0.0, "aaa", 1.0),
                                                         ("BB", 2, 0.5, "aaa", 0.5), ("DD", 2, 0.001, "bbb", 0.9995)]
