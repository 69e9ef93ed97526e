import json
import os
from collections import defaultdict, deque
from random import Random

import pyarrow.parquet as pq
import pytest

from lexiscope.operators import graph
from lexiscope.plans import catalogue as C
from lexiscope.plans import enrichment as E
from lexiscope.sources.tables import kg_labels, kg_triples
from tests.conftest import data_dir, rows, sort_key

ROOT = "Q34770"


def table(name, folder, cols):
    t = pq.read_table(os.path.join(data_dir(folder), f"{name}.parquet"), columns=cols)
    return list(zip(*[t.column(c).to_pylist() for c in cols]))


def brute_closure(triples):
    children = defaultdict(set)
    for s, p, o in triples:
        if p == "P279":
            children[o].add(s)
    seen, todo = {ROOT}, deque([ROOT])
    while todo:
        for c in children[todo.popleft()]:
            if c not in seen:
                seen.add(c)
                todo.append(c)
    return seen


def brute_depths(step, start):
    """Fewest steps from start to every node that it reaches in one or more."""
    depth, todo = {}, deque([(start, 0)])
    while todo:
        x, d = todo.popleft()
        for y in step.get(x, ()):
            if y not in depth:
                depth[y] = d + 1
                todo.append((y, d + 1))
    return depth


def brute_entities(triples, keys, closure):
    coded = {(o, s) for s, p, o in triples if p == "P220" and o in keys}
    langs = {s for s, p, o in triples if p == "P31" and o in closure}
    return {(iso, e) for iso, e in coded if e in langs}


def qkey(x):
    if x is None:
        return (0,)
    n = int(x[1:]) if x[:1] == "Q" and x[1:].isdigit() else None
    return (1, n is not None, n if n is not None else 0, x)


def brute_bindings(triples, labels, entities):
    props = defaultdict(lambda: defaultdict(set))
    for s, p, o in triples:
        props[p][s].add(o)
    en = {e: lab for e, lang, lab in labels if lang == "en"}
    out = []
    for iso, e in entities:
        for eg in props["P3823"][e] or {None}:
            for ws in props["P282"][e] or {None}:
                for fam in props["P279"][e] or {None}:
                    lab = lambda x: None if x is None else en.get(x, x)
                    out.append((iso, e, lab(e), eg, lab(eg), ws, lab(ws), fam, lab(fam)))
    return out


def fold(bindings):
    """Enrichment folds over bindings ordered by (wd, egids, writingSystem, family) ids."""
    per = defaultdict(list)
    for b in bindings:
        per[b[0]].append(b)
    res = []
    ok = lambda v: bool(v) and not v.startswith("http")
    for iso, bs in per.items():
        bs.sort(key=lambda b: (qkey(b[1]), qkey(b[3]), qkey(b[5]), qkey(b[7])))
        qid = lab = eg = fam = ""
        ws = set()
        for b in bs:
            tail = b[1].rsplit("/", 1)[-1]
            qid = tail or qid
            lab = b[2] or lab
            eg = b[4] if ok(b[4] or "") else eg
            if ok(b[6] or ""):
                ws.add(b[6])
            fam = b[8] if ok(b[8] or "") else fam
        res.append((iso, qid, lab, eg, "; ".join(sorted(ws)), fam))
    return res


@pytest.fixture(scope="module")
def graph_inputs(spark):
    folder = "sf0.01"
    triples = table("kg_triples", folder, ["s", "p", "o"])
    labels = table("kg_labels", folder, ["entity", "lang", "label"])
    keys = {r.iso639_3 for r in C.iso_keys_job(spark, data_dir(folder)).collect()}
    return folder, triples, labels, keys


def test_closure_and_entities(spark, graph_inputs):
    folder, triples, labels, keys = graph_inputs
    closure = brute_closure(triples)
    got = {r.class_id for r in E.subclass_closure_job(spark, data_dir(folder)).collect()}
    assert got == closure
    ents = {(r.iso639_3, r.entity) for r in E.language_entities_job(spark, data_dir(folder)).collect()}
    assert ents == brute_entities(triples, keys, closure)


def test_closure_with_cycles(spark):
    # made-up class graph: A and B form a cycle under the root, X and Y a cycle that never reaches it
    t = spark.createDataFrame([("A", "P279", ROOT), ("B", "P279", "A"), ("A", "P279", "B"), ("C", "P279", "B"),
                               ("X", "P279", "Y"), ("Y", "P279", "X"), ("A", "P279", ROOT)], "s string, p string, o string")
    assert sorted(r.class_id for r in graph.subclass_closure(spark, t).collect()) == ["A", "B", "C", ROOT]


def test_deep_and_tangled_graphs(spark):
    # made-up class graph: a chain of 1,000 classes under the root, one of 1,000 families, and random links
    random = Random(5)
    links = {(f"C{i + 1}", f"C{i}") for i in range(1000)} | {("C0", ROOT), (ROOT, "C7")}
    links |= {(f"F{i + 1}", f"F{i}") for i in range(1000)} | {("F900", "F3"), ("X", "X"), ("E1", "F1000"), ("E1", "X")}
    links |= {(f"N{random.randrange(90)}", f"N{random.randrange(90)}") for _ in range(110)} | {("N1", ROOT)}
    triples = [(s, "P279", o) for s, o in links]
    table = spark.createDataFrame(triples, "s string, p string, o string")
    closure = graph.materialize(graph.subclass_closure(spark, table))
    classes = [r.class_id for r in closure.collect()]
    assert sorted(classes) == sorted(brute_closure(triples)) and len(classes) > 1000

    steps = defaultdict(set)
    for s, o in links:
        if o not in set(classes):
            steps[s].add(o)
    starts = ["E1", "F950", "C5", "X", "absent", *(f"N{i}" for i in range(90))]
    expected = {(e, r, d) for e in starts for r, d in brute_depths(steps, e).items() if not steps.get(r)}
    entities = spark.createDataFrame([(e,) for e in starts], "entity string")
    got = [tuple(r) for r in graph.family_roots(spark, table, entities, closure).collect()]
    assert sorted(got) == sorted(expected)
    assert ("E1", "F0", 105) in expected and len(expected) > 10


def test_graph_bindings_and_enrichment(spark, graph_inputs):
    folder, triples, labels, keys = graph_inputs
    ents = brute_entities(triples, keys, brute_closure(triples))
    expected = brute_bindings(triples, labels, ents)
    got = rows(E.graph_bindings_job(spark, data_dir(folder)),
               ["iso", "wd", "wdLabel", "egids", "egidsLabel", "writingSystem", "writingSystemLabel", "family", "familyLabel"])
    assert got == sorted(expected, key=sort_key)
    fast = rows(E.enrichment_from_graph_job(spark, data_dir(folder)))
    assert fast == sorted(fold(expected), key=sort_key)


def test_family_roots(spark, graph_inputs):
    folder, triples, labels, keys = graph_inputs
    closure = brute_closure(triples)
    ents = brute_entities(triples, keys, closure)
    step = defaultdict(set)
    for s, p, o in triples:
        if p == "P279" and o not in closure:
            step[s].add(o)
    expected = set()
    for iso, e in ents:
        depth = brute_depths(step, e)
        expected |= {(iso, e, r, d) for r, d in depth.items() if not step[r]}
    got = {(r.iso639_3, r.entity, r.root, r.depth) for r in E.family_root_job(spark, data_dir(folder)).collect()}
    assert got == expected


def test_enrichment_from_pages(spark):
    folder = "odd"
    pages = table("sparql_pages", folder, ["page_id", "batch_no", "fetched_at", "http_status", "body"])
    keys = {r.iso639_3 for r in C.iso_keys_job(spark, data_dir(folder)).collect()}
    best = {}
    for pid, batch, ts, status, body in pages:
        if status != 200:
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance((doc.get("results") or {}).get("bindings"), list):
            continue
        if batch not in best or (ts, pid) > best[batch][0]:
            best[batch] = ((ts, pid), doc["results"]["bindings"])
    per = defaultdict(list)
    for batch, (_, bs) in best.items():
        for i, b in enumerate(bs):
            v = lambda k, b=b: ((b.get(k) or {}).get("value") or "") if isinstance(b, dict) else ""
            if v("iso") in keys:
                per[v("iso")].append(((batch, i), v))
    ok = lambda s: bool(s) and not s.startswith("http")
    expected = []
    for iso, items in per.items():
        items.sort(key=lambda t: t[0])
        qid = lab = eg = fam = ""
        ws = set()
        for _, v in items:
            qid = v("wd").rsplit("/", 1)[-1] or qid
            lab = v("wdLabel") or lab
            eg = v("egidsLabel") if ok(v("egidsLabel")) else eg
            if ok(v("writingSystemLabel")):
                ws.add(v("writingSystemLabel"))
            fam = v("familyLabel") if ok(v("familyLabel")) else fam
        expected.append((iso, qid, lab, eg, "; ".join(sorted(ws)), fam))
    assert rows(E.enrichment_rows_job(spark, data_dir(folder))) == sorted(expected, key=sort_key)
