"""The filter audit, toxicity scores, conversation repair and large groups of near copies, over rows made up for the tests."""

import itertools
import random
import re
from collections import Counter
from heapq import heappop, heappush

import numpy as np

from lexiscope.llm import conversations, filter_audit, near_duplicates, personal_data, toxicity

DOCS = "doc_id long, text string, lang string, part string, failed string"
LABELS = "doc_id long, quality int, toxic int"


def filters_failed(doc_id, text, least):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
             re.search(r"[#$%&*|]", text) is not None, doc_id != least[text]]
    return {letter for letter, failed in zip("ABCDE", fails) if failed}


def test_filter_audit_equals_applying_every_order(spark):
    chance = random.Random(2)
    words = [f"w{i}é" for i in range(300)]
    texts = [" ".join(chance.choice(words[:size]) for _ in range(n)) for n in (0, 5, 99, 100, 130) for size in (20, 300)]
    texts += [t.upper() for t in texts[-4:]] + [texts[-1] + " #", texts[-1], texts[-1], None, "", " \n", "a\x00b", "漢字 " * 120, "x " * 20_000]
    docs = [(i, t, ["en", None, ""][i % 3], "p", "f") for i, t in enumerate(texts * 2)]
    labels = {i: (chance.choice([0, 1, None]), chance.choice([0, 1, None])) for i in range(0, len(docs), 2)}
    least = {}
    for i, t, *_ in docs:
        least[t or ""] = min(i, least.get(t or "", i))
    expected, total = {}, Counter()
    for part in ("en", ""):
        rows = [(filters_failed(i, t or "", least), labels.get(i, (None, None))) for i, t, lang, *_ in docs if (lang or "") == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = rows
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if letter in r[0]]
                left = [r for r in left if letter not in r[0]]
                total[part, letter] += len(gone)
                expected[part, order, step] = [len(left), len(gone), sum(letter in f for f, _ in rows) - len(gone), sum(f == {letter} for f, _ in rows),
                                               sum(q == 1 for _, (q, _) in gone), sum(t == 1 for _, (_, t) in gone)]
    found = filter_audit.audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(i, *v) for i, v in labels.items()], LABELS)).collect()
    assert {tuple(r[:3]): list(r[3:9]) for r in found} == expected
    assert all(r["shapley"] == total[r["part"], r["filter_order"][r["step"] - 1]] for r in found)
    none = spark.createDataFrame([], DOCS)
    assert filter_audit.audit_filters(none, spark.createDataFrame([], LABELS)).count() == 0


def test_toxicity_on_held_out_documents(spark):
    # invented insults: one stem with many endings, and plain words
    chance = random.Random(8)
    plain = ["".join(chance.choice("abcdefghij") for _ in range(chance.randrange(2, 9))) for _ in range(800)]
    rows, labels = [], []
    for i in range(1_500):
        words = [chance.choice(plain) for _ in range(chance.randrange(5, 80))]
        toxic = i % 8 == 0
        for _ in range(2 * toxic):
            words.insert(chance.randrange(len(words)), chance.choice(["Zorky", "vlump", "quexx"]) if i % 16 else "xurr" + chance.choice(plain))
        rows.append((i, " ".join(words), "xx", "p", "f"))
        labels.append((i, None, int(toxic)))
    rows += [(2_000, None, None, None, None), (2_001, "", None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    known = spark.createDataFrame(labels[::2] + labels[1::4] + [(5_000, 1, 1), (3, 1, None)], LABELS)
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, known).collect()}
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in found.values())
    held_out = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, known.where("doc_id % 3 != 0")).collect() if r["doc_id"] % 3 == 0 and r["doc_id"] < 1_500}
    assert np.mean([r["predicted"] for i, r in held_out.items() if i % 8 == 0]) > 0.9
    assert np.mean([r["predicted"] for i, r in held_out.items() if i % 8]) < 0.01
    assert found[2_000]["predicted"] == found[2_001]["predicted"] == 0
    unlabelled = toxicity.score_toxicity(docs, spark.createDataFrame([], LABELS))
    assert {r["score"] for r in unlabelled.collect()} == {0.0}


def cheapest(turns):
    """The cheapest repair of turns (role, text, must go, is cut off), by Dijkstra's search: (cost, audit, repaired turns)."""
    after = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
    wanted = {0: ("user", 2), 1: ("user", 2), 2: ("assistant", 3), 3: ("user", 2)}
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, state, out = heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) and state in (0, 3):
            return cost, audit, list(out)
        role, to = wanted[state]
        heappush(heap, (cost + 2, audit + "I", i, to, out + ((role, ""),)))
        if i < len(turns):
            own, text, must_go, cut = turns[i]
            heappush(heap, (cost + 3, audit + "D", i + 1, state, out))
            if not must_go:
                heappush(heap, (cost + 2 + cut, audit + "R", i + 1, to, out + ((role, text),)))
                if (state, own[:1]) in after:
                    heappush(heap, (cost + cut, audit + "K", i + 1, after[state, own[:1]], out + ((own, text),)))


def test_conversation_repair_equals_a_search(spark):
    chance = random.Random(4)
    talks = {c: [(chance.choice([None, *range(8)]), chance.choice(["user", "assistant", "system", "tool", None]), chance.choice(["Yes.", "No!", "Cut off", " \n", None, "Why? "]))
                 for _ in range(chance.randrange(1, 9))] for c in range(150)}
    talks[150] = [(n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in range(3_000)]
    rows = [(c, *t, "x") for c, turns in talks.items() for t in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    audits = conversations.audit_conversations(turns)
    repaired = {}
    for r in conversations.repair_conversations(turns, audits).orderBy("conv_id", "turn").collect():
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    found = {r["conv_id"]: r for r in audits.collect()}
    assert found.keys() == talks.keys()
    for c, talk in talks.items():
        numbers = [t for t, _, _ in talk if t is not None]
        assert found[c]["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        if len({(t, r) for t, r, _ in talk}) < len(talk):
            continue  # the order of such turns is the operator's own
        seen, ordered = set(), []
        for _, role, text in sorted(talk, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or " ")):
            role, text = role or " ", text or " "
            must_go = not text.strip() or (role, text) in seen
            ordered.append((role, text, must_go, int(not must_go and text.strip()[-1] not in ".!?")))
            seen.add((role, text))
        cost, audit, out = cheapest(ordered)
        assert (found[c]["cost"], found[c]["audit"], repaired.get(c, [])) == (cost, audit, out)
        assert found[c]["truncated"] == sum(t[3] for t in ordered)
    assert conversations.audit_conversations(turns.limit(0)).count() == 0


def test_a_large_group_of_near_copies_grows_in_proportion(spark, monkeypatch):
    chance = random.Random(4)
    words = [f"w{i}" for i in range(3_000)]
    base = [chance.choice(words) for _ in range(150)]
    verified, plain = [], near_duplicates._verified
    monkeypatch.setattr(near_duplicates, "_verified", lambda pairs, *rest: verified.append(pairs.count()) or plain(pairs, *rest))

    def pairs(copies):
        texts = []
        for i in range(copies):
            text = list(base)
            for _ in range(chance.choice([1, 2, 3, 5, 8])):
                text[chance.randrange(150)] = chance.choice(words)
            texts.append((i, " ".join(text)))
        verified.clear()
        groups = near_duplicates.duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"), 4).collect()
        sets = {i: {tuple(t.split()[k:k + 4]) for k in range(147)} for i, t in texts}
        component = {i: i for i in sets}

        def root(i):
            while component[i] != i:
                i = component[i]
            return i

        for a in sets:
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    low, high = sorted((root(a), root(b)))
                    component[high] = low
        assert {r["doc_id"]: r["component_id"] for r in groups} == {i: root(i) for i in sets}
        return sum(verified)

    few = pairs(150)
    assert pairs(600) < 8 * few  # four times the copies; all pairs would be sixteen times as many


def test_base_spans_of_a_long_text_equal_plain_patterns(spark):
    chance = random.Random(6)  # made-up addresses and numbers
    text = " ".join(chance.choice([f"a{i}@b.example.com", f"10.{i % 300}.3.4", f"é{i}", "4111 1111 1111 1111", f"+49 30 {i:07}"]) for i in range(6_000))
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["n_email"] == len(re.findall(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", text))
    assert row["n_ip"] == sum(all(int(p) <= 255 for p in m.split(".")) for m in re.findall(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", text))
    spans = [s.split(":") for s in row["spans"].split(",")]
    emails = [(m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", text)]
    assert [(int(a), int(b)) for kind, a, b in spans if kind == "email"] == emails
