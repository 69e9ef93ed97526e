"""Each operator against a plain version of its rule, over small texts that are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from importlib import resources

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiscope.llm import (decontamination, licences, mixture, near_duplicates, personal_data, quality, range_coder, shards, token_counts,
                           token_store, url_rules)

SCHEMA = "doc_id long, text string, source string, size string, kind string"
VOCABULARY = "alpha beta gamma delta Épsilon zeta eta theta iota kappa lambda mu nu xi pi rho sigma tau phi chi psi omega 漢字 x1".split()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text)


def sentence(chance, n):
    return " ".join(chance.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts by id: plain, empty, blank, null, repeated, very long, and near copies of a long one."""
    chance = random.Random(11)
    found = [sentence(chance, chance.randrange(1, 120)) for _ in range(30)]
    base = sentence(chance, 300).split(" ")
    for k in (0, 0, 1, 2, 5, 20, 60):
        copy = list(base)
        for _ in range(k):
            copy[chance.randrange(len(copy))] = "changed"
        found.append(" ".join(copy))
    found += ["", " \n\t ", None, "one", "one two", "x" * 50_000, sentence(chance, 20_000), "a\x00b c  d\r\ne", "<s> </s> <|endoftext|> 🙂"]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # size and kind have the names of columns that operators make
    return spark.createDataFrame([(i, t, [None, "", "a", "é"][i % 4], "s", "k") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_near_duplicates(docs, none, texts):
    words = {i: lower(t or "").encode().split() for i, t in texts.items()}
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in words.items()}
    component = {i: i for i in sets}
    for _ in sets:  # the smallest id spreads along the links
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and 100 * both >= 80 * len(sets[a] | sets[b]) and both:
                    component[a] = component[b] = min(component[a], component[b])
    found = by_id(near_duplicates.duplicate_groups(docs))
    assert {i: r["component_id"] for i, r in found.items()} == component
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(component.values())
    assert near_duplicates.duplicate_groups(none).count() == 0


def test_similar_sets_without_their_hub(spark):
    """Links between members that the most popular text doesn't tie together are found, too."""
    chance = random.Random(5)
    hub = [f"w{i}" for i in range(400)]
    far = [f"v{i}" if i % 40 == 0 else w for i, w in enumerate(hub)]  # too far from the hub
    rows = [hub, far, far[:-3], *[hub[:-k] for k in range(1, 6)]]
    found = by_id(near_duplicates.duplicate_groups(spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], "doc_id long, text string")))
    assert [found[i]["component_id"] for i in range(len(rows))] == [0, 1, 1, 0, 0, 0, 0, 0]
    assert chance


def test_sets_that_met_only_their_hub_are_compared_once(spark, monkeypatch):
    # pairs of invented texts that share seven tenths of their shingles: enough to meet, too little for a link
    words = [[f"w{i}-{k}" for k in range(100)] for i in range(10)]
    rows = [" ".join(w) for w in words] + [" ".join(w[:-17] + [f"other{k}" for k in range(17)]) for w in words]
    rest, compare = [], near_duplicates.links_by_difference
    monkeypatch.setattr(near_duplicates, "links_by_difference", lambda groups, *more: rest.append(groups.count()) or compare(groups, *more))
    found = near_duplicates.duplicate_groups(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    assert found.where("kept").count() == 20
    assert rest == [0]


def test_benchmark_matches(spark, docs, none, texts):
    items = [("b", " ".join(texts[33].split()[40:75])), ("a", texts[33].upper()), ("short", "One, two!"), ("gone", "not in any text " * 5),
             (None, "one"), ("null", None), ("same", " ".join(texts[33].split()[40:75]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        w = word.findall(lower(text or ""))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(item)
    expected = {}
    for i, text in texts.items():
        w, hit, found = word.findall(lower(text or "")), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        names = sorted(found - {None})
        expected[i] = (len(w), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit))
    for block_bytes in (1 << 20, 200):  # in one block and in many
        found = decontamination.contamination(docs, benchmark, block_bytes=block_bytes)
        assert {r["doc_id"]: tuple(r)[1:] for r in found.collect()} == expected
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert {r["doc_id"] for r in clean.collect()} == {i for i, e in expected.items() if not e[4]}
    assert decontamination.contamination(none, benchmark).count() == 0
    assert not any(r["contaminated"] for r in decontamination.contamination(docs, benchmark.limit(0)).collect())


def plain_matches(doc, item, window):
    """(first word, end) of the stretches of doc that stand in item and can't grow, by trying them all."""
    need = min(window, len(item))
    found = {(i, i + n) for i in range(len(doc)) for j in range(len(item))
             for n in [next((k for k in range(len(item) - j) if i + k >= len(doc) or doc[i + k] != item[j + k]), len(item) - j)] if n >= need > 0}
    return {(a, b) for a, b in found if not any((c, d) != (a, b) and c <= a and b <= d for c, d in found)}


@pytest.mark.parametrize("seed", range(40))
def test_longest_matches(seed, monkeypatch):
    monkeypatch.setattr(decontamination, "BATCH", 7)
    chance = random.Random(seed)
    letters = [b"a", b"b", b"c", b"d"][:1 + seed % 4]
    texts = [[chance.choice(letters) for _ in range(chance.randrange(n))] for n in (1, 2, 4, 12, 40, 60, 60)]
    items, docs = texts[:5], [*texts[4:], [], [b"z"], [*texts[5], b"z", *texts[4]]]
    block = decontamination.make_block([(str(n), b" ".join(words)) for n, words in enumerate(items)], 3)
    expected = {(d, i, *m) for d, doc in enumerate(docs) for i, item in enumerate(items) for m in plain_matches(doc, item, 3)}
    got = [tuple(row) for row in decontamination.longest_matches(docs, block).tolist()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_neighbouring_passages_are_two_matches():
    p, gap, q = ([b"%s%d" % (name, n) for n in range(10)] for name in (b"p", b"gap", b"q"))
    block = decontamination.make_block([("item", b" ".join(p + gap + q))])
    assert sorted(decontamination.longest_matches([p + q], block).tolist()) == [[0, 0, 0, 10], [0, 0, 10, 20]]


def test_url_rules(spark):
    urls = ["https://A.Example.com/en/1?x#y", "http://www.example.com/en/", "http://example.com/en", "http://com/", "http://com", "x", None, "",
            "http://a.net/es/x", "http://a.net/es/x", "http://notexample.com/en/q", "http://" + "a." * 3000 + "com/", "://?"]
    found = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), url_rules.rules_table(spark))
    assert [tuple(r)[1:] for r in found.orderBy("page_id").collect()] == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("example.com", "/en", "com/", "allow"), ("com", "/", "com/", "allow"), ("com", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.net", "/es/x", "net/es/", "block"), ("a.net", "/es/x", "net/es/", "block"),
        ("notexample.com", "/en/q", "com/", "allow"), ("a." * 3000 + "com", "/", "com/", "allow"), ("", "", None, "allow")]


def test_mixture(docs, none, texts):
    sized, targets = mixture.sized_documents(docs)
    taken = by_id(mixture.taken_words(sized, targets))
    goal = {r["source_no"]: r for r in targets.collect()}
    sizes = {i: len(re.findall("[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    assert {i: r["size"] for i, r in taken.items()} == sizes
    assert [goal[n]["source"] for n in range(4)] == ["", "a", "é", None]
    assert sum(r["target"] for r in goal.values()) == pytest.approx(sum(sizes.values()))
    for n, r in goal.items():
        assert sum(t["taken"] for t in taken.values() if t["source_no"] == n) == pytest.approx(r["target"], abs=5)  # blocks of one word
    assert all(r["taken"] <= 3 * r["size"] for r in taken.values())
    assert by_id(mixture.taken_words(*mixture.sized_documents(docs))) == taken
    assert mixture.mix_documents(docs).columns == docs.columns
    assert mixture.mix_documents(none).count() == 0


def test_mixture_without_ids(spark):
    rows = [(None if i % 2 else i, f"w{i} " * 50, "a") for i in range(20)] + [(None, " ", "a")]
    mixed = mixture.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(r["text"] for r in mixed.collect()) == sorted(t for _, t, _ in rows[:20])


def test_mixture_keeps_columns_of_any_name(spark):
    rows = [(n, "one two three", "web", f"row {n}", n) for n in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mixed_row string, copies_taken long")
    mixed = mixture.mix_documents(docs)
    assert mixed.columns == docs.columns and sorted(map(tuple, mixed.collect())) == rows


def test_shards(docs, none, texts):
    found = by_id(shards.assign_shards(docs.union(docs.where("doc_id = 3")), 4))
    assert {i: (r["size"], r["text_crc32"]) for i, r in found.items()} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    rows = shards.assign_shards(docs, 4).collect()
    for n in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == n)
        assert slots == list(range(len(slots)))
    assert len({(texts[r["doc_id"]] or "", r["shard"]) for r in rows}) == len({t or "" for t in texts.values()})
    assert shards.assign_shards(none).count() == 0


def test_smallest_capacity(spark):
    chance = random.Random(3)
    sizes = [chance.randrange(1, 50) for _ in range(40)] + [900]

    def loads(alone, cuts):
        rest = [(i, s) for i, s in enumerate(sizes) if i not in alone]
        return [sum(s for i, s in rest if a <= i < b) for a, b in zip([0, *cuts], [*cuts, 99])]

    def needed(capacity):
        shards_, load = 1, 0
        for s in sizes[:-1]:
            shards_, load = (shards_, load + s) if load + s <= capacity else (shards_ + 1, s)
        return shards_

    alone, cuts = shards.minimax_cuts(spark.createDataFrame(list(enumerate(sizes)), "cell int, size long"), 5)
    assert alone == [40] and max(loads(alone, cuts)) == min(c for c in range(50, 1200) if needed(c) <= 4)


def test_quality(spark, docs, none):
    chance = random.Random(8)
    good = [sentence(chance, 80) for _ in range(150)]
    bad = [" ".join(w + "$$$" for w in sentence(chance, 80).split()) for _ in range(30)]
    rows = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150), 0) for i in range(0, 180, 2)] + [(1, None, 0)], "doc_id long, quality int, toxic int")
    found = by_id(quality.judge_quality(rows, labels))
    held_out = [i for i in range(1, 180, 2)]
    assert np.mean([found[i]["kept"] == (i < 150) for i in held_out]) > 0.95
    assert {r["doc_id"] for r in quality.keep_good(rows, labels).collect()} == {i for i, r in found.items() if r["kept"]}
    assert quality.judge_quality(none, labels).count() == 0
    assert not by_id(quality.judge_quality(docs, labels.limit(0)))[39]["kept"]


def test_quality_learns_from_every_labelled_document(spark, monkeypatch):
    docs = spark.range(21_000).selectExpr("id doc_id", "concat_ws(' ', transform(sequence(1, 60), i -> concat('w', i * id + i))) text")
    judged, choose = [], quality.calibrate
    monkeypatch.setattr(quality, "calibrate", lambda levels, good, bad: judged.append((good.sum(), bad.sum())) or choose(levels, good, bad))
    quality.judge_quality(docs, docs.selectExpr("doc_id", "int(doc_id % 10 > 0) quality"))
    assert judged == [(18_900, 2_100)]


@pytest.mark.parametrize("text", [None, "", "a b", "a b c a b c d", "x\nx\n\n \nx", "é# <b> É\nÉ a a a a a", "a a a b a a a"])
def test_rule_statistics(text):
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    assert quality.rule_statistics(text and text.encode())[:5] == (
        len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
        len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}))


def test_licences(spark, none):
    known = licences.known_licences(spark)
    mit = known.where("licence_id = 'MIT'").first()["text"]
    rows = [(1, "Copyright (c) 2020 Somebody\n\n" + mit.upper().replace(",", " ;")), (2, mit + " more"), (3, None), (4, "...\n"),
            (5, "Text.\nReleased under the MIT LICENCE\nText."), (6, "")]
    found = by_id(licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), known))
    assert {i: (r["licence_id"], r["notices"]) for i, r in found.items()} == {
        1: ("MIT", []), 2: (None, []), 3: (None, []), 4: (None, []), 5: (None, ["MIT-notice"]), 6: (None, [])}
    assert licences.scan_licences(none, known).count() == 0


def test_licence_families(spark):
    """Full texts of the common licences, and notices of every family in different words."""
    known = licences.known_licences(spark)
    folder = resources.files("lexiscope.llm").joinpath("licences")
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "BSD-3-Clause"]
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT", "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "Distributed under the terms of the GNU Lesser General Public License v2.1": "LGPL-2.1", "License: MPL 2.0": "MPL-2.0", "Released under CC0.": "CC0-1.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0", "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This is not under the MIT License": None}
    texts = [folder.joinpath(f"{n}.txt").read_text("utf-8").replace("\n", "\r\n") for n in names] + [f"Text.\n{n}\nText." for n in notices]
    found = by_id(licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), known))
    assert [found[i]["licence_id"] for i in range(len(texts))] == names + [None] * len(notices)
    assert [found[i]["notices"] for i in range(len(names), len(texts))] == [[f"{n}-notice"] if n else [] for n in notices.values()]


def test_licence_titles(spark):
    """A licence file has a title and a copyright line before the terms, and may break its lines anywhere."""
    known = licences.known_licences(spark)
    folder = resources.files("lexiscope.llm").joinpath("licences")
    titles = {"MIT License": "MIT", "The MIT License (MIT)": "MIT", "ISC License": "ISC", "BSD 2-Clause License": "BSD-2-Clause", "BSD 3-Clause License": "BSD-3-Clause",
              "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": "GPL-3.0", "Mozilla Public License Version 2.0\n=====": "MPL-2.0"}
    rows = [(i, f"{t}\n\nCopyright (c) 2020 Somebody\n\n" + folder.joinpath(f"{n}.txt").read_text("utf-8").replace(" COPYRIGHT HOLDER", "\nCOPYRIGHT HOLDER"))
            for i, (t, n) in enumerate(titles.items())]
    found = by_id(licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), known))
    assert [found[i]["licence_id"] for i in range(len(rows))] == list(titles.values())


def test_personal_data(spark, none):
    # invented addresses and numbers
    filler = " and so on " * 20
    rows = [(1, "é🙂 a.b@c.example.com, 10.0.0.255 300.1.1.1 +1 (555) 010-9999"), (2, "4111 1111 1111 1111 or 4111-1111-1111-1112"), (3, None), (4, ""),
            (5, "a@b a@b@c.de.fg@h.ij"), (6, "x" * 30_000 + "@"), (7, "1.2.3.4.5.6.7.8 " * 50)]
    rows += [(100 + i, f"{filler}phone: +1 555 010 {1000 + 7 * i} {filler}") for i in range(20)] + [(200, f"{filler}phone: 5550109876{filler}")]
    found = by_id(personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[1]["spans"] == "email:3:20,ip:22:32,phone:43:60"
    assert found[2]["spans"] == "card:0:19" and found[3]["spans"] == found[4]["spans"] == found[6]["spans"] == ""
    assert found[5]["n_email"] == 1 and found[7]["n_ip"] == 100
    assert found[200]["n_phone"] == 0 and found[200]["spans"] == f"phone:{len(filler) + 7}:{len(filler) + 17}"
    assert found[200]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert personal_data.find_personal_data(none).count() == 0


def test_personal_data_in_other_forms(spark):
    """Numbers in groups and addresses with a written-out sign are found by the words before them."""
    # invented addresses and numbers
    seeds = [("phone:", [f"+1 555 010 {1000 + 7 * i}" for i in range(30)]), ("mail:", [f"a{i}@example.com" for i in range(30)]),
             ("card:", [n for n in (f"4111 1111 1111 {i}" for i in range(1000, 1300)) if luhn(n)])]
    others = ["phone: 555 123 4567", "phone: (555) 123-4567", "phone: 030 12345678", "card: 4111 1111 1111 1112", "mail: jane.doe(at)example.com",
              "mail: jane [at] example [dot] com", "mail: jane at example dot org", "seen 555 123 9999"]
    texts = others + [f"{word} {value}" for word, values in seeds for value in values]
    found = by_id(personal_data.find_personal_data(spark.createDataFrame([(i, f"{t} end{i}") for i, t in enumerate(texts)], "doc_id long, text string")))
    kinds = {"phone:": "phone", "card:": "card", "mail:": "email"}
    assert [found[i]["spans"] for i in range(len(others))] == [
        f"{kinds[t.split()[0]]}:{t.index(' ') + 1}:{len(t)}" if t.split()[0] in kinds else "" for t in others]


def luhn(number):
    digits = [int(d) for d in reversed(number) if d != " "]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_personal_data_by_found_instances(spark):
    """Numbers found by their contexts lead to further contexts, and those to further numbers."""
    # invented numbers
    texts = ["dial 5550300000"] + [f"phone: +1 555 010 {1000 + 7 * i}" for i in range(30)]
    texts += [f"{word} {5550100000 + i}" for word in ("phone:", "ring") for i in range(8)] + [f"{word} {5550200000 + i}" for word in ("ring", "dial") for i in range(1)]
    texts += [f"dial {5550100000 + i}" for i in range(8)] + ["seen 5550400000"]
    found = by_id(personal_data.find_personal_data(spark.createDataFrame([(i, f"{t} end{i}") for i, t in enumerate(texts)], "doc_id long, text string")))
    assert {texts[i] for i, r in found.items() if not r["spans"]} == {"seen 5550400000"}


def test_token_counts(docs, none, texts):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    found = by_id(token_counts.count_tokens(docs, file))
    assert {i: r["n_tokens"] for i, r in found.items()} == {i: len(model.encode(t or "")) for i, t in texts.items()}
    assert token_counts.count_tokens(none, file).count() == 0


def test_token_files(docs, none, texts):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], token_store.VOCABULARY)
    tokenizer, start, expected = Tokenizer.from_file(file), 0, {}
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected[i] = (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {i: tuple(r) for i, r in by_id(token_store.stored_tokens(docs, file)).items()} == expected
    assert token_store.stored_tokens(none, file).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2_047, 2_048, 9_001])
def test_range_coder(n):
    chance = np.random.default_rng(n)
    for ids in (chance.integers(0, 65_536, n), chance.zipf(1.3, n) % 49_408, np.full(n, 65_535), np.arange(n) % 3):
        assert (range_coder.decode(range_coder.encode(ids)) == ids).all()
    assert len(range_coder.encode(np.arange(9_000) % 3)) < 2_000


def test_damaged_block():
    coded = bytearray(range_coder.encode(np.arange(5_000)))
    coded[-200] ^= 1
    with pytest.raises(ValueError, match="block 2"):
        range_coder.decode(bytes(coded))


def test_personal_data_searches_a_text_once_per_pattern(spark):
    searches = str(personal_data.spans(F.col("text"), "[0-9]+"))
    assert searches.count("regexp_extract_all(") == 1 and searches.count("split(") == 1
