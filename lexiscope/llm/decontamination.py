"""Benchmark decontamination with suffix arrays over the training text.

Every thousand whole documents are a shard with a suffix array of its own, in which every benchmark suffix
is searched by bisection. Occurrences that follow each other both in the document and in the item join into
the longest verbatim matches, given as word positions in the document. Words outside the benchmark's vocabulary can't be part of a match, so the
array leaves out stretches that are too short without them; this changes no result.

The benchmark is searched in blocks of bounded size, one pass over the documents each.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lexiscope.llm.corpus import table

#: Words of a benchmark item that must follow each other in a document to count as a match.
WINDOW = 10
#: Benchmark text sent to the executors at once.
BLOCK_BYTES = 16 << 20
#: Documents in a shard, which bounds the memory of a task.
SHARD_DOCS = 1_000
#: Occurrences looked at together, about.
BATCH = 1 << 20
#: After lower-casing A-Z, words are runs of digits, a-z and everything beyond ASCII.
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: bytes | None) -> list[bytes]:
    return _WORDS.findall(text.lower()) if text else []


@dataclass(frozen=True)
class Block:
    """Part of the benchmark. words: the word numbers (from 1) of all items, with a 0 after each item.

    places are the positions in words where a window starts, equal windows side by side, and item tells whose
    they are. The n-th distinct window has lengths[n] words and begins at places[first[n]:first[n + 1]]."""

    vocabulary: dict[bytes, int]
    words: np.ndarray
    places: np.ndarray
    item: np.ndarray
    first: np.ndarray
    lengths: np.ndarray
    items: list[str | None]


def make_block(items: Iterable[tuple[str | None, bytes | None]], window: int = WINDOW) -> Block:
    vocabulary: dict[bytes, int] = {}
    names, numbers, sizes = [], array("i"), array("q")
    for name, text in items:
        found = words_of(text)
        names.append(name)
        sizes.append(len(found))
        numbers.extend(vocabulary.setdefault(w, len(vocabulary) + 1) for w in found)
        numbers.append(0)
    words, size = np.array(numbers, np.int32), np.array(sizes, np.int64)
    windows = np.where(size > 0, np.maximum(size - window + 1, 1), 0)
    starts = np.zeros(len(words), bool)
    starts[_ranges(np.cumsum(size + 1) - size - 1, windows)] = True
    owner = np.repeat(np.arange(len(size)), size + 1)
    places = suffix_array(words, window)
    places = places[starts[places]]
    length = np.minimum(size, window)[owner[places]]
    new = np.ones(len(places), bool)
    new[1:] = length[1:] != length[:-1]
    for k in range(window):
        here = words[np.minimum(places + k, len(words) - 1)] if len(places) else places
        new[1:] |= (here[1:] != here[:-1]) & (k < length[1:])
    first = np.flatnonzero(new)
    return Block(vocabulary, words, places, owner[places], np.append(first, len(places)), length[first], names)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of text in the order of their suffixes, compared over depth numbers at least."""
    _, rank = np.unique(text, return_inverse=True)
    order, known = np.argsort(rank, kind="stable"), 1
    while known < depth and len(text):
        later = np.zeros(len(text), np.int64)
        later[:-known] = rank[known:] + 1
        key = rank.astype(np.int64) * (len(text) + 2) + later
        order = np.argsort(key, kind="stable")
        rank = np.empty(len(text), np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) > 0)])
        known *= 2
    return order


def _bound(text: np.ndarray, order: np.ndarray, words: np.ndarray, places: np.ndarray, lengths: np.ndarray, upper: bool) -> np.ndarray:
    """For the window at each of these places in words, the first place in order whose suffix is not below (upper: above) it."""
    low = np.zeros(len(places), np.int64)
    high = np.full(len(places), len(order), np.int64)
    while (open_ := low < high).any():
        mid = (low + high) // 2
        at = order[np.minimum(mid, len(order) - 1)]
        sign = np.zeros(len(low), np.int64)  # of the suffix against the window
        for k in range(lengths.max()):
            differs = (sign == 0) & (k < lengths)
            sign[differs] = np.sign(text[np.minimum(at[differs] + k, len(text) - 1)] - words[places[differs] + k])
        right = open_ & ((sign <= 0) if upper else (sign < 0))
        low, high = np.where(right, mid + 1, low), np.where(open_ & ~right, mid, high)
    return low


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for counts[0] numbers, then the same for the next ones."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def _runs(text: np.ndarray, order: np.ndarray, low: np.ndarray, counts: np.ndarray, places: np.ndarray, item: np.ndarray,
          lengths: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Rows (item, start, end) of text: the stretches that can't grow, for each place and its counts occurrences from low on."""
    starts, ends = [np.empty((3, 0), np.int64)], [np.empty((3, 0), np.int64)]
    cuts = np.searchsorted(np.cumsum(counts), np.arange(0, counts.sum(), BATCH), side="right")
    for a, b in zip(cuts, [*cuts[1:], len(counts)]):
        many = counts[a:b]
        at, place = order[_ranges(low[a:b], many)], np.repeat(places[a:b], many)
        whose, length = np.repeat(item[a:b], many), np.repeat(lengths[a:b], many)
        # an occurrence begins a run unless the word before it is the same in both texts; ends are alike
        begins = (text[at - 1] != words[place - 1]) | (text[at - 1] == 0)
        after, beyond = at + length, place + length
        stops = (text[after] != words[beyond]) | (text[after] == 0)
        starts.append(np.stack([at - place, at, whose])[:, begins])
        ends.append(np.stack([at - place, after, whose])[:, stops])
    # between the same two texts at the same distance, runs can't overlap, so the n-th end belongs to the n-th start
    start, end = (np.concatenate(parts, axis=1) for parts in (starts, ends))
    start, end = (part[:, np.lexsort((part[1], part[2], part[0]))] for part in (start, end))
    return np.stack([start[2], start[1], end[1]], axis=1)


def longest_matches(docs: list[list[bytes]], block: Block) -> np.ndarray:
    """Rows (document, item, first word, end): the longest matches of every item in a shard of documents.

    A match is a stretch of the document that stands in the item word for word. Those inside a longer match with
    the same item are left out; others may overlap."""
    none = np.empty((0, 4), np.int64)
    if not len(block.places):
        return none
    seen = block.vocabulary.get
    text = np.array([i for words in docs for i in (*[seen(w, 0) for w in words], 0)], np.int64)
    # stretches of known words that can hold a window; each keeps the 0 after it
    stops = np.flatnonzero(text == 0)
    begins = np.concatenate([[0], stops[:-1] + 1]) if len(stops) else stops
    long = stops - begins >= block.lengths.min()
    origin = _ranges(begins[long], (stops - begins + 1)[long])
    if not len(origin):
        return none
    first_word = np.cumsum([0] + [len(words) + 1 for words in docs])
    text = text[origin]
    # only windows whose words all occur in this shard are searched
    lacking = np.ones(len(block.vocabulary) + 1, bool)
    lacking[text] = False
    missing = np.concatenate([[0], np.cumsum(lacking[block.words])])
    example = block.places[block.first[:-1]]
    likely = np.flatnonzero(missing[example + block.lengths] == missing[example])
    if not len(likely):
        return none
    order = suffix_array(text, int(block.lengths.max()))
    low, high = (_bound(text, order, block.words, example[likely], block.lengths[likely], upper) for upper in (False, True))
    found = high > low
    likely, low, high = likely[found], low[found], high[found]
    equal = np.diff(block.first)[likely]  # places of each window
    chosen = _ranges(block.first[likely], equal)
    item, start, end = _runs(text, order, np.repeat(low, equal), np.repeat(high - low, equal), block.places[chosen], block.item[chosen],
                             np.repeat(block.lengths[likely], equal), block.words).T
    by = np.lexsort((-end, start, item))
    item, start, end = item[by], start[by], end[by]
    reach = np.maximum.accumulate(item * (len(text) + 1) + end)
    longest = np.ones(len(item), bool)
    longest[1:] = reach[1:] > np.maximum(reach[:-1], item[1:] * (len(text) + 1))
    item, size, start = item[longest], (end - start)[longest], origin[start[longest]]
    doc = np.searchsorted(first_word, start, side="right") - 1
    return np.stack([doc, item, start - first_word[doc], start - first_word[doc] + size], axis=1)


def benchmark_blocks(benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """benchmark(item_id, text, ...) in blocks of about block_bytes. Null texts have no words."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    total = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + total // block_bytes
    for n in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == n)
        yield make_block(((r["item"], bytes(r["text"]) if r["text"] is not None else None) for r in part.toLocalIterator()), window)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The longest verbatim matches between docs(doc_id, text, ...) and benchmark(item_id, text, ...).

    Rows: doc_id, text_hash, n_words, item_id, first_word, end_word (exclusive). An item shorter than the
    window matches as a whole. Each document also has a row without a match, so that none is missing.
    """
    source = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_hash long, n_words long, item_id string, first_word long, end_word long"
    found = None
    for n, block in enumerate(benchmark_blocks(benchmark, window, block_bytes)):

        def search(shards, block=block, first=n == 0):
            for shard in (batch[i:i + SHARD_DOCS] for batch in shards for i in range(0, len(batch), SHARD_DOCS)):
                words = [words_of(t) for t in shard["text"]]
                rows = longest_matches(words, block)
                ids, hashes, lengths = shard["doc_id"].to_numpy(), shard["text_hash"].to_numpy(), np.array([len(w) for w in words], np.int64)
                if first:
                    yield pd.DataFrame({"doc_id": ids, "text_hash": hashes, "n_words": lengths, "item_id": None, "first_word": 0, "end_word": 0})
                yield pd.DataFrame({"doc_id": ids[rows[:, 0]], "text_hash": hashes[rows[:, 0]], "n_words": lengths[rows[:, 0]],
                                    "item_id": pd.Series([block.items[i] for i in rows[:, 1]], dtype=object), "first_word": rows[:, 2], "end_word": rows[:, 3]})

        part = source.mapInPandas(search, schema)
        found = part if found is None else found.unionByName(part)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    n_hit counts the words inside any match. Null and empty texts have no words. Rows that repeat both id
    and text are returned once. Items without an id count as hits, not as items.
    """
    before = Window.partitionBy("doc_id", "text_hash").orderBy("first_word", "end_word").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end_word") - F.greatest(F.col("first_word"), F.coalesce(F.max("end_word").over(before), F.lit(0))))
    items = F.array_sort(F.collect_set("item_id"))
    return (benchmark_matches(docs, benchmark, window, block_bytes).withColumn("fresh", fresh)
            .groupBy("doc_id", "text_hash").agg(F.max("n_words").alias("n_words"), F.sum("fresh").alias("n_hit"),
                                                F.size(items).cast("long").alias("n_items"),
                                                F.sha2(F.array_join(items, ","), 256).alias("items_sha256"))
            .select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", (F.col("n_hit") > 0).alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """docs without the documents that hold any match, in their own columns."""
    for block in benchmark_blocks(benchmark, window, block_bytes):

        def clean(shards, block=block):
            import pyarrow as pa

            for shard in (batch.slice(i, SHARD_DOCS) for batch in shards for i in range(0, batch.num_rows, SHARD_DOCS)):
                words = [words_of(t) for t in shard["text"].cast(pa.binary()).to_pylist()]
                keep = np.ones(len(words), bool)
                keep[longest_matches(words, block)[:, 0]] = False
                yield shard.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def find_benchmark_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words also stand in benchmark items, and in which."""
    return contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
