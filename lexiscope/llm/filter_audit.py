"""How five document filters interact: what each removes in every order that they can be applied in.

One pass of a finite-state transducer over the UTF-8 bytes finds all that the filters need. Two small tables
drive it: the kind of every byte value, and what a state and a kind emit. A state depends on the byte before
alone, so all bytes of a batch are looked up at once. The word spans that it emits go into a hash table, which
compares the words themselves where hashes agree. Documents then shrink to counts by the set of filters that
they fail, and the 120 orders are played through on these.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise, permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lexiscope.llm.corpus import table

#: A: too few words. B: too few distinct words. C: too many capitals. D: symbols. E: a copy of another document.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 100, 80, 10
SPACES, CAPITALS, SYMBOLS = b" \t\n\v\f\r", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"

# kinds of bytes
_PLAIN, _SPACE, _CAPITAL, _SYMBOL, _CONTINUATION = range(5)
_KIND = np.full(256, _PLAIN, np.uint8)
_KIND[list(SPACES)], _KIND[list(CAPITALS)], _KIND[list(SYMBOLS)], _KIND[0x80:0xC0] = _SPACE, _CAPITAL, _SYMBOL, _CONTINUATION
# what a byte emits, by state (0 between words, 1 in a word) and kind
_POINT, _START, _END, _UPPER, _SIGN = 1, 2, 4, 8, 16
_EMIT = np.array([[_POINT | _START, _POINT, _POINT | _START | _UPPER, _POINT | _START | _SIGN, _START],
                  [_POINT, _POINT | _END, _POINT | _UPPER, _POINT | _SIGN, 0]], np.uint8)

#: Documents scanned at once.
_ROWS = 500


def text_counts(texts: Sequence[bytes | None]) -> np.ndarray:
    """Words, distinct words, capitals, code points and symbols of each text. Null counts as empty."""
    data = b"".join((text or b"") + b" " for text in texts)  # the added blank ends a text's last word
    ends = np.cumsum([0, *(len(text or b"") + 1 for text in texts)])
    kinds = _KIND[np.frombuffer(data, np.uint8)]
    in_word = np.zeros(len(kinds), np.uint8)
    np.not_equal(kinds[:-1], _SPACE, out=in_word[1:].view(bool))
    emitted = _EMIT[in_word, kinds]
    places = {sign: np.flatnonzero(emitted & sign) for sign in (_START, _END, _UPPER, _SIGN)}
    counts = {sign: np.searchsorted(found, ends) for sign, found in places.items()}
    points = np.add.reduceat(emitted & _POINT, ends[:-1], dtype=np.int64) - 1 if len(texts) else np.empty(0, np.int64)
    spans = list(zip(places[_START].tolist(), places[_END].tolist()))
    distinct = [len({data[start:end] for start, end in spans[first:last]}) for first, last in pairwise(counts[_START].tolist())]
    return np.stack([np.diff(counts[_START]), np.array(distinct, np.int64), np.diff(counts[_UPPER]), points, np.diff(counts[_SIGN])], 1)


def failed_filters(counts: np.ndarray) -> np.ndarray:
    """Bits of the filters A to D that each row of text_counts() fails, A being bit 0."""
    words, distinct, capitals, points, symbols = counts.T
    failed = [words < MIN_WORDS, distinct * 100 < words * MIN_DISTINCT_PERCENT, capitals * 100 > points * MAX_CAPITAL_PERCENT, symbols > 0]
    return sum(f.astype(np.int64) << bit for bit, f in enumerate(failed))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, failed, good, toxic and documents: how many documents of a part fail exactly the filters in failed.

    Of documents with the same text, the one with the smallest id passes filter E.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scanned(batches):
        from hashlib import blake2b

        import pyarrow as pa

        for batch in (part.slice(i, _ROWS) for part in batches for i in range(0, part.num_rows, _ROWS)):
            texts = batch["text"].to_pylist()
            digests = [blake2b(text or b"", digest_size=16).digest() for text in texts]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], pa.array(digests, pa.binary()),
                                              pa.array(failed_filters(text_counts(texts)))], ["doc_id", "part", "digest", "failed"])

    failed = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), F.col("text").cast("binary").alias("text")).mapInArrow(
        scanned, f"doc_id {kind}, part string, digest binary, failed long")
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    # a text with any number of copies is a few rows from here on
    texts = (failed.join(known, "doc_id", "left")
             .groupBy("digest", "part", "failed", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
             .agg(F.count("*").alias("rows"), F.min("doc_id").alias("least")))
    first = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("least").asc_nulls_last(), "part", "good", "toxic")) == 1
    copies = texts.withColumn("first", first.cast("long"))
    either = F.inline(F.array(F.struct(F.col("failed"), F.col("first").alias("documents")),
                              F.struct((F.col("failed") + 16).alias("failed"), (F.col("rows") - F.col("first")).alias("documents"))))
    return copies.select("part", "good", "toxic", either).groupBy("part", "failed", "good", "toxic").agg(F.sum("documents").alias("documents"))


def _all_orders(rows: pd.DataFrame) -> pd.DataFrame:
    """The result of one part, from its at most 128 rows of failure_counts()."""
    failed, n = rows["failed"].to_numpy(), rows["documents"].to_numpy()
    good, toxic = n * rows["good"].to_numpy(), n * rows["toxic"].to_numpy()
    out, total = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        earlier = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << FILTERS.index(letter)
            gone, fails = failed & earlier != 0, failed & bit != 0
            removed = int(n[fails & ~gone].sum())
            total[letter] += removed
            out.append(("".join(order), step, int(n[~fails & ~gone].sum()), removed, int(n[fails & gone].sum()), int(n[failed == bit].sum()),
                        int(good[fails & ~gone].sum()), int(toxic[fails & ~gone].sum())))
            earlier |= bit
    table_ = pd.DataFrame(out, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
    table_.insert(0, "part", rows["part"].iloc[0])
    return table_.assign(shapley=[total[order[step - 1]] for order, step in zip(table_["filter_order"], table_["step"])])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part, order of the five filters and step of it.

    docs(doc_id, text, lang, ...), with parts by lang; labels(doc_id, quality, toxic, ...). kept: documents left after the
    step; removed: by it; redundant: failing its filter but removed before; unique_fails: failing no other;
    good_lost and toxic_lost: removed ones labelled quality 1 or toxic 1; shapley: what its filter removes,
    summed over all orders. Null texts are empty, a null lang is the part ''. Of rows with the same id and
    text one passes filter E. A document with several labels is good or toxic if any of them says so.
    """
    return failure_counts(docs, labels).groupBy("part").applyInPandas(
        _all_orders, "part string, filter_order string, step int, " + ", ".join(
            f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")))


def audit_filters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of the five filters removes from the documents of every language, in every order."""
    return audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
