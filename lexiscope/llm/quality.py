"""Quality rules: an isolation forest over rule statistics of each text.

Random splits over the statistics of labelled documents isolate unusual ones after few steps. The mean path
length gives each document an anomaly score; the labels set the score above which a document goes. Every
labelled document has a part in a tree and in that limit. Two plain rules, on length and on repetition, hold besides.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lexiscope.llm.corpus import table
from lexiscope.session import checkpoint_dir

SYMBOLS = b"#*$%&|<>"
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
#: Trees, and the number of documents that a tree's path lengths are stated for. A tree grows from at least as many,
#: if there are so many, and all trees together from every labelled document.
TREES, TREE_ROWS = 200, 256
#: Bad documents in a tree, as a share of the good ones; more of them would not be isolated.
BAD_SHARE = 0.03
#: Share of good labelled documents that the threshold may reject.
GOOD_REJECTED = 0.002
#: Decimals of a score. They bound the number of different scores that the threshold is chosen from.
SCORE_DIGITS = 4

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_joined")
_MARKS, _UPPER, _LETTERS = b"!?*#$%&|<>", bytes(range(65, 91)), bytes(range(97, 123))


def rule_statistics(text: bytes | None) -> tuple[int, ...]:
    """COUNTS of one UTF-8 text: words, their characters, symbols, repeated lines, words in repeated
    three-word windows, capital letters, words that end in a mark, and ASCII letters."""
    if not text:
        return (0,) * len(COUNTS)
    words = text.split()  # bytes split at ASCII white space alone
    seen: set[bytes] = set()
    repeated_lines = 0
    for line in text.split(b"\n"):
        if line.strip():
            repeated_lines += line in seen
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, covered = Counter(windows), 0  # covered: end of the words counted so far
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    joined = b"".join(words)
    chars = len(joined.decode("utf-8", "replace"))
    count = lambda of: len(text) - len(text.translate(None, of))
    return (len(words), chars, count(SYMBOLS), repeated_lines, repeated, count(_UPPER),
            sum(w[-1] in _MARKS for w in words), count(_UPPER + _LETTERS))


def features(counts: np.ndarray) -> np.ndarray:
    """Rates that don't depend on a text's length, one row per row of COUNTS. Repetition has a plain rule
    of its own, and below its limit it is common in good texts."""
    words, chars, symbols, _, _, upper, marks, letters = counts.astype(float).T
    per = np.maximum(words, 1)
    return np.stack([symbols / per, upper / np.maximum(letters, 1), marks / per, chars / per], axis=1)


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays: split feature (-1 at a leaf), split value, left child (right is next), path length."""

    feature: np.ndarray
    value: np.ndarray
    left: np.ndarray
    length: np.ndarray
    usual: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1 for each row; the higher, the fewer splits isolate it."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for tree in range(len(self.feature)):
            at = np.zeros(len(rows), np.int64)
            while ((split := self.feature[tree, at]) >= 0).any():
                right = rows[every, np.maximum(split, 0)] >= self.value[tree, at]
                at = np.where(split >= 0, self.left[tree, at] + right, at)
            total += self.length[tree, at]
        return np.round(2.0 ** (-total / len(self.feature) / self.usual), SCORE_DIGITS)


def _usual_length(n: float) -> float:
    """Mean path length of an unsuccessful search in a binary tree of n rows."""
    return max(1.0, 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n) if n > 2 else max(0.0, n - 1.0)


def grow_tree(rows: np.ndarray, seed: int) -> tuple[list, list, list, list]:
    """The arrays of one tree over all rows. Path lengths are those of a tree over TREE_ROWS rows, whatever their number."""
    rng = np.random.default_rng((7, seed))
    size = min(TREE_ROWS, len(rows))
    depth = int(np.ceil(np.log2(max(size, 2)))) + 4
    feature, value, left, length = [-1], [0.0], [0], [0.0]
    open_ = [(0, rows, 0)]
    while open_:
        node, part, level = open_.pop()
        share = size * len(part) / len(rows)
        low, high = part.min(0), part.max(0)
        wide = np.flatnonzero(high > low)
        if level >= depth or share <= 1 or not len(wide):
            length[node] = level + _usual_length(share)
            continue
        k = rng.choice(wide)
        cut = low[k] + (high[k] - low[k]) * (1 - rng.random())  # above low, so both sides have rows
        right = part[:, k] >= cut
        feature[node], value[node], left[node] = int(k), float(cut), len(feature)
        open_ += [(len(feature), part[~right], level + 1), (len(feature) + 1, part[right], level + 1)]
        for array, blank in ((feature, -1), (value, 0.0), (left, 0), (length, 0.0)):
            array += [blank, blank]
    return feature, value, left, length


def fit_forest(known: DataFrame) -> IsolationForest | None:
    """A forest over all rows of known(doc_id, COUNTS, good); without rows none.

    Each document belongs to one tree, and by chance to others: the good ones to so many that every tree has enough
    of them, also beside the bad ones."""
    n, n_good = known.agg(F.count("*"), F.count_if("good")).first()
    if not n:
        return None
    n_bad = n - n_good
    often = min(1.0, max(TREE_ROWS, n_bad / BAD_SHARE / TREES) / n_good) if n_good else min(1.0, TREE_ROWS / n)
    seldom = min(often, BAD_SHARE * often * n_good / n_bad) if n_good and n_bad else often
    more = F.when(F.col("good"), int(often * (1 << 20))).otherwise(int(max(0.0, seldom - (seldom < 1) / TREES) * (1 << 20)))
    trees = F.filter(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: (t == F.pmod(F.xxhash64("doc_id"), F.lit(TREES)))
                     | (F.pmod(F.xxhash64("doc_id", t), F.lit(1 << 20)) < more))

    def grown(rows: pd.DataFrame) -> pd.DataFrame:
        tree = int(rows["tree"].iloc[0])
        parts = grow_tree(features(rows[list(COUNTS)].to_numpy()), tree)
        return pd.DataFrame([(tree, *parts)], columns=["tree", "feature", "value", "left", "length"])

    found = (known.select(F.explode(trees).alias("tree"), *COUNTS).groupBy("tree")
             .applyInPandas(grown, "tree int, feature array<int>, value array<double>, left array<int>, length array<double>")
             .toPandas().sort_values("tree"))
    nodes = max(map(len, found["feature"]))
    whole = lambda name: np.stack([np.pad(np.asarray(a), (0, nodes - len(a))) for a in found[name]])
    return IsolationForest(whole("feature"), whole("value"), whole("left"), whole("length"), max(_usual_length(min(n, TREE_ROWS)), 1.0))


def calibrate(levels: np.ndarray, good: np.ndarray, bad: np.ndarray, good_rejected: float = GOOD_REJECTED) -> float:
    """The score from which on documents go, from the numbers of good and bad ones at each ascending score.

    It parts the labels best among those that reject no more than the given share of good ones. Without
    labels of both kinds nothing goes."""
    if not good.sum() or not bad.sum():
        return 2.0
    bad_at = bad[::-1].cumsum()[::-1] / bad.sum()
    good_at = good[::-1].cumsum()[::-1] / good.sum()
    fair = good_at <= good_rejected
    if not fair.any():
        return 2.0
    best = np.flatnonzero(fair)[np.argmax((bad_at - good_at)[fair])]
    below = levels[best - 1] if best else 0.0
    return float((below + levels[best]) / 2)


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (n_repeat_words * 100 > n_words * MAX_REPEATED_PERCENT)


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and COUNTS of every row of docs, saved, so that texts are read once."""
    def measured(batches):
        for batch in batches:
            counts = pd.DataFrame([rule_statistics(t) for t in batch["text"]], columns=list(COUNTS))
            counts.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield counts

    kind = docs.schema["doc_id"].dataType.simpleString()
    checkpoint_dir(docs.sparkSession)
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        measured, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS)).checkpoint()


def fit_quality(counted: DataFrame, labels: DataFrame) -> tuple[IsolationForest | None, float]:
    """Forest and threshold from all labelled documents of text_statistics() that pass the plain rules.

    labels(doc_id, quality, ...) has quality 1 for good documents and 0 for bad ones; null ones don't count.
    """
    known = (counted.where(~base_failed(F.col("n_words"), F.col("n_repeat_words")))
             .join(labels.select("doc_id", (F.col("quality") == 1).alias("good")).dropna(), "doc_id").checkpoint())
    forest = fit_forest(known)
    if forest is None:
        return None, 2.0

    def scored(batches):
        for batch in batches:
            yield pd.DataFrame({"score": forest.scores(features(batch[list(COUNTS)].to_numpy())), "good": batch["good"].to_numpy()})

    levels = (known.mapInPandas(scored, "score double, good boolean").groupBy("score")
              .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toPandas().sort_values("score"))
    return forest, calibrate(*(levels[c].to_numpy() for c in ("score", "good", "bad")))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of docs(doc_id, text, ...): doc_id, the first five COUNTS, base_failed, score, kept.

    Null and empty texts have no words and fail. Without labels the plain rules decide alone.
    """
    counted = text_statistics(docs)
    forest, threshold = fit_quality(counted, labels)

    def judged(batches):
        for batch in batches:
            out = batch[["doc_id", *COUNTS[:5]]]
            yield out.assign(score=forest.scores(features(batch[list(COUNTS)].to_numpy())) if forest else 0.0)

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = counted.mapInPandas(judged, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS[:5]) + ", score double")
    return (scored.withColumn("base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") < threshold)))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of docs that judge_quality() keeps, in their own columns."""
    forest, threshold = fit_quality(text_statistics(docs), labels)

    def good(batches):
        import pyarrow as pa

        for batch in (part.slice(i, 1_000) for part in batches for i in range(0, part.num_rows, 1_000)):
            counts = np.array([rule_statistics(t) for t in batch["text"].cast(pa.binary()).to_pylist()], np.int64).reshape(-1, len(COUNTS))
            failed = (counts[:, 0] < MIN_WORDS) | (counts[:, 4] * 100 > counts[:, 0] * MAX_REPEATED_PERCENT)
            odd = forest.scores(features(counts)) >= threshold if forest else False
            yield batch.filter(pa.array(~failed & ~np.broadcast_to(odd, failed.shape)))

    return docs.mapInArrow(good, docs.schema)


def judge_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's rule statistics and the verdict on it."""
    return judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")).drop("score")
