"""Toxicity by weak supervision: many small voters, a label model that weighs them, and a linear classifier.

Words, and beginnings and ends of words, that stand out in toxic documents become lexicon and pattern voters. A voter
votes "toxic" where it occurs and abstains elsewhere. The label model starts from the labels and then goes
by the votes alone: it estimates how often each voter fires in toxic and in other documents, and which voters merely
repeat each other. A linear classifier learns its posterior labels, on more words and patterns than there are voters.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lexiscope.llm.corpus import saved, table

#: Labelled documents that the models are fitted on, taken evenly by their ids.
SAMPLE_ROWS = 20_000
#: Lengths of the beginnings and ends of words that count as patterns.
PATTERN_LENGTHS = range(3, 7)
#: Words and patterns that the classifier weighs, and how many of them vote.
FEATURES, VOTERS = 2_000, 400
#: What a feature's log-likelihood ratio must reach. By chance one in a million words does.
MIN_RATIO = 24.0
#: Steps of the classifier's fit.
STEPS = 400
#: Documents whose score reaches this count as toxic.
TOXIC_SCORE = 0.7


def word_features(word: str) -> list[str]:
    """The word itself, and its beginnings 'ab*' and ends '*yz'."""
    lengths = [n for n in PATTERN_LENGTHS if n < len(word)]
    return [word, *(word[:n] + "*" for n in lengths), *("*" + word[-n:] for n in lengths)]


def text_words(text: str | None) -> set[str]:
    """Distinct runs of letters, in lower case."""
    import re

    return set(re.findall(r"[^\W\d_]+", text.lower())) if text else set()


def likelihood_ratio(toxic: Column, other: Column, n_toxic: int, n_other: int) -> Column:
    """Twice the log-likelihood ratio of a feature found in so many toxic and other documents; 0 if it isn't typical of toxic ones."""
    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    share, both = n_toxic / (n_toxic + n_other), toxic + other
    return F.when(toxic > both * share, 2 * (part(toxic, both * share) + part(other, both * (1 - share)))).otherwise(0.0)


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass
class LabelModel:
    """Two classes of documents in which voters fire with different chances. That one abstains tells nothing."""

    prior: float
    fires: np.ndarray  # chance of each voter to fire in other and in toxic documents
    independence: np.ndarray  # weight of each voter: 1 if it repeats no other, less if it does

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Chance of each row of votes to be toxic."""
        odds = votes @ (np.log(self.fires[1] / self.fires[0]) * self.independence) + np.log(self.prior / (1 - self.prior))
        return _chance(odds)


def fit_label_model(votes: np.ndarray, toxic: np.ndarray, steps: int = 3) -> LabelModel:
    """Expectation maximisation from the votes; the given labels (0 or 1) are where it starts, and set the share of toxic documents.

    Voters that fire together more often than their classes explain are correlated; each counts for its share."""
    prior = float(toxic.mean())
    for _ in range(steps):
        classes = np.stack([1 - toxic, toxic])
        fires = (classes @ votes + 0.01) / (classes.sum(1)[:, None] + 1)
        rest = votes - classes.T @ fires
        spread = np.sqrt((rest ** 2).sum(0)) + 1e-9
        correlation = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(correlation, 1)
        model = LabelModel(prior, fires, 1 / (correlation ** 2).sum(1))
        toxic = model.posterior(votes)
    return model


def fit_linear(rows: np.ndarray, columns: np.ndarray, target: np.ndarray, width: int, ridge: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression on the posterior labels; the last one is the constant.

    rows and columns name the features that occur. Every weight has a step size of its own (Adam), which shrinks."""
    weights, mean, square = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, STEPS + 1):
        score = np.bincount(rows, weights[columns], len(target)) + weights[-1]
        miss = _chance(score) - target
        slope = np.append(np.bincount(columns, miss[rows], width), miss.sum()) / len(target) + ridge * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        rate = 0.2 * (1 - step / (STEPS + 1))
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights


def labelled_words(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """toxic and words of the labelled documents, or of a fixed sample of about sample_rows of them."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample_rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    kind = "toxic int, words array<string>"

    def split(batches):
        import pyarrow as pa

        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array([sorted(text_words(t)) for t in batch["text"].to_pylist()], pa.list_(pa.string()))],
                                             ["toxic", "words"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(picked), "doc_id").select("toxic", "text").mapInArrow(split, kind)


def typical_features(words: DataFrame, most: int = FEATURES) -> list[str]:
    """The words and patterns that tell toxic documents best from others, the best first."""
    def counted(batches):
        from collections import Counter

        import pyarrow as pa

        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for toxic, found in zip(batch["toxic"].to_pylist(), batch["words"].to_pylist()):
                seen[toxic].update({f for word in found for f in word_features(word)})
        for toxic, counts in seen.items():
            names = list(counts)
            for i in range(0, len(names), 10_000):
                part = names[i:i + 10_000]
                n = [counts[f] for f in part]
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array([v * toxic for v in n], pa.int64()), pa.array([v * (1 - toxic) for v in n], pa.int64())],
                                                 ["feature", "toxic", "other"])

    sizes = dict(words.groupBy("toxic").count().collect())
    if not sizes.get(1) or not sizes.get(0):
        return []
    counts = words.mapInArrow(counted, "feature string, toxic long, other long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    ratio = likelihood_ratio(F.col("toxic"), F.col("other"), sizes[1], sizes[0])
    best = counts.select("feature", ratio.alias("ratio")).where(F.col("ratio") >= MIN_RATIO).orderBy(F.desc("ratio"), "feature").limit(most)
    return [row["feature"] for row in best.collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[dict[str, float], float]:
    """Weights of words and patterns, and the constant. Without toxic and other labels there are none, and every score is 0."""
    words = saved(labelled_words(docs, labels, sample_rows))
    names = typical_features(words)
    if not names:
        return {}, -np.inf
    place = {name: i for i, name in enumerate(names)}

    def placed(batches):
        import pyarrow as pa

        for batch in batches:
            found = [sorted({place[f] for word in part for f in word_features(word) if f in place}) for part in batch["words"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.list_(pa.int32()))], ["toxic", "found"])

    # sorted, so that the models are the same whatever order the rows came in
    known = sorted((row["toxic"], row["found"]) for row in words.mapInArrow(placed, "toxic int, found array<int>").collect())
    toxic, found = np.array([t for t, _ in known], float), [f for _, f in known]
    rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
    columns = np.fromiter((c for f in found for c in f), np.int64, len(rows))
    votes = np.zeros((len(found), min(VOTERS, len(names))), np.float32)
    voting = columns < votes.shape[1]
    votes[rows[voting], columns[voting]] = 1
    target = fit_label_model(votes, toxic).posterior(votes)
    weights = fit_linear(rows, columns, target, len(names))
    return dict(zip(names, weights[:-1].tolist())), float(weights[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per row of docs(doc_id, text, ...): doc_id, score from 0 to 1, and predicted, 1 from TOXIC_SCORE on.

    labels(doc_id, toxic, ...) are all that is learnt from; null ones don't count, and of several for one id the highest does.
    A score depends on the text alone. Null and empty texts have no words and get the score of such a text.
    """
    weights, constant = fit_toxicity(docs, labels, sample_rows)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scored(batches):
        from functools import lru_cache

        import pyarrow as pa

        @lru_cache(200_000)
        def weighed(word: str) -> tuple[str, ...]:
            return tuple(f for f in word_features(word) if f in weights)

        def total(words: Iterable[str]) -> float:
            return constant + sum(weights[f] for f in sorted({f for word in words for f in weighed(word)}))

        for batch in batches:
            sums = np.array([total(text_words(text)) for text in batch["text"].to_pylist()], float)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(_chance(sums))], ["doc_id", "score"])

    result = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(scored, f"doc_id {kind}, score double")
    return result.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def score_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity. A third of all ids is held out: their labels are not learnt from."""
    docs, labels = (table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return score_toxicity(docs, labels.where(~held_out)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
