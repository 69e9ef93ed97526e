"""Near-duplicate documents: MinHash with banding, verification and connected components.

Each text's set of word shingles gives 512 minima under universal hashes. Sets that agree in all minima of
a band meet in a bucket. Copies of one set are a single node from the start. A large bucket never expands
into all its pairs: its members are first compared with its hub, the member with the most company, where a sketch of
all minima rejects most candidates and full shingle sets decide on the rest. What the hub does not tie
together is compared by how it differs from the shingles that most of the group share: sets that hardly differ
from these are similar to each other without a comparison, and others are similar only if they differ in the same way.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lexiscope.llm.components import connected_components
from lexiscope.llm.corpus import saved, table, with_ids

SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80
#: 42 bands of 6 minima miss a pair of similarity 0.8 with a chance of 3 in a million.
BANDS, BAND_MINIMA, MINIMA = 42, 6, 512
#: Minima out of 512 that may differ in their 4 sketch bits. At similarity 0.8, 96 do, give or take 9.
SKETCH_DIFFERS = 132

_RANDOM = np.random.default_rng(20_011)
_FACTORS = _RANDOM.integers(0, 1 << 32, MINIMA, np.uint32) | np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 1 << 32, MINIMA, np.uint32)
_MIXERS = _RANDOM.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_ROWS = 256  # shingles hashed at once, so that intermediate results stay in the processor's cache


def shingles(text: bytes | None, length: int) -> np.ndarray:
    """Distinct 64-bit hashes, in order, of a text's runs of length words, or of all its words if fewer.

    A-Z count as a-z; words end at ASCII white space."""
    import xxhash

    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = max(1, len(words) - length + 1)
    out = np.full(runs, min(len(words), length), np.uint64)
    for k in range(min(len(words), length)):
        out = (out ^ (out >> np.uint64(29))) * _MIXERS[0] + hashes[k:k + runs]
    return np.unique((out ^ (out >> np.uint64(32))) * _MIXERS[1])


def minima(found: np.ndarray, space: np.ndarray) -> np.ndarray:
    """The set's smallest value under each of the universal hashes. space: scratch rows to work in."""
    values = (found >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(values), len(space)):
        part = values[i:i + len(space)]
        hashed = np.multiply(part, _FACTORS, out=space[:len(part)])
        hashed += _OFFSETS
        np.minimum(least, hashed.min(0), out=least)
    return least


def bands_and_sketches(least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of minima: a 64-bit bucket for each band, and four bits of every minimum in 32 longs."""
    part = least[:, :BANDS * BAND_MINIMA].reshape(-1, BANDS, BAND_MINIMA).astype(np.uint64)
    buckets = (part * _MIXERS[2:2 + BAND_MINIMA]).sum(2) + np.arange(1, BANDS + 1, dtype=np.uint64) * _MIXERS[8]
    buckets = (buckets ^ (buckets >> np.uint64(31))) * _MIXERS[9]
    four = ((least * np.uint32(0x9E3779B1)) >> np.uint32(28)).astype(np.uint8)
    return buckets.view(np.int64), (four[:, ::2] << 4 | four[:, 1::2]).view(np.int64)


def _lists(values: np.ndarray, lengths=None):
    import pyarrow as pa

    ends = np.cumsum(lengths) if lengths is not None else np.arange(1, len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values.ravel()))


def signatures(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, set_hash, n_shingles, buckets and sketch of docs(doc_id, text, ...). Sets without shingles have no buckets."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def signed(batches):
        from hashlib import blake2b

        import pyarrow as pa

        space = np.empty((_ROWS, MINIMA), np.uint32)
        for batch in batches:
            place: dict[bytes | None, int] = {}
            of = [place.setdefault(text, len(place)) for text in batch["text"].to_pylist()]  # copies are hashed once
            least, sizes, hashes = np.empty((len(place), MINIMA), np.uint32), np.empty(len(place), np.int64), []
            for i, text in enumerate(place):
                found = shingles(text, shingle_words)
                least[i], sizes[i] = minima(found, space), len(found)
                hashes.append(blake2b(found.tobytes(), digest_size=16).digest())
            buckets, sketch = bands_and_sketches(least)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([hashes[i] for i in of], pa.binary()), pa.array(sizes[of]),
                                              _lists(buckets[of]), _lists(sketch[of])],
                                             ["doc_id", "set_hash", "n_shingles", "buckets", "sketch"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        signed, f"doc_id {kind}, set_hash binary, n_shingles long, buckets array<long>, sketch array<long>")


def shingle_sets(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and shingles, the full set of hashes, of docs(doc_id, text, ...)."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def listed(batches):
        import pyarrow as pa

        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                sets = [shingles(text, shingle_words) for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], _lists(np.concatenate(sets).view(np.int64), [len(s) for s in sets])],
                                                 ["doc_id", "shingles"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(listed, f"doc_id {kind}, shingles array<long>")


def _differing(a: str, b: str) -> Column:
    """Number of 4-bit values that differ between two sketches."""
    either = [f"({a}[{i}] ^ {b}[{i}])" for i in range(MINIMA // 16)]
    halves = [f"({x} | shiftrightunsigned({x}, 1))" for x in either]
    return F.expr(" + ".join(f"bit_count(({x} | shiftrightunsigned({x}, 2)) & 1229782938247303441L)" for x in halves))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, ...) whose full sets share at least percent of their union."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(one, "a").join(two, "b").withColumn("both", both)
            .where(F.col("both") * 100 >= (F.size("set_a") + F.size("set_b") - F.col("both")) * percent)
            .drop("set_a", "set_b", "both"))


def similar_links(docs: DataFrame, nodes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) that tie together all sets of the given similarity; within a group some are left out.

    nodes: doc_id, buckets and sketch, one row for each distinct set.
    """
    placed = nodes.select("doc_id", F.explode("buckets").alias("bucket")).repartition("bucket")  # once, for the count and the join
    shared = (placed.groupBy("bucket").agg(F.count("*").alias("company"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low != high").select("bucket", "company"))
    members = saved(placed.join(shared, "bucket"))
    involved = saved(members.select("doc_id").distinct())
    sketches = saved(with_ids(nodes.select("doc_id", "sketch"), involved))
    sets = saved(shingle_sets(with_ids(docs, involved), shingle_words))

    popular = members.groupBy("doc_id").agg(F.sum("company").alias("company"))
    hubs = (members.select("bucket", "doc_id").join(popular, "doc_id").groupBy("bucket")
            .agg(F.max(F.struct("company", "doc_id")).alias("hub")))
    beside = saved(members.select("bucket", "doc_id").join(hubs, "bucket").where("doc_id != hub.doc_id"))
    known_a, known_b = (sketches.select(F.col("doc_id").alias(x), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    spokes = (beside.groupBy(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b")).agg(F.max("hub.company").alias("company"))
              .join(known_a, "a").join(known_b, "b").where(_differing("sketch_a", "sketch_b") <= SKETCH_DIFFERS))
    tied = saved(_verified(spokes.select("a", "b", "company"), sets, percent))

    # a set goes with the most popular hub that it is tied to; sets with the same hub need no more links
    home = tied.groupBy(F.col("a").alias("doc_id")).agg(F.max(F.struct("company", "b"))["b"].alias("home"))
    # every set was compared with its hubs, so only what stands beside a hub can hold links not yet found
    housed = beside.join(home, "doc_id", "left").select("bucket", F.col("hub.doc_id").alias("group"), "doc_id", F.coalesce("home", "doc_id").alias("home"))
    mixed = housed.groupBy("bucket").agg(F.min("home").alias("low"), F.max("home").alias("high")).where("low != high").select("bucket")
    # groups whose hubs go with the same hub hold much the same sets, and are one
    joint = home.select(F.col("doc_id").alias("group"), F.col("home").alias("joint"))
    groups = (housed.join(mixed, "bucket").join(joint, "group", "left")
              .select(F.coalesce("joint", "group").alias("group"), "doc_id", "home").distinct())
    return tied.select("a", "b").unionByName(links_by_difference(groups, sets, percent))


def links_by_difference(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that tie together all similar sets of every group, for groups(group, doc_id, home).

    Sets with the same home in a group are known to be tied. d(a) is the number of shingles in which a set differs
    from the group's common ones. Two sets of sizes |a| and |b| are similar if they differ in at most
    (|a| + |b|) * near / far shingles, with near = 100 - percent and far = 100 + percent. With the excess
    far * d(a) - near * |a| of each set, this means: the sum of both excesses is at most 2 * far for every difference
    that they share. So sets are similar at once if the sum isn't above 0. Others must share so many differences
    that one is among the first of b's, the rare ones first; how many of them count depends on a's excess.
    """
    near, far = 100 - percent, 100 + percent
    full = saved(groups.join(sets, "doc_id"))
    sizes = full.groupBy("group").agg(F.count("*").alias("members"))
    common = (full.select("group", F.explode("shingles").alias("shingle")).groupBy("group", "shingle").agg(F.count("*").alias("found"))
              .join(sizes, "group").where("found * 2 > members").groupBy("group").agg(F.collect_list("shingle").alias("common")))
    shared = F.coalesce("common", F.array().cast("array<long>"))
    apart = full.join(common, "group", "left").select("group", "doc_id", "home", F.size("shingles").alias("n"), F.concat(
        F.array_except("shingles", shared), F.array_except(shared, "shingles")).alias("differences"))
    apart = saved(apart.withColumn("excess", far * F.size("differences") - near * F.col("n")).drop("n"))

    # the set closest to the common shingles takes in all that are similar to it at once
    closest = apart.groupBy("group").agg(F.min(F.struct("excess", "doc_id")).alias("closest"))
    placed = apart.join(closest, "group").withColumn("sure", F.col("excess") + F.col("closest.excess") <= 0)
    sure = placed.where("sure and doc_id != closest.doc_id").select(F.col("doc_id").alias("a"), F.col("closest.doc_id").alias("b"))
    placed = placed.withColumn("home", F.when(F.col("sure"), F.col("closest.doc_id")).otherwise(F.col("home")))

    each = placed.select("group", "doc_id", "home", "excess", "sure", F.size("differences").alias("d"), F.explode("differences").alias("shingle"))
    frequent = each.groupBy("group", "shingle").agg(F.count("*").alias("found"))
    rank = F.row_number().over(Window.partitionBy("group", "doc_id").orderBy("found", "shingle"))
    keys = saved(each.join(frequent, ["group", "shingle"]).withColumn("most", 2 * far * (F.col("d") + 1 - rank) - F.col("excess")).where("found > 1").drop("d", "found"))
    asking = keys.where("not sure").select("group", "shingle", F.col("doc_id").alias("a"), F.col("home").alias("home_a"), F.col("excess").alias("excess_a"))

    def met(asking: DataFrame, keys: DataFrame) -> DataFrame:
        pairs = asking.join(keys, ["group", "shingle"]).where("a != doc_id and home_a != home and excess_a <= most")
        return saved(_verified(pairs.select("a", F.col("doc_id").alias("b"), "group", "home").distinct(), sets, percent))

    # first with one set for each difference, then those that are still on their own with all
    best = keys.groupBy("group", "shingle").agg(F.min_by(F.struct("doc_id", "home", "most"), F.struct("excess", "doc_id")).alias("best"))
    first = met(asking, best.select("group", "shingle", "best.*"))
    joined = first.join(closest, "group").where(F.col("home") == F.col("closest.doc_id")).select("group", "a").distinct()
    late = met(asking.join(joined, ["group", "a"], "left_anti"), keys)
    return sure.unionByName(first.select("a", "b")).unionByName(late.select("a", "b"))


def duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per row of docs(doc_id, text, ...): doc_id, n_shingles, component_id, kept.

    Documents are linked if their shingle sets share at least percent of their union; component_id is the
    smallest id reachable by links. Null, empty and blank texts have no shingles and no links. Rows that
    share an id count as one document.
    """
    signed = saved(signatures(docs, shingle_words))
    nodes = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_hash")
             .agg(F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets"), F.first("sketch").alias("sketch")))
    groups = connected_components(similar_links(docs, nodes, shingle_words, percent)).withColumnRenamed("node", "doc_id")
    of_set = nodes.join(groups, "doc_id", "left").select("set_hash", F.coalesce("component", "doc_id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", "set_hash", "n_shingles").join(of_set, "set_hash", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """docs with one document of each group of near duplicates, in their own columns."""
    gone = saved(duplicate_groups(docs, shingle_words, percent).where("not kept").select("doc_id"))
    return with_ids(docs, gone, "left_anti")


def group_near_duplicates_job(spark: SparkSession, data_dir: str, shingle_words: int = 4) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one that stays."""
    return duplicate_groups(table(spark, data_dir, "documents"), shingle_words)
