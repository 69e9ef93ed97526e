"""Mixing sources to target weights by a low-discrepancy schedule.

Golden-ratio points, mapped through the sources' cumulative shares, name the source of every slot; each
source thus gets its share in any stretch of the schedule. A source's documents, shuffled anew for every
pass over them, form a stream that is cut into blocks of equal word count, and its n-th slot takes the
n-th block. Running sums are built from sums per hash cell, so no task orders a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lexiscope.llm.corpus import saved, table, word_count

WEIGHTS = (1, 2, 3)
#: No document is taken more often than this.
MAX_PASSES = 3
#: Slots in the schedule, whatever the size of the corpus: a block holds this share of all words. A source
#: misses its target by a few blocks at most.
SLOTS = 1 << 20
GOLDEN = 0.6180339887498949
#: Parts of the unit interval in which slots look up their source.
GRID = 4_096
#: Slots numbered together, and bits of the hash that deals a source's documents into cells.
CHUNK, CELL_BITS = 65_536, 10


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """For documents (source, size): source, source_no, source_size and target in words, one row per source.

    Sources in code point order, null last, take the weights in turn and share all words by weight. A
    target stops at max_passes times its source's size; the excess goes to the others by weight.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "source_no")
    # one row per source: few rows, so windows over all of them are cheap
    per = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
           .withColumn("source_no", F.row_number().over(by_name) - 1)
           .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1))
           .withColumn("most", F.col("source_size") * max_passes)
           .withColumn("room", F.col("most") / F.col("weight"))
           .withColumn("total", F.sum("source_size").over(everything))
           .withColumn("full", F.sum("most").over(by_room) - F.col("most"))
           .withColumn("open", F.sum("weight").over(everything) - F.sum("weight").over(by_room) + F.col("weight"))
           .withColumn("level", (F.col("total") - F.col("full")) / F.col("open")))
    # the first source with room for its share sets the level for itself and all after it
    level = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "source_no", "level"))).over(everything)
    return per.select("source", "source_no", "source_size", F.least(
        F.col("most").cast("double"), F.col("weight") * F.coalesce(level["level"], F.col("room"))).alias("target"))


def _slots(spark: SparkSession, targets: DataFrame, total: int, block_words: int) -> DataFrame:
    """(slot, source_no, block): the schedule; block counts the slots of the same source before it."""
    before = Window.orderBy("source_no")
    shares = (targets.where("target > 0")
              .withColumn("high", F.sum("target").over(before) / total)
              .withColumn("low", F.coalesce(F.lag("high").over(before), F.lit(0.0)))
              .withColumn("high", F.when(F.lead("source_no").over(before).isNull(), 2.0).otherwise(F.col("high"))))
    cells = shares.select("source_no", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * GRID), F.least(F.floor(F.col("high") * GRID), F.lit(GRID - 1)))).alias("cell"))
    slot = F.col("slot")
    far = GOLDEN * CHUNK % 1  # in two steps, so that late slots keep their precision
    point = (slot % CHUNK * GOLDEN + (slot - slot % CHUNK) / CHUNK * far % 1 + 0.5) % 1
    slots = (spark.range(-(-total // block_words)).select(F.col("id").alias("slot")).withColumn("point", point)
             .withColumn("cell", F.floor(F.col("point") * GRID)).join(cells, "cell")
             .where("low <= point and point < high").select("slot", "source_no", F.floor(slot / CHUNK).alias("chunk")))
    counts = slots.groupBy("source_no", "chunk").count()
    earlier = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("source_no", "chunk", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source_no", "chunk").orderBy("slot")
    return slots.join(offsets, ["source_no", "chunk"]).select(
        "slot", "source_no", (F.col("offset") + F.row_number().over(within) - 1).alias("block"))


def _streams(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """(doc_id, source_no, size, pass, start): where each document begins in its source's stream."""
    passes = F.ceil(F.col("target") / F.col("source_size")).cast("int")
    order = F.xxhash64("doc_id", "pass")
    dealt = (sized.where("size > 0").join(targets.where("target > 0").drop("source"), "source_no")
             .withColumn("pass", F.explode(F.sequence(F.lit(0), passes)))
             .withColumn("order", order).withColumn("cell", F.shiftrightunsigned("order", 64 - CELL_BITS)))
    earlier = Window.partitionBy("source_no", "pass").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (dealt.groupBy("source_no", "pass", "cell").agg(F.sum("size").alias("words"))
             .select("source_no", "pass", "cell", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset")))
    within = Window.partitionBy("source_no", "pass", "cell").orderBy("order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    start = F.col("pass") * F.col("source_size") + F.col("offset") + F.sum("size").over(within) - F.col("size")
    return dealt.join(cells, ["source_no", "pass", "cell"]).select("doc_id", "source_no", "size", "pass", start.alias("start"))


def sized_documents(docs: DataFrame, weights: Sequence[int] = WEIGHTS) -> tuple[DataFrame, DataFrame]:
    """(doc_id, source_no, size) of all documents, and their source_targets()."""
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = saved(source_targets(sized, weights))
    numbered = sized.withColumn("s", F.coalesce("source", F.lit(""))).withColumn("known", F.col("source").isNotNull()).join(
        targets.select(F.coalesce("source", F.lit("")).alias("s"), F.col("source").isNotNull().alias("known"), "source_no"),
        ["s", "known"]).select("doc_id", "source_no", "size")
    return numbered, targets


def schedule(sized: DataFrame, targets: DataFrame, max_passes: int = MAX_PASSES, slots: int = SLOTS) -> DataFrame:
    """The mix in order: slot, source_no, doc_id, size, pass, from_word and words taken from the document."""
    total = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    block_words = max(1, -(-total // slots))
    begin, end = F.col("start"), F.col("start") + F.col("size")
    pieces = _streams(sized, targets).where(F.col("pass") < max_passes).withColumn("block", F.explode(F.sequence(
        F.floor(begin / block_words), F.floor((end - 1) / block_words))))
    low = F.greatest(begin, F.col("block") * block_words)
    high = F.least(end, (F.col("block") + 1) * block_words)
    return (pieces.join(_slots(sized.sparkSession, targets, total, block_words), ["source_no", "block"])
            .select("slot", "source_no", "doc_id", "size", "pass", (low - begin).alias("from_word"), (high - low).alias("words")))


def taken_words(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """doc_id, source_no, size, taken: the words that the mix takes of each document, repeats counted.

    Rows that share all three keys become one row, which counts the words of them all.
    """
    parts = schedule(sized, targets).select("doc_id", "source_no", "size", F.col("words").alias("taken"))
    return parts.unionByName(sized.withColumn("taken", F.lit(0).cast("long"))).groupBy("doc_id", "source_no", "size").agg(
        F.sum("taken").alias("taken"))


def mix_documents(docs: DataFrame, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """The documents as mixed: each row of docs as often as the mix takes its text, rounded to whole texts.

    Documents without words belong to no block and are left out, as are those that the mix takes less
    than half of. Rows are told apart by id, source and text, so ids may be null. Columns are those of docs.
    """
    row = F.xxhash64("doc_id", "source", "text")
    sized, targets = sized_documents(docs.withColumn("doc_id", row), weights)
    copies = (taken_words(sized, targets).where("size > 0").groupBy(F.col("doc_id").alias("mixed_row")).agg(
        F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies_taken")).where("copies_taken > 0"))
    # docs may have columns of these names
    return (docs.select(F.struct(*docs.columns).alias("document"), row.alias("mixed_row")).join(copies, "mixed_row")
            .select("document", F.explode(F.sequence(F.lit(1), "copies_taken"))).select("document.*"))


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    sized, targets = sized_documents(table(spark, data_dir, "documents"))
    return taken_words(sized, targets).join(targets, "source_no").select("doc_id", "size", "source_size", "target", "taken")
