"""Sharding by size: the contiguous split of ordered groups whose fullest shard is smallest.

Documents with equal texts form a group that never splits. Groups are ordered by a hash of their text
and gathered into cells, the atomic units of the split; their number is fixed, so the search for the
smallest feasible shard capacity works on one bounded row, whatever the corpus holds. A cell that is
larger than an even share gets a shard of its own; the others are cut by a binary search over the
capacity, where a capacity is feasible if greedy filling needs no more shards than there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lexiscope.llm.corpus import saved, table

SHARDS = 16
#: Atomic units of the split. A shard misses an even share by about one cell at most.
CELLS = 65_536
#: Parts into which a shard's rows are dealt for numbering, so that no task numbers a whole shard.
PLACES = 1_024

# Cells by size, largest first, lose those above an even share of what is left.
_ALONE = """aggregate(slice(sized, 1, {n} - 1), named_struct('left', {n}L, 'rest', total, 'taken', 0),
  (a, c) -> if(c.size * a.left > a.rest,
               named_struct('left', a.left - 1L, 'rest', a.rest - c.size, 'taken', a.taken + 1), a))"""
_CAPACITY = """aggregate(sequence(1, 62), named_struct('low', {low}L, 'high', {high}L),
  (b, i) -> if(b.low >= b.high, b,
    if(aggregate(cells, named_struct('shards', 1L, 'load', 0L),
         (a, c) -> if(a.load + c.size <= (b.low + b.high) div 2,
                      named_struct('shards', a.shards, 'load', a.load + c.size),
                      named_struct('shards', a.shards + 1L, 'load', c.size))).shards <= {left},
       named_struct('low', b.low, 'high', (b.low + b.high) div 2),
       named_struct('low', (b.low + b.high) div 2 + 1L, 'high', b.high)))).high"""
_CUTS = """aggregate(cells, named_struct('load', 0L, 'cuts', cast(array() as array<int>)),
  (a, c) -> if(a.load + c.size <= {capacity},
               named_struct('load', a.load + c.size, 'cuts', a.cuts),
               named_struct('load', c.size, 'cuts', array_append(a.cuts, c.cell)))).cuts"""


def minimax_cuts(cells: DataFrame, n_shards: int) -> tuple[list[int], list[int]]:
    """For cells (cell int, size long): the cells with a shard of their own, and the first cells of
    every further shard but the first. Both hold n_shards entries at most; no cells give none."""
    row = saved(cells.agg(F.sort_array(F.collect_list(F.struct("size", "cell")), asc=False).alias("sized"),
                          F.coalesce(F.sum("size"), F.lit(0)).alias("total")))
    alone = row.select(F.expr(_ALONE.format(n=n_shards) if n_shards > 1 else "named_struct('left', 1L, 'rest', total, 'taken', 0)")
                       .alias("a")).first()["a"]
    rest = saved(row.select(F.expr(f"array_sort(transform(slice(sized, {alone['taken']} + 1, size(sized) + 1),"
                                   " c -> named_struct('cell', c.cell, 'size', c.size)))").alias("cells")))
    largest = rest.select(F.coalesce(F.array_max(F.transform("cells", lambda c: c["size"])), F.lit(0))).first()[0]
    even = -(-alone["rest"] // alone["left"])
    capacity = rest.select(F.expr(_CAPACITY.format(low=max(largest, even), high=largest + even, left=alone["left"]))).first()[0]
    return ([r[0] for r in row.select(F.explode(F.slice("sized", 1, alone["taken"])["cell"])).collect()],
            rest.select(F.expr(_CUTS.format(capacity=capacity))).first()[0])


def assign_shards(docs: DataFrame, n_shards: int = SHARDS, cells: int = CELLS) -> DataFrame:
    """One row per row of docs(doc_id, text, ...): doc_id, size, text_crc32, shard, slot.

    size is the text's UTF-8 bytes plus one; a null text counts as empty. Slots number each shard's
    rows from 0 without gaps. Repeated rows keep a slot each and share a shard. No rows give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = saved(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"),
                              F.pmod(F.xxhash64(text), F.lit(cells)).cast("int").alias("cell")))
    alone, cuts = minimax_cuts(sized.groupBy("cell").agg(F.sum("size").alias("size")), n_shards)
    shard = F.lit(len(alone))
    for cut in cuts:
        shard = shard + (F.col("cell") >= cut).cast("int")
    for i, cell in enumerate(alone):
        shard = F.when(F.col("cell") == cell, i).otherwise(shard)
    dealt = sized.withColumn("shard", shard.cast("int")).withColumn(
        "place", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(PLACES)).cast("int"))
    before = Window.partitionBy("shard").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("shard", "place").count()
               .select("shard", "place", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("shard", "place").orderBy("doc_id", "text_crc32", "size")
    # offsets has n_shards * PLACES rows at most
    return (dealt.join(F.broadcast(offsets), ["shard", "place"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("offset") + F.row_number().over(within) - 1).cast("long").alias("slot")))


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot under the law 'bytes': shards of near equal size."""
    return assign_shards(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
