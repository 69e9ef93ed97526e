"""Token ids of a corpus in coded files, in the order of the documents' ids.

A file row is a chunk of whole documents: their ids, their token counts and the range-coded token ids. Any
chunk, and any block in it, decodes without the others. Chunks lie in Parquet files, so Spark's own
committer takes care of lost executors and any storage that Spark reads will do.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lexiscope.llm import range_coder
from lexiscope.llm.corpus import table
from lexiscope.session import checkpoint_dir, run_id

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
#: Token ids after which a chunk ends with the current document.
CHUNK_IDS = 2_000_000
#: Words whose ids one Python worker remembers before it starts anew.
REMEMBERED = 500_000


class WordTokenizer:
    """Token ids by the tokenizers library. The vocabulary's rules never look past white space, so each
    distinct word is encoded once and its ids remembered."""

    def __init__(self, tokenizer_file: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        from tokenizers import Tokenizer

        self.encode = Tokenizer.from_file(tokenizer_file).encode_batch_fast
        self.end_id = end_id
        self.forget()

    def forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.ids = np.array([self.end_id], np.int32)  # of all remembered words; the end id stands first
        self.starts, self.lengths = np.zeros(1, np.int64), np.ones(1, np.int64)

    def learn(self, words: list[bytes]) -> None:
        found = [e.ids for e in self.encode([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)]
        self.number.update(zip(words, range(len(self.lengths), len(self.lengths) + len(words))))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.int32)])

    def tokenize(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end id after it, and how many each text has."""
        if len(self.number) > REMEMBERED:
            self.forget()
        split = [text.split() if text else [] for text in texts]
        new = set().union(*split) - self.number.keys()
        if new:
            self.learn(sorted(new))
        number = self.number.__getitem__
        counts = np.fromiter((len(words) + 1 for words in split), np.int64, len(split))
        order = np.zeros(counts.sum(), np.int64)
        ends = np.cumsum(counts)
        known = np.ones(len(order), bool)
        known[ends - 1] = False
        order[known] = np.fromiter((number(w) for words in split for w in words), np.int64, len(order) - len(split))
        lengths = self.lengths[order]
        stops = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[order] - stops + lengths, lengths) + np.arange(stops[-1] if len(stops) else 0)]
        return ids, np.diff(stops[ends - 1], prepend=0)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, chunk_ids: int = CHUNK_IDS) -> None:
    """Writes the ids of docs(doc_id, text, ...) to a new folder. Null texts have the end id alone; null ids come first."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def coded(batches) -> Iterator:
        import pyarrow as pa

        tokenizer, part, chunk = WordTokenizer(tokenizer_file, end_id), None, 0
        held: list = []

        def flush():
            doc_ids, lengths, ids = (list(x) for x in zip(*held))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([chunk], pa.int32()), _one_list(pa.concat_arrays(doc_ids)),
                 _one_list(pa.array(np.concatenate(lengths))), pa.array([range_coder.encode(np.concatenate(ids))], pa.large_binary()).cast(pa.binary())],
                ["part", "chunk", "doc_ids", "lengths", "ids"])

        for batch in batches:
            for rows in (batch.slice(i, 1_000) for i in range(0, batch.num_rows, 1_000)):
                part = rows["part"][0].as_py()
                ids, lengths = tokenizer.tokenize(rows["text"].to_pylist())
                held.append((rows["doc_id"], lengths, ids))
                if sum(len(x[2]) for x in held) >= chunk_ids:
                    yield flush()
                    held, chunk = [], chunk + 1
        if held:
            yield flush()

    (docs.select("doc_id", F.col("text").cast("binary").alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .select("doc_id", "text", F.spark_partition_id().alias("part"))
     .mapInArrow(coded, f"part int, chunk int, doc_ids array<{kind}>, lengths array<long>, ids binary").write.parquet(path))


def _one_list(values):
    import pyarrow as pa

    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def read_token_files(spark: SparkSession, path: str, each) -> DataFrame:
    """Decodes a folder of token files. each(ids) gives a number for each document's ids, the column value.

    Rows: doc_id, start (ids of all documents before it), n_tokens, value.
    """
    stored = spark.read.parquet(path)
    kind = stored.schema["doc_ids"].dataType.elementType.simpleString()

    def decoded(batches):
        import pyarrow as pa

        for batch in batches:
            for row in range(batch.num_rows):
                ids = range_coder.decode(batch["ids"][row].as_py())
                ends = np.cumsum(batch["lengths"][row].values.to_numpy())
                starts = np.concatenate([[0], ends[:-1]])
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, batch[c][row].as_py()), pa.int32()) for c in ("part", "chunk")]
                    + [batch["doc_ids"][row].values, pa.array(starts), pa.array(ends - starts), pa.array([each(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())],
                    ["part", "chunk", "doc_id", "within", "n_tokens", "value"])

    docs = stored.mapInArrow(decoded, f"part int, chunk int, doc_id {kind}, within long, n_tokens long, value long")
    sizes = stored.select("part", "chunk", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    # one row per file, then one per chunk of a file
    offset = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("offset"))
    chunks = (sizes.withColumn("before", F.sum("size").over(Window.partitionBy("part").orderBy("chunk")) - F.col("size")).join(offset, "part")
              .select("part", "chunk", (F.col("offset") + F.col("before")).alias("before")))
    return docs.join(chunks, ["part", "chunk"]).select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "value")


def stored_tokens(docs: DataFrame, tokenizer_file: str, path: str | None = None) -> DataFrame:
    """Writes docs to token files and reads them back: doc_id, start, n_tokens, ids_crc32 for each row.

    The checksum is over the ids as little-endian unsigned 32-bit integers. Without a path, the files go to
    a new folder in the shared checkpoint folder.
    """
    spark = docs.sparkSession

    def checksum(ids):
        import zlib

        return zlib.crc32(ids.astype("<u4").tobytes())

    path = path or f"{checkpoint_dir(spark)}/token-files-{run_id()}"
    write_token_files(docs, path, tokenizer_file)
    return read_token_files(spark, path, checksum).withColumnRenamed("value", "ids_crc32")


def store_tokens_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place and checksum in the token files; tokenizer_dir defaults to the environment's TOKENIZER_DIR."""
    return stored_tokens(table(spark, data_dir, "documents"), os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
