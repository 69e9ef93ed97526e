"""From raw documents to token files, in five stages.

Each stage takes the documents that the stage before it kept. Every stage's result is written as Parquet and
read again, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lexiscope.llm import decontamination, mixture, near_duplicates, quality, token_store
from lexiscope.llm.corpus import table
from lexiscope.session import checkpoint_dir, run_id


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good(docs, table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixture.mix_documents(docs)


def store_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return token_store.stored_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], token_store.VOCABULARY))


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("source mixture", mix_sources),
    ("token files", store_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages on the documents of data_dir: doc_id, start, n_tokens and ids_crc32 in the token files."""
    folder = f"{checkpoint_dir(spark)}/corpus-{run_id()}"
    docs = table(spark, data_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
