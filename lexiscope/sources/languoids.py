"""The languoid tree: one md.ini metadata file per languoid folder.

A real tree holds one small file per languoid, so listing costs more than parsing. scan_tree reads
it once with Spark's text source; compact_tree stores the result as Parquet in the
(path, modified_at, body) shape of the languoid_files table, which every later job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiscope import schemas


def scan_tree(spark: SparkSession, root: str, filename: str = "md.ini") -> DataFrame:
    """Every `filename` at any depth under root, read whole as UTF-8: (path, modified_at, body).

    path is relative to root when it lies under it; the file's modification time stands for
    modified_at.
    """
    raw = spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=filename)
    full = F.url_decode(F.col("_metadata.file_path"))
    prefix = root.rstrip("/") + "/"
    relative = F.when(F.locate(prefix, full) > 0,
                      F.substring_index(full, prefix, -1)).otherwise(full)
    return raw.select(relative.alias("path"),
                      F.col("_metadata.file_modification_time").alias("modified_at"),
                      F.col("value").alias("body"))


def compact_tree(spark: SparkSession, root: str, out_path: str, filename: str = "md.ini") -> DataFrame:
    """Scan the tree once and store it as a Parquet languoid_files table at out_path."""
    docs = scan_tree(spark, root, filename)
    docs.write.mode("overwrite").parquet(out_path)
    return spark.read.schema(schemas.LANGUOID_FILES).parquet(out_path)
