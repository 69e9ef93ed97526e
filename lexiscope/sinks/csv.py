"""UTF-8 CSV with a header, the hand-off format between jobs and for users.

Values holding commas, quotes or line breaks are quoted with quotes doubled. NULL is written as an
empty field and the empty string as "", so the two stay apart: reading back maps an empty unquoted
field to NULL and "" to ''. Spark writes a folder of part files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, types as T

# Stands for NULL on read; an unquoted empty field becomes this and then NULL, a quoted "" stays ''.
_NULL_MARK = "\u0000"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite path with df as CSV with header."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a CSV written by write_csv with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
            .option("encoding", "UTF-8").option("nullValue", _NULL_MARK)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
