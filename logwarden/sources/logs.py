"""Readers that turn stored access logs into the line table the engine works on.

The line table has ``line_id BIGINT, host STRING, received_at TIMESTAMP, raw
STRING``. Collected logs already come in that shape (Parquet); plain text log
files (one request per line, optionally compressed, any number of files) are
read with Spark's text source, so every line is exactly one row whatever its
bytes, and get a ``line_id`` from their position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_COLUMNS = ["line_id", "host", "received_at", "raw"]


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A collected log stored as Parquet in the line-table layout."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def read_text_log(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Plain text access logs as a line table.

    Each line is one delivery; a trailing carriage return stays in ``raw`` (the
    grammar ignores text after the size). ``line_id`` is unique within the read
    and stable for the same files.
    """
    lines = spark.read.text(paths, wholetext=False, lineSep="\n")
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.lit(None).cast("string").alias("host"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.col("value").alias("raw"),
    )
