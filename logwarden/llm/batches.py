"""Bounding the memory of Python tasks that read texts."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Texts travel to Python in batches of this size; a single longer text makes a batch of its own.
BATCH_BYTES = 8 << 20


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, in a session that hands Python tasks at most about ``BATCH_BYTES`` at a time.

    Spark's default batch is eight times larger, and a task holds several copies of it
    as Arrow buffers, strings and split words.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs
