"""Cut long lineages by writing an intermediate table to the shared checkpoint folder.

A written Parquet table is computed once, survives the loss of any executor and
reads back with column pruning and filter pushdown, which an RDD checkpoint of a
DataFrame does not offer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logwarden.session import new_work_dir


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and return the table read back."""
    return _write(df, new_work_dir(df.sparkSession, name))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote earlier in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """:func:`materialize` for tables that are needed only within the block.

    The folders written through it are removed when the block ends, so nothing that is
    still to be computed then may read them.
    """
    paths = []

    def write(df: DataFrame, name: str) -> DataFrame:
        paths.append(new_work_dir(spark, name))
        return _write(df, paths[-1])

    try:
        yield write
    finally:
        for path in paths:
            remove_folder(spark, path)
