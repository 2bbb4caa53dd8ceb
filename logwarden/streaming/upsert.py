"""Tables kept current by micro-batches: of changed rows by key, or of rows that are only added.

Layout below the table folder: ``changes/batch_id=<n>`` holds the rows a
micro-batch changed or added (rewritten whole if the batch is replayed after a failure,
so replays never double a row), and ``snapshots/upto=<n>`` holds, from time to
time, the table as of batch ``n``. Reading takes the newest
snapshot plus the changes after it and keeps the newest row per key, so reads
cost one snapshot and a bounded tail of changes however long the stream ran.
A snapshot whose write did not finish has no data files and is ignored.

A batch that builds on the table reads it as of the batch before, so that its replay
finds what it found at first.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators.materialize import remove_folder

CHANGES = "changes"
SNAPSHOTS = "snapshots"

_UPTO = re.compile(r"/upto=(\d+)/")


def write_changes(changed: DataFrame, batch_id: int, table_dir: str) -> None:
    """Store one micro-batch's changed rows."""
    changed.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/{CHANGES}/batch_id={int(batch_id)}")


def latest_snapshot(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    """The batch id of the newest complete snapshot (of a batch before ``before``), from the file listing alone."""
    try:
        files = spark.read.parquet(f"{table_dir.rstrip('/')}/{SNAPSHOTS}").inputFiles()
    except AnalysisException:
        return None
    found = [int(m.group(1)) for m in (_UPTO.search(f) for f in files) if m]
    return max((n for n in found if before is None or n < before), default=None)


def read_rows(spark: SparkSession, table_dir: str, columns: list[str], before: int | None = None) -> DataFrame:
    """All rows stored (by batches before ``before``): newest snapshot plus later changes, with their ``batch_id``."""
    root = table_dir.rstrip("/")
    changes = spark.read.parquet(f"{root}/{CHANGES}").select(*columns, "batch_id")
    if before is not None:
        changes = changes.where(F.col("batch_id") < before)
    upto = latest_snapshot(spark, root, before)
    if upto is not None:
        snapshot = spark.read.parquet(f"{root}/{SNAPSHOTS}/upto={upto}").select(
            *columns, F.lit(upto).cast("int").alias("batch_id")
        )
        changes = snapshot.unionByName(changes.where(F.col("batch_id") > upto))
    return changes


def newest_rows(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The newest of :func:`read_rows` per key."""
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*columns), F.col("batch_id")).alias("row"))
    return latest.select(*[F.col(f"row.{c}").alias(c) for c in columns])


def read_latest(spark: SparkSession, table_dir: str, key: str, columns: list[str]) -> DataFrame:
    """The newest row per key."""
    return newest_rows(read_rows(spark, table_dir, columns), key, columns)


def compact(spark: SparkSession, table_dir: str, key: str | None, columns: list[str], batch_id: int) -> None:
    """Write a snapshot as of ``batch_id``: the newest row per key, or all rows if ``key`` is None."""
    rows = read_rows(spark, table_dir, columns, before=batch_id + 1)
    current = rows.drop("batch_id") if key is None else newest_rows(rows, key, columns)
    current.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/{SNAPSHOTS}/upto={int(batch_id)}")


def remove_superseded(spark: SparkSession, table_dir: str, written: list[int], batch_id: int) -> None:
    """Remove what no reader and no replay of ``batch_id`` needs of the batches ``written`` in this run.

    The snapshot before the one of ``batch_id`` stays, and all changes after it.
    """
    root, kept = table_dir.rstrip("/"), latest_snapshot(spark, table_dir, before=batch_id)
    for old in written:
        if kept is not None and old <= kept:
            remove_folder(spark, f"{root}/{CHANGES}/batch_id={old}")
        if kept is not None and old < kept:
            remove_folder(spark, f"{root}/{SNAPSHOTS}/upto={old}")
