"""Structured Streaming jobs over a landing folder of delivered log lines.

New deliveries land as Parquet files (``line_id, host, received_at, raw``) in a
landing folder. The file source picks them up in arrival order; every job keeps
its progress and state in a checkpoint folder, so a stopped job restarts where
it left off and every line is counted exactly once.

* Lines are parsed first, so only narrow typed rows are kept apart and moved.
* Redelivered copies share a ``line_id``: a streaming ``dropDuplicates`` on
  ``line_id`` keeps the keys seen so far in the state store, so a copy arriving
  in any later micro-batch is dropped. The state grows with the number of lines.
* Request times play no part in streaming state, so lines that arrive late
  (hours after their request) still count.
* Profiles are running totals. Each micro-batch is reduced to one row per client, with
  partial aggregates before any shuffle, and added to the totals of the clients it
  touches. Paths and methods that a client has used are rows of a table of their own; the
  batch's distinct ones are compared with it, so neither a busy client's requests nor
  its paths come together in one task.
* Changed profiles are upserted into a table keyed by ``ip``
  (:mod:`logwarden.streaming.upsert`): each micro-batch writes its changed rows
  to its own partition, periodic snapshots compact them, and readers take the
  newest row per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logwarden.operators import profiles, requests
from logwarden.operators.materialize import temporary_tables
from logwarden.streaming import upsert as upsert_table

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("raw", T.StringType()),
    ]
)

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB so large key sets spill to local disk, not heap.

    The provider is recorded in each checkpoint, so existing queries keep theirs.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered log lines as a stream, oldest files first."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir).select(*[f.name for f in LINE_SCHEMA.fields])


def new_requests(lines: DataFrame) -> DataFrame:
    """Typed requests of a line stream without redelivered copies, whichever micro-batch they come in."""
    return requests.parse_lines(lines).dropDuplicates(["line_id"])


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "1 minute")


# ---------------------------------------------------------------------------
# Typed request table


def _source(
    spark: SparkSession, landing_dir: str | None, lines: DataFrame | None, max_files_per_trigger: int | None = None
) -> DataFrame:
    if lines is not None:
        if not lines.isStreaming:
            raise ValueError("lines must be a streaming DataFrame")
        return lines.select(*[f.name for f in LINE_SCHEMA.fields])
    if landing_dir is None:
        raise ValueError("give a landing folder or a streaming DataFrame of lines")
    return line_stream(spark, landing_dir, max_files_per_trigger)


def start_request_ingest(
    spark: SparkSession,
    landing_dir: str | None,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    lines: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append one typed request row per new line to a Parquet table.

    Lines come from ``landing_dir`` or, when given, from ``lines``: any streaming
    DataFrame with the line columns (a Kafka topic decoded into them, say).
    The file sink commits each micro-batch in its own log, so a batch replayed
    after a restart is never appended twice; together with the ``line_id`` state
    every line is written exactly once. Unmatched lines are kept as null rows.
    """
    use_rocksdb_state(spark)
    source = _source(spark, landing_dir, lines, max_files_per_trigger)
    parsed = new_requests(source)
    writer = (
        parsed.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", table_dir)
    )
    return _trigger(writer, available_now, processing_time).start()


def read_request_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed rows of a request table written by :func:`start_request_ingest`."""
    return spark.read.parquet(table_dir).select(*requests.REQUEST_COLUMNS)


# ---------------------------------------------------------------------------
# Client profiles


TOTALS = "totals"
USED_VALUES = "used_values"
_COUNTERS = ["total_requests", "n_err", "n_status", "n_size", "sum_size", "unique_paths", "methods"]
_TOTAL_COLUMNS = ["ip", *_COUNTERS, "first_seen", "last_seen"]
_VALUE_COLUMNS = ["ip", "kind", "value"]


def _first_uses(batch: DataFrame, used: DataFrame | None) -> DataFrame:
    """Paths and methods in ``batch`` that their client has not ``used`` before: ``ip``, ``kind`` and ``value``."""
    both = F.explode(F.create_map(F.lit("path"), "path", F.lit("method"), "method")).alias("kind", "value")
    found = batch.select("ip", both).where("value is not null").distinct()
    return found if used is None else found.join(used, _VALUE_COLUMNS, "left_anti")


def _batch_totals(batch: DataFrame, first_uses: DataFrame) -> DataFrame:
    """What ``batch`` adds to the totals of its clients."""
    volume = batch.groupBy("ip").agg(
        F.count("*").alias("total_requests"),
        F.count_if(F.col("status") >= 400).alias("n_err"),
        F.count("status").alias("n_status"),
        F.count("size").alias("n_size"),
        F.sum(F.col("size").cast("decimal(20,0)")).cast("decimal(38,0)").alias("sum_size"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    new = first_uses.groupBy("ip").agg(
        F.count_if(F.col("kind") == "path").alias("unique_paths"), F.count_if(F.col("kind") == "method").alias("methods")
    )
    return volume.join(new, "ip", "left").select(_TOTAL_COLUMNS)


def _add_totals(changes: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """The totals of the clients in ``changes``, after them."""
    rows = changes if earlier is None else changes.unionByName(earlier)
    zero = F.lit(0).cast("decimal(38,0)")
    return rows.groupBy("ip").agg(
        *[F.coalesce(F.sum(c), zero).cast("decimal(38,0)" if c == "sum_size" else "long").alias(c) for c in _COUNTERS],
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def finish_profiles(totals: DataFrame) -> DataFrame:
    """Profile rows equal to the batch definition, from running totals."""
    duration = (F.unix_seconds("last_seen") - F.unix_seconds("first_seen") + 1).cast("bigint")
    return totals.withColumns(
        {
            "error_rate": F.when(F.col("n_status") > 0, F.col("n_err").cast("double") / F.col("n_status")),
            "avg_size": F.when(F.col("n_size") > 0, F.col("sum_size").cast("double") / F.col("n_size")),
            "duration_sec": duration,
            "requests_per_sec": (F.col("total_requests") / (duration + 1)).cast("double"),
        }
    ).select(*profiles.PROFILE_COLUMNS)


def _update_totals(spark: SparkSession, batch: DataFrame, batch_id: int, table_dir: str) -> DataFrame:
    """Add ``batch``, a written table, to the stored totals; returns the totals that changed."""
    totals_dir, used_dir = f"{table_dir}/{TOTALS}", f"{table_dir}/{USED_VALUES}"
    used = earlier = None
    if batch_id > 0:
        clients = batch.select("ip").distinct()
        used = upsert_table.read_rows(spark, used_dir, _VALUE_COLUMNS, before=batch_id).drop("batch_id")
        stored = upsert_table.read_rows(spark, totals_dir, _TOTAL_COLUMNS, before=batch_id)
        earlier = upsert_table.newest_rows(stored.join(clients, "ip", "left_semi"), "ip", _TOTAL_COLUMNS)
    upsert_table.write_changes(_first_uses(batch, used), batch_id, used_dir)
    first_uses = spark.read.parquet(f"{used_dir}/{upsert_table.CHANGES}/batch_id={batch_id}")
    upsert_table.write_changes(_add_totals(_batch_totals(batch, first_uses), earlier), batch_id, totals_dir)
    return spark.read.parquet(f"{totals_dir}/{upsert_table.CHANGES}/batch_id={batch_id}")


def start_profile_upserts(
    spark: SparkSession,
    landing_dir: str | None,
    table_dir: str,
    checkpoint_dir: str,
    score: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int = 10,
    lines: DataFrame | None = None,
    after_batch: Callable[[SparkSession, str, int], None] | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep a per-client profile table current, optionally scoring each changed profile.

    ``score`` maps changed profile rows to the rows to store (for example adding
    a detector's score); it runs inside each micro-batch on the changed clients
    only. Every ``compact_every`` batches the table is compacted into a snapshot.
    Lines come from ``landing_dir`` or from the streaming DataFrame ``lines``.
    ``after_batch(spark, table_dir, batch_id)`` runs once a batch's rows are
    stored, for state derived from the whole table (such as a threshold).
    """
    use_rocksdb_state(spark)
    source = _source(spark, landing_dir, lines, max_files_per_trigger)
    fresh = requests.valid_requests(new_requests(source)).drop("protocol")
    root, written = table_dir.rstrip("/"), []

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        with temporary_tables(session) as keep:
            # the batch is read several times, but its line ids may be checked only once
            changed = finish_profiles(_update_totals(session, keep(batch, "stream-batch"), batch_id, root))
        if score is not None:
            changed = score(changed)
        upsert_table.write_changes(changed, batch_id, root)
        written.append(batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            tables = [("ip", changed.columns, root), ("ip", _TOTAL_COLUMNS, f"{root}/{TOTALS}")]
            for key, columns, folder in [*tables, (None, _VALUE_COLUMNS, f"{root}/{USED_VALUES}")]:
                upsert_table.compact(session, folder, key, columns, batch_id)
                upsert_table.remove_superseded(session, folder, written, batch_id)
        if after_batch is not None:
            after_batch(session, root, batch_id)

    writer = fresh.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(upsert)
    return _trigger(writer, available_now, processing_time).start()


def read_profile_table(spark: SparkSession, table_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Current profiles (and any stored score columns) from an upserted profile table."""
    return upsert_table.read_latest(spark, table_dir, "ip", profiles.PROFILE_COLUMNS + (extra or []))
