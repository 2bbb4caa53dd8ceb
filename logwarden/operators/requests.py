"""From delivered log lines to one typed request row per line.

A log table has one row per delivery: ``line_id BIGINT, host STRING,
received_at TIMESTAMP, raw STRING``. The collector delivers at least once, so a
line may arrive again later under the same ``line_id`` with the same text; such
copies are one line. Text repeated under different ``line_id`` values is a real
repeated request and stays.

Plan shape: parsing is a map-only stage (one regex evaluation per delivery,
fused into whole-stage code generation); the only shuffle is the de-duplication
on the parsed row, which is keyed by ``line_id`` and therefore spread evenly
whatever the client skew. Parsing happens before the shuffle so that only the
narrow typed row crosses the network, not the raw text with its user agents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.functions.grammar import (
    FIELD_NAMES,
    fields_from_rewrite,
    parse_log_timestamp,
    rewrite_line,
    typed_request_columns,
)
from logwarden.session import allow_shuffle_partitions

REQUEST_COLUMNS = ["line_id", "ip", "timestamp", "method", "path", "protocol", "status", "size"]

#: Lines that one task de-duplicates and aggregates. It holds them in hash tables, at about a kilobyte a line.
LINES_PER_TASK = 250_000


def _parallelism(lines: DataFrame) -> int:
    """Tasks the cluster runs at once: the number of scan partitions worth having."""
    return max(1, lines.sparkSession.sparkContext.defaultParallelism)


def by_line(lines: DataFrame, parse) -> DataFrame:
    """Apply ``parse`` to batch ``lines`` so that its output is hash-partitioned by ``line_id``.

    A log stored in few large row groups is hash-partitioned before parsing into
    a set number of partitions (which adaptive execution keeps, rather than
    coalescing them back into few tasks), so the regex runs in many tasks and
    the raw text is shuffled once. A well-split log is parsed where it lies and
    only the narrow parsed rows are shuffled (filters on the parsed rows are
    applied before that shuffle).
    Either way the de-duplication that follows finds its input partitioned by
    ``line_id`` and needs no further exchange, and it runs only after the
    shuffle, with no map-side hash table over nearly unique keys. The number of
    partitions grows with the number of lines, so a task's memory does not. The
    same holds for later shuffles of the session, such as those of profiles.
    """
    if lines.isStreaming:
        return parse(lines)
    wanted = _parallelism(lines)
    tasks = max(wanted, math.ceil(lines.count() / LINES_PER_TASK))
    allow_shuffle_partitions(lines.sparkSession, tasks)
    if lines.rdd.getNumPartitions() < wanted:
        return parse(lines.repartition(tasks, "line_id"))
    return parse(lines).repartition(tasks, "line_id")


def _with_fields(lines: DataFrame, *keep: str) -> DataFrame:
    """Add the seven captured texts to ``lines``, keeping the named columns.

    The rewrite is produced by a one-element ``explode`` so that later filters on
    the fields cannot be pushed below it and make the optimizer evaluate the regex
    a second time.
    """
    rewritten = lines.select(*keep, F.explode(F.array(rewrite_line(F.col("raw")))).alias("_rewritten"))
    return rewritten.select(*keep, *fields_from_rewrite(F.col("_rewritten")))


def extract_log_fields(lines: DataFrame) -> DataFrame:
    """One row per line with the seven untyped texts the grammar captures."""
    return by_line(lines, lambda df: _with_fields(df, "line_id")).distinct()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed requests, one row per delivery (copies not yet removed)."""
    return _with_fields(lines, "line_id").select("line_id", *typed_request_columns())


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Typed requests, one row per line; lines the grammar does not match are all-null rows.

    Copies of a line carry the same text, so they parse to the same row and a
    row-level ``distinct`` (a hash aggregate keyed by ``line_id`` and the fields)
    removes them.
    """
    return by_line(lines, parse_lines).distinct()


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests with a usable timestamp: the table profiles and reports are built from."""
    return requests.where(F.col("timestamp").isNotNull())


class EmptyLogError(ValueError):
    """Raised when a log holds no valid request, before anything is written."""


def ensure_valid_requests(lines: DataFrame, name: str = "log") -> None:
    """Fail when no line of ``lines`` parses to a request with a usable timestamp.

    Checked on the parsed deliveries before de-duplication, so the check is
    map-only and stops at the first valid line it finds.
    """
    if valid_requests(parse_lines(lines)).isEmpty():
        raise EmptyLogError(f"{name}: no valid request was parsed")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that yield no usable request, with ``reason`` ``no_match`` or ``bad_timestamp``.

    One row per line. Copies carry the same text; when one copy lost its
    ``host`` the line keeps the host another copy has. Only rejected lines reach
    the per-line aggregation.
    """
    fields = by_line(lines, lambda df: _with_fields(df, "line_id", "host", "raw"))
    reasons = fields.select("line_id", "host", "raw", _reason().alias("reason"))
    return (
        reasons.where(F.col("reason").isNotNull())
        .groupBy("line_id")
        .agg(F.max("host").alias("host"), F.min("raw").alias("raw"), F.min("reason").alias("reason"))
    )


def _reason() -> Column:
    """Why a line gives no usable request, or null when it does."""
    return (
        F.when(F.col("ip").isNull(), F.lit("no_match"))
        .when(parse_log_timestamp(F.col("timestamp_text")).isNull(), F.lit("bad_timestamp"))
    )


def rejected_by_host(lines: DataFrame) -> DataFrame:
    """Per server (``host``, null when the shipper lost it): lines, rejections by reason
    and the rejected share, to find the server or shipper that writes unparseable lines.

    One row per line is kept after de-duplication (narrow: id, host, reason; a
    copy that lost its host takes the host of another copy); the per-host counts
    are partial aggregates, so a busy server costs one row per task in the final
    aggregation.
    """
    fields = by_line(lines, lambda df: _with_fields(df, "line_id", "host"))
    per_line = (
        fields.select("line_id", "host", _reason().alias("reason"))
        .groupBy("line_id")
        .agg(F.max("host").alias("host"), F.min("reason").alias("reason"))
    )
    counts = per_line.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("reason") == "no_match", True)).alias("n_no_match"),
        F.count(F.when(F.col("reason") == "bad_timestamp", True)).alias("n_bad_timestamp"),
    )
    return counts.select(
        "host",
        F.col("n_lines").cast("bigint").alias("n_lines"),
        F.col("n_no_match").cast("bigint").alias("n_no_match"),
        F.col("n_bad_timestamp").cast("bigint").alias("n_bad_timestamp"),
        ((F.col("n_no_match") + F.col("n_bad_timestamp")) / F.col("n_lines")).alias("rejected_share"),
    )


def ingest_counts(lines: DataFrame) -> DataFrame:
    """One row: deliveries, distinct lines, grammar matches, valid requests, distinct clients.

    Deliveries are counted before de-duplication; the per-line counts after it.
    All counts are partial aggregates, so only one row per task reaches the final
    aggregation.
    """
    deliveries = lines.select(F.count(F.lit(1)).alias("n_deliveries"))
    per_line = parse_access_log(lines).select(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("ip").alias("n_matched"),
        F.count("timestamp").alias("n_valid"),
        F.count_distinct(F.when(F.col("timestamp").isNotNull(), F.col("ip"))).alias("n_ips"),
    )
    return deliveries.crossJoin(per_line).select(
        *[F.col(c).cast("bigint").alias(c) for c in ["n_deliveries", "n_lines", "n_matched", "n_valid", "n_ips"]]
    )


__all__ = [
    "FIELD_NAMES",
    "REQUEST_COLUMNS",
    "extract_log_fields",
    "parse_lines",
    "parse_access_log",
    "valid_requests",
    "EmptyLogError",
    "ensure_valid_requests",
    "rejected_lines",
    "rejected_by_host",
    "ingest_counts",
]
