"""Visits of clients: their requests, split where a client stays idle.

A client may send any share of a log, so its requests are never put in one order in one
task. They are first split within each clock hour, which gives pieces of visits; the few
pieces of a client are then put in order, and pieces that follow each other without an
idle gap, such as those on both sides of a full hour, are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.operators.profiles import hour_start

IDLE_SECONDS = 1800


def _starts_visit(start: Column, end_before: Column, idle_seconds: int) -> Column:
    """1 where the time since the request before is longer than ``idle_seconds``, or there is none."""
    idle = F.unix_micros(start) - F.unix_micros(end_before) > idle_seconds * 1_000_000
    return F.coalesce(idle, F.lit(True)).cast("int")


def client_sessions(valid: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """One row per visit: an idle time of more than ``idle_seconds`` ends one.

    ``valid`` holds requests with a timestamp, one row per line. Requests are ordered by timestamp, equal ones by
    ``line_id``; ``entry_path`` and ``exit_path`` are the first and the last in that order. ``errors`` counts
    statuses from 400 on, ``bytes`` sums the sizes that are known.
    """
    hour = hour_start(F.col("timestamp"))
    within_hour = Window.partitionBy("ip", "hour").orderBy("timestamp", "line_id")
    starts = _starts_visit(F.col("timestamp"), F.lag("timestamp").over(within_hour), idle_seconds)
    order = F.struct("timestamp", "line_id")
    pieces = (
        valid.select("ip", "timestamp", "line_id", "path", "status", "size", hour.alias("hour"))
        .withColumn("starts", starts)
        .withColumn("piece", F.sum("starts").over(within_hour.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("ip", "hour", "piece")
        .agg(
            F.min("timestamp").alias("start"),
            F.max("timestamp").alias("end"),
            F.count("*").alias("requests"),
            F.count_if(F.col("status") >= 400).alias("errors"),
            F.sum(F.col("size").cast("decimal(20,0)")).alias("bytes"),
            F.min_by("path", order).alias("entry_path"),
            F.max_by("path", order).alias("exit_path"),
        )
    )
    # pieces of a client never overlap, so their starts order them
    in_order = Window.partitionBy("ip").orderBy("start")
    stitched = pieces.withColumn("starts", _starts_visit(F.col("start"), F.lag("end").over(in_order), idle_seconds))
    visits = stitched.withColumn("visit", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return visits.groupBy("ip", "visit").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
        F.coalesce(F.sum("bytes").cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)")).alias("bytes"),
        F.min_by("entry_path", "start").alias("entry_path"),
        F.max_by("exit_path", "start").alias("exit_path"),
    ).drop("visit")
