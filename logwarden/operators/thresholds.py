"""Flagging thresholds and score distributions over all scored clients.

Global statistics are computed as one-row aggregates (partial per task, merged
once), never with an unpartitioned window that would pull every row into one
task.

Exact quantiles use linear interpolation between the order statistics at
``floor(p)`` and ``ceil(p)`` with ``p = q (N - 1)``. The two order statistics are
selected with a distributed, range-partitioned sort, so no task holds more than
one range partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logwarden.operators.materialize import materialize


def order_statistics(values: DataFrame, column: str, ranks: list[int], n_partitions: int | None = None) -> dict:
    """Values at the given 0-based ranks of ``column`` in ascending order, selected
    without gathering the column in one task.

    Values are first counted per distinct value (a partial aggregate, so a value
    shared by a third of all rows becomes one row per task), then the distinct
    values are range-partitioned. Per-partition totals (one small row per
    partition) locate the partition holding each rank, and a running count over
    that partition alone picks the value.
    """
    spark = values.sparkSession
    n_partitions = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = values.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    ordered = materialize(
        counted.repartitionByRange(n_partitions, "v").withColumn("part", F.spark_partition_id()),
        "order-statistics",
    )
    totals = sorted(
        (r["part"], r["n"]) for r in ordered.groupBy("part").agg(F.sum("n").alias("n")).collect()
    )
    # Range partitions are in value order, so partition offsets are prefix sums.
    offsets, start = {}, 0
    for part, n in totals:
        offsets[part] = (start, n)
        start += n
    wanted = {}
    for rank in set(ranks):
        for part, (first, n) in offsets.items():
            if first <= rank < first + n:
                wanted.setdefault(part, []).append(rank - first)
    result = {}
    running = Window.partitionBy("part").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for part, local_ranks in wanted.items():
        cumulative = (
            ordered.where(F.col("part") == part)
            .withColumn("upto", F.sum("n").over(running))
            .select("v", (F.col("upto") - F.col("n")).alias("from"), "upto")
        )
        hits = cumulative.where(
            F.exists(F.array(*[F.lit(r) for r in local_ranks]), lambda r: (r >= F.col("from")) & (r < F.col("upto")))
        ).collect()
        first = offsets[part][0]
        for r in local_ranks:
            for h in hits:
                if h["from"] <= r < h["upto"]:
                    result[first + r] = h["v"]
    return result


def quantile(values: DataFrame, column: str, q: float, n: int | None = None) -> float | None:
    """Exact ``q`` quantile of a column with linear interpolation; None when empty."""
    if n is None:
        n = values.where(F.col(column).isNotNull()).count()
    if n == 0:
        return None
    values = values.where(F.col(column).isNotNull())
    pos = q * (n - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    stats = order_statistics(values, column, [lo, hi])
    return stats[lo] + (pos - lo) * (stats[hi] - stats[lo])


def approx_quantile(values: DataFrame, column: str, q: float, accuracy: int = 10_000) -> float | None:
    """A ``q`` quantile that is one of the values, with rank error at most ``1/accuracy`` of N.

    Built on the mergeable sketch behind ``percentile_approx``, so each task keeps a
    bounded summary.
    """
    return values.select(F.percentile_approx(F.col(column), F.lit(q), F.lit(accuracy))).collect()[0][0]


def sigma_stats(scores: DataFrame, column: str = "anomaly_score") -> dict:
    """Count, mean, population deviation, minimum and maximum of a score column, as one row."""
    row = scores.select(
        F.count(F.col(column)).alias("n"),
        F.avg(column).alias("mean"),
        F.stddev_pop(column).alias("std"),
        F.min(column).alias("lo"),
        F.max(column).alias("hi"),
    ).collect()[0]
    return row.asDict()


def sigma_threshold(stats: dict, sensitivity: float) -> float | None:
    if stats["n"] == 0:
        return None
    return stats["mean"] + sensitivity * stats["std"]


def flag_above(scores: DataFrame, threshold: float | None, varied: bool, column: str = "anomaly_score") -> DataFrame:
    """``is_anomaly``: score strictly above ``threshold``; nothing is flagged when all
    scores are equal (``varied`` false), however rounding moved the deviation."""
    if threshold is None or not varied:
        flag = F.lit(False)
    else:
        flag = F.col(column) > F.lit(threshold)
    return scores.withColumn("is_anomaly", flag)


def histogram(scores: DataFrame, bins: int, column: str = "anomaly_score", lo=None, hi=None) -> DataFrame:
    """Equal-width bins 1..``bins`` over [lo, hi]; half-open except the last bin.

    ``lo`` and ``hi`` default to the minimum and maximum; a zero-width range is
    widened by 0.5 on each side. Empty bins are kept with ``n = 0``. Only one
    row per bin and task crosses the shuffle.
    """
    spark = scores.sparkSession
    if lo is None or hi is None:
        row = scores.select(F.min(column).alias("lo"), F.max(column).alias("hi")).collect()[0]
        lo, hi = row["lo"], row["hi"]
    if lo is None:
        return spark.createDataFrame([], "bin INT, lower DOUBLE, upper DOUBLE, n BIGINT")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    bin_of = F.least(F.floor((F.col(column) - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = scores.where(F.col(column).isNotNull()).groupBy(bin_of.alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )
