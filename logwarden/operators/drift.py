"""How far the distribution of each model feature has moved between two sets of clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.operators.materialize import temporary_tables


def _feature_values(matrix: DataFrame, side: str) -> DataFrame:
    """One row per client and feature; ``side`` names the column that holds the value's 1, the other one holds 0."""
    values = matrix.select(F.posexplode("features").alias("feature_idx", "value"))
    value = F.col("value").cast("double").alias("value")
    return values.select("feature_idx", value, *[F.lit(int(s == side)).alias(s) for s in ("baseline", "current")])


def feature_drift(baseline: DataFrame, current: DataFrame, names: list[str]) -> DataFrame:
    """Means and two-sample Kolmogorov-Smirnov distance of every feature; the tables hold ``features`` vectors.

    The distance is the largest difference, over all values, between the shares of the clients at
    or below the value. Clients are counted per distinct value, and the values cut into
    ranges: each range counts on from the totals of those before it, so that no task orders all of them.
    """
    spark = baseline.sparkSession
    values = _feature_values(baseline, "baseline").unionAll(_feature_values(current, "current"))
    counts = values.groupBy("feature_idx", "value").agg(F.sum("baseline").alias("baseline"), F.sum("current").alias("current"))
    ranges = counts.repartitionByRange("feature_idx", "value").withColumn("range", F.spark_partition_id())
    sides = ("baseline", "current")
    with temporary_tables(spark) as keep:
        ranges = keep(ranges, "feature-ranges")
        totals = ranges.groupBy("feature_idx", "range").agg(
            *[F.sum(s).alias(f"{s}_in") for s in sides],
            *[F.sum(F.col(s) * F.col("value")).alias(f"{s}_sum") for s in sides],
        )
        before = Window.partitionBy("feature_idx").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        whole = Window.partitionBy("feature_idx")
        offsets = totals.select(
            "feature_idx",
            "range",
            *[F.coalesce(F.sum(f"{s}_in").over(before), F.lit(0)).alias(f"{s}_before") for s in sides],
            *[F.sum(f"{s}_in").over(whole).alias(f"{s}_n") for s in sides],
            *[(F.sum(f"{s}_sum").over(whole) / F.sum(f"{s}_in").over(whole)).alias(f"{s}_mean") for s in sides],
        )
        upto = Window.partitionBy("feature_idx", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
        shares = [(F.col(f"{s}_before") + F.sum(s).over(upto)) / F.col(f"{s}_n") for s in sides]
        gaps = ranges.join(offsets, ["feature_idx", "range"]).withColumn("gap", F.abs(shares[0] - shares[1]))
        found = gaps.groupBy("feature_idx").agg(
            *[F.first(f"{s}_mean").alias(f"{s}_mean") for s in sides], F.max("gap").alias("distance")
        )
        # one row per feature
        rows = [(r["feature_idx"], names[r["feature_idx"]], *r[1:]) for r in found.orderBy("feature_idx").collect()]
    return spark.createDataFrame(
        rows, "feature_idx INT, feature STRING, baseline_mean DOUBLE, current_mean DOUBLE, distance DOUBLE"
    )
