"""Per-client behaviour profiles and the model input built from them.

A profile summarises every valid request of one client IP (compared as exact
text): volume, error share, path variety, bytes, method variety and active span.

Plan shape: one ``groupBy`` on the client key. Spark plans the two exact
distinct counts with an ``Expand`` so that the paths and methods are first
de-duplicated per (client, value) with map-side partial aggregation; a heavy
client therefore never lands in one task with all of its raw requests, only
with one partial row per map task. The approximate variant replaces the path
count by a mergeable HLL sketch, so no (client, path) shuffle happens at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_COLUMNS = [
    "ip",
    "total_requests",
    "error_rate",
    "unique_paths",
    "avg_size",
    "methods",
    "first_seen",
    "last_seen",
    "duration_sec",
    "requests_per_sec",
]

# Model input, in the fixed order every detector uses.
MODEL_FEATURES = [
    "total_requests",
    "error_rate",
    "unique_paths",
    "avg_size",
    "methods",
    "duration_sec",
    "requests_per_sec",
]

# Sketch size for approximate path counts: 2^14 buckets, a relative standard
# error of about 0.8%, so a 5% bound holds at six standard errors. Small counts
# stay exact in the sketch's list mode.
APPROX_PATHS_LG_CONFIG_K = 14


def _volume_aggregates() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_requests"),
        F.avg((F.col("status") >= 400).cast("int")).alias("error_rate"),
        F.avg("size").alias("avg_size"),
        F.count_distinct("method").alias("methods"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    ]


def _finish(profiles: DataFrame, *keys: str) -> DataFrame:
    """Add span and rate: ``duration_sec`` is the span plus one second, and the rate
    divides by ``duration_sec + 1``, so a single request has rate 0.5."""
    duration = (F.unix_seconds("last_seen") - F.unix_seconds("first_seen") + 1).cast("bigint")
    return profiles.withColumn("duration_sec", duration).select(
        *keys,
        F.col("total_requests").cast("bigint").alias("total_requests"),
        F.col("error_rate").cast("double").alias("error_rate"),
        F.col("unique_paths").cast("bigint").alias("unique_paths"),
        F.col("avg_size").cast("double").alias("avg_size"),
        F.col("methods").cast("bigint").alias("methods"),
        "first_seen",
        "last_seen",
        "duration_sec",
        (F.col("total_requests") / (F.col("duration_sec") + 1)).cast("double").alias("requests_per_sec"),
    )


def ip_features(valid: DataFrame) -> DataFrame:
    """One profile row per client IP over all valid requests."""
    grouped = valid.groupBy("ip").agg(
        *_volume_aggregates(), F.count_distinct("path").alias("unique_paths")
    )
    return _finish(grouped, "ip")


def ip_features_approx(valid: DataFrame, lg_config_k: int = APPROX_PATHS_LG_CONFIG_K) -> DataFrame:
    """Profiles whose ``unique_paths`` comes from an HLL sketch instead of an exact count."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.col("path"), lg_config_k))
    grouped = valid.groupBy("ip").agg(
        *_volume_aggregates(), F.greatest(estimate, F.lit(1)).alias("unique_paths")
    )
    return _finish(grouped, "ip")


def hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour holding ``ts``, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def hourly_ip_features(valid: DataFrame) -> DataFrame:
    """One profile row per client IP and UTC clock hour with at least one request.

    A request counts in the hour of its own timestamp, however late it arrived.
    """
    with_hour = valid.withColumn("window_start", hour_start(F.col("timestamp")))
    grouped = with_hour.groupBy("ip", "window_start").agg(
        *_volume_aggregates(), F.count_distinct("path").alias("unique_paths")
    )
    finished = _finish(grouped, "ip", "window_start")
    return finished.select(
        "ip",
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        *PROFILE_COLUMNS[1:],
    )


def _totals() -> list[Column]:
    """Sums that stay right when parts of a log are added up, unlike averages."""
    return [
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(F.col("status") >= 400).alias("errors"),
        F.count("status").alias("statuses"),
        F.sum(F.col("size").cast("decimal(20,0)")).alias("bytes"),
        F.count("size").alias("sizes"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    ]


def profile_totals(valid: DataFrame) -> DataFrame:
    """Per client the sums and counts that :func:`from_totals` makes a profile of."""
    return valid.groupBy("ip").agg(
        *_totals(), F.count_distinct("path").alias("unique_paths"), F.count_distinct("method").alias("methods")
    )


def from_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Profiles from sums of requests, errors and bytes, one per row of ``totals``."""
    averages = {
        "error_rate": F.try_divide("errors", "statuses"),
        "avg_size": F.try_divide(F.col("bytes").cast("double"), F.col("sizes")),
    }
    return _finish(totals.withColumns(averages), *keys)


def growing_profiles(valid: DataFrame) -> DataFrame:
    """Per client and UTC clock hour with a request: its profile over all requests up to that hour's end.

    Each path and method counts in the hour of its first use, so distinct counts add up over
    hours as sums do. A client then has one row per hour, however many requests it sent.
    ``valid`` is read three times.
    """
    timed = valid.withColumn("hour", hour_start(F.col("timestamp")))
    hourly = timed.groupBy("ip", "hour").agg(*_totals())
    for column, name in (("path", "unique_paths"), ("method", "methods")):
        first_use = timed.where(F.col(column).isNotNull()).groupBy("ip", column).agg(F.min("hour").alias("hour"))
        hourly = hourly.join(first_use.groupBy("ip", "hour").agg(F.count("*").alias(name)), ["ip", "hour"], "left")
    so_far = Window.partitionBy("ip").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    added = ["total_requests", "errors", "statuses", "bytes", "sizes", "unique_paths", "methods"]
    grown = hourly.select(
        "ip",
        "hour",
        *[F.sum(name).over(so_far).alias(name) for name in added],
        F.min("first_seen").over(so_far).alias("first_seen"),
        F.max("last_seen").over(so_far).alias("last_seen"),
    )
    return from_totals(grown.fillna(0, ["unique_paths", "methods"]), "ip", "hour")


def feature_vector(*columns: str) -> Column:
    """The named numeric columns as an ``ARRAY<FLOAT>``: null becomes 0, then each
    value is rounded to the nearest 32-bit float."""
    return F.array(*[F.coalesce(F.col(c).cast("float"), F.lit(0.0).cast("float")) for c in columns])


def feature_matrix(profiles: DataFrame, key: str = "ip") -> DataFrame:
    """Model input per client: the seven features in fixed order as 32-bit floats."""
    return profiles.select(key, feature_vector(*MODEL_FEATURES).alias("features"))


def path_concentration(valid: DataFrame) -> DataFrame:
    """Per client: its most requested path (smallest text on ties), that path's request
    count and its share of the client's requests.

    A flood hammers one path (share near 1), a crawler or scanner spreads over
    many (share near 0). Requests are first counted per (client, path) with
    map-side partial aggregation; the top path is then picked with ``min_by``
    over (-count, path), which also aggregates partially, so a scanner with
    millions of paths reaches the final step as one row per task.
    """
    per_path = valid.groupBy("ip", "path").agg(F.count(F.lit(1)).alias("n"))
    top = per_path.groupBy("ip").agg(
        F.sum("n").alias("total_requests"),
        F.min_by(F.struct(F.col("path"), F.col("n")), F.struct(-F.col("n"), F.col("path"))).alias("top"),
    )
    return top.select(
        "ip",
        F.col("total_requests").cast("bigint").alias("total_requests"),
        F.col("top.path").alias("top_path"),
        F.col("top.n").cast("bigint").alias("top_path_requests"),
        (F.col("top.n") / F.col("total_requests")).alias("top_path_share"),
    )
