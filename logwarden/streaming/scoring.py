"""Detector scoring for streamed profile tables.

The forest's verdict depends only on a client's own profile, so each changed
profile is scored inside its micro-batch. The autoencoder's three-sigma
threshold depends on every client's error: each micro-batch stores the changed
clients' errors and then publishes the threshold over all clients seen so far
(``thresholds/batch_id=<n>``, one row); readers flag every client against the
newest published threshold, so all flags move when the threshold does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators import autoencoder as ae
from logwarden.operators import forest as iforest
from logwarden.operators import profiles
from logwarden.plans import detection
from logwarden.streaming.jobs import read_profile_table

THRESHOLDS = "thresholds"
CUT_SCHEMA = "n BIGINT, mean DOUBLE, std DOUBLE, sensitivity DOUBLE, threshold DOUBLE, varied BOOLEAN"


def forest_scorer(model: iforest.ForestModel) -> Callable[[DataFrame], DataFrame]:
    def score(changed: DataFrame) -> DataFrame:
        return detection.forest_scores(changed, model)

    return score


def autoencoder_scorer(network: ae.Network, scaler: ae.Scaler) -> Callable[[DataFrame], DataFrame]:
    def score(changed: DataFrame) -> DataFrame:
        return detection.autoencoder_scores(changed, network, scaler)

    return score


def sigma_publisher(sensitivity: float = 3.0) -> Callable[[SparkSession, str, int], None]:
    """An ``after_batch`` hook that stores the sigma threshold over all current errors."""

    def publish(spark: SparkSession, table_dir: str, batch_id: int) -> None:
        current = read_profile_table(spark, table_dir, ["anomaly_score"])
        cut = detection.sigma_cut(current, sensitivity)
        row = [(cut.n, cut.mean, cut.std, cut.sensitivity, cut.threshold, cut.varied)]
        spark.createDataFrame(row, CUT_SCHEMA).write.mode("overwrite").parquet(
            f"{table_dir.rstrip('/')}/{THRESHOLDS}/batch_id={int(batch_id)}"
        )

    return publish


def latest_cut(spark: SparkSession, table_dir: str) -> detection.SigmaCut:
    cuts = spark.read.parquet(f"{table_dir.rstrip('/')}/{THRESHOLDS}")
    row = cuts.orderBy(F.col("batch_id").desc()).limit(1).collect()[0]
    return detection.SigmaCut(row["n"], row["mean"], row["std"], row["sensitivity"], row["threshold"], row["varied"])


def read_sigma_flagged(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current scored profiles flagged against the newest published sigma threshold."""
    current = read_profile_table(spark, table_dir, ["anomaly_score"])
    return detection.flag_sigma(current.select(*profiles.PROFILE_COLUMNS, "anomaly_score"), latest_cut(spark, table_dir))
