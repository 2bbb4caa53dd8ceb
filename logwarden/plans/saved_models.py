"""Jobs that score a log with detectors stored beside it.

The table folder holds the log (``access_lines``) and one stored copy of each
detector: ``saved_forest_nodes`` and ``saved_forest_meta`` (isolation forest),
``saved_scaler`` and ``saved_layers`` (autoencoder). Every job takes the Spark
session and that folder and returns a DataFrame.

The forest keeps its stored threshold, so contamination is not reapplied to a
new log; the autoencoder's three-sigma threshold is always set by the log being
scored.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logwarden.operators import autoencoder as ae
from logwarden.operators import forest as iforest
from logwarden.operators import thresholds
from logwarden.operators.materialize import materialize
from logwarden.plans import detection
from logwarden.plans.ingest import feature_matrix
from logwarden.session import new_work_dir
from logwarden.sources.models import ModelNotFoundError
from logwarden.sources.tables import (
    ACCESS_LINES,
    SAVED_FOREST_META,
    SAVED_FOREST_NODES,
    SAVED_LAYERS,
    SAVED_SCALER,
    read_table,
)

SENSITIVITY = 3.0
PERCENTILE = 0.9
HISTOGRAM_BINS = 100
TAIL_HISTOGRAM_BINS = 50
TOP_CLIENTS = 20


def read_model_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    try:
        return read_table(spark, tables_dir, name)
    except AnalysisException as err:
        raise ModelNotFoundError(f"stored model table {name} is missing in {tables_dir}") from err


def saved_forest(spark: SparkSession, tables_dir: str) -> iforest.ForestModel:
    nodes = read_model_table(spark, tables_dir, SAVED_FOREST_NODES)
    meta = read_model_table(spark, tables_dir, SAVED_FOREST_META)
    return iforest.ForestModel.from_tables(nodes, meta)


def saved_autoencoder(spark: SparkSession, tables_dir: str) -> tuple[ae.Network, ae.Scaler]:
    layers = read_model_table(spark, tables_dir, SAVED_LAYERS)
    scaler = read_model_table(spark, tables_dir, SAVED_SCALER)
    return ae.Network.from_table(layers), ae.Scaler.from_table(scaler)


def prepared_access_log(spark: SparkSession, tables_dir: str, keep_requests: bool = True) -> detection.PreparedLog:
    return detection.prepare_log(read_table(spark, tables_dir, ACCESS_LINES), "access-log", keep_requests)


# ---------------------------------------------------------------------------
# Stored forest


def stored_forest_run(spark: SparkSession, tables_dir: str, keep_requests: bool = True):
    model = saved_forest(spark, tables_dir)  # fails before any work when missing
    prepared = prepared_access_log(spark, tables_dir, keep_requests)
    scored = materialize(detection.forest_scores(prepared.profiles, model), "forest-scores")
    return model, prepared, scored


def detect_with_saved_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every client with the stored forest and write both reports."""
    _, prepared, scored = stored_forest_run(spark, tables_dir)
    out = new_work_dir(spark, "saved-forest-reports")
    detection.report(scored, prepared.valid, f"{out}/clients", f"{out}/anomalous_requests")
    return scored


def saved_forest_anomalous_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request of a client the stored forest flags."""
    _, prepared, scored = stored_forest_run(spark, tables_dir)
    return detection.anomalous_requests(prepared.valid, scored)


def labelled_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid request with its client's forest score and flag."""
    _, prepared, scored = stored_forest_run(spark, tables_dir)
    return detection.labelled_requests(prepared.valid, scored)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients scored and requests reported, for a run with the stored forest."""
    _, _, scored = stored_forest_run(spark, tables_dir, keep_requests=False)
    return detection.run_summary(scored)


def forest_contamination_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The threshold the stored trees would set on this log at the model's contamination."""
    model, prepared, scored = stored_forest_run(spark, tables_dir, keep_requests=False)
    threshold = thresholds.quantile(scored, "anomaly_score", model.contamination, n=prepared.n_ips)
    return _threshold_row(spark, model.contamination, prepared.n_ips, threshold, scored)


def forest_threshold_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`forest_contamination_threshold` with a sketched quantile."""
    model, prepared, scored = stored_forest_run(spark, tables_dir, keep_requests=False)
    threshold = thresholds.approx_quantile(scored, "anomaly_score", model.contamination)
    return _threshold_row(spark, model.contamination, prepared.n_ips, threshold, scored)


def _threshold_row(spark, contamination, n_ips, threshold, scored) -> DataFrame:
    n_flagged = scored.where(F.col("anomaly_score") < F.lit(threshold)).count()
    return spark.createDataFrame(
        [(float(contamination), int(n_ips), float(threshold), int(n_flagged))],
        "contamination DOUBLE, n_ips BIGINT, threshold DOUBLE, n_flagged BIGINT",
    )


def most_anomalous_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty lowest-scoring clients, ranked (a bounded top-k, not a global sort)."""
    _, _, scored = stored_forest_run(spark, tables_dir, keep_requests=False)
    top = scored.orderBy(F.col("anomaly_score").asc(), F.col("ip").asc()).limit(TOP_CLIENTS)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("anomaly_score").asc(), F.col("ip").asc()))
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "ip", "anomaly_score", "is_anomaly", "total_requests"
    )


# ---------------------------------------------------------------------------
# Stored autoencoder


def scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every client's model features standardised with the stored scaler."""
    scaler = ae.Scaler.from_table(read_model_table(spark, tables_dir, SAVED_SCALER))
    return feature_matrix(spark, tables_dir).select("ip", scaler.transform(F.col("features")).alias("scaled"))


def autoencoder_reconstruction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled features and what the stored network reconstructs from them."""
    network, _ = saved_autoencoder(spark, tables_dir)
    scaled = scaled_features(spark, tables_dir)
    return scaled.select("ip", "scaled", network.reconstruct_column(F.col("scaled")).alias("reconstruction"))


def stored_autoencoder_run(spark: SparkSession, tables_dir: str, keep_requests: bool = True):
    network, scaler = saved_autoencoder(spark, tables_dir)  # fails before any work when missing
    prepared = prepared_access_log(spark, tables_dir, keep_requests)
    scores = materialize(
        detection.autoencoder_scores(prepared.profiles, network, scaler), "autoencoder-scores"
    )
    cut = detection.sigma_cut(scores, SENSITIVITY)
    return prepared, scores, cut


def detect_with_saved_autoencoder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every client by stored-autoencoder error, flag beyond three deviations, write reports."""
    prepared, scores, cut = stored_autoencoder_run(spark, tables_dir)
    scored = detection.flag_sigma(scores, cut)
    out = new_work_dir(spark, "saved-autoencoder-reports")
    detection.report(scored, prepared.valid, f"{out}/clients", f"{out}/anomalous_requests")
    return scored


def saved_autoencoder_anomalous_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request of a client the stored autoencoder flags."""
    prepared, scores, cut = stored_autoencoder_run(spark, tables_dir)
    return detection.anomalous_requests(prepared.valid, detection.flag_sigma(scores, cut))


def sigma_threshold_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row describing the three-sigma cut on this log."""
    _, scores, cut = stored_autoencoder_run(spark, tables_dir, keep_requests=False)
    flagged = detection.flag_sigma(scores, cut).where(F.col("is_anomaly")).count()
    return spark.createDataFrame(
        [(cut.n, cut.sensitivity, cut.mean, cut.std, cut.threshold, int(flagged))],
        "n_ips BIGINT, sensitivity DOUBLE, mean_error DOUBLE, std_error DOUBLE, threshold DOUBLE, n_flagged BIGINT",
    )


def _percentile_flags(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "ip",
        "anomaly_score",
        F.lit(threshold).cast("double").alias("threshold"),
        (F.col("anomaly_score") > F.lit(threshold)).alias("is_anomaly"),
    )


def percentile_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag clients above the exact 90th percentile of this log's autoencoder errors."""
    prepared, scores, _ = stored_autoencoder_run(spark, tables_dir, keep_requests=False)
    threshold = thresholds.quantile(scores, "anomaly_score", PERCENTILE, n=prepared.n_ips)
    return _percentile_flags(scores, threshold)


def percentile_flag_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag clients above a sketched 90th percentile of this log's autoencoder errors."""
    _, scores, _ = stored_autoencoder_run(spark, tables_dir, keep_requests=False)
    threshold = thresholds.approx_quantile(scores, "anomaly_score", PERCENTILE)
    return _percentile_flags(scores, threshold)


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Autoencoder errors of all clients in 100 equal-width bins, with the sigma threshold."""
    _, scores, cut = stored_autoencoder_run(spark, tables_dir, keep_requests=False)
    bins = thresholds.histogram(scores, HISTOGRAM_BINS)
    return bins.withColumn("threshold", F.lit(cut.threshold).cast("double"))


def score_tail_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors strictly above their mean in 50 equal-width bins over the tail's own range.

    Equal errors have no tail, even where rounding puts their mean below them.
    """
    _, scores, cut = stored_autoencoder_run(spark, tables_dir, keep_requests=False)
    tail = scores.where(F.lit(cut.varied) & (F.col("anomaly_score") > F.lit(cut.mean)))
    bins = thresholds.histogram(tail, TAIL_HISTOGRAM_BINS)
    return bins.withColumn("threshold", F.lit(cut.threshold).cast("double"))


def detector_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored forest and stored autoencoder verdicts side by side, per client."""
    model = saved_forest(spark, tables_dir)
    network, scaler = saved_autoencoder(spark, tables_dir)
    prepared = prepared_access_log(spark, tables_dir, keep_requests=False)
    forest_scored = detection.forest_scores(prepared.profiles, model)
    ae_scores = materialize(detection.autoencoder_scores(prepared.profiles, network, scaler), "autoencoder-scores")
    ae_scored = detection.flag_sigma(ae_scores, detection.sigma_cut(ae_scores, SENSITIVITY))
    return forest_scored.select(
        "ip", F.col("anomaly_score").alias("forest_score"), F.col("is_anomaly").alias("forest_flag")
    ).join(
        ae_scored.select(
            "ip",
            F.col("anomaly_score").alias("autoencoder_score"),
            F.col("is_anomaly").alias("autoencoder_flag"),
        ),
        "ip",
    )
