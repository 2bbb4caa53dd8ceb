"""Jobs that train detectors on a log's client profiles, store them and score with them.

Trained models are stored below ``spark.checkpoint.dir`` in a fresh model folder
per run (see :mod:`logwarden.sources.models`); reports go beside them. Model
round trips and report jobs are in :mod:`logwarden.plans.storage`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators import autoencoder as ae
from logwarden.operators import forest as iforest
from logwarden.operators import profiles, requests, thresholds
from logwarden.operators.materialize import materialize
from logwarden.plans import detection
from logwarden.plans.ingest import feature_matrix
from logwarden.session import new_work_dir
from logwarden.sources import models
from logwarden.sources.tables import ACCESS_LINES, BASELINE_LINES, read_table

N_ESTIMATORS = 200
SAMPLE_SIZE = 256
CONTAMINATION = 0.1
SEED = 42
SENSITIVITY = 3.0
ERROR_HISTOGRAMS = "error_histograms"


def _prepared(
    spark: SparkSession, tables_dir: str, table: str, keep_requests: bool = True
) -> detection.PreparedLog:
    return detection.prepare_log(read_table(spark, tables_dir, table), table.replace("_", "-"), keep_requests)


# ---------------------------------------------------------------------------
# Isolation forest


def train_and_store_forest(
    spark: SparkSession, prepared: detection.PreparedLog, model_dir: str, contamination: float = CONTAMINATION
) -> iforest.ForestModel:
    iforest.validate_contamination(contamination)
    model = detection.fit_forest(spark, prepared, N_ESTIMATORS, SAMPLE_SIZE, contamination, SEED)
    models.save_forest(spark, model, model_dir)
    return model


def forest_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a forest on the access log's profiles, store it, and return its node table."""
    prepared = _prepared(spark, tables_dir, ACCESS_LINES, keep_requests=False)
    model_dir = new_work_dir(spark, "forest-model")
    train_and_store_forest(spark, prepared, model_dir)
    nodes, _ = models.load_forest_tables(spark, model_dir)
    return nodes


def _score_and_report(spark, model, prepared, purpose) -> DataFrame:
    scored = materialize(detection.forest_scores(prepared.profiles, model), f"{purpose}-scores")
    out = new_work_dir(spark, f"{purpose}-reports")
    detection.report(scored, prepared.valid, f"{out}/clients", f"{out}/anomalous_requests")
    return scored


def detect_with_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a forest on the access log, store it, score the same clients and report."""
    prepared = _prepared(spark, tables_dir, ACCESS_LINES)
    model, scored = detection.fit_and_score_forest(
        spark, prepared, N_ESTIMATORS, SAMPLE_SIZE, CONTAMINATION, SEED
    )
    models.save_forest(spark, model, new_work_dir(spark, "forest-model"))
    out = new_work_dir(spark, "forest-reports")
    detection.report(scored, prepared.valid, f"{out}/clients", f"{out}/anomalous_requests")
    return scored


def train_forest_on_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the forest on the earlier baseline log and score the access log with it."""
    baseline = _prepared(spark, tables_dir, BASELINE_LINES, keep_requests=False)
    current = _prepared(spark, tables_dir, ACCESS_LINES)
    model = train_and_store_forest(spark, baseline, new_work_dir(spark, "baseline-forest-model"))
    return _score_and_report(spark, model, current, "baseline-forest")


def _hourly_features(spark: SparkSession, tables_dir: str, table: str) -> tuple[DataFrame, int]:
    lines = read_table(spark, tables_dir, table)
    requests.ensure_valid_requests(lines, table)
    hourly = profiles.hourly_ip_features(requests.valid_requests(requests.parse_access_log(lines)))
    keyed = hourly.withColumn(
        "window_key", F.concat_ws("|", F.col("ip"), F.date_format("window_start", "yyyy-MM-dd'T'HH"))
    ).withColumn("features", profiles.feature_vector(*profiles.MODEL_FEATURES))
    table_rows = materialize(keyed, f"{table.replace('_', '-')}-hourly")
    return table_rows, table_rows.count()


def hourly_burst_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every (client, clock hour) of the access log with a forest trained on the
    hourly profiles of the baseline log, so bursts inside long-lived clients stand out.

    Each hourly profile is one training row; the threshold is the contamination
    quantile of the baseline windows' own scores. Lower scores are more anomalous.
    """
    baseline, n_baseline = _hourly_features(spark, tables_dir, BASELINE_LINES)
    current, _ = _hourly_features(spark, tables_dir, ACCESS_LINES)
    model = iforest.fit(
        spark,
        baseline.select("window_key", "features"),
        n_baseline,
        N_ESTIMATORS,
        SAMPLE_SIZE,
        CONTAMINATION,
        SEED,
        key_col="window_key",
    )
    training_scores = iforest.score(baseline.select("features"), model).select("anomaly_score")
    model = model.with_offset(
        thresholds.quantile(training_scores, "anomaly_score", CONTAMINATION, n=n_baseline)
    )
    models.save_forest(spark, model, new_work_dir(spark, "hourly-forest-model"))
    scored = iforest.score(current, model)
    return scored.select(
        "ip", "window_start", "window_end", *profiles.PROFILE_COLUMNS[1:], "anomaly_score", "is_anomaly"
    )


# ---------------------------------------------------------------------------
# Autoencoder


def scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the feature scaler on the access log's clients and store it in a model folder."""
    scaler = ae.fit_scaler(feature_matrix(spark, tables_dir))
    model_dir = new_work_dir(spark, "scaler-model")
    models.save_scaler_table(scaler.table(spark), model_dir)
    return models.load_scaler_table(spark, model_dir)


def train_and_store_autoencoder(spark: SparkSession, prepared: detection.PreparedLog, model_dir: str):
    scaler, result = detection.fit_autoencoder(prepared, seed=SEED)
    models.save_trained_autoencoder(spark, result, scaler, model_dir)
    return scaler, result


def autoencoder_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train scaler and network on the access log, store them, return the layer table."""
    prepared = _prepared(spark, tables_dir, ACCESS_LINES, keep_requests=False)
    model_dir = new_work_dir(spark, "autoencoder-model")
    train_and_store_autoencoder(spark, prepared, model_dir)
    layers, _ = models.load_autoencoder_tables(spark, model_dir)
    return layers


def training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and validation loss per epoch of the autoencoder trained on the access log."""
    prepared = _prepared(spark, tables_dir, ACCESS_LINES, keep_requests=False)
    _, result = detection.fit_autoencoder(prepared, seed=SEED)
    return spark.createDataFrame(result.history, ae.HISTORY_SCHEMA)


def _autoencoder_score_and_report(spark, network, scaler, prepared, purpose) -> DataFrame:
    scores = materialize(
        detection.autoencoder_scores(prepared.profiles, network, scaler), f"{purpose}-scores"
    )
    scored = detection.flag_sigma(scores, detection.sigma_cut(scores, SENSITIVITY))
    out = new_work_dir(spark, f"{purpose}-reports")
    detection.report(scored, prepared.valid, f"{out}/clients", f"{out}/anomalous_requests")
    return scored


def detect_with_autoencoder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train scaler and network on the access log, store them, score the same clients, report."""
    prepared = _prepared(spark, tables_dir, ACCESS_LINES)
    scaler, result = train_and_store_autoencoder(spark, prepared, new_work_dir(spark, "autoencoder-model"))
    return _autoencoder_score_and_report(spark, result.network, scaler, prepared, "autoencoder")


def train_autoencoder_on_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train scaler and network on the baseline log and score the access log with them."""
    baseline = _prepared(spark, tables_dir, BASELINE_LINES, keep_requests=False)
    current = _prepared(spark, tables_dir, ACCESS_LINES)
    scaler, result = train_and_store_autoencoder(
        spark, baseline, new_work_dir(spark, "baseline-autoencoder-model")
    )
    return _autoencoder_score_and_report(spark, result.network, scaler, current, "baseline-autoencoder")


def detect_with_error_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the access log, score the same clients and return the histograms of that run's errors.

    The model folder holds the scaler, the network and its losses per epoch; the report folder both reports
    and the histograms.
    """
    prepared = _prepared(spark, tables_dir, ACCESS_LINES)
    scaler, result = train_and_store_autoencoder(spark, prepared, new_work_dir(spark, "autoencoder-model"))
    scores = materialize(detection.autoencoder_scores(prepared.profiles, result.network, scaler), "autoencoder-scores")
    cut = detection.sigma_cut(scores, SENSITIVITY)
    out = new_work_dir(spark, "autoencoder-reports")
    detection.report(detection.flag_sigma(scores, cut), prepared.valid, f"{out}/clients", f"{out}/anomalous_requests")
    detection.error_histograms(scores, cut).write.parquet(f"{out}/{ERROR_HISTOGRAMS}")
    return spark.read.parquet(f"{out}/{ERROR_HISTOGRAMS}")
