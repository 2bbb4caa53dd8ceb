"""Jobs for looking into what detection finds, how well it works, and what to block.

Every job takes the Spark session and the folder of tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators import drift, profiles, requests, sessions, surges
from logwarden.operators.materialize import materialize
from logwarden.plans import detection, saved_models
from logwarden.plans.ingest import valid_requests
from logwarden.session import new_work_dir
from logwarden.sources import reports
from logwarden.sources.tables import ACCESS_LINES, BASELINE_LINES, read_table


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every client's visits to the site, separated by thirty idle minutes."""
    return sessions.client_sessions(valid_requests(spark, tables_dir))


def profile_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the clients' features have moved since the baseline log; fails if either log has no valid request."""
    matrices = []
    for table in (BASELINE_LINES, ACCESS_LINES):
        lines = read_table(spark, tables_dir, table)
        requests.ensure_valid_requests(lines, table)
        valid = requests.valid_requests(requests.parse_access_log(lines))
        matrices.append(profiles.feature_matrix(profiles.ip_features(valid)))
    return drift.feature_drift(*matrices, profiles.MODEL_FEATURES)


def explain_flagged_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client that the stored autoencoder flags, the features by their share in its error."""
    network, scaler = saved_models.saved_autoencoder(spark, tables_dir)
    prepared = saved_models.prepared_access_log(spark, tables_dir, keep_requests=False)
    scores = detection.autoencoder_scores(prepared.profiles, network, scaler, keep_vectors=True)
    scores = materialize(scores, "autoencoder-scores")
    flagged = detection.flag_sigma(scores, detection.sigma_cut(scores, saved_models.SENSITIVITY)).where("is_anomaly")
    return detection.explain_errors(scores.join(flagged.select("ip"), "ip", "left_semi"), scaler)


def flag_changes_since_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored forest's verdicts on the baseline log and on the access log, side by side per client."""
    model = saved_models.saved_forest(spark, tables_dir)
    logs = [(table, read_table(spark, tables_dir, table)) for table in (BASELINE_LINES, ACCESS_LINES)]
    for table, lines in logs:
        requests.ensure_valid_requests(lines, table)
    previous, current = (
        detection.forest_scores(detection.prepare_log(lines, table.replace("_", "-"), keep_requests=False).profiles, model)
        for table, lines in logs
    )
    return detection.flag_changes(previous, current)


def targeted_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages that clients flagged by the stored forest request, beside other clients' traffic there."""
    _, prepared, scored = saved_models.stored_forest_run(spark, tables_dir)
    return detection.targeted_pages(prepared.valid, scored)


def block_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return address ranges that hold clients flagged by the stored forest and no other client."""
    _, _, scored = saved_models.stored_forest_run(spark, tables_dir, keep_requests=False)
    return reports.write_block_list(scored, f"{new_work_dir(spark, 'block-list')}/list")


def detection_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How early the stored forest, run every hour, would have caught each client, and the requests until then."""
    model = saved_models.saved_forest(spark, tables_dir)
    valid = valid_requests(spark, tables_dir).select("ip", "timestamp", "method", "path", "status", "size")
    return detection.detection_delays(materialize(valid, "profiled-requests"), model)


def attack_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of ordinary clients that the stored forest would flag if they flooded, scanned or downloaded in bulk."""
    model = saved_models.saved_forest(spark, tables_dir)
    totals = materialize(profiles.profile_totals(valid_requests(spark, tables_dir)), "profile-totals")
    return detection.attack_recall(totals, model)


def distributed_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a page had far more clients than it usually has."""
    page_hours = materialize(surges.hourly_page_clients(valid_requests(spark, tables_dir)), "page-hours")
    span = page_hours.agg(F.unix_seconds(F.max("hour_start")) - F.unix_seconds(F.min("hour_start"))).first()[0]
    return surges.page_surges(page_hours, (span or 0) // 3600 + 1)
