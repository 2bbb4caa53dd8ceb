"""Jobs that store detectors and reports and read them back.

Model folders and report folders are created fresh below ``spark.checkpoint.dir``
for every run; a later run never overwrites an earlier one's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logwarden.plans import detection
from logwarden.plans.saved_models import read_model_table, stored_forest_run
from logwarden.session import new_work_dir
from logwarden.sources import models, reports
from logwarden.sources.tables import SAVED_FOREST_META, SAVED_FOREST_NODES, SAVED_LAYERS, SAVED_SCALER


# ---------------------------------------------------------------------------
# Model round trips


def forest_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the stored forest in a model folder and load it back; returns the loaded nodes."""
    nodes = read_model_table(spark, tables_dir, SAVED_FOREST_NODES)
    meta = read_model_table(spark, tables_dir, SAVED_FOREST_META)
    model_dir = new_work_dir(spark, "forest-copy")
    models.save_forest_tables(nodes, meta, model_dir)
    loaded_nodes, _ = models.load_forest_tables(spark, model_dir)
    return loaded_nodes


def scaler_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the stored scaler in a model folder and load it back."""
    scaler = read_model_table(spark, tables_dir, SAVED_SCALER)
    model_dir = new_work_dir(spark, "scaler-copy")
    models.save_scaler_table(scaler, model_dir)
    return models.load_scaler_table(spark, model_dir)


def autoencoder_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the stored network with its scaler in one model folder and load the layers back."""
    layers = read_model_table(spark, tables_dir, SAVED_LAYERS)
    scaler = read_model_table(spark, tables_dir, SAVED_SCALER)
    model_dir = new_work_dir(spark, "autoencoder-copy")
    models.save_autoencoder_tables(layers, scaler, model_dir)
    loaded_layers, _ = models.load_autoencoder_tables(spark, model_dir)
    return loaded_layers


# ---------------------------------------------------------------------------
# Reports


def write_ip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored forest's client report as CSV and read it back."""

    _, _, scored = stored_forest_run(spark, tables_dir, keep_requests=False)
    path = f"{new_work_dir(spark, 'ip-report')}/clients"
    reports.write_report(scored.select(*detection.SCORED_COLUMNS), path)
    return reports.read_report(spark, path, scored.select(*detection.SCORED_COLUMNS).schema)


def write_request_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored forest's request report as CSV and read it back."""

    _, prepared, scored = stored_forest_run(spark, tables_dir)
    anomalous = detection.anomalous_requests(prepared.valid, scored)
    path = f"{new_work_dir(spark, 'request-report')}/anomalous_requests"
    reports.write_report(anomalous, path)
    return reports.read_report(spark, path, anomalous.schema)

