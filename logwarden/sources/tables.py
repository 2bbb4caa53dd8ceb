"""Named tables in a folder, one Parquet dataset per table.

A table folder holds ``<name>.parquet`` entries: the log tables
(``access_lines``, ``baseline_lines``) and the stored detectors
(``saved_forest_nodes``, ``saved_forest_meta``, ``saved_scaler``,
``saved_layers``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACCESS_LINES = "access_lines"
BASELINE_LINES = "baseline_lines"
SAVED_FOREST_NODES = "saved_forest_nodes"
SAVED_FOREST_META = "saved_forest_meta"
SAVED_SCALER = "saved_scaler"
SAVED_LAYERS = "saved_layers"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table; a missing table raises an error naming its path."""
    return spark.read.parquet(table_path(tables_dir, name))
