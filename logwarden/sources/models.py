"""Detector storage: every model lives in one folder as Parquet tables.

An isolation forest consists of the tables ``forest_nodes`` and ``forest_meta``, an autoencoder of
``layers``, the ``scaler`` it was trained with and, if it was trained here, its losses and settings.

Each save writes all tables of a model to a folder of its own, ``<folder>/versions/<name>``, and
then adds that name to the table ``<folder>/current``, whose last row counts. So a save that is
interrupted leaves the model before it in place, and tables of two models are never mixed.
Earlier versions are kept. Loading from a folder without the model fails.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from logwarden.operators.autoencoder import (
    HISTORY_SCHEMA,
    LAYER_SCHEMA,
    SCALER_SCHEMA,
    SETTINGS_SCHEMA,
    Network,
    Scaler,
    TrainingResult,
)
from logwarden.operators.forest import META_SCHEMA, NODE_SCHEMA, ForestModel

FOREST_NODES = "forest_nodes"
FOREST_META = "forest_meta"
SCALER = "scaler"
LAYERS = "layers"
HISTORY = "training_history"
SETTINGS = "training_settings"


class ModelNotFoundError(FileNotFoundError):
    """Raised when a model folder lacks one of the model's tables."""


CURRENT = "current"
CURRENT_SCHEMA = "save BIGINT, version STRING"


def _current(spark: SparkSession, folder: str) -> tuple[int, str] | None:
    """Number and name of the last complete save in a model folder."""
    try:
        saves = spark.read.schema(CURRENT_SCHEMA).parquet(f"{folder.rstrip('/')}/{CURRENT}")
    except AnalysisException:
        return None
    last = saves.orderBy("save", "version", ascending=False).first()
    return None if last is None else (last["save"], last["version"])


def _save(folder: str, tables: dict[str, DataFrame]) -> None:
    """Store the tables of a model as the folder's current version."""
    spark, root = next(iter(tables.values())).sparkSession, folder.rstrip("/")
    version = uuid.uuid4().hex
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{root}/versions/{version}/{name}")
    number, _ = _current(spark, root) or (0, None)
    spark.createDataFrame([(number + 1, version)], CURRENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{CURRENT}")


def _load(spark: SparkSession, folder: str, *tables: tuple) -> list[DataFrame]:
    """Tables, given by name and schema, of one version: the folder's current one."""
    found = _current(spark, folder)
    if found is None:
        raise ModelNotFoundError(f"no model in {folder}")
    return [_read(spark, f"{folder.rstrip('/')}/versions/{found[1]}/{name}", schema) for name, schema in tables]


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        df = spark.read.parquet(path)
    except AnalysisException as err:
        raise ModelNotFoundError(f"no model table at {path}") from err
    columns = []
    for f in schema.fields:
        same = df.schema[f.name].dataType.simpleString() == f.dataType.simpleString()
        columns.append(df[f.name] if same else df[f.name].cast(f.dataType).alias(f.name))
    return df.select(*columns)


def _columns(table: DataFrame, schema) -> DataFrame:
    return table.select(*[f.name for f in schema.fields])


def save_forest_tables(nodes: DataFrame, meta: DataFrame, folder: str) -> None:
    _save(folder, {FOREST_NODES: _columns(nodes, NODE_SCHEMA), FOREST_META: _columns(meta, META_SCHEMA)})


def save_forest(spark: SparkSession, model: ForestModel, folder: str) -> None:
    nodes, meta = model.tables(spark)
    save_forest_tables(nodes, meta, folder)


def load_forest_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tuple(_load(spark, folder, (FOREST_NODES, NODE_SCHEMA), (FOREST_META, META_SCHEMA)))


def load_forest(spark: SparkSession, folder: str) -> ForestModel:
    return ForestModel.from_tables(*load_forest_tables(spark, folder))


def save_scaler_table(scaler: DataFrame, folder: str) -> None:
    """Store a scaler without a network."""
    _save(folder, {SCALER: _columns(scaler, SCALER_SCHEMA)})


def load_scaler_table(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, (SCALER, SCALER_SCHEMA))[0]


def save_autoencoder_tables(layers: DataFrame, scaler: DataFrame, folder: str) -> None:
    _save(folder, {LAYERS: _columns(layers, LAYER_SCHEMA), SCALER: _columns(scaler, SCALER_SCHEMA)})


def save_autoencoder(spark: SparkSession, network: Network, scaler: Scaler, folder: str) -> None:
    save_autoencoder_tables(network.table(spark), scaler.table(spark), folder)


def save_trained_autoencoder(spark: SparkSession, result: TrainingResult, scaler: Scaler, folder: str) -> None:
    """Store a trained network with its scaler, its losses per epoch and the settings of its training."""
    tables = {
        LAYERS: result.network.table(spark),
        SCALER: scaler.table(spark),
        HISTORY: spark.createDataFrame(result.history, HISTORY_SCHEMA),
        SETTINGS: spark.createDataFrame([(result.n_shards, result.seed)], SETTINGS_SCHEMA),
    }
    _save(folder, tables)


def load_training_settings(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, (SETTINGS, SETTINGS_SCHEMA))[0]


def load_training_history(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, (HISTORY, HISTORY_SCHEMA))[0]


def load_autoencoder_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tuple(_load(spark, folder, (LAYERS, LAYER_SCHEMA), (SCALER, SCALER_SCHEMA)))


def load_autoencoder(spark: SparkSession, folder: str) -> tuple[Network, Scaler]:
    layers, scaler = load_autoencoder_tables(spark, folder)
    return Network.from_table(layers), Scaler.from_table(scaler)
