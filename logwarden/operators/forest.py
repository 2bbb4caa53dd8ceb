"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) trained and applied on Spark.

Model layout
------------
A forest is two tables. ``nodes``: ``tree_id, node_id, depth, feature_idx,
split_value, n_samples`` with heap numbering (root 1, children of ``i`` are
``2i`` left and ``2i + 1`` right; values at or below ``split_value`` go left;
leaves have null ``feature_idx`` and ``split_value``). ``meta``: one row with the
feature names, tree count, sample size, contamination, ``score_offset`` (the
flagging threshold) and seed.

Scoring
-------
``anomaly_score = -2 ** (-mean_h / c(sample_size))`` where ``h`` is the depth of
the leaf a row reaches plus ``c(leaf n_samples)``; lower is more anomalous, and a
score strictly below ``score_offset`` is flagged. The trees are a model
parameter of bounded size (at most 511 nodes per tree), so they are checked
against that bound, collected once and shipped to executors with the UDF; rows
are scored in Arrow batches by a vectorised walk over all trees at once.

Fitting
-------
Each tree draws ``psi = min(sample_size, N)`` distinct rows: the ``psi`` rows
with the lowest hash of (seed, tree, key). The per-tree ranking is a window with
a row limit, which Spark runs as a partial limit before the shuffle, so at most
``psi`` rows per tree and task ever move. Trees then grow in parallel, one
``applyInPandas`` group per tree (``psi`` rows each), with randomness drawn from
(seed, tree) only, so the same seed and input give the same forest under any
partitioning.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.operators.profiles import MODEL_FEATURES

EULER_GAMMA = 0.5772156649
MAX_DEPTH = 8
MAX_NODES_PER_TREE = 2 ** (MAX_DEPTH + 1) - 1

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType(), False),
        T.StructField("node_id", T.IntegerType(), False),
        T.StructField("depth", T.IntegerType(), False),
        T.StructField("feature_idx", T.IntegerType(), True),
        T.StructField("split_value", T.DoubleType(), True),
        T.StructField("n_samples", T.IntegerType(), False),
    ]
)

META_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType(), False),
        T.StructField("feature_names", T.ArrayType(T.StringType(), True), False),
        T.StructField("n_estimators", T.IntegerType(), False),
        T.StructField("sample_size", T.IntegerType(), False),
        T.StructField("contamination", T.DoubleType(), False),
        T.StructField("score_offset", T.DoubleType(), False),
        T.StructField("seed", T.LongType(), False),
        T.StructField("trained_at", T.TimestampType(), False),
    ]
)


def average_path_length(n):
    """``c(n)``: mean path length of an unsuccessful search in a binary search tree of n items.

    ``c(1) = 0``, ``c(2) = 1``, otherwise ``2 (ln(n - 1) + gamma) - 2 (n - 1) / n``.
    """
    n = np.asarray(n, dtype=np.float64)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    nb = n[big]
    out[big] = 2.0 * (np.log(nb - 1.0) + EULER_GAMMA) - 2.0 * (nb - 1.0) / nb
    return out


def validate_contamination(contamination: float) -> float:
    if not (0.0 < contamination <= 0.5):
        raise ValueError(f"contamination must lie in (0, 0.5], got {contamination}")
    return float(contamination)


@dataclass
class ForestModel:
    """An isolation forest held as dense per-tree node arrays (heap layout)."""

    feature: np.ndarray  # (trees, MAX_NODES_PER_TREE + 1) int32; -1 at leaves and unused slots
    split: np.ndarray  # (trees, ...) float64
    leaf_length: np.ndarray  # (trees, ...) float64: depth + c(n_samples) at leaves
    sample_size: int
    score_offset: float
    contamination: float
    seed: int
    feature_names: list[str] = field(default_factory=lambda: list(MODEL_FEATURES))
    model_name: str = "isolation_forest"
    nodes: pd.DataFrame | None = None  # the node table the arrays were built from
    trained_at: object = None

    @property
    def n_estimators(self) -> int:
        return int(self.feature.shape[0])

    @classmethod
    def from_node_rows(cls, nodes: pd.DataFrame, meta: dict) -> "ForestModel":
        tree_ids = np.sort(nodes["tree_id"].unique())
        index = {t: i for i, t in enumerate(tree_ids)}
        width = MAX_NODES_PER_TREE + 1
        feature = np.full((len(tree_ids), width), -1, dtype=np.int32)
        split = np.zeros((len(tree_ids), width), dtype=np.float64)
        leaf_length = np.zeros((len(tree_ids), width), dtype=np.float64)
        t = nodes["tree_id"].map(index).to_numpy()
        node = nodes["node_id"].to_numpy().astype(np.int64)
        if node.min(initial=1) < 1 or node.max(initial=1) > MAX_NODES_PER_TREE:
            raise ValueError("node_id outside the supported heap range")
        is_leaf = nodes["feature_idx"].isna().to_numpy()
        inner = ~is_leaf
        feature[t[inner], node[inner]] = nodes["feature_idx"].to_numpy()[inner].astype(np.int32)
        split[t[inner], node[inner]] = nodes["split_value"].to_numpy(dtype=np.float64, na_value=np.nan)[inner]
        depth = nodes["depth"].to_numpy().astype(np.float64)
        n_samples = nodes["n_samples"].to_numpy()
        leaf_length[t[is_leaf], node[is_leaf]] = depth[is_leaf] + average_path_length(n_samples[is_leaf])
        return cls(
            feature=feature,
            split=split,
            leaf_length=leaf_length,
            sample_size=int(meta["sample_size"]),
            score_offset=float(meta["score_offset"]),
            contamination=float(meta["contamination"]),
            seed=int(meta["seed"]),
            feature_names=list(meta.get("feature_names") or MODEL_FEATURES),
            model_name=str(meta.get("model_name") or "isolation_forest"),
            nodes=nodes,
            trained_at=meta.get("trained_at"),
        )

    def with_offset(self, score_offset: float) -> "ForestModel":
        return replace(self, score_offset=float(score_offset))

    def meta_row(self) -> dict:
        trained_at = self.trained_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        return {
            "model_name": self.model_name,
            "feature_names": list(self.feature_names),
            "n_estimators": self.n_estimators,
            "sample_size": self.sample_size,
            "contamination": self.contamination,
            "score_offset": self.score_offset,
            "seed": self.seed,
            "trained_at": trained_at,
        }

    def tables(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """The forest as its node and metadata DataFrames."""
        nodes = self.nodes[[f.name for f in NODE_SCHEMA.fields]].sort_values(["tree_id", "node_id"])
        typed = nodes.astype(
            {
                "tree_id": "int32",
                "node_id": "int32",
                "depth": "int32",
                "feature_idx": "Int32",
                "split_value": "Float64",
                "n_samples": "int32",
            }
        ).reset_index(drop=True)
        node_df = spark.createDataFrame(pa.Table.from_pandas(typed, preserve_index=False), NODE_SCHEMA)
        meta = self.meta_row()
        meta_df = spark.createDataFrame([tuple(meta[f.name] for f in META_SCHEMA.fields)], META_SCHEMA)
        return node_df, meta_df

    @classmethod
    def from_tables(cls, nodes: DataFrame, meta: DataFrame) -> "ForestModel":
        """Collect a stored forest after checking that it has the size of a model, not of data."""
        meta_rows = meta.limit(2).collect()
        if len(meta_rows) != 1:
            raise ValueError(f"forest metadata must have exactly one row, found {len(meta_rows)}")
        meta_row = meta_rows[0].asDict()
        bound = int(meta_row["n_estimators"]) * MAX_NODES_PER_TREE
        n_nodes = nodes.count()
        if n_nodes == 0 or n_nodes > bound:
            raise ValueError(f"forest node table has {n_nodes} rows; expected 1 to {bound}")
        node_rows = nodes.select(*[f.name for f in NODE_SCHEMA.fields]).toPandas()
        return cls.from_node_rows(node_rows, meta_row)

    def score_array(self, x: np.ndarray) -> np.ndarray:
        return isolation_scores(x, self.feature, self.split, self.leaf_length, self.sample_size)

    def score_column(self, features: Column) -> Column:
        """A column with the anomaly score of an ``ARRAY<FLOAT>`` feature vector.

        Only the three node arrays travel with the UDF, not the model object.
        """
        feature, split, leaf_length, sample_size = self.feature, self.split, self.leaf_length, self.sample_size

        @F.pandas_udf(T.DoubleType())
        def isolation_score(batch: pd.Series) -> pd.Series:
            if len(batch) == 0:
                return pd.Series([], dtype="float64")
            x = np.stack(batch.to_numpy()).astype(np.float64)
            return pd.Series(isolation_scores(x, feature, split, leaf_length, sample_size))

        return isolation_score(features)


def mean_path_lengths(x: np.ndarray, feature: np.ndarray, split: np.ndarray, leaf_length: np.ndarray) -> np.ndarray:
    """Mean path length over all trees for each row of ``x`` (rows x features).

    All trees are walked at once: ``node`` holds one heap index per (row, tree)
    and advances one level per step until every walk has reached a leaf.
    """
    n = x.shape[0]
    trees = feature.shape[0]
    rows = np.arange(n)[:, None]
    tree_idx = np.arange(trees)[None, :]
    node = np.ones((n, trees), dtype=np.int64)
    for _ in range(MAX_DEPTH):
        feat = feature[tree_idx, node]
        inner = feat >= 0
        if not inner.any():
            break
        value = x[rows, np.where(inner, feat, 0)]
        right = ~(value <= split[tree_idx, node])  # a missing (NaN) split is never "at or below"
        node = np.where(inner, 2 * node + right, node)
    lengths = leaf_length[tree_idx, node]
    total = np.zeros(n, dtype=np.float64)
    for t in range(trees):  # fixed tree order, so equal rows get bit-equal sums
        total += lengths[:, t]
    return total / trees


def isolation_scores(
    x: np.ndarray, feature: np.ndarray, split: np.ndarray, leaf_length: np.ndarray, sample_size: int
) -> np.ndarray:
    """``-2 ** (-mean path length / c(sample_size))`` for each row of ``x``."""
    norm = float(average_path_length([sample_size])[0])
    if norm <= 0.0:
        return np.full(x.shape[0], -0.5)
    return -np.power(2.0, -mean_path_lengths(x, feature, split, leaf_length) / norm)


def score(features: DataFrame, model: ForestModel, features_col: str = "features") -> DataFrame:
    """Append ``anomaly_score`` and ``is_anomaly`` (score strictly below the stored offset)."""
    scored = features.withColumn("anomaly_score", model.score_column(F.col(features_col)))
    return scored.withColumn("is_anomaly", F.col("anomaly_score") < F.lit(model.score_offset))


def _tree_depth_limit(psi: int) -> int:
    return min(MAX_DEPTH, int(math.ceil(math.log2(max(psi, 2)))))


def _grow_tree(x: np.ndarray, rng: np.random.Generator, depth_limit: int):
    """Grow one isolation tree over the rows of ``x``; yields node rows without tree_id."""
    stack = [(1, 0, np.arange(x.shape[0]))]
    while stack:
        node, depth, idx = stack.pop()
        rows = x[idx]
        n = len(idx)
        if n <= 1 or depth >= depth_limit:
            yield (node, depth, None, None, n)
            continue
        lo = rows.min(axis=0)
        hi = rows.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            yield (node, depth, None, None, n)
            continue
        f = int(candidates[rng.integers(len(candidates))])
        cut = float(lo[f] + rng.random() * (hi[f] - lo[f]))
        if cut >= hi[f]:
            cut = float(np.nextafter(hi[f], lo[f]))
        left = rows[:, f] <= cut
        yield (node, depth, f, cut, n)
        stack.append((2 * node + 1, depth + 1, idx[~left]))
        stack.append((2 * node, depth + 1, idx[left]))


def grow_trees(
    samples: DataFrame, seed: int, depth_limit: int, key_col: str = "ip", features_col: str = "features"
) -> DataFrame:
    """Grow one tree per ``tree_id`` group of ``samples`` (each group holds that tree's rows)."""

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        pdf = pdf.sort_values(key_col, kind="mergesort")  # row order independent of partitioning
        x = np.stack(pdf[features_col].to_numpy()).astype(np.float64)
        rng = np.random.default_rng([int(seed) & 0xFFFFFFFF, int(seed) >> 32 & 0xFFFFFFFF, tree_id])
        rows = [(tree_id, *r) for r in _grow_tree(x, rng, depth_limit)]
        return pd.DataFrame(rows, columns=[f.name for f in NODE_SCHEMA.fields]).astype(
            {"feature_idx": "Int32", "split_value": "Float64"}
        )

    return samples.groupBy("tree_id").applyInPandas(grow, schema=NODE_SCHEMA)


def hash_cutoff(psi: int, n_rows: int) -> int | None:
    """A hash bound below which, with overwhelming probability, at least ``psi`` of
    ``n_rows`` uniformly hashed rows fall; None when every row should be kept.

    The bound keeps twice ``psi + 10 sqrt(psi) + 16`` rows in expectation, so a
    shortfall is a many-standard-deviation event; :func:`sample_per_tree` checks
    for it anyway and falls back to the unfiltered ranking for such a tree.
    """
    keep = 2.0 * (psi + 10.0 * math.sqrt(psi) + 16.0)
    if keep >= n_rows:
        return None
    return int(-(2**63) + (keep / n_rows) * 2.0**64)


def _tree_hashes(features: DataFrame, tree_ids: Column, seed: int, key_col: str) -> DataFrame:
    return features.select(key_col, "features", F.explode(tree_ids).alias("tree_id")).withColumn(
        "_h", F.xxhash64(F.lit(seed), F.col("tree_id"), F.col(key_col))
    )


def sample_per_tree(
    features: DataFrame,
    n_estimators: int,
    psi: int,
    seed: int,
    key_col: str = "ip",
    n_rows: int | None = None,
) -> DataFrame:
    """For each tree, the ``psi`` rows with the lowest hash of (seed, tree, key).

    Every row is hashed once per tree inside generated code, but only rows below
    :func:`hash_cutoff` survive the map side, so the per-tree ranking sorts a few
    hundred rows per tree instead of ``n_rows`` of them.
    """
    from pyspark.sql.window import Window

    from logwarden.operators.materialize import materialize

    all_trees = F.sequence(F.lit(0), F.lit(n_estimators - 1))
    cutoff = hash_cutoff(psi, n_rows) if n_rows else None
    if cutoff is None:
        candidates = _tree_hashes(features, all_trees, seed, key_col)
    else:
        candidates = materialize(
            _tree_hashes(features, all_trees, seed, key_col).where(F.col("_h") < F.lit(cutoff)),
            "forest-candidates",
        )
        counts = dict(candidates.groupBy("tree_id").count().collect())
        short = [t for t in range(n_estimators) if counts.get(t, 0) < psi]
        if short:
            retry = F.array(*[F.lit(t) for t in short])
            candidates = candidates.where(~F.col("tree_id").isin(short)).unionByName(
                _tree_hashes(features, retry, seed, key_col)
            )
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy("_h", key_col))
    return candidates.withColumn("_rank", rank).where(F.col("_rank") <= psi).drop("_rank", "_h")


def fit(
    spark: SparkSession,
    features: DataFrame,
    n_rows: int,
    n_estimators: int = 200,
    sample_size: int = 256,
    contamination: float = 0.1,
    seed: int = 42,
    key_col: str = "ip",
) -> ForestModel:
    """Grow a forest on a feature matrix of ``n_rows`` rows; the offset is set by the caller.

    Returns a model whose ``score_offset`` is still NaN: the offset is the
    contamination quantile of the training scores, computed by
    :func:`logwarden.operators.thresholds.quantile` over the scored rows.
    """
    validate_contamination(contamination)
    if n_rows <= 0:
        raise ValueError("cannot fit a forest on an empty feature matrix")
    psi = int(min(sample_size, n_rows))
    samples = sample_per_tree(features, n_estimators, psi, seed, key_col, n_rows)
    nodes = grow_trees(samples, seed, _tree_depth_limit(psi), key_col).toPandas()
    return ForestModel.from_node_rows(
        nodes,
        {
            "sample_size": psi,
            "score_offset": float("nan"),
            "contamination": contamination,
            "seed": seed,
            "feature_names": list(MODEL_FEATURES),
        },
    )
