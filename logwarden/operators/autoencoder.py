"""Feature scaling and a dense autoencoder, fitted and applied on Spark.

Scaler
------
Mean and population standard deviation per model feature over all clients; a
feature that is constant in training gets scale 1 so later changes in it still
show. One aggregate with partial results per task.

Network
-------
Widths ``d, 64, 32, b, 32, 64, d`` with ``b = max(1, floor(0.3 d))``, ReLU on
every hidden layer including the bottleneck, linear output, and dropout of 0.2
after the first layer while training. Stored as a layer table: ``layer``,
``activation``, ``weights`` (one inner list per input unit) and ``bias``.

Scoring is an Arrow-batched pandas UDF holding the (small, fixed-size) weights;
the reconstruction error is computed JVM-side with higher-order functions.

Training
--------
Mean squared error, Adam (learning rate 0.001, betas 0.9 and 0.999, epsilon
1e-7), 30 epochs, batches of 16, shuffled, with about 10% of clients held out
for validation by a hash of the key. Rows are dealt to a chosen number of shards
by key hash, whatever the size of the log; each epoch is a round in which every
shard trains from the same starting weights, and the shards' weights and
optimizer moments are averaged by row count on executors (federated averaging,
McMahan et al., AISTATS 2017). Shards are dealt and sorted once and kept by the
executors, so rounds run as a ``mapInPandas`` without a shuffle of the rows. A task
streams its shard in blocks and shuffles within each; as rows lie in hash order,
blocks are random samples. Randomness comes from the seed, the round and the shard
only. The number of shards shapes the network and is stored with it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.operators.profiles import MODEL_FEATURES

SCALER_SCHEMA = T.StructType(
    [
        T.StructField("feature_idx", T.IntegerType(), False),
        T.StructField("feature", T.StringType(), False),
        T.StructField("mean", T.DoubleType(), False),
        T.StructField("scale", T.DoubleType(), False),
    ]
)

LAYER_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.IntegerType(), False),
        T.StructField("activation", T.StringType(), False),
        T.StructField("weights", T.ArrayType(T.ArrayType(T.DoubleType(), True), True), False),
        T.StructField("bias", T.ArrayType(T.DoubleType(), True), False),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("epoch", T.IntegerType(), False),
        T.StructField("loss", T.DoubleType(), False),
        T.StructField("val_loss", T.DoubleType(), True),
    ]
)

SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("n_shards", T.IntegerType(), False),
        T.StructField("seed", T.LongType(), False),
    ]
)

HIDDEN_WIDTHS = (64, 32)
DROPOUT_RATE = 0.2
LEARNING_RATE = 0.001
BETA_1 = 0.9
BETA_2 = 0.999
EPSILON = 1e-7
EPOCHS = 30
BATCH_SIZE = 16
HOLDOUT_BUCKETS = 10  # one bucket in ten is held out for validation
N_SHARDS = 4  # tasks that train side by side in each round
BLOCK_ROWS = 1 << 16  # rows of a shard held and shuffled at a time
PART_SIZE = 1024  # parameters averaged over all shards at a time


# ---------------------------------------------------------------------------
# Scaler


@dataclass
class Scaler:
    names: list[str]
    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def from_rows(cls, rows) -> "Scaler":
        rows = sorted(rows, key=lambda r: r["feature_idx"])
        if [r["feature_idx"] for r in rows] != list(range(len(rows))):
            raise ValueError("scaler rows must have feature_idx 0 to d - 1 exactly once")
        return cls(
            names=[r["feature"] for r in rows],
            mean=np.array([r["mean"] for r in rows], dtype=np.float64),
            scale=np.array([r["scale"] for r in rows], dtype=np.float64),
        )

    @classmethod
    def from_table(cls, table: DataFrame, max_features: int = 1024) -> "Scaler":
        rows = table.limit(max_features + 1).collect()
        if not rows or len(rows) > max_features:
            raise ValueError(f"scaler table must hold 1 to {max_features} rows")
        return cls.from_rows(rows)

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(i, n, float(m), float(s)) for i, (n, m, s) in enumerate(zip(self.names, self.mean, self.scale))],
            SCALER_SCHEMA,
        )

    def transform(self, features: Column) -> Column:
        """``(x - mean) / scale`` per position, as ``ARRAY<DOUBLE>``."""
        return F.array(
            *[
                (features.getItem(i).cast("double") - F.lit(float(m))) / F.lit(float(s))
                for i, (m, s) in enumerate(zip(self.mean, self.scale))
            ]
        )


def fit_scaler(features: DataFrame, names: list[str] = MODEL_FEATURES, column: str = "features") -> Scaler:
    """Mean and population deviation of every position of a feature vector column."""
    d = len(names)
    aggs = []
    for i in range(d):
        x = F.col(column).getItem(i).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = features.select(*aggs).collect()[0]
    if row["m0"] is None:
        raise ValueError("cannot fit a scaler on no rows")
    mean = np.array([row[f"m{i}"] for i in range(d)], dtype=np.float64)
    std = np.array([row[f"s{i}"] for i in range(d)], dtype=np.float64)
    scale = np.where(std > 0.0, std, 1.0)
    return Scaler(names=list(names), mean=mean, scale=scale)


# ---------------------------------------------------------------------------
# Network


def bottleneck_width(d: int) -> int:
    return max(1, int(math.floor(0.3 * d)))


def layer_widths(d: int) -> list[int]:
    b = bottleneck_width(d)
    return [d, HIDDEN_WIDTHS[0], HIDDEN_WIDTHS[1], b, HIDDEN_WIDTHS[1], HIDDEN_WIDTHS[0], d]


@dataclass
class Network:
    weights: list[np.ndarray]  # layer i: (inputs, outputs)
    biases: list[np.ndarray]
    activations: list[str]

    @property
    def n_parameters(self) -> int:
        return int(sum(w.size + b.size for w, b in zip(self.weights, self.biases)))

    @classmethod
    def initial(cls, d: int, rng: np.random.Generator) -> "Network":
        """Glorot-uniform weights and zero biases."""
        widths = layer_widths(d)
        weights, biases = [], []
        for fan_in, fan_out in zip(widths[:-1], widths[1:]):
            limit = math.sqrt(6.0 / (fan_in + fan_out))
            weights.append(rng.uniform(-limit, limit, size=(fan_in, fan_out)))
            biases.append(np.zeros(fan_out))
        activations = ["relu"] * (len(widths) - 2) + ["linear"]
        return cls(weights, biases, activations)

    @classmethod
    def from_rows(cls, rows) -> "Network":
        rows = sorted(rows, key=lambda r: r["layer"])
        if [r["layer"] for r in rows] != list(range(1, len(rows) + 1)):
            raise ValueError("layer rows must be numbered 1 to L exactly once")
        weights = [np.array(r["weights"], dtype=np.float64) for r in rows]
        biases = [np.array(r["bias"], dtype=np.float64) for r in rows]
        for w, b in zip(weights, biases):
            if w.ndim != 2 or b.shape != (w.shape[1],):
                raise ValueError("each layer needs an inputs x outputs weight matrix and one bias per output")
        for a, b in zip(weights[:-1], weights[1:]):
            if a.shape[1] != b.shape[0]:
                raise ValueError("consecutive layers do not connect")
        activations = [r["activation"] for r in rows]
        unknown = set(activations) - {"relu", "linear"}
        if unknown:
            raise ValueError(f"unsupported activations {sorted(unknown)}")
        return cls(weights, biases, activations)

    @classmethod
    def from_table(cls, table: DataFrame, max_layers: int = 64) -> "Network":
        rows = table.limit(max_layers + 1).collect()
        if not rows or len(rows) > max_layers:
            raise ValueError(f"layer table must hold 1 to {max_layers} rows")
        return cls.from_rows(rows)

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [
                (i + 1, a, [[float(v) for v in row] for row in w], [float(v) for v in b])
                for i, (w, b, a) in enumerate(zip(self.weights, self.biases, self.activations))
            ],
            LAYER_SCHEMA,
        )

    def forward(self, x: np.ndarray) -> np.ndarray:
        """Reconstruction with dropout off: ``activation(x W + b)`` layer by layer.

        Each output sums its inputs in input order, one row at a time in effect,
        so a client's reconstruction is bit-identical whatever batch it is scored
        in (a matrix product may change its summation order with the batch shape).
        """
        out = x
        for w, b, a in zip(self.weights, self.biases, self.activations):
            acc = np.zeros((out.shape[0], w.shape[1]))
            for i in range(w.shape[0]):
                acc += out[:, i : i + 1] * w[i]
            out = acc + b
            if a == "relu":
                out = np.maximum(out, 0.0)
        return out

    # flat parameter vector, for averaging and the optimizer
    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for pair in zip(self.weights, self.biases) for p in pair])

    def with_flat(self, vector: np.ndarray) -> "Network":
        weights, biases, at = [], [], 0
        for w, b in zip(self.weights, self.biases):
            weights.append(vector[at : at + w.size].reshape(w.shape))
            at += w.size
            biases.append(vector[at : at + b.size].copy())
            at += b.size
        return Network(weights, biases, list(self.activations))

    def reconstruct_column(self, scaled: Column) -> Column:
        """A column with the reconstruction of an ``ARRAY<DOUBLE>`` scaled vector."""
        weights, biases, activations = self.weights, self.biases, self.activations

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def reconstruct(batch: pd.Series) -> pd.Series:
            if len(batch) == 0:
                return pd.Series([], dtype=object)
            x = np.stack(batch.to_numpy()).astype(np.float64)
            return pd.Series(list(Network(weights, biases, activations).forward(x)))

        return reconstruct(scaled)


def reconstruction_error(scaled: Column, reconstruction: Column) -> Column:
    """Mean over positions of the squared difference, computed JVM-side."""
    squares = F.zip_with(scaled, reconstruction, lambda a, b: (a - b) * (a - b))
    return F.aggregate(squares, F.lit(0.0), lambda acc, v: acc + v) / F.size(scaled)


# ---------------------------------------------------------------------------
# Training


def loss_and_gradient(net: Network, x: np.ndarray, dropout_mask: np.ndarray | None) -> tuple[float, np.ndarray]:
    """Mean squared reconstruction error of a batch and its gradient as a flat vector.

    ``dropout_mask`` (same shape as the first hidden layer, already divided by the
    keep probability) is applied after the first layer; None turns dropout off.
    """
    pre, post = [], [x]
    out = x
    for i, (w, b, a) in enumerate(zip(net.weights, net.biases, net.activations)):
        z = out @ w + b
        pre.append(z)
        out = np.maximum(z, 0.0) if a == "relu" else z
        if i == 0 and dropout_mask is not None:
            out = out * dropout_mask
        post.append(out)
    diff = out - x
    loss = float(np.mean(diff * diff))
    grad_out = 2.0 * diff / diff.size
    grads_w, grads_b = [None] * len(net.weights), [None] * len(net.weights)
    g = grad_out
    for i in range(len(net.weights) - 1, -1, -1):
        if net.activations[i] == "relu":
            if i == 0 and dropout_mask is not None:
                g = g * dropout_mask
            g = g * (pre[i] > 0.0)
        grads_w[i] = post[i].T @ g
        grads_b[i] = g.sum(axis=0)
        if i > 0:
            g = g @ net.weights[i].T
    flat = np.concatenate([p.ravel() for pair in zip(grads_w, grads_b) for p in pair])
    return loss, flat


@dataclass
class AdamState:
    m: np.ndarray
    v: np.ndarray
    t: int = 0

    @classmethod
    def zeros(cls, n: int) -> "AdamState":
        return cls(np.zeros(n), np.zeros(n), 0)

    def step(self, params: np.ndarray, grad: np.ndarray, lr: float = LEARNING_RATE) -> np.ndarray:
        self.t += 1
        self.m = BETA_1 * self.m + (1.0 - BETA_1) * grad
        self.v = BETA_2 * self.v + (1.0 - BETA_2) * grad * grad
        alpha = lr * math.sqrt(1.0 - BETA_2**self.t) / (1.0 - BETA_1**self.t)
        return params - alpha * self.m / (np.sqrt(self.v) + EPSILON)


def train_block(
    net: Network, adam: AdamState, x: np.ndarray, rng: np.random.Generator, batch_size: int = BATCH_SIZE
) -> tuple[Network, float]:
    """One pass of minibatch Adam over shuffled rows: the network and the sum of the rows' losses."""
    params = net.flat()
    keep = 1.0 - DROPOUT_RATE
    hidden = net.weights[0].shape[1]
    order = rng.permutation(x.shape[0])
    loss_sum = 0.0
    for start in range(0, len(order), batch_size):
        batch = x[order[start : start + batch_size]]
        mask = (rng.random((batch.shape[0], hidden)) < keep) / keep
        loss, grad = loss_and_gradient(net, batch, mask)
        loss_sum += loss * batch.shape[0]
        params = adam.step(params, grad)
        net = net.with_flat(params)
    return net, loss_sum


ROUND_SCHEMA = T.StructType(
    [
        T.StructField("part", T.IntegerType(), False),
        T.StructField("shard", T.IntegerType(), False),
        T.StructField("n_train", T.LongType(), False),
        T.StructField("loss_sum", T.DoubleType(), False),
        T.StructField("val_sse", T.DoubleType(), False),
        T.StructField("val_cells", T.LongType(), False),
        T.StructField("t", T.LongType(), False),
        T.StructField("params", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("m", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("v", T.ArrayType(T.DoubleType(), False), False),
    ]
)


def shard_blocks(batches: Iterator[pd.DataFrame], rows: int = BLOCK_ROWS) -> Iterator[tuple[int, bool, np.ndarray]]:
    """``(shard, holdout, vectors)`` of at most ``rows`` consecutive rows with equal shard and flag.

    The input is sorted by both. Where it is cut into batches does not change the blocks.
    """
    current, held, n = None, [], 0
    for batch in batches:
        for key, at in sorted(batch.groupby(["shard", "holdout"]).indices.items()):
            if key != current and n:
                yield int(current[0]), bool(current[1]), np.concatenate(held)
                held, n = [], 0
            current = key
            part = np.stack(batch["scaled"].to_numpy()[at]).astype(np.float64)
            while len(part):
                held.append(part[: rows - n])
                n += len(held[-1])
                part = part[len(held[-1]) :]
                if n == rows:
                    yield int(current[0]), bool(current[1]), np.concatenate(held)
                    held, n = [], 0
    if n:
        yield int(current[0]), bool(current[1]), np.concatenate(held)


def _round_function(net: Network, adam: AdamState, seed: int, round_no: int):
    """A ``mapInPandas`` function training every shard it is given for one epoch.

    A shard's held-out rows come last and are scored with its trained network. The
    result has one row per shard and part of the parameters.
    """

    def run_shards(batches):
        for shard, blocks in groupby(shard_blocks(batches), key=lambda block: block[0]):
            rng = np.random.default_rng([seed & 0xFFFFFFFF, round_no, shard])
            local, local_adam = net, AdamState(adam.m.copy(), adam.v.copy(), adam.t)
            n_train, loss_sum, val_sse, val_cells = 0, 0.0, 0.0, 0
            for _, holdout, x in blocks:
                if holdout:
                    err = local.forward(x) - x
                    val_sse += float(np.sum(err * err))
                    val_cells += err.size
                else:
                    local, loss = train_block(local, local_adam, x, rng)
                    loss_sum += loss
                    n_train += len(x)
            counts = (shard, n_train, loss_sum, val_sse, val_cells, local_adam.t)
            vectors = (local.flat(), local_adam.m, local_adam.v)
            parts = range(0, len(vectors[0]), PART_SIZE)
            result = [(k, *counts, *(x[at : at + PART_SIZE] for x in vectors)) for k, at in enumerate(parts)]
            yield pd.DataFrame(result, columns=ROUND_SCHEMA.names)

    return run_shards


@dataclass
class TrainingResult:
    network: Network
    history: list[tuple[int, float, float | None]]
    attempts: int
    n_shards: int
    seed: int


class TrainingError(RuntimeError):
    """Raised when training yields no usable network."""


def prepare_training_rows(scaled: DataFrame, n_shards: int, seed: int, key_col: str = "ip") -> DataFrame:
    """Assign each row one of ``n_shards`` shards, a holdout flag and a stable order, all from key hashes."""
    if n_shards < 1:
        raise ValueError(f"training needs at least one shard, not {n_shards}")
    h = F.xxhash64(F.lit(seed), F.col(key_col))
    return scaled.select(
        key_col,
        "scaled",
        F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key_col)), F.lit(n_shards)).cast("int").alias("shard"),
        (F.pmod(h, F.lit(HOLDOUT_BUCKETS)) == 0).alias("holdout"),
        F.xxhash64(F.lit(seed + 2), F.col(key_col)).alias("_order"),
    )


def train(
    rows: DataFrame,
    d: int,
    n_shards: int,
    seed: int = 42,
    epochs: int = EPOCHS,
    key_col: str = "ip",
    max_attempts: int = 3,
) -> TrainingResult:
    """Train the autoencoder on rows prepared for ``n_shards`` (see :func:`prepare_training_rows`).

    A two-unit ReLU bottleneck can die at initialisation; when the trained network
    does not beat predicting all zeros on the training rows it is re-initialised
    from the next seed, up to ``max_attempts`` times. Fails when none of them does.
    """
    dealt = rows.repartitionById(n_shards, F.col("shard")).sortWithinPartitions("shard", "holdout", "_order", key_col)
    shards = dealt.select("shard", "holdout", "scaled").persist()
    try:
        for attempt in range(max_attempts):
            attempt_seed = seed + 7919 * attempt
            net = Network.initial(d, np.random.default_rng(attempt_seed))
            adam = AdamState.zeros(net.flat().size)
            history = []
            for round_no in range(epochs):
                fn = _round_function(net, adam, attempt_seed, round_no)
                params, adam, loss, val_loss = _average_shards(shards.mapInPandas(fn, schema=ROUND_SCHEMA))
                net = net.with_flat(params)
                history.append((round_no + 1, loss, val_loss))
            if _beats_zero_prediction(rows, net):
                return TrainingResult(net, history, attempt + 1, n_shards, seed)
    finally:
        shards.unpersist()
    raise TrainingError(f"no network of {max_attempts} reconstructs the training rows better than all zeros")


def _sum_shards(part: pd.DataFrame) -> pd.DataFrame:
    """One row for a part of the parameters: counts summed, vectors summed times the shards' row counts.

    Shards are summed in order, so equal input gives equal networks.
    """
    part = part.sort_values("shard")
    total = part.iloc[:1].copy()
    for name in ("n_train", "loss_sum", "val_sse", "val_cells"):
        total[name] = part[name].sum()
    total["t"] = part["t"].max()
    for name in ("params", "m", "v"):
        total[name] = [sum(n * x for n, x in zip(part["n_train"], part[name]))]
    return total


def _average_shards(trained: DataFrame) -> tuple[np.ndarray, AdamState, float, float | None]:
    """Row-count weighted mean of the shards' parameters and Adam moments, and the
    round's training and validation loss, aggregated on executors.

    The driver receives one set of parameters (the model's size), never one per shard.
    """
    parts = sorted(trained.groupBy("part").applyInPandas(_sum_shards, ROUND_SCHEMA).collect(), key=lambda r: r["part"])
    if not parts or not parts[0]["n_train"]:
        raise ValueError("no training rows outside the holdout")
    n, cells = parts[0]["n_train"], parts[0]["val_cells"]
    params, m, v = (np.concatenate([r[name] for r in parts]) / n for name in ("params", "m", "v"))
    return params, AdamState(m, v, parts[0]["t"]), parts[0]["loss_sum"] / n, parts[0]["val_sse"] / cells if cells else None


def _beats_zero_prediction(rows: DataFrame, net: Network) -> bool:
    """True when the mean reconstruction error on training rows is below that of all zeros.

    Rows that are all zeros themselves (every feature constant) leave nothing to beat.
    """
    recon = net.reconstruct_column(F.col("scaled"))
    scored = rows.where(~F.col("holdout")).select(
        reconstruction_error(F.col("scaled"), recon).alias("err"),
        reconstruction_error(F.col("scaled"), F.transform("scaled", lambda v: v * 0.0)).alias("zero"),
    )
    row = scored.select(F.avg("err").alias("err"), F.avg("zero").alias("zero")).collect()[0]
    return not row["zero"] or row["err"] < row["zero"]
