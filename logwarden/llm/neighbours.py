"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors are rotated so that the signs of their coordinates lose as little as possible
(iterative quantisation on a bounded sample), which gives each a binary code. Codes are
split into substrings, and each block of the table keeps an index per substring. Codes
within ``r`` bits of a query agree within ``r // m`` bits on at least one of the ``m``
substrings, so probing the nearby values of each substring retrieves every code within
the radius. The floats of what is found are then compared exactly. The radius is
learned too: it covers nearly all true neighbours of the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of one index block and queries answered against it at a time.
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096


@dataclass(frozen=True)
class BinaryCodes:
    """``rotation`` maps a unit vector, less ``centre``, to code bits by sign; ``radius`` is the search radius."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, unit: np.ndarray) -> np.ndarray:
        """One row of substrings (bytes) per vector."""
        return np.packbits((unit - self.centre) @ self.rotation > 0, axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(axis=1, dtype=np.int64)


def learn_codes(sample: np.ndarray, k: int = 5, coverage: float = 0.98, rounds: int = 30) -> BinaryCodes:
    """Fit the rotation to ``sample`` and choose a radius that finds ``coverage`` of its true neighbours."""
    unit = _unit(sample)
    centre = unit.mean(axis=0)
    shifted = unit - centre
    _, axes = np.linalg.eigh(shifted.T @ shifted)
    projected = shifted @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((unit.shape[1],) * 2))
    for _ in range(rounds):
        signs = np.where(projected @ turn > 0, 1.0, -1.0)
        u, _, v = np.linalg.svd(projected.T @ signs)
        turn = u @ v
    codes = BinaryCodes(centre, axes @ turn, unit.shape[1])
    packed = codes.encode(unit)
    gaps = []
    for row in range(min(len(unit), 500)):
        near = unit @ unit[row]
        near[row] = -2
        found = np.argsort(-near)[: min(k, len(unit) - 1)]
        gaps.extend(_distances(packed[found], packed[row]))
    radius = int(np.quantile(gaps, coverage, method="higher")) if gaps else unit.shape[1]
    return BinaryCodes(centre, codes.rotation, radius)


class _SubstringIndex:
    """For each substring position, the rows of a block ordered by their value there."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._order = np.argsort(codes, axis=0, kind="stable")
        values = np.arange(257)
        self._first = [np.searchsorted(codes[self._order[:, m], m], values) for m in range(codes.shape[1])]
        self._nearby = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)).astype(np.int64)

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code is at most ``radius`` bits from ``code``."""
        found = np.zeros(len(self._codes), dtype=bool)
        for m, value in enumerate(code):
            first = self._first[m]
            for probe in np.flatnonzero(self._nearby[value] <= radius // len(code)):
                found[self._order[first[probe] : first[probe + 1], m]] = True
        rows = np.flatnonzero(found)
        return rows[_distances(self._codes[rows], code) <= radius]


def _nearest(ids: np.ndarray, unit: np.ndarray, rows: np.ndarray, query_id: int, query: np.ndarray, k: int):
    """The ``k`` best of ``rows`` by exact cosine, ties to the smaller id."""
    rows = rows[ids[rows] != query_id]
    cosine = unit[rows] @ query
    if len(rows) > k:
        rows = rows[cosine >= np.partition(cosine, -k)[-k] - 1e-12]
    cosine = (unit[rows] * query).sum(axis=1)
    best = np.lexsort((ids[rows], -cosine))[:k]
    return ids[rows[best]], cosine[best]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles), without vectors that have no direction.

    Left out: null and empty vectors, those with null or non-finite components, and zero vectors.
    """
    doubles = F.col("embedding").cast("array<double>")
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        vectors.select("vec_id", doubles.alias("embedding"))
        .where("vec_id is not null and embedding is not null")
        .where(~odd & F.exists("embedding", lambda x: x != 0))
    )


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 5, sample_size: int = 10_000) -> DataFrame:
    """The ``k`` vectors of largest cosine found for every query.

    Both tables hold ``vec_id`` and ``embedding``; a vector is not its own neighbour.
    Vectors without a direction take no part (:func:`usable_vectors`), nor do vectors of
    another length than the most common one in the sample. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``. A block that holds fewer than ``k`` codes within the radius is compared
    in full, so every query gets ``k`` neighbours if there are as many candidates.
    The codes are fitted to about ``sample_size`` vectors; every vector is indexed.
    """
    stored, asked = usable_vectors(vectors), usable_vectors(queries)
    count = stored.count()
    schema = "query_id long, vec_id long, score double"
    share = F.pmod(F.xxhash64(F.lit("codes"), "vec_id"), F.lit(1 << 30)) <= (1 << 30) * sample_size / max(1, count)
    sample = [r[0] for r in stored.where(share).select("embedding").limit(2 * sample_size).collect()]
    if not sample:
        return stored.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes = pd.Series([len(v) for v in sample])
    dimension = int(sizes.mode()[0])
    codes = learn_codes(np.array([v for v in sample if len(v) == dimension]), k)
    stored, asked = (side.where(F.size("embedding") == dimension) for side in (stored, asked))
    blocks = max(1, -(-count // BLOCK_VECTORS))
    groups = max(1, -(-asked.count() // BLOCK_QUERIES))
    index = stored.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
        "queries", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    )
    asked = asked.withColumn("queries", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    )

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, unit = held["vec_id"].to_numpy(), _unit(np.stack(held["embedding"]))
        packed = codes.encode(unit)
        lookup = _SubstringIndex(packed)
        units = _unit(np.stack(asked["embedding"]))
        results = []
        for query_id, query, code in zip(asked["vec_id"], units, codes.encode(units)):
            rows = lookup.within(code, codes.radius)
            if len(rows) <= k:
                rows = np.arange(len(ids))
            near, cosine = _nearest(ids, unit, rows, query_id, query, k)
            results.append(pd.DataFrame({"query_id": query_id, "vec_id": near, "score": cosine}))
        return pd.concat(results)

    found = asked.groupBy("queries", "block").cogroup(index.groupBy("queries", "block")).applyInPandas(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
