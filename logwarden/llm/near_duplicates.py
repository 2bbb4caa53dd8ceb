"""Near-duplicate documents by SimHash fingerprints, linked exactly within a bit distance.

Fingerprints are searched with vantage-point trees. A node of a tree compares the
Hamming distance from a vantage point with a radius: fingerprints within it belong to
the near branch, the others to the far one. By the triangle inequality only those
within the search distance of the boundary can have partners in both branches, so
only they are sent to both. The branches' leaves are independent shards.

Distances over all 64 bits lie too close together for such pruning, so the search is
done twice on half fingerprints: two fingerprints within ``d`` bits agree within
``d // 2`` bits on at least one half. Within a leaf, whole fingerprints are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm.batches import in_small_batches
from logwarden.llm.components import connected_components
from logwarden.operators.materialize import materialize

HASH_SEED = 42
#: Fingerprints a leaf should hold; a fuller leaf is compared in blocks of this size.
LEAF_SIZE = 2048
_HALF = 32


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text's word shingles, as a signed integer.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.
    A text shorter than a shingle has one shingle, all its words; a text without words
    has fingerprint zero. A bit is set if it is set in over half the shingles' hashes.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, *others: str) -> DataFrame:
    """``doc_id``, the columns ``others`` and ``fingerprint`` (long) of every row of ``docs``."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return in_small_batches(docs).select("doc_id", *others, fingerprint("text").alias("fingerprint"))


def _vantage_points(levels: int) -> list[int]:
    """Half fingerprints at distance 16 from each other, so that their distances to a third are unrelated."""
    return [sum((bin(level & bit).count("1") & 1) << bit for bit in range(_HALF)) for level in range(1, levels + 1)]


def _leaves(prints: np.ndarray, half: int, points: list[int], radii: list[int], reach: int):
    """Indexes of fingerprints and the leaves they go to; those near a boundary go to both sides."""
    part = (prints >> np.uint64(_HALF * half)).astype(np.uint32)
    index, leaf = np.arange(len(prints)), np.zeros(len(prints), dtype=np.int64)
    for level, (point, radius) in enumerate(zip(points, radii)):
        distance = np.bitwise_count(part[index] ^ np.uint32(point)).astype(np.int64)
        far = distance > radius
        both = ~far & (distance > radius - reach)
        leaf = np.concatenate([leaf | (far.astype(np.int64) << level), leaf[both] | (np.int64(1) << level)])
        index = np.concatenate([index, index[both]])
    return index, leaf


def _join(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of linked members; ``roots`` maps each member to its group's smallest."""
    while True:
        x, y = roots[a], roots[b]
        if np.array_equal(x, y):
            return roots
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := roots[roots], roots):
            roots = up


def _group_within(prints: np.ndarray, max_distance: int) -> np.ndarray:
    """For each of ``prints``, the index of the first that a chain of links leads to."""
    roots = np.arange(len(prints))
    for low in range(0, len(prints), 256):
        near = np.bitwise_count(prints[low : low + 256, None] ^ prints[None, low:]) <= max_distance
        a, b = np.nonzero(near)
        roots = _join(roots, (a + low)[a < b], (b + low)[a < b])
    return roots


def link_fingerprints(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links that connect all fingerprints within ``max_distance`` bits, directly or by others.

    ``prints`` is a written table with distinct long values in ``fingerprint``. Returns
    ``a`` and ``b``. Each leaf returns at most one link per fingerprint, so a large
    group of near copies does not yield all its pairs.
    """
    n = prints.count()
    levels = min(_HALF - 1, max(0, math.ceil(math.log2(max(1, n / LEAF_SIZE)))))
    points, reach = _vantage_points(levels), max_distance // 2
    halves = [F.shiftrightunsigned("fingerprint", _HALF * h).bitwiseAND(F.lit(0xFFFFFFFF)) for h in (0, 1)]
    medians = [F.percentile_approx(F.bit_count(x.bitwiseXOR(F.lit(p))), 0.5) for x in halves for p in points]
    radii = [int(r) for r in prints.agg(*medians).first()] if levels and n else []

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy("int64").view(np.uint64)
            for half in (0, 1):
                own = radii[half * levels : (half + 1) * levels]
                index, leaf = _leaves(values, half, points, own, reach)
                yield pd.DataFrame({"leaf": leaf * 2 + half, "fingerprint": values[index].view(np.int64)})

    routed = materialize(prints.mapInPandas(route, "leaf long, fingerprint long"), "fingerprint-leaves")
    full = routed.groupBy("leaf").agg(F.ceil(F.count("*") / (4 * LEAF_SIZE)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("x"), F.greatest("block", other).alias("y")),
    )
    dealt = (
        routed.join(full, "leaf").withColumn("block", block).select("leaf", "fingerprint", F.inline(cells))
    )

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(cell["fingerprint"].to_numpy("int64"))
        roots = _group_within(values.view(np.uint64), max_distance)
        linked = roots != np.arange(len(values))
        return pd.DataFrame({"a": values[linked], "b": values[roots[linked]]})

    return dealt.groupBy("leaf", "x", "y").applyInPandas(link, "a long, b long")


def _with_components(distinct: DataFrame, max_distance: int) -> DataFrame:
    """``distinct``, a written table of fingerprints, with the ``component`` that each belongs to."""
    components = connected_components(link_fingerprints(distinct.select("fingerprint"), max_distance))
    return distinct.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        *distinct.columns, F.coalesce("component", "fingerprint").alias("component")
    )


def surplus_rows(docs: DataFrame, row_col: str, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The rows to drop so that one of each group of near duplicates stays.

    ``row_col`` tells the rows of ``docs`` apart, a written table; the result has this column
    alone. The row with the smallest ``doc_id`` stays, and of several the one with the
    smallest ``row_col``. Rows without a ``doc_id`` come last.
    """
    prints = materialize(fingerprints(docs, shingle_words, row_col), "document-fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row_col)
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(order).alias("first")), "fingerprints")
    kept = _with_components(distinct, max_distance).groupBy("component").agg(F.min("first").alias("first"))
    return prints.select(row_col).join(kept.select(f"first.{row_col}"), row_col, "left_anti")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Reads ``doc_id`` (long) and ``text``. Returns one row per row of ``docs``: ``doc_id``,
    ``fingerprint`` (long) and ``component_id``, the smallest ``doc_id`` among documents
    reachable over fingerprints at most ``max_distance`` bits apart. Null, empty and
    blank texts share fingerprint zero and are linked like any other. Repeated rows fall
    into one group; a row with a null ``doc_id`` takes part but never names a group.
    """
    prints = materialize(fingerprints(docs, shingle_words), "document-fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    grouped = _with_components(distinct, max_distance)
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(grouped.join(names, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
