"""Bounded, repeatable samples of labelled rows for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` of ``rows``, or all if fewer, chosen by a hash of ``key``.

    The same rows are chosen whatever their order or partitioning.
    """
    share = min(1.0, max_rows / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_STEPS)) < int(share * _STEPS))
