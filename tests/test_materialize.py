"""Intermediate tables are written once, and temporary ones removed."""

from __future__ import annotations

import os

import pytest

from logwarden.operators.materialize import materialize, temporary_tables


def _folders(spark) -> set[str]:
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return set(os.listdir(root)) if os.path.isdir(root) else set()


def test_temporary_tables_are_removed(spark):
    materialize(spark.range(1), "other")
    before = _folders(spark)
    with temporary_tables(spark) as keep:
        kept = keep(spark.range(5), "numbers")
        assert kept.count() == 5 and len(_folders(spark) - before) == 1
        result = materialize(kept.where("id > 2"), "result")
    assert result.count() == 2
    (left,) = _folders(spark) - before
    assert left.startswith("result")


def test_temporary_tables_are_removed_after_a_failure(spark):
    before = _folders(spark)
    with pytest.raises(ZeroDivisionError), temporary_tables(spark) as keep:
        keep(spark.range(5), "numbers")
        1 / 0
    assert _folders(spark) == before
