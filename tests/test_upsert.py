"""The upserted table keeps the newest row per key across changes and snapshots."""

from __future__ import annotations

from logwarden.streaming import upsert


def _batch(spark, rows):
    return spark.createDataFrame(rows, "ip string, n bigint")


def test_newest_row_wins_across_snapshots_and_replays(spark, scratch_dir):
    table = f"{scratch_dir}/table"
    upsert.write_changes(_batch(spark, [("a", 1), ("b", 1)]), 0, table)
    upsert.write_changes(_batch(spark, [("a", 2)]), 1, table)
    upsert.compact(spark, table, "ip", ["ip", "n"], 1)
    assert upsert.latest_snapshot(spark, table) == 1
    upsert.write_changes(_batch(spark, [("b", 5), ("c", 1)]), 2, table)
    upsert.write_changes(_batch(spark, [("c", 9)]), 3, table)
    upsert.write_changes(_batch(spark, [("c", 2)]), 3, table)  # batch 3 replayed with new content
    got = {r.ip: r.n for r in upsert.read_latest(spark, table, "ip", ["ip", "n"]).collect()}
    assert got == {"a": 2, "b": 5, "c": 2}
    upsert.compact(spark, table, "ip", ["ip", "n"], 3)
    assert upsert.latest_snapshot(spark, table) == 3
    got = {r.ip: r.n for r in upsert.read_latest(spark, table, "ip", ["ip", "n"]).collect()}
    assert got == {"a": 2, "b": 5, "c": 2}
