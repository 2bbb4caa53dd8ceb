"""CSV reports keep awkward text exactly and replace earlier reports."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from logwarden.sources import reports


def test_report_round_trip_keeps_text_exactly(spark, scratch_dir):
    # made-up request paths with commas, quotes, Unicode and an empty string
    rows = [
        (1, "/a,b", 'say "hi"', dt.datetime(2026, 3, 2, 1, 2, 3), 0.1, True),
        (2, "/category/Straße", "東京", dt.datetime(2026, 3, 2, 1, 2, 4), 1e-5, False),
        (3, "", None, None, None, None),
    ]
    schema = "line_id bigint, path string, note string, ts timestamp, score double, flag boolean"
    df = spark.createDataFrame(rows, schema)
    path = f"{scratch_dir}/report"
    reports.write_report(spark.createDataFrame([(9, "/old", "x", None, 1.0, True)], schema), path)
    reports.write_report(df, path)
    back = reports.read_report(spark, path, df.schema)
    got = sorted(tuple(r) for r in back.collect())
    assert got[0][:2] == (1, "/a,b") and got[0][2] == 'say "hi"'
    assert got[1][1:3] == ("/category/Straße", "東京") and got[1][4] == 1e-5
    assert got[2][0] == 3 and got[2][3:] == (None, None, None)
    assert len(got) == 3


def test_empty_report_has_header(spark, scratch_dir):
    path = f"{scratch_dir}/empty"
    df = spark.createDataFrame([], "ip string, n bigint")
    reports.write_report(df, path)
    text = "".join(p.read_text() for p in Path(path).glob("*.csv"))
    assert text.splitlines()[0] == "ip,n"


def test_timestamps_are_written_with_numeric_offset(spark, scratch_dir):
    path = f"{scratch_dir}/times"
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 1, 2, 3),)], "ts timestamp")
    reports.write_report(df, path)
    text = "".join(p.read_text() for p in Path(path).glob("*.csv"))
    assert "2026-03-02T01:02:03.000000+00:00" in text
    assert reports.read_report(spark, path, df.schema).collect()[0].ts == dt.datetime(2026, 3, 2, 1, 2, 3)
