"""Lines with damaged bytes, hostile text and control characters. All lines are made up for the tests."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from logwarden.operators import requests
from logwarden.sources.reports import read_report, write_report

LINE = b'192.0.2.1 - - [02/Mar/2026:00:00:00 +0000] "GET /%s HTTP/1.1" 200 5'


def _parse(spark, lines: list[bytes]):
    rows = [(i, bytearray(line)) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, b binary").select("line_id", F.expr("cast(b AS string)").alias("raw"))
    return {r["line_id"]: r for r in requests.parse_access_log(df).collect()}


def test_invalid_bytes_neither_lose_nor_abort(spark):
    got = _parse(spark, [LINE % (b"\xe9" * k) for k in range(21)] + [b"damaged \xff\xfe", b"", b"\n"])
    assert [got[k]["path"] for k in range(21)] == ["/" + "�" * k for k in range(21)]
    assert all(got[k]["ip"] is None for k in (21, 22, 23))


def test_hostile_lines_are_read_quickly(spark):
    hostile = [b"1.1.1.1 [ " * 800, b"1" * 8000, b'1.1.1.1 [a] "' * 600]
    _parse(spark, [LINE % b"warm-up"])
    start = time.perf_counter()
    got = _parse(spark, hostile)
    assert time.perf_counter() - start < 10
    assert all(r["ip"] is None for r in got.values())


def test_report_keeps_control_characters_and_spaces(spark, scratch_dir):
    df = spark.createDataFrame([("/x\x1b",), ("\x01/x",), (" /y ",)], "path string")
    write_report(df, f"{scratch_dir}/report")
    back = read_report(spark, f"{scratch_dir}/report", df.schema)
    assert sorted(r["path"] for r in back.collect()) == sorted(r["path"] for r in df.collect())
