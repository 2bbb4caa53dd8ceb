"""Parsing and profiling checked against DuckDB reference SQL and hand-worked lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logwarden.operators import profiles, requests
from logwarden.plans.reference_sql import statement
from logwarden.plans import ingest

from compare import assert_same_rows, duck_rows, duckdb_over, spark_rows

REQ = requests.REQUEST_COLUMNS


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_parse_matches_reference_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    con = duckdb_over(tables)
    got = spark_rows(ingest.parse_access_log(spark, tables), REQ)
    want = duck_rows(con, statement("parse_access_log"), REQ)
    assert_same_rows(got, want)


def _lines(spark, texts):
    rows = [(i + 1, "h", dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, host string, received_at timestamp, raw string")


# Made-up log lines for the grammar, timestamp and profile cases below.
T = "[10/Mar/2024:12:00:00 +0000]"
R = '"GET /x HTTP/1.1"'

GRAMMAR_CASES = [
    (f"web01: 192.0.2.1 - - {T} {R} 200 5", ("192.0.2.1", "/x", 200, 5)),
    (f"::ffff:192.0.2.1 - - {T} {R} 200 5", ("192.0.2.1", "/x", 200, 5)),
    (f"2001:db8::1 - - {T} {R} 200 5", (None, None, None, None)),
    (f"host.example.com - - {T} {R} 200 5", (None, None, None, None)),
    (f"999.1.1.1000 - - {T} {R} 200 5", ("999.1.1.1000", "/x", 200, 5)),
    (f"1.2.3.4.5 - - {T} {R} 200 5", ("2.3.4.5", "/x", 200, 5)),
    (f"203.0.113.9, 192.0.2.1 - - {T} {R} 200 5", ("192.0.2.1", "/x", 200, 5)),
    (f"192.0.2.1 {T} {R} 200 5", (None, None, None, None)),
    (f'192.0.2.1 - - {T} "GET /x" 200 5', (None, None, None, None)),
    (f'192.0.2.1 - - {T} "GET /a b HTTP/1.1" 200 5', (None, None, None, None)),
    (f'192.0.2.1 - - {T} "-" 408 0', (None, None, None, None)),
    (f"192.0.2.1 - - {T} {R} 200 12abc", ("192.0.2.1", "/x", 200, 12)),
    (f"192.0.2.1 - - {T} {R} 200 -5", ("192.0.2.1", "/x", 200, 0)),
    (f'192.0.2.1 - - {T} {R} 404 5 {T} "GET /y HTTP/1.1" 200 7', ("192.0.2.1", "/y", 200, 7)),
    (f"192.0.2.1 - - {T} {R} 99999999999 5", ("192.0.2.1", "/x", None, 5)),
    (f"192.0.2.1 - - {T} {R} 200 99999999999999999999", ("192.0.2.1", "/x", 200, None)),
    (f"192.0.2.1 - - {T} {R} 304 -\r", ("192.0.2.1", "/x", 304, 0)),
    ("", (None, None, None, None)),
    ("   ", (None, None, None, None)),
    ("-- MARK --", (None, None, None, None)),
]


def test_grammar_edge_cases(spark):
    texts = [t for t, _ in GRAMMAR_CASES]
    got = {
        r["line_id"]: (r["ip"], r["path"], r["status"], r["size"])
        for r in requests.parse_access_log(_lines(spark, texts)).collect()
    }
    for i, (text, want) in enumerate(GRAMMAR_CASES):
        assert got[i + 1] == want, text


TIMESTAMP_CASES = [
    ("10/Mar/2024:12:00:00 +0000", dt.datetime(2024, 3, 10, 12, 0, 0)),
    ("1/Mar/2024:12:00:00 +0000", dt.datetime(2024, 3, 1, 12, 0, 0)),
    ("10/mar/2024:15:30:04 +0330", dt.datetime(2024, 3, 10, 12, 0, 4)),
    ("10/Mar/2024:07:00:02 -0500", dt.datetime(2024, 3, 10, 12, 0, 2)),
    ("10/Mar/2024:17:30:00 +05:30", dt.datetime(2024, 3, 10, 12, 0, 0)),
    ("31/Feb/2024:12:00:00 +0000", None),
    ("10/Mar/2024:12:00:00", None),
    ("10/Mar/2024:12:00:60 +0000", None),
    ("-", None),
    ("10/Mar/2024:12:00:00 Z", None),
    ("010/Mar/2024:12:00:00 +0000", None),
    ("10/Mar/2024:12:00:00 +0000 x", None),
]


def test_timestamp_cases(spark):
    texts = [f'192.0.2.1 - - [{t}] {R} 200 5' for t, _ in TIMESTAMP_CASES]
    parsed = requests.parse_access_log(_lines(spark, texts)).select(
        "line_id", F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("ts")
    )
    got = {r["line_id"]: r["ts"] for r in parsed.collect()}
    for i, (text, want) in enumerate(TIMESTAMP_CASES):
        expected = want.strftime("%Y-%m-%d %H:%M:%S") if want else None
        assert got[i + 1] == expected, text


TINY_LOG = [
    '192.0.2.1 - - [10/Mar/2024:12:00:00 +0000] "GET /index.html HTTP/1.1" 200 1000',
    '192.0.2.1 - user1 [10/Mar/2024:15:30:04 +0330] "POST /login HTTP/1.1" 400 200 "-" "curl/8.0"',
    '192.0.2.1 - - [10/Mar/2024:12:00:08 +0000] "GET /index.html HTTP/1.1" 304 -',
    '192.0.2.1 - - [10/Mar/2024:07:00:02 -0500] "GET /index.html?q=1 HTTP/1.1" 399 400',
    '198.51.100.7 - - [10/Mar/2024:12:00:05 +0000] "GET /a,b HTTP/1.0" 500 50',
    '203.0.113.9 - - [10/Mar/2024:12:01:00 +0000] "GET /admin HTTP/2.0" 404 10',
    '203.0.113.9 - - [10/Mar/2024:12:01:00 +0000] "GET /admin HTTP/2.0" 404 10',
    '203.0.113.9 - - [10/Mar/2024:12:01:01 +0000] "get /Admin HTTP/2.0" 403 40',
    '203.0.113.9 - - [31/Feb/2024:12:01:02 +0000] "GET /lost HTTP/1.1" 200 999',
    "not a log line",
]


def test_tiny_log_profiles(spark):
    lines = _lines(spark, TINY_LOG)
    # a redelivered copy of line 1 must not count twice
    lines = lines.unionByName(lines.where("line_id = 1"))
    valid = requests.valid_requests(requests.parse_access_log(lines))
    assert valid.count() == 8
    got = {r["ip"]: r for r in profiles.ip_features(valid).collect()}
    assert set(got) == {"192.0.2.1", "198.51.100.7", "203.0.113.9"}
    a = got["192.0.2.1"]
    assert (a.total_requests, a.error_rate, a.unique_paths, a.avg_size, a.methods) == (4, 0.25, 3, 400.0, 2)
    assert (a.duration_sec, a.requests_per_sec) == (9, 0.4)
    b = got["198.51.100.7"]
    assert (b.total_requests, b.error_rate, b.duration_sec, b.requests_per_sec) == (1, 1.0, 1, 0.5)
    c = got["203.0.113.9"]
    assert (c.total_requests, c.error_rate, c.unique_paths, c.avg_size, c.methods) == (3, 1.0, 2, 20.0, 2)
    assert (c.duration_sec, c.requests_per_sec) == (2, 1.0)


def test_rejected_and_counts_are_consistent(spark, odd_dir):
    parsed = ingest.parse_access_log(spark, odd_dir)
    rejected = ingest.rejected_lines(spark, odd_dir)
    valid = ingest.valid_requests(spark, odd_dir)
    counts = ingest.ingest_counts(spark, odd_dir).collect()[0]
    n_lines = parsed.count()
    assert counts.n_lines == n_lines
    assert counts.n_deliveries >= counts.n_lines >= counts.n_matched >= counts.n_valid >= counts.n_ips
    assert rejected.count() == n_lines - valid.count() == counts.n_lines - counts.n_valid
    assert rejected.select("line_id").distinct().count() == rejected.count()
    assert rejected.join(valid, "line_id").count() == 0
    assert counts.n_ips == ingest.ip_features(spark, odd_dir).count()
    reasons = {r["reason"] for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"no_match", "bad_timestamp"}


def test_extract_fields_cast_to_parse(spark, odd_dir):
    fields = ingest.extract_log_fields(spark, odd_dir)
    parsed = ingest.parse_access_log(spark, odd_dir)
    assert fields.count() == parsed.count()
    matched = fields.where("ip IS NOT NULL")
    empties = matched.where(" OR ".join(f"{c} = ''" for c in requests.FIELD_NAMES)).count()
    assert empties == 0
    joined = fields.join(parsed, "line_id").where(
        (fields.ip.isNull() != parsed.ip.isNull()) | (fields.path != parsed.path)
    )
    assert joined.count() == 0


def test_approx_profiles_within_bounds(spark, medium_dir):
    exact = ingest.ip_features(spark, medium_dir).alias("e")
    approx = ingest.ip_features_approx(spark, medium_dir).alias("a")
    both = exact.join(approx, "ip")
    assert both.count() == exact.count() == approx.count()
    off = both.where(
        "NOT (a.unique_paths >= 1 AND ("
        "(e.unique_paths < 20 AND abs(a.unique_paths - e.unique_paths) <= 1) OR "
        "abs(a.unique_paths - e.unique_paths) <= 0.05 * e.unique_paths))"
    )
    assert off.count() == 0
    same = both.where("e.total_requests = a.total_requests AND e.first_seen = a.first_seen "
                      "AND e.requests_per_sec = a.requests_per_sec AND e.methods = a.methods")
    assert same.count() == exact.count()


def test_hourly_profiles_roll_up(spark, odd_dir):
    hourly = ingest.hourly_ip_features(spark, odd_dir)
    whole = ingest.ip_features(spark, odd_dir)
    rolled = hourly.groupBy("ip").agg(F.sum("total_requests").alias("n"), F.min("first_seen").alias("f"))
    diff = rolled.join(whole, "ip", "full").where(
        "n IS NULL OR total_requests IS NULL OR n != total_requests OR f != first_seen"
    )
    assert diff.count() == 0
    assert hourly.where("window_end != window_start + INTERVAL 1 HOUR OR first_seen < window_start "
                        "OR last_seen >= window_end OR minute(window_start) != 0").count() == 0


def test_feature_matrix_is_float_vector(spark, small_dir):
    fm = ingest.feature_matrix(spark, small_dir)
    assert fm.schema["features"].dataType.simpleString() == "array<float>"
    assert fm.where(F.size("features") != 7).count() == 0


def test_log_without_valid_requests_fails_before_writing(spark, scratch_dir):
    from pathlib import Path

    from logwarden.plans import detection

    # made-up junk lines: nothing here parses to a request with a usable time
    junk = _lines(spark, ["not a log line", "", f"192.0.2.1 - - [-] {R} 200 5", "2001:db8::1 - - x"])
    folder = Path(scratch_dir) / "tables"
    junk.write.parquet(str(folder / "access_lines.parquet"))
    before = set(Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob("*"))
    with pytest.raises(requests.EmptyLogError):
        ingest.ip_features(spark, str(folder))
    with pytest.raises(detection.EmptyLogError):
        detection.prepare_log(junk)
    after = set(Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob("*"))
    assert after == before


def test_tasks_of_a_long_log_stay_small(spark):
    # made-up log: three million lines of one short text
    lines = spark.range(3_000_000).select(F.col("id").alias("line_id"), F.lit("x").alias("raw"))
    in_tasks = requests.parse_access_log(lines).groupBy(F.spark_partition_id().alias("task")).count()
    sizes = [row["count"] for row in in_tasks.collect()]
    assert sum(sizes) == 3_000_000
    assert max(sizes) < 275_000


def test_profiles_of_a_long_log_are_spread_over_more_tasks_than_the_session_asks_for(spark, monkeypatch):
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    settings = {initial: None, "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1b"}  # so small tasks are not merged
    settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "1b"
    before = {key: spark.conf.get(key, None) for key in settings}
    monkeypatch.setattr(requests, "LINES_PER_TASK", 100)
    # made-up log: one request of each of 4,000 clients
    raw = F.format_string('10.0.%d.%d - - [01/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 5', F.expr("id div 200"), F.expr("id % 200"))
    lines = spark.range(4000).select(F.col("id").alias("line_id"), raw.alias("raw"))
    try:
        for key, value in settings.items():
            spark.conf.set(key, value) if value else spark.conf.unset(key)
        profiled = profiles.ip_features(requests.valid_requests(requests.parse_access_log(lines)))
        in_tasks = profiled.groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value else spark.conf.unset(key)
    assert sum(row["count"] for row in in_tasks) == 4000
    assert len(in_tasks) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
