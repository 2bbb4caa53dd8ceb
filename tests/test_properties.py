"""Properties that hold for any log: partition independence, sums and a fuzzed grammar."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logwarden.operators import profiles, requests
from logwarden.plans import ingest, saved_models
from logwarden.sources.tables import read_table

from compare import assert_same_rows, spark_rows


def test_profiles_do_not_depend_on_partitioning(spark, odd_dir):
    lines = read_table(spark, odd_dir, "access_lines")
    cols = profiles.PROFILE_COLUMNS
    base = spark_rows(profiles.ip_features(requests.valid_requests(requests.parse_access_log(lines))), cols)
    for n in [1, 7, 23]:
        shuffled = lines.repartition(n).sortWithinPartitions(F.rand(n))
        other = profiles.ip_features(requests.valid_requests(requests.parse_access_log(shuffled)))
        assert_same_rows(spark_rows(other, cols), base, rel=1e-12)


def test_total_requests_sum_to_valid_rows(spark, odd_dir):
    total = ingest.ip_features(spark, odd_dir).agg(F.sum("total_requests")).collect()[0][0]
    assert total == ingest.valid_requests(spark, odd_dir).count()


def test_request_report_size_is_sum_over_flagged_clients(spark, odd_dir):
    summary = saved_models.run_summary(spark, odd_dir).collect()[0]
    assert saved_models.saved_forest_anomalous_requests(spark, odd_dir).count() == summary.n_anomalous_requests
    labelled = saved_models.labelled_requests(spark, odd_dir)
    assert labelled.count() == ingest.valid_requests(spark, odd_dir).count()
    assert labelled.where("is_anomaly").count() == summary.n_anomalous_requests


# Python's engine with ASCII classes and "." matching everything is the grammar as written.
PYTHON_GRAMMAR = re.compile(
    r'(\d+\.\d+\.\d+\.\d+) .* \[([^\]]+)\] "(\S+)\s+(\S+)\s+(\S+)" (\d+) (\d+|-)', re.ASCII | re.DOTALL
)

_pieces = st.sampled_from(
    [
        "192.0.2.1", "10.1.2.3", "1.2.3.4.5", "::ffff:", " ", "  ", "\t", "-", " - - ", "[", "]",
        "[10/Mar/2024:12:00:00 +0000]", '"', '"GET /x HTTP/1.1"', "GET", "/a b", "/Straße", "東京",
        " 200 ", "404", " 5", "12abc", "\r", ",", "x", "é", "\x0b", " ", "9" * 12,
    ]
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(_pieces, min_size=1, max_size=14).map("".join), min_size=1, max_size=25))
def test_grammar_agrees_with_a_second_regex_engine(spark, texts):
    # made-up fragments of log lines, joined at random
    rows = [(i, None, dt.datetime(2026, 1, 1), t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "line_id bigint, host string, received_at timestamp, raw string")
    got = {r["line_id"]: tuple(r[c] for c in requests.FIELD_NAMES) for r in requests.extract_log_fields(lines).collect()}
    for i, text in enumerate(texts):
        m = PYTHON_GRAMMAR.search(text)
        assert got[i] == (m.groups() if m else (None,) * 7), repr(text)
