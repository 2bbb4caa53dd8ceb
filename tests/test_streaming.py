"""Streaming jobs count every line once across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from logwarden.operators import profiles, requests
from logwarden.streaming import jobs

from test_ingest import TINY_LOG


def _arrivals(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, host string, received_at timestamp, raw string")


def test_streams_equal_batch_after_restarts(spark, scratch_dir):
    t0 = dt.datetime(2024, 3, 10, 13, 0, 0)
    first = [(i + 1, "w1", t0, text) for i, text in enumerate(TINY_LOG[:6])]
    # made-up second delivery: lines 7-10 plus a late copy of line 2 and of line 6
    second = [(i + 1, "w1", t0 + dt.timedelta(hours=30), text) for i, text in enumerate(TINY_LOG) if i >= 6]
    second += [(2, "w1", t0 + dt.timedelta(hours=31), TINY_LOG[1]), (6, None, t0 + dt.timedelta(hours=31), TINY_LOG[5])]
    landing, work = f"{scratch_dir}/landing", f"{scratch_dir}/work"

    def run_all():
        for name, start in [
            ("requests", lambda: jobs.start_request_ingest(spark, landing, f"{work}/requests", f"{work}/ck-requests")),
            ("profiles", lambda: jobs.start_profile_upserts(
                spark, landing, f"{work}/profiles", f"{work}/ck-profiles", compact_every=1)),
        ]:
            query = start()
            query.awaitTermination()
            assert query.exception() is None, name

    _arrivals(spark, first).write.parquet(f"{landing}/a=1")
    run_all()
    _arrivals(spark, second).write.parquet(f"{landing}/a=2")
    run_all()  # restarted from the checkpoints

    everything = _arrivals(spark, first + second)
    streamed = jobs.read_request_table(spark, f"{work}/requests")
    batch = requests.parse_access_log(everything)
    assert streamed.count() == batch.count() == 10
    assert streamed.exceptAll(batch).count() == 0

    streamed_profiles = jobs.read_profile_table(spark, f"{work}/profiles")
    batch_profiles = profiles.ip_features(requests.valid_requests(batch))
    assert streamed_profiles.count() == 3
    assert streamed_profiles.exceptAll(batch_profiles).count() == 0
    assert batch_profiles.exceptAll(streamed_profiles).count() == 0


def test_stream_source_must_be_streaming(spark, scratch_dir):
    with pytest.raises(ValueError):
        jobs.start_request_ingest(spark, None, f"{scratch_dir}/t", f"{scratch_dir}/c", lines=spark.range(1))


def test_stop_between_micro_batches_then_resume(spark, scratch_dir):
    t0 = dt.datetime(2024, 3, 10, 13, 0, 0)
    landing, work = f"{scratch_dir}/landing", f"{scratch_dir}/work"
    # made-up arrivals: the tiny log in three files, the last one repeating line 1
    parts = [TINY_LOG[:4], TINY_LOG[4:8], TINY_LOG[8:] + [TINY_LOG[0]]]
    ids = [[1, 2, 3, 4], [5, 6, 7, 8], [9, 10, 1]]
    rows = []
    for n, (texts, keys) in enumerate(zip(parts, ids)):
        part = [(k, "w1", t0 + dt.timedelta(hours=n), text) for k, text in zip(keys, texts)]
        rows += part
        _arrivals(spark, part).write.parquet(f"{landing}/a={n}")

    query = jobs.start_profile_upserts(
        spark, landing, f"{work}/profiles", f"{work}/ck", available_now=False,
        processing_time="1 second", max_files_per_trigger=1,
    )
    deadline = time.time() + 120
    while time.time() < deadline and not any(p["numInputRows"] > 0 for p in query.recentProgress):
        time.sleep(0.5)
    query.stop()
    assert query.recentProgress, "the first run made no progress"
    resumed = jobs.start_profile_upserts(spark, landing, f"{work}/profiles", f"{work}/ck")
    resumed.awaitTermination()

    batch = profiles.ip_features(requests.valid_requests(requests.parse_access_log(_arrivals(spark, rows))))
    streamed = jobs.read_profile_table(spark, f"{work}/profiles")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
