"""The command-line run trains on a text log, stores the model and reuses it."""

from __future__ import annotations

import argparse
import gzip
from pathlib import Path

import pytest

from logwarden.plans import run
from logwarden.sources import reports
from logwarden.plans.detection import SCORED_COLUMNS

from test_ingest import TINY_LOG


def _write_log(folder: Path) -> str:
    # made-up log lines: the hand-worked tiny log, repeated, one file gzip-compressed
    folder.mkdir(parents=True)
    (folder / "a.log").write_text("\r\n".join(TINY_LOG * 3) + "\r\n")
    with gzip.open(folder / "b.log.gz", "wt") as fh:
        fh.write("\n".join(TINY_LOG[:5]))
    (folder / "c.log").write_text("")
    return str(folder)


def test_train_then_reuse(spark, scratch_dir):
    log = _write_log(Path(scratch_dir) / "logs")
    common = ["--log", log, "--model-dir", f"{scratch_dir}/model"]
    args = run.parser().parse_args(
        common + ["--train", log, "--ip-report", f"{scratch_dir}/r1/ip", "--request-report", f"{scratch_dir}/r1/req",
                  "--estimators", "20"]
    )
    first = run.run(spark, args)
    assert first.scored.count() == 3
    args = run.parser().parse_args(
        common + ["--ip-report", f"{scratch_dir}/r2/ip", "--request-report", f"{scratch_dir}/r2/req",
                  "--block-list", f"{scratch_dir}/r2/deny"]
    )
    second = run.run(spark, args)
    a = first.scored.select("ip", "anomaly_score")
    b = second.scored.select("ip", "anomaly_score")
    assert a.exceptAll(b).count() == 0
    ranges = spark.read.text(f"{scratch_dir}/r2/deny/ranges").count()
    assert (ranges > 0) == (second.scored.where("is_anomaly").count() > 0)
    back = reports.read_report(spark, f"{scratch_dir}/r2/ip", second.scored.select(*SCORED_COLUMNS).schema)
    assert back.count() == 3
    total = {r.ip: r.total_requests for r in back.collect()}
    assert total["192.0.2.1"] == 4 * 3 + 4


def test_autoencoder_run_with_percentile(spark, scratch_dir):
    log = _write_log(Path(scratch_dir) / "logs")
    args = run.parser().parse_args(
        ["--log", log, "--train", log, "--model-dir", f"{scratch_dir}/ae", "--detector", "autoencoder",
         "--percentile", "50", "--histograms", f"{scratch_dir}/bins", "--ip-report", f"{scratch_dir}/ip", "--request-report", f"{scratch_dir}/req"]
    )
    result = run.run(spark, args)
    rows = result.scored.collect()
    assert len(rows) == 3 and all(r.anomaly_score >= 0 for r in rows)
    scores = sorted(r.anomaly_score for r in rows)
    assert [r.ip for r in rows if r.is_anomaly] == [r.ip for r in rows if r.anomaly_score > scores[1]]
    bins = spark.read.parquet(f"{scratch_dir}/bins").where("histogram = 'all'").collect()
    assert len(bins) == 100 and sum(r.n for r in bins) == 3 and {r.threshold for r in bins} == {scores[1]}
    assert reports.read_report(spark, f"{scratch_dir}/ip", result.scored.select(*SCORED_COLUMNS).schema).count() == 3


@pytest.mark.parametrize("setting", [{"contamination": 0.9}, {"percentile": 101.0}])
def test_bad_settings_fail_before_the_log_is_read(spark, setting):
    given = {"train": "/no/log", "log": "/no/log", "detector": "forest", "contamination": 0.1, "percentile": None}
    with pytest.raises(ValueError):
        run.run(spark, argparse.Namespace(**(given | setting)))
