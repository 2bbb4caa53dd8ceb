"""Thresholds and score histograms: numeric cases worked by hand."""

from __future__ import annotations

import math

import pytest

from logwarden.operators import thresholds
from logwarden.plans import detection


def _scores(spark, values):
    return spark.createDataFrame([(f"c{i}", float(v)) for i, v in enumerate(values)], "ip string, anomaly_score double")


def test_quantile_interpolates_linearly(spark):
    df = _scores(spark, range(1, 11))
    assert thresholds.quantile(df, "anomaly_score", 0.9) == pytest.approx(9.1)
    forest_scores = _scores(spark, [-0.9, -0.6, -0.5, -0.4])
    assert thresholds.quantile(forest_scores, "anomaly_score", 0.1) == pytest.approx(-0.81)


def test_distributed_order_statistics_match_sorting(spark):
    values = [((i * 7919) % 1013) / 7.0 for i in range(1013)] + [3.0] * 50
    df = _scores(spark, values).repartition(5)
    ordered = sorted(values)
    for q in [0.0, 0.1, 0.5, 0.9, 1.0]:
        pos = q * (len(values) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        want = ordered[lo] + (pos - lo) * (ordered[hi] - ordered[lo])
        assert thresholds.quantile(df, "anomaly_score", q) == pytest.approx(want)


def test_approx_quantile_is_a_value_with_small_rank_error(spark):
    values = [((i * 7919) % 10007) / 3.0 for i in range(10007)]
    q = thresholds.approx_quantile(_scores(spark, values), "anomaly_score", 0.9)
    assert q in set(values)
    at_or_below = sum(v <= q for v in values)
    assert abs(at_or_below - 0.9 * len(values)) <= 0.01 * len(values)


def test_sigma_cut_cases(spark):
    cut = detection.sigma_cut(_scores(spark, [0.0] * 10 + [11.0]), 3.0)
    assert cut.threshold == pytest.approx(10.486833, abs=1e-6)
    flagged = detection.flag_sigma(_with_profiles(_scores(spark, [0.0] * 10 + [11.0])), cut)
    assert flagged.where("is_anomaly").count() == 1

    cut = detection.sigma_cut(_scores(spark, [0.0, 2.0]), 1.0)
    assert cut.threshold == pytest.approx(2.0)
    assert detection.flag_sigma(_with_profiles(_scores(spark, [0.0, 2.0])), cut).where("is_anomaly").count() == 0

    tenths = _scores(spark, [0.1] * 10).repartition(3)
    cut = detection.sigma_cut(tenths, 3.0)
    assert not cut.varied
    assert detection.flag_sigma(_with_profiles(tenths), cut).where("is_anomaly").count() == 0


def test_higher_sensitivity_never_adds_flags(spark):
    df = _scores(spark, [0.0] * 30 + [1.0, 2.0, 5.0, 9.0, 40.0])
    counts = [
        detection.flag_sigma(_with_profiles(df), detection.sigma_cut(df, s)).where("is_anomaly").count()
        for s in [1.0, 2.0, 3.0, 4.0, 5.0]
    ]
    assert counts == sorted(counts, reverse=True)


def _with_profiles(scores):
    from pyspark.sql import functions as F

    from logwarden.operators.profiles import PROFILE_COLUMNS

    cols = [F.lit(None).cast("bigint").alias(c) for c in PROFILE_COLUMNS[1:]]
    return scores.select("ip", *cols, "anomaly_score")


def test_histogram_bins(spark):
    rows = thresholds.histogram(_scores(spark, [0, 1, 2, 3, 4]), 4).orderBy("bin").collect()
    assert [r.n for r in rows] == [1, 1, 1, 2]
    assert rows[0].lower == 0.0 and rows[-1].upper == 4.0
    rows = thresholds.histogram(_scores(spark, [1, 1]), 4).orderBy("bin").collect()
    assert [r.n for r in rows] == [0, 0, 2, 0]
    assert rows[0].lower == 0.5 and rows[-1].upper == 1.5


def test_histogram_of_nothing_is_empty(spark):
    empty = _scores(spark, [1.0]).where("anomaly_score > 5")
    assert thresholds.histogram(empty, 10).count() == 0


def test_histogram_counts_sum_to_input(spark):
    values = [((i * 37) % 101) ** 1.5 for i in range(500)]
    rows = thresholds.histogram(_scores(spark, values), 100).collect()
    assert len(rows) == 100 and sum(r.n for r in rows) == 500


def test_order_statistics_with_a_value_shared_by_a_third_of_rows(spark):
    values = [5.0] * 400 + [float(i) / 100 for i in range(800)]
    df = _scores(spark, values).repartition(4)
    ordered = sorted(values)
    for q in [0.05, 0.33, 0.5, 0.61, 0.95]:
        pos = q * (len(values) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        want = ordered[lo] + (pos - lo) * (ordered[hi] - ordered[lo])
        assert thresholds.quantile(df, "anomaly_score", q) == pytest.approx(want)
