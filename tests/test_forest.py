"""Isolation forest: path lengths, hand-built trees, fitting laws and determinism."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from logwarden.operators import forest as iforest
from logwarden.plans import detection, ingest, saved_models, training
from logwarden.sources import models


def test_average_path_length_cases():
    got = iforest.average_path_length([1, 2, 3, 256])
    assert got[0] == 0 and got[1] == 1
    assert got[2] == pytest.approx(1.207392, abs=1e-6)
    assert got[3] == pytest.approx(10.244771, abs=1e-6)


def _one_split_tree():
    # root splits feature 0 at 5.0; left leaf holds 3 rows, right leaf 1 row
    nodes = pd.DataFrame(
        {
            "tree_id": [0, 0, 0],
            "node_id": [1, 2, 3],
            "depth": [0, 1, 1],
            "feature_idx": pd.array([0, None, None], dtype="Int32"),
            "split_value": pd.array([5.0, None, None], dtype="Float64"),
            "n_samples": [4, 3, 1],
        }
    )
    meta = {"sample_size": 4, "score_offset": -0.6, "contamination": 0.1, "seed": 1}
    return iforest.ForestModel.from_node_rows(nodes, meta)


def test_hand_built_tree_scores():
    model = _one_split_tree()
    x = np.array([[5.0, 0, 0, 0, 0, 0, 0], [5.5, 0, 0, 0, 0, 0, 0]])
    c4 = 2 * (math.log(3) + 0.5772156649) - 2 * 3 / 4
    left = 1 + 2 * (math.log(2) + 0.5772156649) - 2 * 2 / 3
    right = 1.0
    want = [-(2 ** (-left / c4)), -(2 ** (-right / c4))]
    assert model.score_array(x) == pytest.approx(want)


def test_scoring_column_matches_numpy(spark):
    model = _one_split_tree()
    df = spark.createDataFrame(
        [("a", [5.0] + [0.0] * 6), ("b", [7.0] + [1.0] * 6)], "ip string, features array<float>"
    )
    got = {r.ip: (r.anomaly_score, r.is_anomaly) for r in iforest.score(df, model).collect()}
    want = model.score_array(np.array([[5.0] + [0] * 6, [7.0] + [1] * 6]))
    assert got["a"][0] == pytest.approx(want[0]) and got["b"][0] == pytest.approx(want[1])
    assert got["b"][1] == (want[1] < -0.6)


def test_identical_rows_score_one_half_and_are_not_flagged(spark):
    rows = [(f"10.0.0.{i}", [1.0, 0.5, 2.0, 10.0, 1.0, 5.0, 0.2]) for i in range(40)]
    features = spark.createDataFrame(rows, "ip string, features array<float>")
    model = iforest.fit(spark, features, 40, n_estimators=20, seed=3)
    assert (model.nodes.node_id == 1).all()
    scored = iforest.score(features, model.with_offset(-0.5)).collect()
    assert all(r.anomaly_score == pytest.approx(-0.5) and not r.is_anomaly for r in scored)


def test_fit_laws_and_determinism(spark, medium_dir):
    prepared = saved_models.prepared_access_log(spark, medium_dir)
    features = detection.with_features(prepared.profiles).select("ip", "features")
    a = iforest.fit(spark, features, prepared.n_ips, n_estimators=25, seed=7)
    b = iforest.fit(spark, features.repartition(3, "features"), prepared.n_ips, n_estimators=25, seed=7)
    na = a.nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    nb = b.nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(na, nb)
    psi = min(256, prepared.n_ips)
    roots = na[na.node_id == 1]
    assert (roots.n_samples == psi).all() and len(roots) == 25
    assert (na.depth == np.floor(np.log2(na.node_id)).astype(int)).all()
    inner = na[na.feature_idx.notna()]
    by_key = na.set_index(["tree_id", "node_id"])
    for t, n, c in inner[["tree_id", "node_id", "n_samples"]].itertuples(index=False):
        assert by_key.loc[(t, 2 * n), "n_samples"] + by_key.loc[(t, 2 * n + 1), "n_samples"] == c
    x = np.stack(features.toPandas()["features"].to_numpy()).astype(np.float64)
    lo, hi = x.min(axis=0), x.max(axis=0)
    f = inner.feature_idx.to_numpy().astype(int)
    assert ((inner.split_value.to_numpy() >= lo[f]) & (inner.split_value.to_numpy() <= hi[f])).all()
    assert na.depth.max() <= 8


def test_contamination_is_checked():
    for bad in [0.0, -0.1, 0.6]:
        with pytest.raises(ValueError):
            iforest.validate_contamination(bad)


def test_detect_with_forest_laws(spark, medium_dir):
    scored = training.detect_with_forest(spark, medium_dir)
    rows = scored.collect()
    n = len(rows)
    flagged = [r.anomaly_score for r in rows if r.is_anomaly]
    clean = [r.anomaly_score for r in rows if not r.is_anomaly]
    assert 0 < len(flagged) <= math.ceil(0.1 * (n - 1))
    assert max(flagged) < min(clean)
    assert all(-1.0 <= r.anomaly_score <= 0.0 for r in rows)
    profiles = {r.ip: r for r in ingest.ip_features(spark, medium_dir).collect()}
    assert {r.ip for r in rows} == set(profiles)
    # the log's documented crawler sends about a tenth of all lines
    assert next(r for r in rows if r.ip == "100.64.23.7").is_anomaly


def test_forest_trained_on_baseline_laws(spark, medium_dir):
    rows = training.train_forest_on_baseline(spark, medium_dir).collect()
    assert len(rows) == ingest.ip_features(spark, medium_dir).count()
    assert all(-1.0 <= r.anomaly_score <= 0.0 for r in rows)
    flagged = [r.anomaly_score for r in rows if r.is_anomaly]
    clean = [r.anomaly_score for r in rows if not r.is_anomaly]
    assert flagged and max(flagged) < min(clean)
    assert next(r for r in rows if r.ip == "100.64.23.7").is_anomaly


def test_approximate_contamination_threshold_against_exact_scores(spark, medium_dir):
    scores = sorted(r.anomaly_score for r in saved_models.detect_with_saved_forest(spark, medium_dir).collect())
    row = saved_models.forest_threshold_approx(spark, medium_dir).collect()[0]
    n = len(scores)
    assert row.n_ips == n and row.contamination == 0.1
    assert row.threshold in scores
    assert abs(sum(s <= row.threshold for s in scores) - 0.1 * n) <= 0.01 * n + 1e-9
    assert row.n_flagged == sum(s < row.threshold for s in scores)


def test_saved_forest_round_trip_scores_equal(spark, medium_dir, scratch_dir):
    model = saved_models.saved_forest(spark, medium_dir)
    models.save_forest(spark, model, f"{scratch_dir}/forest")
    models.save_forest(spark, model, f"{scratch_dir}/forest")  # replacing an earlier model
    loaded = models.load_forest(spark, f"{scratch_dir}/forest")
    prepared = saved_models.prepared_access_log(spark, medium_dir)
    a = detection.forest_scores(prepared.profiles, model).select("ip", "anomaly_score", "is_anomaly")
    b = detection.forest_scores(prepared.profiles, loaded).select("ip", "anomaly_score", "is_anomaly")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_missing_model_fails(spark, scratch_dir):
    with pytest.raises(models.ModelNotFoundError):
        models.load_forest(spark, f"{scratch_dir}/nothing-here")
    with pytest.raises(models.ModelNotFoundError):
        saved_models.detect_with_saved_forest(spark, f"{scratch_dir}/no-tables")


def test_stored_forest_ranks_the_crawler_first(spark, medium_dir):
    top = saved_models.most_anomalous_ips(spark, medium_dir).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 21))
    assert top[0].ip == "100.64.23.7"
    assert all(a.anomaly_score <= b.anomaly_score for a, b in zip(top, top[1:]))


def _synthetic_features(spark, n):
    # made-up clients with repeating feature patterns
    rows = [(f"c{i}", [float(i % 13), float(i % 7), 1.0, 2.0, 3.0, float(i % 5), 0.5]) for i in range(n)]
    return spark.createDataFrame(rows, "ip string, features array<float>")


def _samples(df):
    return sorted((r.tree_id, r.ip) for r in df.select("tree_id", "ip").collect())


def test_prefiltered_sample_equals_full_ranking(spark):
    features = _synthetic_features(spark, 3000)
    assert iforest.hash_cutoff(16, 3000) is not None
    full = iforest.sample_per_tree(features, 12, 16, seed=5)
    filtered = iforest.sample_per_tree(features, 12, 16, seed=5, n_rows=3000)
    assert _samples(full) == _samples(filtered)
    assert len(_samples(full)) == 12 * 16


def test_prefilter_shortfall_falls_back_to_full_ranking(spark, monkeypatch):
    features = _synthetic_features(spark, 3000)
    monkeypatch.setattr(iforest, "hash_cutoff", lambda psi, n: -(2**63) + 2**55)  # keeps too few rows
    full = iforest.sample_per_tree(features, 6, 16, seed=9)
    filtered = iforest.sample_per_tree(features, 6, 16, seed=9, n_rows=3000)
    assert _samples(full) == _samples(filtered)


def test_hourly_burst_scores_laws(spark, medium_dir):
    scored = training.hourly_burst_scores(spark, medium_dir)
    rows = scored.collect()
    hourly = ingest.hourly_ip_features(spark, medium_dir)
    assert len(rows) == hourly.count()
    assert len({(r.ip, r.window_start) for r in rows}) == len(rows)
    assert all(-1.0 <= r.anomaly_score <= 0.0 for r in rows)
    flagged = [r.anomaly_score for r in rows if r.is_anomaly]
    clean = [r.anomaly_score for r in rows if not r.is_anomaly]
    assert flagged and clean and max(flagged) < min(clean)


def test_missing_split_goes_right_and_missing_feature_is_a_leaf():
    # made-up damaged tree: the root lost its split value, node 3 lost its feature
    nodes = pd.DataFrame(
        {
            "tree_id": [0, 0, 0, 0, 0],
            "node_id": [1, 2, 3, 6, 7],
            "depth": [0, 1, 1, 2, 2],
            "feature_idx": pd.array([0, None, None, None, None], dtype="Int32"),
            "split_value": pd.array([None, None, 1.0, None, None], dtype="Float64"),
            "n_samples": [8, 2, 6, 3, 3],
        }
    )
    model = iforest.ForestModel.from_node_rows(nodes, {"sample_size": 8, "score_offset": -0.5, "contamination": 0.1, "seed": 1})
    c8 = iforest.average_path_length([8])[0]
    want = -(2 ** (-(1 + iforest.average_path_length([6])[0]) / c8))
    assert model.score_array(np.zeros((1, 7)))[0] == pytest.approx(want)
