"""Scaler and autoencoder: numeric cases, gradient check, training, storage."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from logwarden.operators import autoencoder as ae
from logwarden.plans import detection, saved_models, training
from logwarden.sources import models


def test_widths_and_parameter_count():
    net = ae.Network.initial(7, np.random.default_rng(0))
    assert [w.shape for w in net.weights] == [(7, 64), (64, 32), (32, 2), (2, 32), (32, 64), (64, 7)]
    assert net.n_parameters == 5321
    assert net.activations == ["relu"] * 5 + ["linear"]
    assert ae.bottleneck_width(3) == 1


def test_scaler_fit_and_transform(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([3.0, 5.0],)], "features array<float>")
    scaler = ae.fit_scaler(df, names=["a", "b"])
    assert list(scaler.mean) == [2.0, 5.0] and list(scaler.scale) == [1.0, 1.0]
    row = spark.createDataFrame([([3.0, 9.0],)], "features array<float>").select(
        scaler.transform(F.col("features")).alias("s")
    ).collect()[0]
    assert row.s == [1.0, 4.0]


def test_reconstruction_error(spark):
    row = spark.createDataFrame([([1.0, 2.0, 3.0], [1.0, 0.0, 4.0])], "a array<double>, b array<double>").select(
        ae.reconstruction_error(F.col("a"), F.col("b")).alias("e")
    ).collect()[0]
    assert row.e == pytest.approx(5.0 / 3.0)


def test_forward_is_the_layer_formula_and_batch_independent(spark):
    rng = np.random.default_rng(1)
    net = ae.Network.initial(7, rng)
    net = net.with_flat(rng.normal(size=net.flat().size) * 0.3)
    x = rng.normal(size=(50, 7))
    want = x
    for w, b, a in zip(net.weights, net.biases, net.activations):
        want = want @ w + b
        if a == "relu":
            want = np.maximum(want, 0)
    got = net.forward(x)
    assert np.allclose(got, want, rtol=1e-12, atol=1e-12)
    assert np.array_equal(net.forward(x[7:8]), got[7:8])
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "id int, s array<double>")
    out = df.select("id", net.reconstruct_column(F.col("s")).alias("r")).orderBy("id").collect()
    assert np.array_equal(np.array([r.r for r in out]), got)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    net = ae.Network.initial(3, rng)
    net = net.with_flat(net.flat() + rng.normal(size=net.flat().size) * 0.1)
    x = rng.normal(size=(5, 3))
    mask = (rng.random((5, 64)) < 0.8) / 0.8
    _, grad = ae.loss_and_gradient(net, x, mask)
    params = net.flat()
    eps = 1e-6
    for k in rng.choice(params.size, size=40, replace=False):
        up, down = params.copy(), params.copy()
        up[k] += eps
        down[k] -= eps
        num = (ae.loss_and_gradient(net.with_flat(up), x, mask)[0] - ae.loss_and_gradient(net.with_flat(down), x, mask)[0]) / (2 * eps)
        assert grad[k] == pytest.approx(num, rel=1e-4, abs=1e-8)


def test_training_lowers_loss_and_beats_zero_prediction(spark, medium_dir):
    prepared = saved_models.prepared_access_log(spark, medium_dir)
    scaler, result = detection.fit_autoencoder(prepared, seed=42)
    losses = [h[1] for h in result.history]
    assert len(result.history) == 30 and [h[0] for h in result.history] == list(range(1, 31))
    assert losses[-1] < losses[0]
    assert all(h[2] is None or np.isfinite(h[2]) for h in result.history)
    scored = detection.autoencoder_scores(prepared.profiles, result.network, scaler, keep_vectors=True)
    errs = scored.select(
        F.avg("anomaly_score").alias("err"),
        F.avg(F.aggregate(F.transform("scaled", lambda v: v * v), F.lit(0.0), lambda a, v: a + v) / 7).alias("zero"),
    ).collect()[0]
    assert errs.err < errs.zero
    assert all(np.isfinite(result.network.flat()))


@pytest.mark.parametrize("job", [training.detect_with_autoencoder, training.train_autoencoder_on_baseline])
def test_trained_autoencoder_detection_laws(spark, medium_dir, job):
    rows = job(spark, medium_dir).collect()
    flagged = [r.anomaly_score for r in rows if r.is_anomaly]
    clean = [r.anomaly_score for r in rows if not r.is_anomaly]
    assert len(flagged) <= 0.1 * len(rows)
    assert not flagged or min(flagged) > max(clean)
    assert all(r.anomaly_score >= 0 for r in rows)
    # the log's documented crawler sends about a tenth of all lines
    assert next(r for r in rows if r.ip == "100.64.23.7").is_anomaly


def test_approximate_percentile_against_exact_scores(spark, medium_dir):
    rows = saved_models.percentile_flag_approx(spark, medium_dir).collect()
    scores = sorted(r.anomaly_score for r in rows)
    threshold = rows[0].threshold
    assert all(r.threshold == threshold for r in rows) and threshold in scores
    assert abs(sum(s <= threshold for s in scores) - 0.9 * len(scores)) <= 0.01 * len(scores) + 1e-9
    assert all(r.is_anomaly == (r.anomaly_score > threshold) for r in rows)


def test_autoencoder_round_trip(spark, medium_dir, scratch_dir):
    network, scaler = saved_models.saved_autoencoder(spark, medium_dir)
    folder = f"{scratch_dir}/autoencoder"
    models.save_autoencoder(spark, network, scaler, folder)
    models.save_autoencoder(spark, network, scaler, folder)
    net2, scaler2 = models.load_autoencoder(spark, folder)
    for a, b in zip(network.weights + network.biases, net2.weights + net2.biases):
        assert np.array_equal(a, b)
    assert np.array_equal(scaler.mean, scaler2.mean) and np.array_equal(scaler.scale, scaler2.scale)
    with pytest.raises(models.ModelNotFoundError):
        models.load_autoencoder(spark, f"{scratch_dir}/missing")


def test_several_shards_train_by_averaging(spark, medium_dir):
    prepared = saved_models.prepared_access_log(spark, medium_dir, keep_requests=False)
    scaler, result = detection.fit_autoencoder(prepared, seed=42, epochs=4, n_shards=7)
    assert [h[0] for h in result.history] == [1, 2, 3, 4]
    assert all(np.isfinite(result.network.flat()))
    assert all(np.isfinite(h[1]) for h in result.history)


def test_shards_are_a_setting_stored_with_the_model(spark, medium_dir, scratch_dir):
    prepared = saved_models.prepared_access_log(spark, medium_dir, keep_requests=False)
    _, result = training.train_and_store_autoencoder(spark, prepared, scratch_dir)
    assert result.n_shards == ae.N_SHARDS > 1
    assert [tuple(r) for r in models.load_training_settings(spark, scratch_dir).collect()] == [(ae.N_SHARDS, 42)]
    assert models.load_training_history(spark, scratch_dir).count() == ae.EPOCHS


def test_blocks_of_a_shard_do_not_depend_on_batches():
    rows = pd.DataFrame({"shard": [0] * 7 + [2] * 4, "holdout": [False] * 5 + [True] * 2 + [False] * 4})
    rows["scaled"] = [np.array([float(i)]) for i in range(11)]
    for size in (1, 3, 11):
        batches = (rows[at : at + size] for at in range(0, 11, size))
        got = [(shard, holdout, x.ravel().tolist()) for shard, holdout, x in ae.shard_blocks(batches, rows=3)]
        assert got == [
            (0, False, [0, 1, 2]), (0, False, [3, 4]), (0, True, [5, 6]), (2, False, [7, 8, 9]), (2, False, [10])
        ]


def test_training_fails_when_no_network_beats_all_zeros(spark, monkeypatch):
    monkeypatch.setattr(ae, "_beats_zero_prediction", lambda rows, net: False)
    scaled = spark.createDataFrame([(f"c{i}", [float(i % 3), 1.0]) for i in range(40)], "ip string, scaled array<double>")
    with pytest.raises(ae.TrainingError):
        ae.train(ae.prepare_training_rows(scaled, 40, seed=1), 2, 40, epochs=1, max_attempts=2)
