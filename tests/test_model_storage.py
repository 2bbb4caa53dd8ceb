"""A model folder always loads one whole model: the last whose save was completed."""

from __future__ import annotations

import numpy as np
import pytest

from logwarden.operators import autoencoder as ae
from logwarden.sources import models


def _model(seed: int) -> tuple[ae.Network, ae.Scaler]:
    rng = np.random.default_rng(seed)
    return ae.Network.initial(7, rng), ae.Scaler(list("abcdefg"), rng.normal(size=7), rng.uniform(1, 2, size=7))


def _is(loaded: tuple[ae.Network, ae.Scaler], seed: int) -> bool:
    network, scaler = _model(seed)
    return np.array_equal(loaded[0].flat(), network.flat()) and np.array_equal(loaded[1].mean, scaler.mean)


@pytest.mark.parametrize("lost", [models.SCALER, models.CURRENT])
def test_an_interrupted_save_keeps_the_earlier_model(spark, scratch_dir, monkeypatch, lost):
    folder = f"{scratch_dir}/model"
    models.save_autoencoder(spark, *_model(1), folder)
    writer = type(spark.range(1).write)
    parquet = writer.parquet

    def stop(self, path, *args, **kwargs):
        if path.endswith(lost):
            raise KeyboardInterrupt
        parquet(self, path, *args, **kwargs)

    monkeypatch.setattr(writer, "parquet", stop)
    with pytest.raises(KeyboardInterrupt):
        models.save_autoencoder(spark, *_model(2), folder)
    monkeypatch.undo()
    assert _is(models.load_autoencoder(spark, folder), 1)
    models.save_autoencoder(spark, *_model(3), folder)
    assert _is(models.load_autoencoder(spark, folder), 3)


def test_a_model_of_another_kind_is_not_found(spark, scratch_dir):
    models.save_autoencoder(spark, *_model(1), scratch_dir)
    with pytest.raises(models.ModelNotFoundError):
        models.load_forest(spark, scratch_dir)
