"""Forest search, full-batch networks and gradient sums against their floors and plain computations."""

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from quarry.operators import mlp
from quarry.plans import glyphs


def test_gradients_are_summed_in_a_tree(spark, monkeypatch):
    monkeypatch.setattr(mlp, "FAN_IN", 2)
    rng = np.random.default_rng(3)
    x, y, sizes = rng.normal(size=(60, 4)), rng.integers(0, 3, 60), [4, 5, 3]
    df = spark.createDataFrame(pd.DataFrame({"x": x.tolist(), "y": y})).repartition(7)
    vec = mlp.flatten(mlp.init_params(sizes, 1))
    loss, grads = mlp.loss_and_grad(mlp.unflatten(vec, sizes), x, y)
    n, found, grad = mlp.summed_loss_grad(df, vec, sizes, "x", "y")
    assert n == 60 and found == pytest.approx(loss) and np.allclose(grad, mlp.flatten(grads))


def test_full_batch_network_meets_its_floor(spark):
    row = glyphs.glyph_mlp_lbfgs(spark, data_dir("sf0.1")).first()
    split = {r["split"]: r["count"] for r in glyphs.glyph_split(spark, data_dir("sf0.1")).groupBy("split").count().collect()}
    assert (row["n_train"], row["n_test"]) == (split["train"], split["test"]) and split["train"] >= 1_500
    assert row["test_accuracy"] >= 0.75 and row["train_accuracy"] >= row["test_accuracy"]
