"""Methods that must not change with the size of a table: ranks, similar pairs, mini-batches, boosting."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from quarry.operators import boosting
from quarry.operators.mlp import whole_batches
from quarry.operators.splits import rank_within, with_buckets


def test_one_extreme_value_does_not_crowd_a_bucket(spark):
    df = spark.range(1000).withColumn("_key", F.when(F.col("id") == 0, 1e12).otherwise(F.col("id").cast("double")))
    sizes = [r["count"] for r in with_buckets(df, 1000, 100).groupBy("_bucket").count().collect()]
    assert len(sizes) == 10 and max(sizes) <= 150
    ranks = rank_within(df, F.col("_key"), ["id"], rows_per_bucket=100).collect()
    assert {r["id"]: r["_rank"] for r in ranks} == {0: 999} | {i: i - 1 for i in range(1, 1000)}


def test_batches_stay_whole_over_frame_cuts():
    frame = pd.DataFrame({"batch": [0] * 3 + [1] * 3 + [4] * 2, "v": range(8)})
    for cut in range(9):
        parts = list(whole_batches([frame[:cut], frame[cut:]]))
        assert [list(p["v"]) for p in parts] == [[0, 1, 2], [3, 4, 5], [6, 7]]
    assert list(whole_batches([frame[:0]])) == []


def test_stored_margins_give_the_same_trees(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 2))
    y = (x[:, 0] + 0.5 * x[:, 1] + rng.normal(size=400) > 0).astype(int)
    df = spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "y": y})).coalesce(2)
    fits = []
    for every in (3, 1000):
        monkeypatch.setattr(boosting, "TREES_PER_MARGIN_UPDATE", every)
        fits.append(boosting.fit_newton_boosting(df, ["a", "b"], "y", n_trees=8, learning_rate=0.3, max_depth=3))
    often, never = fits
    assert [t.splits for t in often.trees] == [t.splits for t in never.trees]
    bins = boosting._bins(pd.DataFrame(x, columns=["a", "b"]), ["a", "b"], often.edges)
    assert np.allclose(often.margins(bins), never.margins(bins))
    assert ((often.margins(bins) > 0) == (y == 1)).mean() > 0.75
