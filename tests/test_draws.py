"""Random draws: starts for many k-means runs, resamples with replacement, and the term index behind similar texts."""

import numpy as np
import pandas as pd

from quarry.operators import bootstrap, kmeans
from quarry.operators.kmeans import drawn_starts


def test_starts_are_distinct_and_do_not_depend_on_partitions(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 12, (3_000, 2)).astype(float)
    points = spark.createDataFrame(pd.DataFrame(x, columns=["a", "b"]))
    starts = drawn_starts(points.repartition(7), ["a", "b"], 5, 40, 3)
    for one, other in zip(starts, drawn_starts(points.coalesce(1), ["a", "b"], 5, 40, 3), strict=True):
        assert one.tolist() == other.tolist() and len(np.unique(one, axis=0)) == 5
    assert len({s.tobytes() for s in starts}) == 40
    # 200 draws of 144 places: each place has the same chance, also those that hold more points.
    assert len(np.unique(np.vstack(starts), axis=0)) > 90
    assert [len(s) for s in drawn_starts(points.where("a = 1 and b < 3"), ["a", "b"], 5, 2, 3)] == [3, 3]


def test_resampled_means_spread_as_they_should(spark, monkeypatch):
    monkeypatch.setattr(bootstrap, "VALUES_PER_BUCKET", 50)
    rng = np.random.default_rng(2)
    values = rng.normal(10, 3, 400).round(2)
    frame = pd.DataFrame({"g": ["a"] * 400 + [None] * 3, "v": np.r_[values, [7.0] * 3]})
    df = spark.createDataFrame(frame.astype(object).where(frame.notna(), None), "g string, v double").repartition(5)
    means = bootstrap.resampled_means(df, ["g"], "v", 2_000, 5).toPandas()
    of_a = means[means["g"] == "a"]["mean"]
    assert len(of_a) == 2_000 and abs(of_a.mean() - values.mean()) < 0.02
    assert abs(of_a.std() / (values.std() / 20) - 1) < 0.08
    assert (means[means["g"].isna()]["mean"] == 7.0).all() and means["g"].isna().sum() == 2_000
    again = bootstrap.resampled_means(df.coalesce(1), ["g"], "v", 2_000, 5).toPandas()
    assert np.allclose(np.sort(again["mean"]), np.sort(means["mean"]))


def test_clusters_come_to_rest_in_few_passes(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = rng.random((20_000, 2))
    points = spark.createDataFrame(pd.DataFrame(x, columns=["a", "b"])).repartition(3).cache()
    passes = []
    one_pass = kmeans.step_stats
    monkeypatch.setattr(kmeans, "step_stats", lambda *args: passes.append(1) or one_pass(*args))
    monkeypatch.setattr(kmeans, "BORDER_POINTS", 6_000)
    found = kmeans.lloyd_to_fixed_point(points, ["a", "b"], x[:6])
    current, steps = x[:6], 0
    while True:
        side = ((x[:, None] - current) ** 2).sum(axis=2).argmin(axis=1)
        new = np.array([x[side == i].mean(axis=0) for i in range(6)])
        if np.allclose(new, current, rtol=0, atol=1e-12):
            break
        current, steps = new, steps + 1
    assert np.allclose(found, current, rtol=0, atol=1e-9)
    assert steps > 30 and len(passes) < steps / 2
