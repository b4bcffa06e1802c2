"""Fare regressions against direct NumPy computations on the same rows."""

import numpy as np
import pytest

from conftest import data_dir
from quarry.operators.linear import gd_from_moments, moments
from quarry.plans import fares


def _train_arrays(spark, folder):
    df = spark.read.parquet(f"{data_dir(folder)}/passengers.parquet")
    rows = fares.regression_rows(df).toPandas()
    return rows[fares.FEATURES].to_numpy(float), rows[fares.TARGET].to_numpy(float)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ols_matches_numpy(spark, folder):
    x, y = _train_arrays(spark, folder)
    design = np.column_stack([np.ones(len(x)), x])
    want = np.linalg.lstsq(design, y, rcond=None)[0]
    got = {r["term"]: r["coefficient"] for r in fares.fare_regression_ols(spark, data_dir(folder)).collect()}
    assert [got[t] for t in ["intercept", *fares.FEATURES]] == pytest.approx(want, rel=1e-7, abs=1e-7)


def test_gd_matches_direct_descent(spark):
    x, y = _train_arrays(spark, "sf0.01")
    mean, std = x.mean(axis=0), x.std(axis=0)
    xs = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1), 0.0)
    m = len(y)
    b, w = 0.0, np.zeros(xs.shape[1])
    cost = lambda b, w: ((xs @ w + b - y) ** 2).sum() / (2 * m)
    prev = cost(b, w)
    for _ in range(100_000):
        r = xs @ w + b - y
        b, w = b - 0.1 * r.mean(), w - 0.1 * (r @ xs) / m
        cur = cost(b, w)
        if prev - cur < 1e-5:
            break
        prev = cur
    got = {r["term"]: r["value"] for r in fares.fare_regression_gd(spark, data_dir("sf0.01")).collect()}
    assert got["intercept"] == pytest.approx(b, rel=1e-6)
    assert [got[t] for t in fares.FEATURES] == pytest.approx(list(w), rel=1e-6, abs=1e-8)
    assert got["cost"] == pytest.approx(cur, rel=1e-8)


def test_gd_golden_trace(spark):
    # Seeded descent check: 10 x 1 inputs from NumPy's legacy generator, alpha 1, seven steps.
    rs = np.random.RandomState(2021)
    x, y = rs.randn(10, 1), rs.randn(10, 1)
    pdf = {"x": x[:, 0].tolist(), "y": y[:, 0].tolist()}
    df = spark.createDataFrame(list(zip(pdf["x"], pdf["y"])), "x double, y double")
    b, w, cost, steps = gd_from_moments(moments(df, ["x"], "y"), alpha=1.0, tol=-1.0, max_steps=7)
    assert b == pytest.approx(-0.18798089094052142, abs=1e-8)
    assert w[0] == pytest.approx(-0.58309057, abs=1e-8)
    assert cost == pytest.approx(0.3239391853771439, abs=1e-8)


def test_r2_matches_numpy(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/passengers.parquet")
    b, w = fares.fit_ols(df)
    got = {r["dataset"]: r for r in fares.fare_regression_r2(spark, data_dir("sf0.01")).collect()}
    allrows = fares.regression_rows(df, dataset=None).toPandas()
    for ds, part in allrows.groupby("dataset"):
        pred = b + part[fares.FEATURES].to_numpy(float) @ w
        y = part[fares.TARGET].to_numpy(float)
        r2 = 1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert got[ds]["n_rows"] == len(y)
        assert got[ds]["r2"] == pytest.approx(r2, rel=1e-9)
