"""Models and clustering against brute-force NumPy versions and the invariants their results must hold."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from quarry.plans import clustering, glyphs
from quarry.session import compact

FOLDER = "sf0.01"


def _points(spark):
    pdf = clustering.passenger_points(spark, data_dir(FOLDER)).toPandas().sort_values("passenger_id")
    return pdf["passenger_id"].to_numpy(), pdf[["age", "fare"]].to_numpy(float)


def brute_dbscan(ids, x, eps, min_samples):
    d2 = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    near = d2 <= eps * eps
    core = near.sum(axis=1) >= min_samples
    parent = list(range(len(x)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in np.where(core)[0]:
        for j in np.where(near[i] & core)[0]:
            a, b = find(i), find(j)
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots = {}
    for i in np.where(core)[0]:
        r = find(i)
        roots[r] = min(roots.get(r, ids[i]), ids[i])
    order = {r: k for k, r in enumerate(sorted(roots, key=lambda r: roots[r]))}
    cluster = np.full(len(x), -1)
    for i in np.where(core)[0]:
        cluster[i] = order[find(i)]
    for i in np.where(~core)[0]:
        cs = [cluster[j] for j in np.where(near[i] & core)[0]]
        if cs:
            cluster[i] = min(cs)
    return {int(ids[i]): (int(cluster[i]), bool(core[i])) for i in range(len(x))}


def test_dbscan_matches_brute_force(spark):
    ids, x = _points(spark)
    want = brute_dbscan(ids, x, 0.5, 4)
    got = {r["passenger_id"]: (r["cluster"], r["is_core"]) for r in clustering.dbscan_points(spark, data_dir(FOLDER)).collect()}
    assert got == want


def test_lloyd_matches_numpy(spark):
    ids, x = _points(spark)
    c = x[:5].copy()
    prev = None
    final = None
    for step in range(1, 21):
        d2 = ((x[:, None, :] - c[None]) ** 2).sum(axis=2)
        idx = d2.argmin(axis=1)
        cost = d2[np.arange(len(x)), idx].mean()
        if prev is not None and cost >= prev:
            final = c
            break
        prev = cost
        new = c.copy()
        for k in range(5):
            if (idx == k).any():
                new[k] = x[idx == k].mean(axis=0)
        c = new
    final = c if final is None else final
    got = sorted(((r["age"], r["fare"]) for r in clustering.kmeans_lloyd(spark, data_dir(FOLDER)).collect()))
    assert np.allclose(np.array(got), np.array(sorted(map(tuple, final))), rtol=1e-9)


def test_kmeans_fit_is_a_fixed_point(spark):
    ids, x = _points(spark)
    labels = {r["passenger_id"]: r["cluster"] for r in clustering.kmeans_fit(spark, data_dir(FOLDER)).collect()}
    lab = np.array([labels[i] for i in ids])
    assert set(lab) == set(range(5))
    cent = np.array([x[lab == k].mean(axis=0) for k in range(5)])
    d2 = ((x[:, None, :] - cent[None]) ** 2).sum(axis=2)
    own = d2[np.arange(len(x)), lab]
    assert np.all(own <= d2.min(axis=1) * (1 + 1e-9) + 1e-12)


def test_elbow_k1_and_monotone(spark):
    ids, x = _points(spark)
    rows = {r["k"]: r["inertia"] for r in clustering.elbow_curve(spark, data_dir(FOLDER)).collect()}
    assert sorted(rows) == list(range(1, 11))
    assert rows[1] == pytest.approx(len(x) * x.var(axis=0).sum(), rel=1e-9)
    assert all(rows[k] <= rows[1] for k in rows)


def test_best_of_n_is_consistent(spark):
    ids, x = _points(spark)
    rows = sorted(clustering.kmeans_best_of_n(spark, data_dir(FOLDER)).collect(), key=lambda r: r["cluster"])
    c = np.array([[r["age"], r["fare"]] for r in rows])
    d2 = ((x[:, None, :] - c[None]) ** 2).sum(axis=2)
    idx = d2.argmin(axis=1)
    assert sum(r["n_points"] for r in rows) == len(x)
    assert rows[0]["cost"] == pytest.approx(d2[np.arange(len(x)), idx].mean(), rel=1e-9)


def test_glyph_split_and_batches(spark):
    d = data_dir(FOLDER)
    split = glyphs.glyph_split(spark, d).toPandas()
    n = len(split)
    n_test = int((split["split"] == "test").sum())
    assert n_test == math.ceil(0.2 * n)
    batches = glyphs.glyph_batches(spark, d).toPandas()
    n_train = n - n_test
    assert len(batches) == 10 * n_train
    for _, part in batches.groupby("epoch"):
        sizes = part.groupby("batch").size().sort_index().tolist()
        assert sizes[:-1] == [32] * (len(sizes) - 1) and 0 < sizes[-1] <= 32
        assert len(sizes) == math.ceil(n_train / 32)


def test_customer_segments_invariants(spark):
    from quarry.plans import retail
    d = data_dir(FOLDER)
    seg = clustering.customer_segments(spark, d).toPandas()
    summary = retail.customer_order_summary(spark, d).toPandas()
    assert sorted(seg["customer_id"]) == sorted(summary["customer_id"])
    feats = summary.set_index("customer_id").loc[seg["customer_id"], ["total_orders", "total_spent"]]
    x = feats.to_numpy(float)
    x = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    lab = seg["segment"].to_numpy()
    cents = seg.groupby("segment")[["center_orders", "center_spent"]].first()
    for k, row in cents.iterrows():
        assert np.allclose(x[lab == k].mean(axis=0), row.to_numpy(), rtol=1e-7, atol=1e-9)
    c = cents.reindex(range(lab.max() + 1)).to_numpy()
    d2 = ((x[:, None, :] - c[None]) ** 2).sum(axis=2)
    assert np.all(d2[np.arange(len(x)), lab] <= np.nanmin(d2, axis=1) * (1 + 1e-9) + 1e-12)


def test_few_rows_that_take_long_are_spread_over_all_cores(spark):
    rows = spark.range(200_000, numPartitions=1).selectExpr("id", "id * 0.5D as x", "id * 0.25D as y", "id * 0.1D as z")
    spread = compact(rows, spread_by="id")
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread.agg({"id": "sum"}).first()[0] == 200_000 * 199_999 // 2
    # A few rows stay in one task.
    assert compact(rows.limit(100), spread_by="id").rdd.getNumPartitions() == 1


def test_images_are_dealt_evenly_over_training_tasks(spark, tmp_path):
    images = spark.range(40_000).selectExpr("id as glyph_id", "int(id % 26) as label", "array_repeat(int(id % 256), 784) as pixels")
    images.write.parquet(str(tmp_path / "glyphs.parquet"))
    train = glyphs._Prepared(spark, str(tmp_path)).train
    sizes = [r["count"] for r in train.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 32_000 and max(sizes) < 1.5 * 32_000 / train.rdd.getNumPartitions()
