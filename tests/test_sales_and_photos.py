"""Sales reports on hand-worked rows, manifests of archives built here, and resampled intervals."""

import datetime as dt
import io
import zipfile

import numpy as np

from conftest import data_dir
from quarry.plans import passengers, photos, sales


def test_lift_of_product_pairs(spark):
    baskets = spark.createDataFrame([(1, 10), (1, 20), (2, 10), (2, 20), (2, 30), (3, 10), (4, 30)],
                                    "order_id long, product_id long")
    got = {(r[0], r[1]): tuple(r)[2:] for r in sales.bought_together_df(baskets).collect()}
    assert got == {(10, 20): (2, 3, 2, 2 * 4 / 6), (10, 30): (1, 3, 2, 4 / 6), (20, 30): (1, 2, 2, 1.0)}


def test_seasons_beside_the_year_before(spark):
    daily = spark.createDataFrame([(dt.date(2023, 2, 3), 1, 2, 5.0), (dt.date(2024, 2, 29), 2, 3, 7.0),
                                   (dt.date(2024, 3, 1), 1, 1, 1.0)],
                                  "order_date date, total_orders long, total_products long, total_revenue double")
    got = {(r[0], str(r[1])): tuple(r)[2:] for r in sales.seasonal_df(daily).collect()}
    assert got[("month", "2024-02-01")] == (2, 3, 7.0, 5.0)
    assert got[("quarter", "2024-01-01")] == (3, 4, 8.0, 5.0)
    assert got[("year", "2023-01-01")] == (1, 2, 5.0, None)
    assert len(got) == 7


def archive(files: dict) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        for name, content in files.items():
            zf.writestr(name, content)
    return out.getvalue()


def test_manifest_audit(spark):
    # The manifest is made up for the test: a byte-order mark, another column order, and broken records.
    manifest = ('﻿caption,file,n_bytes\r\n"a ""fine"", day",a.png,3\r\n,b.png,9\r\nlost,c.png,1\r\n'
                'two,fields\r\n"two\r\nlines",a.png,3.5\r\n')
    whole = archive({"dir/": b"", "a.png": b"123", "b.png": b"12", "d.png": b"1234", "manifest.csv": manifest.encode()})
    rows = [(1, whole), (2, whole[:40]), (3, None), (4, archive({"x.png": b"1"})), (5, archive({}))]
    got = photos.manifest_audit_df(spark.createDataFrame(rows, "batch_id long, content binary")).collect()
    assert [tuple(r) for r in got if r["batch_id"] == 1] == [
        (1, 1, "a.png", 'a "fine", day', 3, 3, "ok"),
        (1, 2, "b.png", None, 9, 2, "size_differs"),
        (1, 3, "c.png", "lost", 1, None, "missing"),
        (1, 4, None, None, None, None, "malformed"),
        (1, 5, "a.png", "two\r\nlines", None, 3, "size_differs"),
        (1, None, "d.png", None, None, 4, "unlisted")]
    assert [(r["batch_id"], r["file"], r["status"]) for r in got if r["batch_id"] > 1] == [
        (2, None, "unreadable"), (3, None, "unreadable"), (4, "x.png", "unlisted")]


def test_resampled_intervals_hold_the_binomial_bounds(spark):
    rng = np.random.default_rng(1)
    first = passengers.survival_rate_intervals(spark, data_dir("sf0.01")).collect()
    again = passengers.survival_rate_intervals(spark, data_dir("sf0.01")).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again)) and len(first) == 6
    for r in first:
        n, rate = r["n_passengers"], r["survival_rate"]
        means = rng.binomial(n, rate, 200_000) / n
        low, high = np.quantile(means, [0.005, 0.05]), np.quantile(means, [0.95, 0.995])
        assert low[0] <= r["lower"] <= low[1] and high[0] <= r["upper"] <= high[1]


def test_group_without_survivors_has_no_spread(spark):
    df = spark.createDataFrame([(i, "train", 0, 3, "male") for i in range(5)] + [(9, "train", None, 3, "male")],
                               "passenger_id long, dataset string, survived int, pclass int, sex string")
    assert [tuple(r) for r in passengers.survival_rate_intervals_df(df).collect()] == [(3, "male", 5, 0.0, 0.0, 0.0)]
