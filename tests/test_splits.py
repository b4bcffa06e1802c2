"""Distributed ranking, splits and folds on small inputs built here, including empty and tied rows."""

import math

from pyspark.sql import functions as F

from quarry.operators.splits import contiguous_folds, exact_split, largest_remainder_quotas, rank_within
from quarry.plans.glyphs import SPLIT_SEED, TEST_FRACTION, split_glyphs


def test_rank_within_matches_sorted_order(spark):
    rows = [(i, i % 3, (i * 7) % 11) for i in range(200)] + [(1000, 0, 5), (1001, 0, 5)]  # ties on the key
    df = spark.createDataFrame(rows, "id long, s int, k long")
    got = rank_within(df, F.col("k"), ["id"], ["s"], rows_per_bucket=7).collect()
    for s in range(3):
        part = sorted((r for r in rows if r[1] == s), key=lambda r: (r[2], r[0]))
        want = {r[0]: i for i, r in enumerate(part)}
        assert {r["id"]: r["_rank"] for r in got if r["s"] == s} == want


def test_rank_within_empty(spark):
    df = spark.createDataFrame([], "id long, k long")
    assert rank_within(df, F.col("k"), ["id"]).count() == 0
    assert exact_split(df, ["id"], 1, 0.25).count() == 0


def test_exact_split_sizes(spark):
    df = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(101)], "id long, y int")
    out = exact_split(df, ["id"], 7, 0.25, strata_col="y").toPandas()
    assert (out["split"] == "test").sum() == math.ceil(0.25 * 101)
    assert largest_remainder_quotas({0: 75, 1: 26}, 26) == {0: 19, 1: 7}


def test_contiguous_folds(spark):
    df = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(23)], "id long, y int")
    out = contiguous_folds(df, "id", "y", 5).toPandas()
    for y, part in out.groupby("y"):
        c = len(part)
        sizes = part.groupby("fold").size().reindex(range(5), fill_value=0).tolist()
        assert sizes == [math.ceil(c / 5)] * (c % 5) + [c // 5] * (5 - c % 5)
        ordered = part.sort_values("id")["fold"].tolist()
        assert ordered == sorted(ordered)


def test_null_stratum_keeps_its_rows(spark):
    df = spark.createDataFrame([(i, None if i % 5 == 0 else i % 2) for i in range(40)], "id long, y int")
    out = exact_split(df, ["id"], 3, 0.25, strata_col="y")
    assert out.count() == 40
    assert out.where("split = 'test'").count() == 10


def test_images_are_ranked_by_several_tasks_with_the_same_split(spark):
    images = spark.range(20_000).withColumnRenamed("id", "glyph_id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        split = split_glyphs(images)
        sizes = [r["count"] for r in split.groupBy(F.spark_partition_id()).agg(F.count("*").alias("count"), F.max("split")).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == 20_000 and max(sizes) < 16_000
    ranked_at_once = exact_split(images, ["glyph_id"], SPLIT_SEED, TEST_FRACTION)
    assert {tuple(r) for r in split.collect()} == {tuple(r) for r in ranked_at_once.collect()}
