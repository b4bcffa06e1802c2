"""Closest points between groups of points in the plane, without comparing all of them.

Each group is a box around its points. The distance of two groups lies between that of their boxes' nearest sides
and that of their farthest corners. Box pairs that cannot hold the closest points are dropped; the boxes of the
others are cut into 4 x 4 smaller ones, until they hold a few points each. Only these are compared one by one, so two
dense groups cost about as much as the border between them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed

CUTS = 4
FEW = 32  # points of a box that are compared one by one
# Cells are a little smaller than their diagonal allows, so that rounding cannot part two of their points.
SAFE = 1 - 1e-9


def squared_distance(x1, y1, x2, y2) -> Column:
    dx, dy = F.col(x1) - F.col(x2), F.col(y1) - F.col(y2)
    return dx * dx + dy * dy


def in_cells(coords: DataFrame, diagonal: float) -> DataFrame:
    """Adds ``cx, cy``, the square cell of each row (``id, x, y``), and ``root``, the smallest id in that cell."""
    side = diagonal / math.sqrt(2) * SAFE
    placed = coords.select("id", "x", "y", F.floor(F.col("x") / side).alias("cx"), F.floor(F.col("y") / side).alias("cy"))
    return placed.join(placed.groupBy("cx", "cy").agg(F.min("id").alias("root")), ["cx", "cy"])


def neighbouring_cells(cells: DataFrame, diagonal: float, reach: float) -> DataFrame:
    """``root_a, root_b``: each two cells (``cx, cy, root``) that can hold points within ``reach``, once."""
    steps = math.ceil(reach / (diagonal / math.sqrt(2) * SAFE))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in range(steps + 1) for dy in range(-steps, steps + 1) if (dx, dy) > (0, 0)])
    near = (cells.select(F.col("root").alias("root_a"), "cx", "cy", F.inline(offsets))
            .select("root_a", (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy")))
    return near.join(cells.select("cx", "cy", F.col("root").alias("root_b")), ["cx", "cy"]).select("root_a", "root_b")


def _boxes(points: DataFrame, side: str) -> DataFrame:
    """Extent of each box, its columns named for one side of a pair."""
    return points.groupBy(F.col("root").alias(f"root_{side}"), F.col("part").alias(f"part_{side}")).agg(
        F.count("*").alias(f"n_{side}"), F.min("x").alias(f"x0_{side}"), F.max("x").alias(f"x1_{side}"),
        F.min("y").alias(f"y0_{side}"), F.max("y").alias(f"y1_{side}"))


def _measured(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Adds the least and the largest squared distance that points of a pair of boxes can have."""
    both = (pairs.join(_boxes(points, "a"), ["root_a", "part_a"]).join(_boxes(points, "b"), ["root_b", "part_b"]))
    gap = lambda c: F.greatest(F.lit(0.0), F.col(f"{c}0_b") - F.col(f"{c}1_a"), F.col(f"{c}0_a") - F.col(f"{c}1_b"))
    span = lambda c: F.greatest(F.col(f"{c}1_b") - F.col(f"{c}0_a"), F.col(f"{c}1_a") - F.col(f"{c}0_b"))
    return both.select(*pairs.columns, "n_a", "n_b", (gap("x") * gap("x") + gap("y") * gap("y")).alias("least"),
                       (span("x") * span("x") + span("y") * span("y")).alias("most"))


def _cut(points: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cut the boxes with more than a few points; pairs of boxes become pairs of their parts."""
    used = pairs.select(F.inline(F.array(F.struct(F.col("root_a").alias("root"), F.col("part_a").alias("part"), F.col("n_a").alias("n")),
                                         F.struct(F.col("root_b").alias("root"), F.col("part_b").alias("part"), F.col("n_b").alias("n"))))).distinct()
    extent = points.groupBy("root", "part").agg(*[f(c).alias(f"{c}{i}") for c in ("x", "y") for i, f in enumerate((F.min, F.max))])
    place = lambda c: F.when(F.col(f"{c}1") > F.col(f"{c}0"), F.least(F.lit(CUTS - 1), F.floor(
        (F.col(c) - F.col(f"{c}0")) / (F.col(f"{c}1") - F.col(f"{c}0")) * CUTS))).otherwise(0)
    inner = F.concat("part", F.lower(F.hex((place("x") * CUTS + place("y")).cast("long"))))
    cut = checkpointed(points.join(used, ["root", "part"]).join(extent, ["root", "part"])
                       .select("root", "part", F.when(F.col("n") > FEW, inner).otherwise(F.col("part")).alias("inner"), "id", "x", "y"))
    parts = cut.select("root", "part", "inner").distinct()
    for side in "ab":
        names = parts.select(F.col("root").alias(f"root_{side}"), F.col("part").alias(f"part_{side}"), F.col("inner").alias(f"inner_{side}"))
        pairs = pairs.join(names, [f"root_{side}", f"part_{side}"])
    pairs = pairs.select("a", "b", "root_a", F.col("inner_a").alias("part_a"), "root_b", F.col("inner_b").alias("part_b"))
    return cut.select("root", F.col("inner").alias("part"), "id", "x", "y"), pairs


def closest_points(points: DataFrame, pairs: DataFrame, reach: float, any_within_reach: bool = False) -> DataFrame:
    """The closest two points for each pair of labels ``a, b`` that has some within ``reach``.

    ``points`` has ``root, id, x, y``, where ``root`` names the group of a point, and each coordinate at most once
    in a group. ``pairs`` has ``a, b, root_a, root_b``: groups to compare; several pairs of groups may carry the same
    labels. Returns ``a, b, distance2, id_a, id_b``; ties go to the smaller ids. With ``any_within_reach`` it
    returns only ``a, b`` of the pairs that have points within reach, and stops looking at a pair once that is clear."""
    reach2 = F.lit(reach * reach)
    points = points.select("root", F.lit("").alias("part"), "id", "x", "y")
    pairs = pairs.select("a", "b", "root_a", F.lit("").alias("part_a"), "root_b", F.lit("").alias("part_b"))
    found = []
    while True:
        near = checkpointed(_measured(pairs, points).where(F.col("least") <= reach2))
        best = near.groupBy("a", "b").agg(F.min("most").alias("best"))
        if any_within_reach:
            found.append(best.where(F.col("best") <= reach2).select("a", "b"))
            near = near.join(found[-1], ["a", "b"], "left_anti")
        else:
            near = near.join(best, ["a", "b"]).where(F.col("least") <= F.col("best")).drop("best")
        if near.where((F.col("n_a") > FEW) | (F.col("n_b") > FEW)).isEmpty():
            break
        points, pairs = _cut(points, near)
    one = lambda s: points.select(F.col("root").alias(f"root_{s}"), F.col("part").alias(f"part_{s}"), F.col("id").alias(f"id_{s}"),
                                  F.col("x").alias(f"x_{s}"), F.col("y").alias(f"y_{s}"))
    compared = (near.join(one("a"), ["root_a", "part_a"]).join(one("b"), ["root_b", "part_b"])
                .withColumn("distance2", squared_distance("x_a", "y_a", "x_b", "y_b")).where(F.col("distance2") <= reach2))
    if any_within_reach:
        for some in found:
            compared = compared.select("a", "b").unionByName(some)
        return compared.distinct()
    return (compared.groupBy("a", "b").agg(F.min(F.struct("distance2", "id_a", "id_b")).alias("closest"))
            .select("a", "b", "closest.*"))
