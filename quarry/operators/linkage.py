"""Exact single-linkage clustering of points in the plane, cut at a number of clusters.

Clusters at a radius are the connected components of all points within that radius of each other. Points of one
square cell whose diagonal is the radius are always connected, so components are found between cells. The radius
shrinks from the whole extent until there are at least as many components as clusters wanted. Components a little
too small are then merged along the shortest edges of the minimum spanning tree between them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.graph import min_label_components, minimum_spanning_forest
from quarry.operators.proximity import closest_points, in_cells, neighbouring_cells
from quarry.session import checkpointed

SHRINK = 4


def _components(coords: DataFrame, radius: float) -> tuple[DataFrame, DataFrame]:
    """Points in cells of diagonal ``radius``, and the component of each cell: ``root, label``."""
    points = checkpointed(in_cells(coords, radius))
    cells = points.select("cx", "cy", "root").distinct()
    pairs = neighbouring_cells(cells, radius, radius).select(F.col("root_a").alias("a"), F.col("root_b").alias("b"), "root_a", "root_b")
    links = closest_points(points, pairs, radius, any_within_reach=True)
    found = min_label_components(cells.select(F.col("root").alias("v")), links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return points, found.withColumnRenamed("v", "root")


def single_linkage(points: DataFrame, clusters: int, id_col: str = "id", x_col: str = "x", y_col: str = "y") -> DataFrame:
    """``id, cluster`` for every point: single-linkage clusters numbered from 0 by their smallest id.

    There are exactly ``clusters`` of them, or one per point if there are fewer points. Equal distances are taken
    in the order of their points' ids. Repeated coordinates are separate points at distance 0."""
    rows = points.select(F.col(id_col).alias("id"), F.col(x_col).cast("double").alias("x"), F.col(y_col).cast("double").alias("y"))
    coords = checkpointed(rows.groupBy("x", "y").agg(F.min("id").alias("id")))
    n, *ends = coords.agg(F.count("*"), F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if n <= clusters:
        # Each coordinate is a cluster; some of the repeated points make up the number.
        rest = rows.join(coords.select("id"), "id", "left_anti").orderBy("id").limit(clusters - n).select("id", F.col("id").alias("own"))
        label = (rows.join(coords.withColumnRenamed("id", "label"), ["x", "y"]).join(F.broadcast(rest), "id", "left")
                 .select("id", F.coalesce("own", "label").alias("label")))
        return _numbered(label)
    radius = math.hypot(ends[1] - ends[0], ends[3] - ends[2])
    n_found = 0
    while n_found < clusters:
        radius /= SHRINK
        cells, labels = _components(coords, radius)
        n_found = labels.select("label").distinct().count()
    if n_found > clusters:
        merged = _merged(cells, labels, radius, n_found - clusters)
        labels = labels.join(merged, "label").select("root", F.col("merged").alias("label"))
    label = cells.select("x", "y", "root").join(labels, "root").select("x", "y", "label")
    return _numbered(rows.join(label, ["x", "y"]).select("id", "label"))


def _merged(points: DataFrame, labels: DataFrame, radius: float, merges: int) -> DataFrame:
    """``label, merged`` after joining components along the ``merges`` shortest edges of their spanning tree.

    Fewer components than clusters are left at the next larger radius, so these edges are no longer than that."""
    cells = points.select("cx", "cy", "root").distinct()
    side = lambda s: labels.select(F.col("root").alias(f"root_{s}"), F.col("label").alias(f"label_{s}"))
    pairs = (neighbouring_cells(cells, radius, SHRINK * radius).join(side("a"), "root_a").join(side("b"), "root_b")
             .where("label_a <> label_b"))
    ordered = pairs.select(F.least("label_a", "label_b").alias("a"), F.greatest("label_a", "label_b").alias("b"), "root_a", "root_b")
    edges = closest_points(points, ordered, SHRINK * radius)
    tree = minimum_spanning_forest(edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.col("distance2").alias("weight")))
    shortest = tree.orderBy("weight", "src", "dst").limit(merges)
    return min_label_components(labels.select(F.col("label").alias("v")), shortest).select(
        F.col("v").alias("label"), F.col("label").alias("merged"))


def _numbered(labelled: DataFrame) -> DataFrame:
    """Number the labels by their smallest id; there is one row per cluster to number."""
    firsts = labelled.groupBy("label").agg(F.min("id").alias("first"))
    numbers = firsts.select("label", (F.row_number().over(Window.orderBy("first")) - 1).alias("cluster"))
    return labelled.join(numbers, "label").select("id", F.col("cluster").cast("int").alias("cluster"))
