"""Connected components and minimum spanning forests of an edge table.

Both let every component pick one neighbour per round; components that picked each other become one, which at least
halves their number. So even a long chain takes few rounds, and each round only keeps the edges between different
components. Every round is checkpointed, so lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed


def min_label_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(v, label): label = smallest vertex id in v's component.

    ``vertices`` has a column ``v`` (long); ``edges`` has ``src`` and ``dst`` (undirected), both among the vertices."""
    left = checkpointed(edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).where("a <> b").distinct())
    names = checkpointed(vertices.select("v", F.col("v").alias("name")).distinct())
    while not left.isEmpty():
        ends = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        root = _roots(checkpointed(ends.groupBy("a").agg(F.min("b").alias("b"))))
        names = checkpointed(names.join(root.select(F.col("a").alias("name"), "b"), "name", "left")
                             .select("v", F.coalesce("b", "name").alias("name")))
        left = checkpointed(_between_roots(left, root).select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
                            .distinct())
    return names.join(names.groupBy("name").agg(F.min("v").alias("label")), "name").select("v", "label")


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """The rows of ``edges`` (``src, dst, weight``) that form its minimum spanning forest; equal weights are taken in
    the order of ``src, dst``.

    In every round each component picks its shortest edge to another one, and components that picked each other
    become one, which at least halves their number."""
    left = checkpointed(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.struct("weight", "src", "dst").alias("edge"))
                        .where("a <> b"))
    forest = left.select("edge").limit(0)
    while not left.isEmpty():
        ends = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b"), "edge"))
        picked = checkpointed(ends.groupBy("a").agg(F.min(F.struct("edge", "b")).alias("pick")).select("a", "pick.*"))
        forest = forest.unionByName(picked.select("edge").distinct())
        root = _roots(picked.select("a", "b"))
        left = checkpointed(_between_roots(left, root).groupBy(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
                            .agg(F.min("edge").alias("edge")))
    return forest.distinct().select("edge.src", "edge.dst", "edge.weight")


def _roots(picked: DataFrame) -> DataFrame:
    """``a, b``: the root b that each component a ends up in, if a picked its neighbour b in ``picked``."""
    # Picks form trees whose only circle is a pair that picked each other; its smaller one becomes the root.
    root = _followed(picked, lambda: F.when(F.col("next") == F.col("a"), F.least("a", "b")).otherwise(F.col("b")))
    while True:
        further = _followed(root, lambda: F.col("next"))
        if further.exceptAll(root).isEmpty():
            return root
        root = further


def _between_roots(edges: DataFrame, root: DataFrame) -> DataFrame:
    """The edges whose ends ``a, b`` have different roots, with these as ``root_a, root_b``."""
    for end in "ab":
        edges = edges.join(root.select(F.col("a").alias(end), F.col("b").alias(f"root_{end}")), end)
    return edges.where("root_a <> root_b")


def _followed(parents: DataFrame, parent) -> DataFrame:
    """``a, b`` with a new parent b, computed by ``parent`` from a, b and ``next``, the parent of b."""
    after = parents.select(F.col("a").alias("b"), F.col("b").alias("next"))
    return checkpointed(parents.join(after, "b").select("a", parent().alias("b")))
