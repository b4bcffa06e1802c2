"""Connected components of a table of links, by alternating large-star and small-star steps.

Each step re-hangs vertices onto the smallest neighbour they know; the links shrink to one star per component
in a number of steps that grows with the logarithm of the longest chain. Links stay in Spark tables
throughout: each step is one grouped minimum and one join, and is checkpointed, so lost executors cost one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed


def _rehang(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang each vertex's neighbours (all, or only the larger ones) onto its smallest neighbour."""
    if larger_only:  # large star: both directions
        seen = links.select(F.inline(F.array(F.struct(F.col("a").alias("v"), F.col("b").alias("n")),
                                             F.struct(F.col("b").alias("v"), F.col("a").alias("n")))))
    else:  # small star: from the larger end only
        seen = links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("n"))
    smallest = seen.groupBy("v").agg(F.min("n").alias("m")).select("v", F.least("v", "m").alias("m"))
    hung = seen.join(smallest, "v")
    if larger_only:
        out = hung.where(F.col("n") > F.col("v")).select(F.col("n").alias("a"), F.col("m").alias("b"))
    else:
        own = smallest.select(F.col("v").alias("a"), F.col("m").alias("b"))
        out = hung.select(F.col("n").alias("a"), F.col("m").alias("b")).unionByName(own)
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``vertex, component`` for every vertex of ``links`` (columns a, b); the component is its smallest vertex."""
    current = checkpointed(links.select("a", "b"))
    before = None
    while True:
        current = checkpointed(_rehang(_rehang(current, larger_only=True), larger_only=False))
        # Both steps leave a forest of stars unchanged, and any other set of links with another sum.
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (current.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
            .unionByName(current.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()))
