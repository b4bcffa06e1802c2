"""Exact DBSCAN for two-dimensional points, as grid joins.

* Repeated coordinates collapse into one weighted point first (they are separate points for the counts).
* The plane is cut into square cells of side eps / sqrt(2): any two points of one cell are within eps.
  A cell holding at least ``min_samples`` points therefore makes all of them core points, connected to
  each other, without comparing any pair inside it.
* Points of the other (sparse) cells count their neighbours with an equi-join on the 5 x 5 block of
  surrounding cells and an exact distance filter.
* Two neighbouring dense cells are connected if their closest points are within eps; the search for these stops as
  soon as that is clear (``quarry.operators.proximity``), so it takes little longer for fuller cells.
* Core points within eps of each other are joined into clusters (``min_label_components``); clusters are
  numbered by their smallest core id; a border point joins the lowest-numbered cluster among the core
  points within eps of it; everything else is noise (-1).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import min_label_components
from quarry.operators.proximity import closest_points, neighbouring_cells
from quarry.operators.splits import rank_within
from quarry.session import checkpointed

REACH = 2  # cells of side eps/sqrt(2) that a distance of eps can cross in each direction


def _offsets():
    return F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                     for dx in range(-REACH, REACH + 1) for dy in range(-REACH, REACH + 1)])


def dbscan(points: DataFrame, eps: float, min_samples: int, id_col: str = "id",
           x_col: str = "x", y_col: str = "y") -> DataFrame:
    """(id, cluster, is_core) for every input point."""
    side = eps / math.sqrt(2.0)
    eps2 = eps * eps
    pts = points.select(F.col(id_col).alias("id"), F.col(x_col).cast("double").alias("x"),
                        F.col(y_col).cast("double").alias("y"))
    coords = (pts.groupBy("x", "y").agg(F.count(F.lit(1)).alias("m"), F.min("id").alias("cid"))
              .withColumn("cx", F.floor(F.col("x") / side).cast("long"))
              .withColumn("cy", F.floor(F.col("y") / side).cast("long")))
    cells = coords.groupBy("cx", "cy").agg(F.sum("m").alias("cell_n"), F.min("cid").alias("cell_rep"))
    # Intermediate tables are checkpointed: they are reused by several joins below, and cutting their
    # lineage keeps each plan small (and a lost executor recomputes one step, not the whole chain).
    coords = checkpointed(coords.join(cells, ["cx", "cy"]).withColumn("dense", F.col("cell_n") >= min_samples))

    other = coords.select(F.col("cid").alias("cid2"), F.col("x").alias("x2"), F.col("y").alias("y2"),
                          F.col("m").alias("m2"), F.col("cx").alias("ncx"), F.col("cy").alias("ncy"))
    dist2 = (F.col("x") - F.col("x2")) * (F.col("x") - F.col("x2")) + \
            (F.col("y") - F.col("y2")) * (F.col("y") - F.col("y2"))

    def near(left: DataFrame) -> DataFrame:
        probe = left.select("cid", "x", "y", "cx", "cy", F.explode(_offsets()).alias("o")).select(
            "cid", "x", "y", (F.col("cx") + F.col("o.dx")).alias("ncx"), (F.col("cy") + F.col("o.dy")).alias("ncy"))
        return (probe.join(other, ["ncx", "ncy"])
                .where((F.col("cid") != F.col("cid2")) & (dist2 <= F.lit(eps2))))

    sparse = coords.where(~F.col("dense"))
    sparse_pairs = checkpointed(near(sparse).select("cid", "cid2", "m2"))
    counts = (sparse.select("cid", "m").join(
        sparse_pairs.groupBy("cid").agg(F.sum("m2").alias("_nb")), "cid", "left")
        .select("cid", (F.col("m") + F.coalesce("_nb", F.lit(0))).alias("n_near")))
    core_flags = (coords.select("cid", "dense", "cell_rep")
                  .join(counts, "cid", "left")
                  .select("cid", "cell_rep", "dense",
                          (F.col("dense") | (F.col("n_near") >= min_samples)).alias("core")))
    core_flags = checkpointed(core_flags)
    cores = core_flags.where("core")

    # The core points of a dense cell are one vertex, named by its smallest id. Edges lead between sparse core points and
    # their neighbours, and between dense cells whose closest points are within eps.
    vertex = cores.select("cid", F.when(F.col("dense"), F.col("cell_rep")).otherwise(F.col("cid")).alias("v"))
    sparse_core_pairs = (sparse_pairs.join(cores.select("cid"), "cid", "left_semi")
                         .join(vertex.select(F.col("cid").alias("cid2"), F.col("v").alias("dst")), "cid2")
                         .select(F.col("cid").alias("src"), "dst"))
    dense_cells = coords.where("dense").select("cx", "cy", F.col("cell_rep").alias("root")).distinct()
    neighbours = neighbouring_cells(dense_cells, eps, eps).select(F.col("root_a").alias("a"), F.col("root_b").alias("b"), "root_a", "root_b")
    dense_pairs = (closest_points(coords.where("dense").select(F.col("cell_rep").alias("root"), F.col("cid").alias("id"), "x", "y"),
                                  neighbours, eps, any_within_reach=True)
                   .select(F.col("a").alias("src"), F.col("b").alias("dst")))
    comps = checkpointed(min_label_components(vertex.select("v"), sparse_core_pairs.unionByName(dense_pairs)))

    labels = comps.select("label").distinct()
    numbered = rank_within(labels, F.col("label"), ["label"]).select(
        "label", F.col("_rank").cast("int").alias("cluster"))
    core_cluster = checkpointed(vertex.join(comps, "v").join(numbered, "label").select("cid", "cluster"))

    border = (sparse_pairs.join(core_flags.where(~F.col("core")).select("cid"), "cid", "left_semi")
              .join(core_cluster.select(F.col("cid").alias("cid2"), F.col("cluster").alias("c2")), "cid2")
              .groupBy("cid").agg(F.min("c2").alias("cluster")))
    coord_cluster = (core_flags.select("cid", "core")
                     .join(core_cluster, "cid", "left")
                     .join(border.withColumnRenamed("cluster", "_b"), "cid", "left")
                     .select("cid", "core", F.coalesce("cluster", "_b", F.lit(-1)).alias("cluster")))
    per_coord = coords.select("x", "y", "cid").join(coord_cluster, "cid")
    return (pts.join(per_coord, ["x", "y"])
            .select("id", F.col("cluster").cast("int").alias("cluster"), F.col("core").alias("is_core")))
