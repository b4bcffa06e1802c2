"""Near-duplicate embeddings by cosine similarity, found with a forest of random-projection trees.

Each tree cuts the vectors at the median of a random projection, again and again; vectors near a cut go to
both sides. Close vectors share a leaf in at least one of many trees. Leaves are compared exactly, in blocks of
bounded size, and a pair is counted in the first leaf that it shares, so link counts need no table of pairs.

The trees are fitted on a bounded sample; every vector is then put into every tree. Equal vectors are collapsed
to one row with a count before anything is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.session import checkpointed
from quarry.sources.tables import read_table

TREES = 12
# Vectors aimed at per leaf, and the most that are compared with one another at a time.
LEAF_ROWS = 1024
BLOCK_ROWS = 2048
# The trees are fitted on a sample of at most about this many numbers (vectors times dimensions).
FIT_NUMBERS = 2_000_000
# Share of a node's vectors on each side of a cut that go to both sides.
SPILL = 0.05
# A node of the sample is not cut below this many vectors.
_MIN_SAMPLE = 24


def _unit(vectors) -> np.ndarray:
    """Rows of length one, in double precision; shorter vectors are filled up with zeros."""
    width = max((len(v) for v in vectors), default=0)
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _fit_tree(sample: np.ndarray, leaf_rows: float, threshold: float, rng: np.random.Generator, first_leaf: int):
    """Nodes (direction, low, high, left, right), leaves as negative numbers; and the next free leaf number."""
    nodes: list[tuple] = []
    next_leaf = first_leaf

    def grow(rows: np.ndarray) -> int:
        nonlocal next_leaf
        points = sample[rows]
        centre = points.mean(axis=0)
        # Vectors that are all near-duplicates of one another stay together; a cut would only part links.
        tight = len(rows) and (points @ centre).min() >= np.sqrt((1 + threshold) / 2) * np.linalg.norm(centre)
        if len(rows) <= max(leaf_rows, _MIN_SAMPLE) or tight:
            next_leaf += 1
            return -next_leaf
        direction = rng.standard_normal(sample.shape[1])
        heights = points @ direction
        low, middle, high = np.quantile(heights, [0.5 - SPILL, 0.5, 0.5 + SPILL])
        at = len(nodes)
        nodes.append(())
        nodes[at] = (direction, low, high, grow(rows[heights < middle]), grow(rows[heights >= middle]))
        return at

    root = grow(np.arange(len(sample)))
    return (root, nodes), next_leaf


def _leaves(tree, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, leaf): every leaf of the tree that a point belongs to."""
    root, nodes = tree
    rows, leaves, open_nodes = [], [], [(root, np.arange(len(points)))]
    while open_nodes:
        node, here = open_nodes.pop()
        if node < 0:
            rows.append(here)
            leaves.append(np.full(len(here), -node))
        elif len(here):
            direction, low, high, left, right = nodes[node]
            heights = points[here] @ direction
            open_nodes += [(left, here[heights < high]), (right, here[heights >= low])]
    return np.concatenate(rows), np.concatenate(leaves)


def _compare(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links within one leaf, or between two blocks of it, that no earlier leaf has counted."""
    leaf, a, b = int(group["leaf"].iloc[0]), int(group["a"].iloc[0]), int(group["b"].iloc[0])
    group = group.sort_values("rep", ignore_index=True)
    points, block = _unit(group["vector"].tolist()), group["block"].to_numpy()
    linked = points @ points.T >= threshold
    np.fill_diagonal(linked, False)
    if a != b:  # pairs within a block are compared in the block's own group
        linked &= block[:, None] != block[None, :]
    members = np.flatnonzero(linked.any(axis=1))
    linked = linked[np.ix_(members, members)]
    earlier = [[x for x in leaves if x < leaf] for leaves in group["leaves"].iloc[members]]
    columns = {x: i for i, x in enumerate(sorted({x for e in earlier for x in e}))}
    shared = np.zeros((len(members), max(1, len(columns))), dtype=np.float32)
    for i, e in enumerate(earlier):
        shared[i, [columns[x] for x in e]] = 1
    new = linked & (shared @ shared.T == 0)
    copies = group["copies"].to_numpy()[members]
    label = np.arange(len(members))
    while len(members):
        lower = np.minimum(label, np.where(linked, label[None, :], len(label)).min(axis=1))
        if (lower == label).all():
            break
        label = lower
    rep = group["rep"].to_numpy()[members]
    return pd.DataFrame({"rep": rep, "n": new @ copies, "joined": rep[label]})


def embedding_links(vectors: DataFrame, threshold: float = 0.9, trees: int = TREES) -> DataFrame:
    """``rep, n, joined`` from distinct vectors (``rep, vector, copies``): parts of each vector's number of
    links, and the smallest vector it is connected to within a leaf."""
    spark = vectors.sparkSession
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    share = min(1.0, FIT_NUMBERS / max(1, count * (width or 1)))
    drawn = vectors.where(F.pmod(F.xxhash64("rep"), F.lit(1 << 30)) < int(share * (1 << 30))).select("vector").toPandas()
    sample = _unit(drawn["vector"].tolist()) if len(drawn) else np.zeros((0, width or 1))
    forest, next_leaf = [], 0
    for t in range(trees):
        tree, next_leaf = _fit_tree(sample, LEAF_ROWS * share, threshold, np.random.default_rng(t), next_leaf)
        forest.append(tree)
    shared = spark.sparkContext.broadcast((forest, sample.shape[1]))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest, width = shared.value
        for batch in batches:
            points = np.zeros((len(batch), width))
            if len(batch):
                found = _unit(batch["vector"].tolist())[:, :width]
                points[:, :found.shape[1]] = found
            rows, leaves = (np.concatenate(x) for x in zip(*(_leaves(tree, points) for tree in forest), strict=True))
            order = np.lexsort((leaves, rows))
            cuts = np.searchsorted(rows[order], np.arange(1, len(batch)))
            yield batch.assign(leaves=np.split(leaves[order], cuts) if len(batch) else [])

    kind = vectors.schema["rep"].dataType.simpleString()
    placed = checkpointed(vectors.mapInPandas(place, f"rep {kind}, vector array<double>, copies long, leaves array<long>"))
    in_leaf = placed.select("*", F.explode("leaves").alias("leaf"))
    # Leaves of more than a block's rows are compared block against block.
    blocks = (in_leaf.groupBy("leaf").agg(F.count("*").alias("rows"))
              .select("leaf", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("blocks")))
    spread = (in_leaf.join(F.broadcast(blocks), "leaf")  # as many rows as the forest has leaves
              .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumns({"a": F.least("block", "other"), "b": F.greatest("block", "other")}))
    return spread.groupBy("leaf", "a", "b").applyInPandas(
        lambda group: _compare(group, threshold), f"rep {kind}, n long, joined {kind}")


def embedding_duplicates(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                         threshold: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    Vectors link at a cosine of ``threshold`` or more. Vectors that are NULL, empty or zero, or that hold NULL
    or non-finite numbers, link with nothing. Shorter vectors count as filled up with zeros. Repeated rows are
    vectors of their own that link with one another; an empty table gives no rows; other columns are ignored."""
    vector = F.col(vector_column).cast("array<double>")
    usable = (F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = embeddings.select(F.col(id_column).alias("vec_id"), F.when(usable, vector).alias("vector"))
    classes = checkpointed(rows.where("vector is not null").groupBy("vector")
                           .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")).select("rep", "vector", "copies"))
    found = checkpointed(embedding_links(classes, threshold))
    groups = connected_components(found.where("rep <> joined").select(F.col("rep").alias("a"), F.col("joined").alias("b")).distinct())
    results = checkpointed(
        classes.join(found.groupBy("rep").agg(F.sum("n").alias("n")), "rep", "left")
        .join(groups.withColumnRenamed("vertex", "rep"), "rep", "left")
        .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "rep").alias("component_id")))
    return (rows.join(results, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group and whether it is kept for every vector, at a cosine of 0.9."""
    return embedding_duplicates(read_table(spark, data_dir, "embeddings"), threshold=0.9)
