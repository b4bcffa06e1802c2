"""Single linkage, spanning forests and closest points against brute force; dense groups are not compared pairwise."""

import itertools
import random
import time

import numpy as np
import pytest

from conftest import data_dir
from quarry.operators import graph
from quarry.operators.dbscan import dbscan
from quarry.operators.graph import minimum_spanning_forest
from quarry.operators.linkage import single_linkage
from quarry.operators.proximity import closest_points
from quarry.plans.clustering import single_linkage as passenger_linkage
from quarry.session import checkpointed


def _tree_edges(x):
    """Edges (distance, i, j) of a minimum spanning tree, one point at a time."""
    n = len(x)
    best, parent, inside, edges = np.full(n, np.inf), np.zeros(n, int), np.zeros(n, bool), []
    at = 0
    for _ in range(n - 1):
        inside[at] = True
        d = np.sqrt(((x - x[at]) ** 2).sum(axis=1))
        closer = ~inside & (d < best)
        best[closer], parent[closer] = d[closer], at
        at = int(np.argmin(np.where(inside, np.inf, best)))
        edges.append((best[at], int(parent[at]), at))
    return edges


def _check(x, labels, clusters):
    """Exactly so many clusters, and none closer to another than its own longest connecting edge."""
    names = np.unique(labels)
    assert len(names) == min(clusters, len(x))
    longest = max([e[0] for c in names if (labels == c).sum() > 1 for e in _tree_edges(x[labels == c])], default=0.0)
    across = [e[0] for e in _tree_edges(x) if labels[e[1]] != labels[e[2]]]
    assert min(across, default=np.inf) >= longest - 1e-9


@pytest.mark.parametrize("kind", ["blobs", "lattice", "repeats", "few"])
def test_partition_is_single_linkage(spark, kind):
    rng = np.random.default_rng(4)
    x = {"blobs": np.vstack([rng.normal(c, 1, (60, 2)) for c in ((0, 0), (9, 0), (0, 30), (55, 5))] + [[[400.0, 3.0]]]),
         "lattice": np.array(list(itertools.product(range(7), range(6))), dtype=float),
         "repeats": np.array([[1.0, 1.0]] * 6 + [[2.0, 5.0]] * 3), "few": np.array([[0.0, 0.0], [3.0, 4.0]])}[kind]
    rows = [(i * 3 + 1, float(a), float(b)) for i, (a, b) in enumerate(x)]
    found = {r["id"]: r["cluster"] for r in single_linkage(spark.createDataFrame(rows, "id long, x double, y double"), 5).collect()}
    labels = np.array([found[r[0]] for r in rows])
    _check(x, labels, 5)
    firsts = [int(np.flatnonzero(labels == c)[0]) for c in range(labels.max() + 1)]
    assert firsts == sorted(firsts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_passenger_clusters(spark, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/passengers.parquet").where("age is not null and fare is not null").collect()
    found = {r["passenger_id"]: r["cluster"] for r in passenger_linkage(spark, data_dir(folder)).collect()}
    assert set(found) == {r["passenger_id"] for r in rows}
    _check(np.array([(r["age"], r["fare"]) for r in rows], dtype=float), np.array([found[r["passenger_id"]] for r in rows]), 5)


def test_closest_points_equal_brute_force(spark):
    rng = random.Random(5)
    groups = {g: {(round(rng.uniform(g, g + 1.5), 3), round(rng.uniform(0, 2), 3)) for _ in range(rng.choice([1, 40, 150]))} for g in range(6)}
    ids = {p: i for i, p in enumerate(sorted({(g, *p) for g, ps in groups.items() for p in ps}))}
    points = spark.createDataFrame([(g, i, x, y) for (g, x, y), i in ids.items()], "root long, id long, x double, y double")
    names = [(a, b, a, b) for a in groups for b in groups if a < b]
    pairs = spark.createDataFrame(names, "a long, b long, root_a long, root_b long")
    want = {}
    for a, b, *_ in names:
        d, i, j = min(((p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2, ids[a, *p], ids[b, *q]) for p in groups[a] for q in groups[b])
        if d <= 1.2 ** 2:
            want[a, b] = (d, i, j)
    assert {(r["a"], r["b"]): (r["distance2"], r["id_a"], r["id_b"]) for r in closest_points(points, pairs, 1.2).collect()} == want
    assert {tuple(r) for r in closest_points(points, pairs, 1.2, any_within_reach=True).collect()} == set(want)


def test_dense_groups_are_fast(spark):
    """Ten thousand million pairs of points lie between these two groups."""
    points = spark.range(200_000).selectExpr("id div 100000 as root", "id", "rand(1) + 1.001 * (id div 100000) as x", "rand(2) as y")
    pairs = spark.createDataFrame([(0, 1, 0, 1)], "a long, b long, root_a long, root_b long")
    start = time.time()
    assert closest_points(points, pairs, 0.5, any_within_reach=True).count() == 1
    assert closest_points(points, pairs, 0.5).first()["distance2"] < 0.01 ** 2
    assert time.time() - start < 60


def test_spanning_forest_equals_kruskal(spark):
    rng = random.Random(6)
    edges = {(rng.randrange(60), rng.randrange(60)): rng.randrange(9) for _ in range(150)}
    root = {v: v for v in range(60)}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    want = set()
    for (a, b), w in sorted(edges.items(), key=lambda e: (e[1], e[0])):
        if find(a) != find(b):
            root[find(a)] = find(b)
            want.add((a, b, w))
    found = minimum_spanning_forest(spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()], "src long, dst long, weight long"))
    assert {tuple(r) for r in found.collect()} == want


def test_density_clusters_of_dense_neighbours_are_fast(spark):
    """Two neighbouring cells of 100,000 points each that touch, and two that are a little too far apart."""
    def two(gap, first, y):
        return spark.range(first, first + 200_000).selectExpr(
            "id", f"0.2 * rand({first}) + (0.2 + {gap}) * (id % 2) as x", f"{y} + 0.2 * rand({first + 1}) as y")

    start = time.time()
    found = dbscan(two(0.05, 0, 0.0).unionByName(two(0.6, 200_000, 9.0)), 0.5, 4)
    groups = {tuple(r) for r in found.selectExpr("id >= 200000 as far", "id % 2 as side", "cluster").distinct().collect()}
    assert groups == {(False, 0, 0), (False, 1, 0), (True, 0, 1), (True, 1, 2)}
    assert time.time() - start < 120


def test_components_of_a_chain_take_few_rounds(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(graph, "checkpointed", lambda df: steps.append(1) or checkpointed(df))
    # The smallest vertex is at one end, the next smallest at the other, so its label has to pass the whole chain.
    edges = spark.range(1, 80).selectExpr("id AS src", "id + 1 AS dst").union(spark.sql("SELECT 0L, 80L"))
    found = graph.min_label_components(spark.range(90).withColumnRenamed("id", "v"), edges).collect()
    assert {r["v"]: r["label"] for r in found} == {v: 0 if v <= 80 else v for v in range(90)}
    assert len(steps) < 40
