"""k-means (Lloyd iterations) with any number of runs sharing each pass over the points.

A step needs, per run and cluster, the sum and count of the points nearest to each centroid, plus the
total squared distance. Every task computes these partial sums for its rows with NumPy (Arrow batches)
and returns one small row; the driver adds them. So R runs of k clusters cost one pass per step, and the
driver holds only R x k centroids. Nearest-centroid ties go to the lower index.

Runs to a fixed point take many steps that hardly move the centroids, and only points near the border of two clusters
can change sides in them. So a pass also returns a bounded number of the points nearest to a border, and how far the
centroids may move before any other point can change sides. Until then, steps need no further pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class StepStats:
    sums: list[np.ndarray]      # per run: (k, d) sums of assigned points
    counts: list[np.ndarray]    # per run: (k,) point counts
    cost: np.ndarray            # per run: total squared distance to the assigned centroid
    far: list[np.ndarray]       # per run: up to k points farthest from their centroid, (m, d)
    n: int
    border: list[np.ndarray]    # per run: the points nearest to a border between clusters, (m, d)
    reach: np.ndarray           # per run: how far centroids may move before another point changes sides


# Points near a border that a pass returns for each run, over all tasks, and the fewest that a task returns.
BORDER_POINTS = 100_000
LEAST_BORDER_POINTS = 100


def _to_matrix(pdf: pd.DataFrame, cols: Sequence[str]) -> np.ndarray:
    return pdf[list(cols)].to_numpy(dtype=np.float64)


def two_nearest(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(index of the nearest centroid, its squared distance, that of the second nearest); ties to the lower index."""
    idx, best, second = np.zeros(len(x), dtype=np.int64), np.full(len(x), np.inf), np.full(len(x), np.inf)
    for i, centre in enumerate(c):
        d2 = np.zeros(len(x))
        for column, value in zip(x.T, centre, strict=True):
            d = column - value
            d2 += d * d
        idx[d2 < best] = i
        second = np.minimum(second, np.maximum(best, d2))
        best = np.minimum(best, d2)
    return idx, best, second


def sums_of(x: np.ndarray, idx: np.ndarray, k: int) -> np.ndarray:
    return np.stack([np.bincount(idx, column, k) for column in x.T], axis=1)


def step_stats(points: DataFrame, cols: Sequence[str], centroid_sets: list[np.ndarray], border_points: int = 0) -> StepStats:
    """One pass over the points; each task returns up to ``border_points`` points near a border for each run."""
    spark = points.sparkSession
    bc = spark.sparkContext.broadcast(centroid_sets)
    cols = list(cols)
    dim = len(cols)

    def task(batches):
        sets = bc.value
        sums = [np.zeros_like(c) for c in sets]
        counts = [np.zeros(len(c)) for c in sets]
        cost = np.zeros(len(sets))
        far = [np.zeros((0, dim + 1)) for _ in sets]
        border = [np.zeros((0, dim + 1)) for _ in sets]
        reach = np.full(len(sets), np.inf)
        n = 0
        for pdf in batches:
            if not len(pdf):
                continue
            x = np.asfortranarray(_to_matrix(pdf, cols))
            n += len(x)
            for r, c in enumerate(sets):
                idx, d2, second = two_nearest(x, c)
                sums[r] += sums_of(x, idx, len(c))
                counts[r] += np.bincount(idx, minlength=len(c))
                cost[r] += d2.sum()
                top = np.flatnonzero(d2 > far[r][-1, -1]) if len(far[r]) == len(c) else np.arange(len(x))
                if len(top):
                    cand = np.vstack([far[r], np.column_stack([x[top], d2[top]])])
                    far[r] = cand[np.argsort(-cand[:, -1], kind="stable")[: len(c)]]
                if border_points:
                    # A point keeps its centroid while none moves by half the difference of its two distances.
                    margin = (np.sqrt(second) - np.sqrt(d2)) / 2
                    near = np.flatnonzero(margin < reach[r])
                    cand = np.vstack([border[r], np.column_stack([x[near], margin[near]])])
                    if len(cand) > border_points:
                        cand = cand[np.argpartition(cand[:, -1], border_points)]
                        reach[r] = cand[border_points, -1]
                    border[r] = cand[:border_points]
        far, border = [f.copy() for f in far], [b[:, :-1].copy() for b in border]
        yield pd.DataFrame({"blob": [pickle_dumps((sums, counts, cost, far, n, border, reach))]})

    parts = points.select(*cols).mapInPandas(task, "blob binary").collect()
    bc.unpersist()
    total = None
    for r in parts:
        sums, counts, cost, far, n, border, reach = pickle_loads(r["blob"])
        if total is None:
            total = StepStats(sums, counts, cost, far, n, border, reach)
            continue
        for i in range(len(sums)):
            total.sums[i] += sums[i]
            total.counts[i] += counts[i]
            cand = np.vstack([total.far[i], far[i]])
            total.far[i] = cand[np.argsort(-cand[:, -1], kind="stable")[: len(sums[i])]]
            total.border[i] = np.vstack([total.border[i], border[i]])
        total.reach = np.minimum(total.reach, reach)
        total.cost += cost
        total.n += n
    if total is None:
        k_dims = [c.shape for c in centroid_sets]
        total = StepStats([np.zeros(s) for s in k_dims], [np.zeros(s[0]) for s in k_dims],
                          np.zeros(len(centroid_sets)), [np.zeros((0, dim + 1)) for _ in centroid_sets], 0,
                          [np.zeros((0, dim)) for _ in centroid_sets], np.full(len(centroid_sets), np.inf))
    return total


def pickle_dumps(obj) -> bytes:
    import pickle
    return pickle.dumps(obj, protocol=pickle.HIGHEST_PROTOCOL)


def pickle_loads(data: bytes):
    import pickle
    return pickle.loads(data)


def moved(stats: StepStats, run: int, old: np.ndarray) -> np.ndarray:
    """Means of the assigned points; an empty cluster keeps its centroid."""
    cnt = stats.counts[run]
    new = old.copy()
    filled = cnt > 0
    new[filled] = stats.sums[run][filled] / cnt[filled][:, None]
    return new


def steps_within_reach(stats: StepStats, run: int, start: np.ndarray) -> tuple[np.ndarray, bool]:
    """Lloyd steps from ``start`` for as long as only border points can change sides: (centroids, whether they rest)."""
    x, k = stats.border[run], len(start)
    idx = two_nearest(x, start)[0]
    inner_sums, inner_counts = stats.sums[run] - sums_of(x, idx, k), stats.counts[run] - np.bincount(idx, minlength=k)
    current = start
    # The margin allows for rounding in the distances.
    while current is start or np.sqrt(((current - start) ** 2).sum(axis=1)).max() < stats.reach[run] * (1 - 1e-6) - 1e-9:
        idx = two_nearest(x, current)[0]
        counts = inner_counts + np.bincount(idx, minlength=k)
        if not counts.all():
            break
        new = (inner_sums + sums_of(x, idx, k)) / counts[:, None]
        # A point that changes sides moves a mean by far more than sums differ by rounding.
        if np.allclose(new, current, rtol=1e-13, atol=1e-13):
            return new, True
        current = new
    return current, False


def lloyd_until_cost_stops(points: DataFrame, cols, init: np.ndarray, max_steps: int = 20):
    """Iterate: assign, J_i = mean squared distance; stop when J_i >= J_(i-1) (keeping the centroids
    used in step i), else move the centroids; after ``max_steps`` keep the moved centroids."""
    return lloyd_runs_until_cost_stops(points, cols, [init], max_steps)[0]


def lloyd_runs_until_cost_stops(points: DataFrame, cols, inits: list[np.ndarray], max_steps: int = 20):
    """Several runs of :func:`lloyd_until_cost_stops` sharing each pass; returns final centroids per run."""
    current = [c.copy() for c in inits]
    prev_cost = [None] * len(inits)
    done = [False] * len(inits)
    for _ in range(max_steps):
        active = [i for i, d in enumerate(done) if not d]
        if not active:
            break
        stats = step_stats(points, cols, [current[i] for i in active])
        n = max(stats.n, 1)
        for j, i in enumerate(active):
            cost = stats.cost[j] / n
            if prev_cost[i] is not None and cost >= prev_cost[i]:
                done[i] = True
                continue
            prev_cost[i] = cost
            current[i] = moved(stats, j, current[i])
    return current


def lloyd_to_fixed_point(points: DataFrame, cols, init: np.ndarray, max_steps: int = 10_000) -> np.ndarray:
    """Lloyd iterations until the centroids no longer change (each centroid is then the mean of its
    points and every point is nearest to its own centroid). An empty cluster is re-seeded with the point
    farthest from its centroid, so no cluster stays empty while enough distinct points exist."""
    return lloyd_runs_to_fixed_point(points, cols, [init], max_steps)[0]


def lloyd_runs_to_fixed_point(points: DataFrame, cols, inits: list[np.ndarray],
                              max_steps: int = 10_000) -> list[np.ndarray]:
    """:func:`lloyd_to_fixed_point` for several runs (any k each) sharing every pass over the points."""
    current = [c.copy() for c in inits]
    done = [False] * len(inits)
    border_points = max(LEAST_BORDER_POINTS, BORDER_POINTS // points.rdd.getNumPartitions())
    for _ in range(max_steps):
        active = [i for i, d in enumerate(done) if not d]
        if not active:
            break
        stats = step_stats(points, cols, [current[i] for i in active], border_points)
        for j, i in enumerate(active):
            c = current[i]
            empty = np.where(stats.counts[j] == 0)[0]
            if not len(empty):
                current[i], done[i] = steps_within_reach(stats, j, c)
            else:
                new = moved(stats, j, c)
                far = stats.far[j]
                used = 0
                for e in empty:
                    while used < len(far) and any(np.allclose(far[used, :-1], cc) for cc in new):
                        used += 1
                    if used < len(far):
                        new[e] = far[used, :-1]
                        used += 1
                done[i] = np.array_equal(new, c)
                current[i] = new
    if not all(done):
        raise RuntimeError(f"the centroids still moved after {max_steps} steps")
    return current


def assign_column(cols: Sequence[str], centroids: np.ndarray) -> Column:
    """Index of the nearest centroid as a JVM expression (ties to the lower index)."""
    d2 = []
    for row in centroids:
        expr = None
        for c, v in zip(cols, row):
            term = (F.col(c).cast("double") - F.lit(float(v))) * (F.col(c).cast("double") - F.lit(float(v)))
            expr = term if expr is None else expr + term
        d2.append(expr)
    arr = F.array(*d2)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def seeded_distinct_starts(points: DataFrame, cols: Sequence[str], k: int, seed: int) -> np.ndarray:
    """k distinct points (distinct coordinates) chosen by a seeded hash."""
    distinct = points.select(*cols).distinct()
    key = F.xxhash64(F.lit(seed).cast("long"), F.lit(0), *[F.col(c) for c in cols])
    return np.array([[float(r[c]) for c in cols] for r in distinct.orderBy(key, *cols).limit(k).collect()], dtype=float)


def draw_keys(x: np.ndarray, run_seeds: np.ndarray) -> np.ndarray:
    """A pseudo-random 64-bit key for each run and point; equal points have equal keys."""
    key = np.zeros(len(x), dtype=np.uint64)
    for column in (x + 0.0).T:  # turns -0.0 into 0.0
        key = (key ^ np.ascontiguousarray(column).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    key = (key[None, :] ^ run_seeds[:, None]) * np.uint64(0xBF58476D1CE4E5B9)
    key = (key ^ (key >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return key ^ (key >> np.uint64(31))


def drawn_starts(points: DataFrame, cols: Sequence[str], k: int, runs: int, seed: int) -> list[np.ndarray]:
    """For each run, k distinct points drawn at random: those with the k lowest keys of the run.

    Tasks keep the k lowest keys of every run while they pass over their points once, and these sketches are merged
    the same way, so points are neither copied per run nor made distinct first."""
    cols = list(cols)

    def sketch(batches):
        run_seeds = np.random.default_rng(seed).integers(0, 2**63, runs).astype(np.uint64)
        lowest = [(np.zeros(0, np.uint64), np.zeros((0, len(cols)))) for _ in range(runs)]
        for pdf in batches:
            x = _to_matrix(pdf, cols)
            for start in range(0, len(x), 10_000):
                part = x[start:start + 10_000]
                for run, keys in enumerate(draw_keys(part, run_seeds)):
                    held, at = lowest[run]
                    found = np.flatnonzero(keys < held[-1]) if len(held) == k else np.arange(len(keys))
                    if len(found):
                        merged, first = np.unique(np.r_[held, keys[found]], return_index=True)
                        lowest[run] = merged[:k], np.vstack([at, part[found]])[first[:k]]
        rows = [(run, int(key >> np.uint64(1)), *map(float, p)) for run, (keys, at) in enumerate(lowest) for key, p in zip(keys, at)]
        yield pd.DataFrame(rows, columns=["run", "key", *cols])

    found = points.select(*cols).mapInPandas(sketch, ", ".join(["run int", "key long", *[f"{c} double" for c in cols]])).distinct()
    place = F.row_number().over(Window.partitionBy("run").orderBy("key", *cols))
    starts = [[] for _ in range(runs)]
    for r in found.withColumn("place", place).where(F.col("place") <= k).orderBy("run", "place").collect():
        starts[r["run"]].append([r[c] for c in cols])
    return [np.array(s, dtype=float) for s in starts]
