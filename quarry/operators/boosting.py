"""Second-order gradient boosting for binary labels (logistic loss), with histograms built on executors.

Each feature is cut into at most ``max_bins`` quantile bins fitted once on the training rows (Spark's
``percentile_approx``), and rows are binned once. A tree is grown level by level: one Spark pass per level has
every task route its rows through the current tree, compute each row's gradient g = p - y and Hessian
h = p (1 - p) from its running margin, and return per-(node, feature, bin) sums of g and h. The margin of a row
is stored with it and brought up to date every few trees, so a pass costs the same for the last tree as for the
first. The driver adds the
partial histograms (nodes x features x bins numbers), picks for every node the split with the largest
gain G_L^2/(H_L+lambda) + G_R^2/(H_R+lambda) - G^2/(H+lambda), and after the last level sets each leaf
to -G/(H + lambda) (Chen and Guestrin, 2016). Only the trees live on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed

TREES_PER_MARGIN_UPDATE = 10


@dataclass
class Tree:
    depth: int
    # Per internal node id (heap numbering: children of k are 2k+1 and 2k+2): (feature, bin threshold).
    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    leaves: dict[int, float] = field(default_factory=dict)

    def leaf_of(self, bins: np.ndarray) -> np.ndarray:
        node = np.zeros(len(bins), dtype=np.int64)
        for _ in range(self.depth):
            nxt = node.copy()
            for k, (f, b) in self.splits.items():
                at = node == k
                left = bins[:, f] <= b
                nxt[at & left] = 2 * k + 1
                nxt[at & ~left] = 2 * k + 2
            node = nxt
        return node

    def value(self, bins: np.ndarray) -> np.ndarray:
        leaf = self.leaf_of(bins)
        out = np.zeros(len(bins))
        for k, v in self.leaves.items():
            out[leaf == k] = v
        return out


@dataclass
class BoostedModel:
    base_margin: float
    learning_rate: float
    trees: list[Tree]
    edges: list[np.ndarray]

    def margins(self, bins: np.ndarray) -> np.ndarray:
        return np.full(len(bins), self.base_margin) + self.added_by(self.trees, bins)

    def added_by(self, trees: list[Tree], bins: np.ndarray) -> np.ndarray:
        return self.learning_rate * sum((t.value(bins) for t in trees), np.zeros(len(bins)))


def fit_bin_edges(df: DataFrame, features: Sequence[str], max_bins: int) -> list[np.ndarray]:
    """Interior cut points per feature from approximate quantiles of the training rows."""
    probs = [i / max_bins for i in range(1, max_bins)]
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, 10_000).alias(c)
                   for c in features]).first()
    return [np.unique(np.array(row[c] or [], dtype=float)) for c in features]


def _bins(pdf: pd.DataFrame, features: Sequence[str], edges: list[np.ndarray]) -> np.ndarray:
    cols = [np.searchsorted(edges[i], pdf[c].to_numpy(dtype=float), side="left")
            for i, c in enumerate(features)]
    return np.stack(cols, axis=1) if cols else np.zeros((len(pdf), 0), dtype=np.int64)


def fit_newton_boosting(df: DataFrame, features: Sequence[str], label: str, n_trees: int,
                        learning_rate: float, max_depth: int, reg_lambda: float = 1.0,
                        max_bins: int = 32) -> BoostedModel:
    spark = df.sparkSession
    features = list(features)
    edges = fit_bin_edges(df, features, max_bins)
    nb = max_bins
    model = BoostedModel(0.0, learning_rate, [], edges)
    n_feat = len(features)
    bin_cols = [f"b{i}" for i in range(n_feat)]
    schema = ", ".join([f"{c} int" for c in bin_cols] + ["y double", "margin double"])

    def binned(batches):
        for pdf in batches:
            out = pd.DataFrame(_bins(pdf, features, edges).astype(np.int32), columns=bin_cols)
            yield out.assign(y=pdf["y"].to_numpy(), margin=model.base_margin)

    data = df.select(*features, F.col(label).cast("double").alias("y")).mapInPandas(binned, schema).cache()
    recent: list[Tree] = []  # trees not yet in the stored margins

    for _ in range(n_trees):
        if len(recent) == TREES_PER_MARGIN_UPDATE:
            def updated(batches, trees=tuple(recent)):
                for pdf in batches:
                    yield pdf.assign(margin=pdf["margin"] + model.added_by(trees, pdf[bin_cols].to_numpy()))

            older, data = data, checkpointed(data.mapInPandas(updated, schema)).cache()
            older.unpersist()
            recent = []
        tree = Tree(max_depth)
        for level in range(max_depth + 1):
            bc = spark.sparkContext.broadcast((recent, tree, level))

            def task(batches):
                newest, tr, lvl = bc.value
                nodes = 2 ** lvl
                hist = np.zeros((nodes, n_feat, nb, 2))
                for pdf in batches:
                    if not len(pdf):
                        continue
                    bins = pdf[bin_cols].to_numpy()
                    margin = pdf["margin"].to_numpy() + model.added_by(newest, bins)
                    p = 1.0 / (1.0 + np.exp(-margin))
                    g, h = p - pdf["y"].to_numpy(), p * (1 - p)
                    node = Tree(lvl, tr.splits).leaf_of(bins)
                    # Rows that already sit in a leaf of an earlier level take no further part.
                    active = node >= nodes - 1
                    local = node[active] - (nodes - 1)
                    for f in range(n_feat):
                        cell = local * nb + bins[active, f]
                        for i, part in enumerate((g[active], h[active])):
                            hist[:, f, :, i] += np.bincount(cell, part, nodes * nb).reshape(nodes, nb)
                yield pd.DataFrame({"h": [hist.tobytes()]})

            parts = data.mapInPandas(task, "h binary").collect()
            bc.unpersist()
            hist = np.zeros((2 ** level, n_feat, nb, 2))
            for r in parts:
                hist += np.frombuffer(r["h"], dtype=np.float64).reshape(hist.shape)
            first = 2 ** level - 1
            for j in range(2 ** level):
                node = first + j
                if level > 0 and (node - 1) // 2 not in tree.splits:
                    continue
                g_tot, h_tot = hist[j, 0, :, 0].sum(), hist[j, 0, :, 1].sum()
                if level == max_depth or h_tot <= 0:
                    tree.leaves[node] = -g_tot / (h_tot + reg_lambda)
                    continue
                best = None
                parent = g_tot ** 2 / (h_tot + reg_lambda)
                for f in range(n_feat):
                    gl = np.cumsum(hist[j, f, :, 0])[:-1]
                    hl = np.cumsum(hist[j, f, :, 1])[:-1]
                    gr, hr = g_tot - gl, h_tot - hl
                    gain = gl ** 2 / (hl + reg_lambda) + gr ** 2 / (hr + reg_lambda) - parent
                    valid = (hl > 0) & (hr > 0)
                    if not valid.any():
                        continue
                    gain = np.where(valid, gain, -np.inf)
                    b = int(np.argmax(gain))
                    if best is None or gain[b] > best[0] + 1e-12:
                        best = (gain[b], f, b)
                if best is None or best[0] <= 0:
                    tree.leaves[node] = -g_tot / (h_tot + reg_lambda)
                    continue
                tree.splits[node] = (best[1], best[2])
                if level == max_depth - 1:
                    # The children are leaves: their sums come from this histogram, no further pass.
                    f, b = best[1], best[2]
                    gl, hl = hist[j, f, : b + 1, 0].sum(), hist[j, f, : b + 1, 1].sum()
                    tree.leaves[2 * node + 1] = -gl / (hl + reg_lambda)
                    tree.leaves[2 * node + 2] = -(g_tot - gl) / (h_tot - hl + reg_lambda)
            if level == max_depth - 1:
                break
            if not any(k >= first for k in tree.splits):
                break
        model.trees.append(tree)
        recent.append(tree)
    data.unpersist()
    return model


def predict_newton(df: DataFrame, model: BoostedModel, features: Sequence[str], keep: Sequence[str],
                   out: str = "prediction") -> DataFrame:
    """``keep`` columns plus the predicted class (probability > 0.5)."""
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(model)
    types = dict(df.dtypes)
    schema = ", ".join([f"{c} {types[c]}" for c in keep] + [f"{out} int"])
    features = list(features)

    def task(batches):
        mdl = bc.value
        for pdf in batches:
            res = pdf[list(keep)].copy()
            if len(pdf):
                res[out] = (mdl.margins(_bins(pdf, features, mdl.edges)) > 0).astype(np.int32)
            else:
                res[out] = pd.Series(dtype=np.int32)
            yield res

    return df.select(*dict.fromkeys([*keep, *features])).mapInPandas(task, schema)
