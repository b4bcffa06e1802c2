"""Linear regression from one pass of moments.

For features x (d columns) and target y over m rows, the moments

    n, sum x, sum y, X'X, X'y, y'y

determine least squares exactly and also every full-batch gradient-descent step on the squared-error cost
J(b, w) = sum (b + w.x - y)^2 / (2m), since the gradient is linear in (b, w) with coefficients that are
moments. So one distributed aggregation (partial sums per task, a (d+2)^2-sized result) replaces one pass
per descent step; the loop of up to 100,000 tiny steps runs on the driver over a d x d matrix.

Moments are taken around the column means (computed in a first pass) to avoid cancellation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    n: int
    mean_x: np.ndarray          # (d,)
    mean_y: float
    sxx: np.ndarray             # centred X'X / n, (d, d)
    sxy: np.ndarray             # centred X'y / n, (d,)
    syy: float                  # centred y'y / n


def moments(df: DataFrame, features: Sequence[str], target: str) -> Moments:
    """Centred second moments of (features, target) in two aggregations."""
    feats = list(features)
    cols = [F.col(c).cast("double") for c in feats]
    y = F.col(target).cast("double")
    first = df.agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("my"),
                   *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    n = int(first["n"])
    d = len(feats)
    if n == 0:
        return Moments(0, np.zeros(d), float("nan"), np.zeros((d, d)), np.zeros(d), float("nan"))
    mx = np.array([first[f"m{i}"] for i in range(d)], dtype=float)
    my = float(first["my"])
    xc = [c - F.lit(float(mx[i])) for i, c in enumerate(cols)]
    yc = y - F.lit(my)
    aggs = [F.avg(yc * yc).alias("yy")]
    aggs += [F.avg(xc[i] * yc).alias(f"xy{i}") for i in range(d)]
    aggs += [F.avg(xc[i] * xc[j]).alias(f"xx{i}_{j}") for i in range(d) for j in range(i, d)]
    second = df.agg(*aggs).first()
    sxx = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            sxx[i, j] = sxx[j, i] = second[f"xx{i}_{j}"]
    sxy = np.array([second[f"xy{i}"] for i in range(d)], dtype=float)
    return Moments(n, mx, my, sxx, sxy, float(second["yy"]))


def ols_from_moments(m: Moments) -> tuple[float, np.ndarray]:
    """Least squares with intercept: w solves Sxx w = Sxy, b = mean y - w . mean x."""
    w = np.linalg.lstsq(m.sxx, m.sxy, rcond=None)[0]
    return float(m.mean_y - w @ m.mean_x), w


def gd_from_moments(m: Moments, alpha: float, tol: float, max_steps: int
                    ) -> tuple[float, np.ndarray, float, int]:
    """Full-batch gradient descent from b = 0, w = 0 on J = sum (b + w.x - y)^2 / (2m).

    Each step updates b and w simultaneously with the mean residual and mean residual x feature; it stops
    after the first step whose decrease of J is below ``tol``, or after ``max_steps``. Returns
    (b, w, final J, steps taken). With u = b - mean y + w . mean x (the mean residual):
    J = (u^2 + w'Sxx w - 2 w'Sxy + Syy) / 2, dJ/db = u, dJ/dw = u mean x + Sxx w - Sxy.
    """
    d = len(m.mean_x)
    b, w = 0.0, np.zeros(d)

    def cost(b, w):
        u = b - m.mean_y + w @ m.mean_x
        return 0.5 * (u * u + w @ m.sxx @ w - 2.0 * (w @ m.sxy) + m.syy)

    j_prev = cost(b, w)
    steps = 0
    for steps in range(1, max_steps + 1):
        u = b - m.mean_y + w @ m.mean_x
        grad_w = u * m.mean_x + m.sxx @ w - m.sxy
        b, w = b - alpha * u, w - alpha * grad_w
        j = cost(b, w)
        if j_prev - j < tol:
            return b, w, j, steps
        j_prev = j
    return b, w, j_prev, steps
