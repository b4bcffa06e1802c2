"""Fully connected ReLU networks with a softmax output, trained with Spark doing the per-row work.

Two training schemes, both keeping only model-sized state on the driver:

* ``fit_lbfgs`` -- full-batch limited-memory BFGS. Each loss/gradient evaluation is one Spark pass: every
  task computes the summed loss and gradient of its rows with NumPy (``mapInPandas``) and returns one
  row of partial sums. Tasks add these up in a tree, so that the driver gets a bounded number of them whatever
  the number of partitions, and takes the quasi-Newton step.
* ``fit_adam_epochs`` -- mini-batch Adam. Whole mini-batches are spread over a fixed number of workers; each
  runs Adam over its batches in batch order, and the driver averages the workers' parameters weighted by
  rows after every epoch (parameter averaging, McMahan et al. 2017). The method is the same at every size.

The parameter vector is shipped to tasks through a broadcast variable per pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# --------------------------------------------------------------------------------------------- network
def init_params(sizes: Sequence[int], seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Uniform(+-1/sqrt(fan_in)) weights and biases, seeded."""
    rng = np.random.default_rng(seed)
    params = []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        bound = 1.0 / math.sqrt(fan_in)
        params.append((rng.uniform(-bound, bound, (fan_in, fan_out)),
                       rng.uniform(-bound, bound, fan_out)))
    return params


def flatten(params) -> np.ndarray:
    return np.concatenate([np.concatenate([w.ravel(), b]) for w, b in params])


def unflatten(vec: np.ndarray, sizes: Sequence[int]):
    out, i = [], 0
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        w = vec[i:i + fan_in * fan_out].reshape(fan_in, fan_out)
        i += fan_in * fan_out
        b = vec[i:i + fan_out]
        i += fan_out
        out.append((w, b))
    return out


def logits(params, x: np.ndarray) -> np.ndarray:
    h = x
    for i, (w, b) in enumerate(params):
        h = h @ w + b
        if i < len(params) - 1:
            h = np.maximum(h, 0.0)
    return h


def loss_and_grad(params, x: np.ndarray, y: np.ndarray) -> tuple[float, list]:
    """Summed cross-entropy over rows and its gradient (sums, not means)."""
    acts = [x]
    h = x
    for i, (w, b) in enumerate(params):
        h = h @ w + b
        if i < len(params) - 1:
            h = np.maximum(h, 0.0)
        acts.append(h)
    z = acts[-1]
    z = z - z.max(axis=1, keepdims=True)
    logp = z - np.log(np.exp(z).sum(axis=1, keepdims=True))
    n = x.shape[0]
    loss = -float(logp[np.arange(n), y].sum())
    delta = np.exp(logp)
    delta[np.arange(n), y] -= 1.0
    grads = [None] * len(params)
    for i in range(len(params) - 1, -1, -1):
        grads[i] = (acts[i].T @ delta, delta.sum(axis=0))
        if i > 0:
            delta = (delta @ params[i][0].T) * (acts[i] > 0)
    return loss, grads


def rows_to_arrays(pdf: pd.DataFrame, features: str, label: str, dim: int):
    x = np.stack(pdf[features].to_numpy()).astype(np.float64) if len(pdf) else np.zeros((0, dim))
    y = pdf[label].to_numpy().astype(np.int64) if len(pdf) else np.zeros(0, dtype=np.int64)
    return x, y


# ------------------------------------------------------------------------------- distributed passes
FAN_IN = 16  # partial gradients that one task, or the driver, adds up

PARTIAL_SCHEMA = "n long, loss double, grad binary"


def _added(parts: list[tuple[int, float, bytes]], size: int) -> tuple[int, float, np.ndarray]:
    grad = np.zeros(size)
    for _, _, g in parts:
        grad += np.frombuffer(g, dtype=np.float64)
    return sum(p[0] for p in parts), sum(p[1] for p in parts), grad


def _tree_sum(partials: DataFrame, n_parts: int, size: int) -> tuple[int, float, np.ndarray]:
    """Sum of the partial results of ``n_parts`` tasks, in levels of ``FAN_IN``."""
    def add(batches):
        total = (0, 0.0, np.zeros(size))
        for pdf in batches:
            n, loss, grad = _added(list(pdf.itertuples(index=False, name=None)), size)
            total = total[0] + n, total[1] + loss, total[2] + grad
        yield pd.DataFrame({"n": [total[0]], "loss": [total[1]], "grad": [total[2].tobytes()]})

    while n_parts > FAN_IN:
        n_parts = -(-n_parts // FAN_IN)
        partials = partials.repartition(n_parts).mapInPandas(add, PARTIAL_SCHEMA)
    return _added([tuple(r) for r in partials.collect()], size)


def summed_loss_grad(df: DataFrame, vec: np.ndarray, sizes, features: str, label: str,
                     mean: np.ndarray | None = None, scale: np.ndarray | None = None, n_parts: int | None = None):
    """(rows, summed loss, summed flat gradient) over ``df``, one Spark pass."""
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast((vec, mean, scale))
    dim = sizes[0]

    def task(batches):
        v, mu, sd = bc.value
        params = unflatten(v, sizes)
        total_n, total_loss, total_grad = 0, 0.0, np.zeros_like(v)
        for pdf in batches:
            x, y = rows_to_arrays(pdf, features, label, dim)
            if not len(y):
                continue
            if mu is not None:
                x = (x - mu) * sd
            loss, grads = loss_and_grad(params, x, y)
            total_n += len(y)
            total_loss += loss
            total_grad += flatten(grads)
        yield pd.DataFrame({"n": [total_n], "loss": [total_loss], "grad": [total_grad.tobytes()]})

    total = _tree_sum(df.select(features, label).mapInPandas(task, PARTIAL_SCHEMA), n_parts or df.rdd.getNumPartitions(), len(vec))
    bc.unpersist()
    return total


def evaluate(df: DataFrame, vec: np.ndarray, sizes, features: str, label: str,
             mean=None, scale=None) -> tuple[int, float, float]:
    """(rows, mean cross-entropy, accuracy) of the network on ``df``; one Spark pass."""
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast((vec, mean, scale))
    dim = sizes[0]

    def task(batches):
        v, mu, sd = bc.value
        params = unflatten(v, sizes)
        n, loss, correct = 0, 0.0, 0
        for pdf in batches:
            x, y = rows_to_arrays(pdf, features, label, dim)
            if not len(y):
                continue
            if mu is not None:
                x = (x - mu) * sd
            z = logits(params, x)
            z = z - z.max(axis=1, keepdims=True)
            logp = z - np.log(np.exp(z).sum(axis=1, keepdims=True))
            loss += -float(logp[np.arange(len(y)), y].sum())
            correct += int((np.argmax(z, axis=1) == y).sum())
            n += len(y)
        yield pd.DataFrame({"n": [n], "loss": [loss], "correct": [correct]})

    parts = df.select(features, label).mapInPandas(task, "n long, loss double, correct long").collect()
    bc.unpersist()
    n = sum(r["n"] for r in parts)
    if n == 0:
        return 0, float("nan"), float("nan")
    return n, sum(r["loss"] for r in parts) / n, sum(r["correct"] for r in parts) / n


def predict(df: DataFrame, vec: np.ndarray, sizes, features: str, keep: Sequence[str],
            mean=None, scale=None, out: str = "prediction") -> DataFrame:
    """``keep`` columns plus the arg-max class (lowest index on ties), computed in Arrow batches."""
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast((vec, mean, scale))
    dim = sizes[0]
    types = dict(df.dtypes)
    schema = ", ".join([f"{c} {types[c]}" for c in keep] + [f"{out} int"])

    def task(batches):
        v, mu, sd = bc.value
        params = unflatten(v, sizes)
        for pdf in batches:
            x = np.stack(pdf[features].to_numpy()).astype(np.float64) if len(pdf) else np.zeros((0, dim))
            if mu is not None:
                x = (x - mu) * sd
            res = pdf[list(keep)].copy()
            res[out] = np.argmax(logits(params, x), axis=1).astype(np.int32) if len(pdf) else []
            yield res

    return df.select(*keep, features).mapInPandas(task, schema)


# --------------------------------------------------------------------------------------------- L-BFGS
def fit_lbfgs(df: DataFrame, sizes, features: str, label: str, alpha: float, max_iter: int, seed: int,
              mean=None, scale=None, history: int = 10, grad_tol: float = 1e-4) -> np.ndarray:
    """Minimise mean cross-entropy + alpha / (2n) * sum of squared weights (biases unpenalised).

    Stops after ``max_iter`` iterations, when the largest gradient component is below ``grad_tol``, or
    when the objective no longer changes."""
    vec = flatten(init_params(sizes, seed))
    n_parts = df.rdd.getNumPartitions()
    mask = flatten([(np.ones_like(w), np.zeros_like(b)) for w, b in unflatten(vec, sizes)])

    def objective(v):
        n, loss, grad = summed_loss_grad(df, v, sizes, features, label, mean, scale, n_parts)
        n = max(n, 1)
        f = loss / n + alpha / (2 * n) * float(((v * mask) ** 2).sum())
        g = grad / n + alpha / n * v * mask
        return f, g

    f, g = objective(vec)
    s_hist, y_hist = [], []
    for _ in range(max_iter):
        q = g.copy()
        alphas = []
        for s, y in reversed(list(zip(s_hist, y_hist))):
            a = (s @ q) / (y @ s)
            alphas.append(a)
            q -= a * y
        if s_hist:
            s, y = s_hist[-1], y_hist[-1]
            q *= (s @ y) / (y @ y)
        for (s, y), a in zip(zip(s_hist, y_hist), reversed(alphas)):
            b = (y @ q) / (y @ s)
            q += s * (a - b)
        direction = -q
        slope = g @ direction
        if slope >= 0:
            direction, slope = -g, -(g @ g)
        step = 1.0 if s_hist else min(1.0, 1.0 / max(1e-12, float(np.abs(g).sum())))
        for _ in range(20):
            new = vec + step * direction
            f_new, g_new = objective(new)
            if f_new <= f + 1e-4 * step * slope:
                break
            step *= 0.5
        else:
            break
        s_vec, y_vec = new - vec, g_new - g
        if s_vec @ y_vec > 1e-10:
            s_hist.append(s_vec)
            y_hist.append(y_vec)
            if len(s_hist) > history:
                s_hist.pop(0)
                y_hist.pop(0)
        converged = abs(f - f_new) <= 1e-9 * max(1.0, abs(f))
        vec, f, g = new, f_new, g_new
        if converged or np.abs(g).max() < grad_tol:
            break
    return vec


# ----------------------------------------------------------------------------------------------- Adam
def whole_batches(frames):
    """Mini-batches one at a time from frames sorted by ``batch``, wherever the frames were cut."""
    held = None
    for pdf in frames:
        if not len(pdf):
            continue
        pdf = pdf if held is None else pd.concat([held, pdf])
        unfinished = pdf["batch"] == pdf["batch"].iloc[-1]
        for _, part in pdf[~unfinished].groupby("batch", sort=True):
            yield part
        held = pdf[unfinished]
    if held is not None:
        yield held


def fit_adam_epochs(rows: DataFrame, batches: DataFrame, id_col: str, sizes, features: str, label: str,
                    epochs: int, lr: float, seed: int, workers: int = 4, on_epoch=None) -> np.ndarray:
    """Mini-batch Adam over pre-assigned batches.

    ``batches`` has (epoch, id, batch) for every row of ``rows``. In each epoch, every one of ``workers``
    tasks runs Adam over its share of the batches in ascending order from the current parameters, holding
    one batch at a time, and the results are averaged by rows. ``on_epoch(epoch, vec)`` is called after each
    epoch (for evaluation and best-epoch bookkeeping)."""
    spark = rows.sparkSession
    vec = flatten(init_params(sizes, seed))
    m_state = np.zeros_like(vec)
    v_state = np.zeros_like(vec)
    step_count = 0
    dim = sizes[0]
    b1, b2, eps = 0.9, 0.999, 1e-8
    for epoch in range(1, epochs + 1):
        bc = spark.sparkContext.broadcast((vec, m_state, v_state, step_count))

        def task(frames):
            v0, m0, s0, t = bc.value
            theta, m, s, n = v0.copy(), m0.copy(), s0.copy(), 0
            for part in whole_batches(frames):
                x, y = rows_to_arrays(part, features, label, dim)
                _, grads = loss_and_grad(unflatten(theta, sizes), x, y)
                g = flatten(grads) / len(y)
                t += 1
                n += len(y)
                m = b1 * m + (1 - b1) * g
                s = b2 * s + (1 - b2) * g * g
                theta -= lr * (m / (1 - b1 ** t)) / (np.sqrt(s / (1 - b2 ** t)) + eps)
            if n:
                yield pd.DataFrame({"n": [n], "theta": [theta.tobytes()], "m": [m.tobytes()],
                                    "s": [s.tobytes()], "t": [t]})

        of_epoch = batches.where(F.col("epoch") == epoch).select(id_col, "batch")
        parts = (rows.select(id_col, features, label).join(of_epoch, id_col)
                 .repartition(workers, "batch").sortWithinPartitions("batch", id_col)
                 .select("batch", features, label)
                 .mapInPandas(task, "n long, theta binary, m binary, s binary, t long").collect())
        bc.unpersist()
        total = sum(r["n"] for r in parts)
        if total:
            avg = lambda key: sum(np.frombuffer(r[key], dtype=np.float64) * r["n"] for r in parts) / total
            vec, m_state, v_state = avg("theta"), avg("m"), avg("s")
            step_count = max(r["t"] for r in parts)
        if on_epoch is not None:
            on_epoch(epoch, vec)
    return vec
