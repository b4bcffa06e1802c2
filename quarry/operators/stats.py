"""Statistics operators: exact and approximate quantiles, summary statistics, fitted scalers.

Exact quantiles follow the linear-interpolation rule: for sorted values x0..x(n-1) and probability p,
h = (n - 1) p and q = x[floor h] + (h - floor h)(x[floor h + 1] - x[floor h]).

They are computed from a histogram of distinct values (a partial aggregation, so repeated values collapse
before the shuffle), then running counts in value order from bucketed offsets
(``quarry.operators.splits.rank_within``), so no group is sorted in a single task. Spark's own
``percentile`` instead keeps every distinct value of a group in one in-memory map.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.splits import rank_within


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group and p: (group..., p, n, quantile). Groups without non-null values are absent."""
    groups = list(group_cols)
    hist = (df.where(F.col(value).isNotNull())
            .groupBy(*groups, F.col(value).cast("double").alias("_v"))
            .agg(F.count(F.lit(1)).alias("_c")))
    # Running counts in value order per group, from bucketed offsets (no single-partition window).
    ranked = rank_within(hist, F.col("_v"), ["_v"], groups, weight_col="_c", rank_col="_before")
    totals = hist.groupBy(*groups).agg(F.sum("_c").alias("_n"))
    if groups:
        ranked = ranked.join(totals, groups, "inner")
    else:
        n_all = totals.first()
        ranked = ranked.withColumn("_n", F.lit(n_all["_n"] if n_all else 0).cast("long"))
    cum = ranked.select(*groups, "_v", "_c", (F.col("_before") + F.col("_c")).alias("_cum"), "_n")
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    with_p = cum.select("*", F.explode(probs_arr).alias("p"))
    h = (F.col("_n") - 1) * F.col("p")
    k1 = F.floor(h)
    k2 = F.least(k1 + 1, F.col("_n") - 1)
    start = F.col("_cum") - F.col("_c")
    holds = lambda k: (start <= k) & (k < F.col("_cum"))
    picked = with_p.where(holds(k1) | holds(k2)).select(
        *groups, "p", "_n", h.alias("_h"), k1.alias("_k1"),
        F.when(holds(k1), F.col("_v")).alias("_v1"), F.when(holds(k2), F.col("_v")).alias("_v2"))
    agg = picked.groupBy(*groups, "p").agg(F.first("_n").alias("n"), F.first("_h").alias("_h"),
                                           F.first("_k1").alias("_k1"), F.max("_v1").alias("_v1"),
                                           F.max("_v2").alias("_v2"))
    q = F.col("_v1") + (F.col("_h") - F.col("_k1")) * (F.col("_v2") - F.col("_v1"))
    return agg.select(*groups, "p", "n", q.alias("quantile"))


def exact_quantile_values(df: DataFrame, value: str, probs: Sequence[float]) -> dict[float, float | None]:
    """Whole-column exact quantiles collected as {p: value} (a handful of scalars)."""
    rows = exact_quantiles(df, value, probs).collect()
    found = {float(r["p"]): r["quantile"] for r in rows}
    return {float(p): found.get(float(p)) for p in probs}


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                     relative_error: float = 0.001) -> DataFrame:
    """(p, quantile) from Spark's Greenwald-Khanna summary: rank error at most ``relative_error`` x n,
    one pass, memory independent of n."""
    accuracy = max(1, int(math.ceil(1.0 / relative_error)))
    arr = F.percentile_approx(F.col(value).cast("double"), [float(p) for p in probs], accuracy)
    row = df.where(F.col(value).isNotNull()).agg(arr.alias("_q"))
    # Without any value there is still one row per p, with a NULL quantile.
    nothing = F.array_repeat(F.lit(None).cast("double"), len(probs))
    return row.select(F.posexplode(F.coalesce("_q", nothing)).alias("_i", "quantile")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"), "quantile")


def min_max(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Fitted (min, max) per column, one aggregation."""
    aggs = []
    for c in cols:
        aggs += [F.min(F.col(c).cast("double")).alias(f"{c}__min"),
                 F.max(F.col(c).cast("double")).alias(f"{c}__max")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__min"], row[f"{c}__max"]) for c in cols}


def mean_std_pop(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Fitted (mean, population std) per column, one aggregation."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__std")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__mean"], row[f"{c}__std"]) for c in cols}


def minmax_scaled(c: str, lo: float | None, hi: float | None) -> "F.Column":
    """(x - min) / (max - min) with fitted bounds, no clipping; 0 when max == min."""
    x = F.col(c).cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(lo)) / F.lit(hi - lo)


def standard_scaled(c: str, mean: float | None, std: float | None) -> "F.Column":
    """(x - mean) / std with fitted population std; 0 for a constant column."""
    x = F.col(c).cast("double")
    if mean is None:
        return F.lit(None).cast("double")
    if not std:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(mean)) / F.lit(std)
