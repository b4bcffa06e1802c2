"""Seeded, exact-size splits, folds and mini-batches, ranked without a single-partition sort.

All of them need a rank: the 0-based position of each row in some order within its stratum (a class
label, an epoch). A global ``row_number`` window would put a whole stratum in one task. Instead
(``rank_within``):

1. each row gets a sort key (a seeded 64-bit hash, or a column such as an id);
2. the keys are cut into buckets of about ``rows_per_bucket`` rows at approximate quantiles of the data, so
   one extreme value or an uneven column does not crowd a bucket;
3. rows are counted per (stratum, bucket) -- a small aggregate -- and the running offsets are computed on
   the driver and joined back as a table whose size is bounded by the bucket count;
4. rank = offset of the bucket + ``row_number`` inside the bucket.

Ties on the key are broken by the row's id columns.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 500_000


def seeded_key(seed: int, cols: Sequence[str | Column], *salt: int) -> Column:
    """A 64-bit pseudo-random key from a seed (and optional salt, such as an epoch) and row ids."""
    parts = [F.lit(seed).cast("long"), *[F.lit(s).cast("long") for s in salt]]
    return F.xxhash64(*parts, *[F.col(c) if isinstance(c, str) else c for c in cols])


def with_buckets(keyed: DataFrame, total: int, rows_per_bucket: int) -> DataFrame:
    """Adds ``_bucket``: which of ceil(total / rows_per_bucket) ranges of about equal row counts holds ``_key``."""
    n_buckets = math.ceil(total / rows_per_bucket)
    cuts = []
    if n_buckets > 1:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        found = keyed.agg(F.percentile_approx(F.col("_key").cast("double"), probs, 20 * n_buckets)).first()[0]
        cuts = sorted({c for c in found if math.isfinite(c)})
    if not cuts:
        return keyed.withColumn("_bucket", F.lit(0))
    bucketizer = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_position", outputCol="_bucket",
                            handleInvalid="keep")
    placed = bucketizer.transform(keyed.withColumn("_position", F.col("_key").cast("double")))
    return placed.withColumn("_bucket", F.col("_bucket").cast("int")).drop("_position")


def rank_within(df: DataFrame, key: Column, tie_cols: Sequence[str], strata: Sequence[str] = (),
                rows_per_bucket: int = ROWS_PER_BUCKET, rank_col: str = "_rank",
                weight_col: str | None = None) -> DataFrame:
    """Adds ``rank_col``: 0-based rank of each row by (key, tie_cols) within its stratum.

    With ``weight_col``, the rank is weighted: the sum of the weights of all rows before this one in the
    order (an exclusive running sum), still computed per bucket with broadcast offsets."""
    strata = list(strata)
    spark = df.sparkSession
    keyed = df.withColumn("_key", key)
    weight = F.col(weight_col) if weight_col else F.lit(1)
    total = keyed.count()
    if not total:
        return df.withColumn(rank_col, F.lit(None).cast("long"))
    with_bucket = with_buckets(keyed, total, rows_per_bucket)
    counts = with_bucket.groupBy(*strata, "_bucket").agg(F.sum(weight).alias("_c")).collect()
    offsets_rows = []
    by_stratum: dict[tuple, list] = {}
    for r in counts:
        by_stratum.setdefault(tuple(r[s] for s in strata), []).append((r["_bucket"], r["_c"]))
    for stratum, items in by_stratum.items():
        running = 0
        for b, c in sorted(items):
            offsets_rows.append((*stratum, b, running))
            running += c
    offsets = spark.createDataFrame(
        offsets_rows, ", ".join([f"_s_{s} {t}" for s, t in _types(df, strata)] + ["_b int", "_off long"]))
    w = Window.partitionBy(*strata, "_bucket").orderBy("_key", *tie_cols)
    # The offsets table has one row per non-empty (stratum, bucket): bounded, so it is broadcast.
    ranked = _join_on_strata(with_bucket, offsets, strata, extra=[("_bucket", "_b")])
    if weight_col:
        before = F.sum(weight).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - weight
        return ranked.withColumn(rank_col, F.col("_off") + before).drop("_key", "_bucket", "_off")
    return ranked.withColumn(rank_col, F.col("_off") + F.row_number().over(w) - 1).drop(
        "_key", "_bucket", "_off")


def _join_on_strata(big: DataFrame, small: DataFrame, strata: Sequence[str], extra=()) -> DataFrame:
    """Broadcast join of a driver-built table (columns ``_s_<stratum>``) on the strata, NULL-safe, so
    rows whose stratum is NULL keep their own group instead of being dropped."""
    cond = None
    for s in strata:
        c = F.col(s).eqNullSafe(F.col(f"_s_{s}"))
        cond = c if cond is None else cond & c
    for left, right in extra:
        c = F.col(left) == F.col(right)
        cond = c if cond is None else cond & c
    joined = big.join(F.broadcast(small), cond, "inner")
    return joined.drop(*[f"_s_{s}" for s in strata], *[r for _, r in extra])


def _types(df: DataFrame, cols: Sequence[str]):
    types = dict(df.dtypes)
    return [(c, types[c]) for c in cols]


def largest_remainder_quotas(counts: Mapping, total_take: int) -> dict:
    """Split ``total_take`` over strata in proportion to ``counts``: each gets the floor of its exact
    share, the rest go to the largest fractional parts, ties to the smaller stratum value."""
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    base = {k: (total_take * c) // n for k, c in counts.items()}
    rest = total_take - sum(base.values())
    # Largest fractional part first; ties to the smaller stratum value, a NULL stratum last.
    order = sorted(counts, key=lambda k: (-((total_take * counts[k]) % n), k is None, k if k is not None else 0))
    for k in order[:rest]:
        base[k] += 1
    return base


def exact_split(df: DataFrame, id_cols: Sequence[str], seed: int, test_fraction: float,
                strata_col: str | None = None, split_col: str = "split", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Seeded train/test split with exactly ceil(test_fraction x n) test rows; stratified by
    ``strata_col`` with largest-remainder quotas. Adds ``split`` ('train' or 'test').

    A task ranks whole rows of a bucket: wide rows need a smaller ``rows_per_bucket``, which changes no result."""
    strata = [strata_col] if strata_col else []
    key = seeded_key(seed, id_cols)
    ranked = rank_within(df, key, id_cols, strata, rows_per_bucket)
    if strata_col:
        counts = {r[0]: r[1] for r in df.groupBy(strata_col).count().collect()}
    else:
        counts = {None: df.count()}
    total = sum(counts.values())
    take = math.ceil(test_fraction * total - 1e-12)
    quotas = largest_remainder_quotas(counts, take)
    if strata_col:
        quota = F.lit(0)
        for k, q in quotas.items():
            cond = F.col(strata_col).isNull() if k is None else F.col(strata_col) == F.lit(k)
            quota = F.when(cond, F.lit(q)).otherwise(quota)
    else:
        quota = F.lit(quotas[None])
    return ranked.withColumn(split_col, F.when(F.col("_rank") < quota, F.lit("test"))
                             .otherwise(F.lit("train"))).drop("_rank")


def assign_batches(df: DataFrame, id_cols: Sequence[str], seed: int, epochs: int,
                   batch_size: int) -> DataFrame:
    """For each epoch 1..epochs, a fresh seeded order cut into batches of ``batch_size`` (the last may be
    short): one row per (epoch, row) with ``batch``."""
    rows = df.select(*id_cols, F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    key = F.xxhash64(F.lit(seed).cast("long"), F.col("epoch"), *[F.col(c) for c in id_cols])
    ranked = rank_within(rows, key, id_cols, ["epoch"])
    return ranked.select("epoch", *id_cols, (F.col("_rank") / batch_size).cast("int").alias("batch"))


def contiguous_folds(df: DataFrame, order_col: str, strata_col: str, k: int,
                     fold_col: str = "fold") -> DataFrame:
    """Unshuffled stratified k folds: within each stratum, rows in ``order_col`` order are cut into k
    contiguous blocks; with c rows, the first (c mod k) folds get ceil(c/k) rows, the rest floor(c/k)."""
    ranked = rank_within(df, F.col(order_col), [order_col], [strata_col])
    counts = {r[0]: r[1] for r in df.groupBy(strata_col).count().collect()}
    size = F.lit(0)
    for s, c in counts.items():
        cond = F.col(strata_col).isNull() if s is None else F.col(strata_col) == F.lit(s)
        size = F.when(cond, F.lit(c)).otherwise(size)
    q = F.floor(size / k)
    rem = size - q * k
    r = F.col("_rank")
    big = rem * (q + 1)
    fold = F.when(r < big, F.floor(r / (q + 1))).otherwise(rem + F.floor((r - big) / F.greatest(q, F.lit(1))))
    return ranked.withColumn(fold_col, fold.cast("int")).drop("_rank")
