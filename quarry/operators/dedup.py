"""Keep one row per key, chosen by an ordering.

Written as a grouped ``max``/``min`` of a struct whose leading fields are the ordering, so Spark runs a
partial aggregation before the shuffle: however many copies one hot key has, each map task sends at most
one candidate row per key. A ``row_number`` window would instead ship every copy of the key to a single
task. Rows with a NULL key are left out here; callers that must account for them count them separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_one_per_key(df: DataFrame, key: str, order: Sequence[Column], keep: str = "max",
                     payload: Sequence[str] | None = None) -> DataFrame:
    """One row per non-null ``key``: the row whose ``order`` tuple is largest (``keep='max'``) or smallest.

    ``order`` must end in a column that is unique within a key (for example the file position), so the
    choice is deterministic. Returns ``key`` plus the ``payload`` columns (default: all other columns).
    """
    if payload is None:
        payload = [c for c in df.columns if c != key]
    ordering = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*ordering, *[F.col(c) for c in payload])
    agg = F.max(packed) if keep == "max" else F.min(packed)
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(agg.alias("_best"))
            .select(key, *[F.col(f"_best.{c}").alias(c) for c in payload]))


def group_copies(df: DataFrame, key: str, order: Sequence[Column], keep: str = "max",
                 payload: Sequence[str] | None = None) -> DataFrame:
    """Like :func:`keep_one_per_key`, but NULL keys form one group of their own and every output row
    carries ``_copies``, the number of input rows of its key. Used to count what deduplication removed."""
    if payload is None:
        payload = [c for c in df.columns if c != key]
    ordering = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*ordering, *[F.col(c) for c in payload])
    agg = F.max(packed) if keep == "max" else F.min(packed)
    return (df.groupBy(key).agg(agg.alias("_best"), F.count(F.lit(1)).alias("_copies"))
            .select(key, *[F.col(f"_best.{c}").alias(c) for c in payload], "_copies"))
