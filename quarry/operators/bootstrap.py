"""Means of resamples drawn with replacement, without copying rows.

Rows with equal values are interchangeable, so a resample is known once it is known how often each distinct value was
drawn. Distinct values are dealt to buckets. A first multinomial draw tells how many of a resample's draws fall into
each bucket, and each bucket then shares out its own draws, in a task of its own."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

VALUES_PER_BUCKET = 20_000
# Draws that a task shares out at a time: resamples x distinct values.
CELLS = 2_000_000


def _generator(seed: int, *names) -> np.random.Generator:
    return np.random.default_rng([seed, *(crc32(str(n).encode()) for n in names)])


def resampled_means(df: DataFrame, groups: list[str], value: str, resamples: int, seed: int) -> DataFrame:
    """``groups..., resample, mean``: per group, the mean of each of ``resamples`` draws of as many rows as it has.

    Rows with a NULL value are left out; NULL group keys form groups of their own. The same rows and seed give the
    same means, however Spark splits the work."""
    ship_package(df.sparkSession)
    counts = (df.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).cast("double").alias("_value")).agg(F.count("*").alias("_n"))
              .withColumn("_group", F.to_json(F.struct(*groups))))
    buckets = max(1, -(-counts.count() // VALUES_PER_BUCKET))
    counts = counts.withColumn("_bucket", F.pmod(F.xxhash64("_value"), F.lit(buckets)))

    def shared(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_bucket")
        n = pdf["_n"].to_numpy(np.int64)
        draws = _generator(seed, pdf["_group"].iloc[0]).multinomial(n.sum(), n / n.sum(), size=resamples)
        return pdf.assign(_draws=list(draws.T))[["_group", "_bucket", "_draws"]]

    def summed(pdf: pd.DataFrame, dealt: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_value")
        n, values, draws = pdf["_n"].to_numpy(np.int64), pdf["_value"].to_numpy(), np.asarray(dealt["_draws"].iloc[0])
        rng = _generator(seed, dealt["_group"].iloc[0], dealt["_bucket"].iloc[0])
        step = max(1, CELLS // len(n))
        sums = [rng.multinomial(draws[i:i + step], n / n.sum()) @ values for i in range(0, resamples, step)]
        return pd.DataFrame({"_group": dealt["_group"].iloc[0], "resample": np.arange(1, resamples + 1), "_sum": np.concatenate(sums)})

    dealt = (counts.groupBy("_group", "_bucket").agg(F.sum("_n").alias("_n")).groupBy("_group")
             .applyInPandas(shared, "_group string, _bucket long, _draws array<long>"))
    sums = (counts.select("_group", "_bucket", "_value", "_n").groupBy("_group", "_bucket").cogroup(dealt.groupBy("_group", "_bucket"))
            .applyInPandas(summed, "_group string, resample int, _sum double").groupBy("_group", "resample").agg(F.sum("_sum").alias("_sum")))
    sizes = counts.groupBy("_group", *groups).agg(F.sum("_n").alias("_n"))
    return sums.join(sizes, "_group").select(*groups, "resample", (F.col("_sum") / F.col("_n")).alias("mean"))
