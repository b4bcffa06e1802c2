"""Draw documents whose words are like those of a target collection (importance resampling over hashed n-grams).

Words and word runs fall into buckets by a checksum. A bucket's gain tells how much more frequent it is in the target
than in the documents, and a document's weight is the mean gain of its features. Weights come from bit-sliced sums:
plane k of a document holds bit k of its count in every bucket, and the gains are sliced alike, with positive and
negative ones apart. The bits that a count plane shares with a gain plane, times a power of two, add up to the exact sum.

The documents are read twice, once to count the buckets and once to weigh. Only bucket counts reach the driver."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.splits import rank_within
from quarry.session import checkpointed, ship_package
from quarry.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 1
MIN_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
SCALE = 1000
# Documents whose counts a task holds at a time, and features whose buckets it remembers.
GROUP = 64
REMEMBERED = 500_000

# Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters in lower case.
_WORD_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


class _Buckets(dict):
    """Feature -> bucket, remembered for a bounded number of features."""

    def __init__(self, buckets: int):
        super().__init__()
        self._buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[feature] = bucket = crc32(feature) % self._buckets
        return bucket


def _features(text: bytes, longest: int) -> tuple[int, list[bytes]]:
    """Number of words, and all runs of 1 to ``longest`` consecutive words."""
    words = text.translate(_WORD_BYTES).split()
    runs = [b" ".join(words[i:i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), words + runs if runs else words


def bucket_counts(docs: DataFrame, text_column: str = "text", longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all documents in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, features = np.zeros(buckets, dtype=np.int64), Counter()

        def add():
            for feature, n in features.items():
                total[crc32(feature) % buckets] += n
            features.clear()

        for batch in batches:
            for text in batch.column(0).to_pylist():
                features.update(_features(text, longest)[1])
                if len(features) > REMEMBERED:
                    add()
        add()
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    ship_package(docs.sparkSession)
    found = (docs.select(F.col(text_column).cast("binary").alias("text")).where("text is not null")
             .mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(buckets, dtype=np.int64)
    for row in found:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the smoothed shares that a bucket has in the target and in the documents, in 1 / SCALE, rounded down."""
    n, own_total, target_total = len(own), int(own.sum()), int(target.sum())
    return np.array([math.floor(SCALE * math.log((t + 1.0) * (own_total + n) / ((s + 1.0) * (target_total + n))))
                     for s, t in zip(own.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bits of non-negative integers: plane k holds bit k of each value of the last axis, 64 to a word."""
    planes = max(1, int(values.max(initial=0)).bit_length())
    padded = np.zeros((*values.shape[:-1], -(-values.shape[-1] // 64) * 64), dtype=values.dtype)
    padded[..., :values.shape[-1]] = values
    return np.stack([np.packbits((padded >> k & 1).astype(np.uint8), axis=-1).view(np.uint64) for k in range(planes)])


def sliced_sums(counts: np.ndarray, gain_planes: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Sum over buckets of count x gain for each row of ``counts``, from shared bits of planes."""
    sums = np.zeros(len(counts), dtype=np.int64)
    for k, count_plane in enumerate(bit_planes(counts)):
        for worth, plane in gain_planes:
            sums += np.bitwise_count(count_plane & plane).sum(axis=-1, dtype=np.int64) * (worth << k)
    return sums


def signed_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """What each bit of a plane is worth, and the plane; negative gains have planes of their own."""
    return [(sign << k, plane) for sign in (1, -1) for k, plane in enumerate(bit_planes(np.maximum(sign * gains, 0)))]


def importance_weights(docs: DataFrame, gains: np.ndarray, id_column: str = "doc_id", text_column: str = "text",
                       longest: int = LONGEST_RUN) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the mean gain of each document's features, rounded down."""
    buckets = len(gains)
    planes = docs.sparkSession.sparkContext.broadcast(signed_planes(gains))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_of = _Buckets(buckets)
        for batch in batches:
            texts, n_words, n_features, sums = batch.column(1), [], [], []
            for start in range(0, batch.num_rows, GROUP):
                group = texts.slice(start, GROUP).to_pylist()
                counts = np.zeros((len(group), buckets), dtype=np.int64)
                for i, text in enumerate(group):
                    words, features = _features(text or b"", longest)
                    n_words.append(words)
                    n_features.append(len(features))
                    counts[i] = np.bincount(np.fromiter(map(bucket_of.__getitem__, features), np.int64, len(features)), minlength=buckets)
                sums.append(sliced_sums(counts, planes.value))
            n = np.array(n_features, dtype=np.int64)
            weight = np.concatenate([np.zeros(0, np.int64), *sums]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n), pa.array(weight)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    ship_package(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
            .mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long"))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS,
             longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; those with a rank are drawn.

    The score adds noise that depends on seed and id alone to the weight, so that taking the highest scores is a draw
    without replacement in proportion to the exponential of the weights. Of the documents with at least
    ``min_words`` words, ``percent`` in a hundred are drawn.

    NULL and empty texts have no features and weight 0. Rows that repeat an id share its noise and are drawn one by
    one; a NULL id counts as an empty one. With an empty target all gains come from the documents alone. An empty
    table gives no rows; other columns are ignored, whatever their names."""
    gains = bucket_gains(bucket_counts(docs, longest=longest, buckets=buckets), bucket_counts(target, longest=longest, buckets=buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-SCALE * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = checkpointed(importance_weights(docs, gains, longest=longest).withColumn("score", F.col("weight") + noise))
    fit = F.col("n_words") >= min_words
    drawn = scored.where(fit).count() * percent // 100
    ranked = rank_within(scored.where(fit), -F.col("score"), ["doc_id"], rank_col="place")
    others = scored.where(~fit).withColumn("place", F.lit(None).cast("long"))
    return ranked.unionByName(others).select("doc_id", "n_features", "weight", "score",
                                             F.when(F.col("place") < drawn, F.col("place") + 1).cast("long").alias("rank"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's questions."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
