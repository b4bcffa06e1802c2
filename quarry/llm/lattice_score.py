"""Log-probability of texts under a subword lattice model, beside a plain word-count baseline.

The model gives a text the probability of all its segmentations into pieces of a public vocabulary. The
vocabulary's own scores are the first weights; expectation-maximisation over all training texts refines them.
Every word of the training texts is one more path through its own lattice, weighted by its count: a word is
seen as a whole with the share of texts that such words make up, and otherwise spelled from pieces.

Both the model and the baseline need the training count of every word. The most common words, up to a fixed
number, are sent to all tasks; only the remaining words travel to their counts through a shuffle,
pre-aggregated per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.lattice import Lattice, PieceTable, read_pieces, split_words
from quarry.llm.rowids import map_in_pandas
from quarry.session import checkpointed
from quarry.sources.tables import read_table

# So many of the most common words are counted in the scan itself; the others are joined.
COMMON_WORDS = 100_000
_PRIOR_COUNT = 1_000


def _gather(texts: DataFrame, table: PieceTable, weights: np.ndarray) -> DataFrame:
    """``kind, key, n``: counts of words (by hash), expected counts of pieces (by slot) and the number of texts."""
    shared = texts.sparkSession.sparkContext.broadcast((table, weights))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, weights = shared.value
        lattice, pieces, n_texts = Lattice(table, weights), np.zeros(len(table.keys)), 0
        for batch in batches:
            n_texts += len(batch)
            for _, _, words in split_words(batch["text"].tolist()):
                counts = np.bincount(words.word, minlength=len(words.starts)).astype(float)
                pieces += lattice.expected_counts(words.data, words.starts, words.lengths, counts)
                yield pd.DataFrame({"kind": "word", "key": words.hashes.view(np.int64), "n": counts})
        slots = np.flatnonzero(pieces)
        yield pd.DataFrame({"kind": "piece", "key": slots, "n": pieces[slots]})
        yield pd.DataFrame({"kind": ["text"], "key": [0], "n": [float(n_texts)]})

    return texts.mapInPandas(scan, "kind string, key long, n double").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _common_from(words: DataFrame) -> float:
    """The lowest count, on a scale of eighths of a doubling, that at most ``COMMON_WORDS`` words reach."""
    scale = words.groupBy(F.floor(F.log2("n") * 8).alias("step")).agg(F.count("*").alias("words")).collect()
    reached, lowest = 0, float("inf")
    for row in sorted(scale, key=lambda r: -r["step"]):
        reached += row["words"]
        if reached > COMMON_WORDS:
            break
        lowest = row["step"]
    return 2.0 ** (lowest / 8)


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text",
                tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    Tokens are the lower-cased words and one end. ``base_score`` sums log10((c + 0.5) / (N + 0.5 (V + 1)))
    over the tokens. ``score`` is the lattice model's log10 probability, the sum of log10((c + A p) / (N + A)):
    p is the token's probability over all segmentations into pieces, and A, the number of words seen once,
    sets how much weight spelled words get. Both learn from the documents for which ``training`` holds. NULL and empty texts are an end alone. Repeated rows are scored one by one; an
    empty table gives no rows; other columns are ignored, whatever their names."""
    spark = docs.sparkSession
    pieces = read_pieces(tokenizer_dir)
    table = PieceTable.build(list(pieces))
    start = table.weights(pieces)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                        F.coalesce(training, F.lit(False)).alias("training"))
    gathered = checkpointed(_gather(texts.where("training").select("text"), table, start))
    words = gathered.where("kind = 'word'").select("key", "n")
    n_words, distinct, once = words.agg(F.coalesce(F.sum("n"), F.lit(0.0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    spelled = once + 1.0
    small = gathered.where("kind <> 'word'").toPandas()
    ends = float(small.loc[small["kind"] == "text", "n"].sum())
    train_tokens, distinct = int(n_words + ends), distinct + (ends > 0)
    weights = start * _PRIOR_COUNT
    expected = small[small["kind"] == "piece"]
    weights[expected["key"].to_numpy(dtype=np.int64)] += expected["n"].to_numpy()
    end_weight = (ends + 1) / (weights.sum() + ends + 1)
    weights *= (1 - end_weight) / weights.sum()
    denominator = np.log10(train_tokens + 0.5 * (distinct + 1))
    common = words.where(F.col("n") >= _common_from(words)).toPandas().sort_values("key")
    shared = spark.sparkContext.broadcast((table, weights, common["key"].to_numpy(dtype=np.int64), common["n"].to_numpy(dtype=float)))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, weights, keys, counts = shared.value
        lattice = Lattice(table, weights)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, n, words in split_words(batch["text"].tolist()):
                here = lattice.log_likelihoods(words.data, words.starts, words.lengths)[:, 0] / np.log(10)
                tokens = np.bincount(words.text, minlength=n) + 1
                hashes = words.hashes.view(np.int64)
                place = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
                known = keys[place] == hashes if len(keys) else np.zeros(len(hashes), dtype=bool)
                base = np.where(known, np.log10(counts[place] + 0.5), 0.0) if len(keys) else np.zeros(len(hashes))
                seen = np.where(known, np.log10(counts[place] + spelled * 10.0 ** here), 0.0) if len(keys) else base
                end = np.log10(ends + 0.5)
                score = (np.bincount(words.text, seen[words.word], minlength=n) + np.log10(ends + spelled * end_weight)
                         - tokens * np.log10(train_tokens + spelled))
                rows = row + np.arange(n)
                # The sums of each document's common words, then each of its other words.
                yield pd.DataFrame({
                    "row": rows, "doc_id": ids[first:first + n], "key": rows, "n": 0, "spelled": 0.0, "n_tokens": tokens, "score": score,
                    "n_known": np.bincount(words.text, known[words.word], minlength=n).astype(np.int64) + int(ends > 0),
                    "base": np.bincount(words.text, base[words.word], minlength=n) + end - tokens * denominator})
                rest = np.flatnonzero(~known[words.word])
                pairs, times = np.unique(words.text[rest] * len(hashes) + words.word[rest], return_counts=True)
                text, word = np.divmod(pairs, max(1, len(hashes)))
                yield pd.DataFrame({"row": rows[text], "doc_id": ids[first + text], "key": hashes[word], "n": times,
                                    "spelled": here[word], "n_tokens": 0, "score": 0.0, "n_known": 0, "base": 0.0})
                row += n

    parts = map_in_pandas(texts.select("doc_id", "text"), scan, "row long, key long, n long, spelled double, n_tokens long, "
                          "score double, n_known long, base double", "doc_id")
    counted = parts.join(words.select("key", F.col("n").alias("c")), "key", "left")
    # A word that was never seen can be too improbable for a double, so its logarithm is used as it is.
    whole_or_spelled = F.when(F.col("c") > 0, F.log10(F.col("c") + spelled * F.pow(F.lit(10.0), F.col("spelled")))).otherwise(
        F.col("spelled") + F.log10(F.lit(spelled)))
    return (counted.groupBy("row").agg(
        F.first("doc_id", ignorenulls=True).alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        F.sum(F.col("base") + F.col("n") * F.log10(F.coalesce("c", F.lit(0.0)) + 0.5)).alias("base_score"),
        F.sum(F.col("score") + F.col("n") * whole_or_spelled).alias("score")).drop("row"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents under models that learn from four fifths of them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 1
    scored = score_texts(read_table(spark, data_dir, "documents"), training=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
