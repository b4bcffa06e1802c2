"""Language identification by unigram piece models, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary, learned from labelled documents
by expectation-maximisation. A text's likelihood in a language is the product over its words, each summed
over all ways to cut it into pieces; the most likely language wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.lattice import Lattice, PieceTable, read_pieces, split_words
from quarry.sources.tables import read_table

UNKNOWN = "und"
# Each language is fitted on all of its labelled documents, or on about this many drawn by a hash of id and text.
FIT_DOCUMENTS = 6_000
FIT_ROUNDS = 2
# Added to each piece's expected count, in proportion to the vocabulary's own weights.
_PRIOR_COUNT = 1_000
_LETTER = re.compile(r"[^\W\d_]")


def fit_languages(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
                  fit_documents: int = FIT_DOCUMENTS, tokenizer_dir: str | None = None):
    """Languages, table of pieces and log-likelihood model from documents whose language is known.

    Every language that labels a text is learned, from at most about ``fit_documents`` documents of its own."""
    spark = labelled.sparkSession
    pieces = read_pieces(tokenizer_dir)
    table = PieceTable.build(list(pieces))
    start = table.weights(pieces)
    rows = (labelled.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
            .select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"),
                    F.pmod(F.xxhash64(id_column, text_column), F.lit(1 << 30)).alias("draw")))
    # The lowest draw of a language is always taken.
    limits = [(lang, max(lowest, int(min(1, fit_documents / n) * (1 << 30)))) for lang, n, lowest in
              rows.groupBy("lang").agg(F.count("*"), F.min("draw")).collect()]
    sample = (rows.join(F.broadcast(spark.createDataFrame(limits, "lang string, last long")), "lang")
              .where("draw <= last").select("lang", "text"))
    fitted: dict[str, np.ndarray] = {}
    for _ in range(FIT_ROUNDS):
        model = spark.sparkContext.broadcast((table, start, dict(fitted)))

        def expect(batches: Iterator[pd.DataFrame], model=model) -> Iterator[pd.DataFrame]:
            table, start, fitted = model.value
            for batch in batches:
                for lang, group in batch.groupby("lang"):
                    lattice = Lattice(table, fitted.get(lang, start))
                    total = np.zeros(len(table.keys))
                    for _, _, words in split_words(group["text"].tolist()):
                        counts = np.bincount(words.word, minlength=len(words.starts)).astype(float)
                        total += lattice.expected_counts(words.data, words.starts, words.lengths, counts)
                    slots = np.flatnonzero(total)
                    yield pd.DataFrame({"lang": lang, "slot": slots, "n": total[slots]})

        counts = (sample.mapInPandas(expect, "lang string, slot long, n double")
                  .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
        for lang, group in counts.groupby("lang"):
            weights = start * _PRIOR_COUNT
            weights[group["slot"].to_numpy()] += group["n"].to_numpy()
            fitted[lang] = weights / weights.sum()
    return sorted(fitted), table, fitted


def identify_languages(docs: DataFrame, model, text_column: str = "text") -> DataFrame:
    """The documents with ``lang_pred`` and ``lang_score``, the probability (0 to 1) of that language.

    A text that is NULL or has no letter is ``und`` with score 0, and so is every text if no language was
    learned. All other columns, repeated rows included, are returned as they are; columns of the two new
    names are replaced."""
    langs, table, fitted = model
    if not langs:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast((langs, table, np.stack([fitted[x] for x in langs], axis=1)))

    @F.pandas_udf("lang_pred string, lang_score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        langs, table, weights = shared.value
        lattice = Lattice(table, weights)
        for texts in batches:
            texts = texts.tolist()
            scores = np.zeros((len(texts), len(langs)))
            for first, n, words in split_words(texts):
                likelihood = lattice.log_likelihoods(words.data, words.starts, words.lengths)[words.word]
                for k in range(len(langs)):
                    scores[first:first + n, k] = np.bincount(words.text, likelihood[:, k], minlength=n)
            best = scores.argmax(axis=1)
            probability = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
            known = np.array([bool(t) and _LETTER.search(t) is not None for t in texts], dtype=bool)
            yield pd.DataFrame({"lang_pred": np.where(known, np.array(langs, dtype=object)[best], UNKNOWN),
                                "lang_score": np.where(known, probability, 0.0)})

    # Called non-deterministic so that a filter on the result does not compute it a second time.
    found = predict.asNondeterministic()(F.col(text_column))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "lang_score")]
    return docs.select(*kept, found.alias("_found")).select(*kept, "_found.lang_pred", "_found.lang_score")


def is_held_out(id_column: str = "doc_id", folds: int = 3) -> Column:
    """Whether a document is kept out of fitting: its id's checksum leaves remainder 1."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds)) == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out of the fit."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~is_held_out()))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", is_held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score")))
