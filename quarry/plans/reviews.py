"""Review snippets: decode the polarity files into a labelled corpus, split it, weight terms, and train and
score sentiment classifiers.

The corpus is one row per line piece; pieces are the documents for term statistics and models. Decoding
and line splitting are JVM expressions; the TF-IDF tables are grouped aggregations and joins; the
classifiers are MLlib's logistic regression on sparse vectors, and a small pretrained subword model.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import ENGLISH_STOP_WORDS, tokens
from quarry.operators.classify import binary_metrics_row
from quarry.operators.splits import exact_split
from quarry.operators.subwords import END, PAD, START, PolarityModel, SubwordVocabulary, load_polarity_model
from quarry.operators.tfidf import term_counts, tfidf_vectors, vocabulary
from quarry.session import compact
from quarry.sources.tables import read_table

# Line boundaries that split a decoded line into pieces (the universal-newline set).
LINE_BREAK_PATTERN = r"\r\n|[\n\r\x0B\f\x1C\x1D\x1E\x85\u2028\u2029]"
POSITIVE_SOURCE = "pos"
SPLIT_SEED = 42
TEST_FRACTION = 0.25
MIN_DF = 2
EXTREME_TERMS = 10
LOGISTIC_C = 1.0
# Iteration cap and convergence tolerance of the logistic fit (the usual defaults of this solver family).
LOGISTIC_MAX_ITER = 100
LOGISTIC_TOL = 1e-4


def decode_utf8_dropping_invalid(binary_col: str) -> "F.Column":
    """Bytes as UTF-8 text with invalid byte sequences dropped (not replaced).

    Invalid sequences are first replaced by U+FFFD, then those replacement characters are removed. A U+FFFD
    that the text really holds is set aside meanwhile, as a run of private-use characters."""
    text = F.col(binary_col).cast("string")
    mark, aside = F.lit("\ufffd"), F.lit("\ue0f1\ue0f2\ue0f1")
    repaired = F.replace(F.make_valid_utf8(F.replace(text, mark, aside)), mark, F.lit(""))
    return F.when(F.is_valid_utf8(text), text).otherwise(F.replace(repaired, aside, mark))


def split_lines(text: "F.Column") -> "F.Column":
    """Pieces of a text between line boundaries; a boundary at the very end adds no empty piece and an
    empty text gives one empty piece."""
    parts = F.split(text, LINE_BREAK_PATTERN, -1)
    ends_with_break = text.rlike(f"(?:{LINE_BREAK_PATTERN})\\z")
    return F.when(ends_with_break & (F.size(parts) > 1), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def review_corpus_df(lines: DataFrame) -> DataFrame:
    decoded = lines.select("line_id", "source", decode_utf8_dropping_invalid("line").alias("_text"))
    return decoded.select(
        "line_id", F.posexplode(split_lines(F.col("_text"))).alias("piece", "text"),
        F.when(F.col("source") == POSITIVE_SOURCE, 1).otherwise(0).alias("label")).select(
        "line_id", F.col("piece").cast("int").alias("piece"), "text", F.col("label").cast("int"))


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_corpus_df(read_table(spark, data_dir, "review_lines"))


def with_doc_id(corpus: DataFrame) -> DataFrame:
    return corpus.withColumn("doc", F.struct("line_id", "piece"))


def split_corpus(corpus: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return exact_split(corpus, ["line_id", "piece"], seed, TEST_FRACTION, strata_col="label")


class ReviewTerms:
    """Term statistics over a set of pieces (documents)."""

    def __init__(self, docs: DataFrame, min_df: int = MIN_DF):
        self.n_docs = docs.count()
        self.counts = term_counts(with_doc_id(docs), "doc", "text")
        self.vocab = vocabulary(self.counts, self.n_docs, min_df)

    def vectors(self, docs: DataFrame | None = None) -> DataFrame:
        counts = self.counts if docs is None else term_counts(with_doc_id(docs), "doc", "text")
        return tfidf_vectors(counts, self.vocab)


# ------------------------------------------------------------------------------------------------ jobs
def review_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir)


def review_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_corpus(read_corpus(spark, data_dir)).select("line_id", "piece", "label", "split")


def review_term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ReviewTerms(read_corpus(spark, data_dir)).vocab


def review_extreme_terms(spark: SparkSession, data_dir: str, k: int = EXTREME_TERMS) -> DataFrame:
    terms = ReviewTerms(read_corpus(spark, data_dir))
    best = terms.vectors().groupBy("term").agg(F.max("weight").alias("max_weight"))
    low = best.orderBy(F.col("max_weight").asc(), F.col("term").asc()).limit(k)
    high = best.orderBy(F.col("max_weight").desc(), F.col("term").asc()).limit(k)
    w_low = Window.orderBy(F.col("max_weight").asc(), F.col("term").asc())
    w_high = Window.orderBy(F.col("max_weight").desc(), F.col("term").asc())
    # Each window sees only the k rows kept by its top-k above.
    return (low.select(F.lit("smallest").alias("side"), F.row_number().over(w_low).alias("rank"),
                       "term", "max_weight")
            .unionByName(high.select(F.lit("largest").alias("side"), F.row_number().over(w_high).alias("rank"),
                                     "term", "max_weight")))


def review_terms(text: str) -> "F.Column":
    """The tokens of a text that are no stop words, as an array."""
    return F.filter(tokens(text), lambda t: ~t.isin(list(ENGLISH_STOP_WORDS)))


def tfidf_features(vocab: DataFrame) -> PipelineModel:
    """Unit-length TF-IDF vectors (``features``) from an array of ``terms``.

    The driver holds the vocabulary, as it holds the classifier's coefficients: one number per term."""
    rows = vocab.select("term", "idf").orderBy("term").collect()
    return PipelineModel([
        CountVectorizerModel.from_vocabulary([r["term"] for r in rows], inputCol="terms", outputCol="counts"),
        ElementwiseProduct(scalingVec=Vectors.dense([r["idf"] for r in rows]), inputCol="counts", outputCol="weights"),
        Normalizer(p=2.0, inputCol="weights", outputCol="features")])


def fit_logistic(train: DataFrame):
    """L2 logistic regression (C = 1) on ``features`` and ``label``."""
    return LogisticRegression(regParam=1.0 / (LOGISTIC_C * max(train.count(), 1)), elasticNetParam=0.0,
                              standardization=False, maxIter=LOGISTIC_MAX_ITER, tol=LOGISTIC_TOL).fit(train)


def tfidf_logistic_metrics(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test metrics of a TF-IDF logistic classifier; its vocabulary comes from the training pieces alone."""
    featurize = tfidf_features(ReviewTerms(train).vocab)
    train_f, test_f = (featurize.transform(rows.select("label", review_terms("text").alias("terms"))).select("label", "features")
                       for rows in (train, test))
    return binary_metrics_row(fit_logistic(compact(train_f)).transform(test_f).select(
        "label", F.col("prediction").cast("int").alias("prediction")), "label", "prediction")


def split_reviews(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and test pieces."""
    corpus = split_corpus(read_corpus(spark, data_dir)).cache()
    return corpus.where(F.col("split") == "train"), corpus.where(F.col("split") == "test")


def sentiment_tfidf_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = split_reviews(spark, data_dir)
    return tfidf_logistic_metrics(train, test).select(
        F.lit(train.count()).cast("bigint").alias("n_train"), F.col("n").alias("n_test"), "accuracy", "precision", "recall", "f1")


# ------------------------------------------------------------------------- token encoding and scoring
MAX_TOKENS = 128
MAX_CHARS = 512


def encode_texts_df(docs: DataFrame, text_col: str, keep, vocabulary: SubwordVocabulary,
                    max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``keep`` columns plus ``input_ids`` and ``attention_mask``: the text's token ids between a start and an
    end token, cut or padded to ``max_tokens`` (mask 1 for real tokens, 0 for padding)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([[START, *ids[:max_tokens - 2], END] for ids in shared.value.encode(texts.tolist())], dtype=object)

    padding = lambda value: F.array_repeat(F.lit(value), max_tokens - F.size("ids"))
    return docs.select(*keep, encode(text_col).alias("ids")).select(
        *keep, F.concat("ids", padding(PAD)).alias("input_ids"),
        F.concat(F.transform("ids", lambda _: F.lit(1)), padding(0)).alias("attention_mask"))


def review_token_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    model = load_polarity_model(read_table(spark, data_dir, "subword_vocab"))
    return encode_texts_df(read_corpus(spark, data_dir), "text", ["line_id", "piece", "label"], model.vocabulary)


def batch_text_inference_df(docs: DataFrame, text_col: str, keep, model, max_chars: int | None = MAX_CHARS,
                            positive: str = "POSITIVE") -> DataFrame:
    """Score every text, cut to ``max_chars`` characters (None: whole), with a caller-supplied model (a callable from a
    list of texts to (label, score) pairs, broadcast once); ``positive`` maps to 1, anything else to 0."""
    spark = docs.sparkSession
    bc = spark.sparkContext.broadcast(model)
    types = dict(docs.dtypes)
    schema = ", ".join([f"{c} {types[c]}" for c in keep] + ["prediction int", "score double"])
    text = F.col(text_col) if max_chars is None else F.substring(text_col, 1, max_chars)
    cut = docs.select(*keep, text.alias("_text"))

    def task(batches):
        m = bc.value
        for pdf in batches:
            res = m(pdf["_text"].tolist()) if len(pdf) else []
            out = pdf[list(keep)].copy()
            out["prediction"] = pd.Series([1 if lbl == positive else 0 for lbl, _ in res], dtype="int32")
            out["score"] = pd.Series([float(s) for _, s in res], dtype="float64")
            yield out

    return cut.mapInPandas(task, schema)


def review_batch_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every snippet, cut to 512 characters, with the pretrained subword sentiment model."""
    model = load_polarity_model(read_table(spark, data_dir, "subword_vocab"))
    return batch_text_inference_df(read_corpus(spark, data_dir), "text", ["line_id", "piece", "label"], model)


def fine_tuned_metrics(train: DataFrame, test: DataFrame, model: PolarityModel) -> DataFrame:
    """Test metrics of the pretrained model after fine-tuning: a logistic regression on the pretrained score
    and on the text's tokens, so that training corrects the weight of single tokens."""
    shared = train.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<string>")
    def pieces(texts: pd.Series) -> pd.Series:
        return pd.Series([[str(i) for i in ids] for ids in shared.value.vocabulary.encode(texts.tolist())], dtype=object)

    featurize = PipelineModel([
        CountVectorizerModel.from_vocabulary([str(i) for i in range(len(model.polarity))], inputCol="pieces", outputCol="counts"),
        Normalizer(p=2.0, inputCol="counts", outputCol="weights"),
        VectorAssembler(inputCols=["weights", "score"], outputCol="features")])
    train_f, test_f = (featurize.transform(
        batch_text_inference_df(rows.withColumn("pieces", pieces("text")), "text", ["label", "pieces"], model, max_chars=None))
        .select("label", "features") for rows in (train, test))
    return binary_metrics_row(fit_logistic(compact(train_f)).transform(test_f).select(
        "label", F.col("prediction").cast("int").alias("prediction")), "label", "prediction")


def sentiment_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics and row counts, side by side, of three classifiers on the same whole test snippets: TF-IDF
    with logistic regression, the pretrained subword model as it comes, and the same model fine-tuned."""
    train, test = split_reviews(spark, data_dir)
    model = load_polarity_model(read_table(spark, data_dir, "subword_vocab"))
    pretrained = binary_metrics_row(batch_text_inference_df(test, "text", ["label"], model, max_chars=None), "label", "prediction")
    n_train = train.count()
    rows = [metrics.select(F.lit(name).alias("model"), F.lit(n).cast("bigint").alias("n_train"), F.col("n").alias("n_test"),
                           "accuracy", "precision", "recall", "f1")
            for name, n, metrics in (("tfidf_logistic", n_train, tfidf_logistic_metrics(train, test)),
                                     ("pretrained", 0, pretrained),
                                     ("fine_tuned", n_train, fine_tuned_metrics(train, test, model)))]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])
