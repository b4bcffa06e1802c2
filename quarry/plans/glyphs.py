"""Letter images (28 x 28 grayscale, labels 0..25 = A..Z): validation, splits, batches and classifiers.

Validation and scaling are JVM array expressions. The classifiers train with Spark doing the per-row
work: MLlib's multinomial logistic regression, and NumPy networks evaluated per task
(``quarry.operators.mlp``) with only parameters on the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import mlp
from quarry.operators.classify import confusion_counts
from quarry.operators.splits import assign_batches, exact_split, seeded_key
from quarry.session import compact
from quarry.sources.tables import read_table

N_PIXELS = 784
N_CLASSES = 26
LETTERS = [chr(ord("A") + i) for i in range(N_CLASSES)]
SPLIT_SEED = 42
TEST_FRACTION = 0.2
# Images that one task ranks for the split, and that are kept together for training: about 16 MB.
IMAGES_PER_BUCKET = 5_000
BATCH_SIZE = 32
EPOCHS = 10
ADAM_LR = 1e-3
ADAM_SIZES = (N_PIXELS, 512, 512, N_CLASSES)
LBFGS_SIZES = (N_PIXELS, 100, 75, N_CLASSES)
LBFGS_ALPHA = 5.0
LBFGS_MAX_ITER = 200
LOGISTIC_C = 1.0
LOGISTIC_MAX_ITER = 2000
# Convergence tolerance of the softmax fit (the usual default for this solver family).
LOGISTIC_TOL = 1e-4
SAMPLE_SIZE = 15
MODEL_SEED = 7

# Validation rules in the order they are checked; a row's first failure is recorded.
RULES = ("label", "missing pixels", "length", "range")


def letter_of(label: "F.Column") -> "F.Column":
    letters = F.array(*[F.lit(c) for c in LETTERS])
    return F.when(label.between(0, N_CLASSES - 1), F.element_at(letters, label + 1))


def failed_rule(label: str = "label", pixels: str = "pixels") -> "F.Column":
    lab, pix = F.col(label), F.col(pixels)
    in_range = F.forall(pix, lambda x: x.isNotNull() & x.between(0, 255))
    return (F.when(lab.isNull() | ~lab.between(0, N_CLASSES - 1), F.lit(RULES[0]))
            .when(pix.isNull(), F.lit(RULES[1]))
            .when(F.size(pix) != N_PIXELS, F.lit(RULES[2]))
            .when(~in_range, F.lit(RULES[3])))


def clean_glyphs_df(glyphs: DataFrame) -> DataFrame:
    checked = glyphs.withColumn("_failed", failed_rule())
    return checked.where(F.col("_failed").isNull()).select(
        "glyph_id", "label", letter_of(F.col("label")).alias("letter"),
        F.transform("pixels", lambda x: (x.cast("double") / F.lit(255.0)).cast("float")).alias("pixels"))


def quarantine_df(glyphs: DataFrame) -> DataFrame:
    checked = glyphs.withColumn("failed_rule", failed_rule())
    return checked.where(F.col("failed_rule").isNotNull()).select("glyph_id", "failed_rule")


def read_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_glyphs_df(read_table(spark, data_dir, "glyphs"))


def split_glyphs(clean: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return exact_split(clean, ["glyph_id"], seed, TEST_FRACTION, rows_per_bucket=IMAGES_PER_BUCKET)


# ------------------------------------------------------------------------------------------------ jobs
def glyph_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_clean(spark, data_dir)


def glyph_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_df(read_table(spark, data_dir, "glyphs"))


def glyph_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_glyphs(read_clean(spark, data_dir)).select("glyph_id", "label", "split")


def glyph_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_glyphs(read_clean(spark, data_dir)).where(F.col("split") == "train")
    return assign_batches(train, ["glyph_id"], SPLIT_SEED, EPOCHS, BATCH_SIZE)


class _Prepared:
    """Cleaned, split glyphs cached for training and scoring."""

    def __init__(self, spark: SparkSession, data_dir: str):
        clean = read_clean(spark, data_dir)
        # The split leaves some partitions with many images and most with none; merging those would give uneven tasks.
        parts = max(1, math.ceil(clean.count() / IMAGES_PER_BUCKET))
        split = split_glyphs(clean).repartition(parts, "glyph_id")
        self.train = compact(split.where(F.col("split") == "train"))
        self.test = compact(split.where(F.col("split") == "test"))
        self.n_train = self.train.count()
        self.n_test = self.test.count()


def train_adam(spark: SparkSession, data_dir: str):
    """Train the 784-512-512-26 network; returns (history rows, best weights, prepared data)."""
    prep = _Prepared(spark, data_dir)
    batches = assign_batches(prep.train, ["glyph_id"], SPLIT_SEED, EPOCHS, BATCH_SIZE).cache()
    history = []
    best = {"loss": None, "vec": None, "epoch": None}

    def on_epoch(epoch, vec):
        _, tr_loss, tr_acc = mlp.evaluate(prep.train, vec, ADAM_SIZES, "pixels", "label")
        _, te_loss, te_acc = mlp.evaluate(prep.test, vec, ADAM_SIZES, "pixels", "label")
        history.append((epoch, tr_loss, tr_acc, te_loss, te_acc))
        if best["loss"] is None or te_loss < best["loss"]:
            best.update(loss=te_loss, vec=vec.copy(), epoch=epoch)

    mlp.fit_adam_epochs(prep.train, batches, "glyph_id", ADAM_SIZES, "pixels", "label", EPOCHS, ADAM_LR,
                        MODEL_SEED, on_epoch=on_epoch)
    return history, best, prep


def glyph_mlp_adam(spark: SparkSession, data_dir: str) -> DataFrame:
    history, best, _ = train_adam(spark, data_dir)
    rows = [(e, float(a), float(b), float(c), float(d), e == best["epoch"]) for e, a, b, c, d in history]
    return spark.createDataFrame(rows, "epoch int, train_loss double, train_accuracy double, "
                                       "test_loss double, test_accuracy double, is_best boolean")


def _adam_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    _, best, prep = train_adam(spark, data_dir)
    return mlp.predict(prep.test, best["vec"], ADAM_SIZES, "pixels", ["glyph_id", "label"])


def glyph_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    pred = _adam_predictions(spark, data_dir)
    counts = confusion_counts(pred, "label", "prediction", list(range(N_CLASSES)))
    return counts.select(letter_of(F.col("actual")).alias("actual"),
                         letter_of(F.col("predicted")).alias("predicted"), "n")


def glyph_prediction_sample(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE,
                            seed: int = SPLIT_SEED) -> DataFrame:
    _, best, prep = train_adam(spark, data_dir)
    chosen = prep.test.orderBy(seeded_key(seed, ["glyph_id"]), "glyph_id").limit(n)
    pred = mlp.predict(chosen, best["vec"], ADAM_SIZES, "pixels", ["glyph_id", "label"])
    true_l, pred_l = letter_of(F.col("label")), letter_of(F.col("prediction"))
    return pred.select("glyph_id", true_l.alias("true_letter"), pred_l.alias("predicted_letter"),
                       (true_l == pred_l).alias("correct"))


def glyph_mlp_lbfgs(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _Prepared(spark, data_dir)
    # Per-pixel standardization fitted on training rows (population std; a constant pixel gives 0).
    stats = prep.train.select(F.posexplode("pixels").alias("i", "v")).groupBy("i").agg(
        F.avg("v").alias("m"), F.stddev_pop("v").alias("s")).collect()
    mean = np.zeros(N_PIXELS)
    scale = np.zeros(N_PIXELS)
    for r in stats:
        mean[r["i"]] = r["m"]
        scale[r["i"]] = 1.0 / r["s"] if r["s"] else 0.0
    train = prep.train
    vec = mlp.fit_lbfgs(train, LBFGS_SIZES, "pixels", "label", LBFGS_ALPHA, LBFGS_MAX_ITER, MODEL_SEED,
                        mean=mean, scale=scale)
    _, _, tr_acc = mlp.evaluate(prep.train, vec, LBFGS_SIZES, "pixels", "label", mean, scale)
    _, _, te_acc = mlp.evaluate(prep.test, vec, LBFGS_SIZES, "pixels", "label", mean, scale)
    return spark.createDataFrame([(prep.n_train, prep.n_test, float(tr_acc), float(te_acc))],
                                 "n_train bigint, n_test bigint, train_accuracy double, test_accuracy double")


def glyph_logistic_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _Prepared(spark, data_dir)
    to_rows = lambda df: df.select(F.col("label").cast("double").alias("label"),
                                   array_to_vector("pixels").alias("features"))
    train = compact(to_rows(prep.train))
    lr = LogisticRegression(family="multinomial", regParam=1.0 / (LOGISTIC_C * max(prep.n_train, 1)),
                            elasticNetParam=0.0, standardization=False, maxIter=LOGISTIC_MAX_ITER,
                            tol=LOGISTIC_TOL)
    model = lr.fit(train)

    def acc(df):
        return model.transform(df).agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]

    return spark.createDataFrame(
        [(prep.n_train, prep.n_test, float(acc(train) or 0.0), float(acc(to_rows(prep.test)) or 0.0))],
        "n_train bigint, n_test bigint, train_accuracy double, test_accuracy double")


GLYPH_CLEAN_SQL = f"""
SELECT glyph_id, label, chr(65 + label) AS letter,
       [CAST(CAST(x AS DOUBLE) / 255.0 AS FLOAT) FOR x IN pixels] AS pixels
FROM glyphs
WHERE label BETWEEN 0 AND {N_CLASSES - 1} AND pixels IS NOT NULL AND len(pixels) = {N_PIXELS}
  AND list_count(pixels) = {N_PIXELS} AND list_min(pixels) >= 0 AND list_max(pixels) <= 255"""
