"""Classification metrics as aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def binary_metrics_row(pred: DataFrame, label: str, prediction: str, positive: int = 1) -> DataFrame:
    """One row: n, accuracy, precision, recall, f1 for class ``positive``; a zero denominator gives 0."""
    y, p = F.col(label), F.col(prediction)
    tp = F.count_if((y == positive) & (p == positive))
    fp = F.count_if((y != positive) & (p == positive))
    fn = F.count_if((y == positive) & (p != positive))
    correct = F.count_if(y == p)
    n = F.count(F.lit(1))
    counts = pred.agg(n.alias("n"), tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), correct.alias("c"))
    zero = F.lit(0.0)
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")), zero)
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")), zero)
    f1 = F.coalesce(F.try_divide(2 * F.col("tp").cast("double"),
                                 2 * F.col("tp") + F.col("fp") + F.col("fn")), zero)
    acc = F.coalesce(F.try_divide(F.col("c").cast("double"), F.col("n")), zero)
    return counts.select("n", acc.alias("accuracy"), prec.alias("precision"), rec.alias("recall"),
                         f1.alias("f1"))


def accuracy_of(pred: DataFrame, label: str, prediction: str) -> float:
    row = pred.agg(F.avg((F.col(label) == F.col(prediction)).cast("double"))).first()
    return float(row[0]) if row[0] is not None else 0.0


def confusion_counts(pred: DataFrame, label: str, prediction: str, classes: Sequence,
                     actual_name: str = "actual", predicted_name: str = "predicted") -> DataFrame:
    """Counts per (actual, predicted) over the full class grid, zero cells included.

    The grid is the literal list of classes (a fixed, small set), exploded twice and left-joined to the
    observed counts."""
    spark = pred.sparkSession
    observed = pred.groupBy(F.col(label).alias(actual_name), F.col(prediction).alias(predicted_name)) \
        .agg(F.count(F.lit(1)).alias("n"))
    arr = F.array(*[F.lit(c) for c in classes])
    grid = (spark.range(1).select(F.explode(arr).alias(actual_name))
            .select(actual_name, F.explode(arr).alias(predicted_name)))
    return (grid.join(observed, [actual_name, predicted_name], "left")
            .select(actual_name, predicted_name, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
