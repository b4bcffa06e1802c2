"""Linear models of passenger fare on class, age and family counts.

* ``fare_cost_and_gradient`` -- cost and gradient at fixed parameters (one aggregation).
* ``fare_regression_ols``    -- least squares with intercept, from one pass of moments.
* ``fare_regression_gd``     -- full-batch gradient descent on standardized features, run from moments.
* ``fare_regression_r2``     -- R^2 of the least-squares model on train and test passengers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.linear import gd_from_moments, moments, ols_from_moments
from quarry.operators.stats import mean_std_pop, standard_scaled
from quarry.plans.passengers import read_passengers

FEATURES = ["pclass", "age", "sibsp", "parch"]
TARGET = "fare"
# Fixed parameters at which cost and gradient are reported.
FIXED_INTERCEPT = 10.0
FIXED_WEIGHTS = {"pclass": -5.0, "age": 0.1, "sibsp": 2.0, "parch": 3.0}
GD_ALPHA = 0.1
GD_TOL = 1e-5
GD_MAX_STEPS = 100_000


def regression_rows(df: DataFrame, dataset: str = "train") -> DataFrame:
    rows = df.where(F.col("age").isNotNull() & F.col("fare").isNotNull())
    if dataset is not None:
        rows = rows.where(F.col("dataset") == dataset)
    return rows.select("dataset", *[F.col(c).cast("double").alias(c) for c in FEATURES],
                       F.col(TARGET).cast("double").alias(TARGET))


def cost_and_gradient_df(rows: DataFrame, intercept: float, weights: dict[str, float]) -> DataFrame:
    h = F.lit(intercept)
    for c in FEATURES:
        h = h + F.lit(weights[c]) * F.col(c)
    r = h - F.col(TARGET)
    n = F.count(F.lit(1))
    return rows.agg(n.alias("n_rows"),
                    F.when(n > 0, F.sum(r * r) / (2 * n)).alias("cost"),
                    F.avg(r).alias("d_intercept"),
                    *[F.avg(r * F.col(c)).alias(f"d_{c}") for c in FEATURES])


def fit_ols(df: DataFrame):
    return ols_from_moments(moments(regression_rows(df), FEATURES, TARGET))


def _terms_df(spark: SparkSession, names: list[str], values: list[float], value_col: str) -> DataFrame:
    return spark.createDataFrame([(n, float(v)) for n, v in zip(names, values)],
                                 f"term string, {value_col} double")


def fare_cost_and_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost_and_gradient_df(regression_rows(read_passengers(spark, data_dir)),
                                FIXED_INTERCEPT, FIXED_WEIGHTS)


def fare_regression_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    b, w = fit_ols(read_passengers(spark, data_dir))
    return _terms_df(spark, ["intercept", *FEATURES], [b, *w], "coefficient")


def fare_regression_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = regression_rows(read_passengers(spark, data_dir))
    stats = mean_std_pop(rows, FEATURES)
    scaled = rows.select(*[standard_scaled(c, *stats[c]).alias(c) for c in FEATURES], TARGET)
    b, w, cost, _ = gd_from_moments(moments(scaled, FEATURES, TARGET), GD_ALPHA, GD_TOL, GD_MAX_STEPS)
    return _terms_df(spark, ["intercept", *FEATURES, "cost"], [b, *w, cost], "value")


def fare_regression_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    passengers = read_passengers(spark, data_dir)
    b, w = fit_ols(passengers)
    pred = F.lit(b)
    for i, c in enumerate(FEATURES):
        pred = pred + F.lit(float(w[i])) * F.col(c)
    rows = regression_rows(passengers, dataset=None)
    y = F.col(TARGET)
    stats = rows.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.sum((y - pred) * (y - pred)).alias("_ss_res"),
                                        F.var_pop(y).alias("_var"))
    ok = (F.col("n_rows") >= 2) & (F.col("_var") > 0)
    return stats.select("dataset", "n_rows",
                        F.when(ok, 1 - F.col("_ss_res") / (F.col("n_rows") * F.col("_var"))).alias("r2"))


FARE_COST_AND_GRADIENT_SQL = """
WITH r AS (SELECT (10.0 + -5.0 * pclass + 0.1 * age + 2.0 * sibsp + 3.0 * parch) - fare AS r,
                  CAST(pclass AS DOUBLE) AS pclass, age, CAST(sibsp AS DOUBLE) AS sibsp,
                  CAST(parch AS DOUBLE) AS parch
           FROM passengers WHERE dataset = 'train' AND age IS NOT NULL AND fare IS NOT NULL)
SELECT count(*) AS n_rows, CASE WHEN count(*) > 0 THEN sum(r * r) / (2 * count(*)) END AS cost,
       avg(r) AS d_intercept, avg(r * pclass) AS d_pclass, avg(r * age) AS d_age,
       avg(r * sibsp) AS d_sibsp, avg(r * parch) AS d_parch
FROM r"""
