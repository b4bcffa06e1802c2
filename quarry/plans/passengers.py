"""Passenger manifest: profiling, class balance, model-ready features and plotting grids.

The manifest holds train and test exports in one table (``dataset``). Statistics that a model would learn
(codes, medians, ranges) are fitted on train rows only and applied unchanged to every row. Fitting is a
single aggregation whose handful of scalars come back to the driver, as an MLlib ``fit`` does; applying
them is a projection with literals, so it fuses into the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.bootstrap import resampled_means
from quarry.operators.stats import exact_quantile_values, exact_quantiles, min_max, minmax_scaled
from quarry.sources.tables import read_table

NUMERIC_COLUMNS = ["survived", "pclass", "age", "sibsp", "parch", "fare"]
CATEGORICAL_COLUMNS = ["sex", "pclass", "embarked"]
FEATURES = ["pclass", "sex", "age", "family_size", "fare"]
DENSITY_FEATURES = ["age", "fare", "parch", "sibsp"]
DENSITY_BINS = 10
GRID_POINTS = 300
GRID_PADDING = 1.0
RESAMPLES = 1000
RESAMPLE_SEED = 42


def read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def train_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("dataset") == "train")


# ------------------------------------------------------------------------------------------- profiling
def null_profile_df(df: DataFrame, group: str = "dataset") -> DataFrame:
    """Per group and column: Spark type name, rows, non-null values, whether nulls occur."""
    cols = df.columns
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("_rows"),
                                   *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(cols)])
    types = {c: t for c, t in df.dtypes}
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                                 F.col(f"_nn_{i}").alias("non_null")) for i, c in enumerate(cols)])
    return (counts.select(group, "_rows", F.inline(entries))
            .select(F.col(group).alias("dataset"), "column_name", "data_type",
                    F.col("_rows").alias("n_rows"), "non_null",
                    (F.col("non_null") < F.col("_rows")).alias("has_nulls")))


def _long_numeric(df: DataFrame, cols) -> DataFrame:
    return (df.select("dataset", *[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot(["dataset"], list(cols), "column_name", "value"))


def describe_df(df: DataFrame, cols=NUMERIC_COLUMNS) -> DataFrame:
    """Per dataset and numeric column: n, mean, sample std, min, exact quartiles, max (non-null values)."""
    long = _long_numeric(df, cols)
    basic = long.groupBy("dataset", "column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = (exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["dataset", "column_name"])
         .groupBy("dataset", "column_name")
         .agg(*[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name)
                for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]]))
    return (basic.join(q, ["dataset", "column_name"], "left")
            .select("dataset", "column_name", "n", "mean", "std", "min", "q25", "q50", "q75", "max"))


def value_counts_df(df: DataFrame, cols=CATEGORICAL_COLUMNS) -> DataFrame:
    long = (df.select("dataset", *[F.col(c).cast("string").alias(c) for c in cols])
            .unpivot(["dataset"], list(cols), "column_name", "value"))
    return (long.where(F.col("value").isNotNull())
            .groupBy("dataset", "column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def with_family_size(df: DataFrame) -> DataFrame:
    return df.withColumn("family_size", (F.col("sibsp") + F.col("parch")).cast("int"))


def survival_rate_by_family_size_df(df: DataFrame) -> DataFrame:
    return (with_family_size(train_rows(df)).groupBy("family_size")
            .agg(F.count(F.lit(1)).alias("n_passengers"),
                 F.avg(F.col("survived").cast("double")).alias("survival_rate")))


# -------------------------------------------------------------------------------------------- features
class PassengerFeatureModel:
    """Fitted on train rows: sex codes (sorted distinct values), medians of age and fare, and the
    min-max ranges of the five features after coding, imputation and the log of fare."""

    def __init__(self, sex_codes: dict[str, int], age_median, fare_median, ranges):
        self.sex_codes = sex_codes
        self.age_median = age_median
        self.fare_median = fare_median
        self.ranges = ranges

    @classmethod
    def fit(cls, df: DataFrame) -> "PassengerFeatureModel":
        train = train_rows(df)
        values = sorted(r[0] for r in train.where(F.col("sex").isNotNull())
                        .select("sex").distinct().collect())
        sex_codes = {v: i for i, v in enumerate(values)}
        age_median = exact_quantile_values(train, "age", [0.5])[0.5]
        fare_median = exact_quantile_values(train, "fare", [0.5])[0.5]
        model = cls(sex_codes, age_median, fare_median, {})
        model.ranges = min_max(model._unscaled(train), FEATURES)
        return model

    def _unscaled(self, df: DataFrame) -> DataFrame:
        codes = F.create_map(*[F.lit(x) for kv in self.sex_codes.items() for x in kv]) \
            if self.sex_codes else None
        sex = F.try_element_at(codes, F.col("sex")).cast("double") if codes is not None \
            else F.lit(None).cast("double")
        age = F.coalesce(F.col("age"), F.lit(self.age_median).cast("double"))
        fare = F.log1p(F.coalesce(F.col("fare"), F.lit(self.fare_median).cast("double")))
        return df.select("passenger_id", "dataset", "survived",
                         F.col("pclass").cast("double").alias("pclass"), sex.alias("sex"),
                         age.alias("age"),
                         (F.col("sibsp") + F.col("parch")).cast("double").alias("family_size"),
                         fare.alias("fare"))

    def transform(self, df: DataFrame) -> DataFrame:
        raw = self._unscaled(df)
        return raw.select("passenger_id", "dataset", "survived",
                          *[minmax_scaled(c, *self.ranges[c]).alias(c) for c in FEATURES])


def passenger_features_df(df: DataFrame) -> DataFrame:
    return PassengerFeatureModel.fit(df).transform(df)


def pair_density_df(df: DataFrame, features=DENSITY_FEATURES, bins: int = DENSITY_BINS) -> DataFrame:
    """Per survival class and feature pair (alphabetical), counts of rows per (bin_x, bin_y) cell."""
    rows = train_rows(df).where(F.col("age").isNotNull() & F.col("fare").isNotNull())
    ranges = min_max(rows, features)

    def bin_of(c):
        lo, hi = ranges[c]
        x = F.col(c).cast("double")
        if lo is None or hi == lo:
            return F.lit(0)
        return F.least(F.lit(bins - 1), F.floor(F.lit(float(bins)) * (x - F.lit(lo)) / F.lit(hi - lo))
                       ).cast("int")

    names = sorted(features)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    binned = rows.select("survived", *[bin_of(c).alias(f"_b_{c}") for c in names])
    cells = F.array(*[F.struct(F.lit(a).alias("feature_x"), F.lit(b).alias("feature_y"),
                               F.col(f"_b_{a}").alias("bin_x"), F.col(f"_b_{b}").alias("bin_y"))
                      for a, b in pairs])
    return (binned.select("survived", F.inline(cells))
            .groupBy("feature_x", "feature_y", "survived", "bin_x", "bin_y")
            .agg(F.count(F.lit(1)).alias("n")))


def linspace_col(index: "F.Column", lo: float, hi: float, n: int) -> "F.Column":
    """The index-th of n evenly spaced values from lo to hi, ends included (the last is exactly hi)."""
    step = (hi - lo) / (n - 1)
    return F.when(index == n - 1, F.lit(hi)).otherwise(F.lit(lo) + index.cast("double") * F.lit(step))


def feature_grid_df(df: DataFrame, n: int = GRID_POINTS, padding: float = GRID_PADDING) -> DataFrame:
    """n x n grid over (age, fare), each axis from min - padding to max + padding."""
    rows = df.where(F.col("age").isNotNull() & F.col("fare").isNotNull())
    r = min_max(rows, ["age", "fare"])
    (age_lo, age_hi), (fare_lo, fare_hi) = r["age"], r["fare"]
    spark = df.sparkSession
    if age_lo is None:
        return spark.createDataFrame([], "i int, j int, age double, fare double")
    grid = spark.range(n * n)
    i = (F.col("id") / n).cast("int")
    j = (F.col("id") % n).cast("int")
    return grid.select(i.alias("i"), j.alias("j")).select(
        "i", "j", linspace_col(F.col("i"), age_lo - padding, age_hi + padding, n).alias("age"),
        linspace_col(F.col("j"), fare_lo - padding, fare_hi + padding, n).alias("fare"))


# ------------------------------------------------------------------------------------------------ jobs
def passenger_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile_df(read_passengers(spark, data_dir))


def passenger_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_df(read_passengers(spark, data_dir))


def passenger_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts_df(read_passengers(spark, data_dir))


def survival_rate_by_family_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival_rate_by_family_size_df(read_passengers(spark, data_dir))


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return passenger_features_df(read_passengers(spark, data_dir))


def passenger_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_density_df(read_passengers(spark, data_dir))


def passenger_feature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_grid_df(read_passengers(spark, data_dir))


# ------------------------------------------------------------------------------------- reference SQL
_PASSENGER_TYPES = [("passenger_id", "bigint"), ("dataset", "string"), ("survived", "int"),
                    ("pclass", "int"), ("name", "string"), ("sex", "string"), ("age", "double"),
                    ("sibsp", "int"), ("parch", "int"), ("ticket", "string"), ("fare", "double"),
                    ("cabin", "string"), ("embarked", "string")]


def survival_rate_intervals_df(passengers: DataFrame, resamples: int = RESAMPLES, seed: int = RESAMPLE_SEED) -> DataFrame:
    """Survival rate per class and sex with a 95% interval from resamples drawn with replacement."""
    rows = train_rows(passengers).where(F.col("survived").isNotNull())
    groups = ["pclass", "sex"]
    rates = rows.groupBy(*groups).agg(F.count("*").alias("n_passengers"), F.avg("survived").alias("survival_rate"))
    points = F.percentile("mean", F.array(F.lit(0.025), F.lit(0.975))).alias("_points")
    bounds = resampled_means(rows, groups, "survived", resamples, seed).groupBy(*groups).agg(points)
    same = [rates[c].eqNullSafe(bounds[c]) for c in groups]
    return (rates.join(bounds, same[0] & same[1])
            .select(*[rates[c] for c in groups], "n_passengers", "survival_rate", F.col("_points")[0].alias("lower"), F.col("_points")[1].alias("upper")))


def survival_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival_rate_intervals_df(read_passengers(spark, data_dir))


PASSENGER_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT dataset, '{c}' AS column_name, '{t}' AS data_type, count(*) AS n_rows, count({c}) AS non_null, "
    f"count({c}) < count(*) AS has_nulls FROM passengers GROUP BY dataset"
    for c, t in _PASSENGER_TYPES)

PASSENGER_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT dataset, '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM passengers GROUP BY dataset"
    for c in NUMERIC_COLUMNS)

PASSENGER_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT dataset, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n "
    f"FROM passengers WHERE {c} IS NOT NULL GROUP BY dataset, {c}"
    for c in CATEGORICAL_COLUMNS)

SURVIVAL_RATE_BY_FAMILY_SIZE_SQL = """
SELECT CAST(sibsp + parch AS INTEGER) AS family_size, count(*) AS n_passengers,
       avg(CAST(survived AS DOUBLE)) AS survival_rate
FROM passengers WHERE dataset = 'train' GROUP BY 1"""

PASSENGER_FEATURES_SQL = """
WITH train AS (SELECT * FROM passengers WHERE dataset = 'train'),
codes AS (SELECT sex, CAST(row_number() OVER (ORDER BY sex) - 1 AS DOUBLE) AS code
          FROM (SELECT DISTINCT sex FROM train WHERE sex IS NOT NULL)),
med AS (SELECT quantile_cont(age, 0.5) AS age_med, quantile_cont(fare, 0.5) AS fare_med FROM train),
raw AS (
  SELECT p.passenger_id, p.dataset, p.survived, CAST(p.pclass AS DOUBLE) AS pclass, c.code AS sex,
         coalesce(p.age, m.age_med) AS age, CAST(p.sibsp + p.parch AS DOUBLE) AS family_size,
         ln(1 + coalesce(p.fare, m.fare_med)) AS fare
  FROM passengers p LEFT JOIN codes c ON c.sex = p.sex CROSS JOIN med m),
rng AS (SELECT min(pclass) a0, max(pclass) a1, min(sex) b0, max(sex) b1, min(age) c0, max(age) c1,
               min(family_size) d0, max(family_size) d1, min(fare) e0, max(fare) e1
        FROM raw WHERE dataset = 'train')
SELECT passenger_id, dataset, survived,
  CASE WHEN a1 = a0 THEN 0.0 ELSE (pclass - a0) / (a1 - a0) END AS pclass,
  CASE WHEN b1 = b0 THEN 0.0 ELSE (sex - b0) / (b1 - b0) END AS sex,
  CASE WHEN c1 = c0 THEN 0.0 ELSE (age - c0) / (c1 - c0) END AS age,
  CASE WHEN d1 = d0 THEN 0.0 ELSE (family_size - d0) / (d1 - d0) END AS family_size,
  CASE WHEN e1 = e0 THEN 0.0 ELSE (fare - e0) / (e1 - e0) END AS fare
FROM raw CROSS JOIN rng"""


def _bin_sql(c: str) -> str:
    return (f"CAST(CASE WHEN max_{c} = min_{c} THEN 0 ELSE least({DENSITY_BINS - 1}, "
            f"floor({float(DENSITY_BINS)} * ({c} - min_{c}) / (max_{c} - min_{c}))) END AS INTEGER)")


PASSENGER_PAIR_DENSITY_SQL = (
    "WITH rows AS (SELECT * FROM passengers WHERE dataset = 'train' AND age IS NOT NULL AND fare IS NOT NULL),\n"
    "rng AS (SELECT " + ", ".join(f"CAST(min({c}) AS DOUBLE) AS min_{c}, CAST(max({c}) AS DOUBLE) AS max_{c}"
                                  for c in DENSITY_FEATURES) + " FROM rows),\n"
    "b AS (SELECT survived, " + ", ".join(f"{_bin_sql(c)} AS b_{c}" for c in DENSITY_FEATURES)
    + " FROM rows CROSS JOIN rng)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS feature_x, '{b}' AS feature_y, survived, b_{a} AS bin_x, b_{b} AS bin_y, count(*) AS n "
        f"FROM b GROUP BY survived, b_{a}, b_{b}"
        for i, a in enumerate(sorted(DENSITY_FEATURES)) for b in sorted(DENSITY_FEATURES)[i + 1:]))

PASSENGER_FEATURE_GRID_SQL = f"""
WITH r AS (SELECT min(age) - {GRID_PADDING} AS a0, max(age) + {GRID_PADDING} AS a1,
                  min(fare) - {GRID_PADDING} AS f0, max(fare) + {GRID_PADDING} AS f1
           FROM passengers WHERE age IS NOT NULL AND fare IS NOT NULL),
idx AS (SELECT CAST(range AS INTEGER) AS k FROM range({GRID_POINTS}))
SELECT i.k AS i, j.k AS j,
       CASE WHEN i.k = {GRID_POINTS - 1} THEN a1 ELSE a0 + i.k * ((a1 - a0) / {GRID_POINTS - 1}) END AS age,
       CASE WHEN j.k = {GRID_POINTS - 1} THEN f1 ELSE f0 + j.k * ((f1 - f0) / {GRID_POINTS - 1}) END AS fare
FROM r CROSS JOIN idx i CROSS JOIN idx j"""
