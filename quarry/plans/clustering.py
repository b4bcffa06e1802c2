"""Clustering of passengers by (age, fare) and of customers by order behaviour.

Points are passenger rows (both datasets) with non-null age and fare, in stored units; repeated
coordinates are separate points. k-means variants share ``quarry.operators.kmeans``; DBSCAN is the grid
join of ``quarry.operators.dbscan``; hierarchical clustering lives in ``quarry.operators.linkage``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import kmeans as km
from quarry.operators import linkage
from quarry.operators.dbscan import dbscan
from quarry.operators.stats import mean_std_pop, standard_scaled
from quarry.plans import retail
from quarry.plans.passengers import read_passengers
from quarry.session import checkpointed, compact

COLS = ["age", "fare"]
K = 5
MAX_STEPS = 20
RESTARTS = 100
SEED = 42
DBSCAN_EPS = 0.5
DBSCAN_MIN_SAMPLES = 4
ELBOW_KS = range(1, 11)
# A pass compares each point with the centroids of many runs, so tasks are small: about 50,000 points.
BYTES_PER_TASK = 1 << 20


def passenger_points(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_passengers(spark, data_dir)
    return p.where(F.col("age").isNotNull() & F.col("fare").isNotNull()).select(
        "passenger_id", F.col("age").cast("double").alias("age"), F.col("fare").cast("double").alias("fare"))


def first_points(points: DataFrame, k: int) -> np.ndarray:
    """The coordinates of the k points with the smallest passenger_id (a top-k, not a sort)."""
    rows = points.orderBy("passenger_id").limit(k).collect()
    return np.array([[r["age"], r["fare"]] for r in rows], dtype=float)


def centroid_table(spark, points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """One row per cluster: centroid, points assigned to it, and the mean squared distance (cost)."""
    assigned = points.select(*COLS, km.assign_column(COLS, centroids).alias("cluster"))
    per = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_points"))
    d2 = None
    for i, c in enumerate(COLS):
        centre = F.element_at(F.array(*[F.lit(float(v)) for v in centroids[:, i]]), F.col("cluster") + 1)
        t = (F.col(c) - centre) * (F.col(c) - centre)
        d2 = t if d2 is None else d2 + t
    cost = assigned.agg(F.avg(d2).alias("cost")).first()["cost"]
    base = spark.createDataFrame([(i, float(a), float(f)) for i, (a, f) in enumerate(centroids)],
                                 "cluster int, age double, fare double")
    return (base.join(per, "cluster", "left")
            .select("cluster", "age", "fare", F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"),
                    F.lit(cost).cast("double").alias("cost")))


# ------------------------------------------------------------------------------------------ k-means
def kmeans_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    points = compact(passenger_points(spark, data_dir))
    init = first_points(points, K)
    stats = km.step_stats(points, COLS, [init])
    new = km.moved(stats, 0, init)
    cost = float(stats.cost[0] / stats.n) if stats.n else None
    rows = [(i, float(new[i, 0]), float(new[i, 1]), int(stats.counts[0][i]), cost) for i in range(len(init))]
    return spark.createDataFrame(rows, "cluster int, age double, fare double, n_points bigint, cost double")


def kmeans_lloyd(spark: SparkSession, data_dir: str) -> DataFrame:
    points = compact(passenger_points(spark, data_dir))
    final = km.lloyd_until_cost_stops(points, COLS, first_points(points, K), MAX_STEPS)
    return centroid_table(spark, points, final)


def kmeans_best_of_n(spark: SparkSession, data_dir: str, runs: int = RESTARTS) -> DataFrame:
    """Best of ``runs`` restarts from distinct seeded starts; all runs share every pass. The reported
    centroids, assignment and cost are those of the single best run, re-derived consistently."""
    points = compact(passenger_points(spark, data_dir), BYTES_PER_TASK)
    starts = [s for s in km.drawn_starts(points, COLS, K, runs, SEED) if len(s) == K]
    finals = km.lloyd_runs_until_cost_stops(points, COLS, starts, MAX_STEPS)
    stats = km.step_stats(points, COLS, finals)
    best = int(np.argmin(stats.cost))
    return centroid_table(spark, points, finals[best])


def fitted_kmeans(points: DataFrame, cols, k: int, seed: int = SEED) -> np.ndarray:
    starts = km.seeded_distinct_starts(points, cols, k, seed)
    if len(starts) < k:
        return starts
    return km.lloyd_to_fixed_point(points, cols, starts)


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    points = compact(passenger_points(spark, data_dir))
    centroids = fitted_kmeans(points, COLS, K)
    return points.select("passenger_id", km.assign_column(COLS, centroids).alias("cluster"))


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    points = compact(passenger_points(spark, data_dir), BYTES_PER_TASK)
    ks = list(ELBOW_KS)
    # Every k is a separate seeded run; all runs share each pass over the points.
    starts = [km.seeded_distinct_starts(points, COLS, k, SEED) for k in ks]
    finals = km.lloyd_runs_to_fixed_point(points, COLS, starts)
    stats = km.step_stats(points, COLS, finals)
    rows = [(k, float(stats.cost[i])) for i, k in enumerate(ks)]
    return spark.createDataFrame(rows, "k int, inertia double")


def customer_segments(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """k-means segments of the customer summary on standardized order count and spend."""
    summary = retail.customer_order_summary(spark, data_dir)
    feats = ["total_orders", "total_spent"]
    stats = mean_std_pop(summary, feats)
    scaled = compact(summary.select("customer_id", *[standard_scaled(c, *stats[c]).alias(c) for c in feats]))
    centroids = fitted_kmeans(scaled, feats, k)
    seg = km.assign_column(feats, centroids)
    orders = F.array(*[F.lit(float(v)) for v in centroids[:, 0]])
    spent = F.array(*[F.lit(float(v)) for v in centroids[:, 1]])
    return scaled.select("customer_id", seg.alias("segment")).select(
        "customer_id", "segment", F.element_at(orders, F.col("segment") + 1).alias("center_orders"),
        F.element_at(spent, F.col("segment") + 1).alias("center_spent"))


# ------------------------------------------------------------------------------------------- DBSCAN
def dbscan_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point: cluster (-1 for noise) and whether it is a core point."""
    pts = passenger_points(spark, data_dir)
    res = dbscan(pts, DBSCAN_EPS, DBSCAN_MIN_SAMPLES, id_col="passenger_id", x_col="age", y_col="fare")
    return checkpointed(res.select(F.col("id").alias("passenger_id"), "cluster", "is_core"))


def dbscan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = dbscan_points(spark, data_dir)
    return pts.agg(
        F.count_distinct(F.when(F.col("cluster") >= 0, F.col("cluster"))).alias("n_clusters"),
        F.count_if(F.col("cluster") == -1).alias("n_noise"),
        F.count_if(F.col("is_core")).alias("n_core"),
        F.count_if((F.col("cluster") >= 0) & ~F.col("is_core")).alias("n_border"))


# ------------------------------------------------------------------------------------------ linkage
def single_linkage(spark: SparkSession, data_dir: str, clusters: int = K) -> DataFrame:
    """Passengers merged by their closest ages and fares until ``clusters`` groups are left."""
    found = linkage.single_linkage(passenger_points(spark, data_dir), clusters, id_col="passenger_id", x_col="age", y_col="fare")
    return found.withColumnRenamed("id", "passenger_id")


KMEANS_ONE_STEP_SQL = f"""
WITH pts AS (SELECT passenger_id, age, fare FROM passengers WHERE age IS NOT NULL AND fare IS NOT NULL),
c AS (SELECT CAST(row_number() OVER (ORDER BY passenger_id) - 1 AS INTEGER) AS k, age AS ca, fare AS cf
      FROM (SELECT * FROM pts ORDER BY passenger_id LIMIT {K})),
d AS (SELECT p.passenger_id, p.age, p.fare, c.k,
             (p.age - c.ca) * (p.age - c.ca) + (p.fare - c.cf) * (p.fare - c.cf) AS d2
      FROM pts p CROSS JOIN c),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY d2, k) AS rn FROM d)
      WHERE rn = 1)
SELECT c.k AS cluster, coalesce(avg(a.age), c.ca) AS age, coalesce(avg(a.fare), c.cf) AS fare,
       count(a.passenger_id) AS n_points, (SELECT avg(d2) FROM a) AS cost
FROM c LEFT JOIN a ON a.k = c.k
GROUP BY c.k, c.ca, c.cf"""
