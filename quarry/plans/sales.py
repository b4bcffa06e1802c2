"""Sales reports for marketing, built from the cleaned shop tables.

* revenue per country, and per month, quarter and year beside the year before,
* how many customers of each joining month still buy in later months,
* which products customers buy together, and how far that exceeds chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import parse_strict_timestamp
from quarry.plans.retail import (CLEAN_CUSTOMERS_SQL, CLEAN_ORDER_ITEMS_SQL, CLEAN_ORDERS_SQL, CLEAN_PRODUCTS_SQL,
                                 COMPLETED, DAILY_ORDERS_SUMMARY_SQL, ShopTables, daily_orders_summary,
                                 order_line_totals)
from quarry.session import checkpointed

PERIODS = ("month", "quarter", "year")
OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def country_sales_df(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per country: customers, their completed orders, and the revenue of those orders' lines.

    Spellings that differ in case or outer white space are one country; NULL and blank ones share a NULL row."""
    completed = orders.where(F.col("order_status") == COMPLETED).select("order_id", "customer_id")
    per_customer = (completed.join(order_line_totals(items, products), "order_id", "left")
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("_orders"), F.sum("_revenue").alias("_spent")))
    country = F.lower(F.regexp_replace("country", OUTER_SPACE, ""))
    return (customers.select("customer_id", F.when(country != "", country).alias("country"))
            .join(per_customer, "customer_id", "left")
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("n_customers"),
                 F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("n_orders"),
                 F.coalesce(F.sum("_spent"), F.lit(0.0)).alias("total_revenue")))


def country_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return country_sales_df(t.customers, t.orders, t.order_items, t.products)


def seasonal_df(daily: DataFrame) -> DataFrame:
    """The daily summary added up per month, quarter and year, with the revenue of the same period a year ago.

    Each total is laid beside the next year's by moving a copy of it one year on, so nothing is joined."""
    per_day = daily.select("*", F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), F.trunc("order_date", p).alias("period_start")) for p in PERIODS])).alias("_p"))
    totals = per_day.groupBy("_p.period", "_p.period_start").agg(
        *[F.sum(c).alias(c) for c in ("total_orders", "total_products", "total_revenue")])
    now = totals.withColumn("revenue_year_ago", F.lit(None).cast("double"))
    last_year = totals.select("period", F.add_months("period_start", 12).alias("period_start"),
                              *[F.lit(None).cast("bigint").alias(c) for c in ("total_orders", "total_products")],
                              F.lit(None).cast("double").alias("total_revenue"),
                              F.col("total_revenue").alias("revenue_year_ago"))
    columns = ("total_orders", "total_products", "total_revenue", "revenue_year_ago")
    return (now.unionByName(last_year).groupBy("period", "period_start")
            .agg(*[F.max(c).alias(c) for c in columns]).where(F.col("total_orders").isNotNull()))


def seasonal_orders_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_df(checkpointed(daily_orders_summary(spark, data_dir)))


def cohort_activity_df(raw_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per joining month and month since: customers who joined, those who bought in that month, their orders.

    A customer joined at the earliest valid time among all raw rows of that id, since later versions of a
    customer carry later times. Month 0 is always there, with zeros if nobody bought."""
    joined = (raw_customers.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.min(parse_strict_timestamp("created_at")).alias("_joined"))
              .where(F.col("_joined").isNotNull())
              .select("customer_id", F.to_date(F.trunc("_joined", "month")).alias("join_month")))
    bought = (orders.where((F.col("order_status") == COMPLETED) & F.col("created_at").isNotNull())
              .groupBy("customer_id", F.trunc("created_at", "month").alias("_month"))
              .agg(F.count(F.lit(1)).alias("_orders")))
    month_no = ((F.year("_month") - F.year("join_month")) * 12 + F.month("_month") - F.month("join_month")).cast("int")
    activity = (joined.join(bought, "customer_id")
                .select("join_month", month_no.alias("month_no"), F.lit(1).alias("_active"), "_orders")
                .where(F.col("month_no") >= 0))
    sizes = joined.groupBy("join_month").agg(F.count(F.lit(1)).alias("n_customers"))
    first_months = sizes.select("join_month", F.lit(0).alias("month_no"), F.lit(0).alias("_active"),
                                F.lit(0).cast("bigint").alias("_orders"))
    return (activity.unionByName(first_months).groupBy("join_month", "month_no")
            .agg(F.sum("_active").alias("n_active"), F.sum("_orders").alias("n_orders"))
            .join(sizes, "join_month")
            .select("join_month", "month_no", "n_customers", "n_active", "n_orders"))


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return cohort_activity_df(t.raw_customers, t.orders)


def bought_together_df(baskets: DataFrame) -> DataFrame:
    """Pairs of products in one basket, with their lift: how much more often than if bought independently.

    ``baskets`` has one row per (order_id, product_id). Pairs are counted before the products' own counts are
    joined, so a product found in a tenth of all baskets costs one row per partner there."""
    n_baskets = baskets.agg(F.count_distinct("order_id")).first()[0]
    counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    left = baskets.select("order_id", F.col("product_id").alias("product_a"))
    right = baskets.select("order_id", F.col("product_id").alias("product_b"))
    together = (left.join(right, "order_id").where(F.col("product_a") < F.col("product_b"))
                .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_together")))
    lift = (F.col("n_together").cast("double") * F.lit(float(n_baskets))
            / (F.col("n_a").cast("double") * F.col("n_b")))
    return (together.join(counts.toDF("product_a", "n_a"), "product_a")
            .join(counts.toDF("product_b", "n_b"), "product_b")
            .select("product_a", "product_b", "n_together", "n_a", "n_b", lift.alias("lift")))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    completed = t.orders.where(F.col("order_status") == COMPLETED).select("order_id")
    baskets = t.order_items.join(completed, "order_id", "left_semi").select("order_id", "product_id").distinct()
    return bought_together_df(checkpointed(baskets))


COUNTRY_SALES_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_CUSTOMERS_SQL}), o AS ({CLEAN_ORDERS_SQL}), i AS ({CLEAN_ORDER_ITEMS_SQL}), p AS ({CLEAN_PRODUCTS_SQL}),
named AS (SELECT customer_id, nullif(lower(trim(country)), '') AS country FROM c),
done AS (SELECT order_id, country FROM o JOIN named USING (customer_id) WHERE order_status = 'completed')
SELECT n.country, n.n_customers,
       (SELECT count(*) FROM done d WHERE d.country IS NOT DISTINCT FROM n.country) AS n_orders,
       coalesce((SELECT sum(i.quantity * p.price) FROM done d JOIN i USING (order_id) JOIN p USING (product_id)
                 WHERE d.country IS NOT DISTINCT FROM n.country), 0.0) AS total_revenue
FROM (SELECT country, count(*) AS n_customers FROM named GROUP BY country) n"""

SEASONAL_ORDERS_SUMMARY_SQL = f"""
WITH d AS ({DAILY_ORDERS_SUMMARY_SQL}),
t AS (SELECT period, CAST(date_trunc(period, order_date) AS DATE) AS period_start,
             CAST(sum(total_orders) AS BIGINT) AS total_orders, CAST(sum(total_products) AS BIGINT) AS total_products,
             sum(total_revenue) AS total_revenue
      FROM d CROSS JOIN (VALUES ('month'), ('quarter'), ('year')) k(period) GROUP BY ALL)
SELECT t.*, y.total_revenue AS revenue_year_ago
FROM t LEFT JOIN t y ON y.period = t.period AND y.period_start = CAST(t.period_start - INTERVAL 1 YEAR AS DATE)"""

SIGNUP_COHORT_ACTIVITY_SQL = f"""
WITH o AS ({CLEAN_ORDERS_SQL}),
j AS (SELECT customer_id, CAST(date_trunc('month', min(ts)) AS DATE) AS join_month
      FROM (SELECT customer_id, try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS ts FROM raw_customers
            WHERE regexp_full_match(created_at, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}'))
      WHERE customer_id IS NOT NULL AND ts IS NOT NULL GROUP BY customer_id),
a AS (SELECT join_month, CAST(date_diff('month', join_month, o.created_at) AS INTEGER) AS month_no, customer_id
      FROM j JOIN o USING (customer_id) WHERE order_status = 'completed' AND o.created_at IS NOT NULL),
m AS (SELECT join_month, month_no FROM a WHERE month_no >= 0 UNION SELECT join_month, 0 FROM j)
SELECT m.join_month, m.month_no, (SELECT count(*) FROM j WHERE j.join_month = m.join_month) AS n_customers,
       count(DISTINCT a.customer_id) AS n_active, count(a.customer_id) AS n_orders
FROM m LEFT JOIN a ON a.join_month = m.join_month AND a.month_no = m.month_no
GROUP BY m.join_month, m.month_no"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH o AS ({CLEAN_ORDERS_SQL}), i AS ({CLEAN_ORDER_ITEMS_SQL}),
b AS (SELECT DISTINCT order_id, product_id FROM i JOIN o USING (order_id) WHERE order_status = 'completed'),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
t AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT t.*, a.n AS n_a, c.n AS n_b,
       CAST(n_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (a.n * c.n) AS lift
FROM t JOIN n a ON a.product_id = product_a JOIN n c ON c.product_id = product_b"""
