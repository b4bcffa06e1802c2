"""Shop ETL: clean the four raw exports, report what the rules changed, and build the sales summaries.

Cleaning rules (per table, in this order):

* customers   -- newest version per ``customer_id`` (a NULL or unparseable ``created_at`` counts as
  newest, ties to the later file row), drop NULL ids, NULL out malformed e-mails, parse ``created_at``.
* orders      -- newest version per ``order_id``, drop NULL ids, drop orders whose customer is in no raw
  customer row, parse ``created_at``, normalise the status.
* products    -- first row per ``product_id`` in file order, drop NULL ids, NULL out negative prices.
* order_items -- first row per ``order_item_id`` in file order, drop NULL ids, drop lines whose order or
  product is in no raw parent row, NULL out negative quantities.

Parents are checked against the *raw* tables, so lines of an order that cleaning drops survive; the
``*_cascade`` variant checks against the cleaned parents instead.

Scale notes: deduplication is a partial (map-side) aggregation, so a key with millions of copies costs one
candidate row per map task. Summaries aggregate order lines per order first (the largest table shrinks
before joining orders) and aggregate per customer / product before joining the dimension. Where lines need
their product's price, both sides carry a salt, so the gift-wrap product's lines spread over many tasks. Parent checks are
semi joins: Catalyst broadcasts a parent only when its measured size is under the broadcast threshold,
otherwise sort-merges, and AQE splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import (is_invalid_email, normalize_category, null_if_negative,
                                      parse_strict_timestamp, valid_email_or_null, whole_days_between)
from quarry.operators.dedup import group_copies, keep_one_per_key
from quarry.sources.files import read_delimited
from quarry.sources.loads import TableLoad, load_folder
from quarry.sources.tables import RAW_SHOP_SCHEMAS, position_struct, read_table

# Order statuses kept as they are after lower-casing; everything else becomes 'unknown'.
ORDER_STATUSES = ("completed", "pending", "cancelled", "returned")
COMPLETED = "completed"
PRICE_SALTS = 32


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw shop export with its declared schema and file position."""
    return read_table(spark, data_dir, name, with_position=True, schema=RAW_SHOP_SCHEMAS[name])


# ---------------------------------------------------------------------------------------------- ordering
def _newest_first_order(ts_col: str = "_ts"):
    """Ordering for "keep the newest": unparseable/NULL times win, then the latest time, then file order."""
    ts = F.col(ts_col)
    return [ts.isNull(), ts, position_struct()]


def _first_in_file_order():
    return [position_struct()]


# ------------------------------------------------------------------------------------------- operators
def clean_customers_df(raw_customers: DataFrame) -> DataFrame:
    src = raw_customers.withColumn("_ts", parse_strict_timestamp("created_at"))
    best = keep_one_per_key(src, "customer_id", _newest_first_order(), "max",
                            payload=["email", "country", "_ts"])
    return best.select("customer_id", valid_email_or_null("email").alias("email"), "country",
                       F.col("_ts").alias("created_at"))


def clean_orders_df(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    src = raw_orders.withColumn("_ts", parse_strict_timestamp("created_at"))
    best = keep_one_per_key(src, "order_id", _newest_first_order(), "max",
                            payload=["customer_id", "order_status", "_ts"])
    parents = raw_customers.select("customer_id")
    return (best.where(F.col("customer_id").isNotNull())
            .join(parents, "customer_id", "left_semi")
            .select("order_id", "customer_id",
                    normalize_category("order_status", ORDER_STATUSES).alias("order_status"),
                    F.col("_ts").alias("created_at")))


def clean_products_df(raw_products: DataFrame) -> DataFrame:
    best = keep_one_per_key(raw_products, "product_id", _first_in_file_order(), "min",
                            payload=["name", "price"])
    return best.select("product_id", "name", null_if_negative("price").alias("price"))


def _first_order_items(raw_order_items: DataFrame) -> DataFrame:
    best = keep_one_per_key(raw_order_items, "order_item_id", _first_in_file_order(), "min",
                            payload=["order_id", "product_id", "quantity"])
    return best.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())


def _finish_items(df: DataFrame) -> DataFrame:
    return df.select("order_item_id", "order_id", "product_id",
                     null_if_negative("quantity").alias("quantity"))


def clean_order_items_df(raw_order_items: DataFrame, raw_orders: DataFrame,
                         raw_products: DataFrame) -> DataFrame:
    kept = (_first_order_items(raw_order_items)
            .join(raw_orders.select("order_id"), "order_id", "left_semi")
            .join(raw_products.select("product_id"), "product_id", "left_semi"))
    return _finish_items(kept)


def clean_order_items_cascade_df(raw_order_items: DataFrame, cleaned_orders: DataFrame,
                                 cleaned_products: DataFrame) -> DataFrame:
    kept = (_first_order_items(raw_order_items)
            .join(cleaned_orders.select("order_id"), "order_id", "left_semi")
            .join(cleaned_products.select("product_id"), "product_id", "left_semi"))
    return _finish_items(kept)


def order_line_totals(cleaned_items: DataFrame, cleaned_products: DataFrame) -> DataFrame:
    """Per order: summed quantity and revenue (quantity x price, NULL if either is NULL) of its lines."""
    # One product can be on a tenth of all lines, so its lines are dealt over PRICE_SALTS copies of its price.
    salted = cleaned_items.withColumn("_salt", F.pmod(F.xxhash64("order_item_id"), F.lit(PRICE_SALTS)).cast("int"))
    prices = cleaned_products.select("product_id", "price",
                                     F.explode(F.sequence(F.lit(0), F.lit(PRICE_SALTS - 1))).alias("_salt"))
    # Spark takes the copies to be as few as the products, and would send all of them to every executor.
    lines = salted.join(prices.hint("merge"), ["product_id", "_salt"], "left")
    return (lines.groupBy("order_id")
            .agg(F.sum("quantity").alias("_items"),
                 F.sum(F.col("quantity") * F.col("price")).alias("_revenue")))


def customer_order_summary_df(cleaned_orders: DataFrame, cleaned_customers: DataFrame,
                              cleaned_items: DataFrame, cleaned_products: DataFrame,
                              keep_null_keys: bool = False) -> DataFrame:
    """Per customer with a completed order: orders, items, spend, first/last order time, lifetime.

    Orders without lines count as orders with no items. By default customers whose e-mail or country is
    NULL are left out (they cannot be reported by those keys); ``keep_null_keys`` keeps them.
    """
    completed = cleaned_orders.where(F.col("order_status") == COMPLETED)
    per_order = completed.join(order_line_totals(cleaned_items, cleaned_products), "order_id", "left")
    per_customer = (per_order.groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("total_orders"),
                         F.coalesce(F.sum("_items"), F.lit(0)).cast("bigint").alias("total_items"),
                         F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("total_spent"),
                         F.min("created_at").alias("first_order_date"),
                         F.max("created_at").alias("last_order_date")))
    customers = cleaned_customers.select("customer_id", "email", "country")
    if not keep_null_keys:
        customers = customers.where(F.col("email").isNotNull() & F.col("country").isNotNull())
    return (per_customer.join(customers, "customer_id", "inner")
            .select("customer_id", "email", "country", "total_orders", "total_items", "total_spent",
                    "first_order_date", "last_order_date",
                    whole_days_between("first_order_date", "last_order_date")
                    .alias("customer_lifetime_days")))


def product_sales_summary_df(cleaned_orders: DataFrame, cleaned_items: DataFrame,
                             cleaned_products: DataFrame) -> DataFrame:
    """Per product sold on a completed order: quantity sold and revenue. Unsold or unnamed products are
    absent."""
    completed = cleaned_orders.where(F.col("order_status") == COMPLETED).select("order_id")
    lines = cleaned_items.join(completed, "order_id", "left_semi")
    per_product = lines.groupBy("product_id").agg(F.sum("quantity").alias("_qty"))
    # A product has one price, so summing quantity x price over its lines equals price x summed quantity
    # (lines with a NULL quantity drop out of both). Aggregating quantity first keeps the hot gift-wrap
    # product out of the join entirely.
    products = cleaned_products.where(F.col("name").isNotNull())
    return (per_product.join(products, "product_id", "inner")
            .select("product_id", "name",
                    F.coalesce(F.col("_qty"), F.lit(0)).cast("bigint").alias("total_quantity_sold"),
                    F.coalesce(F.col("_qty") * F.col("price"), F.lit(0.0)).alias("total_revenue")))


def daily_orders_summary_df(cleaned_orders: DataFrame, cleaned_items: DataFrame,
                            cleaned_products: DataFrame) -> DataFrame:
    """Per calendar day: completed orders that have lines, units sold and revenue."""
    completed = cleaned_orders.where((F.col("order_status") == COMPLETED) & F.col("created_at").isNotNull())
    per_order = completed.join(order_line_totals(cleaned_items, cleaned_products), "order_id", "inner")
    return (per_order.groupBy(F.to_date("created_at").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.coalesce(F.sum("_items"), F.lit(0)).cast("bigint").alias("total_products"),
                 F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("total_revenue")))


# ------------------------------------------------------------------------------------- quality report
def _report_rows(table: str, counts: DataFrame, rules: list[str]) -> DataFrame:
    return (counts.select(*[F.col(r).cast("bigint") for r in rules])
            .unpivot([], rules, "rule", "n_rows")
            .select(F.lit(table).alias("table_name"), "rule", "n_rows"))


def _parent_flag(df: DataFrame, parent: DataFrame, key: str, flag: str) -> DataFrame:
    keys = parent.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, key, "left")


def quality_report_df(raw_customers: DataFrame, raw_orders: DataFrame, raw_products: DataFrame,
                      raw_order_items: DataFrame) -> DataFrame:
    """Per table and rule, how many rows each cleaning rule found or changed (zeros included)."""
    cnt = F.count_if

    # customers
    c = group_copies(raw_customers.withColumn("_ts", parse_strict_timestamp("created_at")),
                     "customer_id", _newest_first_order(), "max", payload=["email", "_ts"])
    ok = F.col("customer_id").isNotNull()
    customers = c.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows_in"),
        (F.coalesce(F.sum("_copies"), F.lit(0)) - F.count(F.lit(1))).alias("duplicates_removed"),
        cnt(~ok).alias("missing_ids_removed"),
        cnt(ok & is_invalid_email("email")).alias("invalid_emails_nulled"),
        cnt(ok & valid_email_or_null("email").isNull()).alias("emails_null"),
        cnt(ok & F.col("_ts").isNull()).alias("dates_null"),
        cnt(ok).alias("rows_out"))

    # orders
    o = group_copies(raw_orders.withColumn("_ts", parse_strict_timestamp("created_at")),
                     "order_id", _newest_first_order(), "max",
                     payload=["customer_id", "order_status", "_ts"])
    o = _parent_flag(o, raw_customers, "customer_id", "_has_customer")
    ids = F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
    ok = ids & F.col("_has_customer").isNotNull()
    status = normalize_category("order_status", ORDER_STATUSES)
    orders = o.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows_in"),
        (F.coalesce(F.sum("_copies"), F.lit(0)) - F.count(F.lit(1))).alias("duplicates_removed"),
        cnt(~ids).alias("missing_ids_removed"),
        cnt(ids & F.col("_has_customer").isNull()).alias("orphans_removed_customers"),
        cnt(ok & F.col("_ts").isNull()).alias("dates_null"),
        cnt(ok & (status == "unknown")).alias("statuses_unknown"),
        cnt(ok).alias("rows_out"))

    # products
    p = group_copies(raw_products, "product_id", _first_in_file_order(), "min", payload=["price"])
    ok = F.col("product_id").isNotNull()
    products = p.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows_in"),
        (F.coalesce(F.sum("_copies"), F.lit(0)) - F.count(F.lit(1))).alias("duplicates_removed"),
        cnt(~ok).alias("missing_ids_removed"),
        cnt(ok & (F.col("price") < 0)).alias("negatives_nulled"),
        cnt(ok).alias("rows_out"))

    # order items
    i = group_copies(raw_order_items, "order_item_id", _first_in_file_order(), "min",
                     payload=["order_id", "product_id", "quantity"])
    i = _parent_flag(i, raw_orders, "order_id", "_has_order")
    i = _parent_flag(i, raw_products, "product_id", "_has_product")
    ids = (F.col("order_item_id").isNotNull() & F.col("order_id").isNotNull()
           & F.col("product_id").isNotNull())
    has_order = F.col("_has_order").isNotNull()
    ok = ids & has_order & F.col("_has_product").isNotNull()
    items = i.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows_in"),
        (F.coalesce(F.sum("_copies"), F.lit(0)) - F.count(F.lit(1))).alias("duplicates_removed"),
        cnt(~ids).alias("missing_ids_removed"),
        cnt(ids & ~has_order).alias("orphans_removed_orders"),
        cnt(ids & has_order & F.col("_has_product").isNull()).alias("orphans_removed_products"),
        cnt(ok & (F.col("quantity") < 0)).alias("negatives_nulled"),
        cnt(ok).alias("rows_out"))

    return (_report_rows("customers", customers, customers.columns)
            .unionByName(_report_rows("orders", orders, orders.columns))
            .unionByName(_report_rows("products", products, products.columns))
            .unionByName(_report_rows("order_items", items, items.columns)))


def orphan_rows_df(raw_customers: DataFrame, raw_orders: DataFrame, raw_products: DataFrame,
                   raw_order_items: DataFrame) -> DataFrame:
    """Raw child rows whose non-null foreign key has no parent row, one row per failed relation."""
    def orphans(child, parent, fk, child_table, child_key, relation):
        return (child.where(F.col(fk).isNotNull())
                .join(parent.select(fk), fk, "left_anti")
                .select(F.lit(child_table).alias("child_table"), F.col(child_key).alias("child_id"),
                        F.lit(relation).alias("relation"), F.col(fk).alias("missing_id")))

    return (orphans(raw_orders, raw_customers, "customer_id", "orders", "order_id", "customer")
            .unionByName(orphans(raw_order_items, raw_orders, "order_id", "order_items",
                                 "order_item_id", "order"))
            .unionByName(orphans(raw_order_items, raw_products, "product_id", "order_items",
                                 "order_item_id", "product")))


# ------------------------------------------------------------------------------------------------ jobs
class ShopTables:
    """The raw exports of one data folder and the cleaned tables derived from them (all lazy)."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.raw_customers = read_raw(spark, data_dir, "raw_customers")
        self.raw_orders = read_raw(spark, data_dir, "raw_orders")
        self.raw_products = read_raw(spark, data_dir, "raw_products")
        self.raw_order_items = read_raw(spark, data_dir, "raw_order_items")

    @property
    def customers(self) -> DataFrame:
        return clean_customers_df(self.raw_customers)

    @property
    def orders(self) -> DataFrame:
        return clean_orders_df(self.raw_orders, self.raw_customers)

    @property
    def products(self) -> DataFrame:
        return clean_products_df(self.raw_products)

    @property
    def order_items(self) -> DataFrame:
        return clean_order_items_df(self.raw_order_items, self.raw_orders, self.raw_products)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopTables(spark, data_dir).customers


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopTables(spark, data_dir).orders


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopTables(spark, data_dir).products


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopTables(spark, data_dir).order_items


def clean_order_items_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return clean_order_items_cascade_df(t.raw_order_items, t.orders, t.products)


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return customer_order_summary_df(t.orders, t.customers, t.order_items, t.products)


def customer_order_summary_all_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return customer_order_summary_df(t.orders, t.customers, t.order_items, t.products,
                                     keep_null_keys=True)


def product_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return product_sales_summary_df(t.orders, t.order_items, t.products)


def daily_orders_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return daily_orders_summary_df(t.orders, t.order_items, t.products)


def etl_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return quality_report_df(t.raw_customers, t.raw_orders, t.raw_products, t.raw_order_items)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return orphan_rows_df(t.raw_customers, t.raw_orders, t.raw_products, t.raw_order_items)


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (ShopTables(spark, data_dir).orders.groupBy("order_status")
            .agg(F.count(F.lit(1)).alias("n_orders")))


# ------------------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their names) that state what the
# jobs above return; the test suite compares each job with its statement. File order is the scan order.
_TS_SQL = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
           "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")
_EMAIL_SQL = r"regexp_full_match(email, '[\p{L}\p{Nd}_.-]+@[\p{L}\p{Nd}_.-]+\.[\p{L}\p{Nd}_]+')"
_STATUS_SQL = ("CASE WHEN lower(order_status) IN ('completed', 'pending', 'cancelled', 'returned') "
               "THEN lower(order_status) ELSE 'unknown' END")

SHOP_CLEANING_CTES_SQL = f"""
cust_best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ts IS NULL DESC, ts DESC, pos DESC) AS rn
    FROM (SELECT *, row_number() OVER () AS pos, {_TS_SQL.format(c='created_at')} AS ts FROM raw_customers))
  WHERE rn = 1),
clean_customers AS (
  SELECT customer_id, CASE WHEN {_EMAIL_SQL} THEN email END AS email, country, ts AS created_at
  FROM cust_best WHERE customer_id IS NOT NULL),
ord_best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts IS NULL DESC, ts DESC, pos DESC) AS rn
    FROM (SELECT *, row_number() OVER () AS pos, {_TS_SQL.format(c='created_at')} AS ts FROM raw_orders))
  WHERE rn = 1),
clean_orders AS (
  SELECT order_id, customer_id, {_STATUS_SQL} AS order_status, ts AS created_at
  FROM ord_best
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    AND customer_id IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)),
prod_best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY pos) AS rn
    FROM (SELECT *, row_number() OVER () AS pos FROM raw_products))
  WHERE rn = 1),
clean_products AS (
  SELECT product_id, name, CASE WHEN price < 0 THEN NULL ELSE price END AS price
  FROM prod_best WHERE product_id IS NOT NULL),
item_best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY pos) AS rn
    FROM (SELECT *, row_number() OVER () AS pos FROM raw_order_items))
  WHERE rn = 1),
item_ids_ok AS (
  SELECT * FROM item_best
  WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL),
clean_order_items AS (
  SELECT order_item_id, order_id, product_id, CASE WHEN quantity < 0 THEN NULL ELSE quantity END AS quantity
  FROM item_ids_ok
  WHERE order_id IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
    AND product_id IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL))
"""


def _with_cleaning(select: str) -> str:
    return f"WITH {SHOP_CLEANING_CTES_SQL}\n{select}"


CLEAN_CUSTOMERS_SQL = _with_cleaning("SELECT * FROM clean_customers")
CLEAN_ORDERS_SQL = _with_cleaning("SELECT * FROM clean_orders")
CLEAN_PRODUCTS_SQL = _with_cleaning("SELECT * FROM clean_products")
CLEAN_ORDER_ITEMS_SQL = _with_cleaning("SELECT * FROM clean_order_items")
CLEAN_ORDER_ITEMS_CASCADE_SQL = _with_cleaning("""
SELECT order_item_id, order_id, product_id, CASE WHEN quantity < 0 THEN NULL ELSE quantity END AS quantity
FROM item_ids_ok
WHERE order_id IN (SELECT order_id FROM clean_orders)
  AND product_id IN (SELECT product_id FROM clean_products)""")

_CUSTOMER_SUMMARY_SELECT = """
SELECT c.customer_id, c.email, c.country,
       count(DISTINCT o.order_id) AS total_orders,
       CAST(coalesce(sum(i.quantity), 0) AS BIGINT) AS total_items,
       CAST(coalesce(sum(i.quantity * p.price), 0) AS DOUBLE) AS total_spent,
       min(o.created_at) AS first_order_date,
       max(o.created_at) AS last_order_date,
       CAST(floor((epoch_us(max(o.created_at)) - epoch_us(min(o.created_at))) / 86400000000) AS INTEGER)
         AS customer_lifetime_days
FROM clean_orders o
JOIN clean_customers c ON c.customer_id = o.customer_id
LEFT JOIN clean_order_items i ON i.order_id = o.order_id
LEFT JOIN clean_products p ON p.product_id = i.product_id
WHERE o.order_status = 'completed' {extra}
GROUP BY c.customer_id, c.email, c.country"""
CUSTOMER_ORDER_SUMMARY_SQL = _with_cleaning(_CUSTOMER_SUMMARY_SELECT.format(
    extra="AND c.email IS NOT NULL AND c.country IS NOT NULL"))
CUSTOMER_ORDER_SUMMARY_ALL_KEYS_SQL = _with_cleaning(_CUSTOMER_SUMMARY_SELECT.format(extra=""))

PRODUCT_SALES_SUMMARY_SQL = _with_cleaning("""
SELECT p.product_id, p.name,
       CAST(coalesce(sum(i.quantity), 0) AS BIGINT) AS total_quantity_sold,
       CAST(coalesce(sum(i.quantity * p.price), 0) AS DOUBLE) AS total_revenue
FROM clean_order_items i
JOIN clean_orders o ON o.order_id = i.order_id AND o.order_status = 'completed'
JOIN clean_products p ON p.product_id = i.product_id
WHERE p.name IS NOT NULL
GROUP BY p.product_id, p.name""")

DAILY_ORDERS_SUMMARY_SQL = _with_cleaning("""
SELECT CAST(o.created_at AS DATE) AS order_date,
       count(DISTINCT o.order_id) AS total_orders,
       CAST(coalesce(sum(i.quantity), 0) AS BIGINT) AS total_products,
       CAST(coalesce(sum(i.quantity * p.price), 0) AS DOUBLE) AS total_revenue
FROM clean_orders o
JOIN clean_order_items i ON i.order_id = o.order_id
JOIN clean_products p ON p.product_id = i.product_id
WHERE o.order_status = 'completed' AND o.created_at IS NOT NULL
GROUP BY 1""")

ORDER_STATUS_COUNTS_SQL = _with_cleaning(
    "SELECT order_status, count(*) AS n_orders FROM clean_orders GROUP BY order_status")

ETL_QUALITY_REPORT_SQL = _with_cleaning("""
SELECT 'customers' AS table_name, rule, n_rows FROM (
  SELECT 'rows_in' AS rule, (SELECT count(*) FROM raw_customers) AS n_rows
  UNION ALL SELECT 'duplicates_removed', (SELECT count(*) FROM raw_customers) - (SELECT count(*) FROM cust_best)
  UNION ALL SELECT 'missing_ids_removed', (SELECT count(*) FROM cust_best WHERE customer_id IS NULL)
  UNION ALL SELECT 'invalid_emails_nulled', (SELECT count(*) FROM cust_best
      WHERE customer_id IS NOT NULL AND email IS NOT NULL AND NOT """ + _EMAIL_SQL + """)
  UNION ALL SELECT 'emails_null', (SELECT count(*) FROM clean_customers WHERE email IS NULL)
  UNION ALL SELECT 'dates_null', (SELECT count(*) FROM clean_customers WHERE created_at IS NULL)
  UNION ALL SELECT 'rows_out', (SELECT count(*) FROM clean_customers))
UNION ALL
SELECT 'orders', rule, n_rows FROM (
  SELECT 'rows_in' AS rule, (SELECT count(*) FROM raw_orders) AS n_rows
  UNION ALL SELECT 'duplicates_removed', (SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM ord_best)
  UNION ALL SELECT 'missing_ids_removed', (SELECT count(*) FROM ord_best
      WHERE order_id IS NULL OR customer_id IS NULL)
  UNION ALL SELECT 'orphans_removed_customers', (SELECT count(*) FROM ord_best
      WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
        AND customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL))
  UNION ALL SELECT 'dates_null', (SELECT count(*) FROM clean_orders WHERE created_at IS NULL)
  UNION ALL SELECT 'statuses_unknown', (SELECT count(*) FROM clean_orders WHERE order_status = 'unknown')
  UNION ALL SELECT 'rows_out', (SELECT count(*) FROM clean_orders))
UNION ALL
SELECT 'products', rule, n_rows FROM (
  SELECT 'rows_in' AS rule, (SELECT count(*) FROM raw_products) AS n_rows
  UNION ALL SELECT 'duplicates_removed', (SELECT count(*) FROM raw_products) - (SELECT count(*) FROM prod_best)
  UNION ALL SELECT 'missing_ids_removed', (SELECT count(*) FROM prod_best WHERE product_id IS NULL)
  UNION ALL SELECT 'negatives_nulled', (SELECT count(*) FROM prod_best WHERE product_id IS NOT NULL AND price < 0)
  UNION ALL SELECT 'rows_out', (SELECT count(*) FROM clean_products))
UNION ALL
SELECT 'order_items', rule, n_rows FROM (
  SELECT 'rows_in' AS rule, (SELECT count(*) FROM raw_order_items) AS n_rows
  UNION ALL SELECT 'duplicates_removed', (SELECT count(*) FROM raw_order_items) - (SELECT count(*) FROM item_best)
  UNION ALL SELECT 'missing_ids_removed', (SELECT count(*) FROM item_best) - (SELECT count(*) FROM item_ids_ok)
  UNION ALL SELECT 'orphans_removed_orders', (SELECT count(*) FROM item_ids_ok
      WHERE order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL))
  UNION ALL SELECT 'orphans_removed_products', (SELECT count(*) FROM item_ids_ok
      WHERE order_id IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
        AND product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL))
  UNION ALL SELECT 'negatives_nulled', (SELECT count(*) FROM clean_order_items
      WHERE order_item_id IN (SELECT order_item_id FROM item_ids_ok WHERE quantity < 0))
  UNION ALL SELECT 'rows_out', (SELECT count(*) FROM clean_order_items))""")

ORPHAN_ROWS_SQL = """
SELECT 'orders' AS child_table, order_id AS child_id, 'customer' AS relation, customer_id AS missing_id
FROM raw_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'order_items', order_item_id, 'order', order_id
FROM raw_order_items
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_items', order_item_id, 'product', product_id
FROM raw_order_items
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL)
"""


# ------------------------------------------------------------------------------------------ load job
def retail_etl_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the raw exports with declared schemas, clean them, build the three summaries, and replace the
    seven tables under ``out_dir`` (default: one fixed folder per data folder, in the checkpoint storage).

    :func:`quarry.sources.loads.loaded_table` reads the newest load. The summaries are built from the cleaned
    tables as written, so the cleaning runs once. Returns the rows written per table."""
    load = TableLoad(spark, out_dir or load_folder(spark, "retail_load", data_dir))
    t = ShopTables(spark, data_dir)
    customers, orders, products, items = (load.write(name, df) for name, df in (
        ("customers", t.customers), ("orders", t.orders), ("products", t.products), ("order_items", t.order_items)))
    load.write("customer_orders", customer_order_summary_df(orders, customers, items, products))
    load.write("product_sales", product_sales_summary_df(orders, items, products))
    load.write("daily_orders", daily_orders_summary_df(orders, items, products))
    return load.publish()


def import_shop_exports(spark: SparkSession, export_dir: str, out_dir: str) -> DataFrame:
    """Read the shop's four delimited exports (``<table>.csv``, one file or a folder of part files each) with
    declared types, and replace the four typed tables under ``out_dir``. Every table keeps its records' place in
    the export as ``row_no``, from 1. Returns the imported customers."""
    load = TableLoad(spark, out_dir)
    tables = {name: load.write(name, read_delimited(spark, f"{export_dir}/{name}.csv", schema, multiline=True, row_number=True))
              for name, schema in RAW_SHOP_SCHEMAS.items()}
    load.publish()
    return tables["raw_customers"]
