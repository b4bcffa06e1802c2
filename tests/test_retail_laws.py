"""Laws of the shop jobs: the quality report balances, the cascade is a subset, cleaning is idempotent."""

import pytest

from conftest import data_dir
from quarry.plans import retail


@pytest.mark.parametrize("folder", ["odd"])
def test_quality_report_balances(spark, folder):
    rows = retail.etl_quality_report(spark, data_dir(folder)).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r["table_name"], {})[r["rule"]] = r["n_rows"]
    removals = ["duplicates_removed", "missing_ids_removed", "orphans_removed_customers",
                "orphans_removed_orders", "orphans_removed_products"]
    for table, rules in by_table.items():
        removed = sum(rules.get(k, 0) for k in removals)
        assert rules["rows_in"] - removed == rules["rows_out"], table
    assert by_table["orders"]["rows_out"] == retail.clean_orders(spark, data_dir(folder)).count()


def test_cascade_is_subset(spark):
    d = data_dir("odd")
    plain = {tuple(r) for r in retail.clean_order_items(spark, d).collect()}
    cascade = {tuple(r) for r in retail.clean_order_items_cascade(spark, d).collect()}
    assert cascade <= plain


def test_clean_products_idempotent(spark):
    d = data_dir("odd")
    once = retail.clean_products(spark, d)
    again = retail.clean_products_df(once.select("*", once["product_id"].alias("_src_row"),
                                                  once["product_id"].cast("string").alias("_src_file")))
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in once.collect()}


def test_order_lines_get_prices_without_a_broadcast_of_all_copies(spark, capsys):
    items = spark.createDataFrame([(1, 1, 7, 2), (2, 1, 8, None), (3, 2, 7, 1), (4, 3, 9, 5)],
                                  "order_item_id long, order_id long, product_id long, quantity long")
    products = spark.range(7, 9).selectExpr("id AS product_id", "id / 2D - 2 AS price")
    totals = retail.order_line_totals(items, products)
    totals.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(tuple(r) for r in totals.collect()) == [(1, 2, 3.0), (2, 1, 1.5), (3, 5, None)]
