"""Streaming shop jobs reach the batch results, also when rerun on the same progress folder."""

import tempfile

import pytest

from conftest import assert_rows_match, data_dir
from quarry.plans import retail
from quarry.sources.loads import loaded_table
from quarry.streaming import shop


def test_order_items_stream_equals_batch_and_reruns(spark):
    out = tempfile.mkdtemp(prefix="quarry-test-items-")
    first = [tuple(r) for r in shop.order_items_stream_clean(spark, data_dir("odd"), out).collect()]
    want = [tuple(r) for r in retail.clean_order_items(spark, data_dir("odd")).collect()]
    assert_rows_match(first, want)
    again = [tuple(r) for r in shop.order_items_stream_clean(spark, data_dir("odd"), out).collect()]
    assert_rows_match(again, want)


def test_daily_orders_stream_equals_batch(spark):
    out = tempfile.mkdtemp(prefix="quarry-test-daily-")
    got = [tuple(r) for r in shop.daily_orders_stream(spark, data_dir("sf0.01"), out).collect()]
    want = [tuple(r) for r in retail.daily_orders_summary(spark, data_dir("sf0.01")).collect()]
    assert_rows_match(got, want)


def test_etl_load_counts_match_queries(spark):
    out = tempfile.mkdtemp(prefix="quarry-test-load-")
    got = {r["table_name"]: r["row_count"] for r in retail.retail_etl_load(spark, data_dir("sf0.01"), out).collect()}
    d = data_dir("sf0.01")
    assert got["customers"] == retail.clean_customers(spark, d).count()
    assert got["order_items"] == retail.clean_order_items(spark, d).count()
    assert got["customer_orders"] == retail.customer_order_summary(spark, d).count()
    assert got["daily_orders"] == retail.daily_orders_summary(spark, d).count()
    again = {r["table_name"]: r["row_count"] for r in retail.retail_etl_load(spark, d, out).collect()}
    assert again == got
    assert {name: loaded_table(spark, out, name).count() for name in got} == got


def test_load_stopped_part_way_leaves_the_tables(spark, monkeypatch):
    out = tempfile.mkdtemp(prefix="quarry-test-load-")
    retail.retail_etl_load(spark, data_dir("odd"), out)
    before = loaded_table(spark, out, "orders").count()

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(retail, "product_sales_summary_df", stop)
    with pytest.raises(KeyboardInterrupt):
        retail.retail_etl_load(spark, data_dir("sf0.01"), out)
    assert loaded_table(spark, out, "orders").count() == before
