"""Streams read tables stored as folders, and remember rejected lines; the rows are made up for the test."""

from quarry.plans import retail
from quarry.sources.tables import RAW_SHOP_SCHEMAS
from quarry.streaming.shop import order_items_stream_clean


def test_a_rejected_line_does_not_come_back(spark, tmp_path):
    def write(name, rows, mode="overwrite"):
        spark.createDataFrame(rows, RAW_SHOP_SCHEMAS[name]).coalesce(1).write.mode(mode).parquet(str(tmp_path / f"{name}.parquet"))

    write("raw_orders", [(1, 1, "completed", "2024-01-01 00:00:00")])
    write("raw_products", [(1, "pen", 2.0)])
    write("raw_order_items", [(10, 1, 1, 3), (11, 99, 1, 1)])
    out = str(tmp_path / "out")
    assert {r["order_item_id"] for r in order_items_stream_clean(spark, str(tmp_path), out).collect()} == {10}
    write("raw_order_items", [(11, 1, 1, 1), (12, 1, 1, -4), (10, 1, 1, 8)], "append")
    rows = {r["order_item_id"]: r["quantity"] for r in order_items_stream_clean(spark, str(tmp_path), out).collect()}
    assert rows == {10: 3, 12: None}


def test_quality_report_of_empty_tables_counts_zero(spark):
    empty = [spark.createDataFrame([], RAW_SHOP_SCHEMAS[t] + ", _src_file string, _src_row long")
             for t in ("raw_customers", "raw_orders", "raw_products", "raw_order_items")]
    assert all(r[-1] == 0 for r in retail.quality_report_df(*empty).collect())
