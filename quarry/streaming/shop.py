"""Streaming shop jobs: clean order lines as they arrive, and keep the daily summary current.

Both read the raw exports as file streams (new files in the data folder are new input) and process each
micro-batch with ``foreachBatch``. Every batch writes its output under a folder named by the batch id in
overwrite mode, so a batch replayed after a restart replaces its own earlier attempt instead of adding to
it; the stream's checkpoint location records which batches are done. Outputs live under the shared
checkpoint storage unless a folder is given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import retail
from quarry.session import scratch_dir, ship_package
from quarry.sources.tables import POSITION_COLUMNS, RAW_SHOP_SCHEMAS, read_if_written, read_table, stream_path

SUMMARY_SCHEMA = "order_date date, total_orders bigint, total_products bigint, total_revenue double"


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return (spark.readStream.schema(RAW_SHOP_SCHEMAS[name]).parquet(stream_path(data_dir, name))
            .select("*", F.col("_metadata.file_name").alias(POSITION_COLUMNS[0]),
                    F.col("_metadata.row_index").alias(POSITION_COLUMNS[1])))


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def order_items_stream_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append each accepted order line once: the first arrival of an order_item_id wins, lines with NULL
    ids or unknown raw parents are dropped, negative quantities become NULL."""
    out = out_dir or scratch_dir(spark, f"order_items_stream/{uuid.uuid4().hex}")
    items_path, seen_path = f"{out}/items", f"{out}/seen"
    raw_orders = read_table(spark, data_dir, "raw_orders", schema=RAW_SHOP_SCHEMAS["raw_orders"])
    raw_products = read_table(spark, data_dir, "raw_products", schema=RAW_SHOP_SCHEMAS["raw_products"])

    def process(batch: DataFrame, batch_id: int) -> None:
        # An id counts as arrived also when its line was rejected, so a later copy cannot take its place.
        arrived = batch.select("order_item_id").where("order_item_id is not null").distinct()
        seen = read_if_written(spark, seen_path, "order_item_id bigint, batch_id bigint")
        if seen is not None:
            batch = batch.join(seen.where(F.col("batch_id") < batch_id).select("order_item_id"), "order_item_id", "left_anti")
        cleaned = retail.clean_order_items_df(batch, raw_orders, raw_products)
        arrived.write.mode("overwrite").parquet(f"{seen_path}/batch_id={batch_id}")
        cleaned.write.mode("overwrite").parquet(f"{items_path}/batch_id={batch_id}")

    _run(_stream(spark, data_dir, "raw_order_items").writeStream.foreachBatch(process),
         f"{out}/_checkpoint")
    accepted = read_if_written(spark, items_path, RAW_SHOP_SCHEMAS["raw_order_items"])
    return spark.createDataFrame([], RAW_SHOP_SCHEMAS["raw_order_items"]) if accepted is None else accepted


def daily_orders_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily summary kept current while orders and order lines stream in.

    Each stream appends its raw batches (with file position) to a state folder; after every batch the
    summary is rebuilt from the state, so a late order update (a newer version of an order) moves that
    order's contribution to its new day or removes it."""
    out = out_dir or scratch_dir(spark, f"daily_orders_stream/{uuid.uuid4().hex}")
    state = {name: f"{out}/state/{name}" for name in ("raw_orders", "raw_order_items")}
    summary_path = f"{out}/daily_orders"
    raw_customers = read_table(spark, data_dir, "raw_customers", with_position=True,
                               schema=RAW_SHOP_SCHEMAS["raw_customers"])
    raw_products = read_table(spark, data_dir, "raw_products", with_position=True,
                              schema=RAW_SHOP_SCHEMAS["raw_products"])

    def rebuild() -> None:
        orders, items = (read_if_written(spark, path, f"{RAW_SHOP_SCHEMAS[name]}, _src_file string, _src_row bigint")
                         for name, path in state.items())
        if orders is None or items is None:
            return
        summary = retail.daily_orders_summary_df(
            retail.clean_orders_df(orders, raw_customers),
            retail.clean_order_items_df(items, orders, raw_products),
            retail.clean_products_df(raw_products))
        summary.write.mode("overwrite").parquet(summary_path)

    def appender(name):
        def process(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{state[name]}/batch_id={batch_id}")
            rebuild()
        return process

    for name in ("raw_orders", "raw_order_items"):
        _run(_stream(spark, data_dir, name).writeStream.foreachBatch(appender(name)),
             f"{out}/_checkpoint/{name}")
    rebuild()
    summary = read_if_written(spark, summary_path, SUMMARY_SCHEMA)
    return spark.createDataFrame([], SUMMARY_SCHEMA) if summary is None else summary
