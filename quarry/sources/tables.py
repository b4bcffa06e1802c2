"""Parquet table reader.

Tables are delivered one Parquet file per table in export order, so "first" and "later" in a file have
meaning for some cleaning rules. ``read_table(..., with_position=True)`` exposes that order as two
columns taken from the scan itself -- the source file name and the row index inside that file -- which
stay correct however Spark splits the file into tasks. Helper columns start with ``_`` and never end in
``_id``, so id-based rules ignore them.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.session import ship_package

# Names of the file-order columns added by ``with_position``; order by both, in this order.
POSITION_COLUMNS = ("_src_file", "_src_row")

# Declared schemas of the raw shop exports, so a load job never depends on schema inference.
RAW_SHOP_SCHEMAS = {
    "raw_customers": "customer_id bigint, email string, country string, created_at string",
    "raw_orders": "order_id bigint, customer_id bigint, order_status string, created_at string",
    "raw_products": "product_id bigint, name string, price double",
    "raw_order_items": "order_item_id bigint, order_id bigint, product_id bigint, quantity bigint",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """The table as a file stream's input, whether it is one file or a folder of part files. A stream takes a
    single file only from a pattern, so the last letter is written as one."""
    return table_path(data_dir, name)[:-1] + "[t]"


def read_table(spark: SparkSession, data_dir: str, name: str, with_position: bool = False,
               schema: str | StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir``; optionally with its file order and a declared schema."""
    ship_package(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    if with_position:
        df = df.select("*", F.col("_metadata.file_name").alias(POSITION_COLUMNS[0]),
                       F.col("_metadata.row_index").alias(POSITION_COLUMNS[1]))
    return df


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Columns ``schema`` of the Parquet table at ``path``, on any storage that Spark reaches; None if there is none."""
    try:
        return spark.read.schema(schema).parquet(path).select(StructType.fromDDL(schema).names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def position_struct() -> "F.Column":
    """File order as one comparable value (file name, then row index)."""
    return F.struct(*[F.col(c) for c in POSITION_COLUMNS])
