"""Sets of Parquet tables that are replaced as a whole.

A load writes its tables into a folder of its own and is then entered in the list of loads, so readers change
from all old tables to all new ones at once, and a load that stops part-way changes nothing. Older loads stay
until their owner removes them."""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_dir


class TableLoad:
    """One load under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder, self._tables = spark, folder, {}
        self.load_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return it as written."""
        path = f"{self._folder}/{self.load_id}/{name}"
        df.write.parquet(path)
        self._tables[name] = self._spark.read.parquet(path)
        return self._tables[name]

    def publish(self) -> DataFrame:
        """Make this load the current one; returns ``table_name, row_count``, counted from the written tables."""
        counts = self._spark.createDataFrame([(self.load_id, name, df.count()) for name, df in self._tables.items()],
                                             "load_id string, table_name string, row_count bigint")
        counts.coalesce(1).write.mode("append").parquet(f"{self._folder}/loads")
        return counts.select("table_name", "row_count")


def load_folder(spark: SparkSession, kind: str, source: str) -> str:
    """A fixed folder in the checkpoint storage for loads of one kind from one source folder."""
    return scratch_dir(spark, f"{kind}/{hashlib.sha256(source.encode()).hexdigest()[:16]}")


def loaded_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` as the newest complete load left it."""
    newest = spark.read.parquet(f"{folder}/loads").agg(F.max("load_id")).first()[0]
    return spark.read.parquet(f"{folder}/{newest}/{name}")
