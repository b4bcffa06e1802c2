"""File sources besides Parquet: delimited text exports and ZIP archives of uploaded members."""

from __future__ import annotations

import io
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.session import ship_package


# Stands for an empty unquoted field while a file is read, so that a quoted empty field stays an empty text.
_NULL_FIELD = "\x00"


def read_delimited(spark: SparkSession, path: str, schema: str | StructType, header: bool = True,
                   sep: str = ",", multiline: bool = False, row_number: bool = False) -> DataFrame:
    """A delimited export, read with a declared schema (no inference pass).

    Quoted fields may contain the separator and doubled quotes; ``multiline`` also allows line breaks in them,
    and then each file is read by one task. An empty field is NULL, a quoted empty field an empty text. With
    ``row_number``, the first column ``row_no`` counts the records from 1 in export order: by file name, then by
    place in the file."""
    df = (spark.read.schema(schema).option("header", header).option("sep", sep).option("escape", '"')
          .option("multiLine", multiline).option("lineSep", "\n").option("nullValue", _NULL_FIELD)
          .option("emptyValue", "").option("mode", "PERMISSIVE").csv(path))
    if not row_number:
        return df
    # A task reads a block of a file from start to end and gives its rows ids without a gap.
    block = {"_file": F.col("_metadata.file_name"), "_start": F.col("_metadata.file_block_start")}
    placed = df.select("*", *[c.alias(name) for name, c in block.items()], F.monotonically_increasing_id().alias("_id"))
    # One row per block, so their running count fits one task.
    before = (placed.groupBy(*block).agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
              .select(*block, (F.sum("_n").over(Window.orderBy(*block)) - F.col("_n") - F.col("_first")).alias("_shift")))
    return placed.join(before, list(block)).select((F.col("_id") + F.col("_shift") + 1).alias("row_no"), *df.columns)


MEMBER_SCHEMA = "archive string, member string, is_dir boolean, content binary"


def read_zip_members(spark: SparkSession, path_glob: str) -> DataFrame:
    """One row per member of every ZIP archive matching ``path_glob``: (archive path, member name, whether
    it is a directory, content bytes; NULL for directories).

    Archives are read with the ``binaryFile`` source, so files are spread over tasks; each task opens its
    archives in memory and emits members in Arrow batches."""
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")

    def task(batches):
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(bytes(content))) as zf:
                    for info in zf.infolist():
                        is_dir = info.is_dir()
                        rows.append((path, info.filename, is_dir, None if is_dir else zf.read(info)))
            yield pd.DataFrame(rows, columns=["archive", "member", "is_dir", "content"])

    return files.mapInPandas(task, MEMBER_SCHEMA)
