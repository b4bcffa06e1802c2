"""ZIP archives on shared storage: a data source that writes them from rows, and a reader of their member lists."""

from __future__ import annotations

import zipfile
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from quarry.session import ship_package
from quarry.sources.storage import open_to_read, whole_file

MEMBER_LIST = "archive string, member string, n_bytes bigint"


class ZipWriter(DataSourceArrowWriter):
    """Writes the rows ``archive, member, content`` of a task, sorted by archive, as one file per archive.

    An archive appears under its name once it is complete. A row without a member makes an archive without adding
    to it. A task holds one batch of rows at a time, not a whole archive."""

    def __init__(self, folder: str):
        self._folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        rows = (row for batch in iterator for row in batch.to_pylist())
        for name, members in groupby(rows, key=lambda row: row["archive"]):
            with whole_file(f"{self._folder}/{name}") as stream, zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED) as archive:
                for row in members:
                    if row["member"] is not None:
                        archive.writestr(row["member"], row["content"] or b"")
        return WriterCommitMessage()


class ZipArchives(DataSource):
    @classmethod
    def name(cls) -> str:
        return "zip_archives"

    def writer(self, schema, overwrite: bool) -> ZipWriter:
        return ZipWriter(self.options["path"])


def write_zip_archives(members: DataFrame, archives: DataFrame, folder: str) -> None:
    """One ZIP file under ``folder`` for each name in ``archives`` (``archive``), with its rows of ``members``
    (``archive, member, content``); an archive without members is empty."""
    spark: SparkSession = members.sparkSession
    ship_package(spark)
    spark.dataSource.register(ZipArchives)
    empty = archives.select("archive", F.lit(None).cast("string").alias("member"), F.lit(None).cast("binary").alias("content"))
    rows = members.select("archive", "member", "content").unionByName(empty)
    (rows.repartition("archive").sortWithinPartitions("archive", F.col("member").asc_nulls_first())
     .write.format("zip_archives").mode("append").save(folder))


def zip_member_lists(archives: DataFrame, folder: str) -> DataFrame:
    """``archive, member, n_bytes`` of each named ZIP file under ``folder``; one row with NULLs for an empty one.

    Only the list at an archive's end is read, so its size does not matter."""

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with open_to_read(f"{folder}/{name}") as stream, zipfile.ZipFile(stream) as archive:
                    found = [(info.filename, info.file_size) for info in archive.infolist()] or [(None, None)]
                yield pa.RecordBatch.from_arrays([pa.repeat(name, len(found)), pa.array([f[0] for f in found], pa.string()),
                                                  pa.array([f[1] for f in found], pa.int64())], ["archive", "member", "n_bytes"])

    ship_package(archives.sparkSession)
    return archives.select("archive").mapInArrow(lists, MEMBER_LIST)
