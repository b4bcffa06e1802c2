"""Web archives (WARC) as a Spark data source, and archives of crawled pages without repeated payloads.

Reading plans partitions of whole files. In each file, a record's headers are parsed first; filters on them are
pushed down to this point, and the payload of an unwanted record is skipped, not decoded. Each record is a gzip
member of its own, as web archives usually are; a field in the member's header holds its length, so that skipping is
one seek. Archives from elsewhere lack that field and are unpacked to the record's end. Plain ``.warc`` files can be
read too.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, GreaterThan,
                                    GreaterThanOrEqual, In, InputPartition, IsNotNull, IsNull, LessThan,
                                    LessThanOrEqual, StringContains, StringEndsWith, StringStartsWith,
                                    WriterCommitMessage)

from quarry.session import scratch_dir, ship_package
from quarry.sources.storage import files_in, open_storage, whole_file
from quarry.sources.tables import read_table

SCHEMA = ("record_id string, record_type string, target_uri string, date string, payload_type string, "
          "payload_bytes long, payload_digest string, refers_to string, payload binary")
_ARROW = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]])
                    for c in SCHEMA.split(", ")])
PARTITION_BYTES = 128 << 20
BATCH_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Copies of one payload meet their first record in this many tasks instead of one.
SALTS = 32

# A gzip member whose header holds one extra field: its name, its size, and the member's length in 8 bytes.
_MEMBER_HEAD = struct.Struct("<4sIBBH2sHQ")
_FIELD = b"RL"
_BLANK_LINE = b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = packer.compress(data) + packer.flush()
    length = _MEMBER_HEAD.size + len(body) + 8
    head = _MEMBER_HEAD.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, _FIELD, 8, length)
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


class _Record:
    """The record at offset ``at`` of an archive, unpacked no further than it is asked for."""

    def __init__(self, stream: io.BufferedReader, at: int, packed: bool):
        stream.seek(at)
        start = stream.read(_MEMBER_HEAD.size)
        self._stream, self._at, self._length = stream, at, None
        self.position = 0  # bytes of the unpacked record before what ``take`` returns next
        self._unpack = zlib.decompressobj(zlib.MAX_WBITS | 16) if packed else None
        if packed and len(start) == _MEMBER_HEAD.size:
            mark, *_, field, _, length = _MEMBER_HEAD.unpack(start)
            self._length = length if (mark[3], field) == (4, _FIELD) else None
        self.exists = bool(start)
        self._data = self._unpack.decompress(start) if packed else start

    def _more(self) -> bool:
        raw = b"" if self._unpack and self._unpack.eof else self._stream.read(1 << 14)
        self._data += self._unpack.decompress(raw) if self._unpack else raw
        return bool(raw)

    def head(self) -> list[str]:
        """The lines up to the next blank one."""
        while _BLANK_LINE not in self._data:
            if not self._more():
                raise EOFError(f"the archive ends within the headers of the record at {self._at}")
        found, _, self._data = self._data.partition(_BLANK_LINE)
        self.position += len(found) + len(_BLANK_LINE)
        return found.decode("utf-8", "replace").strip().split("\r\n")

    def take(self, size: int) -> bytes:
        parts, held = [self._data], len(self._data)
        while held < size:
            self._data = b""
            if not self._more():
                raise EOFError(f"the archive ends within the record at {self._at}")
            parts.append(self._data)
            held += len(self._data)
        whole = b"".join(parts)
        self._data = whole[size:]
        return whole[:size]

    def after(self, block_end: int) -> int:
        """Where the next record starts, given where this one's block ends when unpacked."""
        if self._unpack is None:
            return self._at + block_end + len(_BLANK_LINE)
        if self._length is None:
            while not self._unpack.eof and self._more():
                self._data = b""
            return self._stream.tell() - len(self._unpack.unused_data)
        return self._at + self._length


def _fields(lines: list[str]) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def read_records(stream: io.BufferedReader, packed: bool, wanted=lambda row: True, payloads: bool = True) -> Iterator[dict]:
    """The wanted records of one archive as rows of ``SCHEMA``. ``wanted`` sees a row without its payload."""
    at = 0
    while (record := _Record(stream, at, packed)).exists:
        warc = _fields(record.head())
        end = record.position + int(warc.get("content-length", 0))
        row = {"record_id": warc.get("warc-record-id", "").strip("<>"), "record_type": warc.get("warc-type"),
               "target_uri": warc.get("warc-target-uri"), "date": warc.get("warc-date"),
               "payload_type": warc.get("content-type"), "payload_bytes": end - record.position,
               "payload_digest": warc.get("warc-payload-digest"), "payload": None,
               "refers_to": warc["warc-refers-to"].strip("<>") if "warc-refers-to" in warc else None}
        if (row["payload_type"] or "").startswith("application/http") and end > record.position:
            http = _fields(record.head())
            row["payload_type"] = http.get("content-type")
            # The headers of a revisit tell the size of the payload that it leaves out.
            left_out = row["record_type"] == "revisit" and http.get("content-length", "").isdigit()
            row["payload_bytes"] = int(http["content-length"]) if left_out else end - record.position
        if wanted(row):
            if payloads and row["record_type"] != "revisit":
                row["payload"] = record.take(end - record.position)
            yield row
        at = record.after(end)


# What each filter that can be decided on the headers says about a field's value; NULL passes only IS NULL.
_TESTS = {EqualTo: lambda v, f: v == f.value, In: lambda v, f: v in f.value, StringStartsWith: lambda v, f: v.startswith(f.value),
          StringEndsWith: lambda v, f: v.endswith(f.value), StringContains: lambda v, f: f.value in v,
          GreaterThan: lambda v, f: v > f.value, GreaterThanOrEqual: lambda v, f: v >= f.value,
          LessThan: lambda v, f: v < f.value, LessThanOrEqual: lambda v, f: v <= f.value, IsNotNull: lambda v, f: True}


def _passes(row: dict, tests: list[Filter]) -> bool:
    for f in tests:
        value = row[f.attribute[0]]
        if (value is not None) if isinstance(f, IsNull) else (value is None or not _TESTS[type(f)](value, f)):
            return False
    return True


@dataclass
class _Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self._location, self._payloads = options["path"], options.get("payloads", "true").lower() == "true"
        self._tests: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            ordered = isinstance(f, (GreaterThan, GreaterThanOrEqual, LessThan, LessThanOrEqual))
            if (type(f) in _TESTS or isinstance(f, IsNull)) and f.attribute[0] != "payload" and \
                    (not ordered or f.attribute[0] == "payload_bytes"):
                self._tests.append(f)
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        """Whole files, small ones together."""
        groups, size = [[]], 0
        for path, n in files_in(self._location, (".warc", ".warc.gz")):
            if groups[-1] and size + n > PARTITION_BYTES:
                groups.append([])
                size = 0
            groups[-1].append(path)
            size += n
        return [_Files(g) for g in groups]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        storage, _ = open_storage(self._location)
        rows, held = [], 0
        for path in partition.paths:
            with io.BufferedReader(storage.open_input_file(path), 1 << 18) as stream:
                for row in read_records(stream, path.endswith(".gz"), lambda r: _passes(r, self._tests), self._payloads):
                    rows.append(row)
                    held += len(row["payload"] or b"") + 500
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)


def _one_line(value: str) -> str:
    return value.replace("\r", "%0D").replace("\n", "%0A")


def record_bytes(row: dict, written_at: str) -> bytes:
    """One record: an HTTP response with its payload, or a revisit with the headers of one."""
    payload, size = row["payload"] or b"", row["payload_bytes"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: {row['payload_type'] or 'text/html'}\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if row["record_type"] == "revisit" else http + payload
    fields = {"WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": row["date"] or written_at,
              "WARC-Target-URI": row["target_uri"], "WARC-Payload-Digest": row["payload_digest"],
              "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>",
              "WARC-Profile": REVISIT_PROFILE if row["record_type"] == "revisit" else None,
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {_one_line(value)}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + _BLANK_LINE


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one archive, which appears when the task has finished it."""

    def __init__(self, options: dict):
        self._location = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with whole_file(f"{self._location}/part-{TaskContext.get().partitionId():06d}.warc.gz") as stream:
            for batch in iterator:
                for row in batch.to_pylist():
                    stream.write(gzip_member(record_bytes(row, now)))
        return WriterCommitMessage()


class WarcSource(DataSource):
    """``spark.read.format("warc")`` with the option ``payloads``: false leaves them out and skips them all."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(dict(self.options))


def read_warc(spark: SparkSession, location: str, payloads: bool = True) -> DataFrame:
    """Records of all archives under a folder, or of one archive, with the columns of ``SCHEMA``."""
    _register(spark)
    return spark.read.format("warc").option("payloads", payloads).load(location)


def write_warc(records: DataFrame, location: str) -> None:
    """Write records with the columns of ``SCHEMA`` as archives into a new folder."""
    _register(records.sparkSession)
    records.select(_ARROW.names).write.format("warc").mode("append").save(location)


def _register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
                 min_bytes: int = 100) -> DataFrame:
    """Web pages as archive records, of which only the first with some payload keeps it.

    The page with the smallest id among equal payloads of at least ``min_bytes`` bytes becomes a ``response``, the
    others a ``revisit`` that refers to it. Rows that repeat this smallest id stay responses. A NULL payload is an
    empty one. Rows with a NULL id become responses under a random record id. A NULL URL is left out. An empty
    table gives no records; other columns are ignored, whatever their names."""
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    all_pages = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload"))
    described = all_pages.select("*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("long").alias("size"))
    repeated = (described.where((F.col("size") >= min_bytes) & F.col("id").isNotNull()).groupBy("digest")
                .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
                .select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    salted = described.withColumn("salt", F.pmod(F.xxhash64("id", "url"), F.lit(SALTS)).cast("int"))
    found = salted.join(repeated, ["digest", "salt"], "left")
    again = F.col("first") != F.col("id")
    urn = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    return found.select(
        F.coalesce(urn("id"), F.concat(F.lit("urn:uuid:"), F.uuid())).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"), F.col("url").alias("target_uri"),
        F.lit(None).cast("string").alias("date"), F.lit("text/html; charset=utf-8").alias("payload_type"),
        F.col("size").alias("payload_bytes"), F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(again, urn("first")).alias("refers_to"), F.when(~F.coalesce(again, F.lit(False)), F.col("payload")).alias("payload"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages into archives, read these back, and tell each page's payload and the record that holds it.

    Size and digest of a response come from the payload that was read, those of a revisit from its headers."""
    location = scratch_dir(spark, f"archives/{uuid.uuid4().hex}")
    write_warc(page_records(read_table(spark, data_dir, "pages")), location)
    held = (read_warc(spark, location).where("record_type = 'response'")
            .withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("digest", F.sha2("payload", 256)))
    again = (read_warc(spark, location, payloads=False).where("record_type = 'revisit'")
             .withColumn("digest", F.substring_index("payload_digest", ":", -1)))
    page = lambda c: F.substring_index(c, ":", -1).cast("long")
    return held.unionByName(again).select(page("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
                                          "record_type", page("refers_to").alias("refers_to"))
