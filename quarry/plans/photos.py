"""Uploaded photo archives: reconcile each archive's manifest with the files that arrived, and detect objects."""

from __future__ import annotations

import csv
import io
import re
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from quarry.operators.detector import FilterDetector
from quarry.sources.tables import read_table

MANIFEST = "manifest.csv"
FIELDS = ("file", "n_bytes", "caption")
AUDIT_SCHEMA = ("batch_id bigint, record_no bigint, file string, caption string, listed_bytes bigint, "
                "found_bytes bigint, status string")

DETECTION_SCHEMA = ("batch_id bigint, member string, "
                    "boxes array<struct<cls:int, conf:double, x1:double, y1:double, x2:double, y2:double>>, error string")
# What opening a damaged, encrypted or unknown archive, or one of its entries, can raise.
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError)


def whole_number(text: str) -> int | None:
    return int(text) if re.fullmatch("[0-9]{1,18}", text) else None


def audited(content: bytes | None) -> list[tuple]:
    """(record_no, file, caption, listed_bytes, found_bytes, status) per manifest record and unlisted file."""
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            entries = {info.filename: info for info in archive.infolist()}
            text = archive.read(MANIFEST).decode("utf-8-sig", "replace") if MANIFEST in entries else ""
    except UNREADABLE:
        return [(None, None, None, None, None, "unreadable")]
    csv.field_size_limit(sys.maxsize)
    records = (r for r in csv.reader(io.StringIO(text, newline="")) if r)
    header = next(records, [])
    rows, named = [], set()
    for number, record in enumerate(records, 1):
        if len(record) != len(FIELDS) or sorted(header) != sorted(FIELDS):
            rows.append((number, None, None, None, None, "malformed"))
            continue
        name, size, caption = (record[header.index(f)] for f in FIELDS)
        named.add(name)
        listed = whole_number(size)
        found = entries[name].file_size if name in entries else None
        status = "missing" if found is None else "ok" if listed == found else "size_differs"
        rows.append((number, name or None, caption or None, listed, found, status))
    rows += [(None, name, None, None, info.file_size, "unlisted") for name, info in entries.items()
             if not info.is_dir() and name != MANIFEST and name not in named]
    return rows


def manifest_audit_df(batches: DataFrame) -> DataFrame:
    """One row per manifest record and per file that no record names, for archives in column ``content``.

    ``status`` is ok, size_differs, missing, malformed (not three fields), unlisted, or unreadable for an
    archive that cannot be opened. Archives are opened in memory, a few at a time, where Spark read them."""
    columns = ["record_no", "file", "caption", "listed_bytes", "found_bytes", "status"]

    def task(frames):
        for pdf in frames:
            for batch_id, content in zip(pdf["batch_id"], pdf["content"]):
                rows = pd.DataFrame(audited(content), columns=columns, dtype=object)
                rows.insert(0, "batch_id", batch_id)
                yield rows

    return batches.select("batch_id", "content").mapInPandas(task, AUDIT_SCHEMA)


def photo_manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest_audit_df(read_table(spark, data_dir, "photo_batches"))


def detected(content: bytes | None, detector: Callable[[bytes], list[dict]]) -> Iterator[tuple]:
    """(member, boxes, error) for each file of an archive."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except UNREADABLE:
        yield None, None, "unreadable archive"
        return
    for info in archive.infolist():
        if not info.is_dir():
            try:
                yield info.filename, detector(archive.read(info)), None
            except (ValueError, *UNREADABLE) as problem:
                yield info.filename, None, str(problem) or type(problem).__name__


def detections_df(batches: DataFrame, detector: Callable[[bytes], list[dict]]) -> DataFrame:
    """``batch_id, member, boxes, error``: the boxes that ``detector`` finds in every file of the archives.

    The detector takes a file's bytes and returns boxes, or raises ValueError for what it cannot decode; then
    the boxes are NULL and the error says why. An archive that cannot be opened gives one row without a member."""
    shared = batches.sparkSession.sparkContext.broadcast(detector)

    def task(frames):
        for pdf in frames:
            for batch_id, content in zip(pdf["batch_id"], pdf["content"]):
                rows = pd.DataFrame(list(detected(content, shared.value)), columns=["member", "boxes", "error"], dtype=object)
                rows.insert(0, "batch_id", batch_id)
                yield rows

    return batches.select("batch_id", "content").mapInPandas(task, DETECTION_SCHEMA)


def load_filter_detector(filters: DataFrame) -> FilterDetector:
    """A detector from a table of ``cls, weights``, square filters row by row; a model of a few rows."""
    rows = filters.orderBy("filter_id").select("cls", "weights").collect()
    side = int(len(rows[0]["weights"]) ** 0.5)
    return FilterDetector([r["cls"] for r in rows], np.array([r["weights"] for r in rows], dtype=float).reshape(-1, side, side))


def batch_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodes every image of the uploaded photo archives and runs the filter detector on it."""
    detector = load_filter_detector(read_table(spark, data_dir, "detector_filters"))
    return detections_df(read_table(spark, data_dir, "photo_batches"), detector)
