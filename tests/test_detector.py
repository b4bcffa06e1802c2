"""PNG decoding and object detection on images that the test draws."""

import io
import struct
import zipfile
import zlib

import numpy as np
import pytest

from conftest import data_dir
from quarry.operators.detector import PNG_SIGNATURE, FilterDetector, decode_png
from quarry.plans import photos

CROSS = np.where(np.eye(8) + np.eye(8)[::-1] > 0, 5.0, -2.0)


def png(image: np.ndarray, kinds=(0,)) -> bytes:
    """The image with its rows stored by the given filter types in turn."""
    padded = np.pad(image.astype(int), ((1, 0), (1, 0)))
    stored = b""
    for y in range(1, len(padded)):
        left, up, corner, kind = padded[y, :-1], padded[y - 1, 1:], padded[y - 1, :-1], kinds[y % len(kinds)]
        near = np.stack([left, up, corner])
        paeth = near[np.abs(left + up - corner - near).argmin(axis=0), np.arange(len(left))]
        guess = [0 * left, left, up, (left + up) // 2, paeth][kind]
        stored += bytes([kind]) + ((padded[y, 1:] - guess) % 256).astype(np.uint8).tobytes()
    height, width = image.shape
    chunks = [(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0)), (b"IDAT", zlib.compress(stored)), (b"IEND", b"")]
    return PNG_SIGNATURE + b"".join(struct.pack(">I", len(d)) + k + d + struct.pack(">I", zlib.crc32(k + d)) for k, d in chunks)


def drawn() -> np.ndarray:
    image = np.full((20, 30), 40)
    image[5:13, 17:25] = np.where(CROSS > 0, 200, 40)
    return image


def test_all_filter_types_decode():
    image = np.random.default_rng(1).integers(0, 256, (23, 17))
    assert (decode_png(png(image, kinds=(0, 1, 2, 3, 4))) == image).all()
    for broken in (b"", b"GIF89a", png(image)[:200], PNG_SIGNATURE):
        with pytest.raises(ValueError):
            decode_png(broken)


def test_a_drawn_cross_is_found_where_it_is():
    found = FilterDetector([7], CROSS[None])(png(drawn()))
    assert [(b["cls"], b["x1"], b["y1"], b["x2"], b["y2"]) for b in found] == [(7, 17, 5, 25, 13)] and found[0]["conf"] > 0.99
    assert FilterDetector([7], CROSS[None])(png(np.full((20, 30), 9))) == FilterDetector([7], CROSS[None])(png(np.ones((3, 3)))) == []


def test_archives_give_boxes_or_an_error(spark):
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as archive:
        for name, content in (("a/", b""), ("a/x.png", png(drawn())), ("note.txt", b"hello")):
            archive.writestr(name, content)
    batches = spark.createDataFrame([(1, held.getvalue()), (2, b"PK"), (3, None)], "batch_id long, content binary")
    rows = {(r["batch_id"], r["member"]): (r["boxes"] and len(r["boxes"]), r["error"])
            for r in photos.detections_df(batches, FilterDetector([0], CROSS[None])).collect()}
    assert rows == {(1, "a/x.png"): (1, None), (1, "note.txt"): (None, "not a PNG image"),
                    (2, None): (None, "unreadable archive"), (3, None): (None, "unreadable archive")}


def test_photos_of_uploads(spark):
    rows = photos.batch_detect(spark, data_dir("sf0.01")).collect()
    assert all((r["boxes"] is None) == (r["error"] is not None) for r in rows)
    assert {b["cls"] for r in rows for b in r["boxes"] or []} <= {0, 2, 16, 56} and any(r["boxes"] for r in rows)
