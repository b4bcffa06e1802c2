"""Greyscale PNG decoding and an object detector made of small pixel filters."""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Boxes that share more than this part of their joint area show the same object; the surest one stays.
MAX_OVERLAP = 0.3


def _unfiltered(kind: int, line: np.ndarray, above: np.ndarray) -> np.ndarray:
    """One row of pixels from its PNG filter type, its stored bytes and the row above."""
    if kind == 0:
        return line
    if kind == 1:
        return np.cumsum(line, dtype=np.uint8)
    if kind == 2:
        return line + above
    if kind not in (3, 4):
        raise ValueError(f"unknown PNG filter {kind}")
    out, left, corner = np.empty_like(line), 0, 0
    for x, (stored, up) in enumerate(zip(line.tolist(), above.tolist(), strict=True)):
        if kind == 3:
            guess = (left + up) // 2
        else:  # the neighbour that is nearest to left + up - corner, the earlier one on a tie
            guess = min((left, up, corner), key=lambda v: abs(left + up - corner - v))
        left, corner = (stored + guess) & 255, up
        out[x] = left
    return out


def decode_png(content: bytes) -> np.ndarray:
    """Rows of pixels of an 8-bit greyscale PNG image; anything else, or a damaged image, is a ValueError."""
    if not content.startswith(PNG_SIGNATURE):
        raise ValueError("not a PNG image")
    at, header, packed = len(PNG_SIGNATURE), None, []
    while at + 8 <= len(content):
        size, kind = struct.unpack_from(">I4s", content, at)
        data = content[at + 8:at + 8 + size]
        if kind == b"IHDR" and len(data) == 13:
            header = struct.unpack(">IIBBBBB", data)
        elif kind == b"IDAT":
            packed.append(data)
        at += 12 + size
    if header is None or header[2:] != (8, 0, 0, 0, 0):
        raise ValueError("not an 8-bit greyscale image")
    width, height = header[:2]
    try:
        stored = np.frombuffer(zlib.decompress(b"".join(packed)), dtype=np.uint8)
    except zlib.error as damage:
        raise ValueError("damaged image") from damage
    if not width or len(stored) != height * (width + 1):
        raise ValueError("damaged image")
    rows, above = [], np.zeros(width, dtype=np.uint8)
    for line in stored.reshape(height, width + 1):
        above = _unfiltered(int(line[0]), line[1:], above)
        rows.append(above)
    return np.array(rows, dtype=np.uint8).reshape(height, width)


def _window_sums(values: np.ndarray, side: int) -> np.ndarray:
    """The sum of each square window, from running totals."""
    total = np.pad(values.cumsum(axis=0).cumsum(axis=1), ((1, 0), (1, 0)))
    return total[side:, side:] - total[:-side, side:] - total[side:, :-side] + total[:-side, :-side]


class FilterDetector:
    """Finds the places of an image that correlate with a filter; the correlation is the box's confidence.

    Brightness and contrast do not matter: filter and window are compared after removing their means and
    dividing by their spread."""

    def __init__(self, classes: list[int], filters: np.ndarray, min_confidence: float = 0.6):
        centred = filters - filters.mean(axis=(1, 2), keepdims=True)
        self.filters = centred / np.sqrt((centred ** 2).sum(axis=(1, 2), keepdims=True))
        self.classes, self.min_confidence = classes, min_confidence

    def __call__(self, content: bytes) -> list[dict]:
        """Boxes ``cls, conf, x1, y1, x2, y2`` in pixels, surest first; raises ValueError for what is no image."""
        image, side = decode_png(content).astype(float), self.filters.shape[1]
        if min(image.shape) < side:
            return []
        windows = np.lib.stride_tricks.sliding_window_view(image, (side, side))
        spread = np.sqrt(np.maximum(0, _window_sums(image ** 2, side) - _window_sums(image, side) ** 2 / side ** 2))
        match = np.einsum("yxij,kij->kyx", windows, self.filters) / np.maximum(spread, 1e-9)
        kinds, ys, xs = np.nonzero((match >= self.min_confidence) & (spread > 1e-6))
        sure = match[kinds, ys, xs]
        boxes, left = [], np.argsort(-sure, kind="stable")
        while len(left):
            best, left = left[0], left[1:]
            x, y = int(xs[best]), int(ys[best])
            boxes.append({"cls": self.classes[kinds[best]], "conf": min(1.0, float(sure[best])), "x1": float(x), "y1": float(y),
                          "x2": float(x + side), "y2": float(y + side)})
            shared = np.maximum(0, side - abs(xs[left] - x)) * np.maximum(0, side - abs(ys[left] - y))
            left = left[shared / (2 * side * side - shared) <= MAX_OVERLAP]
        return boxes
