"""Fast exact encoding with a public byte-level BPE vocabulary.

Texts are cut where the vocabulary's own split pattern always cuts (before a space that starts a word, around
a single line break, before a full stop or comma). The parts repeat a lot, so each batch finds its distinct
parts by vectorised hashing, encodes only those, and lays their ids out again. The ids equal those of encoding
each whole text at once.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np

from quarry.llm.bytehash import SubstringHash

# The split pattern published with the byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The vocabularies' one special token; its id follows those of all other tokens.
END_OF_TEXT = "<|endoftext|>"

# White space outside ASCII: texts with it are encoded whole.
_RARE_SPACE = re.compile("[\x85\xa0  -     　]")
# Bytes that are handled at a time; bounds the memory of the hash tables.
_CHUNK_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*range(65, 91), *range(97, 123)]] = True
_IS_STOP = np.zeros(256, dtype=bool)
_IS_STOP[[44, 46]] = True


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The vocabulary file's content, read on the driver so that tasks need no local file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def part_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Positions where encoding may start afresh without changing the ids."""
    space = _IS_SPACE[data]
    before = np.r_[True, space[:-1]]
    after = np.r_[space[1:], True]
    before_that = np.r_[True, True, space[:-2]][:len(data)]
    blank = data == 32
    start = blank & ~(before & after)
    start |= (data == 10) & ~before
    start |= ~space & before & ~before_that & ~np.r_[True, blank[:-1]]
    start |= _IS_STOP[data] & np.r_[False, _IS_LETTER[data[:-1]]]
    start[text_starts] = True
    return np.flatnonzero(start)


class BatchEncoder:
    """``encode(texts)`` gives one array of ids per text."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self._plain = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}).encode_ordinary
        self._end_of_text = len(table)
        self._line_break = table[b"\n"]

    def _whole(self, text: str) -> list[int]:
        first, *others = text.split(END_OF_TEXT)
        return self._plain(first) + [i for part in others for i in (self._end_of_text, *self._plain(part))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        out: list[np.ndarray | None] = [None] * len(texts)
        chunk, size = [], 0
        for i, text in enumerate(texts):
            if not text:
                out[i] = np.zeros(0, dtype="<u4")
            elif len(text) > _CHUNK_BYTES or END_OF_TEXT in text or _RARE_SPACE.search(text):
                out[i] = np.array(self._whole(text), dtype="<u4")
            else:
                data = text.encode()
                chunk.append((i, data))
                size += len(data)
                if size >= _CHUNK_BYTES:
                    self._encode_chunk(chunk, out)
                    chunk, size = [], 0
        if chunk:
            self._encode_chunk(chunk, out)
        return out

    def _encode_chunk(self, chunk: list[tuple[int, bytes]], out: list) -> None:
        joined = b"".join([data for _, data in chunk])
        data = np.frombuffer(joined, dtype=np.uint8)
        text_starts = np.cumsum([0, *(len(d) for _, d in chunk)])
        starts = part_starts(data, text_starts[:-1])
        ends = np.r_[starts[1:], len(data)]
        _, first, which = np.unique(SubstringHash(data).hash_of(starts, ends), return_index=True, return_inverse=True)
        # Parts with equal hashes must be equal byte by byte; otherwise each text is encoded on its own.
        sizes = ends - starts
        equal = np.repeat(starts[first][which] - starts, sizes) + np.arange(len(data))
        if (sizes[first][which] != sizes).any() or (data[equal] != data).any():
            for i, text in chunk:
                out[i] = np.array(self._whole(text.decode()), dtype="<u4")
            return
        flat, lengths, begins = self._encode_parts(joined, starts[first], ends[first], _IS_SPACE[data])
        # Lay the parts' ids out in text order: from where each part's ids start, count up.
        counts = lengths[which]
        until = np.cumsum(counts)
        source = np.repeat(begins[which] - (until - counts), counts) + np.arange(until[-1])
        laid = flat[source]
        bounds = np.r_[0, until][np.searchsorted(starts, text_starts)]
        for (i, _), a, b in zip(chunk, bounds[:-1], bounds[1:], strict=True):
            out[i] = laid[a:b]

    def _encode_parts(self, joined: bytes, starts: np.ndarray, ends: np.ndarray,
                      space: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all given parts, and for each part how many it has and where they begin."""
        spaces = np.r_[0, np.cumsum(space)]
        # A word with at most its leading space: all of these are encoded in one call, on a line each.
        plain = (spaces[ends] - spaces[np.minimum(starts + 1, ends)] == 0) & ~(space[starts] & (ends - starts == 1))
        plain &= ~space[starts] | (np.frombuffer(joined, dtype=np.uint8)[starts] == 32)
        order = np.r_[np.flatnonzero(plain), np.flatnonzero(~plain)]
        parts = [joined[a:b] for a, b in zip(starts[order].tolist(), ends[order].tolist(), strict=True)]
        n = int(plain.sum())
        lines = np.array(self._whole((b"\n".join(parts[:n]) + b"\n").decode()) if n else [], dtype="<u4")
        breaks = np.flatnonzero(lines == self._line_break)
        others = [self._whole(part.decode()) for part in parts[n:]]
        flat = np.r_[np.delete(lines, breaks), np.array([i for ids in others for i in ids], dtype="<u4")]
        lengths = np.empty(len(starts), dtype=np.int64)
        lengths[order] = np.r_[np.diff(breaks, prepend=-1) - 1, np.array([len(ids) for ids in others], dtype=np.int64)]
        begins = np.empty(len(starts), dtype=np.int64)
        begins[order] = np.cumsum(lengths[order]) - lengths[order]
        return flat.astype("<u4"), lengths, begins


_ENCODERS: dict[int, BatchEncoder] = {}


def encoder_for(ranks: bytes) -> BatchEncoder:
    """One encoder per Python worker and vocabulary."""
    key = hash(ranks)
    if key not in _ENCODERS:
        _ENCODERS[key] = BatchEncoder(ranks)
    return _ENCODERS[key]
