"""Word likelihoods summed over all segmentations into the pieces of a public subword vocabulary.

A word is a path through a lattice whose edges are vocabulary pieces; the forward recursion adds up the
probability of every path. Distinct words of a batch are processed together, one byte position at a time, for
one or several sets of piece weights. Every single byte is a piece, so that any text has a likelihood.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from quarry.llm.bytehash import SubstringHash

# Strings of up to so many bytes are their own keys; longer ones are known by a hash and their length.
_PACKED_BYTES = 7
# Expected counts of longer words are computed in overlapping blocks that own so many bytes each.
_BLOCK_BYTES = 64
# Up to this length, the probability of any word is within the range of doubles.
_SHORT_BYTES = 24
# Texts are split into words in chunks of this many bytes.
_CHUNK_BYTES = 1 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(_PACKED_BYTES + 1)], dtype=np.uint64)
_MIX_A, _MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def read_pieces(folder: str | None = None, name: str = "piece_bpe_32k.model") -> dict[bytes, float]:
    """Lower-case pieces and their weights. A leading space marks the start of a word.

    The vocabulary scores its pieces by rank; a piece's first weight falls with its rank, as word counts do."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    pieces = {bytes([b]): 1e-6 for b in range(256)}
    for i in range(model.get_piece_size()):
        if model.is_control(i) or model.is_unknown(i) or model.is_byte(i):
            continue
        piece = model.id_to_piece(i).replace("▁", " ")
        data = piece.encode()
        if piece == piece.lower() and " " not in piece[1:]:
            pieces[data] = pieces.get(data, 0) + 1 / (10 - model.get_score(i))
    total = sum(pieces.values())
    return {piece: weight / total for piece, weight in pieces.items()}


def _keys_of(pieces: Iterable[bytes]) -> np.ndarray:
    keys = []
    for piece in pieces:
        if len(piece) <= _PACKED_BYTES:
            keys.append(int.from_bytes(piece, "big") | len(piece) << 56)
        else:
            data = np.frombuffer(piece, dtype=np.uint8)
            found = SubstringHash(data).hash_of(np.array([0]), np.array([len(data)]))
            keys.append(int(found[0]) >> 8 | len(piece) << 56)
    return np.array(keys, dtype=np.uint64)


@dataclass
class PieceTable:
    """A perfect hash from the keys of pieces to slots; weights are arrays over slots."""

    shifts: np.ndarray
    keys: np.ndarray
    longest: int

    @classmethod
    def build(cls, pieces: list[bytes]) -> PieceTable:
        packed = _keys_of(pieces)
        size, buckets = 1 << (4 * len(packed)).bit_length(), 1 << (len(packed) // 2).bit_length()
        bucket, place = (packed * _MIX_A) >> np.uint64(40) & np.uint64(buckets - 1), (packed * _MIX_B) >> np.uint64(36)
        shifts, keys = np.zeros(buckets, dtype=np.uint64), np.zeros(size, dtype=np.uint64)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
        for group in sorted(groups, key=len, reverse=True):
            for shift in range(size):
                slots = (place[group] + np.uint64(shift)) & np.uint64(size - 1)
                if not keys[slots].any() and len(np.unique(slots)) == len(slots):
                    break
            else:
                raise ValueError("the pieces do not fit into a table")
            keys[slots], shifts[bucket[group[0]]] = packed[group], shift
        return cls(shifts, keys, max(map(len, pieces)))

    def slots(self, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each packed string, and whether the string is a piece."""
        bucket = (packed * _MIX_A) >> np.uint64(40) & np.uint64(len(self.shifts) - 1)
        slot = ((packed * _MIX_B) >> np.uint64(36)) + self.shifts[bucket] & np.uint64(len(self.keys) - 1)
        return slot.astype(np.int64), self.keys[slot] == packed

    def weights(self, pieces: dict[bytes, float]) -> np.ndarray:
        packed = _keys_of(pieces)
        out = np.zeros(len(self.keys))
        out[self.slots(packed)[0]] = list(pieces.values())
        return out


@dataclass
class WordBatch:
    """The words of some texts: distinct words, and for each occurrence its text and its distinct word."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    word: np.ndarray
    text: np.ndarray


def split_words(texts: list[str | None]):
    """Yields (first text, number of texts, ``WordBatch``); words are lower-cased A-Z, cut at ASCII white space."""
    begin, chunk, size = 0, [], 0
    for i, text in enumerate(texts):
        chunk.append((text or "").encode())
        size += len(chunk[-1])
        if size >= _CHUNK_BYTES or i == len(texts) - 1:
            data = _LOWER[np.frombuffer(b"\n".join(chunk) + b"\n", dtype=np.uint8)]
            edges = np.diff(~_SPACE[data], prepend=False)
            edge = np.flatnonzero(edges)
            starts, ends = edge[0::2], edge[1::2]
            hashes, first, word = np.unique(SubstringHash(data).hash_of(starts, ends), return_index=True, return_inverse=True)
            bounds = np.cumsum([len(d) + 1 for d in chunk])
            yield begin, len(chunk), WordBatch(data, starts[first], (ends - starts)[first], hashes, word,
                                               np.searchsorted(bounds, starts, side="right"))
            begin, chunk, size = i + 1, [], 0


def _ending_at(data: np.ndarray) -> np.ndarray:
    """For each position, the seven bytes up to it, packed."""
    packed = np.zeros(len(data), dtype=np.uint64)
    for back in range(min(_PACKED_BYTES, len(data))):
        packed[back:] |= data[:len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    return packed


class Lattice:
    """Lattices of words under ``weights``: one row per slot of ``table`` and one column per model."""

    def __init__(self, table: PieceTable, weights: np.ndarray):
        self._table, self._weights = table, np.ascontiguousarray(weights.reshape(len(table.keys), -1))

    def _prepare(self, data, starts, lengths, inner=None):
        """Words behind their start marker, longest first. Those that are ``inner`` parts keep the byte before them."""
        order = np.argsort(-lengths, kind="stable")
        lengths = lengths[order] + 1
        ends = np.cumsum(lengths)
        begins = ends - lengths
        source = np.arange(ends[-1]) - np.repeat(begins - starts[order] + 1, lengths)
        marked = data[np.maximum(source, 0)]
        marked[begins if inner is None else begins[~inner[order]]] = 32
        return order, lengths, begins, (_ending_at(marked), SubstringHash(marked) if lengths[0] > _PACKED_BYTES else None)

    def _edges(self, text, begins, at, n, size):
        """Slots and hits of the piece of ``size`` bytes that ends at byte ``at`` of the first ``n`` words."""
        packed, hashes = text
        ends = begins[:n] + at
        key = packed[ends - 1] & _MASKS[size] if size <= _PACKED_BYTES else hashes.hash_of(ends - size, ends) >> np.uint64(8)
        return self._table.slots(key | np.uint64(size << 56))

    def log_likelihoods(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's probability, one column per model."""
        models = self._weights.shape[1]
        out = np.zeros((len(starts), models))
        if not len(starts):
            return out
        order, lengths, begins, packed = self._prepare(data, starts, lengths)
        alive = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
        recent = [np.ones((len(starts), models))]  # forward sums of the last positions, newest first
        scale = np.zeros((len(starts), models))
        result = np.empty((len(starts), models))
        for at, n in enumerate(alive.tolist(), start=1):
            total = np.zeros((n, models))
            for size, before in enumerate(recent, start=1):
                slot, hit = self._edges(packed, begins, at, n, size)
                rows = np.flatnonzero(hit)
                total[rows] += before[rows] * self._weights[slot[rows]]
            recent = [total, *recent[:self._table.longest - 1]]
            done = slice(alive[at] if at < len(alive) else 0, n)
            result[done] = np.log(total[done]) + scale[done]
            if at % 16 == 0:  # keep the sums within the range of doubles
                top = total
                recent = [r[:n] / top for r in recent]
                scale[:n] += np.log(top)
        out[order] = result
        return out

    def expected_counts(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each slot's piece is used in ``counts`` copies of the words, over all segmentations.

        For one model. Long words are cut into blocks that overlap by the longest piece on both sides; a piece
        counts in the block that owns its last byte."""
        short = lengths <= _SHORT_BYTES
        expected = self._expected(data, starts[short], lengths[short], counts[short])
        if short.all():
            return expected
        starts, lengths, counts = starts[~short], lengths[~short], counts[~short]
        blocks = -(-lengths // _BLOCK_BYTES)
        word = np.repeat(np.arange(len(starts)), blocks)
        own = (np.arange(len(word)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * _BLOCK_BYTES
        begin = np.maximum(own - self._table.longest, 0)
        end = np.minimum(own + _BLOCK_BYTES + self._table.longest, lengths[word])
        # Edges end behind the marker at 1; the first block also owns the marker itself.
        owned = np.where(own > 0, own - begin + 1, 0), own - begin + 1 + _BLOCK_BYTES
        step = max(1, _CHUNK_BYTES // (_BLOCK_BYTES + 2 * self._table.longest))
        for k in range(0, len(word), step):
            part = slice(k, k + step)
            expected += self._expected(data, starts[word[part]] + begin[part], (end - begin)[part], counts[word[part]],
                                       begin[part] > 0, (owned[0][part], owned[1][part]))
        return expected

    def _expected(self, data, starts, lengths, counts, inner=None, owned=None) -> np.ndarray:
        expected = np.zeros(len(self._table.keys))
        if not len(starts):
            return expected
        weights = self._weights[:, 0]
        order, marked, begins, text = self._prepare(data, starts, lengths, inner)
        alive = np.searchsorted(-marked, -np.arange(1, marked[0] + 1), side="right").tolist()
        growth = None
        if owned is not None:
            # A factor for each byte raises all segmentations of a word alike, here to a sum of about one.
            growth = np.exp(-self.log_likelihoods(data, starts, lengths)[order, 0] / marked)
            first, last = owned[0][order], owned[1][order]
        forward, edges = [np.ones(len(starts))], []
        for at, n in enumerate(alive, start=1):
            total = np.zeros(n)
            for size in range(1, min(at, self._table.longest) + 1):
                slot, hit = self._edges(text, begins, at, n, size)
                rows = np.flatnonzero(hit)
                if not len(rows):
                    continue
                slot = slot[rows]
                weight = weights[slot] if growth is None else weights[slot] * growth[rows] ** size
                total[rows] += forward[at - size][rows] * weight
                edges.append((at, size, rows, slot, weight))
            forward.append(total)
        backward = [np.zeros(len(f)) for f in forward]
        final = np.empty(len(starts))
        for at, n in enumerate(alive, start=1):
            done = slice(alive[at] if at < len(alive) else 0, n)
            final[done], backward[at][done] = forward[at][done], 1.0
        share = counts[order] / final
        for at, size, rows, slot, weight in reversed(edges):
            through = weight * backward[at][rows]
            backward[at - size][rows] += through
            used = forward[at - size][rows] * through * share[rows]
            if owned is not None:
                used *= (first[rows] < at) & (at <= last[rows])
            expected += np.bincount(slot, used, minlength=len(expected))
        return expected
