"""Remove text that repeats elsewhere, byte for byte, over ``min_length`` bytes or more.

Whether a string of ``min_length`` bytes occurs twice shows in the suffix array: its suffixes are neighbours
there, and their common prefix is long enough. The longest-previous-factor array asks this for the neighbour
with a smaller position, its mirror image for the one with a larger position. One suffix array over a whole
corpus fits no machine, so the suffixes are first dealt out by content:

1. Each start position belongs to an anchor: the position with the smallest hash among the next few hundred.
   Two equal strings have the same anchor at the same place, so the start positions of one anchor form a run
   that is named by the text that follows the anchor (its key).
2. A run whose key occurs once repeats nothing. A run whose whole text occurs again repeats everywhere.
   Counting hashes decides this for nearly all text.
3. For the remaining runs, on the edges of repeated passages, texts with the same key meet in one task, which
   builds the suffix array of their start positions. A key with very many different texts is split first:
   start positions at nearly the same distance from the anchor share more text, which makes a longer key. At
   distance for distance the key is the whole string, so no group of different texts grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bytehash import SubstringHash
from quarry.llm.rowids import map_in_pandas
from quarry.session import checkpointed
from quarry.sources.tables import read_table

# Bytes whose hash decides about anchors.
_GRAM = 16
# Start positions are handled in pieces of this many, which bounds the memory for a very long text.
_PIECE = 1 << 22
# A key with more different texts than this is split by the distance to the anchor, into this many parts.
CROWDED = 2_000
SPLIT = 8
# Start positions whose suffixes are sorted at a time, unless one key has more.
_BLOCK_POSITIONS = 20_000


def _reach(min_length: int) -> int:
    """How many positions ahead an anchor is looked for."""
    return min_length * 3 // 4


def anchor_runs(data: np.ndarray, min_length: int) -> tuple[np.ndarray, ...]:
    """Runs of start positions with one anchor: start, length, distance from the start to the anchor, key and
    hash of the run's whole text."""
    reach = _reach(min_length)
    count = len(data) - min_length + 1
    found = []
    for begin in range(0, max(count, 0), _PIECE):
        n = min(_PIECE, count - begin)
        part = data[begin:begin + n + min_length - 1]
        hashes = SubstringHash(part)
        span = n + reach - 1
        order = hashes.sliding(span, _GRAM) & ~np.uint64(_PIECE * 2 - 1) | np.arange(span, dtype=np.uint64)
        # Minimum over each window of ``reach`` positions, from running minima within blocks of that size.
        blocks = np.full(-(-span // reach) * reach, 2**64 - 1, dtype=np.uint64)
        blocks[:span] = order
        blocks = blocks.reshape(-1, reach)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()[reach - 1:reach - 1 + n]
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:n]
        anchors = (np.minimum(ahead, behind) & np.uint64(_PIECE * 2 - 1)).astype(np.int64)
        starts = np.flatnonzero(np.diff(anchors, prepend=-1))
        lengths = np.diff(starts, append=n)
        at = anchors[starts]
        # The whole text counts together with the anchor's place in it.
        whole = hashes.hash_of(starts, starts + lengths + min_length - 1) + (at - starts).astype(np.uint64)
        found.append((starts + begin, lengths, at - starts, hashes.hash_of(at, at + min_length - reach + 1), whole))
    if not found:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def repeated_suffixes(windows: np.ndarray) -> np.ndarray:
    """For rows of ``min_length`` bytes, one per start position: whether an earlier or later row is equal.

    The rows are suffixes cut at the length that matters. Ties are sorted by position, so the neighbour above
    is the previous smaller position and the one below the next larger; a previous (or next) factor is long
    enough exactly if that neighbour is equal."""
    keys = np.ascontiguousarray(windows).view(f"V{windows.shape[1]}").ravel()
    suffix_array = np.argsort(keys, kind="stable")
    ranked = keys[suffix_array]
    same = ranked[1:] == ranked[:-1]
    repeated = np.zeros(len(keys), dtype=bool)
    repeated[suffix_array[1:][same]] = True  # longest previous factor
    repeated[suffix_array[:-1][same]] = True  # longest next factor
    return repeated


def _as_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edges[0::2], edges[1::2] - edges[0::2]


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc", F.xxhash64("doc_id", "text"))


def _edge_marks(texts: DataFrame, min_length: int) -> DataFrame:
    """Repeated start positions of runs (``key, doc, start, text``), from suffix arrays of runs with one key."""

    def marks(frame: pd.DataFrame) -> pd.DataFrame:
        windows = [np.lib.stride_tricks.sliding_window_view(np.frombuffer(t, dtype=np.uint8), min_length) for t in frame["text"]]
        lengths = np.array([len(w) for w in windows])
        repeated = repeated_suffixes(np.concatenate(windows))
        # A run's flags end with a gap, so that neighbouring runs stay apart.
        ends = np.cumsum(lengths)
        spaced = np.zeros(ends[-1] + len(ends), dtype=bool)
        spaced[np.arange(ends[-1]) + np.repeat(np.arange(len(ends)), lengths)] = repeated
        begin, n = _as_runs(spaced)
        offsets = ends - lengths + np.arange(len(ends))
        row = np.searchsorted(offsets, begin, side="right") - 1
        return pd.DataFrame({"doc": frame["doc"].to_numpy()[row], "start": frame["start"].to_numpy()[row] + begin - offsets[row], "n": n})

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            batch = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            keys = batch["key"].to_numpy()
            firsts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, dtype=int)
            sizes = np.cumsum(batch["text"].str.len().to_numpy() - min_length + 1)
            begin = 0
            for first in firsts[1:]:
                if sizes[first - 1] - (sizes[begin - 1] if begin else 0) >= _BLOCK_POSITIONS:
                    yield marks(batch.iloc[begin:first])
                    begin = first
            kept = batch.iloc[begin:]
        if kept is not None and len(kept):
            yield marks(kept)

    return (texts.select("key", "doc", "start", "text").repartition("key").sortWithinPartitions("key")
            .mapInPandas(scan, "doc long, start long, n long"))


def _split_runs(texts: DataFrame, min_length: int, width: int) -> DataFrame:
    """Runs of ``texts`` cut where the distance to the anchor passes a multiple of ``width``, with longer keys."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, start, anchor, text in zip(batch["doc"].tolist(), batch["start"].tolist(), batch["anchor"].tolist(), batch["text"], strict=True):
                hashes = SubstringHash(np.frombuffer(text, dtype=np.uint8))
                distance = (anchor - np.arange(len(text) - min_length + 1)) // width
                firsts = np.flatnonzero(np.diff(distance, prepend=-1))
                n = np.diff(firsts, append=len(distance))
                near = distance[firsts] * width
                # What all strings of the part have in common, and everything they cover.
                key = hashes.hash_of(anchor - near, anchor - near - width + 1 + min_length) + near.astype(np.uint64)
                whole = hashes.hash_of(firsts, firsts + n + min_length - 1) + (anchor - firsts).astype(np.uint64)
                rows += [(k, w, doc, start + f, m, anchor - f, text[f:f + m + min_length - 1]) for k, w, f, m in zip(
                    key.view(np.int64).tolist(), whole.view(np.int64).tolist(), firsts.tolist(), n.tolist(), strict=True)]
            yield pd.DataFrame(rows, columns=["key", "whole", "doc", "start", "n", "anchor", "text"])

    return texts.select("doc", "start", "anchor", "text").mapInPandas(
        scan, "key long, whole long, doc long, start long, n long, anchor int, text binary")


def _crowded_marks(texts: DataFrame, min_length: int) -> DataFrame:
    """The same for keys with very many texts, which are split until no key has too many."""
    marks = texts.select("doc", "start", F.lit(0).cast("long").alias("n")).limit(0)
    width = _reach(min_length)
    while width > 1 and not texts.isEmpty():
        width = -(-width // SPLIT)
        parts = checkpointed(_split_runs(texts, min_length, width))
        wholes = checkpointed(parts.groupBy("key", "whole").agg(
            F.count("*").alias("copies"), F.first(F.struct("doc", "start", "anchor", "text")).alias("one")))
        copied = parts.join(wholes.where("copies > 1").select("key", "whole"), ["key", "whole"])
        sizes = checkpointed(wholes.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"))
        mixed = wholes.join(sizes, "key").select("key", "one.*", "size")
        marks = (marks.unionByName(copied.select("doc", "start", "n"))
                 .unionByName(_edge_marks(mixed.where(F.col("size") <= CROWDED), min_length)))
        texts = mixed.where(F.col("size") > CROWDED)
    return marks


def repeated_positions(docs: DataFrame, min_length: int) -> DataFrame:
    """``doc, start, n``: strings of ``min_length`` bytes that begin at ``n`` positions from ``start`` occur elsewhere."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc"].tolist(), batch["text"], strict=True):
                starts, n, anchor, key, whole = anchor_runs(np.frombuffer(text.encode(), dtype=np.uint8), min_length)
                rows.append((np.full(len(starts), doc), starts, n, anchor, key.view(np.int64), whole.view(np.int64)))
            columns = [np.concatenate(x) for x in zip(*rows, strict=True)] if rows else [np.zeros(0, dtype=np.int64)] * 6
            yield pd.DataFrame(dict(zip(("doc", "start", "n", "anchor", "key", "whole"), columns, strict=True)))

    runs = checkpointed(docs.select("doc", "text").mapInPandas(find, "doc long, start long, n int, anchor int, key long, whole long"))
    keys = checkpointed(runs.groupBy("key").agg(F.count("*").alias("c"), (F.min("whole") != F.max("whole")).alias("mixed"))
                        .where("c > 1").select("key", "mixed"))
    shared = checkpointed(runs.join(keys, "key"))
    # Of the runs whose key has several texts, one of each text is looked at; copies of it are all repeated.
    texts = checkpointed(shared.where("mixed").groupBy("key", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "start", "n", "anchor")).alias("first")))
    crowded = texts.groupBy("key").agg((F.count("*") > CROWDED).alias("crowded"))
    copied = checkpointed(texts.where("copies > 1").select("key", "whole"))
    plain = shared.where("not mixed").select("doc", "start", F.col("n").cast("long"))
    copies = shared.where("mixed").join(copied, ["key", "whole"]).select("doc", "start", F.col("n").cast("long"))
    wanted = (texts.join(crowded, "key").select("first.doc", F.struct("first.start", "first.n", "first.anchor", "key", "crowded").alias("run"))
              .groupBy("doc").agg(F.collect_list("run").alias("runs")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, runs in zip(batch["doc"].tolist(), batch["text"], batch["runs"], strict=True):
                data = text.encode()
                rows += [(r["key"], doc, r["start"], r["anchor"], r["crowded"], data[r["start"]:r["start"] + r["n"] + min_length - 1]) for r in runs]
            yield pd.DataFrame(rows, columns=["key", "doc", "start", "anchor", "crowded", "text"])

    # Equal rows of the table have one name; one of them is enough to cut the texts from.
    edges = checkpointed(docs.select("doc", "text").join(wanted, "doc")
                         .mapInPandas(cut, "key long, doc long, start long, anchor int, crowded boolean, text binary"))
    return (plain.unionByName(copies).unionByName(_edge_marks(edges.where("not crowded"), min_length))
            .unionByName(_crowded_marks(edges.where("crowded"), min_length)))


def remove_repeated_text(docs: DataFrame, min_length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each text without the bytes that repeat elsewhere.

    Every byte goes that is covered by a string of ``min_length`` UTF-8 bytes that also starts anywhere else,
    in the same text or another; all copies go, and strings are judged on the input. ``kept`` holds the
    remaining bytes, ``n_spans`` counts the maximal removed stretches. NULL and empty texts have nothing to
    remove. Repeated rows are copies of each other; an empty table gives no rows; other columns are ignored."""
    named = _keyed(docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")))
    marks = (repeated_positions(named, min_length).distinct().groupBy("doc")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("ns")))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, starts, ns in zip(batch["text"], batch["starts"], batch["ns"], strict=True):
                data = text.encode()
                if starts is None or not len(starts):
                    rows.append((len(data), 0, 0, data))
                    continue
                change = np.zeros(len(data) + 1, dtype=np.int32)
                np.add.at(change, starts, 1)
                np.add.at(change, np.asarray(starts) + ns + min_length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                rows.append((len(data), int(gone.sum()), len(_as_runs(gone)[0]), np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return map_in_pandas(named.join(marks, "doc", "left").select("doc_id", "text", "starts", "ns"), remove,
                         "n_bytes long, n_removed long, n_spans long, kept binary", "doc_id")


def repeated_text_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once each string of 400 bytes that occurs elsewhere is gone."""
    return (remove_repeated_text(read_table(spark, data_dir, "documents"), min_length=400)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
