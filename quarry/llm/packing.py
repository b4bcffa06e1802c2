"""Pack documents into training sequences of at most ``context`` tokens with little padding.

Whole stretches of ``context`` tokens fill sequences of their own. The tails that are left are pooled within
a task and spread over windows by Karmarkar-Karp multiway differencing: partial partitions are merged so
that the fullest window of one meets the emptiest of the other, which leaves windows of nearly equal length;
if one exceeds the capacity, the number of windows rises. What would leave a last window half empty goes
into sequences whose length is a power of two, which need no padding.

Everything happens inside the scan's own tasks: no shuffle, and memory is bounded by one pool.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rowids import map_in_pandas
from quarry.llm.tokens import encoder_for, read_ranks
from quarry.sources.tables import read_table

# A tail is cut into parts of at most this share of the context, so that several parts share a window.
PARTS_PER_CONTEXT = 4
# Tails are pooled until they fill this many windows.
POOL_WINDOWS = 128


def karmarkar_karp(sizes: list[int], windows: int) -> list[list[int]]:
    """Spread items over ``windows`` groups with nearly equal sums; returns item indices per group.

    A partial partition is its non-empty groups, largest sum first. The two partitions with the largest
    spread are merged, opposing each other's imbalance, until one is left."""
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    tie = len(sizes)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        # Counting empty groups as zeros, a's i-th largest group joins b's i-th smallest.
        meet = max(0, len(a) + len(b) - windows)
        merged = a[:len(a) - meet] + b[:len(b) - meet] + [
            (x + y, m + n) for (x, m), (y, n) in zip(a[len(a) - meet:], reversed(b[len(b) - meet:]), strict=True)]
        merged.sort(key=lambda g: -g[0])
        spread = merged[0][0] - (merged[-1][0] if len(merged) == windows else 0)
        heapq.heappush(heap, (-spread, tie, merged))
        tie += 1
    return [items for _, items in heap[0][2]] if heap else []


def _fill_windows(sizes: list[int], context: int) -> list[list[int]]:
    windows = max(1, -(-sum(sizes) // context))
    while True:
        groups = karmarkar_karp(sizes, windows)
        if max(sum(sizes[i] for i in g) for g in groups) <= context:
            return groups
        windows += 1


def _power_of_two_share(total: int, context: int) -> list[int]:
    """Lengths, each a power of two, to take out of ``total`` tokens so that the rest nearly fills windows."""
    slack = max(4, 2 * (total // context))
    out, need = [], total % context + slack
    if total < context:
        return [1 << k for k in reversed(range(total.bit_length())) if total >> k & 1] if total else []
    need %= context
    for k in reversed(range(context.bit_length() - 1)):
        if len(out) < 3 and need >> k & 1:
            out.append(1 << k)
            need -= 1 << k
    if need:  # round up in the last place that is kept
        out.append(1 << max(0, need.bit_length() - 1))
    return out


def pack_pool(tails: list[tuple[int, int]], context: int) -> list[list[tuple[int, int, int]]]:
    """Sequences for a pool of (tail, length): each a list of (tail, start in the tail, length)."""
    total = sum(n for _, n in tails)
    queue = [[t, 0, n] for t, n in tails if n]
    sequences = []
    for length in _power_of_two_share(total, context):
        taken = []
        while length:
            tail = queue[-1]
            n = min(length, tail[2])
            taken.append((tail[0], tail[1], n))
            tail[1], tail[2], length = tail[1] + n, tail[2] - n, length - n
            if not tail[2]:
                queue.pop()
        sequences.append(taken)
    most = max(1, context // PARTS_PER_CONTEXT)
    parts = [(t, s + k, min(most, n - k)) for t, s, n in queue for k in range(0, n, most)]
    if parts:
        sequences += [[parts[i] for i in group] for group in _fill_windows([p[2] for p in parts], context)]
    return sequences


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", context: int = 1024,
                   end_id: int = 0, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of documents laid into sequences: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    A document is its token ids followed by ``end_id``; ``start`` counts its ids before the piece and ``ids``
    holds the piece's ids as little-endian unsigned 32-bit integers. Each id lies in exactly one piece, and
    the pieces of a sequence follow each other from offset 0. A sequence is meant to be padded to
    ``context`` unless its length is a power of two.

    NULL and empty texts are packed as their end id alone. Repeated rows are packed once each. An empty
    table gives no rows. Other columns are ignored, whatever their names."""
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(tokenizer_dir))
    pool_tokens = POOL_WINDOWS * context

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_for(ranks.value)
        end = np.array([end_id], dtype="<u4").tobytes()
        # Sequence ids: the task's number in the upper bits, a counter in the lower ones.
        next_id = TaskContext.get().partitionId() << 40
        pool: list[tuple[object, int, int, bytes]] = []  # id, ids before the tail, ids in all, the tail
        pooled, rows = 0, []

        def place(pieces):
            nonlocal next_id
            offset = 0
            for doc, start, total, ids in pieces:
                rows.append((doc, start, len(ids) // 4, total, next_id, offset, ids))
                offset += len(ids) // 4
            next_id += 1

        def flush():
            nonlocal pooled
            for sequence in pack_pool([(i, len(p[3]) // 4) for i, p in enumerate(pool)], context):
                place([(pool[i][0], pool[i][1] + s, pool[i][2], pool[i][3][4 * s:4 * (s + n)]) for i, s, n in sequence])
            pool.clear()
            pooled = 0

        def out():
            frame = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            rows.clear()
            return frame

        for batch in batches:
            encoded = encoder.encode(batch["text"].tolist())
            for doc, tokens in zip(batch["id"].tolist(), encoded, strict=True):
                ids = tokens.tobytes() + end
                total = len(ids) // 4
                whole = total // context * context
                for start in range(0, whole, context):
                    place([(doc, start, total, ids[4 * start:4 * (start + context)])])
                if total > whole:
                    pool.append((doc, whole, total, ids[4 * whole:]))
                    pooled += total - whole
                if pooled >= pool_tokens:
                    flush()
                if len(rows) >= 4096:
                    yield out()
        flush()
        if rows:
            yield out()

    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return map_in_pandas(texts, pack, "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary", "id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a 1,024-token sequence and a checksum of its ids."""
    return (pack_documents(read_table(spark, data_dir, "documents"))
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                    "sequence_id", "offset"))
