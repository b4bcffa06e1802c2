"""Near-duplicate documents by 64-bit SimHash fingerprints that differ in few bits.

Fingerprints are embedded as the number of set bits in each of ``SEGMENTS`` segments. Flipping one bit moves
one count by one, so the Manhattan distance of two embeddings is a lower bound of their bit distance. On that
integer grid a range join finds all candidates: two points at most 2r apart have a grid point within r of
both, so each fingerprint is entered at the grid points around it and meets its partners there. Candidates
are then verified on the bits themselves. With two bits a segment, two unrelated fingerprints rarely meet: a billion
of them give fewer than a hundred million candidates.

Equal fingerprints are collapsed first, so a text copied a million times is one point of the join, and a
fingerprint can have at most 2,080 partners within two bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.rowids import map_in_pandas
from quarry.session import checkpointed
from quarry.sources.tables import read_table

SEGMENTS = 32
_SEGMENT_BITS = 64 // SEGMENTS
# A grid point's key is the sum of its counts times these numbers, which stays within a signed 64-bit number.
_WEIGHTS = [int(w) for w in np.random.default_rng(3).integers(1 << 50, 1 << 55, SEGMENTS)]
# Fingerprints that more than one document in so many has get their group by a broadcast.
_COMMON_SHARE = 1_000
_HASH_SEED = 42


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half of the word shingles' hashes.

    A-Z are lower-cased and words are separated by ASCII white space. Repeated shingles count each time; a
    text with fewer words than a shingle is one shingle, a text without words has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    columns = [words[i:] for i in range(min(shingle, len(words)))]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), _HASH_SEED) for s in zip(*columns, strict=False)], dtype=">u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 14):
        block = hashes[k:k + (1 << 14)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([simhash(t, shingle) for t in batch["text"]], dtype=np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["id"], "bits": bits})

    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return map_in_pandas(texts, scan, "bits long", "id")


def _grid_points(bits: F.Column, radius: int) -> F.Column:
    """Keys of the grid points within ``radius`` of the fingerprint's embedding where it can meet another one."""
    counts = [F.bit_count(F.shiftrightunsigned(bits, i * _SEGMENT_BITS).bitwiseAND((1 << _SEGMENT_BITS) - 1)).cast("long")
              for i in range(SEGMENTS)]
    # A meeting point lies between two embeddings, so no step leads below an empty or above a full segment.
    steps = F.array_compact(F.array(*[F.when(possible, F.lit(step)) for count, weight in zip(counts, _WEIGHTS, strict=True)
                                      for possible, step in ((count < _SEGMENT_BITS, weight), (count > 0, -weight))]))
    points = F.array(sum((count * weight for count, weight in zip(counts, _WEIGHTS, strict=True)), F.lit(0).cast("long")))
    for _ in range(radius):
        points = F.array_distinct(F.flatten(F.transform(points, lambda p: F.concat(F.array(p), F.transform(steps, lambda s: p + s)))))
    return points


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (column ``bits``) that differ in at most ``max_bits`` bits."""
    entered = fingerprints.select("bits", F.explode(_grid_points(F.col("bits"), -(-max_bits // 2))).alias("point"))
    a, b = entered.select("point", F.col("bits").alias("a")), entered.select("point", F.col("bits").alias("b"))
    # Spark takes the entries to be as few as the fingerprints, and would send all of them to every executor.
    return (a.join(b.hint("merge"), "point").where((F.col("a") < F.col("b"))
                                     & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3,
                          max_bits: int = 2) -> DataFrame:
    """One row per document: ``doc_id, bits, component_id``, the smallest id reachable over links.

    Documents link when their fingerprints differ in at most ``max_bits`` bits. NULL, empty and blank texts
    have fingerprint 0 and link like any other. Repeated rows give repeated results, an empty table gives
    none, and other columns are ignored, whatever their names."""
    marked = checkpointed(with_fingerprints(docs, id_column, text_column, shingle))
    distinct = checkpointed(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))
    links = fingerprint_links(distinct.select("bits"), max_bits)
    groups = connected_components(links)
    # The smallest document of a group of fingerprints, for those fingerprints that have any link.
    linked = groups.join(distinct, groups["vertex"] == distinct["bits"]).select("bits", "component", "first_id")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = checkpointed(distinct.join(linked.join(smallest, "component").select("bits", "component_id"), "bits", "left")
                         .select("bits", F.coalesce("component_id", "first_id").alias("component_id"), "copies"))
    # No task gets all documents of a common fingerprint; there are fewer than ``_COMMON_SHARE`` such fingerprints.
    total = distinct.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    is_common = F.col("copies") > total / _COMMON_SHARE
    common, rare = F.broadcast(named.where(is_common)), named.where(~is_common)
    return (marked.join(common, "bits").unionByName(marked.join(common, "bits", "left_anti").join(rare, "bits"))
            .select("doc_id", "bits", "component_id"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, over 3-word shingles and two differing bits."""
    return (near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle=3, max_bits=2)
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))
