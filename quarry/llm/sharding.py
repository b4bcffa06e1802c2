"""Shards of nearly equal bytes by a k-d tree over document metadata.

A region of the metadata space is cut at the weighted median of its widest dimension until every leaf holds
its share of the bytes. Medians come from histograms that Spark sums up and the driver narrows down, so only a
few thousand numbers leave the cluster per cut. Equal texts form one weighted point and stay together unless
they outweigh what a balanced cut allows; such a point is dealt out in several parts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import checkpointed
from quarry.sources.tables import read_table

# Coordinates have 20 bits; below them, 43 bits of the text's hash put the points in a total order.
_COORDINATE = 1 << 20
_TIE_BITS = 43
_HISTOGRAM = 2048
# A point weighs at most this share of a shard, and a cut misses its target by no more.
PRECISION = 1 / 500
# Equal texts are dealt out in parts of at least about this many documents, by a hash of their ids.
PART_ROWS = 16
# A point above this share of a shard is dealt out before the tree is built, to the emptiest shard. There are
# at most shards / HEAVY of them.
HEAVY = 1 / 100
# Rows that are numbered together, within one window.
ROWS_PER_BLOCK = 50_000


def _pick(choices: dict[int, Column], node: Column) -> Column:
    """The column chosen for each node number."""
    return reduce(lambda rest, item: F.when(node == item[0], item[1]).otherwise(rest), choices.items(), F.lit(None))


def _weighted_medians(points: DataFrame, keys: dict[int, Column], spans: dict[int, tuple[int, int]],
                      targets: dict[int, float], tolerance: float) -> dict[int, int]:
    """For each node, a key below which the points weigh as much as the node's target."""
    node = F.col("node")
    found, below = {}, dict.fromkeys(keys, 0.0)
    spans = dict(spans)
    while spans:
        steps = {n: -(-(hi - lo + 1) // _HISTOGRAM) for n, (lo, hi) in spans.items()}
        key = _pick({n: keys[n] for n in spans}, node)
        low = _pick({n: F.lit(spans[n][0]) for n in spans}, node)
        high = _pick({n: F.lit(spans[n][1]) for n in spans}, node)
        step = _pick({n: F.lit(steps[n]) for n in spans}, node)
        bins = (points.select("node", key.alias("key"), low.alias("low"), high.alias("high"),
                              step.alias("step"), "weight")
                .where("key between low and high").groupBy("node", F.expr("(key - low) div step").alias("bin"))
                .agg(F.sum("weight").alias("weight")).collect())
        weights: dict[int, dict[int, float]] = {n: {} for n in spans}
        for row in bins:
            weights[row["node"]][row["bin"]] = row["weight"]
        for n, (lo, hi) in list(spans.items()):
            for b in sorted(weights[n]):
                weight = weights[n][b]
                if below[n] + weight >= targets[n]:
                    break
                below[n] += weight
            start = lo + b * steps[n]
            if weight <= tolerance or steps[n] == 1:
                # Cut on the side of the bin that is nearer to the target.
                found[n] = start + steps[n] if below[n] + weight - targets[n] < targets[n] - below[n] else start
                del spans[n]
            else:
                spans[n] = (start, min(hi, start + steps[n] - 1))
    return found


def kd_tree_cells(points: DataFrame, dimensions: list[str], room: list[float]) -> DataFrame:
    """Adds ``node``, the cell of each point (``weight``, ``tie`` and the dimensions' columns).

    ``room`` holds the weight that each cell should get; cells are numbered from 0."""
    cells = len(room)
    keys = {d: F.shiftleft(F.col(d).cast("long"), _TIE_BITS) + F.col("tie") for d in dimensions}
    node = F.col("node")
    points = points.withColumn("node", F.lit(0))
    shares = {0: (0, cells)}  # node number -> its first cell and how many it gets
    while any(n > 1 for _, n in shares.values()):
        rows = {r["node"]: r for r in points.groupBy("node").agg(
            F.sum("weight").alias("weight"),
            *[f(k).alias(f"{name}_{d}") for d, k in keys.items() for name, f in (("lo", F.min), ("hi", F.max))]).collect()}
        open_nodes = [n for n, (_, count) in shares.items() if count > 1 and n in rows]
        if not open_nodes:
            break
        widest = {n: max(dimensions, key=lambda d, r=rows[n]: (r[f"hi_{d}"] >> _TIE_BITS) - (r[f"lo_{d}"] >> _TIE_BITS))
                  for n in open_nodes}
        halves = {n: shares[n][1] // 2 for n in open_nodes}
        cuts = _weighted_medians(
            points, {n: keys[d] for n, d in widest.items()},
            {n: (rows[n][f"lo_{d}"], rows[n][f"hi_{d}"]) for n, d in widest.items()},
            {n: rows[n]["weight"] * sum(room[shares[n][0]:shares[n][0] + halves[n]])
             / max(1e-9, sum(room[shares[n][0]:shares[n][0] + shares[n][1]])) for n in open_nodes},
            sum(r["weight"] for r in rows.values()) / cells * PRECISION)
        split = _pick({n: F.when(keys[widest[n]] < cuts[n], F.lit(shares[n][0]))
                       .otherwise(F.lit(shares[n][0] + halves[n])) for n in open_nodes}, node)
        points = checkpointed(points.withColumn("node", F.coalesce(split, node)))
        shares = {first: size for n, (start, count) in shares.items()
                  for first, size in (((start, (start, halves[n])), (start + halves[n], (start + halves[n], count - halves[n])))
                                      if n in halves else ((start, (start, 1 if n not in rows else count)),))}
    return points


def shard_documents(docs: DataFrame, shards: int = 16, id_column: str = "doc_id", text_column: str = "text",
                    categories: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot``: shards of nearly equal bytes, slots gapless from 0 in each.

    The size is the text's UTF-8 bytes plus one; a NULL text has none. The tree's dimensions are the given
    metadata columns, each value hashed to a coordinate, NULL like any other; within a value, documents are
    ordered by their text's hash. The size itself is no dimension: a shard of long documents alone could not
    be cut finely. Repeated rows are numbered one by one, and an empty table gives no rows."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = checkpointed(docs.select(
        F.col(id_column).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        *[F.pmod(F.xxhash64(c), F.lit(_COORDINATE)).alias(f"category_{i}") for i, c in enumerate(categories)]))
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()
    most = max(1.0, total / shards * PRECISION)
    names = [f"category_{i}" for i in range(len(categories))]
    # Equal texts that outweigh a point: fewer than shards / PRECISION of them, so they fit a broadcast.
    split = (rows.groupBy("text_hash").agg(F.sum("size").alias("total"), F.count("*").alias("n")).where(F.col("total") > most)
             .select("text_hash", F.greatest(F.lit(1), F.least(F.ceil(F.col("total") / most), F.floor(F.col("n") / PART_ROWS))).alias("parts")))
    rows = checkpointed(rows.join(F.broadcast(split), "text_hash", "left")
                        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))).drop("parts"))
    points = checkpointed(rows.groupBy("text_hash", "part").agg(F.sum("size").alias("weight"), *[F.min(c).alias(c) for c in names])
                          .withColumn("tie", F.shiftrightunsigned(F.xxhash64("text_hash", "part"), 64 - _TIE_BITS)))
    heavy = points.where(F.col("weight") > total / shards * HEAVY)
    loads, dealt = [0.0] * shards, []
    for row in sorted(heavy.select("text_hash", "part", "weight").collect(), key=lambda r: (-r["weight"], r["text_hash"], r["part"])):
        shard = loads.index(min(loads))
        loads[shard] += row["weight"]
        dealt.append((row["text_hash"], row["part"], shard))
    light = points.where(F.col("weight") <= total / shards * HEAVY)
    room = [max(0.0, total / shards - load) for load in loads]
    cells = checkpointed(kd_tree_cells(light, names, room)
                         .select("text_hash", "part", F.col("node").cast("int").alias("shard"))
                         .unionByName(spark.createDataFrame(dealt, "text_hash long, part long, shard int")))
    blocks = max(1, -(-count // (shards * ROWS_PER_BLOCK)))
    placed = (rows.join(cells, ["text_hash", "part"])
              .select("doc_id", "size", "text_crc32", "shard",
                      F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(blocks)).alias("block")))
    placed = checkpointed(placed)
    before = (placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n"))
              .select("shard", "block", "before"))
    numbered = placed.withColumn("at", F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id")) - 1)
    return (numbered.join(before, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("at")).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return (shard_documents(read_table(spark, data_dir, "documents"), shards=16)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
