"""How the sources of a language differ in their words: distances between sources, and the words each one overuses.

Counts travel as fixed-width digests of the terms. The scan's tasks count their own documents and write the counts
to a table, which also names each task's terms once. Every shuffle of counts then moves digests only; text is read
back just for terms that are kept, where the smallest and the largest text of a digest tell whether several terms
share it. Such digests are split: their documents' terms are counted again by their text.

All arithmetic is on integers, so results are exact at any size."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import scratch_dir
from quarry.sources.tables import read_table

MIN_DOCUMENTS = 10
TOP_TERMS = 10
UNIT = 1_000_000_000
# Bounds of what a task holds: bytes of a text split at a time, distinct counts before they are written out, and
# cells of the matrix in which sources are compared.
SPLIT_BYTES = 4 << 20
HELD_COUNTS = 800_000
CELLS = 500_000

# Terms are runs of ASCII letters and non-ASCII characters: upper case becomes lower case, all other bytes blanks.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n", pa.int64()),
                     ("documents", pa.int64()), ("first", pa.bool_())])


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded size."""
    at = 0
    while at < len(text):
        end = at + SPLIT_BYTES
        part = text[at:end].translate(_TERM_BYTES)
        if end < len(text) and (cut := part.rfind(b" ")) > 0:
            part, end = part[:cut], at + cut
        elif end < len(text):  # one term longer than a part
            rest = text[end:].translate(_TERM_BYTES).partition(b" ")[0]
            part, end = part + rest, end + len(rest)
        yield part.split()
        at = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each (language, source, term) of the task's documents; groups without terms get a row without one."""
    counts: dict[tuple, Counter] = {}
    documents: dict[tuple, Counter] = {}
    held = 0

    def written():
        named: set[bytes] = set()
        for (lang, source), found in counts.items():
            terms = list(found) or [None]
            first = [t not in named for t in terms]
            named.update(found)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), pa.array(terms, pa.binary()),
                 pa.array(list(found.values()) or [0], pa.int64()),
                 pa.array([documents[lang, source][t] for t in terms], pa.int64()), pa.array(first, pa.bool_())], schema=_COUNTS)
        counts.clear()
        documents.clear()

    for batch in batches:
        columns = [batch.column(i).to_pylist() for i in range(3)]
        for lang, source, text in zip(*columns, strict=True):
            group = (lang, source)
            found = counts.setdefault(group, Counter())
            before, own = len(found), set()
            for terms in _terms(text):
                found.update(terms)
                own.update(terms)
            documents.setdefault(group, Counter()).update(own)
            held += len(found) - before
            if held > HELD_COUNTS:
                yield from written()
                held = 0
    yield from written()


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in units of 1 / UNIT. Decimals, since UNIT x n can exceed 64 bits."""
    return F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)"),
                           (total + 2 * terms).cast("decimal(20,0)")) + 1


def _divergence(p, q):
    return (p - q) * (p - q) // (p + q)


def _source_distances(block: pd.DataFrame) -> pd.DataFrame:
    """Sum of divergences over the block's terms for each two sources of one language. The rows marked ``absent``
    list the language's sources and the share of any term that they lack."""
    sources = block[block["absent"]].sort_values("source")
    names = sources["source"].to_numpy()
    there = block[~block["absent"]]
    term = there.groupby(["digest", "spelling"], dropna=False, sort=False).ngroup().to_numpy()
    shares = np.repeat(sources["share"].to_numpy(np.int64)[:, None], term.max() + 1 if len(term) else 0, axis=1)
    shares[np.searchsorted(names, there["source"].to_numpy()), term] = there["share"].to_numpy(np.int64)
    left, right = np.triu_indices(len(names), 1)
    value = np.zeros(len(left), dtype=np.int64)
    step = max(1, CELLS // max(1, shares.shape[1]))
    for k in range(0, len(left), step):
        value[k:k + step] = _divergence(shares[left[k:k + step]], shares[right[k:k + step]]).sum(axis=1)
    return pd.DataFrame({"lang": block["lang"].iloc[0], "source": names[np.r_[left, right]], "item": names[np.r_[right, left]],
                         "value": np.r_[value, value]})


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS,
                      digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """``lang, source, part, item, value, rank``: how far each source's words are from those of others.

    In part ``pair``, ``item`` is each other source of the language and ``value`` the distance to it, over all terms
    found in at least ``min_documents`` of the language's documents. In part ``term``, ``item`` is a term that the
    source uses more than its language does, and ``value`` by how much; the ``top`` ones are listed. Ranks count
    from 1 for each source and part, by value descending, then by item.

    NULL text, language and source count as empty ones. Repeated rows count each time. A source without terms, or a
    language without kept ones, still has its pairs. An empty table gives no rows; other columns are ignored."""
    spark = docs.sparkSession
    folder = scratch_dir(spark, f"source-divergence/{uuid.uuid4().hex}")

    def written(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    scanned = (docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), text)
               .mapInArrow(_count_terms, "lang string, source string, term binary, n long, documents long, first boolean")
               .withColumn("term", F.col("term").cast("string")).withColumn("digest", digest(F.col("term"))))
    scanned = scanned.withColumn("digest", F.when(F.col("term").isNotNull(), F.col("digest")))
    partial = written("partial", scanned.select("lang", "source", "digest", "n", "documents", F.when(F.col("first"), F.col("term")).alias("term")))

    def frequent(counts: DataFrame, *term: str) -> DataFrame:
        """Counts per source of the terms that enough documents of the language hold, beside those of the language."""
        per_source = counts.groupBy("lang", "source", *term).agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        language = Window.partitionBy("lang", *term)
        return (per_source.withColumn("lang_n", F.sum("n").over(language)).withColumn("documents", F.sum("documents").over(language))
                .where(F.col("documents") >= min_documents).drop("documents"))

    kept = written("kept", frequent(partial.where("digest is not null"), "digest").withColumn("spelling", F.lit(None).cast("string")))
    texts = written("texts", partial.where("term is not null").join(kept.select("digest").distinct(), "digest", "left_semi")
                    .groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")))
    shared = texts.where("term <> last").select("digest")
    if not shared.isEmpty():
        split = frequent(scanned.join(shared, "digest", "left_semi"), "digest", "term").withColumnRenamed("term", "spelling")
        kept = written("split", kept.join(shared, "digest", "left_anti").unionByName(split))

    # One row per language, and one per source: both sum what tasks have counted.
    languages = (kept.groupBy("lang", "digest", "spelling").agg(F.first("lang_n").alias("n"))
                 .groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total")))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = written("sources", partial.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
                      .na.fill(0, ["total", "terms", "lang_total"])
                      .withColumn("blocks", F.ceil(F.col("terms") * F.count("*").over(Window.partitionBy("lang")) / CELLS)))
    shares = (kept.join(sources, ["lang", "source"])
              .withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
              .withColumn("lang_share", _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))))

    columns = ["lang", "source", "digest", "spelling", "share", "absent", "block"]
    absent = (sources.withColumn("share", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(0))
              .select("*", F.lit(0).cast("long").alias("digest"), F.lit(None).cast("string").alias("spelling"), F.lit(True).alias("absent"),
                      F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(0)))).alias("block")))
    pairs = (shares.withColumn("absent", F.lit(False)).withColumn("block", F.pmod(F.xxhash64("digest"), "blocks")).select(columns)
             .unionByName(absent.select(columns)).groupBy("lang", "block")
             .applyInPandas(_source_distances, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")))

    group = Window.partitionBy("lang", "source")
    p, q = F.col("share"), F.col("lang_share")
    # Equal values are told apart by their text, which only the best ones get.
    best = (shares.where(p > q).withColumn("value", F.call_function("div", (p - q) * (p - q), p + q))
            .withColumn("place", F.rank().over(group.orderBy(F.desc("value")))).where(F.col("place") <= top))
    terms = (best.join(texts, "digest").withColumn("item", F.coalesce("spelling", "term"))
             .select("lang", "source", "item", "value", F.lit("term").alias("part")))
    ranked = pairs.unionByName(terms).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top)).select("lang", "source", "part", "item", "value", "rank")


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the ten terms that each source overuses most."""
    return source_divergence(read_table(spark, data_dir, "documents"))
