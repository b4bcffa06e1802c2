"""Corpus preparation from raw documents to packed training sequences.

Stages run in order; each reads what its predecessor wrote:

* language identification drops texts without any letter,
* SimHash grouping keeps the first document of each group of near-duplicates,
* decontamination drops documents that contain a benchmark item,
* personal data is masked in the texts,
* packing lays the documents into sequences of 1,024 tokens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontaminate import without_contaminated
from quarry.llm.language_id import UNKNOWN, fit_languages, identify_languages
from quarry.llm.packing import pack_documents
from quarry.llm.personal_data import masked
from quarry.llm.simhash_dedup import near_duplicate_groups
from quarry.session import scratch_dir
from quarry.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognised language; a missing language label is filled in.

    Without any label no language can be learned: every document with a letter is kept, its language NULL."""
    model = fit_languages(docs)
    if not model[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates, once: the smallest id, NULL last.

    Rows are told apart by all their columns, so documents without an id, or different ones that share an id, are
    grouped by their texts like any other."""
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*docs.columns).alias("content"))
    keyed = docs.select(row.alias("key"), "text", F.struct("*").alias("document"))
    groups = near_duplicate_groups(keyed, "key", shingle=3, max_bits=2)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select("document.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question. NULL and empty texts are kept, repeated rows too."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind, and ``n_chars`` counted anew.

    NULL and empty texts stay as they are."""
    return masked(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1,024 tokens; NULL texts count as empty ones."""
    return pack_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("personal data masking", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is written as Parquet and reread."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
