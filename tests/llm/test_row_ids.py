"""Large ids come back unchanged when a NULL id stands beside them, from every operator that returns ids."""

import pytest
from pyspark.sql import functions as F

from quarry.llm.decontaminate import contaminated_pairs
from quarry.llm.language_id import fit_languages, identify_languages
from quarry.llm.lattice_score import score_texts
from quarry.llm.packing import pack_documents
from quarry.llm.personal_data import find_personal_data
from quarry.llm.resampling import resample
from quarry.llm.sharding import shard_documents
from quarry.llm.simhash_dedup import near_duplicate_groups
from quarry.llm.suffix_dedup import remove_repeated_text
from tests.llm.odd_rows import documents

LARGE = [2**53 + 1, 2**62 + 3, -(2**60) - 7]
ITEM = "which of the seven rivers that cross the northern plain is the longest of all"
OPERATORS = {
    "packing": pack_documents, "repeats": remove_repeated_text, "near duplicates": near_duplicate_groups,
    "decontamination": lambda d: contaminated_pairs(d, d.sparkSession.createDataFrame([(1, ITEM)], "item_id long, text string")),
    "shards": lambda d: shard_documents(d, shards=2), "scores": lambda d: score_texts(d, F.lit(True)), "personal data": find_personal_data,
    "languages": lambda d: identify_languages(d, fit_languages(d)), "resampling": lambda d: resample(d, d)}


@pytest.mark.parametrize("name", OPERATORS)
def test_ids_are_unchanged(spark, name):
    docs = documents(spark, [(None, ITEM), *((i, f"{ITEM} {n}") for n, i in enumerate(LARGE))], {i: "en" for i in LARGE}).coalesce(1)
    assert {r["doc_id"] for r in OPERATORS[name](docs).collect()} == {None, *LARGE}
