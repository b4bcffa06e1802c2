"""Packing, sharding and decontamination on small made-up documents."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.decontaminate import contaminated_pairs, without_contaminated
from quarry.llm.packing import karmarkar_karp, pack_documents
from quarry.llm.sharding import shard_documents
from quarry.llm.tokens import BatchEncoder, read_ranks
from tests.llm.odd_rows import documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoder_equals_the_tokenizer(tokenizer):
    rng = random.Random(4)
    parts = ["a", "b", " ", "  ", "\n", "'s", ".", ",", "1", "é", "\x1d", "　", "\t", "’", "\r", "<|endoftext|>"]
    texts = ["", " ", "Word, word.\nNext"] + ["".join(rng.choices(parts, k=12)) for _ in range(4000)]
    for text, ids in zip(texts, BatchEncoder(read_ranks()).encode(texts), strict=True):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_different_words_with_equal_hashes(tokenizer):
    """Words made up so that sums modulo a power of two cannot tell them apart."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    texts = [one, one.translate(str.maketrans("ab", "ba")), "<|endoftext|> x<|endoftext|>"]
    for text, ids in zip(texts, BatchEncoder(read_ranks()).encode(texts), strict=True):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_differencing_balances_groups():
    sizes = [random.Random(1).randint(1, 256) for _ in range(400)]
    groups = karmarkar_karp(sizes, 50)
    assert sorted(i for g in groups for i in g) == list(range(400))
    sums = [sum(sizes[i] for i in g) for g in groups]
    assert len(sums) == 50 and max(sums) - min(sums) <= 20


def test_packing_is_an_exact_round_trip(spark, tokenizer):
    texts = {1: "one two three " * 900, 2: None, 3: "", 4: "x", 5: "x", 6: "A longer text. " * 40}
    pieces = pack_documents(documents(spark, texts)).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        found[p["doc_id"]].append((p["start"], np.frombuffer(p["ids"], "<u4").tolist()))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for doc, text in texts.items():
        ids = [i for _, piece in sorted(found[doc]) for i in piece]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for laid in sequences.values():
        at = 0
        for offset, length in sorted(laid):
            assert offset == at
            at += length
        assert at <= 1024
    assert pack_documents(documents(spark, {})).count() == 0


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rng = random.Random(2)
    texts = {i: "w" * rng.randint(0, 400) for i in range(1500)} | {i: "the same text " * 9 for i in range(1500, 2300)} | {9999: None}
    rows = shard_documents(documents(spark, texts), shards=4).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(t or "") + 1 for i, t in texts.items()}
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert set(sizes) == {0, 1, 2, 3} and max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(documents(spark, {})).count() == 0


def test_contamination_is_found_also_with_other_values(spark):
    item = "A train leaves the old station with 12 wagons and each of its 12 wagons holds 40 sacks of fine grain"
    noise = "completely unrelated words that only fill the page before and after the question itself "
    texts = {1: noise + item + " " + noise, 2: noise + item.replace("12", "35").replace("40", "7"),
             3: noise + item.replace("12", "35", 1), 4: noise, 5: None, 6: "", 7: "12 40 12 40 12 40 12 40"}
    docs = documents(spark, texts)
    bench = spark.createDataFrame([(0, item), (1, None), (2, "too short"), (0, item)], "item_id long, text string")
    # In 3 the same value is replaced once but not the other time: the slots contradict each other.
    assert {(r["doc_id"], r["item_id"]) for r in contaminated_pairs(docs, bench).collect()} == {(1, 0), (2, 0)}
    clean = without_contaminated(docs, bench)
    assert clean.columns == docs.columns and {r["doc_id"] for r in clean.collect()} == {3, 4, 5, 6, 7}
    assert contaminated_pairs(docs, bench.limit(0)).count() == 0
    assert contaminated_pairs(docs.limit(0), bench).count() == 0


def test_contamination_is_found_with_other_names_at_sentence_starts(spark):
    item = "Tom has 5 apples. Tom buys 3 more apples. How many apples does Tom have?"
    texts = {1: item.replace("Tom", "Anna"), 2: item, 3: "He has 5 pears. She buys 3 more. How many are there?"}
    bench = spark.createDataFrame([(0, item)], "item_id long, text string")
    assert {r["doc_id"] for r in contaminated_pairs(documents(spark, texts), bench).collect()} == {1, 2}


def test_rows_of_numbers_are_no_questions(spark):
    bench = spark.createDataFrame([(0, "The table lists 1 2 3 4 5 6 7 8 apples. How many apples are in the fourth box of the table?"),
                                   (1, "3 1 4 1 5 9 2 6")], "item_id long, text string")
    texts = {1: "The table lists 9 8 7 6 5 4 3 2 apples. How many apples are in the fourth box of the table?", 2: "7 " * 5_000,
             3: " ".join(map(str, range(300))), 4: "Digits: 3 1 4 1 5 9 2 6", 5: "3 1 4 1 8 8 8 8"}
    assert {(r["doc_id"], r["item_id"]) for r in contaminated_pairs(documents(spark, texts), bench).collect()} == {(1, 0), (4, 1)}
