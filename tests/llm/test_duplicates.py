"""Repeated text, SimHash groups, embedding groups and components against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import quarry.llm.suffix_dedup as suffix_dedup
from quarry.llm.components import connected_components
from quarry.llm.embedding_dedup import embedding_duplicates
from quarry.llm.simhash_dedup import fingerprint_links, near_duplicate_groups, simhash
from tests.llm.odd_rows import documents


def _groups(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def _without_repeats(texts, length):
    data = {i: (t or "").encode() for i, t in texts}
    counts = Counter(d[k:k + length] for _, t in texts for d in [(t or "").encode()] for k in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = np.zeros(len(d), dtype=bool)
        for k in range(len(d) - length + 1):
            if counts[d[k:k + length]] > 1:
                gone[k:k + length] = True
        out[i] = (len(d), int(gone.sum()), bytes(b for b, g in zip(d, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("crowded", [2_000, 1])
def test_repeated_text_equals_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    rng = random.Random(crowded)
    word = lambda n: "".join(rng.choices("abcdé \n", k=n))
    passage = word(150)
    texts = [(i, word(rng.randint(0, 200)) + passage[rng.randint(0, 40):rng.randint(60, 150)] + word(rng.randint(0, 90))) for i in range(60)]
    texts += [(100, None), (101, ""), (102, "a" * 500), (103, texts[0][1]), (104, texts[0][1]), (104, texts[0][1])]
    rows = suffix_dedup.remove_repeated_text(documents(spark, texts), min_length=64).collect()
    expected = _without_repeats(texts, 64)
    assert len(rows) == len(texts)
    for r in rows:
        assert (r["n_bytes"], r["n_removed"], bytes(r["kept"])) == expected[r["doc_id"]]
    assert suffix_dedup.remove_repeated_text(documents(spark, {}), min_length=64).count() == 0


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(3)
    base = [rng.choice("red green blue old new big small one two".split()) + str(rng.randint(0, 99)) for _ in range(400)]
    texts = {i: " ".join(w if rng.random() > 0.004 else "other" for w in base) for i in range(5, 60)}
    texts |= {1: None, 2: "", 3: " \t ", 4: "two words", 60: "Two WORDS"}
    found = near_duplicate_groups(documents(spark, texts)).collect()
    bits = {i: simhash(t) for i, t in texts.items()}
    assert {r["doc_id"]: r["bits"] % 2**64 for r in found} == bits
    expected = _groups(sorted(texts), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 2)
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert len(set(expected.values())) < len(texts) - 5
    assert near_duplicate_groups(documents(spark, {})).count() == 0


def test_fingerprint_links_broadcast_no_grid_points(spark, capsys):
    bits = spark.range(1000).select(F.expr("coalesce(get(array(0L, 5L, 7L), int(id)), xxhash64(id))").alias("bits"))
    links = fingerprint_links(bits)
    links.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {tuple(r) for r in links.collect()} == {(0, 5), (5, 7)}


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 16))
    vectors = [(i, (centres[i % 40] + rng.standard_normal(16) * 0.12).tolist()) for i in range(400)]
    vectors += [(400, vectors[0][1]), (401, vectors[0][1]), (402, None), (403, []), (404, [0.0] * 16), (405, [None] + [1.0] * 15),
                (406, [float("nan")] * 16), (407, [float("inf")] * 16)]
    rows = embedding_duplicates(spark.createDataFrame([(i, v, "x", 1) for i, v in vectors], "vec_id long, embedding array<double>, vector string, rep int")).collect()
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors if i < 402}
    linked = lambda a, b: a in unit and b in unit and unit[a] @ unit[b] >= 0.9
    ids = [i for i, _ in vectors]
    assert {r["vec_id"]: r["n_links"] for r in rows} == {a: sum(linked(a, b) for b in ids if b != a) for a in ids}
    assert {r["vec_id"]: r["component_id"] for r in rows} == _groups(ids, linked)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in rows)


def test_components_of_a_long_chain(spark):
    order = random.Random(6).sample(range(300), 300)
    links = [(a, b) for a, b in zip(order, order[1:], strict=False)] + [(1000, 1001), (1001, 1000)]
    found = {r["vertex"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {v: 0 for v in range(300)} | {1000: 1000, 1001: 1000}
