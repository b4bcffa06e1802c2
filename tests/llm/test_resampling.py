"""Weights, scores and draws against plain sums, with word runs of up to two words."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from quarry.llm.resampling import resample, signed_planes, sliced_sums
from tests.llm.odd_rows import documents


def test_sliced_sums_are_exact():
    rng = np.random.default_rng(3)
    counts = rng.integers(0, 3_000, (5, 1_000)) * (rng.random((5, 1_000)) < 0.3)
    gains = rng.integers(-9_000, 9_000, 1_000)
    assert sliced_sums(counts, signed_planes(gains)).tolist() == (counts @ gains).tolist()
    assert sliced_sums(counts * 0, signed_planes(gains * 0)).tolist() == [0] * 5


def _expected(texts, target, longest, buckets, percent, min_words):
    def features(text):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    bucket = lambda f: crc32(f.encode()) % buckets
    own = Counter(bucket(f) for _, t in texts for f in features(t)[1])
    wanted = Counter(bucket(f) for t in target for f in features(t)[1])
    s, t = own.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((own[b] + 1) * (t + buckets))))
    rows = []
    for i, text in texts:
        words, found = features(text)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words)))
    fit = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0]))
    rank = {id(r): k for k, r in enumerate(fit[:len(fit) * percent // 100], 1)}
    return [(*r[:4], rank.get(id(r))) for r in rows]


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_plain_sums(spark, longest):
    rng = random.Random(12)
    words = ["Tea", "tea", "No1", "école", "x", "River", "日本", "what", "is"]
    texts = [(i + 2**53, " ".join(rng.choices(words, k=rng.randint(0, 40))) + "!") for i in range(150)]
    texts += [(None, None), (1, ""), (2, "one, two"), (3, "tea " * 3_000)]
    target = ["What is tea?", None, "What is the river", "is it"]
    bench = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")
    found = resample(documents(spark, texts), bench, percent=30, min_words=12, longest=longest, buckets=100).collect()
    order = lambda rows: sorted(map(tuple, rows), key=str)
    assert order(found) == order(_expected(texts, target, longest, 100, 30, 12))


def test_empty_tables(spark):
    none = documents(spark, {})
    assert resample(none, none).count() == 0
    assert [r["rank"] for r in resample(documents(spark, {1: "word " * 20, 2: "word " * 20}), none, percent=50).orderBy("score").collect()] == [None, 1]
