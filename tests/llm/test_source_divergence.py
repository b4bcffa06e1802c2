"""Distances between sources and their overused terms against plain counting, also when digests collide."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import quarry.llm.source_divergence as divergence
from tests.llm.odd_rows import SCHEMA


def _expected(rows, min_documents, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    share = lambda c, t, n, v: 1 + 1_000_000_000 * (c[t] + 2) // (n + 2 * v)
    apart = lambda p, q: (p - q) * (p - q) // (p + q)
    for lang, source in counts:
        kept = [t for t, n in docs[lang].items() if n >= min_documents]
        whole = sum((c for (other, _), c in counts.items() if other == lang), Counter())
        total = lambda c: sum(c[t] for t in kept)
        of = lambda c: {t: share(c, t, total(c), len(kept)) for t in kept}
        own = of(counts[lang, source])
        parts = {"pair": [(o, sum(apart(own[t], other[t]) for t in kept)) for (k, o), c in counts.items() if k == lang and o != source for other in [of(c)]],
                 "term": [(t, apart(own[t], q)) for t, q in of(whole).items() if counts[lang, source][t] and own[t] > q]}
        for part, items in parts.items():
            items.sort(key=lambda i: (-i[1], i[0].encode()))
            out += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(items, 1) if part == "pair" or rank <= top]
    return sorted(out)


@pytest.mark.parametrize("digest", [F.xxhash64, lambda c: F.pmod(F.xxhash64(c), F.lit(7))])
def test_equals_plain_counts(spark, monkeypatch, digest):
    monkeypatch.setattr(divergence, "CELLS", 60)
    monkeypatch.setattr(divergence, "SPLIT_BYTES", 16)
    monkeypatch.setattr(divergence, "HELD_COUNTS", 25)
    rng = random.Random(11)
    words = ["Été", "the", "The", "été", "ab", "Ab1cd", "x-ray", "ÀB", "longer" * 5, "z", "q", "rare", "don't", "日本"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "en", "fr", None]), rng.choice(["a", "b", "c", None])) for _ in range(120)]
    rows += [(None, "en", "a"), ("", "en", "empty"), ("123 !", "de", "one"), ("few", "de", "two"), ("few", "it", "alone")]
    docs = spark.createDataFrame([(i, t, lang, s, 0, 1, "k", "n", "z", "x", "b", "s", "l") for i, (t, lang, s) in enumerate(rows)], SCHEMA)
    found = divergence.source_divergence(docs, min_documents=6, top=3, digest=digest)
    assert sorted(tuple(r) for r in found.collect()) == _expected(rows, 6, 3)


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
