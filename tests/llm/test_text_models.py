"""Lattice likelihoods, language identification, text scores, licences and personal data."""

import math
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.language_id import fit_languages, identify_languages
from quarry.llm.lattice import Lattice, PieceTable, read_pieces, split_words
from quarry.llm.lattice_score import score_texts
from quarry.llm.license_scan import MENTIONS, NAMES, OPENINGS, scan_licenses
from quarry.llm.personal_data import find_personal_data, fit_span_weights, luhn, made_up_examples, mask_text, masked, pattern_spans
from tests.llm.odd_rows import documents


def test_lattice_sums_over_all_segmentations():
    pieces = read_pieces()
    table = PieceTable.build(list(pieces))
    lattice = Lattice(table, table.weights(pieces))

    def total(word):
        sums = [1.0]
        for end in range(1, len(word) + 1):
            sums.append(sum(sums[end - n] * pieces.get(word[end - n:end], 0) for n in range(1, end + 1)))
        return math.log(sums[-1])

    for _, _, words in split_words(["The cat's élan", None, "", " a\x00b supercalifragilistic the"]):
        likelihoods = lattice.log_likelihoods(words.data, words.starts, words.lengths)[:, 0]
        for start, n, found in zip(words.starts, words.lengths, likelihoods, strict=True):
            assert found == pytest.approx(total(b" " + words.data[start:start + n].tobytes()))


def test_expected_counts_cover_words_of_any_length():
    pieces = read_pieces()
    table = PieceTable.build(list(pieces))
    weights = table.weights(pieces)
    slot = {piece: int(np.flatnonzero(table.weights({piece: 1.0}))[0]) for piece in (b"under", b"a", b" the")}

    def plain(word):
        """Expected uses of each piece, by exact sums over all segmentations."""
        ways, rest = [Fraction(1)], [Fraction(1)]
        part = {(i, j): Fraction(pieces.get(word[i:j], 0)) for i in range(len(word)) for j in range(i + 1, min(i + 24, len(word)) + 1)}
        for end in range(1, len(word) + 1):
            ways.append(sum(ways[i] * part[i, end] for i in range(max(0, end - 24), end)))
            begin = len(word) - end
            rest.append(sum(part[begin, j] * rest[len(word) - j] for j in range(begin + 1, min(begin + 24, len(word)) + 1)))
        uses = Counter()
        for (i, j), weight in part.items():
            uses[word[i:j]] += float(ways[i] * weight * rest[len(word) - j] / ways[-1])
        return uses

    for text in ("the", "internationalization", "thebananaunder" * 13, "\x01\x02" * 60, "ประเทศไทย" * 9):
        for _, _, words in split_words([text]):
            found = Lattice(table, weights).expected_counts(words.data, words.starts, words.lengths, np.array([2.0]))
        uses = plain(b" " + text.encode())
        assert found.sum() == pytest.approx(2 * sum(uses.values()), rel=1e-4)
        for piece, at in slot.items():
            assert found[at] == pytest.approx(2 * uses[piece], rel=1e-3, abs=1e-6)


def test_languages_of_unseen_texts(spark):
    rng = random.Random(8)
    words = {"en": "the of and to with that this from have there".split(), "de": "der die und nicht mit sich auch auf eine werden".split()}
    texts = {i: " ".join(rng.choices(words["en" if i % 2 else "de"], k=12)) for i in range(200)}
    langs = {i: "en" if i % 2 else "de" for i in range(150)}
    texts |= {900: None, 901: "", 902: "12 34 !!", 903: "the " * 20_000}
    docs = documents(spark, texts, langs).withColumn("lang_pred", F.lit("old"))
    found = {r["doc_id"]: r for r in identify_languages(docs, fit_languages(docs)).collect()}
    assert all(found[i]["lang_pred"] == ("en" if i % 2 else "de") for i in range(200)) and found[903]["lang_pred"] == "en"
    assert all(found[i]["lang_pred"] == "und" for i in (900, 901, 902))
    assert all(0 <= r["lang_score"] <= 1 for r in found.values())
    assert identify_languages(docs, fit_languages(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_rare_languages_are_learned_from_a_bounded_sample(spark):
    texts = {i: "the of and to with that" for i in range(3_000)} | {5_000: "der die und nicht mit sich", 5_001: "les des une dans pour"}
    docs = documents(spark, texts, {i: "en" for i in range(3_000)} | {5_000: "de", 5_001: "fr"})
    model = fit_languages(docs, fit_documents=20)
    assert model[0] == ["de", "en", "fr"]
    rare = identify_languages(docs.where("doc_id >= 5000"), model)
    assert {r["doc_id"]: r["lang_pred"] for r in rare.collect()} == {5_000: "de", 5_001: "fr"}


def test_scores_equal_plain_counts(spark):
    texts = {i: t for i, t in enumerate(["a b a c", "A new word", None, "", "b b b", "unseen words here", "a b"] * 3)}
    training = F.col("doc_id") % 4 != 1
    rows = {r["doc_id"]: r for r in score_texts(documents(spark, texts), training).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if i % 4 != 1 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        assert rows[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws))
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(ws), sum(counts[w] > 0 for w in ws), n)
        assert rows[i]["score"] < 0
    assert score_texts(documents(spark, {}), training).count() == 0


def test_seen_words_count_and_unseen_ones_are_spelled(spark):
    texts = {i: "the cat saw the dog" for i in range(40)} | {100: "cat", 101: "cot", 102: "zq" * 2_000, 103: "the"}
    score = {r["doc_id"]: r["score"] for r in score_texts(documents(spark, texts), F.col("doc_id") < 40).collect()}
    # 240 training tokens, none of them seen once: a seen word has at least its share of them.
    assert math.log10(40 / 241) * 2 <= score[100] < score[103] < 0
    assert score[101] < score[100] - 1 and -math.inf < score[102] < score[101] - 1_000


def test_licence_notices(spark):
    texts = {1: "Some prose.\nReleased under the MIT License.\nMore.", 2: "This work is licensed under the GNU General Public License, version 3.",
             3: "He lost his driving licence on the way home.", 4: None, 5: "", 6: "nothing of the kind", 7: "Licensed under CC BY-NC 4.0."}
    found = {(r["doc_id"], r["paragraph"]): r["family"] for r in scan_licenses(documents(spark, texts)).collect()}
    assert found == {(1, 1): "mit", (2, 0): "gpl-3.0", (3, 0): "unknown", (7, 0): "cc-by-nc-4.0"}


def test_licences_of_source_files(spark):
    texts = {1: "/*\n * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General"
                " Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n"
                " * (at your option) any later version.\n */\nint main() {}",
             2: "MIT License\r\n\r\nCopyright (c) 2020 Jo\r\n", 3: "// SPDX-License-Identifier: MIT\ncode the of",
             4: "Distributed under the terms of the GPL, version 3", 5: "# Use of this source code is governed by a BSD-style\n# license.",
             6: "The general public could see version 2 of the license for 3 years.", 7: "Licensed under the terms of the Acme agreement"}
    found = {(r["doc_id"], r["paragraph"]): r["family"] for r in scan_licenses(documents(spark, texts)).collect()}
    assert found == {(1, 0): "gpl-3.0", (2, 0): "mit", (2, 1): "unknown", (3, 0): "mit", (4, 0): "gpl-3.0", (5, 0): "bsd-3-clause",
                     (6, 0): "unknown", (7, 0): "unknown"}


def test_every_licence_name_selects_its_paragraph():
    for text in (*(text for _, text in OPENINGS), *(name for names in NAMES.values() for name in names if name != "MIT")):
        assert any(m in text.lower() for m in MENTIONS), text


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_strict_patterns_equal_the_plain_ones():
    rng = random.Random(9)
    parts = ["a", "@", ".", "1", "255", "-", " ", "+", "_", "é", "b.c", "(", ")", "4111111111111111", "0"]

    def fits(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    for _ in range(5000):
        text = "".join(rng.choices(parts, k=14))
        expected = [(k, *m.span()) for k, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if fits(kind, m[0])]
        assert pattern_spans(text) == expected, text


def test_unusual_spellings_are_added_and_dates_are_not():
    weights = fit_span_weights()
    assert mask_text("call (415) 555-0132 now", weights) == "call <phone> now"  # made-up data
    assert mask_text("server 10[.]0[.]3[.]4 is down", weights) == "server <ip> is down"
    for clean in ("on 2024-01-15 at noon", "version 1.2.33", "we met at noon. Then we left", "about 1 200 300 people"):
        assert mask_text(clean, weights) == clean


def test_most_unusual_spellings_are_found():
    weights, found, total, wrong = fit_span_weights(), Counter(), Counter(), 0
    assert mask_text("write to jo (at) example (dot) org today", weights) == "write to <email> today"  # made-up data
    for before, text, _, kind in made_up_examples(seed=5, count=1_000):
        masked_text = mask_text(f"{before} {text}", weights)
        total[kind] += 1
        found[kind] += masked_text == (f"{before} <{kind}>" if kind else f"{before} {text}")
    assert all(found[kind] >= 0.9 * total[kind] for kind in ("email", "ip", "card", "phone")) and found[""] >= 0.97 * total[""]


def test_values_beside_strict_matches_are_found():
    # Made-up data.
    weights = fit_span_weights()
    assert mask_text("(415) 555-0132 10.0.0.1", weights) == "<phone> <ip>"
    assert mask_text("10.0.0.1 (415) 555-0132 jo@example.org", weights) == "<ip> <phone> <email>"
    assert mask_text("10.0.0.1 2024-01-15 12:30:11", weights) == "<ip> 2024-01-15 12:30:11"


def test_masking_keeps_all_else(spark):
    docs = documents(spark, {1: "mail jo@example.org, zip(zlib)", 2: None, 3: "", 4: str(zlib.crc32(b"x"))})
    assert {r["doc_id"]: r["text"] for r in masked(docs).collect()} == {1: "mail <email>, zip(zlib)", 2: None, 3: "", 4: str(zlib.crc32(b"x"))}
    spans = {r["doc_id"]: r["spans"] for r in find_personal_data(docs).collect()}
    assert spans == {1: "email:5:19", 2: "", 3: "", 4: ""}
