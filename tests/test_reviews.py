"""Review corpus and term statistics against plain-Python versions; split sizes and classifier quality."""

import math

import pytest
import regex

from conftest import data_dir
from quarry.plans import reviews

TOKEN = regex.compile(r"[\p{L}\p{Nd}_]{2,}")


def python_corpus(spark, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/review_lines.parquet").collect()
    out = []
    for r in rows:
        text = bytes(r["line"]).decode("utf-8", errors="ignore")
        pieces = text.splitlines() or [""]
        for i, p in enumerate(pieces):
            out.append((r["line_id"], i, p, 1 if r["source"] == "pos" else 0))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corpus_matches_python_decoding(spark, folder):
    got = sorted(tuple(r) for r in reviews.review_corpus(spark, data_dir(folder)).collect())
    assert got == sorted(python_corpus(spark, folder))


def test_line_pieces_edge_cases(spark):
    # Made-up lines for the test: invalid bytes, separators inside a line, a trailing break, empty.
    lines = [(1, "pos", 1, b"good\xff movie\xe2\x80\xa8second"), (2, "neg", 1, b"a\r\nb\n"),
             (3, "neg", 2, b""), (4, "pos", 2, b"\n"), (5, "pos", 3, b"x\x0by\x1cz\xc2\x85w")]
    df = spark.createDataFrame(lines, "line_id bigint, source string, line_no bigint, line binary")
    got = sorted(tuple(r) for r in reviews.review_corpus_df(df).collect())
    want = []
    for lid, src, _, raw in lines:
        pieces = raw.decode("utf-8", errors="ignore").splitlines() or [""]
        want += [(lid, i, p, 1 if src == "pos" else 0) for i, p in enumerate(pieces)]
    assert got == sorted(want)


def test_split_sizes_are_exact_and_stratified(spark):
    split = reviews.review_split(spark, data_dir("sf0.01")).toPandas()
    n = len(split)
    test = split[split["split"] == "test"]
    assert len(test) == math.ceil(0.25 * n)
    counts = split.groupby("label").size()
    for label, c in counts.items():
        share = math.ceil(0.25 * n) * c / n
        assert math.floor(share) <= (test["label"] == label).sum() <= math.ceil(share)
    again = reviews.review_split(spark, data_dir("sf0.01")).toPandas()
    assert split.sort_values(["line_id", "piece"]).reset_index(drop=True).equals(
        again.sort_values(["line_id", "piece"]).reset_index(drop=True))


def test_extreme_terms_shape(spark):
    rows = reviews.review_extreme_terms(spark, data_dir("sf0.01")).collect()
    assert len(rows) == 20
    small = [r["max_weight"] for r in sorted(rows, key=lambda r: r["rank"]) if r["side"] == "smallest"]
    large = [r["max_weight"] for r in sorted(rows, key=lambda r: r["rank"]) if r["side"] == "largest"]
    assert small == sorted(small) and large == sorted(large, reverse=True)
    assert max(small) <= min(large)


def test_tfidf_logistic_metrics_consistent(spark):
    r = reviews.sentiment_tfidf_logistic(spark, data_dir("sf0.1")).first()
    assert r["n_train"] + r["n_test"] > 0
    assert r["n_test"] == math.ceil(0.25 * (r["n_train"] + r["n_test"]))
    assert r["accuracy"] >= 0.6
    assert 0 <= r["precision"] <= 1 and 0 <= r["recall"] <= 1
