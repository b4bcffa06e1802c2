"""What the model jobs promise about sizes, sums and accuracy, on tables large enough for their floors."""

import math

import pytest

from conftest import data_dir
from quarry.plans import clustering, glyphs

SMALL, LARGE = "sf0.01", "sf0.1"


def test_letter_network_learns_and_keeps_its_best_epoch(spark):
    rows = sorted(glyphs.glyph_mlp_adam(spark, data_dir(LARGE)).collect())
    assert [r["epoch"] for r in rows] == list(range(1, 11))
    best = min(rows, key=lambda r: (r["test_loss"], r["epoch"]))
    assert [r["epoch"] for r in rows if r["is_best"]] == [best["epoch"]] and best["test_accuracy"] >= 0.8


def test_letter_confusion_matrix_and_sample(spark):
    test = {r["glyph_id"]: r["label"] for r in glyphs.glyph_split(spark, data_dir(SMALL)).where("split = 'test'").collect()}
    cells = glyphs.glyph_confusion_matrix(spark, data_dir(SMALL)).collect()
    assert len(cells) == 676 and sum(r["n"] for r in cells) == len(test)
    for letter in range(26):
        assert sum(r["n"] for r in cells if r["actual"] == chr(65 + letter)) == list(test.values()).count(letter)
    sample = glyphs.glyph_prediction_sample(spark, data_dir(SMALL)).collect()
    assert len({r["glyph_id"] for r in sample}) == min(15, len(test))
    for r in sample:
        assert r["true_letter"] == chr(65 + test[r["glyph_id"]])
        assert r["correct"] == (r["true_letter"] == r["predicted_letter"])


def test_letter_softmax_regression(spark):
    row = glyphs.glyph_logistic_multiclass(spark, data_dir(LARGE)).first()
    assert row["n_test"] == math.ceil(0.2 * (row["n_train"] + row["n_test"])) and row["test_accuracy"] >= 0.7


def test_quarantine_and_clean_letters_share_no_row(spark):
    total = spark.read.parquet(f"{data_dir(SMALL)}/glyphs.parquet").count()
    assert glyphs.glyph_quarantine(spark, data_dir(SMALL)).count() + glyphs.glyph_clean(spark, data_dir(SMALL)).count() == total


def test_density_summary_adds_up(spark):
    row = clustering.dbscan_summary(spark, data_dir(SMALL)).first()
    points = clustering.passenger_points(spark, data_dir(SMALL)).count()
    assert row["n_noise"] + row["n_core"] + row["n_border"] == points and row["n_clusters"] >= 1
