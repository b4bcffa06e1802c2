"""Subword ids and the sentiment jobs that use them; vocabulary and texts are made up for the test."""

from conftest import data_dir

from quarry.operators.subwords import PolarityModel, SubwordVocabulary
from quarry.plans import reviews

TOKENS = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "good", "go", "##od", "##ish", "bad", "."]
MODEL = PolarityModel(SubwordVocabulary(TOKENS), [0, 0, 0, 0, 3, 1, 0, -1, -4, 0])


def test_longest_tokens_first():
    assert MODEL.vocabulary.encode(["Good goodish, goish.", None, " ", "gob"]) == [[4, 4, 7, 1, 5, 7, 9], [], [], [1]]


def test_scores_and_the_character_limit(spark):
    texts = {1: "good", 2: "bad", 3: None, 4: "", 5: "good" + " " * 600 + "bad bad"}
    docs = spark.createDataFrame(list(texts.items()), "id long, text string")
    found = {r["id"]: (r["prediction"], r["score"]) for r in reviews.batch_text_inference_df(docs, "text", ["id"], MODEL).collect()}
    assert found == {1: (1, 1.0), 2: (0, 0.0), 3: (0, 0.5), 4: (0, 0.5), 5: (1, 1.0)}
    whole = reviews.batch_text_inference_df(docs, "text", ["id"], MODEL, max_chars=None)
    assert whole.where("id = 5").first()["prediction"] == 0


def test_encoding_is_cut_and_padded(spark):
    docs = spark.createDataFrame([(1, "good bad"), (2, None), (3, "bad " * 50)], "id long, text string")
    rows = {r["id"]: (r["input_ids"], r["attention_mask"]) for r in
            reviews.encode_texts_df(docs, "text", ["id"], MODEL.vocabulary, max_tokens=6).collect()}
    assert rows == {1: ([2, 4, 8, 3, 0, 0], [1, 1, 1, 1, 0, 0]), 2: ([2, 3, 0, 0, 0, 0], [1, 1, 0, 0, 0, 0]),
                    3: ([2, 8, 8, 8, 8, 3], [1] * 6)}


def test_compared_models_differ(spark):
    rows = {r["model"]: r for r in reviews.sentiment_model_comparison(spark, data_dir("sf0.01")).collect()}
    assert set(rows) == {"tfidf_logistic", "pretrained", "fine_tuned"}
    assert len({r["n_test"] for r in rows.values()}) == 1 and len({r["f1"] for r in rows.values()}) == 3
    assert all(r["accuracy"] > 0.6 for r in rows.values())
