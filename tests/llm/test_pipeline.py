"""All stages of the corpus pipeline on made-up documents."""

import corpus_pipeline
from tests.llm.odd_rows import documents


def test_stages_take_effect_and_keep_columns(spark, tmp_path):
    item = "Which of the seven rivers that cross the northern plain is the longest and where does it reach the sea"
    prose = " ".join(f"word{i} and thing{i * 7}" for i in range(60))
    texts = {1: prose, 2: prose, 3: "text before " + item + " text after", 4: None, 5: "12 !", 6: "write to jo@example.org today please"}
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, texts, {1: "en", 2: "en", 3: "en", 6: "en"})
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path))
        assert result.columns == docs.columns
        docs = spark.createDataFrame(result.collect(), docs.schema)
        kept.append(sorted(r["doc_id"] for r in docs.collect()))
    assert kept == [[1, 2, 3, 6], [1, 3, 6], [1, 6], [1, 6]]
    assert docs.where("doc_id = 6").first()["text"] == "write to <email> today please"
    assert {r["doc_id"] for r in corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()} == {1, 6}


def test_documents_without_language_labels_are_kept(spark, tmp_path):
    docs = documents(spark, {1: "plain words", 2: "слова", 3: "12 !", 4: None, 5: ""})
    assert {r["doc_id"]: r["lang"] for r in corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()} == {1: None, 2: None}


def test_documents_without_an_id_or_with_a_shared_one_are_kept(spark, tmp_path):
    item = "Which of the seven rivers that cross the northern plain is the longest and where does it reach the sea"
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [(None, "one text that has no id"), (None, "another text without any id"), (None, "a text with an id"), (7, "a text with an id"),
             (7, "a different text of the same id"), (7, "a different text of the same id"), (7, item), (None, "so " + item)]
    docs = corpus_pipeline.one_of_each_group(spark, documents(spark, texts), str(tmp_path))
    clean = [(None, "another text without any id"), (None, "one text that has no id"), (7, "a different text of the same id"), (7, "a text with an id")]
    order = lambda rows: sorted(rows, key=lambda r: (r[0] is not None, r[1]))
    assert order((r["doc_id"], r["text"]) for r in docs.collect()) == order([*clean, (7, item), (None, "so " + item)])
    left = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))
    assert order((r["doc_id"], r["text"]) for r in left.collect()) == clean


def test_duplicate_removal_sends_no_large_table_through_the_driver(spark, tmp_path):
    docs = spark.range(30_000).selectExpr("id as doc_id", "concat('text ', id, ' about thing', id * 7, ' and thing', id * 31) as text")
    spark.conf.set("spark.sql.maxBroadcastTableSize", str(100 << 20))
    try:
        assert corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path)).count() > 29_000
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
