"""Documents made up for the tests, with columns whose names clash with those the operators use."""

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, id long, key string, n string, "
          "size string, shard string, bits string, start string, label string")


def documents(spark, texts, langs=None):
    rows = [(i, t, (langs or {}).get(i), f"s{(i or 0) % 3}", len(t or ""), None, "k", "n", "z", "x", "b", "s", None)
            for i, t in (texts.items() if isinstance(texts, dict) else texts)]
    return spark.createDataFrame(rows, SCHEMA)
