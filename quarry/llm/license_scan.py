"""Find licence notices in documents and name their licence family.

Paragraphs that mention licensing are classified by a logistic regression over word n-grams. It is trained on
notices put together from licence names and the phrases around them, on the openings of licence texts, and on
paragraphs that only look like notices. Below a probability calibrated on phrases that the model has not seen,
a paragraph is ``unknown``. A named family must also hold most of one of its names or openings.

Everything runs as DataFrame operations and Spark ML stages.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

UNKNOWN = "unknown"
# The usual names of each licence family, the identifier of SPDX tags first.
NAMES = {
    "apache-2.0": ["Apache-2.0", "Apache License, Version 2.0", "Apache License", "Apache 2.0 license"],
    "mit": ["MIT", "MIT License"],
    "gpl-3.0": ["GPL-3.0", "GNU General Public License, version 3", "GPL, version 3", "GPLv3", "GNU GPL v3"],
    "gpl-2.0": ["GPL-2.0", "GNU General Public License, version 2", "GPL, version 2", "GPLv2", "GNU GPL v2"],
    "lgpl-3.0": ["LGPL-3.0", "GNU Lesser General Public License, version 3", "LGPL, version 3", "LGPLv3"],
    "lgpl-2.1": ["LGPL-2.1", "GNU Lesser General Public License, version 2.1", "LGPL, version 2.1", "LGPLv2.1"],
    "agpl-3.0": ["AGPL-3.0", "GNU Affero General Public License, version 3", "AGPL, version 3", "AGPLv3"],
    "bsd-3-clause": ["BSD-3-Clause", "BSD 3-Clause License", "BSD-style license", "New BSD License"],
    "bsd-2-clause": ["BSD-2-Clause", "BSD 2-Clause License", "Simplified BSD License"],
    "mpl-2.0": ["MPL-2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0"],
    "cc-by-4.0": ["CC-BY-4.0", "CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "cc-by-sa-4.0": ["CC-BY-SA-4.0", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc-4.0": ["CC-BY-NC-4.0", "CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc0-1.0": ["CC0-1.0", "CC0 1.0 Universal", "Creative Commons Zero 1.0"],
}
_TAG = "SPDX-License-Identifier: {}"
# What stands around a name; every third phrase is kept for the calibration.
PHRASES = [
    "{}", "Licensed under the {}", "Released under the {}", "This work is licensed under the {}", "Licensed under {}",
    "Distributed under the terms of the {}", "This software is available under the {}, see the file LICENSE",
    "Use of this source code is governed by the {}", "This project is licensed under the {} - see the LICENSE file for details",
    "License: {}", "The code is subject to the terms of the {}", "Copyright (c) 2020 the authors. Published under the {}",
]
# Openings of licence texts.
OPENINGS = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("gpl-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("gpl-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("bsd-3-clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
    ("proprietary", "Copyright. All rights reserved. No part of this publication may be reproduced without permission"),
    ("proprietary", "All rights reserved"),
    ("proprietary", "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential. Copyright"),
]
# Paragraphs that mention licensing but name no known licence.
OTHER = [
    "She renewed her driving licence at the town office last week",
    "The committee discussed whether the license fee for television should rise next year",
    "A licensed electrician must check the wiring before the house is sold",
    "Copyright law protects authors and was reformed by parliament in that decade",
    "The shop lost its licence to sell alcohol after several complaints from neighbours",
    "The company agreed to license its patents to competitors",
    "Licensed under the terms of the customer agreement", "Released under a commercial license of the vendor",
    "See the file LICENSE for details", "This work is licensed under a license of its own, version 1",
    "The students of the institute in Boston asked for a license of the software",
    "The Apache helicopter needs a pilot with a military license", "The general public had no license to enter",
    "Version 3 of the report says that a license is needed in 2 of 4 states", "License", "Copyright",
]
# A paragraph without any of these is no notice.
MENTIONS = ("licen", "copyright", "rights reserved", "public domain", "free of charge", "redistribut", "creative commons",
            "spdx", "gpl", "bsd", "apache", "mozilla", "mpl-", "cc by", "cc-by", "cc0", "source code form")
_VARIATIONS = 8
_OPENING_WORDS = 20
# So many of the calibration's named notices must be named rightly.
_CALIBRATED_SHARE = 0.99
# A family is named if a paragraph holds more than this share of the words and word pairs of a name or an opening.
MIN_SIMILARITY = 0.75
# Marks of comments at the start and end of lines.
_COMMENT = r"(?m)^[ \t]*+(?:/\*++|\*++/?|//++|#++|;++|--++|%++|<!--|\"\"\"|dnl |REM )[ \t]*+|\*/|-->"
# Paragraphs end at blank lines, at lines that end a sentence and after a licence tag.
_TAG_LINE = r"(SPDX-License-Identifier:[^\r\n]*+)"
_PARAGRAPH_END = r"(?<=[.!?])[ \t\r]*+\n\s*+|\n[ \t\r]*+\n\s*+"


def _words(text: Column) -> Column:
    """Lower-case words and numbers; ``2.0`` counts as ``2``, ``GPLv3`` as ``gplv 3`` and ``licence`` as ``license``."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), "licence", "license"), r"(?<=\p{N})\.0(?!\.?\p{N})", "")
    return F.regexp_extract_all(plain, F.lit(r"\p{L}+|\p{N}+(?:\.\p{N}+)*"), 0)


def _with_ngrams(frame: DataFrame) -> DataFrame:
    """``words`` as single words, pairs and triples, all in the column ``ngrams``."""

    def runs(n: int) -> Column:
        starts = F.when(F.size("words") >= n, F.sequence(F.lit(1), F.size("words") - (n - 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.array_join(F.slice("words", i, n), " "))

    return frame.withColumn("ngrams", F.concat("words", runs(2), runs(3)))


def _examples(families: list[str]) -> list[tuple[float, bool, str]]:
    """(label, kept for the calibration, text)"""
    rows = [(family, False, text) for family, text in OPENINGS]
    rows += [(UNKNOWN, k % 3 == 2, text) for k, text in enumerate(OTHER)]
    for family, names in NAMES.items():
        rows.append((family, False, _TAG.format(names[0])))
        rows += [(family, k % 3 == 2, phrase.format(name)) for name in names for k, phrase in enumerate(PHRASES)]
    return [(float(families.index(family)), held_out, text) for family, held_out, text in rows]


def fit_license_model(spark: SparkSession) -> tuple[PipelineModel, list[str], float]:
    """The trained classifier, its labels and the probability below which a paragraph is unknown."""
    families = sorted({*NAMES, *(family for family, _ in OPENINGS), UNKNOWN})
    notices = spark.createDataFrame(_examples(families), "label double, held_out boolean, text string")
    # Openings also come in variations that leave out about an eighth of their words; a name needs all of its own.
    variations = F.when(F.size("all") >= _OPENING_WORDS, _VARIATIONS).otherwise(1)
    train = _with_ngrams(
        notices.withColumn("all", _words(F.col("text"))).select("label", "held_out", "all", F.explode(F.sequence(F.lit(1), variations)).alias("k"))
        .select("label", "held_out", F.when(F.col("k") == 1, F.col("all")).otherwise(
            F.filter("all", lambda w, i: F.pmod(F.xxhash64(w, i, F.col("k")), F.lit(8)) != 0)).alias("words"))).coalesce(1).cache()
    # Words that no notice holds have no weight.
    stages = Pipeline(stages=[
        CountVectorizer(inputCol="ngrams", outputCol="features", binary=True),
        LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40)])
    unseen = (_compared(stages.fit(train.where("not held_out")).transform(train.where("held_out")), families)
              .where((F.col("named") != UNKNOWN) & (F.col("similarity") > MIN_SIMILARITY))
              .select(F.col("probability").alias("p"), (F.col("label") == F.col("prediction")).alias("right"))
              .orderBy(F.desc("p")).collect())
    sure, right = 1.0, 0
    for n, row in enumerate(unseen, start=1):
        right += row["right"]
        if right >= _CALIBRATED_SHARE * n:
            sure = row["p"]
    model = stages.fit(train)
    train.unpersist()
    return model, families, sure


def _compared(scored: DataFrame, families: list[str]) -> DataFrame:
    """Predictions with the family ``named``, its ``probability`` and the ``similarity`` of its closest template."""
    by_family = F.create_map(*[part for family in families for part in (
        F.lit(family), F.array(*[F.array(*map(F.lit, grams)) for f, grams in templates() if f == family]).cast("array<array<string>>"))])
    named = F.element_at(F.array(*map(F.lit, families)), F.col("prediction").cast("int") + 1)
    similarity = F.array_max(F.transform("templates", lambda t: F.size(F.array_intersect(t, F.col("ngrams"))) / F.size(t)))
    return (scored.withColumns({"named": named, "probability": F.array_max(vector_to_array("probability")), "templates": by_family[named]})
            .withColumn("similarity", F.coalesce(similarity, F.lit(0.0))))


def notice_paragraphs(text: Column) -> Column:
    """The paragraphs of a text without comment marks, each on one line."""
    plain = F.regexp_replace(F.regexp_replace(text, _COMMENT, ""), _TAG_LINE, "$1\n\n")
    return F.transform(F.split(plain, _PARAGRAPH_END), lambda p: F.trim(F.regexp_replace(p, r"[ \t\r]*+\n\s*+", " ")))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, paragraph, family, probability, similarity, notice`` for each paragraph that mentions licensing.

    Paragraphs end at blank lines and at lines that end a sentence; other lines are taken for wrapped and
    joined. They are numbered from 0 within the text. ``family`` is ``unknown`` for a paragraph that is no
    notice, or none of a known family. ``similarity`` is the share of words and word pairs that the paragraph
    holds of the closest name or opening. NULL and empty texts, and an empty table, give no rows; repeated
    rows repeat their results; other columns are ignored."""
    model, families, sure = fit_license_model(docs.sparkSession)
    lower = F.lower("notice")
    mentions = F.lit(False)
    for word in MENTIONS:
        mentions |= F.contains(lower, F.lit(word))
    paragraphs = (docs.select(F.col(id_column).alias("doc_id"), F.posexplode(notice_paragraphs(F.col(text_column))).alias("paragraph", "notice"))
                  .where(mentions))
    scored = model.transform(_with_ngrams(paragraphs.withColumn("words", _words(F.col("notice")))))
    return (_compared(scored, families)
            .select("doc_id", "paragraph",
                    F.when((F.col("probability") >= sure) & (F.col("similarity") > MIN_SIMILARITY), F.col("named"))
                    .otherwise(UNKNOWN).alias("family"), "probability", "similarity", "notice"))


def templates() -> list[tuple[str, list[str]]]:
    """Family, and distinct words and word pairs, of every opening, tag and name of two words or more."""
    texts = OPENINGS + [(family, text) for family, names in NAMES.items() for text in (_TAG.format(names[0]), *names)]
    out = []
    for family, text in texts:
        words = re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)*", re.sub(r"(?<=[0-9])\.0(?!\.?[0-9])", "", text.lower()))
        if len(words) > 1:
            out.append((family, list(dict.fromkeys([*words, *map(" ".join, zip(words, words[1:], strict=False))]))))
    return out


def licensed_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph of the documents that mentions licensing, with its licence family."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
