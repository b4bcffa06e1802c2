"""Subword token ids from a fixed vocabulary, and the small pretrained sentiment model that comes with it."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# The first ids of every vocabulary: padding, unknown word, start and end of a text.
PAD, UNKNOWN, START, END = range(4)
# A vocabulary is sent to every task, so its size is checked; published ones have up to about 250,000 tokens.
MAX_VOCABULARY = 1_000_000
_WORD = re.compile(r"\w+|[^\w\s]")


class SubwordVocabulary:
    """Splits a word into the longest tokens that fit, from left to right; ``##`` marks a token inside a word.

    A word with a part that no token covers is one unknown token."""

    def __init__(self, tokens: list[str]):
        self.ids = {token: i for i, token in enumerate(tokens)}
        self.longest = max(map(len, tokens), default=0)

    def word_ids(self, word: str) -> list[int]:
        found, at = [], 0
        while at < len(word):
            mark = "##" if at else ""
            for end in range(min(len(word), at + self.longest), at, -1):
                if (token := self.ids.get(mark + word[at:end])) is not None:
                    break
            else:
                return [UNKNOWN]
            found.append(token)
            at = end
        return found

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """Token ids of each lower-cased text; NULL and blank texts have none."""
        known: dict[str, list[int]] = {}
        encoded = []
        for text in texts:
            ids: list[int] = []
            for word in _WORD.findall((text or "").lower()):
                if word not in known:
                    known[word] = self.word_ids(word)
                ids += known[word]
            encoded.append(ids)
        return encoded


class PolarityModel:
    """A pretrained classifier: each token pulls a text towards positive or negative by its weight."""

    def __init__(self, vocabulary: SubwordVocabulary, polarity: list[int]):
        self.vocabulary, self.polarity = vocabulary, polarity

    def __call__(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Label and score of each text; the score is the positive share of the weight, 0.5 where there is none."""
        results = []
        for ids in self.vocabulary.encode(texts):
            weights = [self.polarity[i] for i in ids]
            score = 0.5 + sum(weights) / (2 * (sum(map(abs, weights)) or 1))
            results.append(("POSITIVE" if score > 0.5 else "NEGATIVE", score))
        return results


def load_polarity_model(table: DataFrame) -> PolarityModel:
    """The model in a table ``token_id, token, polarity`` whose ids count from 0."""
    rows = sorted(table.select("token_id", "token", "polarity").limit(MAX_VOCABULARY + 1).collect())
    if len(rows) > MAX_VOCABULARY:
        raise ValueError(f"a vocabulary has at most {MAX_VOCABULARY} tokens")
    if [r["token_id"] for r in rows] != list(range(len(rows))):
        raise ValueError("token ids must count from 0 without a gap")
    return PolarityModel(SubwordVocabulary([r["token"] for r in rows]), [r["polarity"] for r in rows])
