"""Find and mask personal data: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns find the usual spellings. A semi-Markov conditional random field adds unusual ones, such as
``jo (at) example (dot) org`` or a phone number without its country code: it scores whole candidate spans by
their features, and a dynamic program over spans of bounded length weighs all ways to divide a stretch of text
into entities and other text. A span is added when its marginal probability is high.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rowids import map_in_pandas
from quarry.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Run starts and possessive repeats keep these linear in the text; they match what the plain patterns match.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)", re.ASCII)
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of every strict match, by kind and then by start."""
    spans = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            free = match.end()
            spans.append((0, start, free))
        at = text.find("@", max(at + 1, free))
    if any(d in text for d in "0123456789"):
        for match in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in match.group().split(".")):
                spans.append((1, *match.span()))
        for match in _CARD.finditer(text):
            digits = _NOT_DIGIT.sub("", match.group())
            if 13 <= len(digits) <= 19 and luhn(digits):
                spans.append((2, *match.span()))
        if "+" in text:
            for match in _PHONE.finditer(text):
                if 9 <= len(_NOT_DIGIT.sub("", match.group())) <= 15:
                    spans.append((3, *match.span()))
    return spans


# ---- the conditional random field ---------------------------------------------------------------------------

# Tokens of a stretch, and the longest entity in tokens.
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[^\w\s]|_")
MAX_TOKENS = 18
MIN_PROBABILITY = 0.95
# Stretches that can hold an unusual spelling: spelled-out addresses, broken-up IPs, and grouped digits.
_DOT = r"(?:[ ]?[\[(](?:\.|dot)[\])][ ]?|[ ]dot[ ]|\.)"
_SPELLED_END = re.compile(rf"(?:[\[(](?:@|at)[\])]|(?<=[ ])at(?=[ ])|@)[ ]?[a-z0-9-]{{1,63}}(?:{_DOT}[a-z0-9-]{{2,63}}){{1,4}}", re.IGNORECASE)
_SPELLED_START = re.compile(r"[A-Za-z0-9._%+-]{1,64}[ ]?\Z")
_TOP_DOMAINS = frozenset("com org net edu gov info io eu de fr es it nl uk ch at pl ru cn jp in br au ca us".split())
_GROUPED = re.compile(
    r"(?<![\w.+-])\(?[0-9]{1,5}(?:[ ().\[\]/-]{1,3}[0-9]{1,6}){2,7}(?![\w-])")
_CONTEXT = {"phone": "tel phone call fax mobile cell ring telephone", "ip": "ip host server address ping",
            "card": "card visa credit mastercard payment debit", "email": "mail email write contact reach"}
_CONTEXT_KIND = {w: k for k, words in _CONTEXT.items() for w in words.split()}


def _features(kind: str, span: str, before: str) -> list[str]:
    """Features of a whole candidate span."""
    groups = re.findall(r"[0-9]+", span)
    digits = "".join(groups)
    shape = "-".join(str(len(g)) for g in groups[:6])
    marks = "".join(sorted(set(re.sub(r"[\w\s]", "", span))))
    letters = re.findall(r"[a-z]+", span.lower())
    found = [f"shape={shape}" if not letters else "letters", f"marks={marks}", f"digits={min(len(digits), 20)}",
             f"context={_CONTEXT_KIND.get(before.lower(), '-')}", "bias"]
    if len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups):
        found += ["octets", "octets=" + re.sub(r"[0-9]+", "n", span)]
    elif not letters:
        found.append("layout=" + re.sub(r"[0-9]+", lambda m: str(len(m[0])), span))
    if 13 <= len(digits) <= 19:
        valid = luhn(digits)
        found += [f"luhn={valid}", f"luhn={valid}, shape={shape}"]
    if letters:
        form = re.sub(r"[\w.%+-]*\w", lambda m: m[0] if m[0] in ("at", "dot") else "w", span.lower())
        found += [f"form={form}", f"domain={letters[-1] in _TOP_DOMAINS}", f"form={form}, domain={letters[-1] in _TOP_DOMAINS}"]
    return [f"{kind}|{f}" for f in found]


def _candidates(stretch: str, before: str) -> tuple[int, list[tuple[int, int, int, int, str, list[str]]]]:
    """Number of tokens, and (first token, end token, start, end, kind, features) of all candidate entities."""
    tokens = [m.span() for m in _TOKEN.finditer(stretch)]
    out = []
    for i, (start, _) in enumerate(tokens):
        previous = stretch[slice(*tokens[i - 1])] if i else before
        within_name = start > 0 and stretch[start - 1] in _LOCAL
        for j in range(i + 3, min(len(tokens), i + MAX_TOKENS) + 1):
            span = stretch[start:tokens[j - 1][1]]
            if not (span[0].isalnum() or span[0] in "(+") or not span[-1].isalnum():
                continue
            spelled = any(c.isalpha() for c in span)
            if spelled and (within_name or not re.search(r"@|\b(?i:at)\b", span)) or not spelled and sum(c.isdigit() for c in span) < 4:
                continue
            for kind in ("email",) if spelled else ("ip", "card", "phone"):
                out.append((i, j, start, tokens[j - 1][1], kind, _features(kind, span, previous)))
    return len(tokens), out


def _marginals(n: int, segments: list, scores: np.ndarray) -> np.ndarray:
    """Probability of each candidate, over all divisions of n tokens into entities and single other tokens."""
    into: list[list[int]] = [[] for _ in range(n + 1)]
    out_of: list[list[int]] = [[] for _ in range(n + 1)]
    for k, s in enumerate(segments):
        into[s[1]].append(k)
        out_of[s[0]].append(k)
    forward, backward = np.zeros(n + 1), np.zeros(n + 1)
    for at in range(1, n + 1):
        forward[at] = np.logaddexp.reduce([forward[at - 1], *(forward[segments[k][0]] + scores[k] for k in into[at])])
    for at in reversed(range(n)):
        backward[at] = np.logaddexp.reduce([backward[at + 1], *(backward[segments[k][1]] + scores[k] for k in out_of[at])])
    return np.exp([forward[s[0]] + scores[k] + backward[s[1]] - forward[n] for k, s in enumerate(segments)])


def made_up_examples(seed: int = 11, count: int = 900) -> list[tuple[str, str, str, str]]:
    """Made-up (word before, stretch, entity in it, kind) for fitting; numbers that are no personal data have no kind."""
    rng = np.random.default_rng(seed)
    number = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    word = lambda: "".join(rng.choice(list("abcdefghiklmnoprstuvw"), rng.integers(3, 9)))
    pick = lambda *options: options[rng.integers(len(options))]

    def card(valid: bool = True) -> str:
        digits = number(15)
        return digits + next(d for d in "0123456789" if luhn(digits + d) == valid)

    def grouped(digits: str, mark: str) -> str:
        return mark.join(digits[i:i + 4] for i in range(0, len(digits), 4))

    out = []
    for _ in range(count):
        kind = pick("email", "ip", "card", "phone", "", "", "")
        before = pick(word(), word(), *_CONTEXT[kind].split()) if kind else word()
        if kind == "email":
            at, dot = pick((" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", " [dot] "), ("(at)", "."))
            name = pick(word(), word(), f"{word()}.{word()}", f"{word()}{number(2)}", word()[:2])
            text = f"{name}{at}{word()}{dot}{pick('com', 'org', 'net', 'de')}"
        elif kind == "ip":
            text = pick("[.]", "(.)", " . ").join(str(v) for v in rng.integers(0, 256, 4))
        elif kind == "card":
            text = grouped(card(), pick(".", "/", " - "))
        elif kind == "phone":
            a, b, c = str(rng.integers(2, 10)) + number(2), number(3), number(4)
            text = pick(f"({a}) {b}-{c}", f"({a}) {b} {c}", f"{a}-{b}-{c}")
        else:
            text = pick(f"20{number(2)}-{number(2)}-{number(2)}", f"{number(2)}/{number(2)}/{number(4)}", f"{number(1)}.{number(1)}.{number(2)}",
                        f"{number(3)}.{number(3)}.{number(3)}", f"{number(4)} {number(4)} {number(4)}", f"{number(2)} {number(2)} {number(2)} {number(2)}",
                        f"{number(3)}-{number(1)}-{number(5)}-{number(3)}-{number(1)}", grouped(card(valid=False), "."),
                        f"{word()} at {word()}.{word()}", f"met at {word()} dot {word()}", f"{word()} at {word()}.{pick('com', 'org')}", f"{number(3)} {number(3)} {number(4)}")
        out.append((before, text, text if kind else "", kind))
    return out


@lru_cache(maxsize=1)
def fit_span_weights(rounds: int = 25, rate: float = 0.3, decay: float = 1e-5) -> dict[str, float]:
    """Feature weights that maximise the likelihood of the examples, by stochastic gradient steps."""
    weights: dict[str, float] = {}
    examples = [(*_candidates(text, before), entity, text, kind) for before, text, entity, kind in made_up_examples()]
    for r in range(rounds):
        for n, segments, entity, text, kind in examples:
            if not segments:
                continue
            scores = np.array([sum(weights.get(f, 0.0) for f in s[5]) for s in segments])
            expected = _marginals(n, segments, scores)
            for s, p in zip(segments, expected, strict=True):
                step = rate / (1 + r / 8) * (float(s[4] == kind and text[s[2]:s[3]] == entity) - p)
                if abs(step) > 1e-4:
                    for f in s[5]:
                        weights[f] = weights.get(f, 0.0) * (1 - decay) + step
    return weights


def _stretches(text: str, found: list[tuple[int, int, int]]) -> Iterator[tuple[int, str]]:
    """Start and text of stretches that can hold an unusual spelling, between the spans already ``found``."""
    has_digits = any(d in text for d in "0123456789")
    at = 0
    for start, end in [*sorted((s, e) for _, s, e in found), (len(text), len(text))]:
        if start > at:
            free = at
            for match in _SPELLED_END.finditer(text, at, start):
                name = _SPELLED_START.search(text[max(free, match.start() - 65):match.start()])
                if name:
                    free = match.end()
                    yield match.start() - len(name[0]), name[0] + match[0]
            if has_digits:
                for match in _GROUPED.finditer(text, at, start):
                    yield match.start(), match[0]
        at = max(at, end)


def added_spans(text: str, found: list[tuple[int, int, int]], weights: dict[str, float]) -> list[tuple[int, int, int]]:
    """Spans that the random field adds to those already ``found``, none of which they overlap."""
    out = []
    for start, stretch in _stretches(text, found):
        before = re.search(r"([^\W\d_]+)\W*\Z", text[max(0, start - 24):start])
        n, segments = _candidates(stretch, before[1] if before else "")
        if segments:
            scores = np.array([sum(weights.get(f, -1.0) for f in s[5]) for s in segments])
            for s, p in zip(segments, _marginals(n, segments, scores), strict=True):
                if p >= MIN_PROBABILITY:
                    out.append((KINDS.index(s[4]), start + s[2], start + s[3]))
    return out


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in sorted(spans))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base, spans`` for every document.

    ``base`` lists the strict matches and ``spans`` these and the added ones, as ``kind:start:end`` in code
    points, by kind and start. The counts are those of the strict matches. NULL and empty texts have no spans.
    Repeated rows repeat their results; an empty table gives no rows; other columns are ignored."""
    weights = docs.sparkSession.sparkContext.broadcast(fit_span_weights())

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"].tolist():
                base = pattern_spans(text)
                counts = [sum(k == kind for k, _, _ in base) for kind in range(4)]
                rows.append((*counts, written(base), written(base + added_spans(text, base, weights.value))))
            out = pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base", "spans"])
            out.insert(0, "doc_id", batch["id"].to_numpy())
            yield out

    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return map_in_pandas(texts, scan, "n_email long, n_ip long, n_card long, n_phone long, base string, spans string", "id")


def masked(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with every span of personal data replaced by its kind in angle brackets, e.g. ``<email>``.

    NULL and empty texts stay as they are, and so do all other columns."""
    weights = docs.sparkSession.sparkContext.broadcast(fit_span_weights())

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: mask_text(t, weights.value) if t else t)

    return docs.withColumn(text_column, mask(F.col(f"`{text_column}`")))


def mask_text(text: str, weights: dict[str, float]) -> str:
    base = pattern_spans(text)
    parts, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in base + added_spans(text, base, weights)):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a checksum of the strict matches and all spans."""
    return (find_personal_data(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans"))
