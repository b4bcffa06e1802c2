"""Find documents that contain benchmark questions, also with other numbers, names or units.

Texts are brought into template form: numbers, names and units become typed placeholders. Windows of five
template words are hashed and joined between documents and benchmark items. A stretch of a document that
follows an item counts only if its slots are consistent: wherever the item repeats a value, the document
repeats the value it has in that place. A document is contaminated by an item when such stretches cover at
least 0.8 of the item's windows.

Five placeholders in a row say nothing about a question, and all tables of numbers would meet in them. Such a
window keeps its values and counts only for items that have no other windows.

A capitalised word at the start of a sentence may be a name or not. Texts are compared under both readings: with
all such words as they are, and with all of them as names.

A bit map of the benchmark's window hashes, of bounded size, goes to all tasks and drops nearly all windows of
clean documents before the join; it never drops a match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bytehash import SubstringHash, mix
from quarry.llm.rowids import map_in_pandas
from quarry.session import checkpointed
from quarry.sources.tables import read_table

WINDOW = 5
MIN_COVERAGE = 0.8
# The bit map has up to this many bits (8 MB).
MAX_MAP_BITS = 26

# Units of measure that are replaced when they follow a number.
UNITS = """mm cm m km in ft yd mi mile miles metre metres meter meters inch inches foot feet yard yards mg g kg t lb
oz gram grams kilogram kilograms pound pounds ounce ounces ml cl l litre litres liter liters gallon gallons s sec
min h hr second seconds minute minutes hour hours day days week weeks month months year years mph kmh dollar dollars
euro euros cent cents usd eur percent degrees celsius fahrenheit watt watts kw kwh joule joules volt volts""".split()

_WORD = np.zeros(256, dtype=bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SENTENCE_END = np.zeros(256, dtype=bool)
_SENTENCE_END[[10, 33, 46, 58, 63]] = True
_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (0xA5A5_0001, 0xA5A5_0002, 0xA5A5_0003))


def _word_hashes(words: list[str]) -> np.ndarray:
    return np.array([SubstringHash(np.frombuffer(w.encode(), dtype=np.uint8)).hash_of(np.array([0]), np.array([len(w)]))[0]
                     for w in words], dtype=np.uint64)


_UNIT_HASHES = np.sort(_word_hashes(UNITS))


# The readings of capitalised words at the start of a sentence, as bits.
_PLAIN, _AS_NAMES = 1, 2


def template_words(text: str) -> tuple[np.ndarray, ...]:
    """Code of every template word, code of the word itself, where it starts and ends in the UTF-8 text, whether it is a slot, and whether
    it is a name only if capitalised words at the start of a sentence are."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    digit = _DIGIT[data]
    # A separator inside a number belongs to it: 1,024 and 3.5 are one word each.
    inner = np.zeros(len(data), dtype=bool)
    inner[1:-1] = ((data[1:-1] == 44) | (data[1:-1] == 46)) & digit[:-2] & digit[2:]
    edges = np.diff((_WORD[data] | inner).astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none.astype(bool), none.astype(bool)
    lower = _LOWER[data]
    accented = np.r_[False, data[:-1] == 0xC3] & (data >= 0x80) & (data <= 0x9E)
    lower = np.where(accented, lower + np.uint8(32), lower)
    plain = SubstringHash(lower).hash_of(starts, ends)
    ended = np.r_[0, np.cumsum(_SENTENCE_END[data])]
    first_in_sentence = np.r_[True, ended[starts[1:]] > ended[ends[:-1]]]
    upper = ((data[starts] >= 65) & (data[starts] <= 90)) | ((data[starts] == 0xC3) & accented[np.minimum(starts + 1, len(data) - 1)])
    number = digit[starts]
    unit = np.r_[False, number[:-1]] & np.isin(plain, _UNIT_HASHES)
    capital = upper & ~unit
    name = capital & ~first_in_sentence
    codes = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, plain)))
    return codes, plain, starts, ends, number | unit | name, capital & first_in_sentence


def _window_hashes(codes: np.ndarray, plain: np.ndarray, slots: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows that start at ``at``, and whether they are placeholders alone, which keep their values."""
    n_slots = np.r_[0, np.cumsum(slots)]
    bare = n_slots[at + WINDOW] - n_slots[at] == WINDOW
    mixed, values, total = mix(codes), mix(plain), np.zeros(len(at), dtype=np.uint64)
    for k in range(WINDOW):
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(bare, values[at + k], mixed[at + k])
    return mix(total), bare


def template_windows(text: str):
    """Hash, first word and readings of each window of template words, whether the window counts for an item, the
    number of windows that count, and the words' starts, ends, slot marks and marks of possible names.

    A window with a possible name comes once for each reading, any other window once for both."""
    codes, plain, starts, ends, slots, maybe = template_words(text)
    n = max(0, len(codes) - WINDOW + 1)
    at = np.arange(n)
    before = np.r_[0, np.cumsum(maybe)]
    twice = np.flatnonzero(before[WINDOW:WINDOW + n] > before[:n])
    readings = np.full(n, _PLAIN | _AS_NAMES)
    readings[twice] = _PLAIN
    hashes, bare = _window_hashes(codes, plain, slots, at)
    as_names, _ = _window_hashes(np.where(maybe, _NAME, codes), plain, slots | maybe, twice)
    counts = ~bare if not bare.all() else np.ones(n, dtype=bool)
    first = np.r_[at, twice]
    return (np.r_[hashes, as_names], first, np.r_[readings, np.full(len(twice), _AS_NAMES)], counts[first], int(counts.sum()),
            (starts, ends, slots, maybe))


def _window_rows(frame: DataFrame, id_column: str, text_column: str, bit_map=None) -> DataFrame:
    """``id, hash, at, readings, slots, n_windows``: the windows of each text that are in the bit map, or without one
    the windows that count for an item."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"].tolist(), batch["text"].tolist(), strict=True):
                hashes, first, readings, counts, n_windows, (starts, ends, slots, maybe) = template_windows(text)
                if bit_map is None:
                    found = np.flatnonzero(counts)
                else:
                    table, bits = bit_map.value
                    cell = hashes >> np.uint64(64 - bits)
                    found = np.flatnonzero(table[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1)
                if not len(found):
                    continue
                data = text.encode()
                for i in found.tolist():
                    at, reading = int(first[i]), int(readings[i])
                    values = [data[starts[j]:ends[j]].decode(errors="replace").lower() for j in range(at, at + WINDOW)
                              if slots[j] or reading == _AS_NAMES and maybe[j]]
                    rows.append((key, int(hashes[i].view(np.int64)), at, reading, values, n_windows))
                if len(rows) > 20_000:
                    yield pd.DataFrame(rows, columns=["id", "hash", "at", "readings", "slots", "n_windows"])
                    rows = []
            yield pd.DataFrame(rows, columns=["id", "hash", "at", "readings", "slots", "n_windows"])

    texts = frame.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return map_in_pandas(texts, scan, "hash long, at long, readings int, slots array<string>, n_windows long", "id", returned_as="id")


def contaminated_pairs(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text",
                       min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id, item_id, coverage`` for each document and the benchmark items found in it.

    NULL texts, and items of fewer than five words, match nothing. Repeated rows of either table give one
    pair. With an empty table on either side there are no rows. Other columns are ignored."""
    spark = docs.sparkSession
    items = checkpointed(_window_rows(benchmark.where(F.col(item_column).isNotNull()), item_column, item_text_column)
                         .distinct())
    bits = min(MAX_MAP_BITS, max(16, int(items.count() * 512).bit_length()))
    cells = [r[0] for r in items.select(F.shiftrightunsigned("hash", 64 - bits)).distinct().toLocalIterator()]
    table = np.zeros(1 << (bits - 3), dtype=np.uint8)
    np.bitwise_or.at(table, np.array(cells, dtype=np.int64) >> 3,
                     (1 << (np.array(cells, dtype=np.int64) & 7)).astype(np.uint8))
    found = _window_rows(docs, id_column, text_column, spark.sparkContext.broadcast((table, bits)))
    matched = (found.select(F.col("id").alias("doc_id"), "hash", F.col("at").alias("doc_at"), F.col("slots").alias("doc_slots"),
                            F.col("readings").alias("doc_readings"))
               .join(items.withColumnRenamed("id", "item_id"), "hash")
               .withColumn("reading", F.explode(F.filter(F.array(F.lit(_PLAIN), F.lit(_AS_NAMES)), lambda r: r.bitwiseAND(
                   F.col("readings")).bitwiseAND(F.col("doc_readings")) != 0))))
    # Stretches in which document and item run in step, and how the item's slot values map to the document's.
    stretches = (matched.groupBy("doc_id", "item_id", "n_windows", "reading", (F.col("doc_at") - F.col("at")).alias("shift"))
                 .agg(F.collect_set("at").alias("covered"),
                      F.array_distinct(F.flatten(F.collect_set(F.arrays_zip(F.col("slots").alias("a"), F.col("doc_slots").alias("b")))))
                      .alias("pairs")))
    consistent = F.size(F.array_distinct(F.transform("pairs", lambda p: p["a"]))) == F.size("pairs")
    return (stretches.where(consistent).groupBy("doc_id", "item_id", "n_windows")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).alias("n"))
            .select("doc_id", "item_id", (F.col("n") / F.col("n_windows")).alias("coverage"))
            .where(F.col("coverage") >= min_coverage))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with every benchmark item that it contains, and how much of the item it covers."""
    return contaminated_pairs(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents whose text contains no benchmark item, with all their columns, whatever their ids."""
    keyed = docs.select(F.xxhash64("text").alias("key"), F.struct("*").alias("row"), "text")
    found = contaminated_pairs(keyed, benchmark, "key").select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(found, "key", "left_anti").select("row.*")
