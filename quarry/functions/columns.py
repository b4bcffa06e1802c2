"""Scalar column expressions used by the cleaning and reporting jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Word character as the cleaning rules define it: any Unicode letter, Unicode digit or underscore.
WORD_CHAR = r"[\p{L}\p{Nd}_]"
# Valid e-mail address: word characters, dots or dashes, '@', the same, a dot, then word characters.
# The whole value must match (\z, unlike $, does not accept a trailing line break).
EMAIL_PATTERN = r"^[\p{L}\p{Nd}_.-]+@[\p{L}\p{Nd}_.-]+\.[\p{L}\p{Nd}_]+\z"
# Text timestamps accepted by the cleaning rules: exactly YYYY-MM-DD HH:MM:SS.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
# A plain decimal number written as text (optional sign, digits, optional fraction).
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_strict_timestamp(c: str | Column) -> Column:
    """Text of the exact form YYYY-MM-DD HH:MM:SS naming a real calendar time, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(TIMESTAMP_TEXT_PATTERN),
                  F.try_to_timestamp(c, F.lit(TIMESTAMP_TEXT_FORMAT)))


def valid_email_or_null(c: str | Column) -> Column:
    """Keep the address only if the whole value is a well-formed e-mail; case and blanks unchanged."""
    c = col_of(c)
    return F.when(c.rlike(EMAIL_PATTERN), c)


def is_invalid_email(c: str | Column) -> Column:
    c = col_of(c)
    return c.isNotNull() & ~c.rlike(EMAIL_PATTERN)


def normalize_category(c: str | Column, allowed: Sequence[str], other: str = "unknown") -> Column:
    """Lower-case without trimming; values outside ``allowed`` (NULL included) become ``other``."""
    low = F.lower(col_of(c))
    return F.when(low.isin(list(allowed)), low).otherwise(F.lit(other))


def null_if_negative(c: str | Column) -> Column:
    """Values below zero become NULL; zero and NULL stay."""
    c = col_of(c)
    return F.when(~(c < 0) | c.isNull(), c)


def decimal_text_to_double(c: str | Column) -> Column:
    """Text that is a plain decimal number becomes a double; anything else ('...', 'x', NULL) NULL."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_TEXT_PATTERN), c.try_cast("double"))


def remap_exact(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Whole-value replacement; values not in ``mapping`` pass through unchanged."""
    c = col_of(c)
    if not mapping:
        return c
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """num / den as double; NULL when either is NULL or the divisor is zero."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from start to end, rounded down; NULL if either is NULL."""
    micros = F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def row_mean(cols: Sequence[str | Column]) -> Column:
    """Mean of the non-null values across columns; NULL if all are NULL."""
    arr = F.filter(F.array(*[col_of(c).cast("double") for c in cols]), lambda x: x.isNotNull())
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(arr) > 0, total / F.size(arr))


@F.pandas_udf(StringType())
def format_two_decimals_half_even(values: "pd.Series") -> "pd.Series":
    """A double as text with exactly two decimals: the decimal nearest to the stored binary value, exact
    ties to the even digit (0.625 gives '0.62', 0.665 -- stored just above -- gives '0.67').

    Spark's own decimal casts and format strings start from the shortest decimal text of the double, which
    differs from the binary value exactly at such near-ties, so this small Arrow-batched helper converts
    each value with Python's exact ``Decimal``.
    """
    from decimal import ROUND_HALF_EVEN, Decimal

    step = Decimal("0.01")

    def fmt(v):
        if v is None or v != v:
            return None
        return str(Decimal(float(v)).quantize(step, rounding=ROUND_HALF_EVEN))

    return values.map(fmt)
