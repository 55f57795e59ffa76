"""Turn raw event text into typed values.

All parsing is built from Spark's own expressions so that it runs inside
whole-stage code generation.  Nothing is trimmed or case-folded: ids are
compared as the exact text the producer wrote.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.schemas import MONEY

# A plain decimal or scientific number, optionally signed and padded with
# blanks.  Text such as "NaN", "Infinity", "1.5d" or "0x10" is not a number.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Epoch seconds that map to a timestamp between years 1 and 9999.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_to_text(value="value") -> Column:
    """Record bytes as UTF-8 text."""
    return _col(value).cast("string")


def key_to_text(key="key") -> Column:
    """Record key as UTF-8 text; an absent or empty key is NULL."""
    return F.nullif(_col(key).cast("string"), F.lit(""))


# Letters that Java's number parser (behind Spark's string-to-double cast)
# accepts but a plain decimal number never holds: NaN, Infinity, hex floats
# and the d/f type suffixes.
NON_DECIMAL_LETTERS = "dDfFxXnNiIpP"


def is_plain_number(text) -> Column:
    """True when text is a plain decimal or scientific number (as ``NUMBER_PATTERN`` states).

    Checked without a regular expression: the text must cast to a double
    and hold none of ``NON_DECIMAL_LETTERS``.
    """
    t = _col(text)
    return t.try_cast("double").isNotNull() & (F.translate(t, NON_DECIMAL_LETTERS, "") == t)


def epoch_seconds(text) -> Column:
    """Epoch seconds from number text; NULL unless a finite in-range number."""
    t = _col(text)
    secs = t.try_cast("double")
    in_range = (secs >= F.lit(MIN_EPOCH_SECONDS)) & (secs <= F.lit(MAX_EPOCH_SECONDS))
    return F.when(is_plain_number(t) & in_range, secs)


def seconds_to_timestamp(secs) -> Column:
    """Epoch seconds (a double) rounded half-up to a whole second, as a timestamp."""
    return F.timestamp_seconds(F.round(_col(secs), 0).cast("bigint"))


def seconds_to_timestamp_micros(secs) -> Column:
    """Epoch seconds (a double) kept to the microsecond, as a timestamp."""
    return F.timestamp_micros(F.round(_col(secs) * F.lit(1_000_000), 0).cast("bigint"))


def epoch_to_timestamp(text) -> Column:
    """Epoch seconds text rounded half-up to a whole second, as a timestamp."""
    return seconds_to_timestamp(epoch_seconds(text))


def epoch_to_timestamp_micros(text) -> Column:
    """Epoch seconds text kept to the microsecond, as a timestamp."""
    return seconds_to_timestamp_micros(epoch_seconds(text))


def cast_cost(text) -> Column:
    """Cost text as a decimal amount; NULL when not numeric."""
    return _col(text).try_cast(MONEY)


def cast_cost_trimmed(text) -> Column:
    """Cost text without surrounding white space as a decimal; NULL when empty or not numeric."""
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(MONEY))


def seconds_between(later, earlier) -> Column:
    """Difference of two timestamps in seconds, with microsecond fraction."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def is_json_object(value_text) -> Column:
    """True when the text is valid UTF-8 and one JSON object with nothing after it."""
    text = _col(value_text)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(F.is_valid_utf8(text) & alone & F.json_object_keys(text).isNotNull(), F.lit(False))
