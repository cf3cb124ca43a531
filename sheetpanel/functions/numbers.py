"""Parse numbers from cell text without raising on invalid input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from sheetpanel.functions.text import WHITESPACE_CHARS

# Spark's cast also accepts values such as `12f` and `NaN`, so numbers are validated against this pattern.
# The quantifiers are possessive to keep matching linear on very long cells.
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def is_digits(text: Column) -> Column:
    """Return whether `text` consists of ASCII digits, ignoring surrounding whitespace."""
    return _matches(text, "[0-9]++")


def is_number(text: Column) -> Column:
    """Return whether the trimmed `text` is a decimal number that fits in a double, or null for null input."""
    return _is_plain_count(text) | (
        _matches(text, DECIMAL_PATTERN) & (F.abs(text.try_cast("double")) < math.inf)
    )


def lenient_double(text: Column) -> Column:
    """Parse `text` as a double, returning null if it is not numeric."""
    return when(is_number(text), text.try_cast("double"))


def lenient_int(text: Column) -> Column:
    """Parse `text` and truncate it to a 32-bit integer, returning null if it is not numeric or overflows."""
    truncated = text.try_cast("double").try_cast("int")
    return when(_is_plain_count(text), text.try_cast("int")).when(
        _matches(text, DECIMAL_PATTERN), truncated
    )


def _is_plain_count(text: Column) -> Column:
    """Check for 1-9 digits. This fast path covers nearly all cells and halves their cost by skipping the double cast."""
    return text.rlike(r"\A[0-9]{1,9}+\z")


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A[{WHITESPACE_CHARS}]*+{pattern}[{WHITESPACE_CHARS}]*+\z")
