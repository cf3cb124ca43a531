"""Whitespace trimming for cell text."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, when

# Only these characters count as whitespace. Others, such as a non-breaking space, are treated as text.
WHITESPACE_CHARS = " \t\r\n"


def trim_blanks(text: Column) -> Column:
    """Strip leading and trailing whitespace from `text`."""
    return btrim(text, lit(WHITESPACE_CHARS))


def has_text(text: Column) -> Column:
    """Return whether `text` contains a non-whitespace character, or null for null input."""
    # All whitespace sorts before `!`, so the comparison short-circuits the trim for nearly every cell.
    return (text >= "!") | (trim_blanks(text) != "")


def clean_text(text: Column) -> Column:
    """Trim `text`, returning null if the result is empty."""
    return when(has_text(text), trim_blanks(text))
