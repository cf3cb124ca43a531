"""Conversions between category labels and their codes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, get, lit, nullifzero, when


def recode(label: Column, replacements: Mapping[str, str]) -> Column:
    """Replace labels by exact match, leaving unmapped labels and nulls unchanged."""
    return coalesce(
        *(when(label == old, new) for old, new in replacements.items()), label
    )


def code_to_label(code: Column, levels: Sequence[str]) -> Column:
    """Return the label for a 1-based code, or null if the code is out of range."""
    return get(lit(list(levels)), code - 1)


def label_to_code(label: Column, levels: Sequence[str]) -> Column:
    """Return the 1-based position of `label` in `levels`, or null if it is not found."""
    return nullifzero(array_position(lit(list(levels)), label)).cast("int")
