"""Expressions over a sheet row stored as an array of strings. Column numbers are 1-based.

Spark interprets higher-order array functions instead of using codegen. Where the first or last few
cells usually determine the result, a fast path checks them before scanning the whole row.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    sort_array,
    transform,
    when,
)

from sheetpanel.functions.numbers import is_number
from sheetpanel.functions.text import clean_text, has_text

# A row with at least this many numeric cells is treated as a data row.
MIN_NUMERIC_CELLS = 3


def first_text_column(cells: Column) -> Column:
    """Return the number of the first non-blank column, or null for a blank row."""
    return (
        when(has_text(get(cells, 0)), 1)
        .when(has_text(get(cells, 1)), 2)
        .otherwise(array_min(_text_columns(cells)))
    )


def last_text_column(cells: Column) -> Column:
    """Return the number of the last non-blank column, or null for a blank row."""
    size = F.size(cells)
    return when(has_text(get(cells, size - 1)), size).otherwise(
        array_max(_text_columns(cells))
    )


def first_text(cells: Column) -> Column:
    """Return the trimmed text of the first non-blank cell."""
    return cell_at(cells, first_text_column(cells))


def is_numeric_row(cells: Column) -> Column:
    """Return whether at least `MIN_NUMERIC_CELLS` cells are numeric."""

    def meets_threshold(values: Column) -> Column:
        return F.size(F.filter(values, is_number)) >= MIN_NUMERIC_CELLS

    return meets_threshold(F.slice(cells, 1, 2 * MIN_NUMERIC_CELLS)) | meets_threshold(
        cells
    )


def cell_at(cells: Column, column_no: Column) -> Column:
    """Return the trimmed text at `column_no`, or null if the cell is blank or out of range."""
    return clean_text(get(cells, column_no - 1))


def cells_between(cells: Column, first: Column, last: Column) -> Column:
    """Return the trimmed values of columns `first` through `last`, padded with nulls if the row is shorter."""
    values = transform(F.slice(cells, first, last - first + 1), clean_text)
    padding = array_repeat(
        lit(None).cast("string"), last - greatest(F.size(cells), first - 1)
    )
    return concat(values, padding)


def repair_names(header: Column) -> Column:
    """Build column names from a trimmed header, suffixing blanks and duplicates with `...` and the column number."""

    def repair_name(duplicates: Column, text: Column, index: Column) -> Column:
        repaired = concat_ws("", text, lit("..."), index + 1)
        return when(~array_contains(duplicates, text), text).otherwise(repaired)

    def repair_header(texts: Column) -> Column:
        return _let(
            _duplicate_texts(texts),
            lambda duplicates: transform(texts, partial(repair_name, duplicates)),
        )

    return _let(header, repair_header)


def _duplicate_texts(texts: Column) -> Column:
    def find_adjacent_duplicates(sorted_texts: Column) -> Column:
        return F.filter(
            sorted_texts, lambda text, index: text == get(sorted_texts, index + 1)
        )

    return _let(sort_array(texts), find_adjacent_duplicates)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if it is referenced inside a lambda."""
    return transform(array(value), func)[0]


def _text_columns(cells: Column) -> Column:
    return transform(cells, lambda cell, index: when(has_text(cell), index + 1))
