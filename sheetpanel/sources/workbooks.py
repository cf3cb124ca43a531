"""Decode workbooks into numbered sheet rows in parallel.

Workbooks are not splittable, so work is distributed by file and each task decodes one file at a time.
The format is detected from the magic bytes, because URLs often have the wrong extension.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    greatest,
    least,
    length,
    lit,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from sheetpanel.functions.text import WHITESPACE_CHARS
from sheetpanel.sources import xls, xlsx

READERS = {xls.MAGIC: xls.read_sheets, xlsx.MAGIC: xlsx.read_sheets}

# Maximum sheet dimensions across both formats.
MAX_ROWS = 1 << 20
MAX_COLUMNS = 1 << 14

ROWS_PER_BATCH = 4096
DECODED_SCHEMA = "sheet string, row_no int, cells array<string>, error string"
RANGES_TYPE = "array<struct<sheet string, first_row int, last_row int>>"

# A sheet's name and its values, keyed by zero-based row and column index.
Sheet = tuple[str, dict[int, dict[int, object]]]


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files under `path` as `url, content` rows."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select(col("path").alias("url"), "content")


def file_format(content: Column) -> Column:
    """Detect the file format from its magic bytes: `xls`, `xlsx`, `other` or `empty`."""
    magic = substring(content, 1, 4)
    return (
        when(magic == lit(xls.MAGIC), "xls")
        .when(magic == lit(xlsx.MAGIC), "xlsx")
        .when(length(content) > 0, "other")
        .otherwise("empty")
    )


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode each file's `content` into one row per sheet row: `sheet, row_no, cells, error`.

    Rows are numbered consecutively from 1 to the last non-empty row. `cells` holds trimmed text from
    column A to the row's last value, with null for blank and error cells. A workbook with no values
    yields a single row of nulls. So does a file that cannot be fully parsed, but with `error` set.
    All other columns are passed through.

    If `files` has a `ranges` column, only rows in those ranges are returned, including at least the first
    row of each range on a non-empty sheet. The whole file is still parsed to detect corruption.
    """
    schema = StructType(
        files.drop("content", "ranges").schema.fields
        + StructType.fromDDL(DECODED_SCHEMA).fields
    )
    return files.mapInArrow(_decode_batches, schema)


def collect_ranges_per_file(requests: DataFrame, file_col: str) -> DataFrame:
    """Group requests (`sheet` plus layout columns) by `file_col` and collect the row `ranges` they cover."""
    # Default to row 1 so that a request without a layout can still detect whether its sheet exists.
    first_row = coalesce(least("header_row", "first_row"), lit(1)).alias("first_row")
    last_row = coalesce(greatest("header_row", "last_row"), lit(1)).alias("last_row")
    return requests.groupBy(file_col).agg(
        collect_set(struct("sheet", first_row, last_row)).alias("ranges")
    )


def get_readable_rows(decoded: DataFrame) -> DataFrame:
    """Return the sheet rows from the output of `decode_workbooks`."""
    return decoded.filter(col("sheet").isNotNull()).drop("error")


def get_unreadable_files(decoded: DataFrame) -> DataFrame:
    """Return the failed files from the output of `decode_workbooks`."""
    return decoded.filter(col("error").isNotNull()).drop("sheet", "row_no", "cells")


def sheet_names(content: Column) -> Column:
    """Return a workbook's sheet names in order, including empty sheets, or null if it cannot be fully parsed."""

    @arrow_udf("array<string>")
    def list_sheets(contents: pa.Array) -> pa.Array:
        results = (_try_read(content.as_py()) for content in contents)
        names = [
            None if error else [name for name, _ in sheets] for sheets, error in results
        ]
        return pa.array(names, pa.list_(pa.string()))

    return list_sheets(content)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row_type = pa.struct(
        {
            "sheet": pa.string(),
            "row_no": pa.int32(),
            "cells": pa.list_(pa.string()),
            "error": pa.string(),
        }
    )
    for batch in batches:
        has_ranges = "ranges" in batch.schema.names
        passthrough = batch.drop_columns(
            ["content", "ranges"] if has_ranges else "content"
        )
        for index, content in enumerate(batch["content"]):
            sheets, error = _try_read(content.as_py())
            ranges = batch["ranges"][index].as_py() if has_ranges else None
            rows = [row for sheet in sheets for row in _rows(sheet, ranges)] or [
                (None, None, None, error)
            ]
            for start in range(0, len(rows), ROWS_PER_BATCH):
                decoded = pa.array(rows[start : start + ROWS_PER_BATCH], row_type)
                repeated = passthrough.take(np.full(len(decoded), index))
                yield pa.record_batch(
                    repeated.columns + decoded.flatten(),
                    passthrough.schema.names + row_type.names,
                )


def _try_read(content: bytes | None) -> tuple[list[Sheet], str | None]:
    """Parse a workbook, returning `(sheets, None)` on success or `([], error message)` on failure."""
    if not content:
        return [], "the file is empty"
    if content[:4] not in READERS:
        return [], "the file is not a workbook"
    try:
        return [
            (name, _values(cells)) for name, cells in READERS[content[:4]](content)
        ], None
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt files can raise almost any exception from the zip, XML and struct modules.
        return [], f"{type(error).__name__}: {error}"


def _values(cells: Iterator[tuple]) -> dict[int, dict[int, object]]:
    """Index cell values by row and column, trimming strings and dropping blank or non-finite values."""
    rows = defaultdict(dict)
    for row, column, value in cells:
        if not (0 <= row < MAX_ROWS and 0 <= column < MAX_COLUMNS):
            raise ValueError("a cell lies outside the sheet")
        if isinstance(value, str):
            if text := value.strip(WHITESPACE_CHARS):
                rows[row][column] = text
        elif value is not None and math.isfinite(value):
            rows[row][column] = value
    return rows


def _rows(sheet: Sheet, ranges: list[dict] | None) -> Iterator[tuple]:
    name, values = sheet
    num_rows = max(values, default=-1) + 1
    spans = (
        [(1, num_rows)]
        if ranges is None
        else [(r["first_row"], r["last_row"]) for r in ranges if r["sheet"] == name]
    )
    row_numbers = {
        row_no
        for first, last in spans
        for row_no in (first, *range(first, min(last, num_rows) + 1))
        if num_rows
    }
    for row_no in sorted(row_numbers):
        row = values.get(row_no - 1, {})
        yield name, row_no, [
            _cell_to_text(row.get(column)) for column in range(max(row, default=-1) + 1)
        ], None


def _cell_to_text(value: str | float | bool | None) -> str | None:
    """Convert a cell value to text, consistently for both formats. Numbers round-trip to the same double."""
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    return str(int(value)) if value == int(value) else np.format_float_positional(value)
