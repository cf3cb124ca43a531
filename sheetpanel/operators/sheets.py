"""Extract cell ranges from sheets whose rows are identified by position.

The requested rows are collected into one `grid` per sheet. This is the only shuffle of the sheet
rows, as all later steps operate within a grid. Grid size is bounded by the layouts rather than by the
data volume: duplicate rows are removed, and unrequested sheets and rows are filtered out.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    exists,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from sheetpanel.functions.cells import (
    cells_between,
    first_text_column,
    last_text_column,
    repair_names,
)
from sheetpanel.functions.numbers import lenient_int
from sheetpanel.functions.text import has_text
from sheetpanel.keys import SHEET_KEY
from sheetpanel.operators.columns import derive_once
from sheetpanel.operators.groups import (
    fits_broadcast,
    repartition_by_size,
    split_skewed_groups,
    estimate_num_partitions,
)
from sheetpanel.operators.layouts import (
    block_label,
    block_row_numbers,
    in_block,
    resolve_layouts,
)
from sheetpanel.session import materialize

# Predicate on a row number and a layout that determines whether the row's cells are needed.
CellRule = Callable[[Column, Column], Column]

# Partitions are sized before any cell is read, assuming each block row has a value for every week of the year.
VALUES_PER_ROW = 53


def all_cells(row_no: Column, layout: Column) -> Column:
    """Match every row from the header through the last block row."""
    return row_no.between(layout.header_row, layout.last_row) | block_cells(
        row_no, layout
    )


def block_cells(row_no: Column, layout: Column) -> Column:
    """Match the header and block rows, excluding any rows between them."""
    return (row_no == layout.header_row) | row_no.between(
        layout.first_row, layout.last_row
    )


def load_sheet_grids(
    requests: DataFrame,
    sheet_rows: DataFrame,
    layouts: DataFrame,
    cells: CellRule | None = all_cells,
) -> DataFrame:
    """Join each request to its layout and its sheet's `grid`, which is null if the sheet is missing.

    The grid has one entry per stored row in the sheet's requested ranges: `row_no`, the first and
    last non-blank columns (`text_from`, `text_to`), and the requested `cells`. `first_col` and
    `last_col` are the outermost non-blank columns from the header through the last block row. Layout
    columns are relative to `first_col`, so a layout also applies to an indented sheet.
    """
    resolved = resolve_layouts(requests, layouts)
    # Spark underestimates grid sizes and would broadcast them all. Hint a shuffle hash join on the requests instead.
    sheets = resolved.hint("shuffle_hash").join(
        _build_grids(resolved, sheet_rows, cells), SHEET_KEY, "left"
    )
    range_entries = F.filter("grid", lambda row: _in_range(row.row_no))
    return derive_once(
        sheets,
        first_col=array_min(range_entries.text_from),
        last_col=array_max(range_entries.text_to),
    )


def absent_sheets(requests: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return the requests whose sheet has no stored rows."""
    return requests.join(
        sheet_rows.select(*SHEET_KEY).distinct(), SHEET_KEY, "left_anti"
    )


def header_entry() -> Column:
    """Return the grid entry for the header row, or a blank entry if the row is missing."""
    stored_entry = get(F.filter("grid", lambda row: row.row_no == col("header_row")), 0)
    return coalesce(stored_entry, _blank_entry(col("header_row")))


def block_entries() -> Column:
    """Return the grid entries for all block rows, filling missing rows with blank entries."""
    return _dense_entries(block_row_numbers(), in_block)


def with_column_names(sheets: DataFrame) -> DataFrame:
    """Add `names` to loaded sheets: the repaired header names from `first_col` to `last_col`."""
    header = cells_between(col("_header"), col("first_col"), col("last_col"))
    return derive_once(
        derive_once(sheets, _header=header_entry().cells), names=repair_names(header)
    ).drop("_header")


def explode_range_rows(sheets: DataFrame) -> DataFrame:
    """Return one row per loaded sheet and `row_no`, from the header through the last block row, including blank rows.

    The trimmed `cells` span `first_col` to `last_col`. An entirely blank range produces no rows.
    """
    cells = cells_between(col("cells"), col("first_col"), col("last_col"))
    return (
        derive_once(_explode_grid(sheets), _cells=cells)
        .drop("cells")
        .withColumnRenamed("_cells", "cells")
    )


def explode_range_columns(sheets: DataFrame) -> DataFrame:
    """Return one row per loaded sheet and range column, with the column's name, week and non-blank cell count."""
    cell = get("cells", col("first_col") + col("_index") - 1)
    is_filled = (col("row_no") > col("header_row")) & has_text(cell)
    return (
        _explode_grid(with_column_names(sheets))
        .select("*", posexplode("names").alias("_index", "col_name"))
        .groupBy(*SHEET_KEY, "dataset", (col("_index") + 1).alias("col_no"), "col_name")
        .agg(
            lenient_int(col("col_name")).alias("week"),
            count_if(is_filled).alias("filled_cells"),
        )
    )


def explode_block_rows(sheets: DataFrame) -> DataFrame:
    """Return one row per loaded sheet and block row, with its `position`, the implied `gender` and the raw `cells`."""
    position = col("_index") + 1
    return (
        sheets.select("*", posexplode(block_entries()).alias("_index", "_row"))
        .withColumns({"position": position, "gender": block_label(position)})
        .select(
            *SHEET_KEY, "dataset", "_row.row_no", "position", "gender", "_row.cells"
        )
    )


def get_requested_entries(
    resolved: DataFrame, sheet_rows: DataFrame, cell_rule: CellRule | None
) -> DataFrame:
    """Convert each row of a requested sheet to a grid `entry`, which is null outside the requested ranges."""

    def matches_any_layout(rule: CellRule) -> Column:
        return exists("layouts", lambda layout: rule(col("row_no"), layout))

    raw_cells = col("cells")
    cells = (
        when(matches_any_layout(cell_rule), raw_cells).otherwise(_empty_cells())
        if cell_rule
        else _empty_cells()
    )
    entry = _make_entry(
        col("row_no"), first_text_column(raw_cells), last_text_column(raw_cells), cells
    )
    return _with_ranges(sheet_rows, resolved).select(
        *SHEET_KEY, when(matches_any_layout(all_cells), entry).alias("entry")
    )


def _with_ranges(sheet_rows: DataFrame, resolved: DataFrame) -> DataFrame:
    """Join sheet rows to their requested `layouts`, using a broadcast join where possible to avoid a shuffle.

    If there are too many sheets to broadcast, join on sheet name alone, so each sheet gets the layouts of all
    sheets with that name. If there are also too many names, use a shuffle join, whose partitioning the grids reuse.
    """
    layouts = collect_set(struct("header_row", "first_row", "last_row")).alias(
        "layouts"
    )
    for join_keys in (SHEET_KEY, ["sheet"]):
        if fits_broadcast(
            ranges := materialize(resolved.groupBy(*join_keys).agg(layouts))
        ):
            return sheet_rows.join(broadcast(ranges), join_keys)
    return sheet_rows.join(resolved.groupBy(*SHEET_KEY).agg(layouts), SHEET_KEY)


def _build_grids(
    resolved: DataFrame, sheet_rows: DataFrame, cell_rule: CellRule | None
) -> DataFrame:
    entries = get_requested_entries(resolved, sheet_rows, cell_rule)
    if cell_rule:
        entries = _repartition_if_large(entries, resolved)
    return entries.groupBy(*SHEET_KEY).agg(collect_set("entry").alias("grid"))


def _repartition_if_large(entries: DataFrame, resolved: DataFrame) -> DataFrame:
    """Size the shuffle from the requested blocks, since all downstream work on a sheet stays in one partition.

    Skewed sheets are deduplicated first, so their duplicate rows are never shuffled to a single task.
    """
    spark = entries.sparkSession
    block_height = col("last_row").cast("long") - col("first_row") + 1
    num_values = (
        VALUES_PER_ROW
        * resolved.select(zeroifnull(F.sum(F.abs(block_height)))).first()[0]
    )
    if estimate_num_partitions(spark, num_values) == estimate_num_partitions(spark, 0):
        return entries
    non_skewed, skewed = split_skewed_groups(entries, SHEET_KEY)
    return repartition_by_size(
        non_skewed if skewed is None else non_skewed.union(skewed.distinct()),
        SHEET_KEY,
        num_values,
    )


def _make_entry(
    row_no: Column, text_from: Column, text_to: Column, cells: Column
) -> Column:
    text_bounds = text_from.alias("text_from"), text_to.alias("text_to")
    return struct(row_no.alias("row_no"), *text_bounds, cells.alias("cells"))


def _blank_entry(row_no: Column) -> Column:
    null_position = lit(None).cast("int")
    return _make_entry(row_no, null_position, null_position, _empty_cells())


def _empty_cells() -> Column:
    return array().cast("array<string>")


def _dense_entries(
    row_numbers: Column, row_filter: Callable[[Column], Column]
) -> Column:
    missing_entries = transform(array_except(row_numbers, "grid.row_no"), _blank_entry)
    return sort_array(
        concat(F.filter("grid", lambda row: row_filter(row.row_no)), missing_entries)
    )


def _in_range(row_no: Column) -> Column:
    return row_no.between(col("header_row"), col("last_row"))


def _explode_grid(sheets: DataFrame) -> DataFrame:
    rows = inline(_dense_entries(sequence("header_row", "last_row"), _in_range))
    return sheets.filter(col("first_col").isNotNull()).select("*", rows).drop("grid")
