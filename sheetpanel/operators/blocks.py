"""From sheets to long rows, every release under its own year's layout and all in one plan.

A request is a row with `source_id`, `sheet`, `year` and usually `dataset`; its other columns are
carried along. Its block gets the first `status` that applies:

    no_layout    no layout is known for the year
    no_sheet     the source has no sheet of exactly that name
    no_header    the header row has no text in any week column
    short_block  a row of the block, `first_bad_row`, has none
    ok
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from sheetpanel.functions.cells import cell_at
from sheetpanel.functions.numbers import lenient_int
from sheetpanel.operators.columns import derive_once
from sheetpanel.operators.layouts import block_label
from sheetpanel.operators.sheets import (
    block_cells,
    block_entries,
    header_entry,
    load_sheet_grids,
    with_column_names,
)

OK = "ok"


class InvalidBlocksError(ValueError):
    """Strict checking met blocks that cannot be used."""


def check_blocks(
    requests: DataFrame, sheet_rows: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Each request with its `status`, `first_bad_row` and number of `week_columns`. No cells are gathered."""
    checked = _with_block_status(
        load_sheet_grids(requests, sheet_rows, layouts, cells=None)
    )
    return checked.select(
        *_request_key_columns(requests), "status", "first_bad_row", "week_columns"
    )


def extract_blocks(
    requests: DataFrame, sheet_rows: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Each request with its `status` and `first_bad_row` and, if that is ok, its content.

    `weeks` has the week number of each column from `first_week_col` on. `body` has each block row's
    `row_no`, `label`, `reg_id`, `gender` and `week_cells`.
    """
    first_col = col("first_col")

    def read_row(row: Column, index: Column) -> Column:
        return struct(
            row.row_no.alias("row_no"),
            cell_at(row.cells, first_col + col("label_col") - 1).alias("label"),
            cell_at(row.cells, first_col + col("id_col") - 1).alias("reg_id"),
            block_label(index + 1).alias("gender"),
            F.slice(row.cells, "_week_start", "week_columns").alias("week_cells"),
        )

    is_ok = col("status") == OK
    return derive_once(
        with_column_names(
            _with_block_status(
                load_sheet_grids(requests, sheet_rows, layouts, block_cells)
            )
        ),
        weeks=when(
            is_ok,
            transform(F.slice("names", "first_week_col", "week_columns"), lenient_int),
        ),
        body=when(is_ok, transform(block_entries(), read_row)),
    ).select(
        *_request_key_columns(requests),
        "status",
        "first_bad_row",
        "first_week_col",
        "weeks",
        "body",
    )


def skipped_blocks(blocks: DataFrame) -> DataFrame:
    """The checked or cut blocks that are not ok."""
    return blocks.filter(col("status") != OK).drop(
        "week_columns", "first_week_col", "weeks", "body"
    )


def require_none_skipped(skipped: DataFrame) -> None:
    """Raise `RejectedBlocks` unless `skipped` is empty."""
    if reasons := dict(skipped.groupBy("status").count().collect()):
        raise InvalidBlocksError(f"Some blocks cannot be used: {reasons}.")


def count_cells(blocks: DataFrame) -> int:
    """How many rows the usable blocks give when they are made long. This reads them."""
    cells = when(col("status") == OK, size("body").cast("long") * size("weeks"))
    return blocks.select(zeroifnull(F.sum(cells))).first()[0]


def block_rows(blocks: DataFrame) -> DataFrame:
    """One row per row of the usable blocks. Labels are best worked on here, once for all their weeks."""
    return blocks.select("*", inline("body")).drop("status", "first_bad_row", "body")


def unpivot_block_rows(rows: DataFrame) -> DataFrame:
    """One row per block row and week column, with `col_no`, `week` and `deaths`. Nulls keep their row."""
    cells = rows.select("*", posexplode("weeks").alias("_index", "week"))
    return derive_once(
        cells,
        col_no=col("first_week_col") + col("_index"),
        deaths=lenient_int(get("week_cells", "_index")).cast("long"),
    ).drop("first_week_col", "weeks", "week_cells", "_index")


def unpivot_blocks(blocks: DataFrame) -> DataFrame:
    """One row per cell of the usable blocks."""
    return unpivot_block_rows(block_rows(blocks))


def _request_key_columns(requests: DataFrame) -> list[str]:
    return list(dict.fromkeys([*requests.columns, "dataset"]))


def _with_block_status(sheets: DataFrame) -> DataFrame:
    week_start = col("first_col") + col("first_week_col") - 1

    def lacks_weeks(row: Column) -> Column:
        return coalesce(row.text_to < week_start, lit(True))

    bad_row = get(F.filter(block_entries(), lacks_weeks), 0).row_no
    status = (
        when(col("header_row").isNull(), "no_layout")
        .when(col("grid").isNull(), "no_sheet")
        .when(lacks_weeks(header_entry()), "no_header")
        .when(bad_row.isNotNull(), "short_block")
        .otherwise(OK)
    )
    return derive_once(sheets, status=status).withColumns(
        {
            "first_bad_row": when(col("status") == "short_block", bad_row),
            "week_columns": when(col("status") == OK, col("last_col") - week_start + 1),
            "_week_start": week_start,
        }
    )
