"""Jobs that extract blocks from the decoded sheets according to their layouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sheetpanel.operators.blocks import (
    check_blocks,
    unpivot_blocks,
    require_none_skipped,
    skipped_blocks,
)
from sheetpanel.operators.layouts import expand_by_dataset, resolve_layouts
from sheetpanel.operators.sheets import (
    CellRule,
    absent_sheets,
    all_cells,
    block_cells,
    explode_block_rows,
    load_sheet_grids,
    explode_range_columns,
    explode_range_rows,
)
from sheetpanel.plans.inputs import InputTables
from sheetpanel.session import materialize
from sheetpanel.sources.warehouse import Warehouse


def resolve_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the block layout for each release and dataset, and flag releases without one."""
    inputs = InputTables(spark, data_dir)
    resolved = resolve_layouts(
        expand_by_dataset(inputs.release_sheets()), inputs.table("layouts")
    )
    return resolved.withColumn("has_layout", col("header_row").isNotNull())


def extract_blocks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Unpivot the blocks of all releases to one row per cell, and record skipped ones in `skipped_blocks`."""
    inputs = InputTables(spark, data_dir)
    blocks = materialize(inputs.blocks(inputs.release_sheets()))
    Warehouse(spark, warehouse_dir).publish("skipped_blocks", skipped_blocks(blocks))
    cell_key = ["source_id", "dataset", "row_no", "col_no"]
    return unpivot_blocks(blocks).select(
        *cell_key, "publisher_id", "year", "label", "reg_id", "gender", "week", "deaths"
    )


def validate_blocks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate each release against each dataset's layout, and record failures in `rejected_blocks`.

    If `strict` is set, any failure raises `InvalidBlocksError` after that table is written.
    """
    inputs = InputTables(spark, data_dir)
    requests = expand_by_dataset(inputs.release_sheets())
    results = materialize(
        check_blocks(requests, inputs.sheet_rows(), inputs.table("layouts"))
    )
    rejected = Warehouse(spark, warehouse_dir).publish(
        "rejected_blocks", skipped_blocks(results)
    )
    if strict:
        require_none_skipped(rejected)
    return results.select(
        "source_id", "dataset", "status", "first_bad_row", "week_columns"
    )


def select_sheet_range(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Select each release's rows from header to last region, and record missing sheets in `absent_sheets`."""
    inputs = InputTables(spark, data_dir)
    missing_sheets = absent_sheets(inputs.release_sheets(), inputs.table("sheet_rows"))
    Warehouse(spark, warehouse_dir).publish("absent_sheets", missing_sheets)
    return explode_range_rows(_load_sheets(inputs, "region")).select(
        "source_id", "row_no", "first_col", "cells"
    )


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the header row of each release's range as column names, and parse week numbers from them."""
    return explode_range_columns(
        _load_sheets(InputTables(spark, data_dir), "region")
    ).drop("sheet", "dataset")


def label_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the rows of each release's two stacked age blocks, and assign gender by position."""
    labelled = explode_block_rows(
        _load_sheets(InputTables(spark, data_dir), "age_gender", block_cells)
    )
    return labelled.select("source_id", "row_no", "position", "gender", "cells")


def _load_sheets(
    inputs: InputTables, dataset: str, cell_rule: CellRule = all_cells
) -> DataFrame:
    requests = expand_by_dataset(inputs.release_sheets(), [dataset])
    return load_sheet_grids(
        requests, inputs.sheet_rows(), inputs.table("layouts"), cell_rule
    )
