"""Streaming jobs for workbooks, releases and sheet rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_min,
    array_union,
    col,
    collect_set,
    last,
    max_by,
    size,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from sheetpanel.keys import (
    BLOCK_KEY,
    DOWNLOAD_ORDER,
    RELEASE_ORDER,
    SHEET_KEY,
    SHEET_ROW_KEY,
)
from sheetpanel.operators.blocks import (
    OK,
    check_blocks,
    extract_blocks,
    unpivot_blocks,
    skipped_blocks,
)
from sheetpanel.operators.groups import prefilter_by_keys
from sheetpanel.operators.layouts import block_row_numbers
from sheetpanel.plans.inputs import InputTables
from sheetpanel.session import materialize
from sheetpanel.sources.tables import read_stream, repartition_if_small
from sheetpanel.sources.warehouse import Warehouse
from sheetpanel.sources.workbooks import (
    decode_workbooks,
    get_readable_rows,
    get_unreadable_files,
)
from sheetpanel.streaming.sinks import create_batch_writer, run_available_now

WORKBOOK_ROWS = "workbook_rows"
LATEST_BLOCKS = "latest_blocks"
BLOCK_READINESS = "block_readiness"


def stream_workbooks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Decode incoming workbooks and return the rows of the latest readable version of each URL."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        track_workbooks(read_stream(spark, data_dir, "workbooks"), warehouse)
    )
    return get_readable_rows(warehouse.load(WORKBOOK_ROWS)).select(
        "url", "sheet", "row_no", "source_id", "cells"
    )


def stream_latest_release(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process incoming releases and return the latest valid block per publisher, year and dataset."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        track_releases(
            read_stream(spark, data_dir, "releases"),
            InputTables(spark, data_dir),
            warehouse,
        )
    )
    cell_key = ["publisher_id", "year", "dataset", "row_no", "col_no"]
    return warehouse.load(LATEST_BLOCKS).select(
        *cell_key, "source_id", "label", "reg_id", "gender", "week", "deaths"
    )


def stream_block_readiness(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report whether all of each block's sheet rows have arrived, along with its first missing row."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        track_block_readiness(
            read_stream(spark, data_dir, "sheet_rows"),
            InputTables(spark, data_dir),
            warehouse,
        )
    )
    return warehouse.load(BLOCK_READINESS)


def track_workbooks(workbooks: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain `workbook_rows`. Unreadable files go to `unreadable_workbooks` and never overwrite existing rows."""

    def write_batch(batch: DataFrame) -> None:
        decoded = materialize(
            decode_workbooks(repartition_if_small(batch, ["source_id"]))
        )
        warehouse.upsert(
            "unreadable_workbooks", get_unreadable_files(decoded), ["source_id"]
        )
        # Keep an empty workbook's null placeholder row so that it replaces the older rows.
        latest_rows = _filter_to_latest_source(
            decoded.filter(col("error").isNull()).drop("error"), ["url"], DOWNLOAD_ORDER
        )
        warehouse.upsert(WORKBOOK_ROWS, latest_rows, ["url"], DOWNLOAD_ORDER)

    return create_batch_writer(workbooks, write_batch, warehouse, WORKBOOK_ROWS)


def track_releases(
    releases: DataFrame, inputs: InputTables, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain `latest_blocks`. Invalid blocks go to `unusable_blocks` and never overwrite existing rows.

    Sheet rows and layouts are reloaded from `inputs` for each micro-batch to pick up new files.
    Blocks are validated and selected without their cells, which are shuffled once for extraction and writing.
    """
    key = ["publisher_id", "year", "dataset"]

    def write_batch(batch: DataFrame) -> None:
        new_releases = materialize(batch.distinct())
        sheet_rows = inputs.sheet_rows()
        layouts = inputs.table("layouts")
        checked_blocks = materialize(
            check_blocks(
                new_releases,
                prefilter_by_keys(sheet_rows, new_releases.select(*SHEET_KEY)),
                layouts,
            )
        )
        warehouse.upsert("unusable_blocks", skipped_blocks(checked_blocks), BLOCK_KEY)
        valid_releases = (
            checked_blocks.filter(col("status") == OK)
            .select(*new_releases.columns, "dataset")
            .distinct()
        )
        latest_releases = materialize(
            _filter_to_latest_source(valid_releases, key, RELEASE_ORDER)
        )
        blocks = extract_blocks(
            latest_releases,
            prefilter_by_keys(
                sheet_rows, latest_releases.select("source_id").distinct()
            ),
            layouts,
        )
        warehouse.upsert(
            LATEST_BLOCKS, unpivot_blocks(blocks).drop("sheet"), key, RELEASE_ORDER
        )

    return create_batch_writer(
        releases.drop("release_week", "file_name"),
        write_batch,
        warehouse,
        LATEST_BLOCKS,
    )


def track_block_readiness(
    sheet_rows: DataFrame, inputs: InputTables, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain `block_readiness` for the releases and layouts present in `inputs` when the stream starts.

    A block's state is the set of required row numbers received so far. Other rows are not kept in state.
    """
    row_numbers = array_union(array("header_row"), block_row_numbers()).alias("needed")
    blocks = inputs.release_sheets().join(
        inputs.table("layouts").select("year", "dataset", row_numbers), "year"
    )
    arrivals = (
        sheet_rows.select(*SHEET_ROW_KEY)
        .join(blocks, SHEET_KEY)
        .filter(array_contains("needed", col("row_no")))
        .groupBy(*BLOCK_KEY)
        .agg(last("needed").alias("needed"), collect_set("row_no").alias("arrived"))
    )
    readiness = arrivals.withColumn(
        "missing", array_except("needed", "arrived")
    ).select(
        *BLOCK_KEY,
        size("needed").alias("rows_needed"),
        (size("needed") - size("missing")).alias("rows_seen"),
        array_min("missing").alias("first_missing_row"),
        (size("missing") == 0).alias("is_ready"),
    )

    def write_batch(batch: DataFrame) -> None:
        warehouse.upsert(BLOCK_READINESS, batch, BLOCK_KEY)

    return create_batch_writer(readiness, write_batch, warehouse, BLOCK_READINESS)


def _filter_to_latest_source(
    df: DataFrame, key: list[str], order_by: list[str]
) -> DataFrame:
    latest_sources = df.groupBy(*key).agg(
        max_by("source_id", struct(*order_by)).alias("source_id")
    )
    return df.join(latest_sources, [*key, "source_id"], "left_semi")
