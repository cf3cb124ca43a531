"""Jobs that list, fetch and decode workbooks, either in full or by range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from sheetpanel.analysis.downloads import build_download_inventory
from sheetpanel.operators.groups import broadcast_if_small
from sheetpanel.operators.layouts import resolve_layouts
from sheetpanel.operators.sheets import load_sheet_grids, explode_range_rows
from sheetpanel.operators.wide_ranges import align_week_columns
from sheetpanel.plans.inputs import InputTables
from sheetpanel.session import materialize
from sheetpanel.sources.fetch import ArchiveFetcher, get_latest_downloads
from sheetpanel.sources.landing import land_workbooks
from sheetpanel.sources.manifest import build_manifest
from sheetpanel.sources.tables import repartition_if_small
from sheetpanel.sources.warehouse import Warehouse
from sheetpanel.sources.workbooks import (
    decode_workbooks,
    file_format,
    collect_ranges_per_file,
    get_readable_rows,
    get_unreadable_files,
)


def release_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workbook URL and sheet required by each dataset, per publisher and year."""
    return build_manifest(InputTables(spark, data_dir).table("publishers"))


def fetch_releases(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the manifest's workbooks into the `downloads` table and return the fetch status of each URL.

    URLs are served from the `workbooks` table. A rerun fetches only URLs that are new or not yet ingested.
    """
    fetcher = ArchiveFetcher(InputTables(spark, data_dir).table("workbooks"))
    required_urls = (
        release_manifest(spark, data_dir)
        .groupBy("url")
        .agg(count("*").alias("entries"))
    )
    return required_urls.join(
        land_workbooks(
            required_urls, fetcher, Warehouse(spark, warehouse_dir)
        ).outcomes,
        "url",
    ).drop("error")


def scan_xlsx(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Decode all XLSX workbooks into `xlsx_rows`, recording failures in `xlsx_unreadable`."""
    return _decode_and_publish(
        "xlsx", InputTables(spark, data_dir), Warehouse(spark, warehouse_dir)
    )


def scan_xls(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Decode all legacy XLS workbooks into `xls_rows`, recording failures in `xls_unreadable`."""
    return _decode_and_publish(
        "xls", InputTables(spark, data_dir), Warehouse(spark, warehouse_dir)
    )


def workbook_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every download with its detected format, its sheets, and whether it is superseded or a duplicate."""
    return build_download_inventory(InputTables(spark, data_dir).workbooks())


def read_workbook_range(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read only the sheet and rows required by each manifest entry, directly from the latest download."""
    inputs = InputTables(spark, data_dir)
    requests = release_manifest(spark, data_dir).drop("is_current")
    ranges = load_workbook_ranges(
        requests,
        inputs.table("workbooks"),
        inputs.table("layouts"),
        Warehouse(spark, warehouse_dir),
    )
    return explode_range_rows(ranges).select(
        "publisher_id", "dataset", "year", "row_no", "source_id", "first_col", "cells"
    )


def range_as_wide_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the region blocks of all workbooks as one wide table, with a typed column per week."""
    inputs = InputTables(spark, data_dir)
    requests = (
        release_manifest(spark, data_dir)
        .drop("is_current")
        .filter(col("dataset") == "region")
    )
    ranges = load_workbook_ranges(
        requests,
        inputs.table("workbooks"),
        inputs.table("layouts"),
        Warehouse(spark, warehouse_dir),
    )
    return align_week_columns(ranges, "publisher_id", "year")


def load_workbook_ranges(
    requests: DataFrame, workbooks: DataFrame, layouts: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Run `load_sheet_grids` for requests with a `url` and a `sheet`, decoding only the ranges their layouts cover.

    Files that cannot be read are recorded in `unreadable_range_files`. Requests that yield no values are recorded
    in `unread_ranges` with status `no_layout`, `missing`, `unreadable`, `no_sheet` or `no_values`.
    """
    requests = materialize(
        requests.join(get_latest_downloads(workbooks).drop("fetched_at"), "url", "left")
    )
    ranges_per_file = collect_ranges_per_file(
        resolve_layouts(requests, layouts).dropna(subset="source_id"), "source_id"
    )
    files = repartition_if_small(
        workbooks.select("source_id", "content"), ["source_id"]
    ).join(broadcast_if_small(ranges_per_file), "source_id")
    decoded = materialize(decode_workbooks(files))
    unreadable_files = warehouse.publish(
        "unreadable_range_files", get_unreadable_files(decoded)
    )
    ranges = materialize(
        load_sheet_grids(requests, get_readable_rows(decoded), layouts)
    )
    status = (
        when(col("header_row").isNull(), "no_layout")
        .when(col("source_id").isNull(), "missing")
        .when(col("error").isNotNull(), "unreadable")
        .when(col("grid").isNull(), "no_sheet")
        .otherwise("no_values")
    )
    unread_ranges = ranges.filter(col("first_col").isNull()).join(
        unreadable_files, "source_id", "left"
    )
    warehouse.publish(
        "unread_ranges",
        unread_ranges.select(*requests.columns, status.alias("status"), "error"),
    )
    return ranges


def _decode_and_publish(
    workbook_format: str, inputs: InputTables, warehouse: Warehouse
) -> DataFrame:
    files = inputs.workbooks().filter(file_format(col("content")) == workbook_format)
    decoded = materialize(decode_workbooks(files.select("source_id", "content")))
    warehouse.publish(f"{workbook_format}_unreadable", get_unreadable_files(decoded))
    return warehouse.publish(f"{workbook_format}_rows", get_readable_rows(decoded))
