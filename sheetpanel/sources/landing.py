"""Store raw workbook content in a landing table, once per URL and version."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, sha2, when

from sheetpanel.session import materialize
from sheetpanel.sources.fetch import Fetcher
from sheetpanel.sources.tables import repartition_if_small
from sheetpanel.sources.warehouse import Warehouse
from sheetpanel.sources.workbooks import RANGES_TYPE

LANDING_TABLE = "downloads"
VERSION_KEYS = ["url", "version"]


@dataclass(frozen=True)
class LandingResult:
    """The download status and current content of the requested URLs.

    `outcomes` has `url, status, size_bytes, sha256, error` for every URL; `status` is `landed`,
    `empty` or `missing`. `files` has `url, ranges, content` for the landed URLs.
    """

    outcomes: DataFrame
    files: DataFrame


def land_workbooks(
    requests: DataFrame, fetcher: Fetcher, warehouse: Warehouse
) -> LandingResult:
    """Fetch the URLs whose current version has not landed yet. `requests` has one row per `url`.

    Each batch is written before the next starts, so an interruption loses at most one batch.
    A failed URL does not block the others and is retried on the next run. If `requests` has the
    `ranges` to read from each file, they are carried with the content so it is shuffled at most once.
    """
    ranges = col("ranges") if "ranges" in requests.columns else lit(None)
    available = materialize(
        fetcher.served(requests.select("url", ranges.cast(RANGES_TYPE).alias("ranges")))
    )
    pending, download_dfs = available, []
    if warehouse.edition(LANDING_TABLE):
        existing = _filter_landed(warehouse.load(LANDING_TABLE)).drop("ranges")
        pending = available.join(existing, VERSION_KEYS, "left_anti")
        download_dfs.append(
            repartition_if_small(existing, VERSION_KEYS).join(
                available.select(*VERSION_KEYS, "ranges"), VERSION_KEYS
            )
        )
    for batch in fetcher.waves(pending):
        download_dfs.append(
            repartition_if_small(
                warehouse.append(
                    LANDING_TABLE, _with_download_metadata(batch), partition_by="status"
                ),
                VERSION_KEYS,
            )
        )

    downloads = reduce(DataFrame.unionByName, download_dfs)
    metadata = downloads.select("url", "status", "size_bytes", "sha256", "error")
    outcomes = (
        requests.select("url")
        .join(metadata, "url", "left")
        .fillna({"status": "missing"})
    )
    return LandingResult(
        outcomes, _filter_landed(downloads).select("url", "ranges", "content")
    )


def reset_downloads(warehouse: Warehouse) -> None:
    """Clear the landing table to force a full re-download, since source sites do not signal corrected files."""
    if warehouse.edition(LANDING_TABLE):
        warehouse.publish(
            LANDING_TABLE,
            warehouse.load(LANDING_TABLE).filter(lit(False)),
            partition_by="status",
        )


def read_landed_workbooks(warehouse: Warehouse) -> DataFrame:
    """Return the `url` and `content` of every landed workbook, including older versions."""
    return _filter_landed(warehouse.load(LANDING_TABLE)).select("url", "content")


def _filter_landed(downloads: DataFrame) -> DataFrame:
    return downloads.filter(col("status") == "landed")


def _with_download_metadata(downloads: DataFrame) -> DataFrame:
    has_content = length("content") > 0
    status = (
        when(has_content, "landed")
        .when(col("error").isNull(), "empty")
        .otherwise("missing")
    )
    return downloads.withColumns(
        {
            "status": status,
            "size_bytes": when(has_content, length("content").cast("long")),
            "sha256": when(has_content, sha2("content", 256)),
        }
    )
