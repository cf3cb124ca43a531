"""Inventory of downloaded files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, sha2, when, zeroifnull

from sheetpanel.operators.groups import with_group_aggregates
from sheetpanel.session import materialize
from sheetpanel.sources.fetch import get_latest_downloads
from sheetpanel.sources.workbooks import file_format, sheet_names


def build_download_inventory(workbooks: DataFrame) -> DataFrame:
    """Return one row per download with its detected format and whether it is superseded or a duplicate.

    File contents are read once. Only their digests are shuffled to detect duplicates.
    """
    content = col("content")
    detected_format = col("file_format")
    metadata = materialize(
        workbooks.select(
            "source_id",
            "url",
            "fetched_at",
            file_format(content).alias("file_format"),
            zeroifnull(length(content)).cast("long").alias("size_bytes"),
            sheet_names(content).alias("sheet_names"),
            sha2(content, 256).alias("sha256"),
        )
    )
    latest = get_latest_downloads(metadata).select(
        "source_id", lit(True).alias("is_newest")
    )
    inventory = with_group_aggregates(
        metadata, ["sha256"], first_id=F.min("source_id")
    ).join(latest, "source_id", "left")
    extension_matches = col("url").endswith(concat(lit("."), detected_format))
    return inventory.select(
        "source_id",
        "file_format",
        "size_bytes",
        (detected_format.isin("xls", "xlsx") & ~extension_matches).alias(
            "wrong_extension"
        ),
        "sheet_names",
        col("is_newest").isNotNull().alias("is_newest"),
        when(detected_format != "empty", col("first_id")).alias("first_copy_id"),
    )
