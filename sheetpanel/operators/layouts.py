"""Layouts define the position of a dataset's block in each year's sheet.

Each layout is a row in the `layouts` table, so adding a year requires no code changes. The column
expressions in this module expect rows that have already been joined to their layout.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, get, lit, sequence

from sheetpanel.presets import DATASETS


def expand_by_dataset(
    releases: DataFrame, datasets: Sequence[str] = DATASETS
) -> DataFrame:
    """Explode each release into one row per `dataset`."""
    return releases.withColumn("dataset", explode(lit(list(datasets))))


def resolve_layouts(requests: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join each request to the layout for its `year` and `dataset`; layout columns are null if none matches.

    The join keys are the columns common to both sides. Requests without a `dataset` column therefore match
    every layout for their year, and layouts with a `source_id` apply only to that source.
    """
    return requests.join(
        layouts,
        [column for column in layouts.columns if column in requests.columns],
        "left",
    )


def in_block(row_no: Column) -> Column:
    """Return whether a sheet row is within the block's row range and outside its gap."""
    in_gap = coalesce(row_no.between(col("gap_first"), col("gap_last")), lit(False))
    return row_no.between(col("first_row"), col("last_row")) & ~in_gap


def block_row_numbers() -> Column:
    """Return the block's sheet row numbers in order."""
    return F.filter(sequence("first_row", "last_row"), in_block)


def block_label(position: Column) -> Column:
    """Return the label of the stacked block (upper or lower) that contains the 1-based row `position`."""
    return get("block_labels", (position > col("block_rows")).cast("int"))
