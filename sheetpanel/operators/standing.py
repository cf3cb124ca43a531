"""Deduplicate a message feed to the latest record per key.

A count may be issued several times. The message with the greatest `(issued_at, count_id)` is kept,
regardless of arrival order or duplicate delivery.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, unix_date

from sheetpanel.functions.weeks import iso_monday, seconds_between
from sheetpanel.keys import REGION_FIGURE_KEY
from sheetpanel.operators.columns import derive_once


def with_issue_rank(messages: DataFrame) -> DataFrame:
    """Add `issue_rank`, a numeric sort key equivalent to ordering by `(issued_at, count_id)`.

    A single number allows a hash aggregate, whereas comparing the pair forces Spark to sort the feed.
    """
    return derive_once(messages, issue_rank=_issue_rank())


def standing(
    messages: DataFrame, figure: Sequence[str], keep: Sequence[str] = ("deaths",)
) -> DataFrame:
    """Return one row per `figure` key, with the `keep` columns of its latest message. Null keys are retained."""
    if not keep:
        return messages.select(*figure).distinct()
    latest_values = (max_by(column, "issue_rank").alias(column) for column in keep)
    return with_issue_rank(messages).groupBy(*figure).agg(*latest_values)


def get_latest_region_counts(region_counts: DataFrame) -> DataFrame:
    """Return the latest regional counts with a non-null region name and week. `deaths` may be null."""
    return standing(filter_valid_region_weeks(region_counts), REGION_FIGURE_KEY)


def filter_valid_region_weeks(region_counts: DataFrame) -> DataFrame:
    """Keep messages with a non-null region name and week."""
    return region_counts.filter(col("reg_nm").isNotNull() & col("week").isNotNull())


def known_counts(region_counts: DataFrame) -> DataFrame:
    """Return the latest regional counts, excluding those with a null region name, week or `deaths`."""
    return get_latest_region_counts(region_counts).filter(col("deaths").isNotNull())


def with_week_start(counts: DataFrame) -> DataFrame:
    """Add the week start as `monday` and `day_no` (days since the Unix epoch), dropping invalid ISO weeks."""
    dated_counts = derive_once(counts, monday=iso_monday(col("year"), col("week")))
    return dated_counts.filter(col("monday").isNotNull()).withColumn(
        "day_no", unix_date("monday")
    )


def _issue_rank() -> Column:
    epoch_seconds = seconds_between(
        lit("1970-01-01").cast("timestamp_ntz"), col("issued_at")
    )
    epoch_micros = (epoch_seconds * 1_000_000).cast("decimal(18, 0)")
    return epoch_micros * lit(Decimal(2**64)) + col("count_id")
