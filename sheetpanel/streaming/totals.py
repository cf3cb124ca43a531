"""Weekly totals over streams in which a revision replaces the earlier count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from sheetpanel.functions.aggregates import figure_totals, strict_sum
from sheetpanel.keys import ISSUE_ORDER, PUBLISHER_WEEK_KEY
from sheetpanel.operators.ages import band_totals
from sheetpanel.operators.reshape import union_allow_missing_columns
from sheetpanel.sources.tables import read_stream
from sheetpanel.sources.warehouse import Warehouse
from sheetpanel.streaming.sinks import run_available_now
from sheetpanel.streaming.summaries import track_summary

WEEKLY_TOTALS = "weekly_totals"
BAND_TOTALS = "band_totals"
FEED_COMPARISON = "feed_comparison"

WEEK_KEYS = ["year", "week"]
MESSAGE_COLUMNS = [*PUBLISHER_WEEK_KEY, "deaths", *ISSUE_ORDER]


def stream_weekly_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update each publisher's weekly total from regional counts and their revisions."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        track_weekly_totals(read_stream(spark, data_dir, "region_counts"), warehouse)
    )
    return warehouse.load(WEEKLY_TOTALS)


def stream_band_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update weekly deaths per common age band from raw counts and their revisions."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        track_band_totals(read_stream(spark, data_dir, "age_counts"), warehouse)
    )
    return warehouse.load(BAND_TOTALS)


def stream_reconcile_feeds(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally compare each publisher's weekly totals from the region and age feeds to show discrepancies."""
    warehouse = Warehouse(spark, warehouse_dir)
    feeds = (
        read_stream(spark, data_dir, name) for name in ("region_counts", "age_counts")
    )
    run_available_now(track_feed_comparison(*feeds, warehouse))
    return warehouse.load(FEED_COMPARISON)


def track_weekly_totals(
    region_counts: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Return a stream writer that maintains the `weekly_totals` table."""

    def aggregate_by_week(figures_df: DataFrame) -> DataFrame:
        return figures_df.groupBy(*PUBLISHER_WEEK_KEY).agg(*figure_totals())

    messages_df = region_counts.select(*MESSAGE_COLUMNS, "reg_nm")
    return track_summary(
        messages_df, WEEK_KEYS, ["reg_nm"], aggregate_by_week, warehouse, WEEKLY_TOTALS
    )


def track_band_totals(age_counts: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a stream writer that maintains the `band_totals` table."""
    messages_df = age_counts.select(*MESSAGE_COLUMNS, "age", "gender")
    return track_summary(
        messages_df, WEEK_KEYS, ["age", "gender"], band_totals, warehouse, BAND_TOTALS
    )


def track_feed_comparison(
    region_counts: DataFrame, age_counts: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Return a stream writer that maintains the `feed_comparison` table.

    The feeds are unioned rather than joined, so neither waits for the other.
    """
    feeds = {"region": region_counts, "age": age_counts}

    def compare_feed_totals(figures_df: DataFrame) -> DataFrame:
        total_exprs = (
            strict_sum("deaths", col("feed") == feed).alias(f"{feed}_total")
            for feed in feeds
        )
        weekly_df = figures_df.groupBy(*PUBLISHER_WEEK_KEY).agg(*total_exprs)
        return weekly_df.withColumn("gap", col("region_total") - col("age_total"))

    label_cols = ["feed", "reg_nm", "age", "gender"]
    unioned_df = union_allow_missing_columns(
        *(stream_df.withColumn("feed", lit(feed)) for feed, stream_df in feeds.items())
    )
    messages_df = unioned_df.filter(col("week").isNotNull()).select(
        *MESSAGE_COLUMNS, *label_cols
    )
    return track_summary(
        messages_df,
        WEEK_KEYS,
        label_cols,
        compare_feed_totals,
        warehouse,
        FEED_COMPARISON,
    )
