"""Streaming jobs that monitor the regional feed for anomalous counts and late messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    max_by,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from sheetpanel.analysis.excess import BASELINE_YEARS, is_baseline_year
from sheetpanel.functions.weeks import seconds_between
from sheetpanel.keys import REGION_KEY
from sheetpanel.operators.standing import filter_valid_region_weeks, with_issue_rank
from sheetpanel.presets import CURRENT_YEAR
from sheetpanel.session import using_settings
from sheetpanel.sources.tables import read_stream, read_table
from sheetpanel.sources.warehouse import Warehouse
from sheetpanel.streaming.sinks import (
    create_batch_writer,
    run_available_now,
    build_state_store_conf,
)
from sheetpanel.streaming.summaries import track_summary

EXCESS_ALERTS = "excess_alerts"
ARRIVAL_DELAYS = "arrival_delays"

LATE_THRESHOLD_SECONDS = 24 * 60 * 60


def stream_excess_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return active alerts for current-year counts whose latest revision is well above the baseline."""
    warehouse = Warehouse(spark, warehouse_dir)
    with using_settings(
        spark,
        build_state_store_conf(
            spark, read_table(spark, data_dir, "region_counts").count()
        ),
    ):
        run_available_now(
            track_excess_alerts(
                read_stream(spark, data_dir, "region_counts"), warehouse
            )
        )
    return warehouse.load(EXCESS_ALERTS).filter("is_active").drop("is_active")


def stream_arrival_delays(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the message count, count over a day late and maximum delay per publisher and issue date."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        track_arrival_delays(read_stream(spark, data_dir, "region_counts"), warehouse)
    )
    return warehouse.load(ARRIVAL_DELAYS).drop("issue_year")


def track_excess_alerts(
    region_counts: DataFrame,
    warehouse: Warehouse,
    threshold_pct: int = 150,
    min_years: int = 3,
    year: int = CURRENT_YEAR,
) -> DataStreamWriter:
    """Maintain `excess_alerts`: counts above `threshold_pct` percent of their baseline mean.

    The baseline requires at least `min_years` years. State holds each year's latest count per region and
    week, so revising either the baseline or the count updates the alert. Cleared alerts remain in the
    table with `is_active` set to false.
    """
    key = [*REGION_KEY, "week"]
    baseline_years = range(year - BASELINE_YEARS, year)

    def get_latest_value(target_year: int, column: str) -> Column:
        return max_by(column, when(col("year") == str(target_year), col("issue_rank")))

    baseline_counts = [
        get_latest_value(baseline_year, "deaths") for baseline_year in baseline_years
    ]
    weekly_counts = (
        with_issue_rank(
            filter_valid_region_weeks(region_counts).filter(
                (col("year") == str(year)) | is_baseline_year(year)
            )
        )
        .groupBy(*key)
        .agg(
            get_latest_value(year, "count_id").alias("count_id"),
            get_latest_value(year, "deaths").alias("deaths"),
            sum(count.isNotNull().cast("int") for count in baseline_counts).alias(
                "years"
            ),
            sum(map(zeroifnull, baseline_counts)).alias("total"),
        )
    )
    deaths, total = (
        col(column).cast("decimal(19, 0)") for column in ("deaths", "total")
    )
    exceeds_threshold = (col("years") >= min_years) & (
        100 * deaths * col("years") > threshold_pct * total
    )
    flagged_counts = weekly_counts.withColumns(
        {
            "baseline": try_divide("total", "years"),
            "is_active": exceeds_threshold.eqNullSafe(True),
        }
    )

    def write_batch(batch: DataFrame) -> None:
        alert_updates = batch.filter("is_active")
        if warehouse.edition(EXCESS_ALERTS):
            existing_alerts = warehouse.load(EXCESS_ALERTS).select(
                *key, col("is_active").alias("was_active")
            )
            alert_updates = (
                batch.join(existing_alerts, key, "left")
                .filter("is_active OR was_active")
                .drop("was_active")
            )
        warehouse.upsert(EXCESS_ALERTS, alert_updates, key)

    return create_batch_writer(
        flagged_counts.drop("years", "total"), write_batch, warehouse, EXCESS_ALERTS
    )


def track_arrival_delays(
    region_counts: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain `arrival_delays`. Messages are deduplicated regardless of how late a duplicate arrives."""
    date_cols = {
        "issue_year": F.year("issued_at"),
        "issue_date": col("issued_at").cast("date"),
    }
    message_cols = ["count_id", "issued_at", "received_at"]

    def summarize(messages: DataFrame) -> DataFrame:
        delay = seconds_between(col("issued_at"), col("received_at"))
        return messages.groupBy("publisher_id", *date_cols).agg(
            F.count("*").alias("messages"),
            count_if(delay > LATE_THRESHOLD_SECONDS).alias("late_messages"),
            floor(F.max(delay)).cast("long").alias("max_delay_seconds"),
        )

    dated_messages = region_counts.select("publisher_id", *message_cols).withColumns(
        date_cols
    )
    return track_summary(
        dated_messages,
        list(date_cols),
        message_cols,
        summarize,
        warehouse,
        ARRIVAL_DELAYS,
    )
