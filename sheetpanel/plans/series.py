"""Jobs that summarize, smooth and validate each region's weekly time series."""

from pyspark.sql import DataFrame, SparkSession

from sheetpanel.analysis import series, sketches
from sheetpanel.keys import REGION_FIGURE_KEY
from sheetpanel.models.imputation import (
    compute_imputed_totals,
    impute_suppressed_counts,
)
from sheetpanel.operators.standing import standing
from sheetpanel.plans.inputs import InputTables
from sheetpanel.presets import CURRENT_YEAR, FIRST_YEAR
from sheetpanel.sources.warehouse import Warehouse


def years_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each region's deaths to one row per week number and one column per year."""
    return series.pivot_years(
        InputTables(spark, data_dir).known_counts(), range(FIRST_YEAR, CURRENT_YEAR + 1)
    )


def annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up deaths from region level to a grand total, counting the missing values in each total."""
    return series.rollup_totals(
        standing(InputTables(spark, data_dir).region_counts(), REGION_FIGURE_KEY)
    )


def monthly_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each region's weekly deaths to calendar months, for joining with monthly sources."""
    return series.resample_monthly(InputTables(spark, data_dir).known_counts())


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a five-week rolling mean and a 52-week rolling sum per region. Windows span year boundaries."""
    return series.add_rolling_stats(InputTables(spark, data_dir).known_counts())


def missing_week_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive missing or suppressed weeks within each region's series."""
    return series.find_series_gaps(InputTables(spark, data_dir).known_counts())


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag counts far above those of the surrounding weeks as possible data entry errors."""
    return series.detect_spikes(InputTables(spark, data_dir).known_counts())


def impute_suppressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each suppressed count from its region's size and its week's mortality level."""
    return impute_suppressed_counts(InputTables(spark, data_dir).region_counts())


def completed_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's weekly totals with suppressed counts imputed, and report the imputed amount."""
    messages = InputTables(spark, data_dir).region_counts()
    return compute_imputed_totals(
        standing(messages, REGION_FIGURE_KEY), impute_suppressed_counts(messages)
    )


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lower, median and upper quantiles of the weekly counts per publisher and year."""
    return sketches.compute_count_quantiles(InputTables(spark, data_dir).known_counts())


def approx_feed_coverage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the feed's distinct region and figure counts from yearly sketches, stored in `coverage_sketches`."""
    yearly_sketches = sketches.coverage_sketches(
        InputTables(spark, data_dir).table("region_counts")
    )
    return sketches.estimate_coverage(
        Warehouse(spark, warehouse_dir).publish("coverage_sketches", yearly_sketches)
    )
