"""Excess mortality jobs that compare the current year's deaths with expected baselines."""

from pyspark.sql import DataFrame, SparkSession

from sheetpanel.analysis import excess
from sheetpanel.analysis.labels import build_region_lineages, aggregate_by_current_name
from sheetpanel.models import baselines
from sheetpanel.models.forecasting import forecast_year_ahead
from sheetpanel.operators.standing import get_latest_region_counts
from sheetpanel.plans.inputs import InputTables
from sheetpanel.presets import CURRENT_YEAR


def excess_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's weekly deaths in the current year with the five-year mean for the same week."""
    return excess.compute_weekly_excess(InputTables(spark, data_dir).known_counts())


def excess_by_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly excess deaths by region, including counts under a region's former names in its baseline."""
    messages = InputTables(spark, data_dir).region_counts()
    return excess.compute_weekly_excess(
        aggregate_by_current_name(
            get_latest_region_counts(messages), build_region_lineages(messages)
        )
    )


def excess_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's excess deaths by age band and gender, directly from the decoded sheets."""
    return excess.compute_total_excess(
        InputTables(spark, data_dir).dataset("age_gender"),
        ["publisher_id", "age", "gender"],
    )


def cumulative_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's cumulative excess deaths by week, across regions that have a baseline."""
    return excess.compute_cumulative_excess(InputTables(spark, data_dir).known_counts())


def hardest_hit_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's top three regions by excess over the five-year mean, with their peaks."""
    return excess.rank_regions_by_excess(InputTables(spark, data_dir).known_counts())


def excess_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive weeks, in any year, that each exceed their five-year maximum."""
    return excess.find_excess_streaks(InputTables(spark, data_dir).known_counts())


def trimmed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's trimmed mean of weekly deaths, excluding epidemic weeks and outliers."""
    return baselines.compute_trimmed_means(InputTables(spark, data_dir).known_counts())


def seasonal_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each region's weekly deaths in the current year from the trend and seasonality of earlier years."""
    return baselines.fit_seasonal_baselines(InputTables(spark, data_dir).known_counts())


def outbreak_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an alarm threshold for each region and week of the current year, and flag counts that exceed it."""
    return baselines.compute_alarm_thresholds(
        get_latest_region_counts(InputTables(spark, data_dir).region_counts())
    )


def forecast_weekly_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's last complete year from earlier years, and return the forecasts with the actuals."""
    return forecast_year_ahead(
        InputTables(spark, data_dir).known_counts(), CURRENT_YEAR - 1
    )
