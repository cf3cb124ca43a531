"""Jobs that compare the timing and shape of the current year's mortality wave across regions."""

from pyspark.sql import DataFrame, SparkSession

from sheetpanel.analysis.waves import compute_lagged_correlations
from sheetpanel.models.shapes import (
    find_similar_regions,
    build_wave_curves,
    cluster_curves,
)
from sheetpanel.plans.inputs import InputTables


def region_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate each region with the rest of its publisher, at leads and lags of up to three weeks."""
    return compute_lagged_correlations(InputTables(spark, data_dir).known_counts())


def similar_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each region's five nearest neighbours by wave shape, across all publishers."""
    return find_similar_regions(
        build_wave_curves(InputTables(spark, data_dir).known_counts())
    )


def cluster_wave_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all regions into four clusters by wave shape."""
    return cluster_curves(
        build_wave_curves(InputTables(spark, data_dir).known_counts())
    )
