"""Jobs that reconcile the region names, region ids and age labels of the feeds across years."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from sheetpanel.analysis.labels import (
    find_label_changes,
    build_region_lineages,
    find_retired_names,
)
from sheetpanel.operators.ages import harmonize_age_counts, with_age_band
from sheetpanel.operators.levels import build_level_codes
from sheetpanel.operators.regions import get_latest_regions, with_current_ids
from sheetpanel.plans.inputs import InputTables
from sheetpanel.sources.warehouse import Warehouse


def distinct_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each publisher's regions and ids as of its latest year, with the number of ids per name."""
    return get_latest_regions(InputTables(spark, data_dir).table("region_counts"))


def backfill_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each regional feed message with the current-year id for its region name."""
    columns = ["count_id", "publisher_id", "reg_nm", "week", "deaths", "year", "reg_id"]
    return with_current_ids(
        InputTables(spark, data_dir).region_counts().select(*columns).distinct()
    )


def unmatched_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List region names with no current id, suggesting a fuzzy-matched current name for possible misspellings."""
    return find_retired_names(InputTables(spark, data_dir).table("region_counts"))


def region_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each region to its current name by tracing its name and id changes."""
    return build_region_lineages(InputTables(spark, data_dir).region_counts())


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the region names and age labels added or removed per publisher and year."""
    inputs = InputTables(spark, data_dir)
    return find_label_changes(
        reg_nm=inputs.table("region_counts"), age=inputs.table("age_counts")
    )


def infer_levels(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the sorted region names as `region_levels` and join each message to its level code."""
    messages = (
        InputTables(spark, data_dir).table("region_counts").select("count_id", "reg_nm")
    )
    levels = Warehouse(spark, warehouse_dir).publish(
        "region_levels", build_level_codes(messages, "reg_nm")
    )
    return (
        messages.distinct()
        .join(levels, "reg_nm", "left")
        .select("count_id", "reg_nm", "level_code")
    )


def parse_age_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds, common age band and distinct message count for each raw age label."""
    messages = InputTables(spark, data_dir).table("age_counts")
    return with_age_band(
        messages.groupBy("age").agg(count_distinct("count_id").alias("messages")),
        col("age"),
    )


def harmonize_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest counts by age and gender into the seven age bands common to all years."""
    return harmonize_age_counts(InputTables(spark, data_dir).age_counts())
