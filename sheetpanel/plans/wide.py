"""Jobs on wide-format tables, which have one column per week. None of them requires a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from sheetpanel.functions.numbers import lenient_int
from sheetpanel.operators.columns import (
    transform_columns,
    derive_columns,
    drop_columns,
    insert_column,
    rename_columns,
    rename_columns_with,
)
from sheetpanel.operators.reshape import (
    union_allow_missing_columns,
    union_tables,
    unpivot_week_columns,
    week_columns,
)
from sheetpanel.plans.inputs import InputTables

REGION_COLUMN_RENAMES = {"area_code": "reg_id", "area": "reg_nm"}
WEEKS_IN_FULL_YEAR = 52


def unpivot_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the recent wide table to one row per region and week column, keeping missing counts."""
    return _to_long_format(InputTables(spark, data_dir).table("wide_recent"))


def type_wide_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the recent wide table's column names, cast week columns to int and flag full-year rows."""
    without_code = drop_columns(InputTables(spark, data_dir).table("wide_recent"), 3)
    renamed = rename_columns(without_code, {3: "reg_nm"})
    renamed = rename_columns_with(
        renamed, week_columns(renamed), lambda name: f"week_{name[1:]}"
    )
    week_cols = week_columns(renamed, "week_")
    return derive_columns(
        transform_columns(renamed, week_cols, lenient_int),
        filled_weeks=sum(isnotnull(week_col).cast("int") for week_col in week_cols),
        is_complete=col("filled_weeks") >= WEEKS_IN_FULL_YEAR,
    )


def stack_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot and union both wide tables. The legacy table has no region IDs, so it gets empty strings."""
    inputs = InputTables(spark, data_dir)
    legacy = insert_column(
        inputs.table("wide_legacy"), "area_code", lit(""), before="area"
    )
    combined = union_tables(
        _to_long_format(legacy), _to_long_format(inputs.table("wide_recent"))
    )
    return combined.select("publisher_id", "reg_id", "reg_nm", "week", "deaths", "year")


def append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the legacy and recent wide tables by column name, without reshaping them."""
    inputs = InputTables(spark, data_dir)
    return union_allow_missing_columns(
        inputs.table("wide_legacy"), inputs.table("wide_recent")
    )


def _to_long_format(wide_df: DataFrame) -> DataFrame:
    return unpivot_week_columns(rename_columns(wide_df, REGION_COLUMN_RENAMES))
