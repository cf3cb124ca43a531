"""Build manifests of the workbook URLs and sheet names required for each publisher and dataset."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    map_from_arrays,
    sequence,
    when,
)

from sheetpanel.presets import CURRENT_YEAR, DATASETS, RELEASE_WEEKS

# From this year on, file names include the last week covered and sheet names use a lowercase "figures".
NAMING_CHANGE_YEAR = 2016
FULL_YEAR_TAG = "52"


def build_manifest(
    publishers: DataFrame,
    release_weeks: Mapping[str, int] = RELEASE_WEEKS,
    current_year: int = CURRENT_YEAR,
) -> DataFrame:
    """Return one entry per publisher with a URL prefix, dataset in `release_weeks` and year since `first_year`.

    Past years use `.xls` files. The current year uses the `.xlsx` file for the dataset's release week.
    """
    release_week_map = map_from_arrays(
        lit(list(release_weeks)), lit(list(release_weeks.values()))
    )
    entries = (
        _filter_publishers_with_site(publishers, current_year)
        .withColumn("year_no", explode(sequence("first_year", lit(current_year))))
        .select("*", explode(release_week_map).alias("dataset", "release_week"))
    )
    return entries.select(
        *_manifest_columns(current_year),
        (col("year_no") == current_year).alias("is_current")
    )


def build_weekly_manifest(
    publishers: DataFrame, last_week: int, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Return current-year entries for every dataset and each `release_week` from 1 to `last_week`."""
    return (
        _filter_publishers_with_site(publishers, current_year)
        .withColumns(
            {"year_no": lit(current_year), "dataset": explode(lit(list(DATASETS)))}
        )
        .withColumn(
            "release_week",
            explode(lit(list(range(1, last_week + 1))).cast("array<int>")),
        )
        .select(*_manifest_columns(current_year), "release_week")
    )


def _filter_publishers_with_site(publishers: DataFrame, current_year: int) -> DataFrame:
    return publishers.filter(
        col("url_prefix").isNotNull() & (col("first_year") <= current_year)
    )


def _manifest_columns(current_year: int) -> list[Column]:
    year = col("year_no").cast("string")
    is_current = col("year_no") == current_year
    uses_new_naming = col("year_no") >= NAMING_CHANGE_YEAR
    week_tag = (
        when(is_current, col("release_week").cast("string"))
        .when(uses_new_naming, FULL_YEAR_TAG)
        .otherwise("")
    )
    extension = when(is_current, ".xlsx").otherwise(".xls")
    sheet_prefix = when(uses_new_naming, "Weekly figures ").otherwise("Weekly Figures ")
    return [
        col("publisher_id"),
        col("dataset"),
        year.alias("year"),
        concat(
            "url_prefix", year, lit("/publishedweek"), week_tag, year, extension
        ).alias("url"),
        concat(sheet_prefix, year).alias("sheet"),
    ]
