"""Keep region ids consistent across years."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from sheetpanel.functions.weeks import year_to_string
from sheetpanel.keys import REGION_KEY
from sheetpanel.operators.groups import repartition_by_size, with_group_aggregates
from sheetpanel.presets import CURRENT_YEAR
from sheetpanel.session import materialize


def get_latest_regions(df: DataFrame) -> DataFrame:
    """Return each publisher's distinct `(reg_nm, reg_id)` in its latest `year`. `ids_for_name` counts ids per name."""
    max_year = year_to_string(F.max(col("year").cast("int")))
    regions_df = materialize(
        df.groupBy(*REGION_KEY, "reg_id").agg(max_year.alias("year"))
    )
    latest_years_df = regions_df.groupBy("publisher_id").agg(
        F.max("year").alias("year")
    )
    latest_regions_df = regions_df.join(
        latest_years_df, ["publisher_id", "year"], "left_semi"
    ).select(*regions_df.columns)
    return with_group_aggregates(latest_regions_df, REGION_KEY, ids_for_name=count("*"))


def with_current_ids(
    df: DataFrame, current_year: int = CURRENT_YEAR, num_cells: int | None = None
) -> DataFrame:
    """Replace `reg_id` in all other years with the current year's id for the same region name.

    Names are matched exactly within a publisher, using null-safe equality. Unmatched rows get a null
    id. If a name has several current ids, its rows from other years are emitted once per id.

    If `reg_nm` is not nullable, input already partitioned by region is not shuffled again. If `num_cells`
    is given, both sides of the join go through `repartition_by_size`, so the region key must not be skewed.
    """
    is_current = col("year") == str(current_year)
    lookup_df = df.filter(is_current).select(*REGION_KEY, "reg_id").distinct()
    if num_cells is not None:
        # Each partition has few ids relative to its cells, so a shuffle hash join is cheaper than a sort-merge join.
        df = repartition_by_size(df, REGION_KEY, num_cells)
        lookup_df = repartition_by_size(lookup_df, REGION_KEY, num_cells).hint(
            "shuffle_hash"
        )
    lookup_df = lookup_df.toDF("_publisher", "_name", "_id")
    name = col("reg_nm")
    current_name = col("_name")
    same_name = (
        name.eqNullSafe(current_name)
        if df.schema["reg_nm"].nullable
        else name == current_name
    )
    same_region = (col("publisher_id") == col("_publisher")) & same_name
    return (
        df.join(lookup_df, same_region & ~is_current, "left")
        .withColumn("reg_id", when(is_current, col("reg_id")).otherwise(col("_id")))
        .drop(*lookup_df.columns)
    )
