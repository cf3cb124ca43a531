"""Regional timing of the current year's mortality wave."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    lit,
    map_from_entries,
    sequence,
    stddev_pop,
    struct,
    try_add,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from sheetpanel.keys import REGION_KEY
from sheetpanel.operators.groups import null_safe_join
from sheetpanel.presets import CURRENT_YEAR
from sheetpanel.session import materialize

# Correlations within this tolerance of zero are treated as floating-point error.
EPSILON = 1e-9


def compute_lagged_correlations(
    counts_df: DataFrame, max_lag: int = 3, min_pairs: int = 3, year: int = CURRENT_YEAR
) -> DataFrame:
    """Correlate each region's weekly deaths with those of the publisher's other regions `lag_weeks` later.

    Subtracting the region's count from the publisher's weekly total avoids a pairwise join of regions.
    """
    year_df = materialize(counts_df.filter(col("year") == str(year)).drop("year"))
    weekly_df = year_df.groupBy("publisher_id", "week").agg(
        F.sum("deaths").alias("sum"), count("*").alias("regions")
    )
    totals_df = weekly_df.groupBy("publisher_id").agg(
        _collect_week_map(struct("sum", "regions")).alias("totals")
    )
    series_df = year_df.groupBy(*REGION_KEY).agg(
        _collect_week_map(col("deaths")).alias("own")
    )
    lagged_deaths, lagged_total = (
        try_element_at(name, try_add("week", "lag_weeks")) for name in ("own", "totals")
    )
    return (
        null_safe_join(series_df, totals_df, ["publisher_id"], "left")
        .select("*", explode("own").alias("week", "deaths"))
        .withColumn("lag_weeks", explode(sequence(lit(-max_lag), lit(max_lag))))
        .filter(lagged_total["regions"] > lagged_deaths.isNotNull().cast("int"))
        .withColumn("rest", lagged_total["sum"] - zeroifnull(lagged_deaths))
        .groupBy(*REGION_KEY, "lag_weeks")
        .agg(
            count("*").cast("int").alias("pairs"),
            _pearson("deaths", "rest").alias("correlation"),
        )
        .filter(col("pairs") >= min_pairs)
    )


def _collect_week_map(value: Column) -> Column:
    return map_from_entries(collect_list(struct("week", value)))


def _pearson(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant (Spark's `corr` would fail the job)."""
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        has_variance, when(F.abs(correlation) <= EPSILON, 0.0).otherwise(correlation)
    )
