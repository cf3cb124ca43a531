"""Excess deaths in the current year, relative to the same weeks of the preceding years."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_sub,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from sheetpanel.keys import REGION_KEY
from sheetpanel.operators.standing import with_week_start
from sheetpanel.presets import CURRENT_YEAR

BASELINE_YEARS = 5


def is_baseline_year(year: int = CURRENT_YEAR) -> Column:
    """Return whether a row falls in the baseline period for `year`."""
    return col("year").between(str(year - BASELINE_YEARS), str(year - 1))


def join_baseline(
    counts: DataFrame, keys: Sequence[str], year: int = CURRENT_YEAR
) -> DataFrame:
    """Return each count in `year` with baseline statistics for the same `keys` and week number.

    Adds the number of baseline counts (`baseline_years`), their sum (`baseline_total`) and their mean
    (`baseline`). Uses a single conditional aggregation to avoid a self-join.
    """
    is_target_year = col("year") == str(year)
    baseline_deaths = when(~is_target_year, col("deaths"))
    return (
        counts.filter(is_target_year | is_baseline_year(year))
        .groupBy(*keys, "week")
        .agg(
            F.max(when(is_target_year, col("deaths"))).alias("deaths"),
            count(baseline_deaths).cast("int").alias("baseline_years"),
            F.sum(baseline_deaths).alias("baseline_total"),
            avg(baseline_deaths).alias("baseline"),
        )
        .filter(col("deaths").isNotNull())
    )


def compute_weekly_excess(counts: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Compute weekly excess deaths per region, as a count and as a percentage of the baseline."""
    return (
        join_baseline(counts, REGION_KEY, year)
        .drop("baseline_total")
        .withColumn("excess", col("deaths") - col("baseline"))
        .withColumn("excess_pct", try_divide(100 * col("excess"), "baseline"))
    )


def compute_total_excess(
    df: DataFrame, keys: Sequence[str], year: int = CURRENT_YEAR
) -> DataFrame:
    """Compute observed, expected and excess deaths grouped by `keys`, over the weeks that have a baseline."""
    complete_rows = df.dropna(subset=[*keys, "week", "deaths"])
    counts = complete_rows.groupBy(*keys, "year", "week").agg(
        F.sum("deaths").alias("deaths")
    )
    return (
        join_baseline(counts, keys, year)
        .filter(col("baseline_years") > 0)
        .groupBy(*keys)
        .agg(
            count("*").cast("int").alias("weeks"),
            F.sum("deaths").alias("deaths"),
            _expected_deaths().alias("expected"),
        )
        .withColumn("excess", F.round(col("deaths") - col("expected"), 2))
        .withColumn("ratio", try_divide("deaths", "expected"))
    )


def compute_cumulative_excess(counts: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Compute cumulative excess deaths per publisher and week, over the counts that have a baseline."""
    cumulative_window = Window.partitionBy("publisher_id").orderBy("week")
    return (
        join_baseline(counts, REGION_KEY, year)
        .filter(col("baseline_years") > 0)
        .groupBy("publisher_id", "week")
        .agg(
            count("*").alias("regions"),
            F.sum("deaths").alias("deaths"),
            _expected_deaths().alias("expected"),
        )
        .withColumns(
            {
                "cum_deaths": F.sum("deaths").over(cumulative_window),
                "cum_expected": F.sum("expected").over(cumulative_window),
            }
        )
        .withColumn("cum_excess", F.round(col("cum_deaths") - col("cum_expected"), 2))
        .drop("expected")
    )


def rank_regions_by_excess(
    counts: DataFrame, top_n: int = 3, year: int = CURRENT_YEAR
) -> DataFrame:
    """Return each publisher's `top_n` regions by observed-to-expected death ratio, using weeks with a full baseline.

    Spark also applies the `place` limit before the shuffle, so a large publisher's rows are not all sent to one task.
    """
    # Rank on a decimal division of integer totals, so that mathematically equal ratios tie.
    exact_ratio = col("deaths").cast("decimal(19, 0)") / col("baseline_total").cast(
        "decimal(19, 0)"
    )
    rank_window = Window.partitionBy("publisher_id").orderBy(
        exact_ratio.desc(), "reg_nm"
    )
    expected = col("baseline_total") / BASELINE_YEARS
    return (
        join_baseline(counts, REGION_KEY, year)
        .filter(col("baseline_years") == BASELINE_YEARS)
        .groupBy(*REGION_KEY)
        .agg(
            F.sum("deaths").alias("deaths"),
            F.sum("baseline_total").alias("baseline_total"),
            _earliest_peak("week").alias("peak_week"),
        )
        .filter(col("baseline_total") > 0)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .withColumns({"expected": expected, "ratio": col("deaths") / expected})
        .select(
            "publisher_id",
            "place",
            "reg_nm",
            "deaths",
            "expected",
            "ratio",
            "peak_week",
        )
    )


def find_excess_streaks(
    counts: DataFrame, min_years: int = 3, min_weeks: int = 3
) -> DataFrame:
    """Find streaks of at least `min_weeks` weeks that each exceed the maximum of `min_years` or more baseline counts."""
    baseline_window = (
        Window.partitionBy(*REGION_KEY, "week")
        .orderBy("year_no")
        .rangeBetween(-BASELINE_YEARS, -1)
    )
    exceeds_baseline = (count("*").over(baseline_window) >= min_years) & (
        col("deaths") > F.max("deaths").over(baseline_window)
    )
    excess_week_index = row_number().over(
        Window.partitionBy(*REGION_KEY).orderBy("monday")
    )
    return (
        with_week_start(counts)
        .withColumn("year_no", col("year").cast("int"))
        .withColumn("is_high", exceeds_baseline)
        .filter("is_high")
        .withColumn("spell", date_sub("monday", 7 * excess_week_index))
        .groupBy(*REGION_KEY, "spell")
        .agg(
            F.min("monday").alias("first_monday"),
            count("*").cast("int").alias("weeks"),
            F.sum("deaths").alias("deaths"),
            _earliest_peak("monday").alias("peak_monday"),
        )
        .filter(col("weeks") >= min_weeks)
        .drop("spell")
    )


def _expected_deaths() -> Column:
    """Sum the baselines as whole numbers over a common denominator, so the result is independent of row order."""
    denominator = math.lcm(*range(1, BASELINE_YEARS + 1))
    return (
        F.sum(col("baseline_total") * (denominator / col("baseline_years")))
        / denominator
    )


def _earliest_peak(time_col: str) -> Column:
    return min_by(time_col, struct(-col("deaths"), time_col))
