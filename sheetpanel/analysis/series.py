"""Time series analysis of weekly counts per region.

The input has one count per region and week, so a region's window partition has at most one row
per week, regardless of publisher size or the number of revisions.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    get,
    grouping,
    inline,
    lag,
    last_day,
    least,
    lit,
    shiftright,
    sort_array,
    struct,
    trunc,
    when,
)

from sheetpanel.functions.aggregates import figure_totals, sum_or_zero
from sheetpanel.keys import REGION_KEY, REGION_FIGURE_KEY
from sheetpanel.operators.columns import derive_once
from sheetpanel.operators.reshape import union_allow_missing_columns
from sheetpanel.operators.standing import with_week_start
from sheetpanel.session import materialize


def week_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-region range window between week offsets `start` and `end`. Missing weeks do not extend the frame."""
    return (
        Window.partitionBy(*REGION_KEY)
        .orderBy("day_no")
        .rangeBetween(7 * start, 7 * end)
    )


def pivot_years(counts: DataFrame, years: Iterable[int]) -> DataFrame:
    """Pivot deaths to one row per region and week number, with a `y<year>` column for each of `years`."""
    columns = (
        F.max(when(col("year") == str(year), col("deaths"))).alias(f"y{year}")
        for year in years
    )
    return counts.groupBy(*REGION_KEY, "week").agg(*columns)


def find_series_gaps(counts: DataFrame) -> DataFrame:
    """Find runs of missing weeks between two weeks that have a count."""
    previous_monday = lag("monday").over(
        Window.partitionBy(*REGION_KEY).orderBy("monday")
    )
    return (
        with_week_start(counts)
        .withColumn("before", previous_monday)
        .select(
            *REGION_KEY,
            date_add("before", 7).alias("first_monday"),
            date_sub("monday", 7).alias("last_monday"),
            (datediff("monday", "before") / 7 - 1).cast("int").alias("weeks"),
        )
        .filter(col("weeks") > 0)
    )


def detect_spikes(
    counts: DataFrame,
    radius_weeks: int = 4,
    min_neighbours: int = 4,
    factor: float = 2,
    margin: float = 10,
) -> DataFrame:
    """Return counts above `factor` * median + `margin`, using the median of the other counts within `radius_weeks`."""
    preceding = collect_list("deaths").over(week_range_window(-radius_weeks, -1))
    following = collect_list("deaths").over(week_range_window(1, radius_weeks))
    with_neighbours = with_week_start(counts).withColumn(
        "around", concat(preceding, following)
    )
    size = F.size("ranked")
    middle_values = (
        get("ranked", shiftright(index, 1)).cast("double") for index in (size - 1, size)
    )
    return (
        derive_once(with_neighbours, ranked=sort_array("around"))
        .select(
            *REGION_FIGURE_KEY,
            "deaths",
            size.alias("neighbours"),
            (sum(middle_values) / 2).alias("local_median"),
        )
        .filter(col("neighbours") >= min_neighbours)
        .filter(col("deaths") > factor * col("local_median") + margin)
    )


def add_rolling_stats(counts: DataFrame) -> DataFrame:
    """Add a centred five-week mean and a trailing 52-week total (null if any week is missing) to each dated count."""
    trailing_window = week_range_window(-51, 0)
    return with_week_start(counts).select(
        *REGION_KEY,
        "monday",
        "deaths",
        avg("deaths").over(week_range_window(-2, 2)).alias("mean_5w"),
        when(
            count("*").over(trailing_window) == 52,
            F.sum("deaths").over(trailing_window),
        ).alias("total_52w"),
    )


def resample_monthly(counts: DataFrame) -> DataFrame:
    """Resample each region's weekly deaths to calendar months, prorating each week evenly over its seven days."""
    month_end = last_day("monday")
    days_in_first_month = least(datediff(month_end, "monday") + 1, lit(7))
    month_splits = array(
        struct(
            trunc("monday", "month").alias("month_start"),
            days_in_first_month.alias("days"),
        ),
        struct(
            date_add(month_end, 1).alias("month_start"),
            (7 - days_in_first_month).alias("days"),
        ),
    )
    return (
        with_week_start(counts)
        .select("*", inline(month_splits))
        .filter(col("days") > 0)
        .groupBy(*REGION_KEY, "month_start")
        .agg(
            F.sum("days").cast("int").alias("days_covered"),
            (F.sum(col("deaths").cast("double") * col("days")) / 7).alias("deaths"),
        )
        .withColumn(
            "is_complete", col("days_covered") == dayofmonth(last_day("month_start"))
        )
    )


def rollup_totals(figures: DataFrame) -> DataFrame:
    """Roll up totals by region and year, by publisher and year, by year, and overall, identified by `level`.

    Pre-aggregates by region and year so that the grouping sets do not expand the weekly rows. The
    grand total row is returned even for empty input.
    """
    keys = ["year", *REGION_KEY]
    metric_cols = ["figures", "missing_figures", "known_deaths"]
    sums = [sum_or_zero(column).alias(column) for column in metric_cols]
    region_totals = materialize(figures.groupBy(*keys).agg(*figure_totals()))
    level = lit(["region", "publisher", "year"])[sum(grouping(key) for key in keys)]
    by_year = region_totals.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.alias("level"), *sums
    )
    totals = union_allow_missing_columns(
        by_year, region_totals.agg(lit("all").alias("level"), *sums)
    ).select("level", *keys, *metric_cols)
    return totals.withColumn(
        "deaths", when(col("missing_figures") == 0, col("known_deaths"))
    )
