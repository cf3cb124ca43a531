"""A gap-filled weekly panel of deaths and death rates that preserves each region's history across renames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    date_from_unix_date,
    get,
    inline,
    lit,
    make_date,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from sheetpanel.analysis.rates import RATE_MULTIPLIER
from sheetpanel.functions.ages import BANDS
from sheetpanel.functions.aggregates import strict_nonnegative_sum, strict_sum
from sheetpanel.functions.weeks import iso_monday
from sheetpanel.keys import REGION_KEY
from sheetpanel.operators.columns import derive_once
from sheetpanel.operators.standing import with_week_start

MONDAY_TO_THURSDAY = 3


def aggregate_weekly_deaths(figures: DataFrame) -> DataFrame:
    """Sum `deaths` by region, ISO `year` and `day_no` (a Monday). A sum is null if any figure is suppressed.

    The Monday determines the year, but grouping by both avoids a shuffle when the input is partitioned by year.
    """
    return (
        with_week_start(figures)
        .groupBy(*REGION_KEY, "year", "day_no")
        .agg(strict_sum("deaths").alias("deaths"))
    )


def collect_weekly_series(weekly_deaths: DataFrame) -> DataFrame:
    """Collect the output of `aggregate_weekly_deaths` into one `series` array of (`day_no`, `deaths`) per region."""
    return weekly_deaths.groupBy(*REGION_KEY).agg(
        collect_list(struct("day_no", "deaths")).alias("series")
    )


def collect_valid_estimates(banded_population: DataFrame) -> DataFrame:
    """Collect each region's `estimates` of `day_no` (1 July) and `persons`, for years with valid figures in all bands."""
    midyear = unix_date(make_date(col("year").cast("int"), lit(7), lit(1))).alias(
        "day_no"
    )
    band_count = bit_count(bit_or(call_function("shiftleft", lit(1), col("band_code"))))
    yearly_totals = banded_population.groupBy(*REGION_KEY, midyear).agg(
        when(band_count == len(BANDS), strict_nonnegative_sum("persons")).alias(
            "persons"
        )
    )
    sorted_estimates = sort_array(collect_list(struct("day_no", "persons"))).alias(
        "estimates"
    )
    return (
        yearly_totals.filter(col("persons").isNotNull())
        .groupBy(*REGION_KEY)
        .agg(sorted_estimates)
    )


def build_panel_rows(regions: DataFrame) -> DataFrame:
    """Expand each region's `series` to one row per week from its first week to its last, adding `persons` and `rate`.

    The population on each week's Thursday is linearly interpolated between the surrounding `estimates`.
    Outside their range, the nearest estimate is used.
    """
    all_mondays = sequence(
        array_min("series.day_no"), array_max("series.day_no"), lit(7)
    )

    def build_missing_week(day_no: Column) -> Column:
        return struct(day_no.alias("day_no"), lit(None).cast("bigint").alias("deaths"))

    filled_series = concat(
        "series",
        transform(array_except(all_mondays, "series.day_no"), build_missing_week),
    )
    thursday = col("day_no") + MONDAY_TO_THURSDAY
    past_estimate_count = size(
        F.filter("estimates", lambda estimate: estimate.day_no <= thursday)
    )
    weekly_rows = derive_once(
        regions.select(*REGION_KEY, "estimates", inline(filled_series)),
        past=past_estimate_count,
    )
    before = get("estimates", col("past") - 1)
    after = get("estimates", "past")
    weight = (thursday - before.day_no) / (after.day_no - before.day_no)
    persons = coalesce(
        before.persons + weight * (after.persons - before.persons),
        before.persons,
        after.persons,
    )
    panel = weekly_rows.select(
        *REGION_KEY,
        date_from_unix_date("day_no").alias("monday"),
        "deaths",
        persons.alias("persons")
    )
    return panel.withColumn(
        "rate", try_divide(float(RATE_MULTIPLIER) * col("deaths"), "persons")
    )


def exclusion_reason() -> Column:
    """Return why a regional figure is excluded from the panel (`no_name` or `no_such_week`), or null if included."""
    is_invalid_week = iso_monday(col("year"), col("week")).isNull()
    return when(col("reg_nm").isNull(), "no_name").when(is_invalid_week, "no_such_week")
