"""Imputation of suppressed counts as region factor times week factor, using iterative proportional fitting."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from sheetpanel.functions.aggregates import sum_or_zero, strict_sum
from sheetpanel.keys import PUBLISHER_WEEK_KEY, PUBLISHER_YEAR_KEY, REGION_FIGURE_KEY
from sheetpanel.operators.columns import derive_once
from sheetpanel.operators.groups import broadcast_if_small, split_by_group_size
from sheetpanel.operators.reshape import union_allow_missing_columns
from sheetpanel.operators.standing import get_latest_region_counts
from sheetpanel.session import materialize

ESTIMATES_SCHEMA = (
    "publisher_id bigint, reg_nm string, year string, week int, estimate double"
)

MESSAGES_PER_TASK = 1_000_000


def impute_suppressed_counts(
    region_counts: DataFrame,
    iterations: int = 10,
    messages_per_task: int = MESSAGES_PER_TASK,
) -> DataFrame:
    """Return an `estimate` for each figure whose latest version has null `deaths`.

    The estimate is null if the figure's region or week has no known counts.

    Factors are fitted per publisher and year. Week factors are initialized to 1, and each iteration
    scales first the regions and then the weeks to their known totals. A publisher-year with at most
    `messages_per_task` messages is fitted in a single task; larger ones use distributed joins.
    """
    small_groups, large_groups = split_by_group_size(
        region_counts, PUBLISHER_YEAR_KEY, messages_per_task
    )
    publisher_years = get_latest_region_counts(small_groups).groupBy(
        *PUBLISHER_YEAR_KEY
    )
    estimates = publisher_years.applyInArrow(
        lambda figures: _fit_in_task(iterations, figures), ESTIMATES_SCHEMA
    )
    if large_groups is not None:
        estimates = estimates.unionByName(
            _fit_by_joins(iterations, get_latest_region_counts(large_groups))
        )
    return estimates


def compute_imputed_totals(figures: DataFrame, estimates: DataFrame) -> DataFrame:
    """Compute each publisher's weekly `deaths` as the sum of its known and imputed counts.

    Includes all of the latest `figures`, even those with a null region name or week. The total is null if
    any suppressed count has no estimate, such as in an unpublished week or for an unnamed region.
    """
    is_suppressed = col("deaths").isNull()
    estimated_deaths = when(
        bool_or(is_suppressed), strict_sum("estimate", is_suppressed)
    ).otherwise(0.0)
    return (
        union_allow_missing_columns(
            figures.filter(~is_suppressed | isnull("reg_nm") | isnull("week")),
            estimates,
        )
        .groupBy(*PUBLISHER_WEEK_KEY)
        .agg(
            count("*").alias("figures"),
            count_if(is_suppressed).alias("missing_figures"),
            sum_or_zero("deaths").alias("known_deaths"),
            estimated_deaths.alias("estimated_deaths"),
        )
        .withColumn("deaths", col("known_deaths") + col("estimated_deaths"))
    )


def _fit_in_task(iterations: int, figures: pa.Table) -> pa.Table:
    region_idx, week_idx = (
        figures[column].combine_chunks().dictionary_encode().indices.to_numpy()
        for column in ("reg_nm", "week")
    )
    is_known = figures["deaths"].is_valid().to_numpy()
    deaths = figures["deaths"].fill_null(0).to_numpy()

    def compute_factors(group_idx: np.ndarray, other_factors: np.ndarray) -> np.ndarray:
        totals = np.bincount(group_idx, deaths)
        divisors = np.bincount(group_idx, other_factors * is_known)
        return np.divide(
            totals, divisors, out=np.zeros_like(totals), where=divisors != 0
        )[group_idx]

    region_factors = week_factors = np.ones(len(figures))
    for _ in range(iterations):
        region_factors = compute_factors(region_idx, week_factors)
        week_factors = compute_factors(week_idx, region_factors)
    can_impute = (np.bincount(region_idx, is_known)[region_idx] > 0) & (
        np.bincount(week_idx, is_known)[week_idx] > 0
    )
    estimates = pa.array(region_factors * week_factors, mask=~can_impute)
    return (
        figures.select(REGION_FIGURE_KEY)
        .append_column("estimate", estimates)
        .filter(~is_known)
    )


def _fit_by_joins(iterations: int, figures: DataFrame) -> DataFrame:
    """Fit the factors with joins. Each iteration scans the regions in place and shuffles only partial sums per week."""
    is_known = col("deaths").isNotNull()
    regions = materialize(
        figures.groupBy(*PUBLISHER_YEAR_KEY, "reg_nm").agg(
            F.sum("deaths").alias("total"),
            collect_list(when(is_known, struct("week", "deaths"))).alias("known"),
            collect_list(when(~is_known, col("week"))).alias("suppressed"),
        )
    )
    region_factors = regions.withColumn(
        "region_factor", _safe_divide(col("total"), size("known"))
    )
    divisor = aggregate(
        "known.week", lit(0.0), lambda acc, week: acc + col("week_factors")[week]
    )
    for _ in range(iterations - 1):
        joined = regions.join(
            _compute_week_factors(region_factors), PUBLISHER_YEAR_KEY, "left"
        )
        region_factors = derive_once(
            joined, region_factor=_safe_divide(col("total"), divisor)
        ).drop("week_factors")
    return (
        region_factors.join(
            _compute_week_factors(region_factors), PUBLISHER_YEAR_KEY, "left"
        )
        .withColumn("week", explode("suppressed"))
        .withColumn(
            "estimate", col("region_factor") * try_element_at("week_factors", "week")
        )
        .select(*REGION_FIGURE_KEY, "estimate")
    )


def _compute_week_factors(region_factors: DataFrame) -> DataFrame:
    """Compute a week-to-factor map for each publisher and year."""
    return broadcast_if_small(
        region_factors.select(*PUBLISHER_YEAR_KEY, "region_factor", inline("known"))
        .groupBy(*PUBLISHER_YEAR_KEY, "week")
        .agg(_safe_divide(F.sum("deaths"), F.sum("region_factor")).alias("factor"))
        .groupBy(*PUBLISHER_YEAR_KEY)
        .agg(
            map_from_entries(collect_list(struct("week", "factor"))).alias(
                "week_factors"
            )
        )
    )


def _safe_divide(total: Column, divisor: Column) -> Column:
    """Divide `total` by `divisor`. A null total returns null; otherwise a zero or null divisor returns 0."""
    return when(total.isNotNull(), zeroifnull(try_divide(total, divisor)))
