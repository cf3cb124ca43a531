"""Year-ahead forecasts of weekly counts: a region's linear trend times its publisher's seasonal factors."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    sort_array,
    struct,
    try_divide,
    when,
)

from sheetpanel.keys import REGION_KEY
from sheetpanel.models.fitting import MIN_TRAIN_WEEKS, fit_per_region
from sheetpanel.operators.groups import null_safe_join
from sheetpanel.session import materialize

FORECAST_WEEKS = 52
TREND_YEARS = 5

# Prior weight, in deaths, for shrinking each publisher's seasonal factors toward the pooled factors.
PRIOR_DEATHS = 2000


def forecast_year_ahead(counts: DataFrame, year: int) -> DataFrame:
    """Forecast weeks 1 to 52 of `year` from prior years, returning `forecast`, `actual` and `last_year`.

    Only includes regions with at least two years' worth of counts, some of them in the previous year.
    """
    year_no = col("year").cast("int")
    past_deaths = when(year_no < year, col("deaths"))
    regions = materialize(
        counts.filter(col("year") <= str(year))
        .groupBy(*REGION_KEY)
        .agg(
            sort_array(
                collect_list(struct(year_no.alias("year_no"), "week", "deaths"))
            ).alias("series"),
            # Cast to decimal so that summing the levels is order-independent and forecasts are deterministic.
            avg(past_deaths).cast("decimal(25, 6)").alias("level"),
            (
                (count(past_deaths) >= MIN_TRAIN_WEEKS) & bool_or(year_no == year - 1)
            ).alias("has_history"),
        )
        .filter("has_history")
    )
    seasonal_factors = _compute_seasonal_factors(
        regions.select("*", inline("series")).filter(col("year_no") < year)
    )
    regions_with_factors = null_safe_join(
        regions, seasonal_factors, ["publisher_id"], "left"
    )
    return fit_per_region(
        regions_with_factors.select(
            *REGION_KEY, "series", coalesce("seasons", array()).alias("seasons")
        ),
        partial(_forecast, year),
        ["series", "seasons"],
        "week int, actual bigint, last_year bigint, forecast double",
    )


def _compute_seasonal_factors(history: DataFrame) -> DataFrame:
    """Compute `seasons` per publisher: weekly ratios of deaths to region means, shrunk toward the pooled ratios."""
    weekly_totals = materialize(
        history.filter(col("week").between(1, FORECAST_WEEKS))
        .groupBy("publisher_id", "week")
        .agg(
            F.sum("deaths").alias("observed"),
            F.sum("level").cast("double").alias("expected"),
        )
    )
    pooled = weekly_totals.groupBy("week").agg(
        try_divide(F.sum("observed"), F.sum("expected")).alias("pooled")
    )
    factor = try_divide(
        col("observed") + PRIOR_DEATHS * col("pooled"), col("expected") + PRIOR_DEATHS
    )
    # Safe to broadcast: `pooled` has at most `FORECAST_WEEKS` rows.
    return (
        weekly_totals.join(broadcast(pooled), "week")
        .filter(factor > 0)
        .groupBy("publisher_id")
        .agg(collect_list(struct("week", factor.alias("factor"))).alias("seasons"))
    )


def _forecast(
    year: int,
    years: np.ndarray,
    weeks: np.ndarray,
    deaths: np.ndarray,
    factor_weeks: np.ndarray,
    factors: np.ndarray,
) -> list[tuple]:
    seasonality = np.ones(FORECAST_WEEKS + 1)
    seasonality[factor_weeks] = factors
    is_recent = (years >= year - TREND_YEARS) & (years < year)
    week_no = np.clip(weeks[is_recent], 1, FORECAST_WEEKS)
    intercept, slope = _fit_trend(
        years[is_recent] - year + week_no / FORECAST_WEEKS,
        deaths[is_recent] / seasonality[week_no],
    )
    forecasts = np.maximum(
        (intercept + slope * np.arange(FORECAST_WEEKS + 1) / FORECAST_WEEKS)
        * seasonality,
        0,
    )
    actual, last_year = (
        dict(zip(weeks[years == year_no], deaths[years == year_no]))
        for year_no in (year, year - 1)
    )
    return [
        (week, actual.get(week), last_year.get(week), forecasts[week])
        for week in range(1, FORECAST_WEEKS + 1)
    ]


def _fit_trend(times: np.ndarray, values: np.ndarray) -> tuple[float, float]:
    """Fit a least-squares line, shrinking the slope toward 0 as the signal-to-noise ratio decreases."""
    x_centered = times - times.mean()
    y_centered = values - values.mean()
    slope = 0.0
    if x_centered @ x_centered > 1e-9 and x_centered @ y_centered:
        slope = (x_centered @ y_centered) / (x_centered @ x_centered)
        signal = slope**2 * (x_centered @ x_centered)
        noise = np.var(y_centered - slope * x_centered)
        slope *= signal / (signal + noise)
    return values.mean() - slope * times.mean(), slope
