"""Baseline mortality models, fitted independently for each region."""

from datetime import date
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    sort_array,
    struct,
    unix_date,
    when,
)

from sheetpanel.functions.weeks import DAYS_PER_YEAR, iso_monday
from sheetpanel.keys import REGION_KEY
from sheetpanel.models.fitting import MIN_TRAIN_WEEKS, fit_per_region
from sheetpanel.operators.standing import with_week_start
from sheetpanel.presets import CURRENT_YEAR

# Quantiles of the standard normal distribution, at 97.5 and 99.5 percent.
Z_975 = 1.96
Z_995 = 2.58

MAX_ITERATIONS = 50


def compute_trimmed_means(counts: DataFrame, deviations: int = 3) -> DataFrame:
    """Compute each region's mean, iteratively trimming counts more than `deviations` standard deviations above it."""
    series = counts.groupBy(*REGION_KEY).agg(
        collect_list(struct("deaths")).alias("series")
    )
    schema = "rounds int, kept bigint, removed bigint, baseline double, max_kept bigint"
    return fit_per_region(
        series, partial(_trim_outliers, deviations), ["series"], schema
    )


def fit_seasonal_baselines(counts: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Return each count in `year` with its expected value and upper limit from a least-squares fit to prior years."""
    schema = (
        "week int, deaths bigint, train_weeks int, expected double, upper_limit double"
    )
    return fit_per_region(
        _get_series_with_min_history(counts, year),
        partial(_fit_least_squares, year),
        ["series"],
        schema,
    )


def compute_alarm_thresholds(figures: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Compute each region's alarm threshold (99.5% upper prediction limit) for every week of `year`.

    Fits a quasi-Poisson model with trend and seasonality to prior years. High outliers are
    downweighted and the model is refitted until convergence, so that past epidemics do not
    inflate the threshold. See Farrington et al. (1996) and Noufaily et al. (2013). Weeks with
    no count yet still get a threshold, with null `deaths` and `is_alarm`.

    Expects `figures` to have region names. Every region gets a row per week and a `status`. Thresholds are
    null for `closed` (no figures in `year` or the previous year) and `short_history`. For `no_convergence`
    they come from the last iteration and should be reviewed. Otherwise the status is `ok`.
    """
    schema = (
        "week int, deaths bigint, expected double, threshold double, dispersion double,"
        " train_weeks int, outbreak_weeks int, status string"
    )
    week_start = iso_monday(col("year"), col("week"))
    dated_figures = figures.filter(col("year") <= str(year)).withColumn(
        "day_no", unix_date(week_start)
    )
    observation = when(
        col("day_no").isNotNull() & (col("deaths") >= 0), struct("day_no", "deaths")
    )
    regions = dated_figures.groupBy(*REGION_KEY).agg(
        sort_array(collect_list(observation)).alias("series"),
        collect_set(struct(col("year").cast("int"))).alias("years"),
    )
    fitted = fit_per_region(
        regions, partial(_fit_thresholds, year), ["series", "years"], schema
    )
    return fitted.withColumn("is_alarm", col("deaths") > col("threshold"))


def _get_series_with_min_history(counts: DataFrame, year: int) -> DataFrame:
    """Collect the time series through `year` for regions with at least `MIN_TRAIN_WEEKS` counts in prior years."""
    series = sort_array(collect_list(struct("day_no", "deaths")))
    return (
        with_week_start(counts.filter(col("year") <= str(year)))
        .groupBy(*REGION_KEY)
        .agg(
            series.alias("series"),
            count_if(col("year") < str(year)).alias("past_weeks"),
        )
        .filter(col("past_weeks") >= MIN_TRAIN_WEEKS)
        .drop("past_weeks")
    )


def _trim_outliers(deviations: int, deaths: np.ndarray) -> list[tuple]:
    """Iteratively remove high outliers and summarize the remaining values.

    Only the largest values are removed, so the remainder is always a prefix of the sorted values.
    Integer arithmetic keeps the comparison exact.
    """
    values = sorted(deaths.tolist())
    prefix_sums = list(accumulate(values))
    prefix_squares = list(accumulate(value * value for value in values))
    num_kept, num_rounds = len(values), 0
    while True:
        size, total = num_kept, prefix_sums[num_kept - 1]
        squared_limit = deviations**2 * (
            size * prefix_squares[size - 1] - total * total
        )
        while (
            excess := size * values[num_kept - 1] - total
        ) > 0 and excess * excess > squared_limit:
            num_kept -= 1
        if num_kept == size:
            return [
                (
                    num_rounds,
                    num_kept,
                    len(values) - num_kept,
                    total / num_kept,
                    values[num_kept - 1],
                )
            ]
        num_rounds += 1


def _iso_mondays(year: int) -> np.ndarray:
    """Return the Monday of each ISO week in `year`, as days since the Unix epoch."""
    start, end = (
        (date.fromisocalendar(iso_year, 1, 1) - date(1970, 1, 1)).days
        for iso_year in (year, year + 1)
    )
    return np.arange(start, end, 7)


def _build_design_matrix(days: np.ndarray, year: int) -> np.ndarray:
    """Build the design matrix: intercept, years since the start of `year`, and annual and semiannual harmonics."""
    time = (days - (date(year, 1, 1) - date(1970, 1, 1)).days) / DAYS_PER_YEAR
    harmonics = (
        trig_fn(2 * np.pi * frequency * time)
        for frequency in (1, 2)
        for trig_fn in (np.sin, np.cos)
    )
    return np.column_stack([np.ones_like(time), time, *harmonics])


def _fit_least_squares(year: int, days: np.ndarray, deaths: np.ndarray) -> list[tuple]:
    first_monday = _iso_mondays(year)[0]
    design = _build_design_matrix(days, year)
    is_train = days < first_monday
    expected = (
        design @ np.linalg.lstsq(design[is_train], deaths[is_train], rcond=None)[0]
    )
    train_weeks = int(is_train.sum())
    margin = Z_975 * np.sqrt(
        ((deaths - expected)[is_train] ** 2).sum() / (train_weeks - design.shape[1])
    )
    predictions = zip(
        (days[~is_train] - first_monday) // 7 + 1,
        deaths[~is_train],
        expected[~is_train],
    )
    return [
        (week, count, train_weeks, value, value + margin)
        for week, count, value in predictions
    ]


def _fit_thresholds(
    year: int, days: np.ndarray, deaths: np.ndarray, years: np.ndarray
) -> list[tuple]:
    mondays = _iso_mondays(year)
    is_train = days < mondays[0]
    observed = dict(zip(days[~is_train].tolist(), deaths[~is_train].tolist()))
    train_weeks = int(is_train.sum())
    week_rows = [
        (week, observed.get(monday)) for week, monday in enumerate(mondays.tolist(), 1)
    ]
    is_closed = years.max() < year - 1
    if is_closed or train_weeks < MIN_TRAIN_WEEKS:
        return [
            (
                *row,
                None,
                None,
                None,
                train_weeks,
                None,
                "closed" if is_closed else "short_history",
            )
            for row in week_rows
        ]

    coefficients, covariance, dispersion, outbreak_weeks, converged = (
        _fit_robust_poisson(
            _build_design_matrix(days[is_train], year), deaths[is_train].astype(float)
        )
    )
    design = _build_design_matrix(mondays, year)
    expected = _poisson_mean(design, coefficients)
    # Counts are approximately normal after a 2/3 power transform.
    relative_variance = dispersion * (
        1 / expected + ((design @ covariance) * design).sum(axis=1)
    )
    thresholds = expected * (1 + 2 / 3 * Z_995 * np.sqrt(relative_variance)) ** 1.5
    diagnostics = (
        dispersion,
        train_weeks,
        outbreak_weeks,
        "ok" if converged else "no_convergence",
    )
    return [
        (*row, value, threshold, *diagnostics)
        for row, value, threshold in zip(week_rows, expected, thresholds)
    ]


def _poisson_mean(design: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Compute the Poisson mean, clipping the linear predictor so that a region with no deaths has a finite fit."""
    return np.exp(np.clip(design @ coefficients, -10, 50))


def _fit_robust_poisson(
    design: np.ndarray, deaths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float, int, bool]:
    """Fit a quasi-Poisson regression that downweights high outliers.

    Each iteration runs one step of iteratively reweighted least squares, then updates the outlier weights.
    Returns the coefficients, their unscaled covariance, the dispersion, the number of downweighted weeks,
    and whether the fit converged.
    """
    num_samples, num_features = design.shape
    weights = np.ones(num_samples)
    mean = (deaths + deaths.mean()) / 2 + 0.1
    for _ in range(MAX_ITERATIONS):
        weighted_design_t = design.T * (weights * mean)
        covariance = np.linalg.pinv(weighted_design_t @ design, hermitian=True)
        coefficients = covariance @ (
            weighted_design_t @ (np.log(mean) + deaths / mean - 1)
        )
        prev_mean = mean
        mean = _poisson_mean(design, coefficients)
        dispersion = max(
            (weights * (deaths - mean) ** 2 / mean).sum()
            / (num_samples - num_features),
            1.0,
        )
        leverage = np.minimum(
            ((design @ covariance) * weighted_design_t.T).sum(axis=1), 0.99
        )
        anscombe = 1.5 * (deaths ** (2 / 3) - mean ** (2 / 3)) / mean ** (1 / 6)
        residuals = anscombe / np.sqrt(dispersion * (1 - leverage))
        weights = np.where(residuals > Z_995, residuals, 1.0) ** -2
        weights *= num_samples / weights.sum()
        if converged := np.abs(mean / prev_mean - 1).max() < 1e-5:
            break
    return (
        coefficients,
        covariance,
        dispersion,
        int((residuals > Z_995).sum()),
        converged,
    )
