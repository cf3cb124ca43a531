"""Tests for regional count models against brute-force reference implementations or held-out years."""

import math
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from statistics import pvariance

import numpy as np
import pytest

from sheetpanel.models.imputation import impute_suppressed_counts
from sheetpanel.plans import excess
from sheetpanel.plans.series import completed_weekly_totals, impute_suppressed
from sheetpanel.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.samples import (
    make_message,
    read_rows,
    read_region_series,
    get_latest_deaths,
    write_tables,
)


def test_trimmed_baseline_matches_reference(spark, data_dir):
    expected = []
    for region, series in read_region_series(data_dir).items():
        inliers, passes = [Fraction(deaths) for deaths in series.values()], 0
        while True:
            mean, variance = sum(inliers) / len(inliers), pvariance(inliers)
            remaining = [
                deaths
                for deaths in inliers
                if deaths <= mean or (deaths - mean) ** 2 <= 9 * variance
            ]
            if remaining == inliers:
                break
            inliers, passes = remaining, passes + 1
        expected.append(
            (
                *region,
                passes,
                len(inliers),
                len(series) - len(inliers),
                float(mean),
                int(max(inliers)),
            )
        )
    assert_same_rows(excess.trimmed_baseline(spark, data_dir), expected)


def test_trimmed_baseline_keeps_count_exactly_three_stddevs_above_mean(spark, tmp_path):
    messages = [
        make_message(week, 10**17 + (week == 1), week=week) for week in range(1, 11)
    ]
    baseline_df = excess.trimmed_baseline(
        spark, write_tables(tmp_path, region_counts=messages)
    )
    assert_same_rows(baseline_df.select("removed", "max_kept"), [(0, 10**17 + 1)])


def test_seasonal_model_solves_normal_equations(spark, data_dir):
    def build_features(year, week):
        time = (date.fromisocalendar(year, week, 1) - date(2020, 1, 1)).days / 365.25
        angle = 2 * math.pi * time
        return [
            1,
            time,
            math.sin(angle),
            math.cos(angle),
            math.sin(2 * angle),
            math.cos(2 * angle),
        ]

    expected = []
    for region, series in read_region_series(data_dir).items():
        valid_weeks = [
            (year, week)
            for year, week in series
            if 1 <= week <= date(year, 12, 28).isocalendar().week
        ]
        train_weeks = [key for key in valid_weeks if key[0] < 2020]
        if len(train_weeks) < 104:
            continue
        design = np.array([build_features(*key) for key in train_weeks])
        deaths = np.array([series[key] for key in train_weeks])
        coefficients = np.linalg.solve(design.T @ design, design.T @ deaths)
        margin = 1.96 * math.sqrt(
            ((deaths - design @ coefficients) ** 2).sum() / (len(train_weeks) - 6)
        )
        for week in (week for year, week in valid_weeks if year == 2020):
            prediction = float(coefficients @ build_features(2020, week))
            expected.append(
                (
                    *region,
                    week,
                    series[2020, week],
                    len(train_weeks),
                    prediction,
                    prediction + margin,
                )
            )
    assert_same_rows(
        excess.seasonal_baseline_model(spark, data_dir), expected, tolerance=1e-7
    )


def compute_proportional_estimates(data_dir) -> list[tuple]:
    latest_counts = get_latest_deaths(read_rows(data_dir, "region_counts"))
    observed = {
        key: deaths for key, deaths in latest_counts.items() if deaths is not None
    }

    def region_key(key):
        return key[:3]

    def week_key(key):
        return key[0], *key[2:]

    def fit_factors(key_fn, other_key_fn, other_factors):
        totals, divisors = Counter(), Counter()
        for key, deaths in observed.items():
            totals[key_fn(key)] += deaths
            divisors[key_fn(key)] += other_factors[other_key_fn(key)]
        return {
            group: totals[group] / divisors[group] if divisors[group] else 0.0
            for group in totals
        }

    week_factors = {week_key(key): 1 for key in observed}
    for _ in range(10):
        region_factors = fit_factors(region_key, week_key, week_factors)
        week_factors = fit_factors(week_key, region_key, region_factors)
    return [
        (
            *key,
            (
                region_factors[region_key(key)] * week_factors[week_key(key)]
                if region_key(key) in region_factors and week_key(key) in week_factors
                else None
            ),
        )
        for key in latest_counts.keys() - observed.keys()
    ]


def test_imputation_matches_reference(spark, data_dir):
    assert_same_rows(
        impute_suppressed(spark, data_dir), compute_proportional_estimates(data_dir)
    )


@pytest.mark.parametrize("messages_per_task", [0, 200, 10**6])
def test_join_based_and_single_task_imputation_match(
    spark, messy_dir, tmp_path, messages_per_task
):
    non_imputable_messages = [
        make_message(1, None, reg_nm="Unknown"),
        make_message(2, None, reg_nm="", week=99),
        make_message(3, None, year="1999"),
    ]
    data_dir = write_tables(
        tmp_path,
        region_counts=read_rows(messy_dir, "region_counts") + non_imputable_messages,
    )
    estimates_df = impute_suppressed_counts(
        read_table(spark, data_dir, "region_counts"),
        messages_per_task=messages_per_task,
    )
    assert_same_rows(estimates_df, compute_proportional_estimates(data_dir))


def test_completed_totals_match_reference(spark, data_dir):
    estimates = {row[:4]: row[4] for row in compute_proportional_estimates(data_dir)}
    counts_by_week = defaultdict(dict)
    for row in sorted(
        read_rows(data_dir, "region_counts"),
        key=lambda row: (row["issued_at"], row["count_id"]),
    ):
        key = row["publisher_id"], row["reg_nm"], row["year"], row["week"]
        counts_by_week[key[0], *key[2:]][key] = row["deaths"]
    expected = []
    for week_key, counts in counts_by_week.items():
        observed_total = sum(filter(None, counts.values()))
        imputed = [
            estimates.get(key) for key, deaths in counts.items() if deaths is None
        ]
        totals = (
            (None, None)
            if None in imputed
            else (math.fsum(imputed), observed_total + math.fsum(imputed))
        )
        expected.append((*week_key, len(counts), len(imputed), observed_total, *totals))
    assert_same_rows(completed_weekly_totals(spark, data_dir), expected)


def test_past_outbreaks_do_not_reduce_alarm_sensitivity(spark, tmp_path):
    rng, messages = np.random.default_rng(10), []
    for region in range(60):
        for year, week in (
            (year, week) for year in range(2015, 2021) for week in range(1, 53)
        ):
            mean = 200 * (1 + 0.2 * math.cos(week / 52 * 2 * math.pi))
            outbreak_factor = (
                {2017: 4, 2018: 3, 2020: 1.6}.get(year, 1) if 10 <= week <= 14 else 1
            )
            deaths = int(rng.poisson(rng.gamma(mean * outbreak_factor, 1)))
            messages.append(
                make_message(
                    len(messages), deaths, reg_nm=str(region), year=str(year), week=week
                )
            )
    result_pdf = excess.outbreak_thresholds(
        spark, write_tables(tmp_path, region_counts=messages)
    ).toPandas()
    in_outbreak = result_pdf.week.between(10, 14)
    is_unreported = result_pdf.week == 53
    assert result_pdf.is_alarm[in_outbreak].mean() > 0.95
    assert result_pdf.is_alarm[~in_outbreak & ~is_unreported].mean() < 0.02
    assert is_unreported.sum() == result_pdf.is_alarm.isna().sum() == 60
    assert result_pdf.outbreak_weeks.min() >= 10
    assert result_pdf.dispersion.median() == pytest.approx(2, rel=0.2)


def test_every_region_has_finite_thresholds_or_failure_status(spark, data_dir):
    result_pdf = excess.outbreak_thresholds(spark, data_dir).toPandas()
    regions = {
        key[:2]
        for key in get_latest_deaths(read_rows(data_dir, "region_counts"))
        if key[2] <= "2020"
    }
    assert result_pdf.groupby(
        ["publisher_id", "reg_nm"]
    ).size().to_dict() == dict.fromkeys(regions, 53)
    fitted_pdf = result_pdf[result_pdf.status.isin(["ok", "no_convergence"])]
    assert (
        len(fitted_pdf)
        and np.isfinite(fitted_pdf.threshold).all()
        and (fitted_pdf.threshold > fitted_pdf.expected).all()
    )
    assert result_pdf.drop(fitted_pdf.index).threshold.isna().all()


@pytest.mark.parametrize(("iterations", "outcome"), [(50, "ok"), (1, "no_convergence")])
def test_outbreak_thresholds_report_fit_status(
    spark, tmp_path, monkeypatch, iterations, outcome
):
    monkeypatch.setattr("sheetpanel.models.baselines.MAX_ITERATIONS", iterations)
    region_years = {
        "Old": range(2015, 2019),
        "New": range(2019, 2021),
        "Late": range(2017, 2020),
    }
    keys = [
        (region, str(year), week)
        for region in region_years
        for year in region_years[region]
        for week in range(1, 53)
    ]
    messages = [
        make_message(i, 50 + i % 7, reg_nm=region, year=year, week=week)
        for i, (region, year, week) in enumerate(keys)
    ]
    result_df = excess.outbreak_thresholds(
        spark, write_tables(tmp_path, region_counts=[*messages, make_message(-1, None)])
    )
    expected = [
        ("Old", "closed"),
        ("New", "short_history"),
        ("North", "short_history"),
        ("Late", outcome),
    ]
    assert_same_rows(result_df.select("reg_nm", "status").distinct(), expected)


def test_forecasts_cover_regions_with_enough_history(spark, data_dir):
    expected = [
        (*region, week, series.get((2019, week)), series.get((2018, week)))
        for region, series in read_region_series(data_dir).items()
        if sum(year < 2019 for year, _ in series) >= 104
        and any(year == 2018 for year, _ in series)
        for week in range(1, 53)
    ]
    rows = collect_rows(excess.forecast_weekly_deaths(spark, data_dir))
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(0 <= row[-1] < math.inf for row in rows)


def test_forecasts_outperform_seasonal_naive_baseline(spark, sample_dir):
    result_pdf = excess.forecast_weekly_deaths(spark, sample_dir).dropna().toPandas()
    error_reduction = (result_pdf.last_year - result_pdf.actual).abs() - (
        result_pdf.forecast - result_pdf.actual
    ).abs()
    assert (
        error_reduction.groupby([result_pdf.publisher_id, result_pdf.reg_nm]).sum() > 0
    ).mean() > 0.9


def test_forecasts_have_no_data_leakage_from_target_year(spark, messy_dir, tmp_path):
    train_rows = [
        row for row in read_rows(messy_dir, "region_counts") if row["year"] < "2019"
    ]
    train_only_forecast_df = excess.forecast_weekly_deaths(
        spark, write_tables(tmp_path, region_counts=train_rows)
    )
    assert_same_rows(
        train_only_forecast_df.drop("actual"),
        excess.forecast_weekly_deaths(spark, messy_dir).drop("actual"),
    )
