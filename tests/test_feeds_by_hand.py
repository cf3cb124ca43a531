"""Test feed jobs on small synthetic inputs with hand-computed expected results."""

from datetime import date

from tests.compare import assert_same_rows
from tests.samples import make_message


def counts(*records: tuple) -> list[dict]:
    """Build region feed messages from (name, year, week, deaths[, reg_id]) tuples, with increasing `issued_at`."""
    return [
        make_message(
            count_id,
            deaths,
            reg_nm=name,
            year=str(year),
            week=week,
            reg_id=next(iter(reg_id), None),
        )
        for count_id, (name, year, week, deaths, *reg_id) in enumerate(records)
    ]


def ages(*records: tuple) -> list[dict]:
    """Build age feed messages from (age, gender, year, week, deaths) tuples."""
    return [
        make_message(
            count_id, deaths, age=age, gender=gender, year=str(year), week=week
        )
        for count_id, (age, gender, year, week, deaths) in enumerate(records)
    ]


ID_COUNTS = counts(
    ("A", 2020, 1, 1, "A1"),
    ("A", 2020, 1, 1, None),
    (None, 2020, 1, 1, "N"),
    ("A", 2015, 53, 1, "old"),
    ("a", 2019, 1, 1, "old"),
    (None, 2019, None, None),
) + [make_message(6, 1, publisher_id=2, reg_nm="A", year="2019", reg_id="own")]


def test_backfill_assigns_all_current_ids_by_exact_name_match(run):
    backfilled_df = run("backfill_ids", region_counts=ID_COUNTS * 2).select(
        "count_id", "reg_id"
    )
    assert_same_rows(
        backfilled_df,
        [
            (0, "A1"),
            (1, None),
            (2, "N"),
            (3, "A1"),
            (3, None),
            (4, None),
            (5, "N"),
            (6, None),
        ],
    )


def test_dimension_uses_latest_year_per_publisher(run):
    expected = [
        (1, "A", "A1", "2020", 2),
        (1, "A", None, "2020", 2),
        (1, None, "N", "2020", 1),
        (2, "A", "own", "2019", 1),
    ]
    assert_same_rows(run("distinct_dimension", region_counts=ID_COUNTS * 2), expected)


def test_label_drift_compares_only_consecutive_years(run):
    messages = counts(
        ("A", 2016, 1, 1),
        ("B", 2018, 1, 1),
        ("B", 2019, 1, 1),
        ("C", 2019, 1, None),
        (None, 2020, 1, 1),
    )
    drift_df = run(
        "label_drift",
        region_counts=messages,
        age_counts=ages(("85+", "Men", 2019, 1, 1), ("90+", "Men", 2020, 1, 1)),
    )
    expected = [
        ("reg_nm", 1, "2019", "C", "added"),
        ("age", 1, "2020", "85+", "removed"),
        ("age", 1, "2020", "90+", "added"),
    ]
    assert_same_rows(drift_df, expected)


def test_year_pivot_aligns_on_week_number(run):
    pivot_df = run(
        "years_side_by_side",
        region_counts=counts(("A", 2015, 53, 1), ("A", 2015, 53, 7), ("A", 2009, 2, 9)),
    )
    assert_same_rows(
        pivot_df, [(1, "A", 53, *[None] * 5, 7, *[None] * 5), (1, "A", 2, *[None] * 11)]
    )


def test_null_count_propagates_to_all_rollup_levels(run):
    totals_df = run(
        "annual_totals",
        region_counts=counts(
            ("A", 2019, 1, 3), ("A", 2019, None, 4), (None, 2019, 1, None)
        ),
    )
    rollup_groups = [
        ("publisher", "2019", 1, None),
        ("year", "2019", None, None),
        ("all", None, None, None),
    ]
    region_rows = [
        ("region", "2019", 1, "A", 2, 0, 7, 7),
        ("region", "2019", 1, None, 1, 1, 0, None),
    ]
    assert_same_rows(
        totals_df, region_rows + [(*group, 3, 1, 7, None) for group in rollup_groups]
    )


def test_empty_feed_returns_grand_total_rows(run):
    assert_same_rows(
        run("annual_totals", region_counts=[]), [("all", None, None, None, 0, 0, 0, 0)]
    )
    assert_same_rows(run("approx_feed_coverage", region_counts=[]), [("all", 0, 0, 0)])


def test_completed_totals_include_null_region_names(run):
    reported = (
        ("A", 2020, 1, 10),
        ("A", 2020, 2, 10),
        ("B", 2020, 1, 30),
        (None, 2020, 2, 5),
    )
    totals_df = run(
        "completed_weekly_totals",
        region_counts=counts(*reported, ("B", 2020, 2, None), (None, 2020, 1, None)),
    )
    assert_same_rows(
        totals_df,
        [(1, "2020", 1, 3, 1, 40, None, None), (1, "2020", 2, 3, 1, 15, 30.0, 45.0)],
    )


def test_week_53_is_prorated_between_december_and_january(run):
    monthly_df = run(
        "monthly_deaths",
        region_counts=counts(
            *(("A", 2016, week, 7) for week in (1, 2, 3, 4, 53)), ("A", 2015, 53, 70)
        ),
    )
    assert_same_rows(
        monthly_df,
        [
            (1, "A", date(2015, 12, 1), 4, 40.0, False),
            (1, "A", date(2016, 1, 1), 31, 58.0, True),
        ],
    )


def test_moving_average_spans_year_boundary_and_skips_gaps(run):
    series = counts(*(("A", 2015, week, 1) for week in range(2, 54)), ("A", 2016, 2, 9))
    moving_avg_df = run("moving_average", region_counts=series).filter(
        "monday >= '2015-12-21'"
    )
    expected = [
        (date(2015, 12, 21), 1, 1.0, None),
        (date(2015, 12, 28), 1, 3.0, 52),
        (date(2016, 1, 11), 9, 5.0, None),
    ]
    assert_same_rows(moving_avg_df.drop("publisher_id", "reg_nm"), expected)


def test_gap_includes_week_53_only_in_53_week_years(run):
    series = counts(
        ("A", 2015, 52, 1),
        ("A", 2016, 1, None),
        ("A", 2016, 2, 1),
        ("B", 2016, 52, 1),
        ("B", 2017, 1, 1),
    )
    assert_same_rows(
        run("missing_week_runs", region_counts=series),
        [(1, "A", date(2015, 12, 28), date(2016, 1, 4), 2)],
    )


def test_outlier_must_exceed_twice_the_median_plus_ten(run):
    neighbours = [(2015, 51, 1), (2015, 52, 4), (2016, 1, 6), (2016, 4, 9)]
    series = counts(
        *(
            (name, *row)
            for name, peak in (("A", 21), ("B", 20))
            for row in [*neighbours, (2015, 53, peak)]
        )
    )
    assert_same_rows(
        run("outlier_counts", region_counts=series), [(1, "A", "2015", 53, 21, 4, 5.0)]
    )


def test_excess_uses_only_baseline_years_with_non_null_counts(run):
    history = (
        ("A", 2014, 1, 99),
        ("A", 2015, 1, 10),
        ("A", 2018, 1, None),
        ("A", 2019, 1, 30),
        ("A", 2015, 53, 0),
    )
    excess_df = run(
        "excess_by_region",
        region_counts=counts(
            *history, ("A", 2020, 1, 15), ("A", 2020, 2, 5), ("A", 2020, 53, 2)
        ),
    )
    expected = [
        (1, 15, 2, 20.0, -5.0, -25.0),
        (2, 5, 0, None, None, None),
        (53, 2, 1, 0.0, 2.0, None),
    ]
    assert_same_rows(excess_df.drop("publisher_id", "reg_nm"), expected)


def test_lineage_excess_omits_weeks_with_suppressed_counts(run):
    baseline = [(name, 2019, week, 100, "same id") for name in "AB" for week in (1, 2)]
    current = (
        ("A", 2020, 1, None),
        ("B", 2020, 1, 100),
        ("A", 2020, 2, 100),
        ("B", 2020, 2, 150),
    )
    assert_same_rows(
        run("excess_by_lineage", region_counts=counts(*baseline, *current)),
        [(1, "B", 2, 250, 1, 200.0, 50.0, 25.0)],
    )


def test_cumulative_excess_excludes_regions_without_baseline(run):
    baseline = (
        ("A", 2017, 1, 1),
        ("A", 2018, 1, 1),
        ("A", 2019, 1, 2),
        ("A", 2019, 3, 10),
    )
    cumulative_df = run(
        "cumulative_excess",
        region_counts=counts(
            *baseline, ("A", 2020, 1, 5), ("B", 2020, 1, 50), ("A", 2020, 3, 4)
        ),
    )
    assert_same_rows(
        cumulative_df, [(1, 1, 1, 5, 5, 4 / 3, 3.67), (1, 3, 1, 4, 9, 34 / 3, -2.33)]
    )


def test_region_ranking_breaks_ties_by_name(run):
    weekly_deaths = {
        "a": (3, 6),
        "B": (7, 14),
        "C": (1, 5),
        "D": (5, 5),
        "None before": (0, 9),
    }
    series = [
        (name, year, week, weekly_deaths[name][year == 2020])
        for name in weekly_deaths
        for year in range(2015, 2021)
        for week in (4, 2)
    ]
    expected = [
        (1, 1, "C", 10, 2.0, 5.0, 2),
        (1, 2, "B", 28, 14.0, 2.0, 2),
        (1, 3, "a", 12, 6.0, 2.0, 2),
    ]
    assert_same_rows(
        run("hardest_hit_regions", region_counts=counts(*series)), expected
    )


def test_excess_spell_spans_year_boundary_unless_week_53_is_a_gap(run):
    def make_year_end_rows(name: str, year: int, deaths: list[int]) -> list[tuple]:
        return [
            (name, *year_week, count)
            for year_week, count in zip([(year, 51), (year, 52), (year + 1, 1)], deaths)
        ]

    baseline = [
        row
        for name in "AB"
        for year in (2012, 2013, 2014)
        for row in make_year_end_rows(name, year, [5, 5, 5])
    ]
    spells_df = run(
        "excess_spells",
        region_counts=counts(
            *baseline,
            *make_year_end_rows("A", 2016, [6, 8, 8]),
            *make_year_end_rows("B", 2015, [9, 9, 9])
        ),
    )
    assert_same_rows(
        spells_df, [(1, "A", date(2016, 12, 19), 3, 22, date(2016, 12, 26))]
    )


def test_region_leading_by_one_week_has_perfect_correlation_at_lag_one(run):
    curves = {"A": [1, 3, 2, 2], "B": [2, 2, 6, 4]}
    series = counts(
        *(
            (name, 2020, week, deaths)
            for name in curves
            for week, deaths in enumerate(curves[name], 1)
        )
    )
    correlations_df = (
        run("region_lead_lag", region_counts=series)
        .filter("reg_nm = 'A'")
        .select("lag_weeks", "pairs", "correlation")
    )
    assert_same_rows(correlations_df, [(-1, 3, -0.5), (0, 4, 0.0), (1, 3, 1.0)])


def test_gender_ratio_uses_only_weeks_with_both_genders(run):
    previous = (
        ("85+", "Men", 2019, 1, 2),
        ("85+", "Women", 2019, 1, 4),
        ("85+", "Men", 2019, 2, 50),
    )
    current = (
        ("85-89", "Men", 2020, 1, 1),
        ("90+", "Men", 2020, 1, 2),
        ("90+", "Women", 2020, 1, 0),
    )
    expected = [
        (1, "85<", "2019", 1, 2, 4, 0.5, None),
        (1, "85<", "2020", 1, 3, 0, None, 0.5),
    ]
    assert_same_rows(
        run("gender_ratio", age_counts=ages(*previous, *current)), expected
    )


def test_age_shares_pool_baseline_years(run):
    baseline = (
        ("85+", "Men", 2015, 1, 1),
        ("85+", None, 2019, 1, 2),
        ("01-14", "Men", 2019, 1, 2),
    )
    current = (
        ("90+", "Men", 2020, 1, 3),
        ("<1", "Women", 2020, 1, 1),
        ("95+", "Men", 2020, 1, 9),
        ("<1", "Men", 2020, 53, 0),
    )
    expected = [
        (1, 1, "85<", 3, 0.75, 0.6),
        (1, 1, "<1", 1, 0.25, 0.0),
        (1, 53, "<1", 0, None, None),
    ]
    assert_same_rows(
        run("age_share_shift", age_counts=ages(*baseline, *current)), expected
    )
