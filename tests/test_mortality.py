"""Tests for death rates, life tables and the weekly panel, using synthetic data with hand-computed results."""

import math
import re
from datetime import date

import pytest

from sheetpanel.plans.mortality import mortality_panel
from tests.compare import assert_same_rows
from tests.interruptions import stopped_before_commit
from tests.samples import BASE_TIMESTAMP, make_message, write_tables

AGE_BAND_LABELS = ["<1", "10-14", "15-44", "45-64", "65-74", "75-84", "90+"]

# This population gives 364,000 person-years of exposure over 52 weeks.
POPULATION = 365_250


def make_yearly_rows(
    year: int,
    counts: list,
    region: str = "North",
    gender: str | None = "Men",
    issue: int = 0,
) -> list[tuple]:
    """Build one row per age band for the yearly deaths or population table."""
    return [
        (issue, 1, region, age, gender, str(year), count, BASE_TIMESTAMP)
        for age, count in zip(AGE_BAND_LABELS, counts)
    ]


def test_rates_use_standard_population_weights_and_are_null_for_invalid_inputs(run):
    deaths = (
        make_yearly_rows(2019, [9] * 7)
        + make_yearly_rows(2019, [0] * 6 + [3640], issue=1)
        + make_yearly_rows(2020, [154, -1])
    )
    rates_df = run(
        "standardized_death_rates",
        region_age_deaths=deaths,
        population=make_yearly_rows(2019, [POPULATION] * 7)
        + make_yearly_rows(2020, [POPULATION]),
    )
    expected = [
        ("2019", "<1", 0, POPULATION, 364_000.0, 0.0, None),
        ("2019", "1-14", 0, POPULATION, 364_000.0, 0.0, None),
        ("2019", "all", 3640, 7 * POPULATION, 7 * 364_000.0, 1000 / 7, 25.0),
        ("2020", "<1", 154, POPULATION, 154_000.0, 100.0, None),
        ("2020", "1-14", *[None] * 5),
        ("2020", "all", *[None] * 5),
    ]
    assert_same_rows(
        rates_df.filter("age IN ('<1', '1-14', 'all')").drop("publisher_id", "reg_nm"),
        expected,
    )


def test_life_table_survivors_are_constant_while_mortality_is_zero(run):
    deaths = make_yearly_rows(2019, [0, 0, 0, 0, 0, 36_400, 36_400]) + make_yearly_rows(
        2019, [1] * 6 + [0], gender="Women"
    )
    population = make_yearly_rows(2019, [POPULATION] * 7) + make_yearly_rows(
        2019, [POPULATION] * 7, gender="Women"
    )
    life_table_df = run(
        "life_expectancy", region_age_deaths=deaths, population=population
    )
    expected_to_75 = [
        ("Men", 100_000.0, 85.0 - start_age) for start_age in (0, 1, 15, 45, 65, 75)
    ]
    assert_same_rows(
        life_table_df.select("gender", "survivors", "years_left"),
        [*expected_to_75, ("Men", 100_000 / math.e, 10.0)],
    )


def test_decomposes_death_change_into_population_and_rate_effects(run):
    deaths = (
        make_yearly_rows(2016, [1] * 7)
        + make_yearly_rows(2018, [364] * 7)
        + make_yearly_rows(2019, [6 * 364] * 7)
    )
    population = (
        make_yearly_rows(2016, [9] * 7)
        + make_yearly_rows(2018, [POPULATION] * 7)
        + make_yearly_rows(2019, [2 * POPULATION] * 7)
    )
    prior_deaths = 7 * 365.25
    expected = (
        1,
        "North",
        "2019",
        prior_deaths,
        6 * prior_deaths,
        2 * prior_deaths,
        0.0,
        3 * prior_deaths,
    )
    assert_same_rows(
        run("decompose_death_change", region_age_deaths=deaths, population=population),
        [expected],
    )


def test_panel_merges_renamed_regions_fills_gaps_and_reports_rejected_rows(
    spark, tmp_path, warehouse
):
    messages = [
        make_message(1, 7, reg_nm="Old", reg_id="R", year="2015", week=52),
        make_message(2, 5, reg_nm="Old", reg_id="R", year="2016", week=1),
        make_message(3, 6, reg_nm="New", reg_id="R", year="2016", week=1),
        make_message(4, 1, reg_nm="Uncounted"),
        make_message(5, 1, reg_nm="Uncounted", year="2019", week=53),
        make_message(6, 1, reg_nm=None),
    ]
    # 1 July 2017 is 731 days after 1 July 2015, so the population grows by one a day. 2016 is missing an age band.
    estimates = (
        make_yearly_rows(2015, [100] * 7, "Old")
        + make_yearly_rows(2016, [1] * 6, "New")
        + make_yearly_rows(2017, [100] * 6 + [831], "New")
    )
    data_dir = write_tables(
        tmp_path,
        region_counts=messages,
        population=estimates + make_yearly_rows(2015, [1], "Elsewhere"),
    )
    with stopped_before_commit("mortality_panel"):
        mortality_panel(spark, data_dir, warehouse.root)
    expected = [
        (1, "New", date(2015, 12, 21), 7, 876.0, 700_000 / 876),
        (1, "New", date(2015, 12, 28), None, 883.0, None),
        (1, "New", date(2016, 1, 4), 11, 890.0, 1_100_000 / 890),
        (1, "Uncounted", date(2019, 12, 30), 1, None, None),
    ]
    for _ in range(2):
        assert_same_rows(mortality_panel(spark, data_dir, warehouse.root), expected)
    assert warehouse.edition("mortality_panel").number == 1
    assert_same_rows(
        warehouse.load("mortality_panel").select("iso_year"),
        zip([2015, 2015, 2016, 2020]),
    )
    assert_same_rows(
        warehouse.load("mortality_panel_left_out").select("week", "reason"),
        [(53, "no_such_week"), (1, "no_name")],
    )
    assert_same_rows(warehouse.load("mortality_panel_no_estimate"), [(1, "Uncounted")])
    assert_same_rows(warehouse.load("mortality_panel_unmatched"), [(1, "Elsewhere")])


@pytest.fixture(params=[True, False], ids=["few names", "many names"])
def names_are_broadcast(request, monkeypatch) -> bool:
    """Force the query plans used for large feeds, with and without broadcasting the region names."""
    monkeypatch.setattr("sheetpanel.sources.tables.MAX_SPREAD", 1)
    monkeypatch.setattr("sheetpanel.plans.mortality.FIGURES_PER_TASK", 0, raising=False)
    if not request.param:
        request.getfixturevalue("as_if_large")
    return request.param


def test_panel_aggregates_latest_counts_without_extra_shuffle(
    run, names_are_broadcast, monkeypatch, capsys
):
    monkeypatch.setattr(
        "sheetpanel.plans.mortality.materialize",
        lambda df: df.explain("formatted") or df,
    )
    run(
        "mortality_panel",
        region_counts=[make_message(1, 7)],
        population=make_yearly_rows(2020, [100] * 7),
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert sum("year#" in columns for columns in shuffle_inputs) == (
        2 if names_are_broadcast else 3
    )
    assert sum("day_no#" in columns for columns in shuffle_inputs) == (
        0 if names_are_broadcast else 1
    )
    assert not any("band_code#" in columns for columns in shuffle_inputs)


def test_panel_handles_skew_null_keys_and_duplicates(
    run, names_are_broadcast, monkeypatch
):
    monkeypatch.setattr("sheetpanel.operators.groups.FIGURES_PER_TASK", 2000)
    monkeypatch.setattr("sheetpanel.operators.groups.MIN_HOT_ROWS", 1000)
    messages = [
        *[make_message(1, 5, reg_nm="Old", reg_id="R")] * 2000,
        make_message(2, 9, reg_nm="New", reg_id="R"),
        make_message(3, 2, reg_nm="New", reg_id="R"),
        make_message(4, 1, reg_nm="Old", year="2019", week=52),
        make_message(5, None, reg_nm="New", year="2019", week=52),
        *(
            make_message(6 + i, 1, **{key: None})
            for i, key in enumerate(["publisher_id", "reg_nm", "year", "week"])
        ),
    ]
    estimates = (
        make_yearly_rows(2020, [60] * 7, "Old") * 300
        + make_yearly_rows(2020, [40] * 7, "New", None)
        + make_yearly_rows(2020, [1] * 7, None)
    )
    expected = [
        (1, "New", date(2019, 12, 23), None, 700.0, None),
        (1, "New", date(2019, 12, 30), 7, 700.0, 1000.0),
    ]
    assert_same_rows(
        run("mortality_panel", region_counts=messages, population=estimates), expected
    )


def test_panel_is_empty_for_empty_inputs(run):
    assert run("mortality_panel", region_counts=[], population=[]).isEmpty()
