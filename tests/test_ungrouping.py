"""Tests for disaggregating harmonized age bands into fine-grained bands."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from sheetpanel.keys import AGE_FIGURE_KEY
from sheetpanel.models.ungrouping import estimate_fine_age_deaths
from sheetpanel.operators.ages import band_totals
from sheetpanel.operators.standing import standing
from sheetpanel.plans.demography import ungroup_age_bands
from sheetpanel.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows, run_reference_sql
from tests.samples import make_message, write_tables

SUB_BAND_COUNTS = {
    "<1": 1,
    "1-14": 3,
    "15-44": 6,
    "45-64": 4,
    "65-74": 2,
    "75-84": 2,
    "85<": 2,
}


def test_estimates_sum_to_historical_band_totals(spark, data_dir):
    grouped_estimates = ungroup_age_bands(spark, data_dir).groupBy(
        "publisher_id", "age", "gender", "week", "year"
    )
    expected = [
        (
            publisher,
            age,
            gender,
            week,
            year,
            None if deaths is None else float(deaths),
            SUB_BAND_COUNTS[age],
        )
        for publisher, age, gender, week, deaths, year in collect_rows(
            run_reference_sql("harmonize_ages", data_dir)
        )
        if year < "2020" and age in SUB_BAND_COUNTS
    ]
    assert_same_rows(
        grouped_estimates.agg(F.sum("estimate"), count_distinct("fine_age")), expected
    )


def test_estimates_outperform_uniform_split_on_held_out_weeks(spark, sample_dir):
    latest_df = standing(
        read_table(spark, sample_dir, "age_counts"), AGE_FIGURE_KEY
    ).where("year = '2020'")
    holdout_df = latest_df.where("week <= 8")
    coarse_df = band_totals(holdout_df).withColumn("year", lit("2019"))
    estimates_pdf = estimate_fine_age_deaths(
        latest_df.where("week > 8").unionByName(coarse_df)
    ).toPandas()
    actuals_pdf = (
        holdout_df.drop("year").withColumnRenamed("age", "fine_age").toPandas()
    )
    joined_pdf = estimates_pdf.merge(actuals_pdf).dropna()
    uniform_error = (
        (
            joined_pdf.band_deaths / joined_pdf.age.map(SUB_BAND_COUNTS)
            - joined_pdf.deaths
        )
        .abs()
        .sum()
    )
    assert (joined_pdf.estimate - joined_pdf.deaths).abs().sum() < 0.5 * uniform_error


def test_shares_ignore_incomplete_weeks_and_fall_back_to_other_publishers(
    spark, tmp_path
):
    fine_counts = [
        ("65-69", 1, 100_000),
        (" 70 – 74", 1, 300_000),
        ("65-69", 2, 900_000),
        ("70-74", 2, None),
    ]
    messages = [
        make_message(count_id, deaths, age=age, week=week)
        for count_id, (age, week, deaths) in enumerate(fine_counts)
    ]
    coarse_bands = {10: "65-74", 11: "85+"}
    messages += [
        make_message(count_id, 40, age=age, year="2019", publisher_id=2)
        for count_id, age in coarse_bands.items()
    ]
    estimates_df = ungroup_age_bands(
        spark, write_tables(tmp_path, age_counts=messages)
    ).select("fine_age", "estimate")
    assert dict(collect_rows(estimates_df)) == pytest.approx(
        {"65-69": 10, "70-74": 30, "85-89": 20, "90+": 20}, rel=1e-4
    )
