"""Tests for column expressions against hand-computed values and Python reference implementations."""

import math
import re
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from sheetpanel.functions.ages import BANDS, LEGACY_LABELS
from sheetpanel.functions.aggregates import sum_or_zero, strict_sum
from sheetpanel.functions.cells import repair_names
from sheetpanel.functions.labels import label_to_code, code_to_label, recode
from sheetpanel.functions.numbers import lenient_double, lenient_int
from sheetpanel.functions.weeks import iso_monday
from sheetpanel.operators.ages import with_age_band
from tests.compare import assert_same_rows, collect_rows
from tests.samples import make_df


def evaluate_expression(spark, data_type, values, expression) -> list:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in collect_rows(df.select(expression(col("value"))))]


def test_lenient_int_truncates_decimals_and_returns_null_for_invalid_input(spark):
    valid = {
        "12": 12,
        " 12\r\n": 12,
        "12.": 12,
        "12.7": 12,
        "-12.7": -12,
        "1e3": 1000,
        "-2147483648.9": -(2**31),
    }
    # Synthetic malformed cell values.
    invalid = [
        None,
        "",
        ":",
        "1,234",
        "12f",
        "1_000",
        "...55",
        "NaN",
        "0x1A",
        "1e999",
        "2147483648",
        "\xa01",
        "١٢",
        "1\f",
    ]
    assert evaluate_expression(spark, "string", [*valid, *invalid], lenient_int) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("0123456789+-.eE \n\x0bd", max_size=6), min_size=200, max_size=300)
)
def test_lenient_double_matches_python_reference(spark, texts):
    def parse(text):
        is_decimal = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(" \t\r\n")
        )
        return float(text) if is_decimal and math.isfinite(float(text)) else None

    assert evaluate_expression(spark, "string", texts, lenient_double) == [
        parse(text) for text in texts
    ]


def test_lenient_int_parses_long_strings_in_full(spark):
    digits = "0" * 200_000 + "7"
    assert evaluate_expression(
        spark, "string", [digits, digits + "x"], lenient_int
    ) == [7, None]


def test_repairs_blank_and_duplicate_headers(spark):
    names = evaluate_expression(
        spark, "array<string>", [["Week", None, "1", "2", "1", None]], repair_names
    )
    assert names == [("Week", "...2", "1...3", "2", "1...5", "...6")]


def test_age_band_depends_only_on_upper_bound(spark):
    expected = [
        ("<1", None, 1, 1, "<1"),
        ("Under 1 year", None, 1, 1, "<1"),
        ("1-4", 1, 4, 2, "1-14"),
        ("10-14", 10, 14, 2, "1-14"),
        ("10-19", 10, 19, 3, "15-44"),
        (" 40 – 44 ", 40, 44, 3, "15-44"),
        ("60-64 years", 60, 64, 4, "45-64"),
        ("70-74", 70, 74, 5, "65-74"),
        ("80-84", 80, 84, 6, "75-84"),
        ("85-89", 85, 89, 7, "85<"),
        ("90+", 90, 90, 7, "85<"),
        ("90", 90, 90, 7, "85<"),
        ("85+", 85, None, None, None),
        ("5 to 9", 5, None, None, None),
        ("0-0", 0, 0, None, None),
        (None, None, None, None, None),
    ]
    labels_df = make_df(spark, "age string", [row[:1] for row in expected])
    assert_same_rows(with_age_band(labels_df, col("age")), expected)


def test_recodes_labels_and_converts_to_and_from_codes(spark):
    labels = ["Under 1 year", "01-14", "85+", "15-44", "other", None]
    recoded = evaluate_expression(
        spark, "string", labels, lambda label: recode(label, LEGACY_LABELS)
    )
    assert recoded == ["<1", "1-14", "85<", "15-44", "other", None]
    assert evaluate_expression(
        spark, "string", recoded, lambda label: label_to_code(label, BANDS)
    ) == [1, 2, 7, 3, None, None]
    bands = evaluate_expression(
        spark, "int", [1, 7, -1, 0, 8, None], lambda code: code_to_label(code, BANDS)
    )
    assert bands == ["<1", "85<", None, None, None, None]


def test_strict_sum_propagates_nulls(spark):
    rows = [("a", 3), ("a", 4), ("b", 1), ("b", None), ("c", None), (None, 5)]
    df = make_df(spark, "band string, deaths bigint", rows)
    sums_df = df.groupBy("band").agg(strict_sum("deaths"), sum_or_zero("deaths"))
    assert_same_rows(
        sums_df, [("a", 7, 7), ("b", None, 1), ("c", None, 0), (None, 5, 5)]
    )


def test_iso_monday_matches_python_reference(spark):
    def expected_monday(year, week):
        return (
            date.fromisocalendar(year, week, 1)
            if 1 <= week <= date(year, 12, 28).isocalendar().week
            else None
        )

    week_numbers = [0, 1, 52, 53, 54, 2**31 - 1]
    expected = [
        (str(year), week, expected_monday(year, week))
        for year in range(1995, 2030)
        for week in week_numbers
    ]
    df = make_df(spark, "year string, week int", [row[:2] for row in expected])
    assert_same_rows(
        df.withColumn("monday", iso_monday(col("year"), col("week"))), expected
    )
