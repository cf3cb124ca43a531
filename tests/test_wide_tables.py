"""Tests for column operations and reshaping of wide tables."""

import pytest
from pyspark.sql.functions import col, lit

from sheetpanel.functions.numbers import lenient_int
from sheetpanel.operators import columns
from sheetpanel.operators.reshape import (
    union_allow_missing_columns,
    split_column,
    union_tables,
    unpivot_week_columns,
)
from tests.compare import assert_same_rows
from tests.samples import make_df


@pytest.fixture
def wide(spark):
    df = make_df(
        spark, "a string, b string, c string, d string", [("x", "y", "1.9", ":")]
    )
    return df.toDF("id", "...2", "w1", "W02")


@pytest.mark.parametrize("absent", [0, 5, -1, "ID", "w3"])
def test_missing_columns_raise_lookup_error(wide, absent):
    operations = [
        lambda: columns.drop_columns(wide, absent),
        lambda: columns.rename_columns(wide, {absent: "new"}),
        lambda: columns.transform_columns(wide, [absent], lenient_int),
        lambda: columns.columns_except(wide, absent),
        lambda: columns.insert_column(wide, "new", lit(""), before=absent),
    ]
    for operation in operations:
        with pytest.raises(LookupError):
            operation()


def test_columns_resolve_by_name_position_or_pattern(wide):
    assert columns.drop_columns(wide, 2, "w1").columns == ["id", "W02"]
    assert columns.rename_columns(wide, {1: "w1", "w1": "id"}).columns == [
        "w1",
        "...2",
        "id",
        "W02",
    ]
    assert (
        columns.columns_matching(wide, "w.*")
        == columns.columns_except(wide, "id", 2)
        == ["w1", "W02"]
    )
    assert columns.rename_columns_with(wide, ["w1"], str.upper).columns == [
        "id",
        "...2",
        "W1",
        "W02",
    ]
    assert_same_rows(
        columns.insert_column(wide, "code", lit(""), before=1),
        [("", "x", "y", "1.9", ":")],
    )
    assert_same_rows(
        columns.transform_columns(wide, [2, 3, 4], lenient_int), [("x", None, 1, None)]
    )


def test_derived_columns_are_evaluated_in_order(spark):
    derived_df = columns.derive_columns(
        make_df(spark, "a int", [(1,)]), a=col("a") + 1, b=col("a") * 10
    )
    assert_same_rows(derived_df, [(2, 20)])


def test_unpivot_preserves_null_counts(wide):
    assert_same_rows(
        unpivot_week_columns(wide), [("x", "y", 1, 1), ("x", "y", 2, None)]
    )
    with pytest.raises(LookupError):
        unpivot_week_columns(wide, "week_")


def test_split_column_preserves_empty_strings(spark):
    labels_df = make_df(
        spark, "age string", [("<1",), ("90+",), ("90",), ("5 to 9",), (None,)]
    )
    split_df = split_column(labels_df, "age", ["lower", "upper"])
    assert_same_rows(
        split_df, [("", "1"), ("90", ""), ("90", None), ("5", "to"), (None, None)]
    )


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    df = make_df(spark, "year string, deaths int", [("2019", 1)])
    reordered_df = make_df(spark, "deaths bigint, year string", [(2, "2020")])
    assert_same_rows(
        union_tables(df, reordered_df, df), [("2019", 1), ("2020", 2), ("2019", 1)]
    )


def test_union_rejects_missing_columns_unless_allowed(spark):
    df = make_df(spark, "year string, deaths int", [("2019", 1)])
    assert_same_rows(
        union_allow_missing_columns(df.drop("deaths"), df),
        [("2019", None), ("2019", 1)],
    )
    with pytest.raises(ValueError, match="deaths"):
        union_tables(df.drop("deaths"), df)


def test_union_rejects_mixing_string_and_numeric_types(spark):
    with pytest.raises(TypeError, match="year"):
        union_allow_missing_columns(
            make_df(spark, "year string", [("2019",)]),
            make_df(spark, "year int", [(2020,)]),
        )
