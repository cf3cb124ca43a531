"""Reshaping operators: unpivot week columns, split a column, and union tables."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, posexplode, split
from pyspark.sql.types import DataType, NullType, NumericType

from sheetpanel.functions.numbers import lenient_int
from sheetpanel.operators.columns import (
    to_string_array,
    resolve_column_name,
    columns_except,
    columns_matching,
    quoted_col,
)

NOT_ALPHANUMERIC = r"[^\p{L}\p{N}]+"


def week_columns(wide_df: DataFrame, prefix: str = "w") -> list[str]:
    """Return the column names that consist of `prefix` followed by a week number."""
    names = columns_matching(wide_df, re.escape(prefix) + "[0-9]+")
    if not names:
        raise LookupError(f"No column is named {prefix!r} plus a number.")
    return names


def unpivot_week_columns(wide_df: DataFrame, prefix: str = "w") -> DataFrame:
    """Unpivot the week columns into `week` and `deaths`, keeping rows with null counts."""
    week_cols = week_columns(wide_df, prefix)
    week_numbers = lit([int(name[len(prefix) :]) for name in week_cols])
    id_cols = [quoted_col(name) for name in columns_except(wide_df, *week_cols)]
    return wide_df.select(
        *id_cols,
        posexplode(to_string_array(wide_df, week_cols)).alias("_index", "_cell"),
    ).select(
        *id_cols,
        get(week_numbers, "_index").alias("week"),
        lenient_int(col("_cell")).cast("long").alias("deaths"),
    )


def split_column(
    df: DataFrame,
    column: str,
    output_cols: Sequence[str],
    pattern: str = NOT_ALPHANUMERIC,
) -> DataFrame:
    """Split a string column on `pattern` and replace it with `output_cols`.

    Empty tokens are kept, extra tokens are dropped, and missing tokens are null.
    """
    tokens = split(quoted_col(resolve_column_name(df, column)), pattern)
    split_df = df.withColumns(
        {name: get(tokens, index) for index, name in enumerate(output_cols)}
    )
    return split_df if column in output_cols else split_df.drop(column)


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name. They must have the same columns, in any order."""
    for df in dfs[1:]:
        if mismatched_cols := set(df.columns) ^ set(dfs[0].columns):
            raise ValueError(
                f"Cannot stack tables that differ in the columns {sorted(mismatched_cols)}."
            )
    return union_allow_missing_columns(*dfs)


def union_allow_missing_columns(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Spark would implicitly cast a string column such as `year` to a number if it is numeric in any input.
    To prevent that, a column's types may differ only if they are all numeric.
    """
    column_types: dict[str, DataType] = {}
    for df in dfs:
        for field in df.schema:
            if isinstance(field.dataType, NullType):
                continue
            expected_type = column_types.setdefault(field.name.lower(), field.dataType)
            if _type_category(expected_type) != _type_category(field.dataType):
                conflicting_types = f"{expected_type.simpleString()} and {field.dataType.simpleString()}"
                raise TypeError(
                    f"Column {field.name!r} cannot be both {conflicting_types}."
                )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _type_category(data_type: DataType) -> str:
    return "number" if isinstance(data_type, NumericType) else data_type.simpleString()
