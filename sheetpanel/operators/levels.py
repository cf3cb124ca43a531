"""Categorical columns: string columns with ordered levels.

Short, declared level lists are stored in column metadata, so they are preserved in published
tables. Levels inferred from the data can have high cardinality, so they are kept in a separate table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from sheetpanel.functions.labels import label_to_code
from sheetpanel.operators.ordering import with_row_number
from sheetpanel.session import materialize


def with_levels(table: DataFrame, **levels: Sequence[str]) -> DataFrame:
    """Store ordered levels in column metadata. Call this last, as a union keeps only its left side's metadata."""
    for column, column_levels in levels.items():
        table = table.withMetadata(column, {"levels": list(column_levels)})
    return table


def get_declared_levels(table: DataFrame, column: str) -> list[str]:
    """Return the levels that `with_levels` stored for a column."""
    return table.schema[column].metadata["levels"]


def level_code(table: DataFrame, column: str) -> Column:
    """Return each value's 1-based position in the column's declared levels, or null if it is not listed."""
    return label_to_code(col(column), get_declared_levels(table, column))


def build_level_codes(table: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct non-null values with a 1-based `level_code` in code point order."""
    distinct_df = materialize(table.select(column).dropna().distinct())
    numbered_df = with_row_number(distinct_df, [], [column], "level_code")
    return numbered_df.withColumn("level_code", col("level_code").cast("int"))
