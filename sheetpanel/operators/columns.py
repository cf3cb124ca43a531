"""Select, rename and transform the columns of a wide table by name, position or pattern.

Positions are 1-based. Spark silently ignores unknown columns in `drop` and in renames; these
functions raise instead, because a missing column means that a sheet's layout has changed.
"""

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, inline, struct, transform


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, quoted because repaired headers may contain dots."""
    return col("`" + name.replace("`", "``") + "`")


def resolve_column_name(table: DataFrame, column: str | int) -> str:
    """Return the name of a column specified by name or position."""
    names = table.columns
    if column in names:
        return column
    if isinstance(column, int) and 1 <= column <= len(names):
        return names[column - 1]
    raise LookupError(
        f"There is no column {column!r} among the {len(names)} columns {names}."
    )


def columns_matching(table: DataFrame, pattern: str) -> list[str]:
    """Return the column names that fully match a regular expression, ignoring case as Spark does."""
    return [
        name for name in table.columns if re.fullmatch(pattern, name, re.IGNORECASE)
    ]


def columns_except(table: DataFrame, *columns: str | int) -> list[str]:
    """Return the names of all columns except the given ones."""
    excluded = {resolve_column_name(table, column) for column in columns}
    return [name for name in table.columns if name not in excluded]


def drop_columns(table: DataFrame, *columns: str | int) -> DataFrame:
    """Drop the given columns."""
    return table.drop(*(resolve_column_name(table, column) for column in columns))


def rename_columns(table: DataFrame, mapping: Mapping[str | int, str]) -> DataFrame:
    """Rename columns simultaneously, so that two columns can swap names."""
    resolved_mapping = {
        resolve_column_name(table, column): name for column, name in mapping.items()
    }
    return table.toDF(*(resolved_mapping.get(name, name) for name in table.columns))


def rename_columns_with(
    table: DataFrame, columns: Iterable[str], rename_fn: Callable[[str], str]
) -> DataFrame:
    """Rename the given columns by applying `rename_fn` to each name."""
    return rename_columns(table, {name: rename_fn(name) for name in columns})


def to_string_array(table: DataFrame, names: Iterable[str]) -> Column:
    """Combine the given columns into an array of strings."""
    dtypes = dict(table.dtypes)
    return array(
        *(
            (
                quoted_col(name)
                if dtypes[name] == "string"
                else quoted_col(name).cast("string")
            )
            for name in names
        )
    )


def transform_columns(
    table: DataFrame,
    columns: Iterable[str | int],
    transform_fn: Callable[[Column], Column],
) -> DataFrame:
    """Cast the given columns to string and apply `transform_fn`. It appears once in the plan, not once per column."""
    names = [resolve_column_name(table, column) for column in columns]
    transformed_df = derive_once(
        table, _values=transform(to_string_array(table, names), transform_fn)
    )
    expressions = {name: get("_values", index) for index, name in enumerate(names)}
    return transformed_df.withColumns(expressions).drop("_values")


def insert_column(
    table: DataFrame, name: str, value: Column, before: str | int
) -> DataFrame:
    """Insert a new column before an existing one."""
    if name in table.columns:
        raise ValueError(f"The table already has a column {name!r}.")
    columns = [quoted_col(existing) for existing in table.columns]
    columns.insert(
        table.columns.index(resolve_column_name(table, before)), value.alias(name)
    )
    return table.select(*columns)


def derive_columns(table: DataFrame, **expressions: Column) -> DataFrame:
    """Add or replace columns sequentially, so that each expression can reference earlier ones."""
    for name, expression in expressions.items():
        table = table.withColumn(name, expression)
    return table


def derive_once(table: DataFrame, **expressions: Column) -> DataFrame:
    """Add columns from expensive expressions, evaluating each only once per row.

    The optimizer inlines projected expressions into downstream filters and lambdas, where they are
    re-evaluated on every use. Emitting them from a single-row generator prevents this.
    """
    values = struct(
        *(expression.alias(name) for name, expression in expressions.items())
    )
    return table.select("*", inline(array(values)))
