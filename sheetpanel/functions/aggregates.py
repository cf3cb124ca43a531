"""Sum aggregations with explicit null handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when


def strict_sum(column: str, condition: Column | None = None) -> Column:
    """Sum `column` over rows matching `condition`; return null if none match or any matching value is null.

    Spark's `sum` skips nulls, which would make a total with a suppressed value look complete.
    """
    is_included = lit(True) if condition is None else condition
    is_complete = count_if(is_included & col(column).isNull()) == 0
    return when(is_complete, F.sum(when(is_included, col(column))))


def strict_nonnegative_sum(column: str, condition: Column | None = None) -> Column:
    """Return `strict_sum`, or null if any matching value is negative and so invalid as a count of people."""
    is_included = lit(True) if condition is None else condition
    return when(
        F.min(when(is_included, col(column))) >= 0, strict_sum(column, condition)
    )


def sum_or_zero(column: str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def figure_totals() -> list[Column]:
    """Return aggregates for the row count and for the null count, non-null sum and strict sum of `deaths`."""
    return [
        count("*").alias("figures"),
        count_if(col("deaths").isNull()).alias("missing_figures"),
        sum_or_zero("deaths").alias("known_deaths"),
        strict_sum("deaths").alias("deaths"),
    ]
