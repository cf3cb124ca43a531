"""Nowcasting of final counts from their first provisional values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    min_by,
    try_divide,
    zeroifnull,
)

from sheetpanel.keys import REGION_FIGURE_KEY
from sheetpanel.operators.standing import filter_valid_region_weeks, with_issue_rank
from sheetpanel.session import materialize

# Prior weight, in deaths, for shrinking each publisher's correction factor toward the pooled factor.
PRIOR_DEATHS = 100


def nowcast_final_counts(region_counts: DataFrame, from_year: int) -> DataFrame:
    """Return the first, latest and `predicted` final count for each figure from `from_year` onward.

    Assumes each publisher initially underreports by a constant proportion. This is estimated from its latest
    year before `from_year`, since reporting practices change. Publishers with no history use the pooled factor.
    """
    is_train = col("year") < str(from_year)
    training_totals = materialize(
        _get_first_and_final_counts(region_counts.filter(is_train))
        .filter(col("final_deaths").isNotNull())
        .groupBy("publisher_id", "year")
        .agg(F.sum("first_deaths").alias("first"), F.sum("final_deaths").alias("final"))
        .groupBy("publisher_id")
        .agg(
            max_by("first", "year").alias("first"),
            max_by("final", "year").alias("final"),
        )
    )
    pooled_factor = training_totals.select(
        coalesce(try_divide(F.sum("final"), F.sum("first")), lit(1.0))
    ).scalar()
    factor = try_divide(
        zeroifnull("final") + PRIOR_DEATHS * pooled_factor,
        zeroifnull("first") + PRIOR_DEATHS,
    )
    return (
        _get_first_and_final_counts(region_counts.filter(~is_train))
        .join(training_totals, "publisher_id", "left")
        .withColumn("predicted", greatest(col("first_deaths") * factor, lit(0.0)))
        .drop("first", "final")
    )


def _get_first_and_final_counts(region_counts: DataFrame) -> DataFrame:
    return (
        with_issue_rank(filter_valid_region_weeks(region_counts))
        .groupBy(*REGION_FIGURE_KEY)
        .agg(
            min_by("deaths", "issue_rank").alias("first_deaths"),
            max_by("deaths", "issue_rank").alias("final_deaths"),
        )
        .filter(col("first_deaths").isNotNull())
    )
