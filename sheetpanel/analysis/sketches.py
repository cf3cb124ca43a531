"""Approximate summaries of the regional feed, using fixed-size sketches per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from sheetpanel.functions.aggregates import sum_or_zero
from sheetpanel.keys import REGION_KEY, REGION_FIGURE_KEY

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8 percent.
REGISTER_BITS = 14


def compute_count_quantiles(counts: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate quantiles of the weekly counts per publisher and year, within `rank_error` of the true rank."""
    estimates = percentile_approx(
        "deaths", list(QUANTILES.values()), round(1 / rank_error)
    )
    return counts.groupBy("publisher_id", "year").agg(
        count("*").alias("n"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES))
    )


def coverage_sketches(region_counts: DataFrame) -> DataFrame:
    """Return the stored row count and HyperLogLog sketches of distinct `regions` and `figures` per year."""
    return region_counts.groupBy("year").agg(
        count("*").alias("stored_rows"),
        hll_sketch_agg(_null_safe_hash(REGION_KEY), REGISTER_BITS).alias("regions"),
        hll_sketch_agg(_null_safe_hash(REGION_FIGURE_KEY), REGISTER_BITS).alias(
            "figures"
        ),
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Merge any number of `coverage_sketches` outputs into distinct count estimates per year and for `all` years."""
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("regions", "figures")
    )
    totals = [sum_or_zero("stored_rows").alias("stored_rows"), *estimates]
    return (
        sketches.groupBy("year").agg(*totals).union(sketches.agg(lit("all"), *totals))
    )


def _null_safe_hash(columns: list[str]) -> Column:
    """Hash the columns together with a null indicator for each, because Spark's hashes skip nulls."""
    return xxhash64(*columns, *(col(column).isNull() for column in columns))
