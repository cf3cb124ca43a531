"""Ordered window operations over groups that may be too large for a single task.

Each group is first split into slices of consecutive rows. Window functions run within each slice,
and a summary with one row per slice propagates the state needed from preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lag,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from sheetpanel.operators.groups import null_safe_join
from sheetpanel.session import materialize

SLICE = "_slice"

INDEXES_PER_SLICE = 1 << 14


def slice_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a `SLICE` id that increases with `order_by` within a group. `order_by` must be unique within each group.

    Slices are Spark range partitions. Their boundaries are resampled on every evaluation, so
    the result is materialized. Input already sliced by `slice_by_index` is returned unchanged.
    """
    if SLICE in df.columns:
        return df
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(SLICE, spark_partition_id())
    )


def slice_by_index(df: DataFrame, index_col: str) -> DataFrame:
    """Add `SLICE` from a unique integer index, such as a row number. Requires no sampling or materialization."""
    return df.withColumn(SLICE, floor(col(index_col) / INDEXES_PER_SLICE))


def within_slice_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    """Return a window over the rows of one slice."""
    return Window.partitionBy(*keys, SLICE).orderBy(*order_by)


def across_slices_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over the slice summaries of one group."""
    return Window.partitionBy(*keys).orderBy(SLICE)


def summarize_slices(
    sliced_df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate to one row per group and slice."""
    return sliced_df.groupBy(*keys, SLICE).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `value` per group, including the current row. Without keys, all rows are one group."""
    sliced_df = slice_rows(df, keys, order_by)
    preceding_total = F.sum("_sum").over(across_slices_window(keys)) - col("_sum")
    offsets_df = summarize_slices(sliced_df, keys, _sum=F.sum(value)).withColumn(
        "_offset", preceding_total
    )
    running_window = within_slice_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _apply_slice_offsets(
        sliced_df.withColumn(output_col, F.sum(value).over(running_window)),
        offsets_df,
        keys,
        output_col,
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. Without keys, all rows are one group."""
    return with_running_total(df, keys, order_by, lit(1), output_col)


def with_run_number(
    df: DataFrame, keys: Sequence[str], index_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based number for each run of consecutive values (gaps and islands) in the unique integer `index_col`."""
    slice_window = within_slice_window(keys, [index_col])
    group_window = across_slices_window(keys)
    starts_run = ~lag(index_col).over(slice_window).eqNullSafe(col(index_col) - 1)
    numbered_df = materialize(
        slice_by_index(df, index_col).withColumn(
            output_col, count_if(starts_run).over(slice_window)
        )
    )

    summary_df = summarize_slices(
        numbered_df,
        keys,
        _first=F.min(index_col),
        _last=F.max(index_col),
        _runs=F.max(output_col),
    )
    continues_run = lag("_last").over(group_window).eqNullSafe(col("_first") - 1)
    cumulative_runs = F.sum(col("_runs") - continues_run.cast("int")).over(group_window)
    return _apply_slice_offsets(
        numbered_df,
        summary_df.withColumn("_offset", cumulative_runs - col("_runs")),
        keys,
        output_col,
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's value of `input_col`, or null for the first row of a group."""
    sliced_df = slice_rows(df, keys, order_by)
    slice_window = within_slice_window(keys, order_by)
    summary_df = summarize_slices(
        sliced_df, keys, _last=max_by(input_col, struct(*order_by))
    )
    carryover_df = summary_df.select(
        *keys, SLICE, lag("_last").over(across_slices_window(keys)).alias("_carried")
    )
    is_first_in_slice = row_number().over(slice_window) == 1
    return (
        null_safe_join(sliced_df, carryover_df, [*keys, SLICE])
        .withColumn(
            output_col,
            when(is_first_in_slice, col("_carried")).otherwise(
                lag(input_col).over(slice_window)
            ),
        )
        .drop(SLICE, "_carried")
    )


def _apply_slice_offsets(
    sliced_df: DataFrame, offsets_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    nonzero_offsets_df = offsets_df.filter(col("_offset") != 0).select(
        *keys, SLICE, "_offset"
    )
    joined_df = null_safe_join(sliced_df, nonzero_offsets_df, [*keys, SLICE], "left")
    return joined_df.withColumn(
        output_col, col(output_col) + zeroifnull("_offset")
    ).drop(SLICE, "_offset")
