"""Partitioning, join and aggregation helpers that handle data skew."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from sheetpanel.session import materialize

MAX_BROADCAST_BYTES = 16 << 20
MAX_PUSHDOWN_KEYS = 1000

# Keys are counted by hash bucket. A hot bucket has at least MIN_HOT_ROWS rows and several times its expected share.
NUM_BUCKETS = 1 << 14
MIN_HOT_ROWS = 100_000
SKEW_FACTOR = 4

# The number of cells (weekly values) that a task can group or sort in about 100 MB.
FIGURES_PER_TASK = 500_000

# Up to this many shuffle partitions, Spark writes directly to disk. Above it, each map task sorts its output first.
BYPASS_MERGE_THRESHOLD = 200


def estimate_num_partitions(spark: SparkSession, num_cells: int) -> int:
    """Estimate a partition count that uses every core, with at most about `FIGURES_PER_TASK` cells per task.

    The result is capped at the larger of `BYPASS_MERGE_THRESHOLD` and the session's shuffle partition count.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_partitions = min(
        math.ceil(num_cells / FIGURES_PER_TASK),
        max(shuffle_partitions, BYPASS_MERGE_THRESHOLD),
    )
    return max(
        target_partitions,
        min(shuffle_partitions, spark.sparkContext.defaultParallelism),
    )


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], num_cells: int
) -> DataFrame:
    """Repartition by `keys`, sized for `num_cells` cells in total. Later grouping by `keys` reuses this shuffle.

    Spark sizes tasks by compressed bytes, a poor estimate of memory use once the data is unpivoted
    to one row per cell. The keys must not be skewed.
    """
    return df.repartition(estimate_num_partitions(df.sparkSession, num_cells), *keys)


def coalesce_or_repartition(
    df: DataFrame, keys: Sequence[str], num_cells: int
) -> DataFrame:
    """Coalesce evenly sized partitions, or use `repartition_by_size` if there are too few. May not co-locate `keys`."""
    input_partitions = df.rdd.getNumPartitions()
    target_partitions = estimate_num_partitions(df.sparkSession, num_cells)
    if input_partitions < target_partitions:
        return repartition_by_size(df, keys, num_cells)
    partitions_per_task = input_partitions // target_partitions
    return df.coalesce(math.ceil(input_partitions / partitions_per_task))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns.

    Also use this for join keys that may be skewed. Its shuffles are not shared with an upstream or
    downstream aggregation, which adaptive query execution (AQE) requires to split skewed partitions.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize `df` and add a broadcast hint if it is small enough.

    AQE would also choose a broadcast join, but only after shuffling the large side.
    """
    df = materialize(df)
    return broadcast(df) if fits_broadcast(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast. Triggers a Spark job."""
    return _measure_size(df).bytes <= MAX_BROADCAST_BYTES


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter `df` to the distinct keys in `keys_df`. Some non-matching rows may remain.

    Small key sets become pushdown predicates, letting the scan skip files and pages. Larger ones are broadcast.
    If the keys are too large to broadcast, `df` is returned unchanged, since filtering would add a shuffle.
    """
    size = _measure_size(keys_df)
    if size.bytes > MAX_BROADCAST_BYTES:
        return df
    if size.rows > MAX_PUSHDOWN_KEYS:
        return null_safe_join(df, broadcast(keys_df), keys_df.columns, "left_semi")
    for name, values in keys_df.toArrow().to_pydict().items():
        key = col(name)
        df = df.filter(
            key.isin(set(values) - {None}) | (key.isNull() & (None in values))
        )
    return df


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row.

    A window would move an entire group into one task. Aggregating and joining back allows map-side
    partial aggregation and lets AQE split the join on a skewed key.
    """
    aggregated_df = df.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return null_safe_join(df, aggregated_df, keys, "left")


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups of at most `max_rows` rows and larger groups (None if there are none)."""
    large_group_keys = (
        df.groupBy(*keys).count().filter(col("count") > max_rows).drop("count")
    )
    if large_group_keys.isEmpty():
        return df, None
    large_group_keys = broadcast_if_small(large_group_keys)
    return null_safe_join(df, large_group_keys, keys, "left_anti"), null_safe_join(
        df, large_group_keys, keys, "left_semi"
    )


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows that shuffle evenly on `keys` and rows in hot buckets (None if there are none).

    Skew detection scans the keys once, and shuffles and collects at most one count per bucket.
    """
    bucket = pmod(xxhash64(*keys), lit(NUM_BUCKETS))
    bucket_sizes = dict(
        df.groupBy(bucket).count().filter(col("count") >= MIN_HOT_ROWS).collect()
    )
    skew_threshold = SKEW_FACTOR * sum(bucket_sizes.values()) / NUM_BUCKETS
    if hot_buckets := [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]:
        return df.filter(~bucket.isin(hot_buckets)), df.filter(bucket.isin(hot_buckets))
    return df, None


def aggregate_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    num_cells: int,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `aggregate_fn`, which must treat each `keys` group independently and should shrink most only slightly.

    It runs after `repartition_by_size`. Only skewed groups are partially aggregated before their shuffle.
    """
    unskewed_df, skewed_df = (
        split_skewed_groups(df, keys) if num_cells > FIGURES_PER_TASK else (df, None)
    )
    aggregated_df = aggregate_fn(repartition_by_size(unskewed_df, keys, num_cells))
    return (
        aggregated_df
        if skewed_df is None
        else aggregated_df.union(aggregate_fn(skewed_df))
    )


def _measure_size(df: DataFrame) -> Row:
    """Return the size of `df` in `rows` and `bytes`. Names can be long, so each row is measured as JSON."""
    row_bytes = octet_length(to_json(struct("*")))
    return df.select(
        count("*").alias("rows"), zeroifnull(F.sum(row_bytes)).alias("bytes")
    ).first()
