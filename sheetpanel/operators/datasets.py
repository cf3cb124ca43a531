"""Assemble the three datasets from the extracted blocks of all publishers and years."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc_nulls_last,
    inline,
    lit,
    max_by,
    nullif,
    row_number,
    struct,
    when,
)

from sheetpanel.functions.ages import BANDS
from sheetpanel.functions.labels import label_to_code
from sheetpanel.keys import PUBLISHER_YEAR_KEY, REGION_KEY, RELEASE_ORDER
from sheetpanel.operators.ages import sum_by_band, with_common_age
from sheetpanel.operators.blocks import (
    block_rows,
    count_cells,
    unpivot_blocks,
    unpivot_block_rows,
)
from sheetpanel.operators.groups import (
    coalesce_or_repartition,
    repartition_by_size,
    null_safe_join,
    broadcast_if_small,
    aggregate_with_skew_handling,
)
from sheetpanel.operators.levels import with_levels
from sheetpanel.operators.regions import with_current_ids
from sheetpanel.operators.reshape import union_allow_missing_columns, union_tables
from sheetpanel.presets import CURRENT_YEAR, GENDERS
from sheetpanel.session import materialize

# A dataset name and the current-year release week to build it from.
Target = tuple[str, int]

REGION_COLUMNS = ["publisher_id", "reg_nm", "week", "deaths", "year", "reg_id"]

# Identifies one channel's data for a publisher and year.
CHANNEL_KEYS = [*PUBLISHER_YEAR_KEY, "channel"]

# The categorical columns of each age dataset, with their ordered levels.
AGE_CATEGORIES = {
    "age": {"age": BANDS},
    "age_gender": {"age": BANDS, "gender": GENDERS},
}


def select_latest_releases(
    releases: DataFrame, targets: Iterable[Target], current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Return the latest release per publisher, year and target dataset.

    For the current year, one release is selected per target week, recorded in `release_week`. For all
    other years `release_week` is null, since releases from any week are eligible.
    """
    target_structs = (
        struct(lit(dataset).alias("dataset"), lit(week).alias("week"))
        for dataset, week in targets
    )
    is_current = col("year") == str(current_year)
    latest_release = max_by(struct("source_id", "sheet"), struct(*RELEASE_ORDER))
    return (
        releases.select("*", inline(array(*target_structs)))
        .filter(~is_current | (col("release_week") == col("week")))
        .groupBy(
            "publisher_id",
            "year",
            "dataset",
            when(is_current, col("week")).alias("release_week"),
        )
        .agg(latest_release.alias("release"))
        .select("publisher_id", "year", "dataset", "release_week", "release.*")
    )


def assemble_dataset(
    dataset: str,
    blocks: DataFrame,
    current_year: int = CURRENT_YEAR,
    by_band: bool = True,
) -> DataFrame:
    """Build one dataset in long format, reconciling differences between years.

    `region` uses the current year's ids for all years. `age` and `age_gender` normalize the labels of
    earlier years and roll up the current year's finer bands into the common ones. `blocks` is read more
    than once, so it should be materialized.

    With `by_band`, all years are partitioned by age band before unpivoting, so downstream aggregations
    within a band avoid shuffling cells. This is unnecessary if the result is only written out.
    """
    dataset_blocks = blocks.filter(col("dataset") == dataset)
    rows_df = block_rows(dataset_blocks)
    num_cells = count_cells(dataset_blocks)
    if dataset == "region":
        return _assemble_region_dataset(rows_df, num_cells, current_year)
    return _assemble_age_dataset(
        rows_df, num_cells, AGE_CATEGORIES[dataset], current_year, by_band
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between two snapshots of a table.

    Nearly all rows in a snapshot are unique, so they are repartitioned first to skip map-side aggregation.
    """
    combined_df = union_tables(
        old_df.withColumn("_is_new", lit(False)),
        new_df.withColumn("_is_new", lit(True)),
    )
    is_new = col("_is_new")
    return (
        repartition_by_size(combined_df, old_df.columns, combined_df.count())
        .groupBy(*old_df.columns)
        .agg(
            count_if(~is_new).alias("copies_before"),
            count_if(is_new).alias("copies_after"),
        )
        .filter(col("copies_before") != col("copies_after"))
    )


def merge_channels(**channels: DataFrame) -> DataFrame:
    """Merge regional tables that may overlap on publisher and year, tagging each row with its `channel`.

    Each publisher-year comes entirely from one channel: the one with the most (name, week) pairs that have
    non-null deaths, with ties broken by argument order. Exact duplicate rows are counted and kept once.
    Coverage is computed only where channels overlap. The result is partitioned by region, which keeps
    a source row's weeks together so that they compress well in shuffles and in storage.
    """
    combined_df = union_allow_missing_columns(
        *(df.withColumn("channel", lit(name)) for name, df in channels.items())
    )
    has_overlap = count("*").over(Window.partitionBy(*PUBLISHER_YEAR_KEY)) > 1
    channel_counts = materialize(
        combined_df.groupBy(*CHANNEL_KEYS).count().withColumn("has_rival", has_overlap)
    )
    counts_by_overlap = dict(channel_counts.groupBy("has_rival").sum("count").collect())
    if num_overlapping := counts_by_overlap.get(True):
        superseded_keys = _find_superseded_channels(
            combined_df,
            channel_counts.filter("has_rival").select(*CHANNEL_KEYS),
            num_overlapping,
            list(channels),
        )
        combined_df = null_safe_join(
            combined_df, broadcast_if_small(superseded_keys), CHANNEL_KEYS, "left_anti"
        )
    return aggregate_with_skew_handling(
        combined_df,
        REGION_KEY,
        sum(counts_by_overlap.values()),
        lambda df: df.distinct(),
    )


def unpivot_region_blocks(blocks: DataFrame) -> DataFrame:
    """Unpivot extracted region blocks, keeping the source sheets' region ids and each cell's `col_no`."""
    cells_df = unpivot_blocks(blocks).withColumnRenamed("label", "reg_nm")
    return cells_df.select(*REGION_COLUMNS, "col_no")


def _find_superseded_channels(
    combined_df: DataFrame,
    overlapping_keys: DataFrame,
    num_cells: int,
    channels: Sequence[str],
) -> DataFrame:
    non_null_df = combined_df.filter(col("deaths").isNotNull()).select(
        *CHANNEL_KEYS, "reg_nm", "week"
    )
    overlapping_df = null_safe_join(
        non_null_df, broadcast_if_small(overlapping_keys), CHANNEL_KEYS, "left_semi"
    )
    coverage_df = (
        aggregate_with_skew_handling(
            overlapping_df, REGION_KEY, num_cells, lambda df: df.distinct()
        )
        .groupBy(*CHANNEL_KEYS)
        .count()
    )
    priority_order = desc_nulls_last("count"), label_to_code(col("channel"), channels)
    return (
        null_safe_join(overlapping_keys, coverage_df, CHANNEL_KEYS, "left")
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy(*PUBLISHER_YEAR_KEY).orderBy(*priority_order)
            ),
        )
        .filter(col("place") > 1)
        .select(*CHANNEL_KEYS)
    )


def _assemble_region_dataset(
    rows_df: DataFrame, num_cells: int, current_year: int
) -> DataFrame:
    """Build the region dataset. `num_cells` sizes the join, as a write partitioned by year sorts each task's cells."""
    # Labels are never empty, so the empty string is a safe sentinel for null.
    regions_df = rows_df.withColumnRenamed("label", "reg_nm").fillna({"reg_nm": ""})
    remapped_df = with_current_ids(regions_df, current_year, num_cells).withColumn(
        "reg_nm", nullif("reg_nm", lit(""))
    )
    return unpivot_block_rows(remapped_df).select(*REGION_COLUMNS)


def _assemble_age_dataset(
    rows_df: DataFrame,
    num_cells: int,
    categories: Mapping[str, Sequence[str]],
    current_year: int,
    by_band: bool,
) -> DataFrame:
    band_keys = ["publisher_id", *categories]
    is_current = col("year") == str(current_year)

    def unpivot(df: DataFrame) -> DataFrame:
        return unpivot_block_rows(df).select(*band_keys, "week", "deaths", "year")

    banded_df = with_common_age(rows_df.withColumnRenamed("label", "age"), current_year)
    partitioned_df = repartition_by_size(banded_df, band_keys, num_cells)
    historical_df = (
        partitioned_df
        if by_band
        else coalesce_or_repartition(banded_df, band_keys, num_cells)
    ).filter(~is_current)
    current_df = sum_by_band(
        unpivot(partitioned_df.filter(is_current)), [*band_keys, "week", "year"]
    )
    return with_levels(union_tables(unpivot(historical_df), current_df), **categories)
