"""Jobs that build, publish, refresh and load the datasets."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sheetpanel.functions.text import clean_text
from sheetpanel.keys import REGION_KEY, REGION_FIGURE_KEY
from sheetpanel.operators.ages import harmonize_age_counts
from sheetpanel.operators.datasets import (
    AGE_CATEGORIES,
    diff_snapshots,
    merge_channels,
    unpivot_region_blocks,
)
from sheetpanel.operators.groups import aggregate_with_skew_handling
from sheetpanel.operators.levels import level_code, with_levels
from sheetpanel.operators.regions import with_current_ids
from sheetpanel.operators.reshape import union_allow_missing_columns
from sheetpanel.operators.standing import standing
from sheetpanel.plans.inputs import InputTables
from sheetpanel.plans.publishing import (
    SheetDatasetBuilder,
    WorkbookBuild,
    get_table_name,
)
from sheetpanel.plans.wide import stack_releases
from sheetpanel.presets import CURRENT_YEAR, LATEST_RELEASE_WEEK, RELEASE_WEEKS
from sheetpanel.session import materialize, run_concurrently
from sheetpanel.sources.fetch import ArchiveFetcher
from sheetpanel.sources.manifest import build_manifest
from sheetpanel.sources.warehouse import Warehouse


def weekly_by_region(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    release_week: int = RELEASE_WEEKS["region"],
    current_year: int = CURRENT_YEAR,
    strict: bool = False,
) -> DataFrame:
    """Build and publish weekly deaths by region from workbooks, using the current region ids for all years."""
    builder = _create_archive_builder(spark, data_dir, warehouse_dir, current_year)
    return builder.publish({"region": release_week}, strict)["region"]


def weekly_by_age(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    release_week: int = RELEASE_WEEKS["age"],
    current_year: int = CURRENT_YEAR,
    strict: bool = False,
) -> DataFrame:
    """Build and publish weekly deaths by age from workbooks, using the seven age bands common to all years."""
    builder = _create_archive_builder(spark, data_dir, warehouse_dir, current_year)
    return builder.publish({"age": release_week}, strict)["age"]


def weekly_by_age_gender(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    release_week: int = RELEASE_WEEKS["age_gender"],
    current_year: int = CURRENT_YEAR,
    strict: bool = False,
) -> DataFrame:
    """Build and publish weekly deaths by age and gender from workbooks, using the seven common age bands."""
    builder = _create_archive_builder(spark, data_dir, warehouse_dir, current_year)
    return builder.publish({"age_gender": release_week}, strict)["age_gender"]


def publish_release_week(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    release_week: int = LATEST_RELEASE_WEEK,
    current_year: int = CURRENT_YEAR,
    strict: bool = False,
) -> DataFrame:
    """Publish all datasets from each publisher's latest release up to `release_week` that contains all blocks."""
    return _union_datasets(
        _create_archive_builder(
            spark, data_dir, warehouse_dir, current_year
        ).publish_latest(release_week, strict)
    )


def rebuild_all_datasets(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    release_weeks: Mapping[str, int] = RELEASE_WEEKS,
) -> DataFrame:
    """Publish all datasets from the decoded sheets and return their union.

    Resuming an interrupted run builds only the datasets that are not yet up to date.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    SheetDatasetBuilder(InputTables(spark, data_dir), warehouse).bring_up_to_date(
        release_weeks.items()
    )
    return _union_datasets(
        {dataset: warehouse.load(get_table_name(dataset)) for dataset in release_weeks}
    )


def refresh_release_week(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    from_week: int = 20,
    to_week: int = 22,
) -> DataFrame:
    """Refresh the published region dataset from release `from_week` to `to_week` and return the changed rows.

    The result does not depend on the table's prior state, so rerunning after an interruption returns the same diff.
    """
    builder = SheetDatasetBuilder(
        InputTables(spark, data_dir), Warehouse(spark, warehouse_dir)
    )
    return diff_snapshots(*builder.move_on(("region", from_week), ("region", to_week)))


def combine_region_sources(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish `all_by_region`: regional deaths for all publishers, merged across all delivery channels.

    Names are trimmed the same way as in the sheets, so ids for earlier years in one channel can be
    backfilled from the current year in another. No other dataset is modified.
    """
    inputs = InputTables(spark, data_dir)
    builder = _create_archive_builder(spark, data_dir, warehouse_dir, CURRENT_YEAR)
    trimmed_cols = {name: clean_text(col(name)) for name in ("reg_nm", "reg_id")}
    manifest = build_manifest(builder.publishers, {"region": RELEASE_WEEKS["region"]})
    block_extractors = (
        lambda: builder.cut(manifest)[0],
        lambda: inputs.dataset_blocks("region"),
    )
    workbook_counts, sheet_counts = run_concurrently(
        spark, lambda extract: unpivot_region_blocks(extract()), block_extractors
    )
    feed = inputs.table("region_counts")
    get_latest = partial(standing, figure=REGION_FIGURE_KEY, keep=["deaths", "reg_id"])
    channels = {
        "workbooks": workbook_counts,
        "sheets": sheet_counts,
        "wide": stack_releases(spark, data_dir).withColumns(trimmed_cols),
        "feed": materialize(
            aggregate_with_skew_handling(
                feed, REGION_KEY, feed.count(), get_latest
            ).withColumns(trimmed_cols)
        ),
    }
    # Trimmed names are never empty, so "" is a safe null sentinel. It lets deduplication and id lookup share one shuffle.
    merged = merge_channels(
        **{name: df.fillna({"reg_nm": ""}) for name, df in channels.items()}
    )
    counts_with_ids = with_current_ids(merged.drop("col_no")).withColumn(
        "reg_nm", trimmed_cols["reg_nm"]
    )
    return builder.warehouse.publish(
        "all_by_region", counts_with_ids, partition_by="year"
    )


def publish_dataset(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Harmonize the age feed to the common bands and publish it as `feed_by_age_gender` with ordered category levels."""
    df = with_levels(
        harmonize_age_counts(InputTables(spark, data_dir).age_counts()),
        **AGE_CATEGORIES["age_gender"],
    )
    return Warehouse(spark, warehouse_dir).publish(
        "feed_by_age_gender", df, partition_by="year"
    )


def load_dataset(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the age feed, reload it by table name, and encode its categorical columns using the stored levels."""
    warehouse = Warehouse(spark, warehouse_dir)
    publish_dataset(spark, data_dir, warehouse.root)
    df = warehouse.load("feed_by_age_gender")
    return df.withColumns(
        {f"{column}_level": level_code(df, column) for column in ("age", "gender")}
    )


def _create_archive_builder(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, current_year: int
) -> WorkbookBuild:
    publishers, layouts, workbooks = map(
        InputTables(spark, data_dir).table, ("publishers", "layouts", "workbooks")
    )
    return WorkbookBuild(
        publishers,
        layouts,
        ArchiveFetcher(workbooks),
        Warehouse(spark, warehouse_dir),
        current_year,
    )


def _union_datasets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    combined = union_allow_missing_columns(
        *(df.withColumn("dataset", lit(name)) for name, df in datasets.items())
    )
    columns = [
        "dataset",
        "publisher_id",
        "reg_nm",
        "reg_id",
        "age",
        "gender",
        "week",
        "deaths",
        "year",
        "release_week",
    ]
    return combined.select(
        *(column for column in columns if column in combined.columns)
    )
