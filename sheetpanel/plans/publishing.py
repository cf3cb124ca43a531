"""Build and publish datasets, either from workbooks or from already decoded sheets.

Each dataset is published as `weekly_by_<dataset>`, partitioned by year. The companion table
`weekly_by_<dataset>_skipped` lists the publishers and years that produced no rows, with the reason.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from sheetpanel.keys import PUBLISHER_YEAR_KEY
from sheetpanel.operators.blocks import (
    OK,
    extract_blocks,
    require_none_skipped,
    skipped_blocks,
)
from sheetpanel.operators.datasets import (
    Target,
    assemble_dataset,
    select_latest_releases,
)
from sheetpanel.operators.groups import broadcast_if_small
from sheetpanel.operators.layouts import resolve_layouts
from sheetpanel.operators.reshape import union_allow_missing_columns, union_tables
from sheetpanel.plans.inputs import InputTables
from sheetpanel.presets import CURRENT_YEAR, DATASETS, RELEASE_WEEKS
from sheetpanel.session import materialize, materialize_as_table, run_concurrently
from sheetpanel.sources.fetch import Fetcher
from sheetpanel.sources.landing import land_workbooks
from sheetpanel.sources.manifest import build_manifest, build_weekly_manifest
from sheetpanel.sources.tables import fingerprint_tables
from sheetpanel.sources.warehouse import Warehouse
from sheetpanel.sources.workbooks import (
    decode_workbooks,
    collect_ranges_per_file,
    get_readable_rows,
    get_unreadable_files,
)

RELEASE_REPORT = "release_report"


def get_table_name(dataset: str) -> str:
    """Return the name of a dataset's published table."""
    return f"weekly_by_{dataset}"


@dataclass(frozen=True)
class WorkbookBuild:
    """Fetches, decodes, extracts, reconciles and publishes datasets, reading shared workbooks only once."""

    publishers: DataFrame
    layouts: DataFrame
    fetcher: Fetcher
    warehouse: Warehouse
    current_year: int = CURRENT_YEAR

    def publish(
        self, release_weeks: Mapping[str, int] = RELEASE_WEEKS, strict: bool = False
    ) -> dict[str, DataFrame]:
        """Publish each dataset in `release_weeks` from that week's release and return the published tables.

        If `strict` is set and any entry produces no rows, raise `InvalidBlocksError` without publishing.
        """
        blocks, skipped = self.cut(
            build_manifest(self.publishers, release_weeks, self.current_year)
        )
        if strict:
            require_none_skipped(skipped)

        def publish_dataset(dataset: str) -> tuple[str, DataFrame]:
            return dataset, _publish_with_report(
                dataset, blocks, skipped, self.warehouse, self.current_year
            )

        return dict(
            run_concurrently(self.warehouse.spark, publish_dataset, release_weeks)
        )

    def publish_latest(
        self, release_week: int, strict: bool = False
    ) -> dict[str, DataFrame]:
        """Publish every `release_by_<dataset>` from each publisher's latest complete release up to `release_week`.

        Current-year rows record the week used in the `release_week` column. `release_report` lists entries
        that produced no rows and publishers with status `fell_back` or `no_release`. If `strict` is set and
        the report is not empty, raise `InvalidBlocksError` without publishing.
        """
        blocks, report = self._cut_latest(release_week)
        if strict:
            require_none_skipped(report)
        self.warehouse.publish(RELEASE_REPORT, report)
        week_lookup = broadcast_if_small(
            blocks.select(*PUBLISHER_YEAR_KEY, "release_week").dropna().distinct()
        )

        def publish_dataset(dataset: str) -> tuple[str, DataFrame]:
            df = assemble_dataset(dataset, blocks, self.current_year)
            with_release_week = df.join(week_lookup, PUBLISHER_YEAR_KEY, "left").select(
                *df.columns, "release_week"
            )
            return dataset, self.warehouse.publish(
                f"release_by_{dataset}", with_release_week, "year"
            )

        return dict(run_concurrently(self.warehouse.spark, publish_dataset, DATASETS))

    def cut(self, manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the blocks extracted for a manifest, and the entries that produced no rows with the reason."""
        requests = manifest.drop("is_current")
        requested_files = collect_ranges_per_file(
            resolve_layouts(requests, self.layouts), "url"
        )
        landing = land_workbooks(requested_files, self.fetcher, self.warehouse)
        decoded = materialize(
            decode_workbooks(landing.files.withColumnRenamed("url", "source_id"))
        )
        requests = requests.withColumnRenamed("url", "source_id")
        blocks = materialize(
            extract_blocks(requests, get_readable_rows(decoded), self.layouts)
        )
        return blocks, _with_file_failure_status(
            skipped_blocks(blocks), landing.outcomes, get_unreadable_files(decoded)
        )

    def _cut_latest(self, release_week: int) -> tuple[DataFrame, DataFrame]:
        """Extract blocks from each publisher's latest complete release, falling back one release per pass.

        An earlier week is fetched only after all later ones have failed.
        """
        manifest = build_manifest(
            self.publishers, dict.fromkeys(DATASETS, release_week), self.current_year
        )
        past_years = [manifest.filter(~col("is_current")).drop("is_current")]
        candidates = build_weekly_manifest(
            self.publishers, release_week, self.current_year
        )
        available = self.fetcher.served(candidates.select("url").distinct())
        pending = materialize_as_table(candidates.join(available, "url", "semi"))
        release_key = ["publisher_id", "release_week"]
        usable_blocks, reports = [], []
        while past_years or not pending.isEmpty():
            latest = pending.groupBy("publisher_id").agg(
                F.max("release_week").alias("release_week")
            )
            blocks, skipped = self.cut(
                union_allow_missing_columns(
                    pending.join(latest, release_key, "semi"), *past_years
                )
            )
            failed = blocks.filter(col("status") != OK).select(*release_key).dropna()
            usable_blocks.append(blocks.join(failed, release_key, "anti"))
            reports.append(skipped)
            pending = materialize_as_table(
                pending.join(failed, "publisher_id", "semi").join(
                    latest, release_key, "anti"
                )
            )
            past_years = []

        blocks = union_tables(*usable_blocks)
        selected = blocks.groupBy("publisher_id").agg(
            F.max("release_week").alias("release_week")
        )
        expected = (
            manifest.filter("is_current")
            .select(*PUBLISHER_YEAR_KEY)
            .distinct()
            .join(selected, "publisher_id", "left")
        )
        status = when(col("release_week").isNull(), "no_release").otherwise("fell_back")
        stale_publishers = expected.filter(
            ~col("release_week").eqNullSafe(release_week)
        ).withColumn("status", status)
        return blocks, union_allow_missing_columns(*reports, stale_publishers)


class SheetDatasetBuilder:
    """Publishes datasets from the decoded sheets.

    Each table stores a fingerprint of its parameters and input files. Later runs use it to skip
    tables that are up to date and to rebuild those built from stale input.
    """

    def __init__(
        self,
        inputs: InputTables,
        warehouse: Warehouse,
        current_year: int = CURRENT_YEAR,
    ):
        self.inputs = inputs
        self.warehouse = warehouse
        self.current_year = current_year
        self._files = fingerprint_tables(
            inputs.spark, inputs.data_dir, ["releases", "sheet_rows", "layouts"]
        )

    def bring_up_to_date(self, targets: Iterable[Target]) -> None:
        """Publish the targets whose table fingerprint is missing or stale. Expects one target per dataset."""
        if stale_targets := [
            target for target in targets if not self._is_current(target)
        ]:
            run_concurrently(
                self.inputs.spark,
                partial(self.publish, self.cut(stale_targets)),
                stale_targets,
            )

    def move_on(
        self, old_target: Target, new_target: Target
    ) -> tuple[DataFrame, DataFrame]:
        """Make `new_target` the current version of its dataset and return the old and new versions.

        The old version is looked up by its fingerprint. If it was never published, it is published first.
        """
        table_name = get_table_name(new_target[0])
        old_df = self.warehouse.load_stamped(table_name, self._stamp(old_target))
        if old_df is None:
            blocks = self.cut([old_target, new_target])
            return self.publish(blocks, old_target), self.publish(blocks, new_target)
        self.bring_up_to_date([new_target])
        return old_df, self.warehouse.load(table_name)

    def cut(self, targets: Iterable[Target]) -> DataFrame:
        """Extract the blocks for all targets in a single pass over the sheets."""
        releases = select_latest_releases(
            self.inputs.table("releases"), targets, self.current_year
        )
        return materialize(self.inputs.blocks(releases))

    def publish(self, blocks: DataFrame, target: Target) -> DataFrame:
        """Publish one target from the blocks that `cut` extracted for it and return the published table."""
        dataset, week = target
        blocks = blocks.filter(
            col("release_week").isNull() | (col("release_week") == week)
        )
        return _publish_with_report(
            dataset,
            blocks,
            skipped_blocks(blocks),
            self.warehouse,
            self.current_year,
            self._stamp(target),
        )

    def _is_current(self, target: Target) -> bool:
        return self.warehouse.stamp(get_table_name(target[0])) == self._stamp(target)

    def _stamp(self, target: Target) -> str:
        dataset, week = target
        return f"{dataset}/{self.current_year}/{week}/{self._files}"


def _publish_with_report(
    dataset: str,
    blocks: DataFrame,
    skipped: DataFrame,
    warehouse: Warehouse,
    current_year: int,
    fingerprint: str | None = None,
) -> DataFrame:
    """Publish the skipped-entries report and then the dataset, so a fingerprinted table always has its report."""
    table_name = get_table_name(dataset)
    warehouse.publish(
        f"{table_name}_skipped", skipped.filter(col("dataset") == dataset)
    )
    return warehouse.publish(
        table_name,
        assemble_dataset(dataset, blocks, current_year, by_band=False),
        "year",
        fingerprint,
    )


def _with_file_failure_status(
    skipped: DataFrame, downloads: DataFrame, unreadable: DataFrame
) -> DataFrame:
    """Set `status` to `missing`, `empty` or `unreadable` where a sheet is absent because of a file-level failure."""
    failures = (
        downloads.filter(col("status") != "landed")
        .select("url", col("status").alias("failure"), "error")
        .unionByName(
            unreadable.select(
                col("source_id").alias("url"),
                lit("unreadable").alias("failure"),
                "error",
            )
        )
    )
    joined = skipped.withColumnRenamed("source_id", "url").join(failures, "url", "left")
    return joined.withColumn("status", coalesce("failure", "status")).drop("failure")
