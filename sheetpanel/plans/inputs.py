"""Readers for the input tables used by the jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sheetpanel.keys import REGION_KEY, SHEET_KEY
from sheetpanel.operators.blocks import extract_blocks
from sheetpanel.operators.datasets import assemble_dataset, select_latest_releases
from sheetpanel.operators.standing import known_counts
from sheetpanel.presets import RELEASE_WEEKS
from sheetpanel.session import materialize
from sheetpanel.sources.tables import read_table, repartition_if_small


@dataclass(frozen=True)
class InputTables:
    """Reader for the tables in `data_dir`. Larger tables are repartitioned for parallelism if they have few files."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a table by name, without repartitioning."""
        return read_table(self.spark, self.data_dir, name)

    def workbooks(self) -> DataFrame:
        """Read the downloaded workbook files."""
        return repartition_if_small(self.table("workbooks"), ["source_id"])

    def sheet_rows(self) -> DataFrame:
        """Read the decoded sheet rows."""
        return repartition_if_small(self.table("sheet_rows"), SHEET_KEY)

    def release_sheets(self) -> DataFrame:
        """Return the expected data sheet for each release, with its publisher and year."""
        return self.table("releases").select(*SHEET_KEY, "publisher_id", "year")

    def blocks(self, requests: DataFrame) -> DataFrame:
        """Extract the requested blocks from the decoded sheets using the `layouts` table."""
        return extract_blocks(requests, self.sheet_rows(), self.table("layouts"))

    def dataset_blocks(self, name: str) -> DataFrame:
        """Extract and materialize the source blocks for a dataset."""
        return materialize(
            self.blocks(
                select_latest_releases(
                    self.table("releases"), [(name, RELEASE_WEEKS[name])]
                )
            )
        )

    def dataset(self, name: str) -> DataFrame:
        """Build a dataset from the decoded sheets without publishing it."""
        return assemble_dataset(name, self.dataset_blocks(name))

    def by_region(self, name: str) -> DataFrame:
        """Read a table of regional messages, repartitioning by region key if needed."""
        return repartition_if_small(self.table(name), REGION_KEY)

    def region_counts(self) -> DataFrame:
        """Read the regional feed messages."""
        return self.by_region("region_counts")

    def known_counts(self) -> DataFrame:
        """Return the latest regional counts, excluding those with a null region name, week or `deaths`."""
        return known_counts(self.region_counts())

    def age_counts(self) -> DataFrame:
        """Read the age and gender feed messages."""
        return repartition_if_small(self.table("age_counts"), ["publisher_id", "week"])
