"""Data quality jobs that check the cell values, structure and consistency of the decoded sheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sheetpanel.analysis import cells, releases, structure
from sheetpanel.models.layout_proposals import propose_layouts
from sheetpanel.models.row_roles import predict_roles
from sheetpanel.operators.layouts import expand_by_dataset
from sheetpanel.plans.inputs import InputTables
from sheetpanel.presets import CURRENT_YEAR, DATASETS


def lenient_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct cell text as a number. Decimals are truncated and invalid values become null."""
    return cells.profile_cell_values(InputTables(spark, data_dir).sheet_rows())


def cell_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and blank, clean, irregular and text cells per publisher and sheet name."""
    return cells.quality_profile(InputTables(spark, data_dir).sheet_rows())


def frequent_cell_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels and missing-value markers that occur frequently across all sheets."""
    return cells.find_frequent_texts(InputTables(spark, data_dir).sheet_rows())


def locate_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each sheet's header and runs of numeric rows, as a starting point for a new year's layout."""
    return structure.find_numeric_runs(InputTables(spark, data_dir).sheet_rows())


def classify_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sheet row's role from its cells for the last two years, alongside the role its layout assigns."""
    inputs = InputTables(spark, data_dir)
    return predict_roles(
        inputs.release_sheets(),
        inputs.sheet_rows(),
        inputs.table("layouts"),
        CURRENT_YEAR - 1,
    )


def infer_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and validate a sheet and layout for each block that does not match the known layouts."""
    inputs = InputTables(spark, data_dir)
    return propose_layouts(
        inputs.release_sheets(), inputs.sheet_rows(), inputs.table("layouts")
    )


def duplicate_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group releases with the same sheet content per publisher and year, so duplicates can be skipped."""
    inputs = InputTables(spark, data_dir)
    return releases.find_duplicate_releases(
        inputs.table("releases"), inputs.sheet_rows()
    )


def release_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the regional counts that changed between a publisher's consecutive releases."""
    return releases.find_revised_figures(
        _load_blocks(InputTables(spark, data_dir), ["region"])
    )


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the weekly totals match across each release's three blocks."""
    return releases.reconcile_block_totals(
        _load_blocks(InputTables(spark, data_dir), DATASETS)
    )


def gender_sum_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each release's age bands and weeks where the counts for men and women do not sum to the total."""
    return releases.find_gender_mismatches(
        _load_blocks(InputTables(spark, data_dir), ["age", "age_gender"])
    )


def _load_blocks(inputs: InputTables, datasets: Sequence[str]) -> DataFrame:
    return inputs.blocks(expand_by_dataset(inputs.table("releases"), datasets))
