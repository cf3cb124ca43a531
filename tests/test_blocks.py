"""Test block validation and extraction on synthetic sheets."""

import pytest

from sheetpanel.operators.blocks import InvalidBlocksError
from sheetpanel.operators.layouts import resolve_layouts
from sheetpanel.operators.sheets import block_cells, get_requested_entries
from sheetpanel.plans.sheet_quality import duplicate_releases, infer_layouts
from sheetpanel.plans.sheets import extract_blocks, select_sheet_range, validate_blocks
from sheetpanel.presets import ons_layouts
from sheetpanel.streaming.sheets import stream_block_readiness
from tests.compare import assert_same_rows
from tests.samples import (
    make_arrow_table,
    make_counts_sheet,
    make_df,
    release,
    stored_rows,
    default_layouts,
    write_tables,
)

DATASETS = ["region", "age", "age_gender"]


@pytest.fixture
def flawed_dir(tmp_path) -> str:
    sheet = make_counts_sheet(2018)
    rows = [
        *stored_rows(1, sheet),
        *stored_rows(2, sheet),
        *stored_rows(3, sheet, name="figures"),
        *stored_rows(4, sheet | {4: ["Week number", None, " "]}),
        *stored_rows(
            5,
            {
                row_no: cells
                for row_no, cells in sheet.items()
                if row_no not in (45, 50)
            },
        ),
        *stored_rows(6, {500: ["a stray row"]}),
    ]
    releases = [
        release(source_id, 2009 if source_id == 2 else 2018)
        for source_id in range(1, 7)
    ]
    return write_tables(
        tmp_path, releases=releases, sheet_rows=rows, layouts=default_layouts()
    )


def test_preset_layouts(spark):
    assert_same_rows(ons_layouts(spark), make_arrow_table("layouts", default_layouts()))


def test_invalid_blocks_are_quarantined_with_reason(spark, flawed_dir, warehouse):
    validation_df = validate_blocks(spark, flawed_dir, warehouse.root)
    reasons = {2: "no_layout", 3: "no_sheet", 4: "no_header", 6: "no_header"}
    expected = [
        (source_id, dataset, reason, None)
        for source_id, reason in reasons.items()
        for dataset in DATASETS
    ]
    rejected_df = warehouse.load("rejected_blocks").select(
        "source_id", "dataset", "status", "first_bad_row"
    )
    assert_same_rows(rejected_df, [*expected, (5, "region", "short_block", 45)])
    assert validation_df.filter("status = 'ok' AND week_columns = 52").count() == 5


def test_strict_validation_raises_after_writing_quarantine_table(
    spark, flawed_dir, warehouse
):
    with pytest.raises(InvalidBlocksError, match="'short_block': 1"):
        validate_blocks(spark, flawed_dir, warehouse.root, strict=True)
    assert warehouse.load("rejected_blocks").count() == 13


def test_skipped_blocks_and_missing_sheets_are_reported(spark, flawed_dir, warehouse):
    assert_same_rows(
        extract_blocks(spark, flawed_dir, warehouse.root)
        .select("source_id")
        .distinct(),
        [(1,), (5,)],
    )
    skipped_df = (
        warehouse.load("skipped_blocks").select("source_id", "status").distinct()
    )
    assert_same_rows(
        skipped_df,
        enumerate(
            ["no_layout", "no_sheet", "no_header", "short_block", "no_header"], 2
        ),
    )
    select_sheet_range(spark, flawed_dir, warehouse.root)
    assert_same_rows(warehouse.load("absent_sheets").select("source_id"), [(3,)])


def test_columns_and_gender_are_resolved_by_position_only(spark, tmp_path):
    layout = ("age_gender", "2020", 2, 4, 7, 5, 6, 1, ["Men", "Women"], None, 1, 2)
    sheet = {
        7: [None, "Men ", "5.9"],
        1: ["A title in column A"],
        2: ["", "Week number", "1", "2", "2"],
        6: [None, "in the gap", "9"],
        4: [None, None, ":", "2", "3", "4"],
    }
    rows = stored_rows(1, sheet) * 2
    data_dir = write_tables(
        tmp_path, releases=[release(1, 2020)], sheet_rows=rows, layouts=[layout]
    )
    weeks = [1, None, None, None]
    men = [
        (4, col_no, None, "Men", *cell)
        for col_no, cell in enumerate(zip(weeks, [None, 2, 3, 4]), 2)
    ]
    women = [
        (7, col_no, "Men", "Women", *cell)
        for col_no, cell in enumerate(zip(weeks, [5, None, None, None]), 2)
    ]
    cells_df = extract_blocks(spark, data_dir).select(
        "row_no", "col_no", "label", "gender", "week", "deaths"
    )
    assert_same_rows(cells_df, men + women)


@pytest.mark.parametrize("top", [65_533, 70_000, 5_000_000])
def test_supports_large_row_offset_between_header_and_block(spark, tmp_path, top):
    sheet = {
        2: ["Week number", 1, 2, 3],
        **{top + index: [name, index, 0, 0] for index, name in enumerate("ABCDEFGH")},
    }
    layout = ("region", "2020", 2, top, top + 7, None, None, None, None, None, 1, 2)
    rows = stored_rows(1, sheet) + stored_rows(2, sheet)
    data_dir = write_tables(
        tmp_path,
        releases=[release(1, 2020), release(2, 2021)],
        sheet_rows=rows,
        layouts=[layout],
    )
    first_week_df = (
        extract_blocks(spark, data_dir).filter("week = 1").select("row_no", "deaths")
    )
    assert_same_rows(first_week_df, [(top + index, index) for index in range(8)])
    assert_same_rows(
        stream_block_readiness(spark, data_dir), [(1, "region", 9, 9, None, True)]
    )
    inferred_df = (
        infer_layouts(spark, data_dir)
        .filter("fits")
        .select("source_id", "header_row", "first_row", "last_row")
    )
    assert_same_rows(inferred_df, [(2, 2, top, top + 7)])


def test_returns_cells_only_for_requested_headers_and_blocks(spark):
    sheet = make_counts_sheet(2018)
    rows = make_df(
        spark,
        "sheet_rows",
        stored_rows(1, sheet) + stored_rows(1, sheet, "Notes") + stored_rows(2, sheet),
    )
    layouts = make_df(spark, "layouts", default_layouts()).filter("dataset = 'region'")
    entries_df = get_requested_entries(
        resolve_layouts(make_df(spark, "releases", [release(1, 2018)]), layouts),
        rows,
        block_cells,
    )
    assert_same_rows(
        entries_df.select("source_id", "sheet").distinct(), [(1, "Figures")]
    )
    assert_same_rows(
        entries_df.filter("size(entry.cells) > 0").select("entry.row_no"),
        zip([4, *range(43, 53)]),
    )


def test_duplicate_detection_compares_only_cell_text_and_position(spark, tmp_path):
    sheets = [
        {1: ["a", None, "b"], 2: ["c"]},
        {1: [" a", "", "b\n", None], 2: ["c"], 3: [" "]},
        {1: ["a", "b"], 2: ["c"]},
        {2: ["a", None, "b"], 1: ["c"]},
        {1: ["A", None, "b"], 2: ["c"]},
        {1: [" "]},
    ]
    rows = [
        row
        for source_id, sheet in enumerate(sheets)
        for row in stored_rows(source_id, sheet)
    ]
    releases = [release(source_id, 2019) for source_id in range(len(sheets))]
    data_dir = write_tables(tmp_path, releases=releases, sheet_rows=rows + rows[:1])
    duplicate_groups = duplicate_releases(spark, data_dir).select(
        "source_id", "original_id", "copies"
    )
    assert_same_rows(
        duplicate_groups, [(0, 0, 2), (1, 0, 2), (2, 2, 1), (3, 3, 1), (4, 4, 1)]
    )
