"""Tests for reading individual ranges directly from synthetic workbooks and converting them to wide tables."""

from datetime import timedelta

import pytest

from sheetpanel.functions.numbers import lenient_int
from sheetpanel.operators.columns import (
    columns_except,
    transform_columns,
    rename_columns,
)
from sheetpanel.operators.wide_ranges import to_wide_table
from sheetpanel.plans import acquisition
from sheetpanel.sources.workbooks import RANGES_TYPE, decode_workbooks
from tests.compare import assert_same_rows, collect_rows
from tests.samples import BASE_TIMESTAMP, make_df, read_rows, write_tables
from tests.workbook_writers import write_xls, write_xlsx

SHEET = {
    1: ["A title in column A"],
    2: [None, "Region", 2, 1, "03", 7, 7],
    3: [None, "A note"],
    4: [None, " North ", 20, 10.9, 30, ":", 71, 80],
    6: [None, None, 21],
}


def make_layout(
    year: int, header_row: int = 2, first_row: int = 4, last_row: int = 7
) -> tuple:
    return (
        "region",
        str(year),
        header_row,
        first_row,
        last_row,
        None,
        None,
        None,
        None,
        None,
        1,
        2,
    )


@pytest.fixture
def site_dir(tmp_path) -> str:
    content_by_year = {
        2016: write_xlsx({"Weekly figures 2016": SHEET})[:-30],
        2017: write_xls({"weekly figures 2017": SHEET}),
        2018: write_xls({"Weekly figures 2018": {1: ["Above the range"]}}),
        2019: write_xlsx({"Notes": SHEET, "Weekly figures 2019": SHEET}),
    }
    workbooks = [
        (year, f"site/{year}/publishedweek52{year}.xls", BASE_TIMESTAMP, content)
        for year, content in content_by_year.items()
    ]
    workbooks.append(
        (
            9999,
            workbooks[0][1],
            BASE_TIMESTAMP - timedelta(1),
            write_xls({"Weekly figures 2016": SHEET}),
        )
    )
    layouts = [make_layout(year) for year in range(2016, 2021)]
    return write_tables(
        tmp_path,
        publishers=[(1, "Office", "site/", 2015)],
        workbooks=workbooks,
        layouts=layouts,
    )


@pytest.mark.parametrize("write", [write_xls, write_xlsx])
def test_decoder_returns_only_requested_rows(spark, write):
    content = write({"First": SHEET, "Second": SHEET, "Third": SHEET})
    ranges = [
        ("First", 3, 3),
        ("First", 5, 90),
        ("First", 6, 6),
        ("Second", 50, 60),
        ("Absent", 1, 5),
    ]
    files_df = spark.createDataFrame(
        [(content, ranges)], f"content binary, ranges {RANGES_TYPE}"
    )
    expected = [
        ("First", 3, [None, "A note"]),
        ("First", 5, []),
        ("First", 6, [None, None, "21"]),
        ("Second", 50, []),
    ]
    assert_same_rows(decode_workbooks(files_df).drop("error"), expected)


def test_range_rows_are_padded_and_unread_ranges_are_reported(
    spark, site_dir, warehouse
):
    cells_by_row = {
        2: ["Region", "2", "1", "03", "7", "7", None],
        3: ["A note", *[None] * 6],
        4: ["North", "20", "10.9", "30", ":", "71", "80"],
        6: [None, "21", *[None] * 5],
    }
    expected = [
        (1, "region", "2019", row_no, 2019, 2, cells_by_row.get(row_no, [None] * 7))
        for row_no in range(2, 8)
    ]
    assert_same_rows(
        acquisition.read_workbook_range(spark, site_dir, warehouse.root), expected
    )
    unread_df = (
        warehouse.load("unread_ranges")
        .filter("dataset = 'region'")
        .select("year", "status")
    )
    expected_statuses = {
        "2015": "no_layout",
        "2016": "unreadable",
        "2017": "no_sheet",
        "2018": "no_values",
        "2020": "missing",
    }
    assert_same_rows(unread_df, expected_statuses.items())
    assert_same_rows(
        warehouse.load("unreadable_range_files").select("source_id"), [(2016,)]
    )


def test_week_columns_match_by_name_and_unmatched_columns_are_preserved(
    spark, site_dir
):
    wide_df = acquisition.range_as_wide_table(spark, site_dir)
    unmatched_columns = ["week_03", "week_7...5", "week_7...6", "week_...7"]
    blank_row = (None, None, None, [None] * 4)
    rows = {
        4: ("North", 10, 20, [30, None, 71, 80]),
        5: blank_row,
        6: (None, None, 21, [None] * 4),
        7: blank_row,
    }
    expected = [
        (1, "2019", row_no, "", *row[:3], *[None] * 51, unmatched_columns, row[3])
        for row_no, row in rows.items()
    ]
    assert_same_rows(wide_df, expected)
    assert wide_df.dtypes[5:7] == [("week_1", "int"), ("week_2", "int")]


def test_to_wide_table_names_columns_from_header_row(spark, warehouse):
    workbooks_df = make_df(
        spark,
        "workbooks",
        [(1, "file", BASE_TIMESTAMP, write_xls({"Any name": SHEET}))],
    )
    requests_df = make_df(
        spark,
        "url string, sheet string, year string",
        [("file", "Any name", year) for year in ("1", "2")],
    )
    ranges_df = acquisition.load_workbook_ranges(
        requests_df,
        workbooks_df,
        make_df(spark, "layouts", [make_layout(1, 2, 3, 4), make_layout(2, 3)]),
        warehouse,
    )
    wide_df = to_wide_table(ranges_df.filter("year = '1'"))
    assert wide_df.columns == [
        "row_no",
        "Region",
        "2",
        "1",
        "03",
        "7...5",
        "7...6",
        "...7",
    ]
    typed_df = transform_columns(
        rename_columns(wide_df, {2: "reg_nm"}),
        columns_except(wide_df, 1, 2),
        lenient_int,
    )
    assert_same_rows(
        typed_df, [(3, "A note", *[None] * 6), (4, "North", 20, 10, 30, None, 71, 80)]
    )
    with pytest.raises(ValueError, match="different headers"):
        to_wide_table(ranges_df)


def test_sample_ranges_match_slices_of_full_scans(spark, sample_dir):
    decoded_rows = collect_rows(
        acquisition.scan_xls(spark, sample_dir).union(
            acquisition.scan_xlsx(spark, sample_dir)
        )
    )
    cells_by_key = {row[:3]: row[3] for row in decoded_rows}
    sorted_workbooks = sorted(
        read_rows(sample_dir, "workbooks"),
        key=lambda row: (row["fetched_at"], row["source_id"]),
    )
    latest_id_by_url = {row["url"]: row["source_id"] for row in sorted_workbooks}
    row_bounds = {
        (row["dataset"], row["year"]): (row["header_row"], row["last_row"] + 1)
        for row in read_rows(sample_dir, "layouts")
    }
    expected = []
    for publisher, dataset, year, url, sheet, _ in collect_rows(
        acquisition.release_manifest(spark, sample_dir)
    ):
        rows = {
            row_no: cells_by_key.get((latest_id_by_url.get(url), sheet, row_no), ())
            for row_no in range(*row_bounds.get((dataset, year), [0]))
        }
        if used_columns := [
            column
            for cells in rows.values()
            for column, cell in enumerate(cells)
            if cell
        ]:
            for row_no, cells in rows.items():
                padded_cells = (*cells, *[None] * (max(used_columns) + 1))[
                    min(used_columns) : max(used_columns) + 1
                ]
                expected.append(
                    (
                        publisher,
                        dataset,
                        year,
                        row_no,
                        latest_id_by_url[url],
                        min(used_columns) + 1,
                        padded_cells,
                    )
                )
    assert len(expected) > 1000
    assert_same_rows(acquisition.read_workbook_range(spark, sample_dir), expected)
