"""Tests for workbook decoding. All files are synthetic, and some are deliberately corrupted."""

import struct
from collections import Counter
from datetime import timedelta
from random import Random

import pytest

from sheetpanel.plans.acquisition import scan_xls, scan_xlsx, workbook_inventory
from sheetpanel.sources.workbooks import (
    decode_workbooks,
    read_workbook_files,
    get_readable_rows,
    get_unreadable_files,
)
from tests.compare import assert_same_rows, collect_rows
from tests.samples import BASE_TIMESTAMP, make_df, read_rows, write_tables
from tests.workbook_writers import (
    ERROR,
    Formula,
    build_xls_workbook,
    build_biff_record,
    build_biff_substream,
    write_xls,
    write_xlsx,
    build_xlsx_workbook,
)

parametrize_formats = pytest.mark.parametrize("write", [write_xls, write_xlsx])


def decode(spark, *contents):
    return decode_workbooks(
        make_df(spark, "source_id bigint, content binary", list(enumerate(contents)))
    )


def decode_cells_by_row(spark, content) -> dict[int, tuple]:
    decoded_df = decode(spark, content)
    assert collect_rows(get_unreadable_files(decoded_df)) == []
    return dict(collect_rows(decoded_df.select("row_no", "cells")))


@parametrize_formats
def test_all_cell_types_round_trip(spark, write):
    long_strings = ["é" * 20_000, "ł\U0001d400" * 7_000]
    workbook = {
        " Terms & notes": {1: long_strings},
        "Empty": {2: [None, None, " ", ERROR]},
        "Ług": {
            2: [
                None,
                " padded\t",
                "\xa0kept",
                "",
                7,
                -3,
                2.0**40,
                0.1,
                1 / 3,
                1e-7,
                True,
                ERROR,
                False,
                None,
            ],
            4: [
                Formula(" text"),
                Formula(2.5),
                Formula(ERROR),
                Formula(True),
                Formula(""),
            ],
            5: [*[None] * 30, 0],
            6: [None, " "],
        },
    }
    numbers = ["7", "-3", "1099511627776", "0.1", "0.3333333333333333", "0.0000001"]
    expected = [
        (0, " Terms & notes", 1, long_strings),
        (0, "Ług", 1, []),
        (
            0,
            "Ług",
            2,
            [None, "padded", "\xa0kept", None, *numbers, "TRUE", None, "FALSE"],
        ),
        (0, "Ług", 3, []),
        (0, "Ług", 4, ["text", "2.5", None, "TRUE"]),
        (0, "Ług", 5, [*[None] * 30, "0"]),
    ]
    assert_same_rows(get_readable_rows(decode(spark, write(workbook))), expected)


@parametrize_formats
def test_large_sheet_of_random_doubles_round_trips_exactly(spark, write):
    rng = Random(1)
    numbers = {
        row_no: rng.uniform(-1, 1) * 10 ** rng.randint(-20, 20)
        for row_no in range(1, 9_000)
    }
    cells_by_row = decode_cells_by_row(
        spark, write({"Tall": {row_no: [number] for row_no, number in numbers.items()}})
    )
    assert {row_no: float(text) for row_no, (text,) in cells_by_row.items()} == numbers


def test_xlsx_rich_text_escapes_dates_and_implicit_cell_references(spark):
    shared_strings_xml = (
        "<si><r><t>Week</t></r><r><t> number</t></r><rPh><t>hint</t></rPh></si>"
    )
    rows_xml = (
        '<row><c t="s"><v>0</v></c>'
        '<c t="inlineStr"><is><r><t>a_x000D_b</t></r><r><t>_x005F_x0041_</t></r></is></c></row>'
        '<row r="3"><c r="B3" t="d"><v>2020-01-03T12:00:00</v></c><c><f>B3</f></c><c><v>1E2</v></c></row>'
    )
    expected = {
        1: ("Week number", "a\rb_x0041_"),
        2: (),
        3: (None, "43833.5", None, "100"),
    }
    assert (
        decode_cells_by_row(
            spark, build_xlsx_workbook({"Sheet": rows_xml}, shared_strings_xml)
        )
        == expected
    )


def test_xls_rk_numbers_rich_text_and_charts(spark):
    # RK-encoded numbers: 1.0 and 0.01 as doubles, then 1234567 and 12345.67 as integers.
    rk_values = b"".join(
        struct.pack("<HI", 0, number)
        for number in (0x3FF00000, 0x3FF00001, 0x004B5A1E, 0x004B5A1F)
    )
    # A string with one formatting run and phonetic data, which switches to UTF-16 in its CONTINUE record.
    sst_records = (
        build_biff_record(0xFC, struct.pack("<IIHBHI", 2, 2, 3, 0x0C, 1, 3) + b"ab")
        + build_biff_record(0x3C, b"\x01" + "ł".encode("utf-16-le") + bytes(2))
        + build_biff_record(0x3C, bytes(5) + struct.pack("<HB", 1, 0) + b"z")
    )
    sheet_records = (
        build_biff_record(
            0xBD, struct.pack("<HH", 0, 1) + rk_values + struct.pack("<H", 4)
        )
        + build_biff_substream(
            0x20, build_biff_record(0x203, struct.pack("<HHHd", 0, 0, 0, 99))
        )
        + b"".join(
            build_biff_record(0xFD, struct.pack("<HHHI", 1, index, 0, index))
            for index in (0, 1)
        )
        + build_biff_record(0x204, struct.pack("<HHHHB", 1, 2, 0, 6, 0) + b"inline")
    )
    expected = {
        1: (None, "1", "0.01", "1234567", "12345.67"),
        2: ("abł", "z", "inline"),
    }
    assert (
        decode_cells_by_row(
            spark, build_xls_workbook({"Sheet": sheet_records}, sst_records)
        )
        == expected
    )


def test_decodes_xls_exceeding_header_difat_capacity(spark):
    rows = {row_no: [f"{row_no:05}" * 6_000] for row_no in range(1, 260)}
    content = write_xls({"Notes": rows})
    assert len(content) > 109 * 128 * 512
    assert decode_cells_by_row(spark, content) == {
        row_no: tuple(cells) for row_no, cells in rows.items()
    }


@parametrize_formats
def test_truncated_or_unsupported_files_yield_error_and_no_rows(spark, write):
    content = write({"Sheet": {row_no: ["text", row_no] for row_no in range(1, 300)}})
    truncated_files = [
        content[:length] for length in [*range(0, len(content), 97), len(content) - 1]
    ]
    decoded_df = decode(
        spark,
        None,
        b"<html>",
        build_xls_workbook({"Secret": b""}, build_biff_record(0x2F)),
        *truncated_files,
    )
    assert collect_rows(get_readable_rows(decoded_df)) == []
    assert get_unreadable_files(decoded_df).count() == len(truncated_files) + 3


@parametrize_formats
def test_corrupt_files_do_not_fail_job(spark, write):
    rng = Random(2)
    content = write({"Sheet": {1: ["text", 1.5, 2]}})

    def make_corrupt_copy() -> bytes:
        return bytes(
            rng.randrange(256) if rng.random() < 0.004 else byte for byte in content
        )

    decoded_df = decode(spark, *(make_corrupt_copy() for _ in range(200)))
    assert (
        get_readable_rows(decoded_df)
        .join(get_unreadable_files(decoded_df), "source_id")
        .count()
        == 0
    )


def test_directory_read_detects_format_by_content_not_extension(spark, tmp_path):
    (tmp_path / "2019").mkdir()
    (tmp_path / "2019" / "a.xlsx").write_bytes(write_xls({"A": {1: [1]}}))
    (tmp_path / "b.xls").write_bytes(write_xlsx({"B": {1: [2]}}))
    rows_df = get_readable_rows(
        decode_workbooks(read_workbook_files(spark, str(tmp_path)))
    )
    assert_same_rows(rows_df.drop("url"), [("A", 1, ["1"]), ("B", 1, ["2"])])


@pytest.fixture
def downloads_dir(tmp_path) -> str:
    xls_content = write_xls({"B": {1: [1]}, "A": {}})
    xlsx_content = write_xlsx({"C": {1: [2]}})
    workbooks = [
        (5, "a.xls", BASE_TIMESTAMP, xls_content),
        (4, "a.xls", BASE_TIMESTAMP + timedelta(1), xls_content[:600]),
        (2, "b.XLS", BASE_TIMESTAMP, xls_content),
        (6, "c.xls", BASE_TIMESTAMP, xlsx_content),
        (7, "c.xls", BASE_TIMESTAMP, b"<html>"),
        (8, "d.xlsx", BASE_TIMESTAMP, b""),
        (9, "e.xlsx", BASE_TIMESTAMP, None),
    ]
    return write_tables(tmp_path, workbooks=workbooks)


def test_scans_store_rows_and_quarantine_unreadable_files(
    spark, downloads_dir, warehouse
):
    assert_same_rows(
        scan_xls(spark, downloads_dir, warehouse.root),
        [(5, "B", 1, ["1"]), (2, "B", 1, ["1"])],
    )
    assert_same_rows(
        scan_xlsx(spark, downloads_dir, warehouse.root), [(6, "C", 1, ["2"])]
    )
    assert_same_rows(
        warehouse.load("xls_unreadable"), [(4, "ValueError: the file is cut off")]
    )
    assert warehouse.load("xlsx_rows").count() == 1


def test_inventory(spark, downloads_dir):
    sizes = {
        row["source_id"]: len(row["content"] or b"")
        for row in read_rows(downloads_dir, "workbooks")
    }
    expected = [
        (5, "xls", sizes[5], False, ["B", "A"], False, 2),
        (4, "xls", 600, False, None, True, 4),
        (2, "xls", sizes[2], True, ["B", "A"], True, 2),
        (6, "xlsx", sizes[6], True, ["C"], False, 6),
        (7, "other", 6, False, None, True, 7),
        (8, "empty", 0, False, None, True, None),
        (9, "empty", 0, False, None, True, None),
    ]
    assert_same_rows(workbook_inventory(spark, downloads_dir), expected)


def test_sample_workbooks_decode_identically_after_format_conversion(spark, sample_dir):
    for scan, write in ((scan_xls, write_xlsx), (scan_xlsx, write_xls)):
        rows, workbooks = collect_rows(scan(spark, sample_dir)), {}
        for source_id, sheet, row_no, cells in rows:
            workbooks.setdefault(source_id, {}).setdefault(sheet, {})[row_no] = cells
        assert (
            Counter(cell for row in rows for cell in row[3])["Week number"]
            >= len(workbooks)
            > 5
        )
        converted_df = get_readable_rows(decode(spark, *map(write, workbooks.values())))
        assert_same_rows(converted_df.drop("source_id"), [row[1:] for row in rows])
