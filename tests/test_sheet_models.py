"""Tests for sheet row classification and layout inference."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from sheetpanel.operators.blocks import extract_blocks, unpivot_blocks
from sheetpanel.plans.sheet_quality import classify_sheet_rows, infer_layouts
from sheetpanel.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows, run_reference_sql
from tests.samples import (
    make_counts_sheet,
    read_rows,
    release,
    stored_rows,
    default_layouts,
    write_tables,
)


def layout_role(layouts: list[dict], row_no: int) -> str:
    def contains_row(layout):
        gap = layout["gap_first"], layout["gap_last"]
        return layout["first_row"] <= row_no <= layout["last_row"] and (
            None in gap or not gap[0] <= row_no <= gap[1]
        )

    if any(layout["header_row"] == row_no for layout in layouts):
        return "header"
    datasets = {layout["dataset"] for layout in layouts if contains_row(layout)}
    return "region" if "region" in datasets else "age" if datasets else "other"


def test_classifies_every_recent_row_from_cell_values_only(spark, data_dir):
    year_by_sheet = {
        (row["source_id"], row["sheet"]): row["year"]
        for row in read_rows(data_dir, "releases")
    }
    layouts = read_rows(data_dir, "layouts")
    expected = {}
    for row in read_rows(data_dir, "sheet_rows"):
        year = year_by_sheet.get((row["source_id"], row["sheet"]), "")
        year_layouts = [layout for layout in layouts if layout["year"] == year]
        if (
            year >= "2019"
            and year_layouts
            and any(cell and cell.strip(" \t\r\n") for cell in row["cells"])
        ):
            expected[
                row["source_id"],
                row["row_no"],
                layout_role(year_layouts, row["row_no"]),
            ] = tuple(row["cells"])
    rows = collect_rows(classify_sheet_rows(spark, data_dir))
    assert_same_rows([row[:3] for row in rows], expected)
    assert len({(expected[row[:3]], row[3]) for row in rows}) == len(
        set(expected.values())
    )


def test_row_classifier_is_accurate_on_held_out_years(spark, sample_dir):
    predictions_pdf = classify_sheet_rows(spark, sample_dir).toPandas()
    is_correct = predictions_pdf.layout_role == predictions_pdf.predicted_role
    assert is_correct.mean() > 0.97
    assert is_correct.groupby(predictions_pdf.layout_role).mean().min() > 0.9


def test_inferred_layouts_recover_counts_from_shifted_sheets(spark, tmp_path):
    old_sheet = make_counts_sheet(2010, decoys=False)
    new_sheet = make_counts_sheet(2020, 22, decoys=False)
    # Synthetic cases: unknown year, cells shifted down and right, wrong sheet name, swapped genders, missing row.
    shifted_sheet = {
        row_no + 3: [None, " ", *cells] for row_no, cells in new_sheet.items()
    }
    shifted_sheet[8][4:6] = [None, "2*"]
    sheet_rows = [
        *stored_rows(1, old_sheet),
        *stored_rows(2, shifted_sheet),
        *stored_rows(3, new_sheet, name="Sheet1"),
        *stored_rows(
            3,
            {row_no: cells for row_no, cells in new_sheet.items() if row_no < 42},
            name="Totals by cause",
        ),
        *stored_rows(4, old_sheet | {24: ["Females"], 33: ["Males"]}),
        *stored_rows(5, new_sheet | {90: []}),
    ]
    releases = [
        release(source_id, year)
        for source_id, year in enumerate([2009, 2020, 2020, 2009, 2020, 2020], 1)
    ]
    data_dir = write_tables(
        tmp_path, releases=releases, sheet_rows=sheet_rows, layouts=default_layouts()
    )

    inferred_df = infer_layouts(spark, data_dir)
    expected_fit_counts = [
        (1, True, 3),
        (2, True, 3),
        (3, True, 3),
        (4, True, 3),
        (5, False, 1),
        (6, False, 3),
    ]
    assert_same_rows(
        inferred_df.groupBy("source_id", "fits").count(), expected_fit_counts
    )
    assert_same_rows(
        inferred_df.where("source_id = 4 AND block_rows = 7").select("block_labels"),
        [(["Women", "Men"],)],
    )

    layouts_df = inferred_df.where("fits OR lost_rows = 1")
    sheet_rows_df = read_table(spark, data_dir, "sheet_rows")
    blocks_df = extract_blocks(
        layouts_df.select("source_id", "sheet", "dataset"), sheet_rows_df, layouts_df
    )
    grouped_counts = (
        unpivot_blocks(blocks_df).where("week = 3").groupBy("source_id", "dataset")
    )
    stats_df = grouped_counts.agg(
        F.min("deaths"), F.max("deaths"), count("label"), count("reg_id")
    )
    old_stats = [
        ("age", 1603, 2203, 7, 0),
        ("age_gender", 2503, 4003, 14, 0),
        ("region", 4303, 5203, 10, 0),
    ]
    new_stats = [
        ("age", 2203, 4103, 20, 0),
        ("age_gender", 4403, 8503, 40, 0),
        ("region", 8703, 9603, 10, 10),
    ]
    expected = [
        (source_id, *stats)
        for source_id, rows in enumerate(
            [old_stats, new_stats, new_stats, old_stats], 1
        )
        for stats in rows
    ]
    assert_same_rows(stats_df, [*expected, (5, "region", 8703, 9603, 9, 9)])


def test_inferred_layouts_flag_truncated_sheets(spark, tmp_path):
    sheet = make_counts_sheet(2010, decoys=False) | {
        5: ["Last day", *range(52)],
        7: ["All deaths", *range(52)],
    }
    rows = [
        row
        for last_row in (30, 46)
        for row in stored_rows(last_row, sheet)
        if row[3] <= last_row
    ]
    releases = [release(30, 2010), release(46, 2010)]
    data_dir = write_tables(
        tmp_path, releases=releases, sheet_rows=rows, layouts=default_layouts()
    )
    inferred_df = infer_layouts(spark, data_dir).select(
        "source_id", "dataset", "first_row", "lost_rows", "fits"
    )
    expected = [
        (30, "region", None, None),
        (30, "age_gender", None, None),
        (46, "region", 43, 6),
    ]
    assert_same_rows(inferred_df, [(*layout, False) for layout in expected])


def test_layout_inference_returns_one_row_per_rejected_block(spark, data_dir):
    rejected = [
        row[:3]
        for row in collect_rows(run_reference_sql("validate_blocks", data_dir))
        if row[2] != "ok"
    ]
    assert_same_rows(
        infer_layouts(spark, data_dir).select("source_id", "dataset", "problem"),
        rejected,
    )
