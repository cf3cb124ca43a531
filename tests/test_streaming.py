"""Tests that streaming output is independent of row order, batching, duplicates and restarts."""

import re
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from sheetpanel.cli import discover_jobs
from sheetpanel.plans.inputs import InputTables
from sheetpanel.sources.tables import read_stream
from sheetpanel.sources.warehouse import Warehouse
from sheetpanel.streaming.monitoring import stream_excess_alerts
from sheetpanel.streaming.sheets import (
    stream_latest_release,
    stream_workbooks,
    track_releases,
)
from sheetpanel.streaming.totals import stream_weekly_totals
from tests.compare import assert_same_rows
from tests.interruptions import stopped_before_commit
from tests.samples import (
    BASE_TIMESTAMP,
    make_counts_sheet,
    make_message,
    release,
    stored_rows,
    default_layouts,
    write_tables,
)
from tests.test_sheets_by_hand import sheet as small_sheet
from tests.test_sheets_by_hand import tables
from tests.workbook_writers import write_xls, write_xlsx

# Job name -> (output table, streaming inputs, static inputs).
STREAMING_JOBS = {
    "stream_latest_release": ("latest_blocks", ["releases"], ["sheet_rows", "layouts"]),
    "stream_block_readiness": (
        "block_readiness",
        ["sheet_rows"],
        ["releases", "layouts"],
    ),
    "stream_weekly_totals": ("weekly_totals", ["region_counts"], []),
    "stream_band_totals": ("band_totals", ["age_counts"], []),
    "stream_reconcile_feeds": ("feed_comparison", ["region_counts", "age_counts"], []),
    "stream_excess_alerts": ("excess_alerts", ["region_counts"], []),
    "stream_arrival_delays": ("arrival_delays", ["region_counts"], []),
}


def test_micro_batch_rewrites_only_affected_weeks(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path,
        region_counts=[make_message(week, 10, week=week) for week in range(1, 50)],
    )
    files_before = set(
        stream_weekly_totals(spark, data_dir, warehouse.root).inputFiles()
    )
    write_tables(tmp_path, region_counts=[make_message(100, 5, week=7, reg_nm="South")])
    files_after = set(
        stream_weekly_totals(spark, data_dir, warehouse.root).inputFiles()
    )
    assert files_before < files_after
    assert_same_rows(
        spark.read.parquet(*files_after - files_before).select("week", "deaths"),
        [(7, 15)],
    )


def test_alerts_are_raised_updated_and_retracted(spark, tmp_path, warehouse):
    history = [
        make_message(year, deaths, year=str(year))
        for year, deaths in [(2017, 9), (2018, 10), (2019, 11)]
    ]
    data_dir = write_tables(tmp_path, region_counts=history)
    for count_id, (deaths, is_raised) in enumerate(
        [(16, True), (20, True), (15, False), (30, True), (None, False)]
    ):
        write_tables(tmp_path, region_counts=[make_message(count_id, deaths)])
        expected = [(1, "North", 1, count_id, deaths, 10.0)] if is_raised else []
        assert_same_rows(
            stream_excess_alerts(spark, data_dir, warehouse.root), expected
        )


def test_revised_baseline_retracts_alert(spark, tmp_path, warehouse):
    history = [make_message(year, 10, year=str(year)) for year in (2017, 2018, 2019)]
    data_dir = write_tables(tmp_path, region_counts=[*history, make_message(1, 16)])
    assert stream_excess_alerts(spark, data_dir, warehouse.root).count() == 1
    write_tables(tmp_path, region_counts=[make_message(3000, 12, year="2018")])
    assert stream_excess_alerts(spark, data_dir, warehouse.root).count() == 0


def test_only_newer_readable_workbook_replaces_rows_for_url(spark, tmp_path, warehouse):
    # Synthetic workbooks; the one with ID 4 is deliberately truncated.
    large_xls = write_xls({"A": {1: [1], 2: [2]}, "B": {1: [3]}})
    small_xlsx = write_xlsx({"A": {1: [9]}})
    batches = [
        [
            (1, "a", BASE_TIMESTAMP, large_xls),
            (5, "b", BASE_TIMESTAMP, small_xlsx),
            (6, "b", BASE_TIMESTAMP - timedelta(1), large_xls),
            (8, "d", BASE_TIMESTAMP, large_xls),
        ],
        [
            (2, "a", BASE_TIMESTAMP, small_xlsx),
            (4, "b", BASE_TIMESTAMP + timedelta(1), large_xls[:700]),
            (9, "d", BASE_TIMESTAMP, write_xls({"Blank": {}})),
        ],
        [
            (3, "a", BASE_TIMESTAMP - timedelta(1), large_xls),
            (7, "c", BASE_TIMESTAMP, None),
        ],
    ]
    for batch in batches:
        data_dir = write_tables(tmp_path, workbooks=batch)
        with stopped_before_commit("workbook_rows"):
            stream_workbooks(spark, data_dir, warehouse.root)
        result_df = stream_workbooks(spark, data_dir, warehouse.root)
    assert_same_rows(result_df, [("a", "A", 1, 2, ["9"]), ("b", "A", 1, 5, ["9"])])
    failures_df = warehouse.load("unreadable_workbooks").select("source_id", "error")
    assert_same_rows(
        failures_df, [(4, "ValueError: the file is cut off"), (7, "the file is empty")]
    )


def test_running_stream_reads_new_sheets_and_quarantines_invalid_blocks(
    spark, tmp_path, warehouse
):
    sheet = make_counts_sheet(2018)
    data_dir = write_tables(
        tmp_path, releases=[], sheet_rows=[], layouts=default_layouts()
    )
    query = track_releases(
        read_stream(spark, data_dir, "releases"),
        InputTables(spark, data_dir),
        warehouse,
    ).start()
    try:
        for source_id, content in enumerate([sheet, sheet | {50: []}], 1):
            write_tables(
                tmp_path,
                sheet_rows=stored_rows(source_id, content),
                releases=[release(source_id, 2018)],
            )
            # Wait twice: the first call may return after a file listing that started before the files were written.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    blocks_df = warehouse.load("latest_blocks")
    assert_same_rows(
        blocks_df.select("dataset", "source_id").distinct(),
        [("region", 1), ("age", 2), ("age_gender", 2)],
    )
    quarantined_df = warehouse.load("unusable_blocks").select(
        "source_id", "dataset", "status", "first_bad_row"
    )
    assert_same_rows(quarantined_df, [(2, "region", "short_block", 50)])


def test_latest_blocks_are_not_shuffled_between_extraction_and_upsert(
    run, as_if_large, monkeypatch, capsys
):
    original_upsert = Warehouse.upsert

    def explain_and_upsert(warehouse, table_name, df, *keys):
        df.explain("formatted")
        return original_upsert(warehouse, table_name, df, *keys)

    monkeypatch.setattr(Warehouse, "upsert", explain_and_upsert)
    run(
        "stream_latest_release",
        **tables((release(1, 2019), small_sheet([1], [1], [1], [1], [1])))
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        re.search("body#|week_cells#|deaths#", columns) for columns in shuffle_inputs
    )
    assert (
        sum("cells#" in columns or "entry#" in columns for columns in shuffle_inputs)
        == 1
    )


@pytest.mark.parametrize("copies", [1, 2])
def test_latest_blocks_handle_ties_null_keys_and_duplicates(
    spark, tmp_path, warehouse, as_if_large, copies
):
    input_tables = tables(
        (
            release(1, 2019, published_at=BASE_TIMESTAMP),
            small_sheet([1], [], [], [2], [3]),
        ),
        (
            release(2, 2019, published_at=BASE_TIMESTAMP),
            small_sheet([4], [], [], [5], []),
        ),
        (release(3, 2019, published_at=None), small_sheet([6], [], [], [6], [6])),
        (release(4, 2019, publisher_id=None), small_sheet([7], [], [], [7], [7])),
        (release(5, 2019, sheet=None), small_sheet([8], [], [], [8], [8])),
        (release(6, 2009), {}),
    )
    data_dir = write_tables(
        tmp_path, **{name: rows * copies for name, rows in input_tables.items()}
    )
    latest_df = stream_latest_release(spark, data_dir, warehouse.root).filter(
        "week = 1"
    )
    # Releases and sheet rows are deduplicated, but each duplicate layout produces its own block.
    expected = [
        ("age", 2, "<1", 4),
        ("region", 1, "North", 2),
        ("region", 1, "South", 3),
    ] * copies
    assert_same_rows(
        latest_df.select("dataset", "source_id", "label", "deaths"), expected
    )
    quarantined_df = warehouse.load("unusable_blocks").filter(
        "dataset IS DISTINCT FROM 'age_gender'"
    )
    expected_statuses = [
        (2, "short_block"),
        (5, "no_sheet"),
        (5, "no_sheet"),
    ] * copies + [(6, "no_layout")]
    assert_same_rows(quarantined_df.select("source_id", "status"), expected_statuses)


def test_micro_batch_without_valid_blocks_writes_no_rows(run):
    assert run(
        "stream_latest_release",
        **tables((release(1, 2019), small_sheet([], [], [], [], [])))
    ).isEmpty()
