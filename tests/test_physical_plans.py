"""Tests for the physical plans Spark chooses when inputs are too large to repartition up front."""

import re

import pytest

from sheetpanel.cli import discover_jobs
from sheetpanel.sources.fetch import ArchiveFetcher
from sheetpanel.sources.landing import land_workbooks
from sheetpanel.sources.tables import read_table
from tests.compare import assert_matches_sql


@pytest.fixture
def plan_of(spark, sample_dir, monkeypatch, capsys):
    def explain_job(job_name: str) -> str:
        discover_jobs()[job_name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr("sheetpanel.sources.tables.MAX_SPREAD", 1)
    return explain_job


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_sheet_joins_broadcast_only_layouts_and_measured_ranges(plan_of):
    plan = plan_of("reconcile_totals")
    broadcast_inputs = re.findall(
        r"^\(\d+\) BroadcastExchange\nInput .*", plan, re.MULTILINE
    )
    assert len(broadcast_inputs) == 2 and not re.search(
        "cells|grid", "".join(broadcast_inputs)
    )
    assert "ShuffledHashJoin" in plan


def test_sheet_rows_are_shuffled_once_when_ranges_exceed_broadcast_limit(
    plan_of, as_if_large
):
    plan = plan_of("label_blocks")
    source_id_attr = re.search(r"Output .*(source_id#\d+L).*cells#", plan)[1]
    assert len(re.findall(rf"\) Exchange\nInput .*{source_id_attr}", plan)) == 1


def test_sheets_over_broadcast_limit_are_prefiltered_by_name(
    spark, sample_dir, plan_of, monkeypatch
):
    monkeypatch.setattr("sheetpanel.operators.groups.MAX_BROADCAST_BYTES", 4000)
    assert re.search(
        r"BroadcastExchange\nInput \[2\]: \[sheet#\d+, layouts#",
        plan_of("label_blocks"),
    )
    assert_matches_sql(
        discover_jobs()["extract_blocks"](spark, sample_dir),
        "extract_blocks",
        sample_dir,
    )


def test_only_previously_landed_workbooks_are_shuffled_for_decoding(
    spark, sample_dir, warehouse, as_if_large, capsys
):
    workbooks_df = read_table(spark, sample_dir, "workbooks")
    for expected_content_shuffles in (0, 1):
        landing = land_workbooks(
            workbooks_df.select("url").distinct(),
            ArchiveFetcher(workbooks_df),
            warehouse,
        )
        landing.files.explain("formatted")
        assert (
            len(re.findall(r"Exchange\nInput .*content", capsys.readouterr().out))
            == expected_content_shuffles
        )


def test_latest_counts_use_filter_pushdown_and_column_pruning_without_sort(plan_of):
    plan = plan_of("excess_by_region")
    (pushed_filters,), (read_schema,) = (
        re.findall(f"{label}: (.*)", plan) for label in ("PushedFilters", "ReadSchema")
    )
    assert (
        "GreaterThanOrEqual(year,2015)" in pushed_filters
        and "IsNotNull(reg_nm)" in pushed_filters
    )
    assert "received_at" not in read_schema and "reg_id" not in read_schema
    assert "partial_max_by" in plan and "Sort" not in plan


def test_top_regions_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 3, Partial", plan_of("hardest_hit_regions"))
