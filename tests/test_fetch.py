"""Tests for listing and fetching workbooks. All sites and files are synthetic."""

import hashlib
from datetime import timedelta
from io import BytesIO
from unittest.mock import Mock
from urllib.error import HTTPError

import pytest

from sheetpanel.plans.acquisition import fetch_releases
from sheetpanel.presets import ONS_URL_PREFIX, ons_publishers
from sheetpanel.sources.fetch import WebFetcher
from sheetpanel.sources.landing import (
    reset_downloads,
    land_workbooks,
    read_landed_workbooks,
)
from sheetpanel.sources.manifest import build_manifest
from tests.compare import assert_same_rows, collect_rows
from tests.samples import BASE_TIMESTAMP, make_df, write_tables


def test_builds_manifest_for_ons_preset(spark):
    entries = {
        (dataset, year): (url.removeprefix(ONS_URL_PREFIX), sheet)
        for _, dataset, year, url, sheet, _ in collect_rows(
            build_manifest(ons_publishers(spark))
        )
    }
    assert (len(entries), len(set(entries.values()))) == (33, 12)
    assert entries["age", "2015"] == (
        "2015/publishedweek2015.xls",
        "Weekly Figures 2015",
    )
    assert entries["age", "2016"] == (
        "2016/publishedweek522016.xls",
        "Weekly figures 2016",
    )
    assert entries["age", "2020"] == (
        "2020/publishedweek202020.xlsx",
        "Weekly figures 2020",
    )
    assert entries["region", "2020"] == (
        "2020/publishedweek222020.xlsx",
        "Weekly figures 2020",
    )


def test_fetch_releases_lands_latest_download_idempotently(spark, tmp_path, warehouse):
    urls = [f"site/{year}/publishedweek52{year}.xls" for year in (2018, 2019)]
    urls += [f"site/2020/publishedweek{week}2020.xlsx" for week in (20, 22)]
    workbooks = [
        (9, urls[0], BASE_TIMESTAMP - timedelta(1), b"older"),
        (1, urls[0], BASE_TIMESTAMP, b"tied"),
        (2, urls[0], BASE_TIMESTAMP, b"served"),
        (3, urls[1], BASE_TIMESTAMP, b"superseded"),
        (4, urls[1], BASE_TIMESTAMP, None),
        (5, urls[2], BASE_TIMESTAMP, b""),
        (6, "site/unneeded.xls", BASE_TIMESTAMP, b"ignored"),
    ]
    publishers = [(1, "A", "site/", 2018), (2, "B", "site/", 2020)]
    data_dir = write_tables(tmp_path, workbooks=workbooks, publishers=publishers)
    expected = [
        (urls[0], 3, "landed", 6, hashlib.sha256(b"served").hexdigest()),
        (urls[1], 3, "empty", None, None),
        (urls[2], 2, "empty", None, None),
        (urls[3], 4, "missing", None, None),
    ]
    for _ in range(2):
        assert_same_rows(fetch_releases(spark, data_dir, warehouse.root), expected)
        assert_same_rows(read_landed_workbooks(warehouse), [(urls[0], b"served")])


def test_rerun_downloads_only_failed_urls(spark, tmp_path, warehouse):
    files = [tmp_path / f"{i}.xls" for i in range(6)]
    manifest_df = make_df(
        spark,
        "url string",
        [(file.as_uri(),) for file in files] + [("not an address",)],
    )
    fetcher = WebFetcher(attempts=1, wave_size=3, allow_files=True)
    for file in files[:4]:
        file.write_bytes(b"first")
    outcomes_df = land_workbooks(manifest_df, fetcher, warehouse).outcomes
    status_counts_df = outcomes_df.groupBy("status", outcomes_df.error.isNull()).count()
    assert_same_rows(status_counts_df, [("landed", True, 4), ("missing", False, 3)])

    for file in files:
        file.write_bytes(b"second")
    outcomes_df = land_workbooks(manifest_df, fetcher, warehouse).outcomes
    assert_same_rows(
        outcomes_df.filter("status != 'landed'").select("url"), [("not an address",)]
    )
    contents = [b"first"] * 4 + [b"second"] * 2
    assert_same_rows(
        read_landed_workbooks(warehouse),
        [(file.as_uri(), content) for file, content in zip(files, contents)],
    )

    reset_downloads(warehouse)
    land_workbooks(manifest_df, fetcher, warehouse)
    assert_same_rows(
        read_landed_workbooks(warehouse).select("content"), [(b"second",)] * 6
    )


def test_rejects_file_urls_by_default(tmp_path):
    (tmp_path / "private").write_bytes(b"not for the landing table")
    assert WebFetcher().download((tmp_path / "private").as_uri()) == (
        None,
        "not a web address",
    )


@pytest.mark.parametrize(
    ("code", "content"), [(503, b"workbook"), (429, b"workbook"), (404, None)]
)
def test_retries_only_transient_errors(monkeypatch, code, content):
    url = "https://office.example/figures.xls"
    responses = [
        HTTPError(url, code, "refused", {}, None),
        TimeoutError(),
        BytesIO(b"workbook"),
    ]
    monkeypatch.setattr("sheetpanel.sources.fetch.urlopen", Mock(side_effect=responses))
    monkeypatch.setattr("sheetpanel.sources.fetch.time", Mock())
    assert WebFetcher().download(url)[0] == content
