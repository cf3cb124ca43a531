"""Tests for jobs that process decoded sheets, using synthetic sheets with hand-computed results."""

from tests.compare import assert_same_rows
from tests.samples import BASE_TIMESTAMP, release, stored_rows

LAYOUTS = [
    (dataset, year, 1, *row_range, None, None, *block_spec, None, 1, 2)
    for year in ("2015", "2019", "2020")
    for dataset, row_range, block_spec in [
        ("age", (2, 2), (None, None)),
        ("age_gender", (3, 4), (1, ["Men", "Women"])),
        ("region", (5, 6), (None, None)),
    ]
]


def sheet(
    everyone: list, men: list, women: list, north: list, south: list
) -> dict[int, list]:
    rows = [
        ["Week number", 1, 2, 53],
        ["<1", *everyone],
        ["<1", *men],
        ["<1", *women],
        ["North", *north],
        ["South", *south],
    ]
    return dict(enumerate(rows, 1))


def tables(*release_sheets: tuple[dict, dict]) -> dict[str, list]:
    rows = [
        row
        for release_row, cells in release_sheets
        for row in stored_rows(release_row["source_id"], cells)
    ]
    return {
        "releases": [release_row for release_row, _ in release_sheets],
        "sheet_rows": rows + rows[:3],
        "layouts": LAYOUTS,
    }


INCONSISTENT_TABLES = tables(
    (release(1, 2015), sheet([5, 5, 5], [2, 2, ":"], [3, 4, 3], [1, 1, 1], [4, 4, 4]))
)


def test_flags_year_without_layout(run):
    resolved_df = run(
        "resolve_layout", releases=[release(1, 2019), release(2, 2009)], layouts=LAYOUTS
    )
    matched = [(1, "age", 2, True), (1, "age_gender", 3, True), (1, "region", 5, True)]
    unmatched = [(2, dataset, None, False) for _, dataset, _, _ in matched]
    assert_same_rows(
        resolved_df.select("source_id", "dataset", "first_row", "has_layout"),
        matched + unmatched,
    )


def test_numeric_blocks_end_at_missing_or_text_rows(run):
    rows = {
        1: [1, 2, 3],
        2: [None, " Week number "],
        3: ["a", 1, 2, 3],
        4: [4, 5, 6],
        6: ["b", 1, 2, 3],
        7: ["c", 1, 2, ":"],
    }
    blocks_df = run(
        "locate_blocks",
        sheet_rows=stored_rows(1, rows) * 2 + stored_rows(2, {1: [1, 2, 3]}),
    )
    assert_same_rows(
        blocks_df,
        [(1, "Figures", 1, 2, 3, 4, "a", "4"), (1, "Figures", 2, 2, 6, 6, "b", "b")],
    )


def test_cell_profile_assigns_one_class_per_cell_and_deduplicates_rows(run):
    rows = stored_rows(
        1, {1: [None, " ", " 12 ", "-3", "1,234", " : "]}
    ) * 3 + stored_rows(2, {1: [":"], 2: []})
    assert_same_rows(
        run("cell_quality_profile", sheet_rows=rows),
        [(1, "Figures", 2, 3, 2, 2, 1, 1, 3, 5)],
    )
    assert_same_rows(
        run("frequent_cell_texts", sheet_rows=rows), [(":", 2, 3), ("1,234", 1, 3)]
    )


def test_revisions_break_publication_time_ties_by_source_id(run):
    def make_release_sheet(source_id: int, north: list) -> tuple[dict, dict]:
        return release(source_id, 2020, published_at=BASE_TIMESTAMP), sheet(
            [], [], [], north, [1, 1, 1]
        )

    revisions_df = run(
        "release_revisions",
        **tables(
            make_release_sheet(3, [7, ":", 9]),
            make_release_sheet(1, [5, 6]),
            make_release_sheet(2, [7, ":", 9]),
        )
    )
    assert_same_rows(
        revisions_df,
        [
            (2, "North", 1, 1, "2020", 1, 5, 7, 2),
            (2, "North", 2, 1, "2020", 1, 6, None, None),
        ],
    )


def test_reconcile_totals_reports_status_per_week(run):
    expected = [
        (1, 5, 5, 5, 0, 0, "agrees"),
        (2, 5, 5, 6, 0, 1, "differs"),
        (53, 5, 5, None, 0, None, "unknown"),
    ]
    assert_same_rows(
        run("reconcile_totals", **INCONSISTENT_TABLES).drop(
            "source_id", "publisher_id", "year"
        ),
        expected,
    )


def test_gender_sum_mismatches_ignore_suppressed_counts(run):
    assert_same_rows(
        run("gender_sum_mismatches", **INCONSISTENT_TABLES),
        [(1, "<1", 2, 1, "2015", 5, 2, 4, 1)],
    )


def test_excess_by_age_gender_uses_only_weeks_with_baseline(run):
    release_sheets = [
        (release(1, 2015), sheet([], [1, ":", 4], [0, 0, 0], [], [])),
        (release(2, 2019), sheet([], [2, ":"], [0, 0], [], [])),
        (release(3, 2020, release_week=22), sheet([], [5, 100, 6], [1], [], [])),
    ]
    expected = [
        (1, "<1", "Men", 2, 11, 5.5, 5.5, 2.0),
        (1, "<1", "Women", 1, 1, 0.0, 1.0, None),
    ]
    assert_same_rows(run("excess_by_age_gender", **tables(*release_sheets)), expected)
