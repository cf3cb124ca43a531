"""Generate small tables with frequent edge cases. All data is synthetic, including the corrupted text."""

import itertools
from datetime import datetime, timedelta
from random import Random

from tests.samples import (
    COARSE_LABELS,
    FINE_LABELS,
    BASE_TIMESTAMP,
    make_counts_sheet,
    release,
    stored_rows,
    default_layouts,
)

EDGE_CASE_CELLS = [
    *[
        None,
        "",
        " \t",
        ":",
        " 7 ",
        "7\n",
        "\xa07",
        "٣",
        "1,234",
        "12f",
        "1_000",
        "0x1A",
        "NaN",
        "Inf",
    ],
    *[
        "12.7",
        "-12.7",
        "12.",
        ".5",
        "+3",
        "1e3",
        "1e999",
        "2147483647.9",
        "2147483648",
        "-2147483648",
        "9" * 400,
    ],
]
EDGE_CASE_NAMES = [
    None,
    "",
    "Region A",
    "region a",
    " Region B",
    "Région C",
    "Re\u0301gion C",
    "Ａ",
    "\U0001d400",
]
EDGE_CASE_AGES = [
    None,
    "",
    " 85+",
    "95+",
    "90",
    "10-19",
    "5 to 9",
    "20–24",
    "0-0",
    "1e1-2e1",
    "under 1 year",
]

# Local times around the start of daylight saving time, one of which does not exist in Europe/London.
DST_TIMESTAMPS = [
    datetime(2020, 3, 29, 0, 45),
    datetime(2020, 3, 29, 1, 30),
    datetime(2020, 3, 29, 2, 15),
]


def generate_messy_tables(seed: int = 7) -> dict[str, list]:
    rng = Random(seed)
    releases, sheet_rows = _generate_releases(rng)
    return {
        "publishers": [
            (1, "A", "https://a.example/%2f", 2013),
            (2, None, None, 2010),
            (3, "A", "", 2021),
        ],
        "layouts": _layouts(),
        "releases": releases,
        "sheet_rows": _duplicate_and_shuffle(rng, sheet_rows),
        "wide_legacy": _generate_wide_rows(rng, weeks=52, labels=1),
        "wide_recent": _generate_wide_rows(rng, weeks=53, labels=2),
        "region_counts": _generate_feed(rng, _generate_region_records(rng)),
        "age_counts": _generate_feed(rng, _generate_age_records(rng)),
        "region_age_deaths": _generate_feed(
            rng, _generate_yearly_records(rng, scale=1), suppressed=0.003
        ),
        "population": [
            row | {"estimate_id": row["count_id"], "persons": row["deaths"]}
            for row in _generate_feed(
                rng, _generate_yearly_records(rng, scale=300), suppressed=0.003
            )
        ],
    }


def _layouts() -> list[dict]:
    overrides = {
        ("age_gender", "2014"): {"gap_last": None},
        ("age_gender", "2015"): {"block_rows": None},
        ("age_gender", "2016"): {"block_labels": None},
        ("age_gender", "2017"): {"block_labels": ["Men"]},
        ("region", "2018"): {"id_col": None},
    }
    layouts = [
        layout | overrides.get((layout["dataset"], layout["year"]), {})
        for layout in default_layouts()
    ]
    return [
        layout
        for layout in layouts
        if (layout["dataset"], layout["year"]) != ("age", "2011")
    ]


def _generate_releases(rng: Random) -> tuple[list, list]:
    releases, rows = [], []
    for source_id in rng.sample(range(1, 500), 60):
        year = rng.choice([2009, 2011, *range(2014, 2020), 2019, 2020, 2020, 2020])
        publisher_id = rng.choice([1, 1, 2])
        week = rng.choice([20, 22, 22, 23, None])
        published_at = BASE_TIMESTAMP + timedelta(days=rng.randrange(3))
        releases.append(
            release(
                source_id,
                year,
                publisher_id=publisher_id,
                release_week=week,
                published_at=published_at,
            )
        )
        sheet = make_counts_sheet(year, week or 53, decoys=source_id % 2 == 0)
        if rng.random() < 0.7:
            sheet = _maybe_corrupt_sheet(rng, sheet)
        sheet_name = rng.choice(["Figures"] * 15 + ["figures", "Figures "])
        rows += stored_rows(source_id, sheet, sheet_name, publisher_id)
        rows += stored_rows(
            source_id,
            {1: [], 70_000: rng.sample(EDGE_CASE_CELLS, 2)},
            "Notes",
            publisher_id,
        )
    return releases, rows


def _maybe_corrupt_sheet(rng: Random, sheet: dict[int, list]) -> dict[int, list]:
    for cells in sheet.values():
        label_index = max(
            index for index, cell in enumerate(cells) if isinstance(cell, str)
        )
        if cells[0] == "Week number":
            cells[rng.randrange(2, 20)] = rng.choice([None, "7", " 7", "07", "9*"])
        elif rng.random() < 0.1:
            cells[label_index] = rng.choice(
                EDGE_CASE_NAMES
                if cells[label_index].startswith("Region")
                else EDGE_CASE_AGES
            )
        elif len(cells) > 5 and rng.random() < 0.3:
            cells[rng.randrange(2, len(cells))] = rng.choice(EDGE_CASE_CELLS)
        if rng.random() < 0.01:
            cells += [None, " ", "note", ""]
    target_row_no = rng.choice([*sheet, sorted(sheet)[1]])
    corrupted_sheets = [
        {row_no: [" ", None, *cells] for row_no, cells in sheet.items()},
        {row_no + 1: cells for row_no, cells in sheet.items()},
        {row_no: cells for row_no, cells in sheet.items() if row_no != target_row_no},
        {row_no: cells for row_no, cells in sheet.items() if row_no < target_row_no},
        sheet | {target_row_no: sheet[target_row_no][:1]},
    ]
    return rng.choice(corrupted_sheets + [sheet] * 7)


def _generate_wide_rows(rng: Random, weeks: int, labels: int) -> list[tuple]:
    rows = []
    for edge_case_rate in [0, 0.02, 0.5, 1] * 5:
        cells = (
            rng.choice(EDGE_CASE_CELLS) if rng.random() < edge_case_rate else str(week)
            for week in range(weeks)
        )
        rows.append(
            (
                rng.randrange(3),
                str(2000 + weeks - 38),
                *rng.sample(EDGE_CASE_NAMES, labels),
                *cells,
            )
        )
    return _duplicate_and_shuffle(rng, rows)


def _generate_region_records(rng: Random) -> list[dict]:
    records = []
    regions = [*itertools.product([1, 2], EDGE_CASE_NAMES), (3, "Alone"), (4, "Closed")]
    for index, (publisher_id, name) in enumerate(regions):
        base_count = [0, 3, 40, 40, 900][index % 5]
        years = range(2012, 2018) if publisher_id == 4 else [2009, *range(2013, 2022)]
        for year in (year for year in years if rng.random() < 0.92):
            region_ids = [
                None,
                f"{name}-id",
                f"{name}-id",
                f"shared-{rng.randrange(150)}",
            ]
            for week in [None, -1, *range(55)]:
                spike_factor = (
                    3
                    if year == 2020 and 10 < (week or 0) < 16 or rng.random() < 0.01
                    else 1
                )
                record = {
                    "publisher_id": publisher_id,
                    "reg_nm": name,
                    "year": str(year),
                    "week": week,
                }
                records.append(
                    record
                    | {
                        "reg_id": rng.choice(region_ids),
                        "level": base_count * spike_factor,
                    }
                )
    return records


def _generate_age_records(rng: Random) -> list[dict]:
    return [
        {
            "publisher_id": publisher_id,
            "age": age,
            "gender": gender,
            "year": str(year),
            "week": week,
            "level": base_count,
        }
        for publisher_id, base_count, years in [
            (1, 20, [2014, 2016, 2017, 2019, 2020, 2021]),
            (2, 0, [2019, 2020]),
        ]
        for year in years
        for age in (FINE_LABELS if year == 2020 else COARSE_LABELS)
        + rng.sample(EDGE_CASE_AGES, 8)
        for gender in ["Men", "Women", "men", None]
        for week in [None, 1, 2, year - 2010]
    ]


def _generate_yearly_records(rng: Random, scale: int) -> list[dict]:
    regions = [
        *itertools.product([1, 2], EDGE_CASE_NAMES),
        (3, f"Known to table {scale} only"),
    ]
    age_labels = ["<1", "1-4", " 5-9", "15-44", "45-64", "65-74", "75-84", "90+"]
    return [
        {
            "publisher_id": publisher_id,
            "reg_nm": name,
            "year": str(year),
            "age": age,
            "gender": gender,
        }
        | {"level": scale * rng.choice([-5, 0, 0, 0, *range(1, 300)])}
        for publisher_id, name in regions
        for year in rng.sample(range(2014, 2022), 7)
        for age in age_labels + rng.sample(EDGE_CASE_AGES, 2)
        for gender in ["Men", "Women", rng.choice(["men", None])]
    ]


def _generate_feed(
    rng: Random, records: list[dict], suppressed: float = 0.015
) -> list[dict]:
    revisions = [
        record
        for record in records
        for _ in range(rng.choice([0, *[1] * 60, *[2] * 10, 3, 3, 6]))
    ]
    messages = []
    for count_id, record in zip(
        rng.sample(range(-(10**6), 10**6), len(revisions)), revisions
    ):
        issued_at = rng.choice(
            [*DST_TIMESTAMPS, datetime(2018, 12, 31), datetime(2020, 4, 30)]
        )
        delay = timedelta(
            seconds=rng.choice([-0.5, 0, 59.999999, 86_400, 86_400.000001, 4_000_000])
        )
        deaths = (
            None
            if rng.random() < suppressed
            else round(record["level"] * rng.uniform(0.8, 1.2))
        )
        timestamps = {"issued_at": issued_at, "received_at": issued_at + delay}
        messages.append(
            record | timestamps | {"count_id": count_id * 10**12, "deaths": deaths}
        )
    return _duplicate_and_shuffle(rng, messages)


def _duplicate_and_shuffle(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows
