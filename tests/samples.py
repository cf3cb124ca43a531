"""Builders for small input tables. All names and values in the tests are synthetic."""

import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sheetpanel.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}

WEEK_COLUMNS_DDL = ", ".join(f"w{week} string" for week in range(1, 53))
ALL_SCHEMAS = SCHEMAS | {
    "wide_legacy": f"publisher_id bigint, year string, area string, {WEEK_COLUMNS_DDL}",
    "wide_recent": f"publisher_id bigint, year string, area_code string, area string, {WEEK_COLUMNS_DDL}, w53 string",
}

BASE_TIMESTAMP = datetime(2020, 6, 1, 12)

COARSE_LABELS = ["Under 1 year", "01-14", "15-44", "45-64", "65-74", "75-84", "85+"]
FINE_LABELS = ["<1", "1-4", *(f"{age}-{age + 4}" for age in range(5, 90, 5)), "90+"]
REGION_NAMES = [f"Region {letter}" for letter in "ABCDEFGHIJ"]


def make_arrow_table(table_or_ddl: str, rows: Sequence[dict | tuple]) -> pa.Table:
    """Build an Arrow table using a named input table's schema or a DDL schema string."""
    fields = (
        column.split()
        for column in ALL_SCHEMAS.get(table_or_ddl, table_or_ddl).split(",")
    )
    schema = pa.schema({name: ARROW_TYPES[data_type] for name, data_type in fields})
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, table_or_ddl: str, rows: Sequence[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_or_ddl, rows),
        ALL_SCHEMAS.get(table_or_ddl, table_or_ddl),
    )


def write_tables(data_dir: Path, **tables: Sequence[dict | tuple]) -> str:
    """Append a Parquet file to each table in `data_dir`, using an atomic rename so streams never read partial files."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        file_name = f"{uuid.uuid4().hex}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(name, rows), table_dir / f".{file_name}")
        (table_dir / f".{file_name}").rename(table_dir / file_name)
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def make_message(count_id: int, deaths: int | None, **overrides) -> dict:
    """Build a region or age feed message. By default, `issued_at` increases with `count_id`."""
    issued_at = BASE_TIMESTAMP + timedelta(seconds=count_id)
    defaults = {"publisher_id": 1, "reg_nm": "North", "year": "2020", "week": 1}
    return (
        defaults
        | {
            "count_id": count_id,
            "deaths": deaths,
            "issued_at": issued_at,
            "received_at": issued_at,
        }
        | overrides
    )


def get_latest_deaths(messages: list[dict]) -> dict[tuple, int | None]:
    """Return the latest death count per publisher, region name, year and week, excluding null keys."""
    sorted_messages = sorted(
        messages, key=lambda row: (row["issued_at"], row["count_id"])
    )
    latest = {
        (row["publisher_id"], row["reg_nm"], row["year"], row["week"]): row["deaths"]
        for row in sorted_messages
    }
    return {key: deaths for key, deaths in latest.items() if None not in key}


def read_region_series(data_dir: str) -> dict[tuple, dict[tuple[int, int], int]]:
    """Return the latest counts by (year, week) for each publisher and region name, excluding null counts."""
    series = {}
    for (publisher_id, name, year, week), deaths in get_latest_deaths(
        read_rows(data_dir, "region_counts")
    ).items():
        if deaths is not None:
            series.setdefault((publisher_id, name), {})[int(year), week] = deaths
    return series


def expected_block_starts(year: int) -> dict[str, int]:
    """Return a year's header and block start rows, hardcoded independently of the presets under test."""
    start_rows = {
        2011: (4, 17, 26, 35, 44),
        2014: (3, 16, 25, 34, 43),
        2020: (5, 22, 44, 66, 87),
    }
    return dict(
        zip(
            ["header", "everyone", "men", "women", "regions"],
            start_rows.get(year, (4, 16, 25, 34, 43)),
        )
    )


def make_counts_sheet(
    year: int, release_week: int = 53, decoys: bool = True
) -> dict[int, list]:
    """Build a year's sheet keyed by row number. Each count is `100 * row_no + week` to identify its source cell."""
    start_rows = expected_block_starts(year)
    weeks = range(1, 54 if year in (2015, 2020) else 53)
    padding = [None] if year >= 2016 else []
    sheet = {
        1: ["Deaths by week"],
        start_rows["header"]: ["Week number", *padding, *weeks],
    }
    headings = {
        "everyone": "Everyone",
        "men": "Males",
        "women": "Females",
        "regions": "By region",
    }
    for block, heading in headings.items():
        labels = (
            REGION_NAMES
            if block == "regions"
            else FINE_LABELS if year == 2020 else COARSE_LABELS
        )
        for index, label in enumerate(labels):
            row_no = start_rows[block] + index
            id_cells = (
                [f"R{index}-{year}"] if padding and block == "regions" else padding
            )
            sheet[row_no] = [
                *id_cells,
                label,
                *(100 * row_no + week for week in weeks if week <= release_week),
            ]
        if not decoys:
            sheet[start_rows[block] - 1] = [*padding, heading]
    if decoys:
        for row_no in (
            set(range(start_rows["header"], max(sheet) + 2))
            - set(sheet)
            - {start_rows["women"] - 2}
        ):
            sheet[row_no] = [*padding, "DECOY", *(999_999 for _ in weeks)]
    return sheet


def stored_rows(
    source_id: int, sheet: dict[int, list], name: str = "Figures", publisher_id: int = 1
) -> list[tuple]:
    """Convert a sheet to `sheet_rows` records."""
    return [
        (
            source_id,
            publisher_id,
            name,
            row_no,
            [None if cell is None else str(cell) for cell in cells],
        )
        for row_no, cells in sheet.items()
    ]


def release(source_id: int, year: int, **overrides) -> dict:
    """Build a `releases` record. By default, `published_at` increases with `source_id`."""
    defaults = {"publisher_id": 1, "file_name": "figures.xls", "sheet": "Figures"}
    published_at = BASE_TIMESTAMP + timedelta(days=source_id)
    return (
        defaults
        | {"source_id": source_id, "year": str(year), "published_at": published_at}
        | overrides
    )


def default_layouts() -> list[dict]:
    """Return layouts matching the sheets built by `make_counts_sheet`."""
    layouts = []
    for year in range(2010, 2021):
        header_row, total_row, men_row, women_row, region_row = expected_block_starts(
            year
        ).values()
        num_bands = 20 if year == 2020 else 7
        offset = int(year >= 2016)
        gender_fields = {
            "gap_first": women_row - 2,
            "gap_last": women_row - 1,
            "block_rows": num_bands,
            "block_labels": ["Men", "Women"],
        }
        common = {
            "year": str(year),
            "header_row": header_row,
            "label_col": 1 + offset,
            "first_week_col": 2 + offset,
        }
        layouts += [
            common
            | {
                "dataset": "region",
                "first_row": region_row,
                "last_row": region_row + 9,
                "id_col": offset or None,
            },
            common
            | {
                "dataset": "age",
                "first_row": total_row,
                "last_row": total_row + num_bands - 1,
            },
            common
            | {
                "dataset": "age_gender",
                "first_row": men_row,
                "last_row": women_row + num_bands - 1,
            }
            | gender_fields,
        ]
    return layouts
