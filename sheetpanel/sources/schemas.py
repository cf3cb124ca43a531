"""Declared schemas of the input tables. `year` is always a four-digit string."""

SCHEMAS = {
    "publishers": "publisher_id bigint, publisher_nm string, url_prefix string, first_year int",
    "layouts": (
        "dataset string, year string, header_row int, first_row int, last_row int, gap_first int,"
        " gap_last int, block_rows int, block_labels array<string>, id_col int, label_col int,"
        " first_week_col int"
    ),
    "workbooks": "source_id bigint, url string, fetched_at timestamp_ntz, content binary",
    "releases": (
        "source_id bigint, publisher_id bigint, year string, release_week int, file_name string,"
        " sheet string, published_at timestamp_ntz"
    ),
    "sheet_rows": "source_id bigint, publisher_id bigint, sheet string, row_no int, cells array<string>",
    "region_counts": (
        "count_id bigint, publisher_id bigint, reg_nm string, reg_id string, year string, week int,"
        " deaths bigint, issued_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "age_counts": (
        "count_id bigint, publisher_id bigint, age string, gender string, year string, week int,"
        " deaths bigint, issued_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "population": (
        "estimate_id bigint, publisher_id bigint, reg_nm string, age string, gender string, year string,"
        " persons bigint, issued_at timestamp_ntz"
    ),
    "region_age_deaths": (
        "count_id bigint, publisher_id bigint, reg_nm string, age string, gender string, year string,"
        " deaths bigint, issued_at timestamp_ntz"
    ),
}
