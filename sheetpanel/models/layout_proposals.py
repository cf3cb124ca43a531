"""Layout inference for releases that do not match the known layouts.

A sheet is parsed as a header followed by data blocks, separated by headings or blank rows. Blocks
with digits in most labels are age blocks: first all persons, then the two genders. The longest
remaining block, excluding the dates and totals directly below the header, is the region block.
Each proposed layout then goes through the same validation as a known layout.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    lit,
    max_by,
    min_by,
    reverse,
    shiftright,
    sort_array,
    struct,
    transform,
    try_subtract,
    when,
    zeroifnull,
)

from sheetpanel.analysis.structure import HEADER_TEXT
from sheetpanel.functions.cells import (
    cell_at,
    first_text,
    first_text_column,
    is_numeric_row,
)
from sheetpanel.functions.numbers import lenient_int
from sheetpanel.keys import BLOCK_KEY, SHEET_KEY, SHEET_ROW_KEY
from sheetpanel.operators.blocks import OK, check_blocks, skipped_blocks
from sheetpanel.operators.columns import derive_once
from sheetpanel.operators.groups import null_safe_join, broadcast_if_small
from sheetpanel.operators.layouts import (
    block_row_numbers,
    expand_by_dataset,
    resolve_layouts,
)
from sheetpanel.operators.ordering import with_running_total, slice_by_index, with_lag
from sheetpanel.presets import GENDERS
from sheetpanel.session import materialize

# Matches the heading above the female block.
FEMALE_HEADING_PATTERN = r"(?i)\b(females?|women)\b"


def propose_layouts(
    releases: DataFrame, sheet_rows: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Propose a layout for each release and dataset that fails validation against `layouts`.

    Each row has the original `problem`, the proposed `sheet` and all layout columns; the sheet and layout
    columns are null if no block was detected. `lost_rows` is the row count of the year's known layout minus
    that of the block, which reveals truncated sheets. `fits` is true if the block is valid and lost no rows.
    """
    requests = expand_by_dataset(releases.select(*SHEET_KEY, "year"))
    rejected = materialize(skipped_blocks(check_blocks(requests, sheet_rows, layouts)))
    source_ids = broadcast_if_small(rejected.select("source_id").distinct())
    rows = materialize(
        null_safe_join(
            sheet_rows, source_ids, ["source_id"], "left_semi"
        ).dropDuplicates(SHEET_ROW_KEY)
    )
    proposals = materialize(
        _select_best_sheet_layouts(_infer_sheet_layouts(_detect_blocks(rows)), releases)
    )
    check_results = check_blocks(
        proposals.select(*SHEET_KEY, "dataset"), rows, proposals
    )
    size = F.size(block_row_numbers())
    lost_rows = col("known_size") - col("size")
    checked_proposals = proposals.withColumn("size", size).join(
        check_results.select(*BLOCK_KEY, "status"), BLOCK_KEY
    )
    return (
        resolve_layouts(
            rejected, layouts.select("dataset", "year", size.alias("known_size"))
        )
        .select(*BLOCK_KEY, "year", col("status").alias("problem"), "known_size")
        .join(checked_proposals, BLOCK_KEY, "left")
        .withColumns(
            {
                "fits": col("status").eqNullSafe(OK) & (zeroifnull(lost_rows) <= 0),
                "lost_rows": lost_rows,
            }
        )
        .drop("status", "known_size", "size")
    )


def _week_one_column(header: Column) -> Column:
    """Infer the column of week 1 as the median position implied by the week numbers, tolerating a few corrupt ones."""
    candidates = transform(
        header, lambda cell, index: try_subtract(index + 2, lenient_int(cell))
    )
    sorted_candidates = sort_array(F.filter(candidates, lambda column: column > 1))
    return get(sorted_candidates, shiftright(F.size(sorted_candidates), 1))


def _extract_text_rows(rows: DataFrame) -> DataFrame:
    """Extract block detection features from the non-blank rows at or below each sheet's header."""
    cells, row_no = col("cells"), col("row_no")
    rows = derive_once(rows, text=first_text(cells)).filter(col("text").isNotNull())
    header = F.min(
        struct(row_no.alias("header_row"), _week_one_column(cells).alias("week_one"))
    ).alias("header")
    headers = (
        rows.filter(col("text") == HEADER_TEXT)
        .groupBy(*SHEET_KEY)
        .agg(header)
        .select(*SHEET_KEY, "header.*")
        .dropna()
    )
    label, reg_id = (cell_at(cells, col("week_one") - offset) for offset in (1, 2))
    below_header = null_safe_join(rows, headers, SHEET_KEY).filter(
        row_no >= col("header_row")
    )
    return below_header.select(
        *SHEET_ROW_KEY,
        "text",
        "header_row",
        (is_numeric_row(cells) & (row_no > col("header_row"))).alias("is_data"),
        (col("week_one") - first_text_column(cells) + 1).alias("week_col"),
        label.rlike("[0-9]").alias("is_age"),
        reg_id.isNotNull().alias("has_id"),
    )


def _detect_blocks(rows: DataFrame) -> DataFrame:
    """Return one row per data block of at least two rows. A single blank row does not end a block.

    Sheets are processed in slices, so they can have any number of rows.
    """
    rows = materialize(_extract_text_rows(rows))
    row_no = col("row_no")
    prev_row = col("above")
    sliced = slice_by_index(rows, "row_no").withColumn(
        "own", struct("row_no", "text", "is_data")
    )
    data_rows = with_lag(sliced, SHEET_KEY, ["row_no"], "own", "above").filter(
        "is_data"
    )
    is_same_block = prev_row.is_data & (row_no - prev_row.row_no <= 2)
    blocks = (
        with_running_total(
            slice_by_index(data_rows, "row_no"),
            SHEET_KEY,
            ["row_no"],
            (~is_same_block).cast("int"),
            "block",
        )
        .groupBy(*SHEET_KEY, "header_row", "block")
        .agg(
            F.min(row_no).alias("first_row"),
            F.max(row_no).alias("last_row"),
            count("*").cast("int").alias("size"),
            F.min(
                when(is_same_block & (prev_row.row_no < row_no - 1), row_no - 1)
            ).alias("hole"),
            min_by(prev_row.text, row_no).alias("heading"),
            (2 * count_if("is_age") > count("*")).alias("is_ages"),
            (2 * count_if("has_id") > count("*")).alias("has_ids"),
        )
        .filter(col("size") > 1)
    )
    # Layout column positions are relative to the leftmost text between the header and the end of the block.
    offsets = rows.groupBy(*SHEET_KEY, "week_col").agg(F.min(row_no).alias("since"))
    offsets = offsets.groupBy(*SHEET_KEY).agg(
        collect_list(struct("week_col", "since")).alias("indents")
    )
    active_offsets = F.filter("indents", lambda offset: offset.since <= col("last_row"))
    return (
        blocks.join(offsets, SHEET_KEY)
        .withColumn("first_week_col", array_max(active_offsets.week_col))
        .drop("indents")
    )


def _infer_sheet_layouts(blocks: DataFrame) -> DataFrame:
    """Return one row per sheet, with a `layouts` array for the datasets detected in it."""
    block = struct(
        "first_row", "last_row", "size", "hole", "heading", "first_week_col", "has_ids"
    )
    is_region_candidate = ~col("is_ages") & (col("first_row") > col("header_row") + 1)
    sheets = blocks.groupBy(*SHEET_KEY, "header_row").agg(
        sort_array(collect_list(when(col("is_ages"), block))).alias("ages"),
        max_by(block, when(is_region_candidate, struct("size", "first_row"))).alias(
            "regions"
        ),
    )
    region_block = col("regions")
    all_persons_block, upper_block, lower_block = (
        get("ages", index) for index in range(3)
    )
    genders = lit(list(GENDERS))
    gender_overrides = {
        "first_row": upper_block.first_row,
        "gap_first": upper_block.last_row + 1,
        "gap_last": lower_block.first_row - 1,
        "block_rows": upper_block.size,
        "block_labels": when(
            upper_block.heading.rlike(FEMALE_HEADING_PATTERN), reverse(genders)
        ).otherwise(genders),
    }
    layouts = array(
        _layout_struct(
            "region",
            region_block,
            id_col=when(region_block.has_ids, region_block.first_week_col - 2),
        ),
        _layout_struct("age", all_persons_block),
        _layout_struct("age_gender", lower_block, **gender_overrides),
    )
    return sheets.select(*SHEET_KEY, array_compact(layouts).alias("layouts"))


def _layout_struct(dataset: str, block: Column, **overrides: Column) -> Column:
    """Build the layout struct for a single block with `overrides` applied, or null if `block` is null."""
    fields = {
        "dataset": lit(dataset),
        "header_row": col("header_row"),
        "first_row": block.first_row,
        "last_row": block.last_row,
        "gap_first": block.hole,
        "gap_last": block.hole,
        "block_rows": lit(None).cast("int"),
        "block_labels": lit(None).cast("array<string>"),
        "id_col": lit(None).cast("int"),
        "label_col": block.first_week_col - 1,
        "first_week_col": block.first_week_col,
    }
    return when(
        block.isNotNull(),
        struct(*(value.alias(name) for name, value in (fields | overrides).items())),
    )


def _select_best_sheet_layouts(sheets: DataFrame, releases: DataFrame) -> DataFrame:
    """Select each source's layouts from the sheet named in its release, falling back to the sheet with the most."""
    preference = struct(col("sheet") == col("announced"), F.size("layouts"), "sheet")
    return (
        sheets.join(
            releases.select("source_id", col("sheet").alias("announced")), "source_id"
        )
        .groupBy("source_id")
        .agg(max_by(struct("sheet", "layouts"), preference).alias("best"))
        .select("source_id", "best.sheet", inline("best.layouts"))
    )
