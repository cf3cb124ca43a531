"""Detection of header rows and numeric blocks in sheets with an unknown layout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by

from sheetpanel.functions.cells import first_text, is_numeric_row
from sheetpanel.keys import SHEET_KEY
from sheetpanel.operators.columns import derive_once
from sheetpanel.operators.groups import null_safe_join
from sheetpanel.operators.ordering import with_run_number
from sheetpanel.session import materialize

HEADER_TEXT = "Week number"


def find_numeric_runs(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per run of consecutive numeric rows below a sheet's header, numbered from the top."""
    cells = col("cells")
    is_header = col("text") == HEADER_TEXT
    candidate_rows = materialize(
        derive_once(sheet_rows, text=first_text(cells), is_data=is_numeric_row(cells))
        .filter(col("is_data") | is_header)
        .select(*SHEET_KEY, "row_no", "text", "is_data")
        .distinct()
    )
    headers = (
        candidate_rows.filter(is_header)
        .groupBy(*SHEET_KEY)
        .agg(F.min("row_no").alias("header_row"))
    )
    data_rows = null_safe_join(
        candidate_rows.filter("is_data"), headers, SHEET_KEY
    ).filter(col("row_no") > col("header_row"))
    return (
        with_run_number(data_rows, SHEET_KEY, "row_no", "block_no")
        .groupBy(
            *SHEET_KEY, col("block_no").cast("int").alias("block_no"), "header_row"
        )
        .agg(
            F.min("row_no").alias("first_row"),
            F.max("row_no").alias("last_row"),
            min_by("text", "row_no").alias("first_text"),
            max_by("text", "row_no").alias("last_text"),
        )
    )
