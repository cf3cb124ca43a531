"""Layout-independent profiling of cell values across all sheets.

Duplicate stored rows are counted once. Wherever possible, rows are reduced to the required values
before the deduplication shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_distinct,
    explode,
    length,
    size,
    transform,
    zeroifnull,
)

from sheetpanel.functions.numbers import (
    is_digits,
    is_number,
    lenient_double,
    lenient_int,
)
from sheetpanel.functions.text import has_text, trim_blanks
from sheetpanel.keys import SHEET_ROW_KEY
from sheetpanel.operators.columns import derive_columns, derive_once
from sheetpanel.session import materialize


def profile_cell_values(sheet_rows: DataFrame) -> DataFrame:
    """Count occurrences of each distinct raw cell value and parse it as a double and as an integer."""
    cell = col("cell")
    return (
        sheet_rows.dropDuplicates(SHEET_ROW_KEY)
        .select(explode("cells").alias("cell"))
        .filter(cell.isNotNull())
        .groupBy("cell")
        .agg(count("*").alias("occurrences"))
        .withColumns({"as_double": lenient_double(cell), "as_int": lenient_int(cell)})
    )


def quality_profile(sheet_rows: DataFrame) -> DataFrame:
    """Report duplicate row counts, cell counts by type and maximum cell length per publisher and sheet name."""
    type_count_cols = ["blank_cells", "digit_cells", "other_number_cells", "text_cells"]
    row_stats = derive_columns(
        sheet_rows,
        not_digits=F.filter("cells", lambda cell: cell.isNull() | ~is_digits(cell)),
        digit_cells=size("cells") - size("not_digits"),
        blank_cells=size("not_digits") - size(F.filter("not_digits", has_text)),
        other_number_cells=size(F.filter("not_digits", is_number)),
        text_cells=size("not_digits") - col("blank_cells") - col("other_number_cells"),
        longest_cell=array_max(transform("cells", length)),
    )
    deduped = row_stats.groupBy(
        "publisher_id", *SHEET_ROW_KEY, *type_count_cols, "longest_cell"
    ).agg(count("*").alias("copies"))
    return deduped.groupBy("publisher_id", "sheet").agg(
        count_distinct("source_id").alias("sources"),
        count("*").alias("distinct_rows"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        *(F.sum(column).alias(column) for column in type_count_cols),
        zeroifnull(F.max("longest_cell")).alias("longest_cell"),
    )


def find_frequent_texts(
    sheet_rows: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return trimmed texts that make up more than 1 / `inverse_support` of all non-blank, non-numeric cells.

    Counts are exact. Labels and markers repeat so often that partial aggregation leaves very little
    to shuffle, and a sketch would have to hold long notes in memory.
    """
    texts = transform(
        F.filter("cells", lambda cell: ~is_number(cell) & has_text(cell)), trim_blanks
    )
    counts = materialize(
        derive_once(sheet_rows, texts=texts)
        .select(*SHEET_ROW_KEY, "texts")
        .distinct()
        .select(explode("texts").alias("cell"))
        .groupBy("cell")
        .agg(count("*").alias("occurrences"))
    )
    with_total = counts.withColumn(
        "total_items", counts.select(F.sum("occurrences")).scalar()
    )
    return with_total.filter(col("occurrences") * inverse_support > col("total_items"))
