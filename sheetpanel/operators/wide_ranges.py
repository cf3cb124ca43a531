"""Convert ranges of loaded sheets to wide tables, using their headers as column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    concat,
    get,
    lit,
    size,
    transform,
    when,
)

from sheetpanel.functions.numbers import lenient_int
from sheetpanel.operators.columns import derive_once
from sheetpanel.operators.layouts import in_block
from sheetpanel.operators.sheets import explode_range_rows, with_column_names

WEEK_PREFIX = "week_"
WEEK_COLUMNS = [f"{WEEK_PREFIX}{week}" for week in range(1, 54)]


def to_wide_table(sheets: DataFrame, *keys: str) -> DataFrame:
    """Return the rows below the header with `keys`, `row_no` and one string column per repaired header name.

    Any number of ranges can be combined, but they must have the same header. Blank ranges are
    skipped. Use the functions in `operators.columns` to process the result further.
    """
    named_sheets = with_column_names(sheets.filter(col("first_col").isNotNull()))
    headers = [
        row.names for row in named_sheets.select("names").distinct().limit(2).collect()
    ]
    if len(headers) > 1:
        raise ValueError(
            f"Ranges with different headers are not one table: {headers[0]} and {headers[1]}."
        )
    columns = (
        get("cells", index).alias(name)
        for header in headers
        for index, name in enumerate(header)
    )
    return (
        explode_range_rows(named_sheets)
        .filter(col("row_no") > col("header_row"))
        .select(*keys, "row_no", *columns)
    )


def align_week_columns(sheets: DataFrame, *keys: str) -> DataFrame:
    """Align block rows with varying headers to one schema: `keys`, `row_no`, `reg_id`, `reg_nm` and the week columns.

    Week columns are prefixed, parsed as integers and matched by name regardless of position. Those
    not in `WEEK_COLUMNS` are kept in `other_names` and `other_values`, in their original order.
    """

    def slice_from_first_week(array_col: str) -> Column:
        return F.slice(array_col, "first_week_col", size(array_col))

    def find_indexes(names: Column) -> Column:
        return transform(
            names, lambda name: (array_position("week_names", name) - 1).cast("int")
        )

    def get_counts_at(indexes_col: str) -> Column:
        return transform(indexes_col, lambda index: get("counts", index))

    prefixed_names = transform(
        slice_from_first_week("names"), lambda name: concat(lit(WEEK_PREFIX), name)
    )
    named_sheets = derive_once(with_column_names(sheets), week_names=prefixed_names)
    indexed_sheets = derive_once(
        named_sheets, week_places=find_indexes(lit(WEEK_COLUMNS))
    )
    other_indexes = array_except(
        transform("week_names", lambda _, index: index), "week_places"
    )
    block_rows = explode_range_rows(
        derive_once(indexed_sheets, other_places=other_indexes)
    ).filter(in_block(col("row_no")))
    parsed_rows = derive_once(
        block_rows, counts=transform(slice_from_first_week("cells"), lenient_int)
    )
    return derive_once(parsed_rows, weeks=get_counts_at("week_places")).select(
        *keys,
        "row_no",
        when(col("id_col").isNull(), "")
        .otherwise(get("cells", col("id_col") - 1))
        .alias("reg_id"),
        get("cells", col("label_col") - 1).alias("reg_nm"),
        *(get("weeks", index).alias(name) for index, name in enumerate(WEEK_COLUMNS)),
        transform("other_places", lambda index: get("week_names", index)).alias(
            "other_names"
        ),
        get_counts_at("other_places").alias("other_values"),
    )
