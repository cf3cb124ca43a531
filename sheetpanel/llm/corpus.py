"""Read corpus tables and filter documents by ID."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_get, bit_or, call_function, col, lit, shiftright

from sheetpanel.session import materialize_as_table
from sheetpanel.sources.tables import read_table

# Each bitmask covers 64 consecutive IDs. At this limit, the broadcast hash table takes at most about 100 MB.
MAX_BROADCAST_MASKS = 2_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return read_table(spark, data_dir, "documents")


def filter_by_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is in the single-column `ids_df`."""
    return _join_ids(docs_df, ids_df, "left_semi")


def exclude_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is null or not in the single-column `ids_df`."""
    return _join_ids(docs_df, ids_df, "left_anti")


def _join_ids(docs_df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Join against materialized ID bitmasks, broadcasting them when few enough to avoid shuffling the text."""
    block, bit_offset = _bitmap_position(col("id"))
    bit = call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
    masks_df = materialize_as_table(
        ids_df.toDF("id").groupBy(block.alias("block")).agg(bit_or(bit).alias("mask"))
    )
    block, bit_offset = _bitmap_position(docs_df["doc_id"])
    join_condition = (block == masks_df["block"]) & (
        bit_get(masks_df["mask"], bit_offset) == 1
    )
    join_strategy = (
        "broadcast" if masks_df.count() <= MAX_BROADCAST_MASKS else "shuffle_hash"
    )
    return docs_df.join(masks_df.hint(join_strategy), join_condition, how)


def _bitmap_position(doc_id: Column) -> tuple[Column, Column]:
    return shiftright(doc_id, 6), doc_id.bitwiseAND(63).cast("int")
