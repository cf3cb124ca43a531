"""Shared helpers for near-duplicate detection that represent documents as sets of word shingles.

Shingles are 64-bit hashes whose numeric order defines the global n-gram order. Fixed pivots partition
the hash space into `NUM_FRAGMENTS` equal ranges. Sets with the same 128-bit digest are treated as equal.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    size,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from sheetpanel.llm.corpus import filter_by_ids
from sheetpanel.llm.texts import apply_text_udf, shingle_set
from sheetpanel.operators.components import find_component_roots
from sheetpanel.operators.groups import null_safe_join, with_group_aggregates

NUM_FRAGMENTS = 8
PIVOTS = np.array(
    [(index << 64) // NUM_FRAGMENTS - (1 << 63) for index in range(1, NUM_FRAGMENTS)],
    np.int64,
)


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a decimal similarity threshold to a fraction to avoid rounding errors for pairs exactly at the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold must be above 0 and at most 1, not {threshold}."
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def summarize_shingle_sets(
    docs: DataFrame,
    width: int,
    summary_func: Callable[[np.ndarray], object],
    field_ddl: str,
) -> DataFrame:
    """Return `doc_id`, `size`, `digest` and a custom shingle summary for each row with a non-null id.

    `summary_func` computes the summary from the shingles, and `field_ddl` gives its column name and type.
    """

    def summarize_text(text: bytes) -> tuple:
        shingles = shingle_set(text, width)
        return (
            len(shingles),
            xxh3_128_digest(shingles.tobytes()),
            summary_func(shingles),
        )

    summary = apply_text_udf(
        summarize_text, f"size bigint, digest binary, {field_ddl}", col("text")
    ).alias("described")
    return (
        docs.filter(col("doc_id").isNotNull())
        .select("doc_id", summary)
        .select("doc_id", "described.*")
    )


def group_equal_sets(summaries_df: DataFrame) -> DataFrame:
    """Return one row per `doc_id` with `size`, `n_rows` and `set_id`, the smallest id with an identical set.

    Empty sets are never grouped together. If several rows share an id, the largest set is used.
    """
    largest_set = F.max(struct("size", "digest")).alias("set")
    docs = (
        summaries_df.groupBy("doc_id")
        .agg(largest_set, count("*").alias("n_rows"))
        .select("doc_id", "set.*", "n_rows")
    )
    grouped_df = with_group_aggregates(docs, ["digest"], first_id=F.min("doc_id"))
    set_id = when(col("size") > 0, col("first_id")).otherwise(col("doc_id"))
    return grouped_df.select("doc_id", "size", "n_rows", set_id.alias("set_id"))


def fetch_shingle_sets(docs: DataFrame, set_ids: DataFrame, width: int) -> DataFrame:
    """Return `set_id`, `size` and `segments` (the shingles split by fragment) for the documents in `set_ids`."""

    def split_into_segments(shingles: np.ndarray) -> list[np.ndarray]:
        return np.split(shingles, np.searchsorted(shingles, PIVOTS))

    selected_docs = filter_by_ids(docs.select("doc_id", "text"), set_ids)
    sets = summarize_shingle_sets(
        selected_docs, width, split_into_segments, "segments array<array<bigint>>"
    )
    largest_set = F.max(struct("size", "digest", "segments")).alias("set")
    return (
        sets.groupBy(col("doc_id").alias("set_id"))
        .agg(largest_set)
        .select("set_id", "set.size", "set.segments")
    )


def verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct pairs (`set_id`, `other_id`, `jaccard`) with Jaccard similarity of at least `threshold`.

    Intersection sizes are computed per fragment and then summed per pair. This mitigates skew: a set
    that appears in many pairs is spread across fragments, and adaptive query execution splits it further.
    """
    segments = sets.select(
        "set_id", "size", posexplode("segments").alias("fragment", "segment")
    )
    other_segments = segments.toDF(
        "other_id", "other_size", "fragment", "other_segment"
    )
    ordered_ids = greatest("set_id", "other_id").alias("set_id"), least(
        "set_id", "other_id"
    ).alias("other_id")
    joined_df = (
        pairs.select(*ordered_ids)
        .distinct()
        .join(segments, "set_id")
        .join(other_segments, ["other_id", "fragment"])
    )
    partial_overlap = size(array_intersect("segment", "other_segment"))
    overlaps_df = joined_df.groupBy("set_id", "other_id", "size", "other_size").agg(
        F.sum(partial_overlap).alias("overlap")
    )
    overlap = col("overlap")
    union_size = col("size") + col("other_size") - col("overlap")
    similar_pairs = overlaps_df.filter(
        overlap * threshold.denominator >= union_size * threshold.numerator
    )
    return similar_pairs.select(
        "set_id", "other_id", (overlap / union_size).alias("jaccard")
    )


def with_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the smallest id in the connected component of `edges` that contains each row's `set_id`."""
    roots = find_component_roots(
        edges.select("set_id", "other_id").toDF("node", "other")
    ).toDF("set_id", "root")
    joined_df = null_safe_join(df, roots, ["set_id"], "left")
    return joined_df.withColumn("component_id", coalesce("root", "set_id")).drop("root")
