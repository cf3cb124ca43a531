"""Exact Jaccard similarity self-join on word n-grams, using vertical partitioning.

See Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (2017).
The global n-gram order is split into fragments; overlaps are counted per fragment and summed per pair.
Three lossless filters prune the candidate pairs before verification:

1. The leading fragments alone eliminate most documents, which have too many unique n-grams to match.
2. Prefix filtering: the rest can match only if they share one of their rarest n-grams, early enough in
   both sets (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
3. Sets that share a prefix n-gram are first compared with a single hub. After that, only pairs in
   different components are verified, so a large near-duplicate cluster costs about one pair per member.
"""

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    explode,
    flatten,
    length,
    lit,
    max_by,
    row_number,
    struct,
    zeroifnull,
)

from sheetpanel.llm.corpus import filter_by_ids, exclude_ids
from sheetpanel.llm.shingle_sets import (
    NUM_FRAGMENTS,
    PIVOTS,
    summarize_shingle_sets,
    threshold_to_fraction,
    fetch_shingle_sets,
    group_equal_sets,
    verify_pairs,
    with_components,
)
from sheetpanel.operators.groups import null_safe_join, with_group_aggregates
from sheetpanel.session import Materializer, materialize_as_table, scratch_tables


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Find connected components of documents, where an edge is a Jaccard similarity of at least `threshold`.

    A document is represented by its distinct `width`-word shingles, with A-Z lowercased; a shorter text
    uses its whole word sequence. Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the
    component) and `n_rows` (the number of rows with that `doc_id`).

    Null or blank text has an empty set and matches nothing. Rows with the same id are treated as one
    document, using the largest of their shingle sets. Rows with a null id are dropped. Empty input
    returns no rows.
    """
    min_similarity = threshold_to_fraction(threshold)
    with scratch_tables(docs.sparkSession) as materialize:
        members, shingle_sets = _find_candidate_sets(
            docs, width, min_similarity, materialize
        )
        components = with_components(
            members, find_spanning_edges(shingle_sets, min_similarity, materialize)
        ).withColumnRenamed("size", "n_shingles")
        return materialize_as_table(
            components.select("doc_id", "n_shingles", "component_id", "n_rows")
        )


def jaccard_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all pairs of distinct shingle sets that meet `threshold`, and the document-to-set mapping.

    The results are (`set_id`, `other_id`, `jaccard`), with the larger id first, and (`doc_id`, `set_id`).
    Shingling and edge cases follow `jaccard_components`. Identical sets are not expanded into pairs, but
    near duplicates are, so the output can grow quadratically with their number.
    """
    min_similarity = threshold_to_fraction(threshold)
    with scratch_tables(docs.sparkSession) as materialize:
        members, shingle_sets = _find_candidate_sets(
            docs, width, min_similarity, materialize
        )
        prefix_index = materialize(
            _build_prefix_index(shingle_sets, min_similarity)
        ).withColumn("component_id", col("set_id"))
        edges = verify_pairs(
            _find_cross_component_pairs(prefix_index, materialize),
            shingle_sets,
            min_similarity,
        )
        return materialize_as_table(edges), materialize_as_table(
            members.select("doc_id", "set_id")
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row for the smallest id in each component from `jaccard_components`, preserving all columns.

    Rows with a null id or no words are kept.
    """
    components = jaccard_components(docs, width, threshold)
    is_representative = col("doc_id") == col("component_id")
    has_duplicate_id = col("n_rows") > 1
    unique_docs = exclude_ids(
        docs, components.filter(~is_representative | has_duplicate_id).select("doc_id")
    )
    duplicate_ids = components.filter(is_representative & has_duplicate_id).select(
        "doc_id"
    )
    if duplicate_ids.isEmpty():
        return unique_docs
    longest_row = max_by(struct(docs["*"]), struct(length("text"), "text")).alias("row")
    return unique_docs.union(
        filter_by_ids(docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(longest_row)
        .select("row.*")
    )


def find_spanning_edges(
    shingle_sets: DataFrame, threshold: Fraction, materialize: Materializer
) -> DataFrame:
    """Return a subset of edges with the same connected components as the full similarity graph."""
    prefix_index = materialize(_build_prefix_index(shingle_sets, threshold))
    # Use the set with the fewest rarer n-grams as the hub: it is closest to the original the others derive from.
    with_hubs = with_group_aggregates(
        prefix_index, ["gram"], hub=F.min(struct("position", "size", "set_id", "reach"))
    )
    hub_pairs = with_hubs.filter(
        (col("set_id") != col("hub.set_id"))
        & _passes_size_filter(col("hub.size"), col("hub.reach"))
    )
    edges = materialize(
        verify_pairs(
            hub_pairs.select("set_id", col("hub.set_id").alias("other_id")),
            shingle_sets,
            threshold,
        )
    )
    remaining_pairs = _find_cross_component_pairs(
        materialize(with_components(prefix_index, edges)), materialize
    )
    return edges.union(verify_pairs(remaining_pairs, shingle_sets, threshold))


def _find_candidate_sets(
    docs: DataFrame, width: int, threshold: Fraction, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-set mapping and the distinct sets that pass the leading-fragment filter."""
    # Cover the maximum fraction of unique n-grams that a matching set can have, plus one extra fragment.
    num_leading = math.ceil((1 - threshold) * NUM_FRAGMENTS) + 1

    def get_leading_grams(shingles: np.ndarray) -> np.ndarray:
        return (
            shingles[shingles < PIVOTS[num_leading - 1]]
            if num_leading < NUM_FRAGMENTS
            else shingles
        )

    summaries = materialize(
        summarize_shingle_sets(docs, width, get_leading_grams, "grams array<bigint>")
    )
    members = materialize(group_equal_sets(summaries))
    postings = summaries.select("doc_id", explode("grams").alias("gram"))
    gram_counts = postings.groupBy("gram").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    )
    unique_gram_counts = (
        gram_counts.filter(col("holders") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("own"))
    )
    representatives = members.filter(
        (col("doc_id") == col("set_id")) & (col("size") > 0)
    ).join(unique_gram_counts, "doc_id", "left")
    is_candidate = _meets_overlap_threshold(
        col("size") - zeroifnull("own"), threshold
    ) | (col("n_rows") > 1)
    return members, materialize(
        fetch_shingle_sets(
            docs, representatives.filter(is_candidate).select("set_id"), width
        )
    )


def _build_prefix_index(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each set's shared n-grams that could be the rarest one it has in common with a matching set.

    `position` is the number of rarer n-grams in the set. `reach` is the maximum size of a matching set
    that contains none of those rarer n-grams.
    """
    postings = shingle_sets.select(
        "set_id", "size", explode(flatten("segments")).alias("gram")
    )
    shared_grams = postings.groupBy("gram").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("set_id").orderBy(desc("count"), desc("gram"))
    ranked = null_safe_join(postings, shared_grams.hint("shuffle_hash"), ["gram"])
    ranked = ranked.withColumn(
        "overlap", row_number().over(frequency_window).cast("bigint")
    )
    overlap, size = col("overlap"), col("size")
    max_combined_size = call_function(
        "div", overlap * sum(threshold.as_integer_ratio()), lit(threshold.numerator)
    )
    bounds = (size - overlap).alias("position"), (max_combined_size - size).alias(
        "reach"
    )
    return ranked.filter(_meets_overlap_threshold(overlap, threshold)).select(
        "gram", "set_id", "size", *bounds
    )


def _find_cross_component_pairs(
    prefix_index: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return all pairs that share a prefix n-gram, pass the size filter and differ in `component_id`.

    At least one set in each pair is outside the n-gram's most frequent component, so only those sets
    probe the index, and only for compatible `size` and `reach` values.
    """
    largest_component = max_by("component_id", struct("count", "component_id")).alias(
        "largest"
    )
    component_counts = prefix_index.groupBy("gram", "component_id").count()
    gram_stats = component_counts.groupBy("gram").agg(
        largest_component, count("*").alias("parties")
    )
    cross_component_postings = materialize(
        null_safe_join(prefix_index, gram_stats.filter(col("parties") > 1), ["gram"])
    )
    join_keys = ["gram", "other_size", "other_reach"]
    index_side = cross_component_postings.select(
        "gram", "size", "reach", "set_id", "component_id"
    ).toDF(*join_keys, "other_id", "other_party")
    probe_side = cross_component_postings.filter(col("component_id") != col("largest"))
    keyed_probes = probe_side.join(index_side.select(*join_keys).distinct(), "gram")
    pairs = keyed_probes.filter(
        _passes_size_filter(col("other_size"), col("other_reach"))
    ).join(index_side, join_keys)
    return pairs.filter(col("component_id") != col("other_party")).select(
        "set_id", "other_id"
    )


def _meets_overlap_threshold(overlap: Column, threshold: Fraction) -> Column:
    return overlap * threshold.denominator >= col("size") * threshold.numerator


def _passes_size_filter(other_size: Column, other_reach: Column) -> Column:
    return (other_size <= col("reach")) & (col("size") <= other_reach)
