"""Approximate k-nearest-neighbour search with a near-constant number of comparisons per vector.

The vectors are sorted several times, each time by a different random-hyperplane locality-sensitive hash (LSH),
and each sort order is split into equal-sized blocks. Comparing within blocks gives every vector an initial
neighbour list. NN-Descent then refines the lists by comparing each vector's neighbours with one
another until few lists change (Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph
Construction for Generic Similarity Measures", 2011).
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from sheetpanel.functions.aggregates import sum_or_zero
from sheetpanel.operators.groups import null_safe_join
from sheetpanel.operators.ordering import with_row_number
from sheetpanel.session import materialize, materialize_as_table, scratch_tables

NUM_SORT_ORDERS = 12
NUM_HYPERPLANES = 48

# The approximate number of vectors that a task compares pairwise at a time.
BLOCK_SIZE = 128

# Keep this many times k candidates per point, since near misses lead to true neighbours.
CANDIDATE_SURPLUS = 4

# Stop when an iteration replaces at most this fraction of the requested neighbours.
CONVERGENCE_THRESHOLD = 0.02

_CANDIDATES_SCHEMA = "point bigint, found array<struct<distance double, other bigint>>"


def find_nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Find the `k` nearest neighbours of each distinct `id` by `vector`, returning `id, place, other, distance`.

    Distances are exact, but the search is approximate and may miss a few true neighbours.
    """
    with scratch_tables(points.sparkSession) as checkpoint:
        points = checkpoint(with_row_number(points, [], ["id"], "point"))
        num_points = points.count()
        vectors = points.select("point", "vector")
        max_candidates = CANDIDATE_SURPLUS * k
        neighbour_lists = checkpoint(
            _top_k_candidates(
                compare_within(_build_lsh_blocks(vectors, num_points), max_candidates),
                max_candidates,
            )
        )
        num_updates = num_points * k
        while num_updates > CONVERGENCE_THRESHOLD * num_points * k:
            refined_lists = checkpoint(
                _refine_neighbours(neighbour_lists, vectors, k, max_candidates)
            )
            neighbour_lists, num_updates = (
                refined_lists.drop("news"),
                refined_lists.agg(sum_or_zero("news")).first()[0],
            )
        return materialize_as_table(_resolve_neighbour_ids(neighbour_lists, points, k))


def compare_within(members: DataFrame, kept: int) -> DataFrame:
    """For each `point`, find up to `kept` nearest points in the same `group` that are closer than its `radius`."""
    groups = members.groupBy("group").agg(
        collect_list(struct("point", "radius", "vector")).alias("members")
    )
    return groups.select("members").mapInArrow(
        partial(_compare_groups, kept), _CANDIDATES_SCHEMA
    )


def _refine_neighbours(
    neighbour_lists: DataFrame, vectors: DataFrame, k: int, kept: int
) -> DataFrame:
    """Run one NN-Descent iteration. `news` counts the new distances among each list's top `k`."""
    candidates = compare_within(
        _build_neighbourhoods(vectors, neighbour_lists, kept), kept
    )
    joined_df = _top_k_candidates(neighbour_lists.union(candidates), kept).join(
        neighbour_lists.toDF("point", "before"), "point"
    )
    new_distances = array_except(F.slice("found.distance", 1, k), "before.distance")
    return joined_df.select("point", "found", size(new_distances).alias("news"))


def _resolve_neighbour_ids(
    neighbour_lists: DataFrame, points: DataFrame, k: int
) -> DataFrame:
    top_k_df = neighbour_lists.join(points, "point").select(
        "id", posexplode(F.slice("found", 1, k)).alias("index", "find")
    )
    id_lookup_df = points.select("point", col("id").alias("other"))
    resolved_df = null_safe_join(
        top_k_df.withColumn("point", col("find.other")), id_lookup_df, ["point"]
    )
    return resolved_df.select(
        "id", (col("index") + 1).alias("place"), "other", "find.distance"
    )


def _build_lsh_blocks(vectors: DataFrame, num_points: int) -> DataFrame:
    """Assign each point to one block per sort order. Ties between equal vectors break differently in each order."""
    hashed_df = materialize(
        vectors.select(
            "point", posexplode(_hyperplane_hashes(vectors)).alias("order", "sides")
        )
    )
    tiebreak_df = hashed_df.withColumn("lot", xxhash64("order", "point"))
    ranked_df = with_row_number(
        tiebreak_df, ["order"], ["sides", "lot", "point"], "rank"
    )
    block_id = floor(
        (col("rank") - 1)
        / (max(num_points, 1) / max(math.ceil(num_points / BLOCK_SIZE), 1))
    )
    members = ranked_df.select(
        "point", struct("order", block_id).alias("group"), lit(math.inf).alias("radius")
    )
    return members.join(vectors, "point")


def _hyperplane_hashes(vectors: DataFrame) -> Column:
    """Compute one hash per sort order, with one bit per random hyperplane through the centroid."""
    means = vectors.select(posexplode("vector")).groupBy("pos").avg("col").collect()
    centroid = np.array([mean for _, mean in sorted(means)])
    normals = np.random.default_rng(0).normal(
        size=(len(centroid), NUM_SORT_ORDERS * NUM_HYPERPLANES)
    )

    @arrow_udf("array<bigint>")
    def hash_vectors(batch: pa.Array) -> pa.Array:
        bits = ((_to_matrix(batch) - centroid) @ normals > 0).reshape(
            len(batch), NUM_SORT_ORDERS, NUM_HYPERPLANES
        )
        return pa.array(
            list(bits @ (1 << np.arange(NUM_HYPERPLANES))), pa.list_(pa.int64())
        )

    return hash_vectors("vector")


def _build_neighbourhoods(
    vectors: DataFrame, neighbour_lists: DataFrame, kept: int
) -> DataFrame:
    """Group the forward and reverse neighbours of each `hub`. Large reverse sets are salted into several parts."""
    edges = neighbour_lists.select("point", explode("found.other").alias("hub"))
    part_counts = edges.groupBy("hub").agg(ceil(count("*") / BLOCK_SIZE).alias("parts"))
    reverse_neighbours = null_safe_join(edges, part_counts, ["hub"]).withColumn(
        "part", pmod(xxhash64("point", "hub"), "parts")
    )
    forward_neighbours = (
        edges.toDF("hub", "point").join(part_counts, "hub", "left").fillna({"parts": 1})
    )
    forward_neighbours = forward_neighbours.withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    members = (
        reverse_neighbours.unionByName(forward_neighbours)
        .select("point", struct("hub", "part").alias("group"))
        .distinct()
    )
    radius = coalesce(get("found", kept - 1).distance, lit(math.inf)).alias("radius")
    return null_safe_join(
        members,
        vectors.join(neighbour_lists.select("point", radius), "point"),
        ["point"],
    )


def _compare_groups(
    kept: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_SIZE):
            candidates = (
                _find_group_candidates(kept, *group.values.flatten())
                for group in batch["members"][start : start + BLOCK_SIZE]
            )
            points, sizes, distances, neighbours = map(np.concatenate, zip(*candidates))
            pairs = pa.StructArray.from_arrays(
                [distances, neighbours], ["distance", "other"]
            )
            candidate_lists = pa.ListArray.from_arrays(np.r_[0, sizes.cumsum()], pairs)
            yield pa.record_batch({"point": points, "found": candidate_lists}).filter(
                sizes > 0
            )


def _find_group_candidates(
    kept: int, points: pa.Array, radii: pa.Array, vectors: pa.Array
) -> tuple[np.ndarray, ...]:
    points = points.to_numpy()
    matrix = _to_matrix(vectors)
    centred = matrix - matrix.mean(axis=0)
    distance_scores = np.square(centred).sum(axis=1) - 2 * centred @ centred.T
    np.fill_diagonal(distance_scores, np.inf)
    nearest_indices = np.argsort(distance_scores, axis=1)[
        :, : min(kept, len(points) - 1)
    ]
    distances = np.linalg.norm(matrix[:, None] - matrix[nearest_indices], axis=2)
    within_radius = distances < radii.to_numpy()[:, None]
    return (
        points,
        within_radius.sum(axis=1),
        distances[within_radius],
        points[nearest_indices[within_radius]],
    )


def _top_k_candidates(candidates: DataFrame, kept: int) -> DataFrame:
    """Return the `kept` nearest candidates per point. Duplicates are combined map-side, before the shuffle."""
    pairs = candidates.select("point", inline("found"))
    distinct_pairs = pairs.groupBy("point", "other").agg(
        F.min("distance").alias("distance")
    )
    sorted_candidates = sort_array(collect_list(struct("distance", "other")))
    return distinct_pairs.groupBy("point").agg(
        F.slice(sorted_candidates, 1, kept).alias("found")
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
