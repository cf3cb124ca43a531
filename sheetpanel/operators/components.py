"""Connected components of graphs represented as edge lists."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from sheetpanel.operators.groups import null_safe_join, split_by_group_size
from sheetpanel.session import materialize, materialize_as_table, scratch_tables

EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, graph_key: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Find component roots, as in `find_component_roots`, for independent graphs identified by `graph_key`.

    Graphs with at most `edges_per_task` edges use union-find in a single task. Larger ones use iterative joins.
    """
    edges = materialize(
        _orient_edges(edges, [graph_key], col("node"), col("other")).distinct()
    )
    small_graphs, large_graphs = split_by_group_size(edges, [graph_key], edges_per_task)
    roots = (
        small_graphs.groupBy(graph_key)
        .applyInArrow(_union_find, edges.schema)
        .withColumnRenamed("other", "root")
    )
    return (
        roots
        if large_graphs is None
        else roots.unionByName(find_component_roots(large_graphs, [graph_key]))
    )


def find_component_roots(edges: DataFrame, graph_keys: Sequence[str] = ()) -> DataFrame:
    """Map each non-root `node` of the edges (`node`, `other`) to its `root`, the smallest node in its component.

    Each iteration makes a node's smallest neighbour its parent, moves its other edges to that parent
    and relinks it to its grandparent, until every component is a star. The edge count never increases, and
    the iteration count is logarithmic in the component size. See Liu and Tarjan, "Simple Concurrent
    Labeling Algorithms for Connected Components" (2019).
    """
    with scratch_tables(edges.sparkSession) as checkpoint:
        edges = checkpoint(
            _orient_edges(edges, graph_keys, col("node"), col("other")).withColumn(
                "moved", lit(True)
            )
        )
        while not edges.filter("moved").isEmpty():
            edges = checkpoint(_deduplicate_edges(edges, graph_keys))
        return materialize_as_table(
            edges.select(*graph_keys, "node", col("other").alias("root"))
        )


def _deduplicate_edges(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    parents = edges.groupBy(*graph_keys, "node").agg(F.min("other").alias("parent"))
    edges = null_safe_join(edges, parents, [*graph_keys, "node"])
    edges = null_safe_join(
        edges,
        parents.toDF(*graph_keys, "other", "above"),
        [*graph_keys, "other"],
        "left",
    )
    is_parent_edge = col("other") == col("parent")
    edges = edges.withColumn("moved", ~is_parent_edge | col("above").isNotNull())
    new_src = when(is_parent_edge, col("node")).otherwise(col("parent"))
    edges = _orient_edges(
        edges, [*graph_keys, "moved"], new_src, coalesce("above", "other")
    )
    return edges.groupBy(*graph_keys, "node", "other").agg(
        F.max("moved").alias("moved")
    )


def _orient_edges(
    edges: DataFrame, passthrough_cols: Sequence[str], src: Column, dst: Column
) -> DataFrame:
    """Drop self-loops and direct each edge from its larger endpoint (`node`) to its smaller one (`other`)."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("other")
    return edges.filter(src != dst).select(*passthrough_cols, *endpoints)


def _union_find(edges: pa.Table) -> pa.Table:
    parents = {}

    def find_root(node: str) -> str:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for endpoints in zip(edges["node"].to_pylist(), edges["other"].to_pylist()):
        smaller_root, larger_root = sorted(map(find_root, endpoints))
        if smaller_root != larger_root:
            parents[larger_root] = smaller_root
    columns = [
        pa.repeat(edges[0][0], len(parents)),
        list(parents),
        [find_root(node) for node in parents],
    ]
    return pa.table(columns, schema=edges.schema)
