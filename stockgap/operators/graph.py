"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialised to truncate lineage, so a lost executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from stockgap.operators.joins import skew_aware_join
from stockgap.session import materialize_to_scratch


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected edges (``a``, ``b``) with its ``component`` representative.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into the neighbour with the smallest hash and keeps only the edges between merged nodes. The
    graph never grows, and partial aggregation reduces high-degree nodes before the shuffle.
    """
    mappings = []
    remaining_df = _to_simple_graph(edges_df)
    while not remaining_df.isEmpty():
        mapping_df = _merge_into_neighbours(remaining_df, seed=len(mappings))
        mappings.append(mapping_df)
        remaining_df = _to_simple_graph(
            _relabel(_relabel(remaining_df, "a", mapping_df), "b", mapping_df)
        )
    labels_df = remaining_df.select(col("a").alias("node"), col("b").alias("component"))
    for mapping_df in reversed(mappings):
        labels_df = _relabel(mapping_df, "component", labels_df)
    return labels_df


def _to_simple_graph(edges_df: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return materialize_to_scratch(
        edges_df.where(col("a") != col("b")).select(*endpoints).distinct()
    )


def _merge_into_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    hash_a = xxhash64("a", lit(seed))
    hash_b = xxhash64("b", lit(seed))
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("end"),
        least(hash_a, hash_b).alias("hash"),
    )
    return candidates_df.groupBy("node").agg(min_by("end", "hash").alias("component"))


def _relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    lookup_df = labels_df.select(
        col("node").alias(column), col("component").alias("_label")
    )
    relabelled_df = skew_aware_join(df, lookup_df, [column]).withColumn(
        column, coalesce("_label", column)
    )
    return relabelled_df.drop("_label")


def resolve_roots(edges_df: DataFrame) -> DataFrame:
    """Find each node's ``root`` and the ``hops`` to it, given one ``parent`` row per ``node``.

    A root has no parent, is its own parent, or is not listed as a node. Both outputs are null for
    paths that lead into a cycle. Uses pointer jumping: each iteration replaces a node's parent with
    its grandparent, doubling the distance covered. If an iteration resolves no new nodes, all
    remaining nodes lead into cycles.
    """
    parent = coalesce("parent", "node")
    is_root = parent == col("node")
    paths_df = materialize_to_scratch(
        edges_df.select(
            "node",
            parent.alias("root"),
            (~is_root).cast("long").alias("hops"),
            is_root.alias("done"),
        )
    )
    prev_unresolved_count = None
    while (unresolved_count := paths_df.where(~col("done")).count()) not in (
        0,
        prev_unresolved_count,
    ):
        parent_paths_df = paths_df.select(
            col("node").alias("root"), struct("*").alias("onward")
        )
        paths_df = materialize_to_scratch(
            skew_aware_join(paths_df, parent_paths_df, ["root"]).select(
                "node",
                coalesce("onward.root", "root").alias("root"),
                (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
                coalesce("onward.done", lit(True)).alias("done"),
            )
        )
        prev_unresolved_count = unresolved_count
    resolved_cols = [
        when(col("done"), col(name)).alias(name) for name in ("root", "hops")
    ]
    return paths_df.select("node", *resolved_cols)
