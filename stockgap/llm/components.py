"""Connected components, each labelled with its minimum node id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from stockgap.llm.runtime import Materialiser
from stockgap.operators.graph import connected_components
from stockgap.operators.joins import skew_aware_join


def label_components_by_min_id(
    edges: DataFrame, materialize: Materialiser, links_per_task: int = 500_000
) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with the minimum id of its ``component``.

    Self-loops are ignored. Edges are split into partitions of bounded size, and each is reduced
    locally to star graphs. With multiple partitions, overlapping stars are then merged by
    distributed contraction.
    """
    edges = materialize(edges.select("a", "b").where(col("a") != col("b")))
    n_partitions = 1 + edges.count() // links_per_task
    stars = materialize(
        edges.repartition(n_partitions).mapInArrow(
            _reduce_to_star_edges, "node long, component long"
        )
    )
    if n_partitions == 1:
        return stars
    nodes = materialize(stars.groupBy("node").agg(F.min("component").alias("centre")))
    overlap_edges = stars.join(nodes, "node").selectExpr(
        "component AS a", "centre AS b"
    )
    merged = materialize(
        connected_components(overlap_edges).withColumnRenamed("node", "centre")
    )
    labels = merged.groupBy("component").agg(F.min("centre").alias("name"))
    labelled = skew_aware_join(
        nodes, skew_aware_join(merged, labels, ["component"]), ["centre"]
    )
    return labelled.select("node", coalesce("name", "centre").alias("component"))


def _reduce_to_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition's edges, using the minimum id as each component's root."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    nodes = nodes.astype(np.int64)
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
