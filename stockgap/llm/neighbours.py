"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li, 2011).

Each vector has a list of its nearest known neighbours, initialised from random projections. Each
iteration compares a vector's neighbours with one another (a local join) and retains the closest.
A list filled with links (edges at or above the similarity threshold) is saturated: it grows without
limit to hold all of them.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from stockgap.llm.components import label_components_by_min_id
from stockgap.llm.runtime import Materialiser, use_small_batches, working_tables
from stockgap.operators.joins import skew_aware_join
from stockgap.operators.running import running_totals
from stockgap.session import materialize_to_scratch

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Descent:
    """NN-descent settings. Same-label vectors are linked if cosine similarity >= ``threshold``.

    Neighbour lists start with a capacity of ``neighbours`` and are initialised from ``trees``
    random projection trees with leaves of ``leaf_size``. The search stops when an iteration adds at
    most ``settled_share`` of the links and recall reaches ``target_recall``, measured by brute
    force on a sample of ``audit_size`` vectors. New trees are added while recall is below target.
    After ``max_passes`` iterations, the search stops with a warning.
    """

    threshold: float = 0.98
    neighbours: int = 8
    trees: int = 8
    leaf_size: int = 192
    settled_share: float = 0.001
    audit_size: int = 1000
    target_recall: float = 0.99
    max_passes: int = 30


@dataclass(frozen=True)
class NeighbourGraph:
    """Similarity graph over deduplicated vectors.

    ``members`` (``vec_id``, ``node``) maps identical vectors to their smallest id. ``links``
    (``node``, ``neighbour``, ``cosine``) are bidirectional. ``recall`` is measured on a sample.
    """

    members: DataFrame
    links: DataFrame
    recall: float


def neighbour_graph(
    embeddings: DataFrame, config: Descent = Descent()
) -> NeighbourGraph:
    """Link vectors of the same label and dimension by double-precision cosine similarity.

    Rows with a null id, label or vector, a zero vector, or a null or non-finite component are
    excluded. Duplicate ids are resolved by keeping the first row ordered by label and vector.
    """
    use_small_batches(embeddings.sparkSession)
    with working_tables(embeddings.sparkSession) as materialise:
        valid_embeddings = materialise(_filter_valid_embeddings(embeddings))
        points = materialise(
            valid_embeddings.groupBy("space", "vector").agg(
                F.min("vec_id").alias("node")
            )
        )
        members = skew_aware_join(
            valid_embeddings, points, ["space", "vector"], "inner"
        ).select("vec_id", "node")
        links, recall = _run_nn_descent(points, config, materialise)
        return NeighbourGraph(
            materialize_to_scratch(members), materialize_to_scratch(links), recall
        )


def embedding_groups(embeddings: DataFrame, config: Descent = Descent()) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` per row.

    ``n_links`` counts the other directly linked ids, including exact duplicates. ``component_id``
    is the smallest id in the connected component. Rows excluded from the graph are kept as
    singleton groups.
    """
    graph = neighbour_graph(embeddings, config)
    member_counts = graph.members.groupBy("node").agg(count("*").alias("reached"))
    neighbour_counts = graph.links.join(
        member_counts.withColumnRenamed("node", "neighbour"), "neighbour"
    )
    all_counts = member_counts.union(neighbour_counts.select("node", "reached"))
    degrees = all_counts.groupBy("node").agg((F.sum("reached") - 1).alias("n_links"))
    pairs = graph.links.where("node < neighbour").selectExpr(
        "node AS a", "neighbour AS b"
    )
    component = coalesce("component", "node", "vec_id")
    with working_tables(embeddings.sparkSession) as materialise:
        nodes = degrees.join(
            label_components_by_min_id(pairs, materialise), "node", "left"
        )
        return materialize_to_scratch(
            embeddings.select(col("vec_id").cast("long"))
            .join(skew_aware_join(graph.members, nodes, ["node"]), "vec_id", "left")
            .select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component.alias("component_id"),
                component.eqNullSafe(col("vec_id")).alias("kept"),
                lit(graph.recall).alias("audited_recall"),
            )
        )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one valid ``vector`` per id. Only vectors in the same ``space`` are compared."""
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return (
        embeddings.select(col("vec_id").cast("long"), "label", "embedding")
        .dropna()
        .where(is_finite & exists("embedding", lambda x: x != 0))
        .groupBy("vec_id")
        .agg(F.min(struct("label", "embedding")).alias("row"))
        .select(
            "vec_id",
            xxhash64("row.label", size("row.embedding")).alias("space"),
            col("row.embedding").alias("vector"),
        )
    )


def _run_nn_descent(
    points: DataFrame, config: Descent, materialise: Materialiser
) -> tuple[DataFrame, float]:
    ground_truth = materialise(_sample_exact_link_counts(points, config))
    initial_points = points.withColumn("bar", lit(-2.0))
    graph = materialise(
        _update_neighbour_lists(
            _score_candidate_groups(
                _random_projection_candidates(points, config, 0), initial_points, config
            ),
            config,
        )
    )
    converged = False
    for iteration in range(1, config.max_passes + 1):
        candidate_groups = _local_join_candidates(graph, config).union(
            _saturated_list_candidates(graph, config, iteration)
        )
        if converged:
            candidate_groups = candidate_groups.union(
                _random_projection_candidates(points, config, iteration)
            )
        cutoffs = graph.where(col("rank") == config.neighbours).selectExpr(
            "node", "cosine AS bar"
        )
        candidate_edges = _score_candidate_groups(
            candidate_groups, points.join(cutoffs, "node", "left").fillna(-2.0), config
        )
        existing_edges = graph.select(
            "node", "neighbour", "cosine", lit(False).alias("new")
        )
        graph = materialise(
            _update_neighbour_lists(existing_edges.union(candidate_edges), config)
        )
        n_new_links, n_links = (
            graph.where("linked").agg(count_if("new"), count("*")).first()
        )
        converged = n_new_links <= config.settled_share * n_links
        if (
            converged
            and (recall := _recall(graph, ground_truth)) >= config.target_recall
        ):
            break
    else:
        recall = _recall(graph, ground_truth)
        _LOG.warning(
            "Not settled after %d passes; recall is %.3f.", config.max_passes, recall
        )
    return graph.where("linked").select("node", "neighbour", "cosine"), recall


def _random_projection_candidates(
    points: DataFrame, config: Descent, seed: int
) -> DataFrame:
    """Build candidate groups of vectors that sort together by a 64-bit random hyperplane hash."""

    @arrow_udf("array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        codes = np.zeros((len(vectors), config.trees), np.int64)
        dims = pc.list_value_length(vectors).to_numpy()
        for dim in np.unique(dims):
            hyperplanes = np.random.default_rng(seed).standard_normal(
                (dim, 64 * config.trees)
            )
            sign_bits = (
                _normalise_vectors(vectors.filter(dims == dim)) @ hyperplanes > 0
            )
            codes[dims == dim] = np.packbits(sign_bits, axis=1).view(">i8")
        return pa.array(list(codes))

    hashed = points.select(
        "node", "space", posexplode(hash_vectors("vector")).alias("tree", "code")
    )
    sort_keys = ["code", xxhash64("node", "tree", lit(seed))]
    ranked = running_totals(hashed, ["space", "tree"], sort_keys, {"place": lit(1)})
    n_leaves = ceil(col("place_total") / config.leaf_size)
    leaf_id = floor((col("place") - 1) / col("place_total") * n_leaves)
    return ranked.select(xxhash64("space", "tree", leaf_id).alias("meeting"), "node")


def _local_join_candidates(graph: DataFrame, config: Descent) -> DataFrame:
    """Group each vector's nearest forward and reverse neighbours, if any of them is new."""
    forward_edges = graph.where(col("rank") <= config.neighbours).drop(
        "rank", "size", "linked"
    )
    reverse_edges = forward_edges.selectExpr(
        "neighbour AS node", "node AS neighbour", "cosine", "new"
    )
    reverse_edges = (
        _rank_neighbours(reverse_edges)
        .where(col("rank") <= config.neighbours)
        .drop("rank")
    )
    return (
        forward_edges.unionByName(reverse_edges)
        .groupBy(xxhash64("node").alias("meeting"))
        .agg(collect_set("neighbour").alias("guests"), bool_or("new").alias("new"))
        .where("new")
        .select("meeting", explode("guests").alias("node"))
    )


def _saturated_list_candidates(
    graph: DataFrame, config: Descent, seed: int
) -> DataFrame:
    """Build candidate groups from entire saturated lists, tiled into pairs of blocks.

    Neighbour lists in a dense cluster overlap heavily, so joining them all would repeat the work
    once per member. Instead, each saturated vector picks the neighbour with the smallest seeded
    hash as its representative, and only the representatives' lists are joined.
    """
    links = graph.where("linked")
    representatives = (
        links.where(col("size") >= config.neighbours)
        .groupBy("node")
        .agg(min_by("neighbour", xxhash64("neighbour", lit(seed))).alias("host"))
        .select(col("host").alias("node"))
        .distinct()
    )
    block = floor((col("rank") - 1) / config.leaf_size)
    last_block = floor((col("size") - 1) / config.leaf_size)
    tile_id = xxhash64("node", least(block, "other"), greatest(block, "other"))
    return (
        links.join(representatives, "node", "semi")
        .withColumn("other", explode(sequence(lit(0), last_block)))
        .where((col("other") != block) | (last_block == 0))
        .select(tile_id.alias("meeting"), col("neighbour").alias("node"))
    )


def _score_candidate_groups(
    candidate_groups: DataFrame, points: DataFrame, config: Descent
) -> DataFrame:
    """Score all pairs within each candidate group (``meeting``) and return candidate edges.

    Each node gets all its links in the group, plus its nearest neighbours that meet its similarity
    cutoff (``bar``).
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [_propose_edges(group.values, config) for group in batch["guests"]]
            columns = [np.concatenate(column) for column in zip(*edges, strict=True)]
            yield pa.record_batch(columns, ["node", "neighbour", "cosine"])

    return (
        candidate_groups.join(points, "node")
        .repartition("meeting")
        .groupBy("meeting")
        .agg(collect_list(struct("node", "bar", "vector")).alias("guests"))
        .mapInArrow(score_batches, "node long, neighbour long, cosine double")
        .withColumn("new", lit(True))
    )


def _propose_edges(
    candidates: pa.StructArray, config: Descent
) -> tuple[np.ndarray, ...]:
    nodes = candidates.field("node").to_numpy()
    cutoffs = candidates.field("bar").to_numpy()
    unit_vectors = _normalise_vectors(candidates.field("vector"))
    cosines = unit_vectors @ unit_vectors.T
    cosines = np.minimum(cosines, cosines.T)
    np.fill_diagonal(cosines, -np.inf)
    kth_index = max(len(nodes) - config.neighbours, 0)
    kth_cosines = np.partition(cosines, kth_index, axis=1)[:, kth_index]
    min_cosines = np.minimum(np.maximum(kth_cosines, cutoffs), config.threshold)
    rows, columns = np.nonzero(cosines >= min_cosines[:, None])
    return nodes[rows], nodes[columns], cosines[rows, columns]


def _update_neighbour_lists(candidate_edges: DataFrame, config: Descent) -> DataFrame:
    """Keep each node's top-k neighbours and all of its links. ``size`` is its link count."""
    edges = (
        candidate_edges.repartition("node")
        .groupBy("node", "neighbour")
        .agg(F.max("cosine").alias("cosine"), bool_and("new").alias("new"))
    )
    return (
        _rank_neighbours(edges.withColumn("linked", col("cosine") >= config.threshold))
        .where(col("linked") | (col("rank") <= config.neighbours))
        .withColumn("size", count_if("linked").over(Window.partitionBy("node")))
    )


def _rank_neighbours(edges: DataFrame) -> DataFrame:
    similarity_window = Window.partitionBy("node").orderBy(desc("cosine"), "neighbour")
    return edges.withColumn("rank", row_number().over(similarity_window))


def _sample_exact_link_counts(points: DataFrame, config: Descent) -> DataFrame:
    """Return exact link counts for ``audit_size`` sampled vectors, omitting those with no links."""
    sample = points.orderBy(xxhash64("node")).limit(config.audit_size).toArrow()
    queries_by_space = {
        space: (space_points["node"].to_numpy(), unit_vectors)
        for space, space_points, unit_vectors in _iter_vector_spaces(sample)
    }

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = batch.filter(
                np.isin(batch["space"].to_numpy(), list(queries_by_space))
            )
            for space, space_points, unit_vectors in _iter_vector_spaces(
                pa.table(candidates)
            ):
                query_nodes, query_vectors = queries_by_space[space]
                is_other_node = query_nodes[:, None] != space_points["node"].to_numpy()
                is_linked = (
                    query_vectors @ unit_vectors.T >= config.threshold
                ) & is_other_node
                yield pa.record_batch(
                    {"node": query_nodes, "links": is_linked.sum(axis=1)}
                )

    counts = points.mapInArrow(count_links, "node long, links long").where(
        col("links") > 0
    )
    return counts.groupBy("node").agg(F.sum("links").alias("links"))


def _recall(graph: DataFrame, ground_truth: DataFrame) -> float:
    """Return link recall macro-averaged over sampled vectors, so large clusters do not dominate."""
    # Safe to broadcast: the ground truth has at most one row per sampled vector.
    matched = graph.where(col("rank") == 1).join(broadcast(ground_truth), "node")
    recall_sum = (
        matched.agg(F.sum(least("size", "links") / col("links"))).first()[0] or 0.0
    )
    n_sampled = ground_truth.count()
    return round(recall_sum / n_sampled, 9) if n_sampled else 1.0


def _iter_vector_spaces(points: pa.Table) -> Iterator[tuple[int, pa.Table, np.ndarray]]:
    spaces = points["space"].to_numpy()
    for space in np.unique(spaces).tolist():
        space_points = points.filter(spaces == space)
        yield space, space_points, _normalise_vectors(
            space_points["vector"].combine_chunks()
        )


def _normalise_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalise equal-length vectors into matrix rows, scaling first to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
