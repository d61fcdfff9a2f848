"""Near-duplicate detection with MinHash LSH, odd-sketch filtering and exact set verification.

Candidate pairs are never materialized. Documents are compared in tiles of bounded size, and each
tile returns one row per member, so the cost of a duplicate cluster is linear in its size:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each document is assigned an anchor, the most central document it shares a band with. Documents
   with the same anchor are split into blocks, and each block is compared in a tile with the anchor.
3. Documents that share a band but are not yet compared or connected go to tiles of two blocks.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from stockgap.llm.components import label_components_by_min_id
from stockgap.llm.odd_sketch import SIGNATURE_SCHEMA, MinHash, hamming_distances
from stockgap.llm.runtime import (
    Materialiser,
    broadcast_if_small,
    use_small_batches,
    working_tables,
)
from stockgap.operators.joins import skew_aware_join
from stockgap.session import materialize_to_scratch

# Number of shingles for which a document uses one additional slot of block capacity.
_SHINGLES_PER_SLOT = 1000


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_places: int = 200
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    There is one output row per input row. ``component_id`` is the smallest id in the row's connected
    component of the similarity graph, and ``kept`` is true if that is the row's own id. Text that
    is null or has no words has no shingles and no edges. Rows that share an id form one graph node.
    A row with a null id has no edges, gets a null component and is kept. ``block_places`` controls
    the tile size and does not affect the result.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))

    @arrow_udf(SIGNATURE_SCHEMA)
    def signature_udf(text: pa.Array) -> pa.Array:
        return minhash.sign(text)

    with working_tables(spark) as materialize:
        signatures = materialize(
            texts.select("doc_id", signature_udf("text").alias("s")).select(
                "doc_id", "s.*"
            )
        )
        unique_sets = materialize(
            signatures.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
            .groupBy("set_digest", "n_shingles", "bands", "sketch")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        edges = _find_duplicate_edges(
            unique_sets, texts, minhash, block_places, materialize
        )
        components = label_components_by_min_id(
            edges.selectExpr("doc_id AS a", "root AS b"), materialize
        )
        nodes = unique_sets.select("set_digest", col("doc_id").alias("node"))
        members = skew_aware_join(
            signatures, nodes.join(components, "node", "left"), ["set_digest"]
        )
        component = when(
            col("doc_id").isNotNull(), coalesce("component", "node", "doc_id")
        )
        return materialize_to_scratch(
            members.select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the full rows kept by ``near_duplicate_groups``, deduplicating repeated rows."""
    doc_status = (
        near_duplicate_groups(docs, minhash)
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
    )
    duplicate_ids = materialize_to_scratch(
        doc_status.where(~col("kept") | (col("rows") > 1))
    )
    unique_docs = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "anti")
    repeated_docs = docs.join(
        broadcast_if_small(duplicate_ids.where("kept")), "doc_id", "semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"])).to(
        docs.schema
    )


def _find_duplicate_edges(
    unique_sets: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    block_places: int,
    materialize: Materialiser,
) -> DataFrame:
    """Return (``doc_id``, ``root``) edges with the same connectivity as the verified pairs."""
    candidates = materialize(_find_lsh_candidates(unique_sets))
    candidate_ids = broadcast_if_small(candidates.select("doc_id"))
    sketches = unique_sets.select("doc_id", "sketch").join(
        candidate_ids, "doc_id", "semi"
    )
    candidate_docs = materialize(
        texts.join(candidate_ids, "doc_id", "semi").distinct().join(sketches, "doc_id")
    )

    anchor_blocks = materialize(
        _assign_blocks(_with_anchor(candidates), "home", ["anchor"], block_places)
    )
    member_id = explode(array("doc_id", "anchor")).alias("doc_id")
    anchor_tiles = anchor_blocks.select(
        col("home").alias("tile"), "anchor", member_id
    ).distinct()
    anchor_tiles = anchor_tiles.selectExpr(
        "tile", "doc_id", "doc_id AS root", "doc_id = anchor AS leads"
    )
    anchor_edges = materialize(_link_tiles(anchor_tiles, candidate_docs, minhash))

    clustered = anchor_blocks.join(
        anchor_edges.withColumnRenamed("tile", "home"), ["doc_id", "home"]
    )
    clustered = clustered.withColumn("joined", col("root") == col("anchor"))
    cells = materialize(
        _group_into_cells(
            _assign_blocks(clustered, "block", ["anchor", "joined"], block_places)
        )
    )
    block_pair_tiles = _assign_candidate_tiles(cells).join(
        clustered.selectExpr("doc_id", "root", "joined AS leads"), "doc_id"
    )
    return anchor_edges.union(_link_tiles(block_pair_tiles, candidate_docs, minhash))


def _find_lsh_candidates(unique_sets: DataFrame) -> DataFrame:
    """Return documents that share a band, with their shared ``buckets`` and total bucket size."""
    entries = unique_sets.select(
        "doc_id", "n_shingles", explode("bands").alias("bucket")
    )
    shared_buckets = entries.groupBy("bucket").count().where(col("count") > 1)
    return (
        skew_aware_join(entries, shared_buckets, ["bucket"], "inner")
        .groupBy("doc_id", "n_shingles")
        .agg(collect_list("bucket").alias("buckets"), F.sum("count").alias("company"))
    )


def _with_anchor(candidates: DataFrame) -> DataFrame:
    """Add ``anchor``, the document in a candidate's buckets with the largest total bucket size.

    The source of many edited copies has the largest total (``company``) and is similar to most.
    """
    entries = candidates.withColumn("bucket", explode("buckets"))
    leaders = entries.groupBy("bucket").agg(
        F.max(struct("company", "doc_id")).alias("leader")
    )
    return (
        skew_aware_join(entries, leaders, ["bucket"], "inner")
        .groupBy("doc_id", "n_shingles")
        .agg(
            collect_list("bucket").alias("buckets"),
            F.max("leader")["doc_id"].alias("anchor"),
        )
    )


def _assign_blocks(
    docs: DataFrame, output_col: str, keys: list[str], block_places: int
) -> DataFrame:
    """Hash-partition each ``keys`` group into blocks of roughly ``block_places`` slots."""
    total_slots = F.sum(1 + col("n_shingles") / _SHINGLES_PER_SLOT)
    block_counts = docs.groupBy(*keys).agg(
        ceil(total_slots / block_places).alias("blocks")
    )
    block_id = xxhash64(*keys, pmod(xxhash64("doc_id"), "blocks"))
    return (
        skew_aware_join(docs, block_counts, keys, "inner")
        .withColumn(output_col, block_id)
        .drop("blocks")
    )


def _group_into_cells(clustered: DataFrame) -> DataFrame:
    """Collect ``docs`` per bucket and block. ``root`` and ``home`` are null unless all share them."""
    common_values = [
        when(F.min(c) == F.max(c), F.min(c)).alias(c) for c in ("root", "home")
    ]
    return (
        clustered.withColumn("bucket", explode("buckets"))
        .groupBy("bucket", "block")
        .agg(collect_list("doc_id").alias("docs"), *common_values)
    )


def _assign_candidate_tiles(cells: DataFrame) -> DataFrame:
    """Assign documents that may still have undiscovered edges to the tile for each block pair.

    Cells in a bucket's main cluster are already connected, so only the others probe for matches.
    """

    def may_differ(column: str) -> Column:
        return coalesce(col(column) != col(f"other.{column}"), lit(True))

    single_root_cells = cells.where(col("root").isNotNull())
    main_roots = single_root_cells.groupBy("bucket").agg(
        F.max(struct(size("docs"), "root")).alias("main")
    )
    probe_cells = skew_aware_join(
        cells, main_roots.select("bucket", "main.root"), ["bucket", "root"], "anti"
    )
    other_cells = cells.select(
        "bucket", struct("block", "docs", "root", "home").alias("other")
    )
    tile_id = xxhash64(least("block", "other.block"), greatest("block", "other.block"))
    member_ids = array_distinct(flatten(collect_list(concat("docs", "other.docs"))))
    return (
        probe_cells.join(other_cells, "bucket")
        .where(may_differ("root") & may_differ("home"))
        .groupBy(tile_id.alias("tile"))
        .agg(member_ids.alias("docs"))
        .select("tile", explode("docs").alias("doc_id"))
    )


def _link_tiles(
    tile_members: DataFrame, candidate_docs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Merge connected tile members under one ``root``, preferring that of a ``leads`` member."""
    max_distance = minhash.most_odd_bits

    def cluster_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("leads", "descending"), ("doc_id", "ascending")])
        roots = tile["root"].to_numpy().copy()
        sketches = np.stack(
            [np.frombuffer(s, np.uint64) for s in tile["sketch"].to_pylist()]
        )
        texts = tile["text"].cast(pa.binary()).to_pylist()
        get_shingles = functools.cache(lambda index: minhash.shingle_set(texts[index]))
        for i in range(len(roots) - 1):
            candidates = i + 1 + np.flatnonzero(roots[i + 1 :] != roots[i])
            for j in candidates[
                hamming_distances(sketches[candidates], sketches[i]) <= max_distance
            ]:
                if roots[j] != roots[i] and minhash.similar(
                    get_shingles(i), get_shingles(j)
                ):
                    merge_mask = (roots == roots[i]) | (roots == roots[j])
                    roots[merge_mask] = roots[merge_mask.argmax()]
        return tile.select(["tile", "doc_id"]).append_column("root", pa.array(roots))

    tiles = tile_members.join(candidate_docs, "doc_id").groupBy("tile")
    return tiles.applyInArrow(cluster_tile, "tile long, doc_id long, root long")
