"""Exact set-similarity self-join that avoids an all-pairs comparison.

Identical sets are deduplicated first. Distinct sets become candidates only if their prefixes, in
rarest-first order, share an element (two elements for small sets) early enough to reach the
required overlap (prefix, length and positional filters; Xiao et al., 2008; Wang et al., 2012).
Sets are encoded as bitmaps, so overlap is a population count. The filters use exact bounds and
produce no false negatives.
"""

import operator
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    when,
)

from stockgap.operators.joins import skew_aware_join, tiled_join
from stockgap.session import checkpoint

ROWS_PER_TILE = 1000
# Above this size, prefixes contain so many pairs that single elements yield fewer candidates.
MAX_SIZE_FOR_PAIR_SIGNATURES = 13


def find_similar_sets(
    sets: DataFrame,
    min_overlap: int,
    min_jaccard: Fraction,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Find the pairs of sets in each block that meet both ``min_overlap`` and ``min_jaccard``.

    Args:
        sets: Rows with ``block``, a unique ``id``, and ``elements``, an array of distinct integers
            from a small range, such as days.
        min_overlap: Minimum intersection size. Must be at least 1.

    Returns:
        Rows with ``block``, ``id_a`` < ``id_b``, and the ``overlap`` and ``union`` sizes.
    """
    eligible_sets = sets.where(F.size("elements") >= min_overlap)
    members = checkpoint(eligible_sets.withColumn("elements", sort_array("elements")))
    patterns = members.groupBy("block", "elements").agg(
        F.min("id").alias("pattern"), ceil(F.count("*") / rows_per_tile).alias("tiles")
    )
    matches = _match_distinct_sets(patterns, min_overlap, min_jaccard, rows_per_tile)
    pattern_members = skew_aware_join(members, patterns, ["block", "elements"], "inner")
    return _expand_to_members(matches, pattern_members)


def _match_distinct_sets(
    patterns: DataFrame, min_overlap: int, min_jaccard: Fraction, rows_per_tile: int
) -> DataFrame:
    """Return the pairs of deduplicated sets that meet the thresholds, including self-pairs."""
    overlap_ratio = min_jaccard / (1 + min_jaccard)

    def required_overlap(size_a: Column, size_b: Column) -> Column:
        return greatest(_ceil_times(size_a + size_b, overlap_ratio), lit(min_overlap))

    def min_candidate_size(size: Column) -> Column:
        return greatest(_ceil_times(size, min_jaccard), lit(min_overlap))

    ranked = checkpoint(_rank_elements_by_frequency(patterns))
    words = range(1 + (ranked.agg(F.max(array_max("ranks"))).first()[0] or 0) // 64)
    size = F.size("ranks")
    size_a = col("size_a")
    size_b = col("size_b")
    # Side a is the larger set of each pair. It probes only the sizes that can still match, and
    # side b needs only the shorter prefix.
    max_candidate_size = least(
        size_a, _ceil_times(col("rest_a"), 1 / overlap_ratio) - size_a
    )
    candidate_bands = sequence(
        _size_band(min_candidate_size(size_a)), _size_band(max_candidate_size)
    )
    max_pair_band = (
        _size_band(lit(MAX_SIZE_FOR_PAIR_SIGNATURES)) if min_overlap > 1 else lit(-1)
    )

    def build_signatures(
        side: str, overlap_threshold: Column, bands: Column
    ) -> DataFrame:
        small_sets = ranked.where(_size_band(overlap_threshold) <= max_pair_band)
        pair_signatures, single_signatures = (
            _prefix_signatures(sets, side, overlap_threshold, use_pairs, words)
            .withColumn("band", explode(bands))
            .where((col("band") <= max_pair_band) == use_pairs)
            for sets, use_pairs in ((small_sets, True), (ranked, False))
        )
        return pair_signatures.union(single_signatures)

    larger = build_signatures("a", min_candidate_size(size), candidate_bands)
    smaller = build_signatures(
        "b", required_overlap(size, size), array(_size_band(size_b))
    )
    join_keys = ["block", "first", "second", "band"]
    tile_counts = checkpoint(
        smaller.groupBy(*join_keys).agg(ceil(F.count("*") / rows_per_tile).alias("n"))
    )
    larger, smaller = (
        skew_aware_join(side, tile_counts, join_keys, "inner")
        for side in (larger, smaller)
    )

    is_ordered = (size_a > size_b) | (
        (size_a == size_b) & (col("pattern_a") >= col("pattern_b"))
    )
    return (
        tiled_join(larger, smaller, join_keys, "n", "pattern_b")
        .withColumn("overlap", _count_shared_bits("bits", words))
        .where((col("overlap") >= required_overlap(size_a, size_b)) & is_ordered)
        # Deduplicate: a pair joins once per shared signature, so keep only the first match.
        .where(_count_shared_bits("skipped", words) == 0)
        .withColumn("union", size_a + size_b - col("overlap"))
        .select(
            "block", "pattern_a", "pattern_b", "tiles_a", "tiles_b", "overlap", "union"
        )
    )


def _ceil_times(count: Column, ratio: Fraction) -> Column:
    dividend = count * ratio.numerator + (ratio.denominator - 1)
    return call_function("div", dividend, lit(ratio.denominator)).cast("int")


def _size_band(size: Column) -> Column:
    """Bucket sizes on a log scale, four bands per doubling, so each set probes few bands."""
    return floor(log2(size) * 4)


def _rank_elements_by_frequency(patterns: DataFrame) -> DataFrame:
    """Encode each pattern as sorted element ``ranks``, assigned rarest first within its block."""
    postings = patterns.select(
        "block", "pattern", "tiles", explode("elements").alias("element")
    )
    rank = (
        row_number().over(Window.partitionBy("block").orderBy("count", "element")) - 1
    )
    ranks = postings.groupBy("block", "element").count().withColumn("rank", rank)
    return (
        skew_aware_join(postings, ranks, ["block", "element"], "inner")
        .groupBy("block", "pattern", "tiles")
        .agg(sort_array(collect_list("rank")).alias("ranks"))
    )


def _prefix_signatures(
    ranked: DataFrame,
    side: str,
    overlap_threshold: Column,
    use_pairs: bool,
    words: range,
) -> DataFrame:
    """Emit a row per prefix signature (``first``, ``second``) that can start a qualifying overlap.

    The two elements are equal unless ``use_pairs`` is set. ``rest`` is the upper bound on an
    overlap starting there, and ``skipped`` is the bitmap of the other elements before ``second``.
    """
    size, offset = F.size("ranks"), int(use_pairs)
    prefix = F.slice("ranks", 1 + offset, size - overlap_threshold + 1)
    preceding = F.slice("ranks", 1, col("place") + offset)
    columns = {"size": size, "rest": size - col("place")}
    columns |= {
        f"skipped{w}": col(f"before{w}") - _bit_mask(col("first"), w) * offset
        for w in words
    }
    columns |= {
        name: col(name) for name in ("pattern", "tiles", *(f"bits{w}" for w in words))
    }
    return (
        ranked.withColumns({f"bits{w}": _bitmap(col("ranks"), w) for w in words})
        .select("*", posexplode(prefix).alias("place", "second"))
        .withColumns({f"before{w}": _bitmap(preceding, w) for w in words})
        .withColumn("first", explode(preceding) if use_pairs else col("second"))
        .select(
            "block",
            "first",
            "second",
            *[v.alias(f"{k}_{side}") for k, v in columns.items()],
        )
    )


def _bit_mask(rank: Column, word: int) -> Column:
    bit = call_function("shiftleft", lit(1).cast("long"), rank % 64)
    return when(shiftright(rank, 6) == word, bit).otherwise(0)


def _bitmap(ranks: Column, word: int) -> Column:
    return aggregate(
        ranks,
        lit(0).cast("long"),
        lambda acc, rank: acc.bitwiseOR(_bit_mask(rank, word)),
    )


def _count_shared_bits(column_prefix: str, words: range) -> Column:
    counts = (
        expr(f"bit_count({column_prefix}{word}_a & {column_prefix}{word}_b)")
        for word in words
    )
    return reduce(operator.add, counts)


def _expand_to_members(matches: DataFrame, pattern_members: DataFrame) -> DataFrame:
    """Expand matched pattern pairs into pairs of the original set IDs."""
    for side in "ab":
        members = pattern_members.select(
            [col(c).alias(f"{c}_{side}") for c in ("pattern", "tiles", "id")]
        )
        matches = tiled_join(
            matches, members, [f"pattern_{side}"], f"tiles_{side}", f"id_{side}"
        )
    is_canonical_pair = (col("pattern_a") != col("pattern_b")) | (
        col("id_a") < col("id_b")
    )
    return matches.where(is_canonical_pair).select(
        "block",
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        "overlap",
        "union",
    )
