"""Test the generic operators against brute-force Python reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from stockgap.operators.asof import MAX_HISTORY_LENGTH, asof_left_join
from stockgap.operators.graph import connected_components, resolve_roots
from stockgap.operators.joins import skew_aware_join, tiled_join
from stockgap.operators.pick import max_row_per_key, mode_per_key
from stockgap.operators.repeat import replicate_rows
from stockgap.operators.running import exact_median, running_totals
from stockgap.operators.similarity import find_similar_sets
from tests.compare import assert_same_rows, collect_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_aware_join_matches_builtin_join(spark, how):
    left = spark.createDataFrame(
        [(0, "a"), (0, "a"), (1, "b"), (None, "c")], "k int, v string"
    )
    right = spark.createDataFrame(
        [(0, "x"), (0, "y"), (2, "z"), (None, "n")], "k int, w string"
    )
    assert_same_rows(
        skew_aware_join(left, right, ["k"], how), left.join(right, "k", how)
    )


def test_tiled_join_emits_each_pair_once_and_distributes_hot_key(spark):
    df = spark.range(200).select(lit(1).alias("key"), lit(32).alias("tiles"), "id")
    pairs = tiled_join(
        df, df.withColumnRenamed("id", "other"), ["key"], "tiles", "other"
    )
    actual = pairs.select("id", "other", spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual) == [
        (a, b) for a in range(200) for b in range(200)
    ]
    assert max(Counter(row[2] for row in actual).values()) < len(actual) / 3


def test_asof_join_matches_latest_record_at_or_before_each_row(spark):
    rng = random.Random(1)
    history = {
        (rng.choice([*"abc", None]), rng.randrange(5, 25)): rng.choice([1, 2, None])
        for _ in range(20)
    }
    rows = [(rng.choice([*"abcd", None]), rng.randrange(30)) for _ in range(300)]

    def lookup_asof(key, at):
        since = max(
            (s for k, s in history if key and k == key and s <= at), default=None
        )
        return (key, at, since, history.get((key, since)))

    history_rows = [(*key, value) for key, value in history.items()]
    joined = asof_left_join(
        spark.createDataFrame(rows, "key string, at int"),
        spark.createDataFrame(history_rows, "key string, since int, value int"),
        on=["key"],
        at="at",
        since="since",
    )
    assert Counter(collect_rows(joined)) == Counter(lookup_asof(*row) for row in rows)


def test_max_row_per_key_treats_null_as_lowest(spark):
    df = spark.createDataFrame(
        [(1, 5, None), (1, 5, -1), (1, None, 9)], "k int, a int, b int"
    )
    assert collect_rows(max_row_per_key(df, ["k"], ["a", "b"])) == [(1, 5, -1)]


def test_mode_per_key_skips_nulls_and_breaks_ties_by_code_point(spark):
    values = [
        (1, "😀"),
        (1, "ﬁ"),
        (1, None),
        (1, None),
        (2, "b"),
        (2, "b"),
        (2, "a"),
        (3, None),
    ]
    df = spark.createDataFrame(values, "k int, v string")
    assert collect_rows(mode_per_key(df, ["k"], "v")) == [(1, "ﬁ"), (2, "b")]


def test_asof_join_handles_max_history_length(spark):
    history = spark.range(MAX_HISTORY_LENGTH).selectExpr("0 AS key", "id * 2 AS since")
    lookup_times = [*range(-1, 150), *range(8000, 8400), 2 * MAX_HISTORY_LENGTH - 2]
    df = spark.createDataFrame([(0, at) for at in lookup_times], "key int, at long")
    actual = collect_rows(
        asof_left_join(df, history, ["key"], "at", "since"), "at", "since"
    )
    assert actual == [(at, at - at % 2 if at >= 0 else None) for at in lookup_times]


def test_replicate_rows_is_exact_and_distributes_large_counts(spark):
    counts = {"once": 1, "below": 9, "batch": 10, "above": 11, "hot": 8000}
    df = spark.createDataFrame(list(counts.items()), "name string, copies long")
    actual = (
        replicate_rows(df, "copies", batch=10)
        .select("name", spark_partition_id())
        .collect()
    )
    assert Counter(name for name, _ in actual) == counts
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 1100


@pytest.mark.parametrize("group", [["k"], []])
def test_running_totals_accumulate_across_partitions(spark, configure, group):
    configure(NO_COALESCE_CONF)
    rng = random.Random(2)
    rows = [
        (rng.choice([*"aaaaaabcd", None]), n, rng.randrange(-5, 50)) for n in range(500)
    ]
    groups = defaultdict(list)
    for row in reversed(rows):
        groups[row[0] if group else "all"].append(row)
    expected = [
        (*row, running, sum(value for *_, value in members))
        for members in groups.values()
        for row, running in zip(
            members, accumulate(value for *_, value in members), strict=True
        )
    ]
    df = spark.createDataFrame(rows, "k string, n int, v int")
    result = running_totals(df, group, [desc("n")], {"sum": col("v")})
    assert Counter(collect_rows(result)) == Counter(expected)


def test_exact_median_of_odd_even_and_repeated_values(spark, configure):
    configure(NO_COALESCE_CONF)
    rng = random.Random(3)
    values = {
        key: [rng.randrange(40) for _ in range(key)]
        for key in (1, 2, 3, 4, 10, 401, 600)
    }
    rows = [
        (key, value)
        for key, group_values in values.items()
        for value in [*group_values, None]
    ]
    medians = exact_median(spark.createDataFrame(rows, "k int, v int"), ["k"], "v")
    assert collect_rows(medians) == [
        (key, key, statistics.median(v)) for key, v in values.items()
    ]


def test_connected_components_of_chain_star_and_ring(spark):
    chain = random.Random(4).sample(range(1000), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((5000, n) for n in range(2000, 2500)),
    ]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (7000, 7000), (7001, None)]
    members = defaultdict(set)
    graph = spark.createDataFrame(edges, "a long, b long")
    for node, component in collect_rows(connected_components(graph)):
        members[component].add(node)
    ring = {-1, -2, -3}
    star = {5000, *range(2000, 2500)}
    assert sorted(members.values(), key=len) == [ring, set(chain), star]
    assert all(component in nodes for component, nodes in members.items())


def test_resolve_roots_handles_long_chains_and_cycles(spark):
    rng = random.Random(5)
    parents = {n: n + 1 for n in range(150)}
    parents |= {n: rng.choice([None, n, *range(200, 270)]) for n in range(200, 260)}
    parents |= {300: 301, 301: 300, 302: 300, 310: 311, 311: 312, 312: 313, 313: 310}

    def find_root(start):
        node, hops = start, 0
        while parents.get(node) not in (None, node):
            node, hops = parents[node], hops + 1
            if hops > len(parents):
                return (start, None, None)
        return (start, node, hops)

    edges = spark.createDataFrame(list(parents.items()), "node int, parent int")
    assert collect_rows(resolve_roots(edges)) == [
        find_root(node) for node in sorted(parents)
    ]


@pytest.mark.parametrize(
    ("min_overlap", "min_jaccard", "span"),
    [(5, Fraction(1, 2), 20), (1, Fraction(1, 3), 300), (3, Fraction(4, 5), 150)],
)
def test_find_similar_sets_returns_all_matching_pairs(
    spark, min_overlap, min_jaccard, span
):
    rng = random.Random(6)
    base_sets = [
        set(rng.sample(range(-5, span), rng.randrange(1, 18))) for _ in range(8)
    ]
    sets = [
        (
            rng.choice([1, 1, 2]),
            n,
            rng.choice(base_sets) ^ set(rng.sample(range(span), n % 5)),
        )
        for n in range(250)
    ]
    expected = [
        (block, a, b, len(x & y), len(x | y))
        for (block, a, x), (other_block, b, y) in combinations(sets, 2)
        if block == other_block
        and len(x & y) >= max(min_overlap, min_jaccard * len(x | y))
    ]
    df = spark.createDataFrame(
        [(block, n, list(elements)) for block, n, elements in sets],
        "block int, id long, elements array<int>",
    )
    assert len(expected) > 100
    result = find_similar_sets(df, min_overlap, min_jaccard, rows_per_tile=3)
    assert collect_rows(result) == sorted(expected)
