"""Test NN-descent against a brute-force comparison of all vector pairs."""

import itertools

import numpy as np

from stockgap.llm.neighbours import Descent, embedding_groups, neighbour_graph
from tests.compare import collect_rows
from tests.llm.corpus import reference_components, table, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_links(rows):
    unit_vectors = {
        n: np.array(vector) / np.linalg.norm(vector) for n, vector, _ in rows
    }
    pairs = itertools.combinations(rows, 2)
    return [
        (a, b)
        for (a, _, x), (b, _, y) in pairs
        if x == y and unit_vectors[a] @ unit_vectors[b] >= 0.98
    ]


def test_degrees_and_groups_match_brute_force_when_neighbour_lists_are_full(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(150, 16))
    noisy_copies = base_vectors[:30] + rng.normal(scale=0.17, size=(30, 16))
    dense_cluster = base_vectors[40] + rng.normal(scale=0.04, size=(90, 16))
    vectors = np.vstack(
        [
            base_vectors,
            noisy_copies,
            dense_cluster,
            base_vectors[[40, 40, 41]],
            base_vectors[[42]] * 7,
        ]
    )
    rows = [(n, vector.tolist(), int(n == 151)) for n, vector in enumerate(vectors)]
    edges = brute_force_links(rows)
    nan = float("nan")
    centre = base_vectors[40].tolist()
    edge_cases = [
        None,
        [],
        [0.0],
        [0.0],
        [nan],
        [nan],
        [float("inf")],
        [None, 1.0],
        [None, 1.0],
        centre[:3],
    ]
    rows += [(1000 + n, vector, 0) for n, vector in enumerate(edge_cases)] + [
        (2000, centre, None)
    ]
    rows += [(3000, [1e200, 1e200], 0), (3001, [1e-200, 1e-200], 0), rows[0]]
    edges.append((3000, 3001))
    groups = reference_components([row[0] for row in rows], edges)
    degrees = {n: sum(n in edge for edge in edges) for n in groups}

    result_df = embedding_groups(
        with_conflicting_columns(table(spark, rows, SCHEMA)), Descent(leaf_size=40)
    )
    expected = [(n, degrees[n], groups[n], groups[n] == n, 1) for n, *_ in rows]
    assert collect_rows(result_df) == sorted(expected)


def test_audit_reports_low_recall_for_incomplete_search(spark, caplog):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(150, 32))
    vectors = np.vstack(
        [base_vectors, base_vectors + rng.normal(scale=0.15, size=base_vectors.shape)]
    )
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    low_recall_config = Descent(neighbours=1, trees=1, leaf_size=2, max_passes=1)
    graph = neighbour_graph(table(spark, rows, SCHEMA), low_recall_config)
    found_edges = set(
        collect_rows(graph.links.where("node < neighbour"), "node", "neighbour")
    )
    true_edges = set(brute_force_links(rows))
    assert found_edges < true_edges
    assert graph.recall == round(len(found_edges) / len(true_edges), 9)
    assert "recall" in caplog.text


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(table(spark, [], SCHEMA)).collect() == []
