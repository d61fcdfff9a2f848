"""Test near-duplicate grouping against a brute-force comparison of all document pairs."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from stockgap.llm.components import label_components_by_min_id
from stockgap.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from stockgap.llm.odd_sketch import MinHash, hamming_distances
from stockgap.llm.runtime import BROADCAST_BYTES_KEY, working_tables
from tests.compare import collect_rows
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    reference_components,
    table,
    random_words,
)

EDGE_CASE_TEXTS = [None, "", " \t\n", " ", "One", "oNE\x0b", "one two", "x " * 50]
EDGE_CASE_TEXTS += ["É", "é", "a\xa0b", "a b"]


def shingles(text, size):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - size, 0) + 1) if words else []
    return {tuple(words[start : start + size]) for start in starts}


def make_mixed_texts():
    """Generate variants around the threshold, a chain of edits, long texts and edge cases."""
    rng = random.Random(1)
    source = " ".join(random_words(rng, 100))
    variants = [replace_random_words(rng, source, rng.randrange(9)) for _ in range(120)]
    edit_chain = list(
        itertools.accumulate(
            range(25), lambda t, _: replace_random_words(rng, t, 4), initial=source
        )
    )
    long_text = " ".join(random_words(rng, 30_000))
    unrelated = [" ".join(random_words(rng, 40)) for _ in range(20)]
    texts = [
        *variants,
        *edit_chain,
        long_text,
        replace_random_words(rng, long_text, 50),
        *unrelated,
        *EDGE_CASE_TEXTS,
    ]
    texts += ["p q r s t u", "p q r s t", "p q r s"]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force_with_small_blocks_and_no_broadcast(spark, configure):
    configure({BROADCAST_BYTES_KEY: "0"})
    texts = make_mixed_texts()
    shingle_sets = [shingles(text, 2) for text in texts]
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in itertools.combinations(enumerate(shingle_sets), 2)
        if set_a and 9 * len(set_a & set_b) >= 4 * (len(set_a) + len(set_b))
    ]
    groups = reference_components(range(len(texts)), edges)
    result_df = near_duplicate_groups(
        make_documents(spark, enumerate(texts)), MinHash(2), block_places=8
    )
    assert collect_rows(result_df) == [
        (n, len(shingle_sets[n]), groups[n], groups[n] == n) for n in groups
    ]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(random_words(random.Random(2), 200))
    rows = [(5, text), (3, f"{text} more"), (3, f"{text} more"), (None, text)]
    docs_df = make_documents(
        spark, [*rows, (7, None), (8, None), (8, None), (9, "other")]
    )
    deduped_df = drop_near_duplicates(
        docs_df.select(*reversed([f"`{name}`" for name in docs_df.columns]))
    )
    assert deduped_df.columns == docs_df.columns[::-1]
    assert collect_rows(deduped_df, "doc_id", "kept") == [
        (n, "mine") for n in (3, 7, 8, 9, None)
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(("shared", "passes"), [(800, True), (550, False)])
def test_sketch_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs(shared, passes):
    minhash = MinHash(shingle_words=1)
    num_exclusive = (1000 - shared) // 2
    for trial in range(30):
        vocab = [f"{trial}w{n}" for n in range(1000)]
        signatures = minhash.sign(
            pa.array(
                [" ".join(vocab[num_exclusive:]), " ".join(vocab[:-num_exclusive])]
            )
        )
        sketch_bytes = b"".join(signatures.field("sketch").to_pylist())
        sketches = np.frombuffer(sketch_bytes, np.uint64).reshape(2, -1)
        assert (
            hamming_distances(sketches, sketches[0])[1] <= minhash.most_odd_bits
        ) == passes


def test_components_match_reference_with_edges_split_across_tasks(spark):
    rng = random.Random(3)
    edges = [tuple(rng.sample(range(-60, 60), 2)) for _ in range(70)]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    with working_tables(spark) as store:
        result_df = label_components_by_min_id(
            table(spark, edges, "a long, b long"), store, links_per_task=25
        )
        assert dict(collect_rows(result_df)) == expected
