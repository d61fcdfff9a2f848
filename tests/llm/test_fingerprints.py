"""Test Order MinHash against a reference, including its sensitivity to order and repetition."""

import random
import struct
from collections import Counter

import pytest
import xxhash

from stockgap.llm.fingerprints import (
    CHARACTER_PATTERN,
    fingerprint_similarity,
    order_minhash,
    to_hex,
)
from stockgap.llm.queries import read_table
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    get_physical_plan,
    table,
    random_words,
)


def spark_hash(*parts):
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return seed


def reference_fingerprint(tokens, k, tuple_size, num_tuples):
    occurrences, kmers = Counter(), []
    for position in range(max(len(tokens) - k, 0) + 1):
        kmer = (
            spark_hash(*(token.encode() for token in tokens[position : position + k]))
            >> 32
        )
        occurrences[kmer] += 1
        occurrence_hash = spark_hash(
            struct.pack("<q", kmer), struct.pack("<i", occurrences[kmer])
        )
        kmers.append((position, occurrence_hash >> 32))
    fingerprint = []
    for index in range(num_tuples):
        ranked = sorted(
            kmers,
            key=lambda x: (x[1] * num_tuples - (index << 32)) % (num_tuples << 32),
        )
        min_kmers = sorted((ranked * tuple_size)[:tuple_size])
        parts = [
            struct.pack("<i", index + 1),
            *(struct.pack("<q", value) for _, value in min_kmers),
        ]
        fingerprint.append(spark_hash(*parts) >> 33)
    return fingerprint


@pytest.mark.parametrize("settings", [(2, 2, 64), (1, 3, 10)])
def test_fingerprints_match_reference(spark, settings):
    rng = random.Random(1)
    repetitive = " ".join(rng.choices("abc", k=5000))
    texts = [
        None,
        "",
        "one",
        "a b",
        " a\nb ",
        "x " * 300,
        repetitive,
        " ".join(random_words(rng, 700)),
    ]
    rows = [*enumerate(texts), (None, "a b"), (3, "a b")]
    actual = (
        make_documents(spark, rows)
        .select("text", order_minhash("text", *settings))
        .collect()
    )
    assert actual == [
        (text, reference_fingerprint((text or "").split(), *settings))
        for _, text in rows
    ]


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    rng = random.Random(2)
    parts = [" ".join(random_words(rng, 100)) for _ in range(10)]
    text = " ".join(parts)
    variants = [
        text,
        replace_random_words(rng, text, 20),
        replace_random_words(rng, text, 200),
        " ".join(random_words(rng, 1000)),
    ]
    variants += [" ".join(reversed(parts)), f"{text} {text} {text}"]
    pairs_df = table(
        spark, [(text, variant) for variant in variants], "a string, b string"
    )
    similarity = fingerprint_similarity(
        order_minhash("a", tuples=128), order_minhash("b", tuples=128)
    )
    identical, few_edits, many_edits, unrelated, reordered, tripled = (
        row[0] for row in pairs_df.select(similarity).collect()
    )
    assert 1 == identical > few_edits > many_edits > unrelated == 0
    assert reordered < 0.3 and tripled < 0.3


def test_supports_character_tokens_and_fixed_width_hex_encoding(spark):
    fingerprint = order_minhash("text", k=3, token=CHARACTER_PATTERN)
    docs_df = make_documents(spark, [(1, "天地😀玄黄\n宇宙")])
    [(values, hex_string)] = docs_df.select(fingerprint, to_hex(fingerprint)).collect()
    assert values == reference_fingerprint(list("天地😀玄黄\n宇宙"), 3, 2, 64)
    assert hex_string == "".join(f"{value:08x}" for value in values)


def test_empty_input_returns_no_fingerprints(spark):
    assert make_documents(spark, []).select(order_minhash("text")).collect() == []


def test_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        read_table(spark, sample_dir, "documents").select(order_minhash("text"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
