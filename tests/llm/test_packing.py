"""Test that every token is packed exactly once and that cutting-stock plans minimise padding."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockgap.llm.cutting_stock import plan_patterns, solve_relaxation
from stockgap.llm.packing import assemble_sequences, pack_documents
from stockgap.llm.queries import BYTE_BPE, packed_pieces, tokenizer_file
from stockgap.llm.tokens import TOKEN_ID_DTYPE, token_pieces
from tests.llm.corpus import make_documents, random_text, table


def pack_and_validate(spark, rows, capacity):
    """Pack the rows, check for missing or overlapping tokens, and return the pieces by sequence."""
    path = tokenizer_file(BYTE_BPE)
    pieces = pack_documents(make_documents(spark, rows), path, capacity).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (str(doc_id), position, token, len(ids))
            for position, token in enumerate(ids)
        ]
    actual, sequences = [], defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist()
        actual += [
            (str(piece.doc_id), *indexed_token, piece.doc_tokens)
            for indexed_token in enumerate(ids, piece.start)
        ]
        assert piece.length == len(ids)
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    assert sorted(actual) == sorted(expected)
    assert len(sequences) <= 1.01 * len(expected) / capacity + 2
    return sequences


def test_packs_every_token_once_into_nearly_full_sequences(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        " ",
        "  ",
        "\n",
        "\xa0",
        "　",
        "é",
        "'s",
        "1",
        "<|endoftext|>",
        "\t",
        "😀",
    ]
    texts = [random_text(rng, rng.randrange(1, 9), 5) for _ in range(150)] + [
        None,
        "",
        random_text(rng, 2000),
    ]
    texts += ["".join(rng.choices(fragments, k=12)) for _ in range(150)]
    pack_and_validate(spark, [*enumerate(texts), (None, "no id"), (0, texts[0])], 64)


def test_documents_that_do_not_fit_together_are_split_instead_of_padded(spark):
    pack_and_validate(spark, [(n, " the" * 39) for n in range(200)], 64)


def test_documents_that_fit_together_are_not_split(spark):
    rows = list(enumerate([" the" * (size - 1) for size in (40, 24, 30, 17, 17)] * 20))
    assert sum(map(len, pack_and_validate(spark, rows, 64).values())) == len(rows)


def test_sample_documents_need_under_one_percent_padding(spark, sample_dir):
    pieces = packed_pieces(spark, sample_dir).toPandas()
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.sum() == pieces.groupby("doc_id").doc_tokens.first().sum()
    assert sequence_lengths.max() == 1024 and sequence_lengths.mean() > 0.99 * 1024


def test_empty_input_returns_no_pieces(spark):
    assert pack_and_validate(spark, [], 64) == {}


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    pieces = [(1, 2, [7]), (1, 0, [5, 6]), (2, 0, [1, 2, 3, 4])]
    rows = [
        (n, offset, len(ids), np.array(ids, TOKEN_ID_DTYPE).tobytes())
        for n, offset, ids in pieces
    ]
    df = table(spark, rows, "sequence_id long, offset long, length long, ids binary")
    sequences = sorted(assemble_sequences(df, capacity=6, pad_id=9).collect())
    assert [
        (np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist(), row.lengths)
        for row in sequences
    ] == [
        ([5, 6, 7, 9, 9, 9], [2, 1]),
        ([1, 2, 3, 4], [4]),
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        token_pieces(make_documents(spark, []), tokenizer_file("word_bpe_49k.json"))


def test_column_generation_finds_the_optimum_that_first_fit_misses():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = [600, 600, 600, 1200]
    assert solve_relaxation(histogram, 0, max_pricings=0)[1].sum() == pytest.approx(
        1100
    )
    assert sum(count for _, count in plan_patterns(histogram)) == 900


@pytest.mark.parametrize("seed", range(20))
def test_plan_covers_histogram_exactly(seed):
    rng = np.random.default_rng(seed)
    histogram = rng.integers(0, 10 ** (1 + seed % 10), 65) * (rng.random(65) < 0.4)
    histogram[0] = 0
    plan = plan_patterns(histogram)
    assert np.array_equal(sum(pattern * count for pattern, count in plan), histogram)
    assert all(pattern @ np.arange(65) <= 64 for pattern, _ in plan)
