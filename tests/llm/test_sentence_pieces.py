"""Test that chunked encoding matches the SentencePiece library and decodes to the original text."""

import functools
import itertools
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from stockgap.llm.lattice import PieceModel, boundary_states, multiply
from stockgap.llm.queries import PIECE_MODEL, tokenizer_file
from stockgap.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.llm.corpus import CONFLICTING_COLUMNS, make_documents, random_text, table

LONG_UNBROKEN_TEXTS = [" " * 70 + "a", "=" * 90, "ab" * 40, "thinkingnation" * 9]
LONG_UNBROKEN_TEXTS += ["天地玄黄𠀋😀" * 9, "a\n\n \n b\t" * 9]


def reference_encode(model, text, chunk_size):
    chunks = list(model.chunks(model.normalize(text), chunk_size))
    states = boundary_states([model.transfer_matrix(chunk) for chunk in chunks])
    ids = []
    for chunk, state_pair in zip(chunks, itertools.pairwise(states), strict=True):
        head_ids, closed_text, tail_ids = model.backtrace(chunk, *state_pair)
        ids += head_ids + model.encode_closed([closed_text])[0].as_py() + tail_ids
    return ids


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_file(PIECE_MODEL)


def test_encoding_matches_sentencepiece_and_round_trips(spark, model_file):
    texts = [
        None,
        "",
        " ",
        "short",
        random_text(random.Random(1), 400),
        *LONG_UNBROKEN_TEXTS,
    ]
    rows = [*enumerate(texts), (None, texts[4]), (4, texts[4])]
    encoded_df = encode_pieces(make_documents(spark, rows), model_file, chunk_chars=37)
    assert encoded_df.columns == ["doc_id", *CONFLICTING_COLUMNS, "ids"]
    actual = encoded_df.select(
        "doc_id", "ids", decode_pieces("ids", model_file)
    ).collect()
    processor = SentencePieceProcessor(model_file=model_file)
    expected = [
        (n, None if text is None else processor.encode(text), text) for n, text in rows
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("size", [1, 2, 5, 16, 33])
def test_encoding_is_independent_of_chunk_size(model_file, size):
    model = PieceModel(Path(model_file).read_bytes())
    processor = SentencePieceProcessor(model_file=model_file)
    for text in [*LONG_UNBROKEN_TEXTS, random_text(random.Random(size), 5)]:
        assert reference_encode(model, text, size) == processor.encode(text)


def test_unigram_model_selects_most_likely_segmentation(model_file):
    # Reuse the vocabulary with synthetic log probabilities.
    proto = ModelProto.FromString(Path(model_file).read_bytes())
    rng = random.Random(2)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.uniform(3, 12)
    model = PieceModel(proto.SerializeToString())
    processor = SentencePieceProcessor(model_proto=proto.SerializeToString())
    for text in (random_text(rng, 4), random_text(rng, 4).replace(" ", "")):
        assert reference_encode(model, text, 7) == processor.encode(text)


def test_max_plus_product_is_associative():
    rng = random.Random(3)
    cells = list(itertools.product(range(4), repeat=2))
    a, b, c = (
        {cell: rng.randrange(9) for cell in rng.sample(cells, 9)} for _ in range(3)
    )
    assert functools.reduce(multiply, [a, b, c]) == multiply(a, multiply(b, c))


def test_decodes_special_and_invalid_ids_without_error(spark, model_file):
    processor = SentencePieceProcessor(model_file=model_file)
    word_ids = processor.encode("the")
    lead_byte_id = processor.piece_to_id("<0xC3>")
    id_lists = [[1, *word_ids, 2], [*word_ids, None, 10**6], [lead_byte_id]]
    df = table(spark, [(ids,) for ids in id_lists], "ids array<int>")
    assert df.select(decode_pieces("ids", model_file)).collect() == [
        ("the",),
        ("the ⁇  ⁇ ",),
        ("�",),
    ]


def test_empty_input_returns_no_rows(spark, model_file):
    assert encode_pieces(make_documents(spark, []), model_file).collect() == []
