"""Document tokenization with a per-task cache, so each distinct word is encoded only once."""

import itertools
import json
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from stockgap.llm import arrays
from stockgap.llm.runtime import use_small_batches

# Token ids are stored as raw bytes, in a layout that a training data loader can memory-map.
TOKEN_ID_DTYPE = np.dtype("<u4")
PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

# Second-to-last byte of each multi-byte UTF-8 whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_SEGMENT_CACHE_SIZE = 1_000_000
_RUN_CHARS = 1000


class SegmentEncoder:
    """Encodes texts in segments that no token can span, caching the ids of recent segments.

    A segment starts at each byte in ``separators`` that follows a non-whitespace character.
    """

    def __init__(
        self, encode_fn: Callable[[list[str]], pa.ListArray], separators: bytes
    ):
        self._encode = encode_fn
        self._separators = list(separators)
        self._known = self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets. Nulls are treated as empty."""
        data, text_offsets = arrays.from_binary(texts.fill_null(""), np.uint8)
        split_offsets = self._cuts(data, text_offsets)
        segments = arrays.to_binary_array(data, split_offsets).dictionary_encode()
        encoded = self._recall(segments.dictionary)
        ids, segment_offsets = arrays.from_binary(
            encoded.take(segments.indices), TOKEN_ID_DTYPE
        )
        return ids, segment_offsets[np.searchsorted(split_offsets, text_offsets)]

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        separator_offsets = 2 + np.flatnonzero(
            np.isin(data[2:], self._separators, kind="sort")
        )
        follows_multibyte_space = (data[separator_offsets - 1] > 127) & np.isin(
            data[separator_offsets - 2], _WIDE_SPACE_BYTES
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            separator_offsets[
                (data[separator_offsets - 1] > 32) & ~follows_multibyte_space
            ]
        ] = True
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _recall(self, segments: pa.Array) -> pa.Array:
        if len(self._known) > _SEGMENT_CACHE_SIZE:
            self._known = self._ids = pa.array([], pa.binary())
        # Dictionary encoding preserves first-seen order, so new segments follow the cached ones.
        merged = pa.concat_arrays([self._known, segments]).dictionary_encode()
        num_cached, self._known = len(self._known), merged.dictionary
        new_ids = self._encode(self._known[num_cached:].cast(pa.string()).to_pylist())
        packed_ids = arrays.to_binary_array(
            new_ids.values.to_numpy().astype(TOKEN_ID_DTYPE), new_ids.offsets.to_numpy()
        )
        self._ids = pa.concat_arrays([self._ids, packed_ids])
        return self._ids.take(merged.indices[num_cached:])


def token_pieces(
    docs: DataFrame, tokenizer_file: str, piece_length: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Encode each row with a byte-level BPE, append ``eos_id`` and split the ids into pieces.

    The output follows ``PIECES_SCHEMA``. Every piece except a document's last has ``piece_length``
    ids. Null or empty text yields only the EOS id. Every row is encoded, even if its ``doc_id`` is
    null or duplicated.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if not _splits_at_spaces(json.loads(tokenizer_json)):
        raise ValueError(
            f"{tokenizer_file} is not a byte-level BPE that splits text at spaces."
        )
    use_small_batches(docs.sparkSession)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _byte_level_encoder(tokenizer_json)
        for batch in batches:
            ids, offsets = encoder(batch["text"])
            doc_lengths = np.diff(offsets).astype(np.int64) + 1
            yield _pieces(
                batch["doc_id"],
                np.insert(ids, offsets[1:], eos_id),
                doc_lengths,
                piece_length,
            )

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.mapInArrow(tokenize_partition, PIECES_SCHEMA)


def _splits_at_spaces(config: dict) -> bool:
    """Check that tokens preserve the input bytes and never extend from a word into whitespace."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            t["lstrip"] or t["rstrip"] or {" ", "\n"} & {*t["content"]}
            for t in added_tokens
        )
    )


def _byte_level_encoder(tokenizer_json: str) -> SegmentEncoder:
    """Build an encoder that batches segments and recovers boundaries from token byte lengths."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    byte_lengths = np.array(
        [len(tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]
    )
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(token.content.encode())

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode_segments(segments: list[str]) -> pa.ListArray:
        ids = np.fromiter(
            itertools.chain.from_iterable(map(encode_text, _concat_segments(segments))),
            TOKEN_ID_DTYPE,
        )
        _, byte_offsets = arrays.from_binary(pa.array(segments, pa.string()), np.uint8)
        token_offsets = np.searchsorted(
            np.cumsum(byte_lengths[ids]), byte_offsets, "right"
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    return SegmentEncoder(encode_segments, b" \n")


def _concat_segments(segments: list[str]) -> Iterator[str]:
    """Concatenate segments wherever the pre-tokenizer would split them at the same boundary."""
    buffer = ""
    for segment in segments:
        if len(buffer) > _RUN_CHARS or buffer[-1:].isspace() or segment[0] not in " \n":
            yield buffer
            buffer = ""
        buffer += segment
    yield buffer


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, piece_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // piece_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    ) * piece_length
    lengths = np.minimum(doc_lengths[doc_indices] - starts, piece_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": arrays.to_binary_array(token_ids, np.append(0, np.cumsum(lengths))),
        }
    )
