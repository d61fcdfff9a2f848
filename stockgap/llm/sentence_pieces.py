"""SentencePiece encoding and decoding that distributes very long documents across tasks.

A document longer than one chunk is split at fixed offsets. A transfer matrix is computed for each
chunk, a scan over the document's matrices resolves the state at every boundary, and each chunk is
then backtraced independently (see ``lattice``). Single-chunk documents have no boundaries to
resolve and are not shuffled.
"""

import itertools
from collections.abc import Iterator
from dataclasses import asdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    encode,
    flatten,
    get,
    length,
    lit,
    make_valid_utf8,
    posexplode_outer,
    regexp_replace,
    split,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from stockgap.llm.lattice import Chunk, Matrix, PieceModel, boundary_states
from stockgap.llm.runtime import use_small_batches
from stockgap.llm.tokens import SegmentEncoder

_INT_LIST_TYPE = pa.list_(pa.int32())
_CHUNKS_TYPE = pa.list_(
    pa.struct({"text": pa.string(), "begin": pa.int32(), "end": pa.int32()})
)
_MATRIX_TYPE = pa.list_(
    pa.struct({"first": _INT_LIST_TYPE, "last": _INT_LIST_TYPE, "score": pa.float64()})
)
_PATH_TYPE = pa.list_(pa.struct({"first": _INT_LIST_TYPE, "last": _INT_LIST_TYPE}))
_NOT_LATIN_1 = "\u0100"


def encode_pieces(
    docs: DataFrame, model_file: str, chunk_chars: int = 32_768
) -> DataFrame:
    """Replace ``text`` with its token ``ids``. The result does not depend on ``chunk_chars``.

    The ids match the SentencePiece library's output for the whole text, although a unigram model
    may break exact ties differently. Null text yields null and empty text yields an empty array.
    Every row is encoded regardless of its ``doc_id``, and an existing ``ids`` column is overwritten.
    """
    model_bytes = _read_validated_model(model_file)
    use_small_batches(docs.sparkSession)

    @arrow_udf("array<int>")
    def encode_full_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = PieceModel(model_bytes)
        encoder = SegmentEncoder(model.encode_closed, model.separators.encode())
        for texts in batches:
            normalized = map(model.normalize, texts.fill_null("").to_pylist())
            ids, offsets = encoder(pa.array(normalized, pa.string()))
            yield pa.ListArray.from_arrays(
                offsets, ids.view(np.int32), mask=texts.is_null()
            )

    output_row = struct("*").withField("ids", lit(0)).dropFields("text")
    keyed_docs = docs.select(
        output_row.alias("row"), "text", xxhash64("doc_id", "text").alias("key")
    )
    is_long = coalesce(length("text") > chunk_chars, lit(False))
    long_docs = keyed_docs.where(is_long)
    encoded_long_docs = _encode_in_chunks(long_docs, model_bytes, chunk_chars)
    return (
        keyed_docs.where(~is_long)
        .select("row", encode_full_text("text").alias("ids"))
        .union(
            long_docs.drop("text")
            .join(encoded_long_docs, "key", "left")
            .select("row", _ids_or_empty("ids"))
        )
        .select(col("row").withField("ids", col("ids")).alias("row"))
        .select("row.*")
    )


def decode_pieces(ids: Column | str, model_file: str) -> Column:
    """Decode each array of token ids to text. A null array yields null.

    Control ids produce no output, null and out-of-vocabulary ids decode as the unknown token, and
    invalid UTF-8 becomes U+FFFD. An encode/decode round trip returns the normalised text, in which
    a literal U+2581 is a space.
    """
    model = PieceModel(Path(model_file).read_bytes())
    # A piece may hold a partial character, so pieces are joined as one Latin-1 character per byte.
    # Spark constant-folds the split, so the lookup array is built once at planning time.
    delimited_surfaces = _NOT_LATIN_1.join(
        surface.decode("latin-1") for surface in model.surfaces
    )
    surfaces = split(lit(delimited_surfaces), _NOT_LATIN_1)
    unknown_surface = lit(model.unknown_surface.decode("latin-1"))
    latin1_text = array_join(
        transform(
            ids, lambda token_id: coalesce(get(surfaces, token_id), unknown_surface)
        ),
        "",
    )
    text = make_valid_utf8(encode(latin1_text, "ISO-8859-1").cast("string"))
    return regexp_replace(text, r"\A ", "") if model.adds_space else text


def _read_validated_model(model_file: str) -> bytes:
    """Read the model bytes to ship to executors, failing fast if the model is unsupported."""
    model_bytes = Path(model_file).read_bytes()
    PieceModel(model_bytes)
    return model_bytes


def _ids_or_empty(ids_col: str) -> Column:
    """Replace null ids with an empty array, since text that normalises to empty has no chunks."""
    return coalesce(ids_col, array().cast("array<int>"))


def _encode_in_chunks(
    long_docs: DataFrame, model_bytes: bytes, chunk_chars: int
) -> DataFrame:
    """Encode documents in parallel chunks and return the ``ids`` for each ``key``.

    Until the ids are computed, only the small transfer matrices are collected per document.
    """

    @arrow_udf(from_arrow_type(_CHUNKS_TYPE))
    def split_into_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = PieceModel(model_bytes)
        for texts in batches:
            chunks_per_doc = (
                model.chunks(model.normalize(text), chunk_chars)
                for text in texts.to_pylist()
            )
            yield pa.array(
                [list(map(asdict, chunks)) for chunks in chunks_per_doc], _CHUNKS_TYPE
            )

    @arrow_udf(from_arrow_type(_MATRIX_TYPE))
    def compute_transfer_matrices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = PieceModel(model_bytes)
        for chunks in batches:
            matrices = (
                model.transfer_matrix(Chunk(**chunk)) for chunk in chunks.to_pylist()
            )
            cells = [
                [(*state_pair, score) for state_pair, score in matrix.items()]
                for matrix in matrices
            ]
            yield pa.array(cells, _MATRIX_TYPE)

    @arrow_udf(from_arrow_type(_PATH_TYPE))
    def resolve_boundary_states(doc_matrices: pa.Array) -> pa.Array:
        paths = (
            boundary_states(list(map(_cells_to_matrix, matrices)))
            for matrices in doc_matrices.to_pylist()
        )
        return pa.array([list(itertools.pairwise(path)) for path in paths], _PATH_TYPE)

    @arrow_udf("array<int>")
    def backtrace_chunks(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        model = PieceModel(model_bytes)
        encoder = SegmentEncoder(model.encode_closed, model.separators.encode())
        for chunks, state_pairs in batches:
            rows = zip(chunks.to_pylist(), state_pairs.to_pylist(), strict=True)
            paths = [
                model.backtrace(Chunk(**chunk), **states) for chunk, states in rows
            ]
            head_ids, closed_texts, tail_ids = zip(*paths, strict=True)
            ids, offsets = encoder(pa.array(closed_texts))
            parts_per_chunk = zip(
                head_ids, np.split(ids, offsets[1:-1]), tail_ids, strict=True
            )
            yield pa.array(
                [np.concatenate(parts).astype(np.int32) for parts in parts_per_chunk],
                _INT_LIST_TYPE,
            )

    def collect_in_order(column: str) -> Column:
        return array_sort(collect_list(struct("number", column)))[column].alias(column)

    chunks_df = long_docs.select(
        "key", posexplode_outer(split_into_chunks("text")).alias("number", "chunk")
    )
    chunks_df = (
        chunks_df.dropna()
        .repartition("key", "number")
        .dropDuplicates(["key", "number"])
    )
    matrices_df = (
        chunks_df.withColumn("matrix", compute_transfer_matrices("chunk"))
        .groupBy("key")
        .agg(collect_in_order("matrix"))
    )
    states_df = matrices_df.select(
        "key",
        posexplode_outer(resolve_boundary_states("matrix")).alias("number", "ends"),
    )
    encoded_df = chunks_df.join(states_df, ["key", "number"]).withColumn(
        "ids", backtrace_chunks("chunk", "ends")
    )
    return encoded_df.groupBy("key").agg(flatten(collect_in_order("ids")).alias("ids"))


def _cells_to_matrix(cells: list[dict]) -> Matrix:
    return {
        (tuple(cell["first"]), tuple(cell["last"])): cell["score"] for cell in cells
    }
