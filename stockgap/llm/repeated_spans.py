"""Deduplicate passages across a corpus by detecting repeated runs of sentences.

A passage that is pasted mid-sentence or re-wrapped may share no complete run with its source, so
each long passage also contributes one span aligned to word boundaries.

Only span hashes and positions are shuffled to find duplicates. A hot key, such as a span shared by
a third of the corpus, is aggregated before the shuffle and split to avoid skew when joined back.
"""

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    col,
    collect_set,
    inline,
    length,
    size,
    struct,
    when,
)

from stockgap.llm import arrays
from stockgap.llm.runtime import broadcast_if_small, use_small_batches, working_tables
from stockgap.operators.joins import skew_aware_join
from stockgap.session import materialize_to_scratch

# A sentence includes its closing punctuation and trailing whitespace. A newline also ends one.
_SENTENCE_END = re.compile(r"""[.!?…]["'”’»)\]]*\s+|[\n。！？]\s*""")
_SPANS_SCHEMA = "doc_id long, start int, stop int, hash long, check int"
_REMOVED_RANGES_TYPE = "array<struct<start: int, stop: int>>"
_SUB_BATCH_BYTES = 1 << 20
_HASH_BASE = 0x9E3779B97F4A7C15
_IS_WHITESPACE = np.array([bytes([byte]).isspace() for byte in range(128)])


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds that determine which spans are eligible for deduplication.

    A run of sentences qualifies with at least ``sentences`` sentences and ``min_words`` words, or
    with at least ``long_words`` words. Very short sentences repeat by chance, whereas a single long
    one does not.

    Every window of ``passage_words`` words also yields a span of ``long_words`` words, regardless
    of sentence boundaries, unless that span is mostly consecutive repeats of a word. This prevents
    duplicates of that length from remaining intact. If ``passage_words`` is None, only whole
    sentences are compared and removed.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 30
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if self.passage_words is not None and self.passage_words < self.long_words:
            raise ValueError("passage_words must be at least long_words.")


def sentence_bounds(text: str) -> list[int]:
    """Return the start offset of each sentence, followed by the length of the text."""
    bounds = [0, *(match.end() for match in _SENTENCE_END.finditer(text))]
    return bounds if bounds[-1] == len(text) else [*bounds, len(text)]


def repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return duplicate spans (``doc_id``, ``start``, ``stop``), excluding each first occurrence.

    Offsets are in code points. Spans match if their sentences have the same words, ignoring
    whitespace, and are compared by 96-bit hash. Occurrences are ordered by ``doc_id``, then start.
    """
    use_small_batches(docs.sparkSession)

    def extract_partition_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _extract_spans(sub_batch, rule)
            for batch in batches
            for sub_batch in _split_batch(batch)
        )

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string")).dropna()
    with working_tables(docs.sparkSession) as materialise:
        spans = materialise(texts.mapInArrow(extract_partition_spans, _SPANS_SCHEMA))
        duplicate_hashes = spans.groupBy("hash").count().where(col("count") > 1)
        candidates = materialise(
            skew_aware_join(spans, duplicate_hashes.select("hash"), ["hash"], "semi")
        )
        position = struct("doc_id", "start")
        first_occurrences = candidates.groupBy("hash", "check").agg(
            F.min(position).alias("first")
        )
        duplicates = skew_aware_join(
            candidates,
            first_occurrences,
            ["hash", "check"],
            "inner",
            position > col("first"),
        )
        return materialize_to_scratch(duplicates.select("doc_id", "start", "stop"))


def cut_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return each input row as ``doc``, with its deduplicated ``text`` and ``removed`` ranges.

    A span is removed if it qualifies under ``rule`` and has occurred before. Null texts and texts
    without duplicate spans are returned unchanged; a fully duplicated text becomes empty. Rows that
    share an id are treated as copies and have the same ranges removed. Rows with a null id are
    excluded from matching and returned unchanged.
    """
    spans_by_doc = materialize_to_scratch(
        repeated_spans(docs, rule)
        .groupBy("doc_id")
        .agg(array_sort(collect_set(struct("start", "stop"))).alias("cuts"))
    )

    @arrow_udf(f"text string, removed {_REMOVED_RANGES_TYPE}")
    def remove_spans(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        merged = [_merge_spans(spans) for spans in ranges.to_pylist()]
        cleaned_texts = pa.array(
            map(_remove_ranges, texts.to_pylist(), merged), pa.string()
        )
        removed_ranges = pa.array(merged, ranges.type)
        return pa.StructArray.from_arrays(
            [cleaned_texts, removed_ranges], ["text", "removed"]
        )

    # If the affected ids can be broadcast, texts without duplicates bypass the shuffle join.
    affected_ids = broadcast_if_small(spans_by_doc.select("doc_id"))
    keyed_docs = docs.select("doc_id", struct("*").alias("doc"))
    unchanged_docs = keyed_docs.join(affected_ids, "doc_id", "anti")
    affected_docs = keyed_docs.join(affected_ids, "doc_id", "semi").join(
        spans_by_doc, "doc_id"
    )
    # The generator blocks predicate pushdown through the UDF. A pushed-down filter would evaluate
    # the UDF twice per text and start a second Python worker in every task.
    affected_docs = affected_docs.select(
        "doc", inline(array(remove_spans("doc.text", "cuts")))
    )
    return affected_docs.union(
        unchanged_docs.select("doc", "doc.text", array().cast(_REMOVED_RANGES_TYPE))
    )


def drop_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate spans and recompute ``n_chars``, if present, for the modified documents.

    Documents that become empty as a result are dropped.
    """
    is_modified = size("removed") > 0
    updated_doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        cut_repeated_spans(docs, rule)
        .where(~is_modified | (col("text") != ""))
        .select(when(is_modified, updated_doc).otherwise(col("doc")).alias("doc"))
        .select("doc.*")
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into sub-batches of about ``_SUB_BATCH_BYTES`` of text.

    This limits memory use, as hashing needs many times the size of its input.
    """
    text_bytes = pc.binary_length(batch["text"]).to_numpy()
    sub_batch_ids = (np.cumsum(text_bytes) - text_bytes) // _SUB_BATCH_BYTES
    bounds = [*np.flatnonzero(np.diff(sub_batch_ids, prepend=-1)), len(batch)]
    return (batch[start:stop] for start, stop in itertools.pairwise(bounds))


def _extract_spans(batch: pa.RecordBatch, rule: SpanRule) -> pa.RecordBatch:
    span_arrays = [_sentence_spans(batch["text"], rule)]
    if rule.passage_words:
        span_arrays.append(_passage_spans(batch["text"], rule))
    row_indices, starts, stops, hashes = (
        np.concatenate(column) for column in zip(*span_arrays, strict=True)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": starts.astype(np.int32),
            "stop": stops.astype(np.int32),
            "hash": hashes[:, 0].astype(np.int64),
            "check": (hashes[:, 1] >> 32).astype(np.int32),
        }
    )


def _sentence_spans(texts: pa.Array, rule: SpanRule) -> tuple[np.ndarray, ...]:
    """Return the row indices, start and stop offsets, and hashes of qualifying sentence runs."""
    digests, sentence_metadata = [], []
    for row_index, text in enumerate(texts.to_pylist()):
        for start, stop in itertools.pairwise(sentence_bounds(text)):
            if words := text[start:stop].split():
                digests.append(xxhash.xxh3_128_digest(" ".join(words).encode()))
                sentence_metadata += (row_index, start, stop, len(words))
    row_indices, starts, stops, word_counts = (
        np.array(sentence_metadata, np.int32).reshape(-1, 4).T
    )
    run_starts, run_ends = _shortest_runs(row_indices, word_counts, rule)
    hashes = _run_hashes(
        np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2), run_starts, run_ends
    )
    return row_indices[run_starts], starts[run_starts], stops[run_ends - 1], hashes


def _passage_spans(texts: pa.Array, rule: SpanRule) -> tuple[np.ndarray, ...]:
    """Return the row indices, start and stop offsets, and hashes of each passage's minimiser span.

    Spans include trailing whitespace.
    """
    word_hashes, row_indices = arrays.hash_words(pc.ascii_split_whitespace(texts))
    run_starts = _find_minimisers(word_hashes, row_indices, rule)
    cumulative_repeats = np.append(0, np.cumsum(word_hashes[1:] == word_hashes[:-1]))
    run_starts = run_starts[
        2
        * (
            cumulative_repeats[run_starts + rule.long_words - 1]
            - cumulative_repeats[run_starts]
        )
        < rule.long_words
    ]
    run_ends = run_starts + rule.long_words
    hashes = _run_hashes(
        np.column_stack([word_hashes, arrays.splitmix64(word_hashes)]),
        run_starts,
        run_ends,
    )
    word_offsets, text_offsets = _word_starts(texts.to_pylist())
    row_indices = row_indices[run_starts]
    stops = np.minimum(word_offsets[run_ends], text_offsets[row_indices + 1] - 1)
    return (
        row_indices,
        word_offsets[run_starts] - text_offsets[row_indices],
        stops - text_offsets[row_indices],
        hashes,
    )


def _find_minimisers(
    word_hashes: np.ndarray, row_indices: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Return the starting word index of the minimum-hash span in each passage (winnowing).

    All copies of a passage select the same span, as do most passages that overlap it.
    """
    run_starts = np.arange(len(word_hashes) - rule.long_words + 1)
    hashes = _run_hashes(
        word_hashes[:, None], run_starts, run_starts + rule.long_words
    )[:, 0]
    window_minima = hashes >> 32 << 32 | run_starts.astype(np.uint64)
    for _ in range(rule.passage_words - rule.long_words):
        window_minima = np.minimum(window_minima[:-1], window_minima[1:])
    in_same_doc = (
        row_indices[: len(window_minima)] == row_indices[rule.passage_words - 1 :]
    )
    minimiser_starts = (window_minima[in_same_doc] & 0xFFFFFFFF).astype(np.int64)
    return minimiser_starts[np.diff(minimiser_starts, prepend=-1) > 0]


def _word_starts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return word and text start offsets in the concatenated texts, each followed by a space.

    Both arrays end with the total length as a sentinel.
    """
    ascii_bytes = " ".join(["", *texts, "."]).encode("ascii", "replace")
    is_whitespace = _IS_WHITESPACE[np.frombuffer(ascii_bytes, np.uint8)]
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), text_offsets


def _shortest_runs(
    row_indices: np.ndarray, word_counts: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, ...]:
    """Return the shortest qualifying runs that start at, and that end at, each sentence.

    Together, these cover all longer runs.
    """
    cumulative_words = np.append(0, np.cumsum(word_counts, dtype=np.int64))
    sentence_indices = np.arange(len(word_counts))
    thresholds = (rule.min_words, rule.long_words)
    min_words_bounds, long_words_bounds = (
        np.searchsorted(cumulative_words, cumulative_words[:-1] + n) for n in thresholds
    )
    forward_ends = np.minimum(
        np.maximum(sentence_indices + rule.sentences, min_words_bounds),
        long_words_bounds,
    )
    min_words_bounds, long_words_bounds = (
        np.searchsorted(cumulative_words, cumulative_words[1:] - n, "right") - 1
        for n in thresholds
    )
    backward_starts = np.maximum(
        np.minimum(sentence_indices + 1 - rule.sentences, min_words_bounds),
        long_words_bounds,
    )
    forward_mask = forward_ends <= len(word_counts)
    backward_mask = (backward_starts >= 0) & (
        forward_ends[backward_starts] != sentence_indices + 1
    )
    run_starts = np.append(
        sentence_indices[forward_mask], backward_starts[backward_mask]
    )
    run_ends = np.append(
        forward_ends[forward_mask], sentence_indices[backward_mask] + 1
    )
    in_same_doc = row_indices[run_starts] == row_indices[run_ends - 1]
    return run_starts[in_same_doc], run_ends[in_same_doc]


def _run_hashes(
    element_hashes: np.ndarray, run_starts: np.ndarray, run_ends: np.ndarray
) -> np.ndarray:
    """Compute polynomial rolling hashes as prefix-sum differences, normalised to power zero."""
    powers = np.cumprod(np.full(len(element_hashes), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(element_hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(
        (len(element_hashes) + 1, element_hashes.shape[1]), np.uint64
    )
    np.cumsum(element_hashes * powers[:, None], axis=0, out=prefix_sums[1:])
    return (prefix_sums[run_ends] - prefix_sums[run_starts]) * inverse_powers[
        run_starts, None
    ]


def _merge_spans(spans: list[dict]) -> list[dict]:
    merged: list[dict] = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
        else:
            merged.append(span)
    return merged


def _remove_ranges(text: str | None, cuts: list[dict]) -> str | None:
    """Remove the ``cuts`` ranges from ``text``, keeping a newline between lines they separated."""
    if text is None:
        return None
    segments, position = [], 0
    for span in cuts:
        segment = text[position : span["start"]]
        position = span["stop"]
        if position >= len(text):
            segment = segment.rstrip()
        elif segment.strip() and "\n" in text[span["start"] : position]:
            segment = segment.rstrip(" \t").removesuffix("\n") + "\n"
        segments.append(segment)
    return "".join(segments) + text[position:]
