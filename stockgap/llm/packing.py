"""Pack documents into training sequences with little padding and few splits.

A full-length piece forms its own sequence and is never shuffled. Shorter pieces are counted by
length, the histogram is solved as a cutting-stock problem, and each piece is assigned a slot in the
plan by its rank among pieces of the same length.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    rpad,
    struct,
    substr,
    when,
)

from stockgap.functions.frames import small_frame
from stockgap.llm.cutting_stock import Plan, plan_patterns
from stockgap.llm.tokens import TOKEN_ID_DTYPE, token_pieces
from stockgap.schemas import LONG, schema
from stockgap.session import materialize_to_scratch, get_shuffle_partitions

# Pieces of ``length`` with ranks in [``first_rank``, ``end_rank``) are placed in runs of ``copies``,
# starting at ``origin`` and repeating every ``stride`` tokens. Positions are global across sequences.
_SLOTS_SCHEMA = schema(
    length=LONG, first_rank=LONG, end_rank=LONG, origin=LONG, copies=LONG, stride=LONG
)
_PARTS_PER_TASK = 4


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    eos_id: int = 0,
    max_padding: float = 0.002,
) -> DataFrame:
    """Assign each piece from ``token_pieces`` a ``sequence_id`` and an ``offset`` in that sequence.

    Every token belongs to exactly one piece, and sequences are filled contiguously from offset 0.
    Sequence ids are unique but not consecutive. If keeping pieces whole would exceed the
    ``max_padding`` ratio, the pieces of the least-filled sequences are concatenated and split at
    sequence boundaries.

    A null or empty text is packed as a single EOS token. Rows with a null or duplicate ``doc_id``
    are packed like any other. Empty input produces empty output.
    """
    pieces = token_pieces(docs, tokenizer_file, capacity, eos_id)
    pieces = materialize_to_scratch(
        pieces.withColumn("number", monotonically_increasing_id())
    )
    short_pieces = pieces.where(col("length") < capacity)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in short_pieces.groupBy("length").count().collect():
        histogram[length] = count
    slots, n_sequences = _build_slots(plan_patterns(histogram), capacity, max_padding)
    # Safe to broadcast: a plan has only a few patterns per length, so capacity bounds the slot count.
    slots_df = broadcast(small_frame(docs.sparkSession, slots, _SLOTS_SCHEMA))
    assigned_pieces = _assign_pieces_to_slots(
        _rank_pieces_by_length(short_pieces, histogram), slots_df
    )
    full_pieces = pieces.where(col("length") == capacity).withColumns(
        {"sequence_id": col("number") + n_sequences, "offset": lit(0).cast("long")}
    )
    return full_pieces.drop("number").unionByName(
        _split_at_sequence_boundaries(assigned_pieces, capacity)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return the concatenated token ``ids`` and the piece ``lengths`` for each ``sequence_id``.

    Sequences are right-padded to ``capacity`` unless their token count is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    n_tokens = F.sum("length")
    padded_bytes = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)
        * TOKEN_ID_DTYPE.itemsize
    )
    concatenated_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return pieces.groupBy("sequence_id").agg(
        rpad(
            concatenated_ids,
            padded_bytes.cast("int"),
            lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
        ).alias("ids"),
        sorted_pieces["length"].alias("lengths"),
    )


def _build_slots(
    plan: Plan, capacity: int, max_padding: float
) -> tuple[list[dict], int]:
    """Return a plan's ``_SLOTS_SCHEMA`` rows, fullest patterns first, and its sequence count."""
    lengths = np.arange(capacity + 1)
    next_ranks = [0] * (capacity + 1)
    slots, position, padding = [], 0, 0
    padding_budget = max_padding * sum(
        int(pattern @ lengths) * n_uses for pattern, n_uses in plan
    )
    for pattern, n_uses in sorted(plan, key=lambda entry: -(entry[0] @ lengths)):
        n_tokens = int(pattern @ lengths)
        padding += (capacity - n_tokens) * n_uses
        stride = capacity if padding <= padding_budget + capacity else n_tokens
        origin = position
        for length in np.flatnonzero(pattern)[::-1].tolist():
            copies = int(pattern[length])
            first_rank, next_ranks[length] = (
                next_ranks[length],
                next_ranks[length] + copies * n_uses,
            )
            slot = (length, first_rank, next_ranks[length], origin, copies, stride)
            slots.append(dict(zip(_SLOTS_SCHEMA.names, slot, strict=True)))
            origin += copies * length
        position += stride * n_uses
    return slots, -(-position // capacity)


def _rank_pieces_by_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Rank pieces from 0 within each length, salting each length in proportion to its frequency."""
    n_buckets = _PARTS_PER_TASK * get_shuffle_partitions(pieces.sparkSession)
    salt_counts = ", ".join(
        map(str, 1 + histogram * n_buckets // max(histogram.sum(), 1))
    )
    salted = pieces.withColumn(
        "salt", expr(f"pmod(xxhash64(doc_id), array({salt_counts})[length])")
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    bucket_counts = salted.groupBy("length", "salt").count()
    # Safe to broadcast: at most n_buckets rows, plus one per length.
    bucket_offsets = bucket_counts.select(
        "length", "salt", (cumulative_count - col("count")).alias("before")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "salt").orderBy("doc_id", "number")
    )
    return (
        salted.withColumn("own", rank_in_bucket)
        .join(broadcast(bucket_offsets), ["length", "salt"])
        .withColumn("rank", col("before") + col("own") - 1)
    )


def _assign_pieces_to_slots(ranked_pieces: DataFrame, slots: DataFrame) -> DataFrame:
    return (
        ranked_pieces.join(slots, "length")
        .where("rank >= first_rank AND rank < end_rank")
        .withColumn("nth", col("rank") - col("first_rank"))
        .withColumn(
            "position", expr("origin + nth DIV copies * stride + nth % copies * length")
        )
    )


def _split_at_sequence_boundaries(
    assigned_pieces: DataFrame, capacity: int
) -> DataFrame:
    head_length = least("length", capacity - col("position") % capacity)
    head = struct(lit(0).cast("long").alias("skipped"), head_length.alias("taken"))
    tail = struct(
        head_length.alias("skipped"), (col("length") - head_length).alias("taken")
    )
    slice_offset = col("skipped")
    slice_length = col("taken")
    return (
        assigned_pieces.select("*", inline(array(head, tail)))
        .where(slice_length > 0)
        .select(
            "doc_id",
            (col("start") + slice_offset).alias("start"),
            slice_length.alias("length"),
            "doc_tokens",
            substr(
                "ids",
                slice_offset * TOKEN_ID_DTYPE.itemsize + 1,
                slice_length * TOKEN_ID_DTYPE.itemsize,
            ).alias("ids"),
            expr(f"(position + skipped) DIV {capacity}").alias("sequence_id"),
            ((col("position") + slice_offset) % capacity).alias("offset"),
        )
    )
