"""Hashing a batch of texts at once, inside a task.

The items of all texts lie in one flat array, beside an ascending array of their row numbers.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(word_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of the non-empty strings in lists of strings, and their rows."""
    words = word_lists.flatten().cast(pa.binary())
    filled = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    distinct = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    return (
        distinct[encoded.indices.to_numpy()[filled]],
        parent_row_indices(word_lists)[filled],
    )


def hash_grams(
    words: np.ndarray, rows: np.ndarray, steps: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """At each word, the hash of the words ``steps`` further on, and whether its row has them."""
    hashes = np.zeros(len(words), np.uint64)
    complete = np.ones(len(words), bool)
    for step in steps:
        reach = max(len(words) - step, 0)
        complete[reach:] = False
        complete[:reach] &= rows[step:] == rows[:reach]
        hashes[:reach] += words[step:] * complete[:reach]
        hashes = splitmix64(hashes + np.uint64(step))
    return hashes, complete


def parent_row_indices(lists: pa.Array) -> np.ndarray:
    """The row of each item of the flattened lists."""
    return np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def row_offsets(rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Where each row's items start, followed by where the last row's end."""
    return np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)


def distinct_in_rows(
    values: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, and their rows."""
    values = values.copy()
    new_row = rows[1:] != rows[:-1]
    for part in np.split(values, np.flatnonzero(new_row) + 1):
        part.sort()
    first = np.ones(len(values), bool)
    first[1:] = new_row | (values[1:] != values[:-1])
    return values[first], rows[first]


def to_list_array(values: np.ndarray, rows: np.ndarray, n_rows: int) -> pa.Array:
    """One Arrow list for each row."""
    return pa.ListArray.from_arrays(row_offsets(rows, n_rows), values)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``data`` between neighbouring ``bounds``, which count its items."""
    offsets = pa.array(bounds.astype(np.int64) * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def from_binary(
    values: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``as_binary``, for strings or bytes without nulls."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    items = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return items, (bounds - bounds[0]) // items.itemsize
