"""MinHash signatures of word shingles, with LSH bands and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples shared
by two texts cancel in the XOR of their sketches, so every bit is used to estimate their difference.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stockgap.llm import arrays

SIGNATURE_SCHEMA = (
    "n_shingles long, set_digest binary, bands array<long>, sketch binary"
)


@dataclass(frozen=True)
class MinHash:
    """MinHash settings and signature computation for near-duplicate detection.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text's shingle set holds
    its distinct n-grams of ``shingle_words`` words; a shorter text forms a single shingle. Two sets
    are similar if their Jaccard similarity is at least ``percent`` percent. For a pair exactly at
    that threshold, the false negative rate of the bands, or of the sketch, is at most about
    ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    samples: int = 512
    sketch_bits: int = 1024
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "Need a word or more, 1 to 100 percent and a multiple of 64 bits."
            )

    @property
    def band_samples(self) -> int:
        """The largest LSH band size that satisfies ``miss_rate``, minimising false positives."""
        threshold = self.percent / 100
        band_sizes = range(1, self.samples + 1)
        valid_sizes = [
            n
            for n in band_sizes
            if (1 - threshold**n) ** (self.samples // n) <= self.miss_rate
        ]
        return max(valid_sizes, default=1)

    @property
    def most_odd_bits(self) -> float:
        """The upper confidence bound on the Hamming distance between a similar pair's sketches."""
        threshold = self.percent / 100
        load = 4 * self.samples * (1 - threshold) / self.sketch_bits
        slope = math.exp(-load)
        sketch_variance = self.sketch_bits / 4 * (1 - slope**2 * (1 + 2 * load))
        sampling_variance = slope**2 * 4 * self.samples * threshold * (1 - threshold)
        margin = NormalDist().inv_cdf(1 - self.miss_rate) * math.sqrt(
            sketch_variance + sampling_variance
        )
        return self.sketch_bits / 2 * (1 - slope) + margin

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Return a ``SIGNATURE_SCHEMA`` struct per text. Equal sets have equal 128-bit digests."""
        shingles, row_indices = self._shingle_hashes(texts)
        offsets = arrays.row_offsets(row_indices, len(texts))
        digests = map(
            xxhash.xxh3_128_digest,
            arrays.to_binary_array(shingles, offsets).to_pylist(),
        )
        samples = self._sample(shingles, offsets)
        band_size = self.band_samples
        bands = (
            samples[:, : self.samples // band_size * band_size]
            .reshape(len(texts), -1, band_size)
            .sum(axis=2)
        )
        columns = {
            "n_shingles": pa.array(np.diff(offsets), pa.int64()),
            "set_digest": pa.array(digests, pa.binary()),
            "bands": pa.array(list(bands.view(np.int64))),
            "sketch": pa.array([sketch.tobytes() for sketch in self._fold(samples)]),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def shingle_set(self, text: bytes) -> set[bytes]:
        """Return the exact shingle set of a UTF-8 encoded text."""
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        return set(
            map(
                b" ".join,
                zip(*(words[offset:] for offset in range(shingle_size)), strict=False),
            )
        )

    def similar(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether two exact, non-empty shingle sets meet the Jaccard threshold."""
        intersection_size = len(left & right)
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def _shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_hashes, row_indices = arrays.hash_words(
            pc.ascii_split_whitespace(pc.ascii_lower(texts))
        )
        hashes, is_complete = arrays.hash_grams(
            word_hashes, row_indices, range(self.shingle_words)
        )
        keep_mask = is_complete | (np.diff(row_indices, prepend=-1) > 0)
        return arrays.distinct_in_rows(hashes[keep_mask], row_indices[keep_mask])

    def _sample(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the MinHash value per row and permutation, hashed with the permutation id."""
        permutation_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty_rows].astype(np.intp)
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        min_hashes = np.zeros((self.samples, len(offsets) - 1), np.uint64)
        for minima, multiplier in zip(
            min_hashes,
            arrays.splitmix64(permutation_ids).astype(np.uint32) | 1,
            strict=True,
        ):
            minima[non_empty_rows] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return arrays.splitmix64(
            np.ascontiguousarray(min_hashes.T) | (permutation_ids << 32)
        )

    def _fold(self, samples: np.ndarray) -> np.ndarray:
        parity = np.zeros((len(samples), self.sketch_bits), bool)
        row_indices = np.arange(len(samples))
        for bit_indices in (samples % self.sketch_bits).T:
            parity[row_indices, bit_indices] ^= True
        return np.packbits(parity, axis=1)


def hamming_distances(sketches: np.ndarray, query_sketch: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from ``query_sketch`` to each sketch, all as 64-bit words."""
    return np.bitwise_count(sketches ^ query_sketch).sum(axis=1)
