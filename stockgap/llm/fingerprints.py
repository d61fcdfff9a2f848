"""Order MinHash fingerprints (Marçais et al., 2019) as column expressions.

Plain MinHash treats a text as a set. Order MinHash tags each k-mer with its occurrence number to
capture repeats, and hashes the smallest few in text order to capture reordering. The fraction of
matching hashes therefore tracks edit distance. No shuffle or Python UDF is needed.

Each k-mer is packed as a 32-bit hash above its 31-bit text position, so it sorts as a plain long.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from stockgap.llm.expressions import let

WORD_PATTERN = r"\S+"
CHARACTER_PATTERN = r"(?s)."

_HASH_BITS = 32
_POSITION_BITS = 31


def order_minhash(
    text: Column | str,
    k: int = 2,
    tuple_size: int = 2,
    tuples: int = 64,
    token: str = WORD_PATTERN,
) -> Column:
    """Compute a text's fingerprint: ``tuples`` integers, each a hash of ``tuple_size`` k-mers.

    A k-mer is ``k`` consecutive matches of ``token``; use ``CHARACTER_PATTERN`` for scripts without
    spaces. A text with fewer tokens is one k-mer, so null, empty and blank texts share a fingerprint.
    """
    tokens = regexp_extract_all(coalesce(text, lit("")), lit(token), 0)
    kmers = let(tokens, lambda items: _sorted_kmers(items, k))
    return let(
        let(kmers, _rehash_with_occurrence),
        lambda ring: _tuple_hashes(ring, tuple_size, tuples),
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of positions where two fingerprints match, or null if either is null."""
    matches = zip_with(left, right, lambda a, b: a == b)
    return let(matches, lambda flags: size(array_remove(flags, False)) / size(flags))


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string, with eight digits per tuple."""
    digits = transform(fingerprint, lambda value: lpad(F.hex(value), 8, "0"))
    return lower(array_join(digits, ""))


def _sorted_kmers(tokens: Column, k: int) -> Column:
    def build_kmer(pos: Column) -> Column:
        return _pack_kmer(
            xxhash64(*[get(tokens, pos + offset) for offset in range(k)]), pos
        )

    positions = sequence(lit(0), greatest(size(tokens) - k, lit(0)))
    return sort_array(transform(positions, build_kmer))


def _rehash_with_occurrence(kmers: Column) -> Column:
    """Rehash each sorted k-mer with its occurrence number within its run of equal hashes."""

    def is_run_boundary(i: Column) -> Column:
        return ~_kmer_hash(get(kmers, i)).eqNullSafe(_kmer_hash(get(kmers, i - 1)))

    def number_occurrences(bounds: Column) -> Column:
        ends = F.slice(bounds, 2, size(bounds))
        runs = transform(ends, lambda end, i: sequence(lit(1), end - bounds[i]))
        return flatten(runs)

    occurrences = let(
        F.filter(sequence(lit(0), size(kmers)), is_run_boundary), number_occurrences
    )
    return sort_array(
        zip_with(
            kmers,
            occurrences,
            lambda kmer, n: _pack_kmer(
                xxhash64(_kmer_hash(kmer), n), _kmer_position(kmer)
            ),
        )
    )


def _tuple_hashes(ring: Column, tuple_size: int, tuples: int) -> Column:
    """Hash the smallest ``tuple_size`` k-mers of each permutation, in text order.

    Each permutation starts at a different sector of the hash ring, so only one sort is needed.
    """

    def get_sector(kmer: Column) -> Column:
        return shiftright(_kmer_hash(kmer) * tuples, _HASH_BITS).cast("int")

    def get_sector_starts(kmer: Column, i: Column) -> Column:
        return array_repeat(
            i, get_sector(kmer) - coalesce(get_sector(get(ring, i - 1)), lit(-1))
        )

    def hash_tuple(tuple_id: Column, start: Column) -> Column:
        min_kmers = [
            ring[(coalesce(start, lit(0)) + n) % size(ring)] for n in range(tuple_size)
        ]
        unpacked = [
            struct(_kmer_position(kmer).alias("place"), _kmer_hash(kmer).alias("hash"))
            for kmer in min_kmers
        ]
        ordered_hashes = sort_array(array(*unpacked))["hash"]
        return shiftrightunsigned(xxhash64(tuple_id, ordered_hashes), 33).cast("int")

    sector_starts = flatten(transform(ring, get_sector_starts))
    return zip_with(sequence(lit(1), lit(tuples)), sector_starts, hash_tuple)


def _pack_kmer(hash64: Column, pos: Column) -> Column:
    return shiftleft(
        shiftrightunsigned(hash64, 64 - _HASH_BITS), _POSITION_BITS
    ).bitwiseOR(pos)


def _kmer_hash(kmer: Column) -> Column:
    return shiftright(kmer, _POSITION_BITS)


def _kmer_position(kmer: Column) -> Column:
    return kmer.bitwiseAND((1 << _POSITION_BITS) - 1)
