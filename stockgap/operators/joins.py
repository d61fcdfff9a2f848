"""Equi-joins for heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stockgap.session import get_shuffle_partitions

# Number of 64-bit words in a 1 MiB bitmap.
_BITMAP_WORDS = 1 << 17


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join like ``df.join(lookup_df, on, how)``, but let Spark split skewed partitions.

    Adaptive query execution (AQE) only splits a skewed join if both sides come directly from a
    shuffle. A lookup table just aggregated by the join key keeps its partitioning, which would leave
    a hot key of ``df`` in one task. Null-safe equality hashes the key differently, forcing a separate
    shuffle of the lookup table. Null keys still never match, and Spark still broadcasts a small
    enough lookup table. ``where`` is an additional join condition.
    """
    aliases = {key: f"_fact_{key}" for key in on}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    aliased_df = lookup_df.dropna(subset=list(on)).withColumnsRenamed(aliases)
    return df.join(aliased_df, conditions, how).drop(*aliases.values())


def split_by_keys(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches for ``key`` in ``lookup_df``.

    Avoids shuffling ``df`` by broadcasting a bounded-size bitmap of the hashed lookup keys, as in a
    Bloom filter. More lookup keys only increase the false positive rate.
    """
    word_index = pmod(xxhash64(key), lit(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(F.hash(key), lit(64))
    )
    bitmap_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return tuple(
        df.join(broadcast(bitmap_df), is_set, how) for how in ("left_semi", "left_anti")
    )


def tiled_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    tile_count_col: str,
    salt_by: str,
) -> DataFrame:
    """Run a salted many-to-many inner join, splitting each key into tiles (salt buckets).

    Both sides must hold the key's number of tiles in ``tile_count_col``. Right rows are assigned to
    one tile by the hash of ``salt_by`` and left rows are replicated to all tiles, so each pair
    matches exactly once. The partition count is fixed because the join can be compute-heavy even
    when the shuffle is small.
    """
    num_partitions = get_shuffle_partitions(left_df.sparkSession)
    join_keys = [*on, "_tile"]
    tile_count = col(tile_count_col).cast("long")
    replicated_df = left_df.withColumn(
        "_tile", explode(sequence(lit(0), tile_count - 1))
    ).drop(tile_count_col)
    salted_df = right_df.withColumn("_tile", pmod(xxhash64(salt_by), tile_count)).drop(
        tile_count_col
    )
    joined_df = replicated_df.repartition(num_partitions, *join_keys).join(
        salted_df.repartition(num_partitions, *join_keys), join_keys
    )
    return joined_df.drop("_tile")
