"""Shuffle partitioning that scales with row count to keep per-task memory bounded.

The sources compress to a few bytes per row, so Spark's size-based partitioning gives a task far
more rows than it can aggregate or sort in memory.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, unix_date, xxhash64

from stockgap.functions.numbers import zero_if_null
from stockgap.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"

SMALL_TASK_ROWS = 50_000
USUAL_TASK_ROWS = 1_000_000
LARGE_TASK_ROWS = 4_000_000
# Spark skips the shuffle sort for up to this many partitions, which justifies larger tasks.
_BYPASS_MERGE_THRESHOLD = 200


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the number of tasks needed to process ``n_rows`` rows."""
    return max(
        min(ceil(n_rows / SMALL_TASK_ROWS), get_shuffle_partitions(spark)),
        min(ceil(n_rows / USUAL_TASK_ROWS), _BYPASS_MERGE_THRESHOLD),
        ceil(n_rows / LARGE_TASK_ROWS),
        1,
    )


@dataclass(frozen=True)
class SlicePartitioner:
    """Hashes each day into ``per_day`` buckets, spread over ``width`` partitions (slices).

    DataFrames partitioned the same way can be grouped and joined on keys from ``with_slice_key``
    and then written by day, all without another shuffle.
    """

    width: int
    per_day: int

    @classmethod
    def for_days(
        cls, spark: SparkSession, daily_row_counts: Collection[int]
    ) -> SlicePartitioner:
        """Create a partitioner sized for the given daily row counts."""
        n_rows = sum(daily_row_counts)
        if not n_rows:
            return cls(1, 1)
        n_partitions = estimate_task_count(spark, n_rows)
        buckets_per_day = max(n_partitions * max(daily_row_counts) // n_rows, 1)
        return cls(
            min(n_partitions, buckets_per_day * len(daily_row_counts)), buckets_per_day
        )

    @classmethod
    def of(cls, df: DataFrame, weight: Column | int = 1) -> SlicePartitioner:
        """Create a partitioner by counting the rows of ``df`` per ``ddate``, scaled by ``weight``."""
        daily_counts = df.groupBy("ddate").agg(F.sum(lit(weight))).collect()
        return cls.for_days(df.sparkSession, [count for _, count in daily_counts])

    def deal(self, df: DataFrame, key: str = "similars_code") -> DataFrame:
        """Repartition by ``ddate`` and ``key``, storing the partition ID in ``SLICE_COLUMN``."""
        day_offset = zero_if_null(unix_date("ddate")).cast("long") * self.per_day
        partition_id = pmod(
            day_offset + pmod(xxhash64(key), lit(self.per_day)), lit(self.width)
        )
        return df.withColumn(SLICE_COLUMN, partition_id.cast("int")).repartitionById(
            self.width, col(SLICE_COLUMN)
        )


def ensure_sliced(df: DataFrame, weight: int = 1) -> DataFrame:
    """Repartition ``df`` into slices unless it is already sliced."""
    return df if is_sliced(df) else SlicePartitioner.of(df, weight).deal(df)


def is_sliced(df: DataFrame) -> bool:
    """Return whether ``df`` has the slice column added by ``SlicePartitioner.deal``."""
    return SLICE_COLUMN in df.columns


def with_slice_key(df: DataFrame, *keys: str) -> list[str]:
    """Append the slice column to ``keys`` if ``df`` has it, so Spark reuses the partitioning.

    Rows with equal ``keys`` must belong to the same slice.
    """
    return [*keys, SLICE_COLUMN] if is_sliced(df) else list(keys)
