"""Hash bucketing, so that a small update rewrites only a small part of a large table."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from stockgap.folders import Location
from stockgap.operators.slices import is_sliced
from stockgap.schemas import INT, schema
from stockgap.session import get_shuffle_partitions
from stockgap.sinks.partitioned import COMPRESSION, PartitionedTable

# A (date, bucket number) pair that identifies one partition.
PartitionKey = tuple[date, int]
PARTITION_COLUMNS = ("ddate", "bucket")

# The default bucket count scales with the session's number of shuffle partitions.
_TASKS_PER_BUCKET = 64

# Parquet readers skip whole pages, so cap the pages of sorted files at Spark's read batch size.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "4096"}


@dataclass(frozen=True)
class BucketSpec:
    """A fixed number of hash buckets on one column."""

    count: int
    column: str = "similars_code"

    @classmethod
    def kept_in(
        cls,
        location: Location,
        num_buckets: int | None = None,
        column: str = "similars_code",
    ) -> BucketSpec:
        """Load the bucket spec for a directory's tables, persisting the count on first use."""
        marker = location / "_BUCKETS"
        if not (stored_count := marker.read_note()):
            stored_count = str(
                num_buckets
                or -(-get_shuffle_partitions(location.spark) // _TASKS_PER_BUCKET)
            )
            marker.write_note(stored_count)
        if num_buckets and num_buckets != int(stored_count):
            raise ValueError(
                f"{location.path} has {stored_count} buckets, not {num_buckets}."
            )
        return cls(int(stored_count), column)

    @property
    def number(self) -> Column:
        """A row's bucket number. Uses a different hash from Spark's shuffles to avoid skew."""
        return pmod(xxhash64(self.column), lit(self.count)).cast("int")


class DayBucketTable(PartitionedTable):
    """A table partitioned as ``ddate=<day>/bucket=<number>`` and accessed by ``PartitionKey``."""

    def __init__(
        self,
        location: Location,
        columns: StructType,
        buckets: BucketSpec,
        rebalance: bool = True,
    ):
        super().__init__(
            location, schema(columns, bucket=INT), PARTITION_COLUMNS, rebalance
        )
        self.buckets = buckets

    def cells(self) -> list[PartitionKey]:
        """List the keys of the existing partitions."""
        path_parts = (
            path.removeprefix("ddate=").split("/bucket=")
            for path in self._folders(None)
        )
        return [(date.fromisoformat(day), int(bucket)) for day, bucket in path_parts]

    def read(self, partitions: Collection[PartitionKey] | None = None) -> DataFrame:
        """Read ``partitions`` (default: all)."""
        return super().read(partitions).drop("bucket")

    def replace(
        self, df: DataFrame, partitions: Collection[PartitionKey] | None = None
    ) -> None:
        """Replace the contents of ``partitions`` (default: all) with the matching rows of ``df``."""
        super().replace(self._with_bucket(df), partitions)

    def rewrite(self, df: DataFrame, step: str | None = None) -> None:
        """Overwrite the partitions present in ``df``, where ``df`` is derived from this table."""
        super().rewrite(self._with_bucket(df), step)

    def start_over(self, df: DataFrame, sort_by: str | None = None) -> None:
        """Overwrite the entire table with ``df``. Reads are unsafe until the write completes.

        The write already sorts rows by partition. Adding ``sort_by`` as a secondary sort key lets
        filters on that column skip non-matching Parquet pages.
        """
        bucketed_df = self._with_bucket(df).to(self.schema)
        if not is_sliced(df):
            bucketed_df = bucketed_df.hint("rebalance", *PARTITION_COLUMNS)
        writer = bucketed_df.write
        if sort_by:
            writer = bucketed_df.sortWithinPartitions(
                *PARTITION_COLUMNS, sort_by
            ).write.options(**_SMALL_PAGE_OPTIONS)
        writer.option("partitionOverwriteMode", "static").parquet(
            self.location.path, "overwrite", list(PARTITION_COLUMNS), COMPRESSION
        )

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", self.buckets.number)
