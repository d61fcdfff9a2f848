"""A current-state table maintained by upserts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stockgap.folders import Location
from stockgap.schemas import INT, schema
from stockgap.sinks.buckets import BucketSpec
from stockgap.sinks.partitioned import PartitionedTable


class UpsertTable:
    """A Parquet table hash-bucketed on one column. An upsert rewrites only the affected buckets.

    Args:
        bucket_by: the column to hash, whose value must be the same in all versions of a row.
        merge_fn: reduces the existing and incoming versions of rows to the current ones.
        buckets: the number of buckets for a new table.
    """

    def __init__(
        self,
        location: Location,
        columns: StructType,
        bucket_by: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        buckets: int | None = None,
    ):
        self._table = PartitionedTable(location, schema(columns, bucket=INT), "bucket")
        self._bucket = BucketSpec.kept_in(location, buckets, bucket_by).number
        self._combine = merge_fn

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._table.read().drop("bucket")

    def merge(self, updates_df: DataFrame, step: str | None = None) -> None:
        """Upsert ``updates_df``. Retrying the most recently committed ``step`` is a no-op."""
        self._table.recover()
        if step and self._table.last_step() == step:
            return
        merged_df = self._combine(
            self._stored_beside(updates_df).unionByName(updates_df)
        )
        self._table.rewrite(merged_df.withColumn("bucket", self._bucket), step)

    def _stored_beside(self, updates_df: DataFrame) -> DataFrame:
        """Read the existing rows in the buckets affected by ``updates_df``."""
        affected_buckets = []
        if self._table.last_step():
            affected_buckets = [
                row[0] for row in updates_df.select(self._bucket).distinct().collect()
            ]
        return self._table.read(affected_buckets).drop("bucket")
