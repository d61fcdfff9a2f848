"""A journal of streaming micro-batches, partitioned by day and bucket."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stockgap.folders import Location
from stockgap.sinks.buckets import BucketSpec, PartitionKey, DayBucketTable


class BatchJournal:
    """Stores recent batches in a ring buffer of ``slots``. A replayed batch overwrites its slot.

    A full buffer is compacted into a base table, which bounds the number of files per partition
    however long the stream runs. Batches must be recorded in batch ID order.
    Filters on the ``sort_by`` column skip most of the non-matching data in each slot.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        buckets: BucketSpec,
        slots: int = 16,
        sort_by: str | None = None,
    ):
        self._sort_by = sort_by
        self._base = DayBucketTable(location / "base", schema, buckets)
        self._ring = [
            DayBucketTable(location / f"slot-{n}", schema, buckets)
            for n in range(slots)
        ]

    def record(self, batch_df: DataFrame, batch_id: int) -> list[PartitionKey]:
        """Write a micro-batch and return the keys of the partitions written."""
        self._base.recover()
        if batch_id >= self._first_unfolded() + len(self._ring):
            partitions = {key for slot in self._live_slots() for key in slot.cells()}
            self._base.rewrite(self.read(partitions), step=str(batch_id))
        slot = self._ring[batch_id % len(self._ring)]
        slot.start_over(batch_df, self._sort_by)
        (slot.location / "_BATCH").write_note(str(batch_id))
        return slot.cells()

    def read(self, partitions: Collection[PartitionKey] | None = None) -> DataFrame:
        """Read all recorded rows in ``partitions`` (default: all)."""
        dfs = [table.read(partitions) for table in (self._base, *self._live_slots())]
        return reduce(DataFrame.union, dfs)

    def _first_unfolded(self) -> int:
        return int(self._base.last_step() or 0)

    def _live_slots(self) -> list[DayBucketTable]:
        first_uncompacted_id = self._first_unfolded()
        batch_ids = (
            int((slot.location / "_BATCH").read_note() or -1) for slot in self._ring
        )
        return [
            slot
            for slot, batch_id in zip(self._ring, batch_ids, strict=True)
            if batch_id >= first_uncompacted_id
        ]
