"""Incremental price history updates from incoming price files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count_if

from stockgap.folders import Location
from stockgap.operators.pick import max_row_per_key
from stockgap.plans.prices import to_price_history, is_valid_price_row
from stockgap.schemas import DATE, DECIMAL, LONG, TEXT, TIME, schema
from stockgap.sinks.buckets import BucketSpec
from stockgap.sinks.journal import BatchJournal
from stockgap.sinks.partitioned import PartitionedTable
from stockgap.sinks.warehouse import Warehouse
from stockgap.sources.landing import TableLanding
from stockgap.sources.tables import Sources
from stockgap.streaming.runner import StreamJob

_FILE_SCHEMA = schema(ddate=DATE, modified_at=TIME, file_id=LONG, file_name=TEXT)
_SHEET_ROWS_SCHEMA = schema(
    _FILE_SCHEMA, item_code=TEXT, price_with_vat=DECIMAL, price_no_vat=DECIMAL
)

LOADED_FILES_SCHEMA = schema(_FILE_SCHEMA, rows_loaded=LONG)


class StreamingPrices(StreamJob):
    """Maintains the price history in ``table`` and each new day's source file in ``loaded_files``.

    A file overwrites the prices for its modification date, and the latest file per day is used.
    Its rows may span several batches and arrive before or after those of the day's other files.
    """

    inputs = ("price_feed",)

    def __init__(self, folder: Location, sources: Sources):
        warehouse = Warehouse.at(folder)
        warehouse.adopt_prices(sources)
        super().__init__(folder, warehouse.prices)
        self.loaded_files = PartitionedTable(
            folder / "loaded_files", LOADED_FILES_SCHEMA
        )
        # A file overwrites a whole day, so bucketing would have no benefit.
        self._journal = BatchJournal(
            folder / "journal", _SHEET_ROWS_SCHEMA, BucketSpec(1, "file_id")
        )
        self._sources = sources

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of price feed rows."""
        pending_df = TableLanding(
            self._sources.replacing(price_feed=batch_df)
        ).waiting_rows()
        dated_df = pending_df.withColumn("ddate", col("modified_at").cast("date"))
        partitions = self._journal.record(dated_df, batch_id)

        days = [day for day, _ in partitions]
        state_df = self._journal.read(partitions)
        files = state_df.groupBy(*_FILE_SCHEMA.names).agg(
            count_if(is_valid_price_row()).alias("rows_loaded")
        )
        latest_files = max_row_per_key(files, ["ddate"], LOADED_FILES_SCHEMA.names[1:])
        # Safe to broadcast: there is only one file ID per day in the batch.
        latest_file_ids = broadcast(latest_files.select("file_id"))
        self.table.replace(
            to_price_history(state_df.join(latest_file_ids, "file_id"), "modified_at"),
            days,
        )
        self.loaded_files.replace(latest_files, days)
