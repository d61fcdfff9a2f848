"""Streaming jobs for daily closing stock and the latest stock at each location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from stockgap.folders import Location
from stockgap.functions.days import arrived_in_time
from stockgap.functions.numbers import sum_or_zero
from stockgap.operators.slices import SLICE_COLUMN, ensure_sliced
from stockgap.plans.stock import (
    CODE_LOCATION_KEYS,
    POSITION_KEYS,
    available_stock,
    with_closing_stock,
    aggregate_half_days,
    merge_half_days,
)
from stockgap.rules import DEFAULT_RULES, ShortageRules
from stockgap.schemas import (
    DATE,
    DECIMAL_SUM,
    INT,
    LONG,
    SOURCE_SCHEMAS,
    TEXT,
    TIME,
    schema,
)
from stockgap.sinks.buckets import BucketSpec, DayBucketTable
from stockgap.sinks.journal import BatchJournal
from stockgap.sinks.merged import UpsertTable
from stockgap.sinks.partitioned import PartitionedTable
from stockgap.streaming.runner import StreamJob

_CODE_LOCATION_SCHEMA = schema(
    similars_code=LONG, depts=INT, storage_code=INT, goods_groups=INT
)

HALF_DAYS_SCHEMA = schema(
    _CODE_LOCATION_SCHEMA,
    ddate=DATE,
    morning=DECIMAL_SUM,
    evening=DECIMAL_SUM,
    morning_rows=LONG,
    evening_rows=LONG,
)
LATE_SNAPSHOTS_SCHEMA = schema(
    SOURCE_SCHEMAS["stock_snapshots"], ddate=DATE, batch=LONG
)
CLOSING_STOCK_SCHEMA = schema(
    ddate=DATE, region=TEXT, similars_code=LONG, amount=DECIMAL_SUM, row_count=LONG
)
CURRENT_STOCK_SCHEMA = schema(
    _CODE_LOCATION_SCHEMA, snapshot_ts=TIME, lot_rows=LONG, available=DECIMAL_SUM
)


class ClosingStock(StreamJob):
    """Maintains closing stock per day, region and code in ``table``.

    Rows loaded after their day's last refresh go to ``late_rows`` instead. Lateness depends only on
    ``loaded_at``, so the totals match the published mart regardless of how rows are batched.
    """

    inputs = ("stock_snapshots",)

    def __init__(
        self,
        folder: Location,
        rules: ShortageRules = DEFAULT_RULES,
        buckets: int | None = None,
    ):
        bucket_spec = BucketSpec.kept_in(folder, buckets)
        super().__init__(
            folder,
            DayBucketTable(folder / "closing_stock", CLOSING_STOCK_SCHEMA, bucket_spec),
        )
        self.late_rows = PartitionedTable(
            folder / "late_snapshots", LATE_SNAPSHOTS_SCHEMA, "batch"
        )
        self._journal = BatchJournal(folder / "journal", HALF_DAYS_SCHEMA, bucket_spec)
        self._rules = rules

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of stock snapshots."""
        is_on_time = arrived_in_time(self._rules)
        late_df = batch_df.where(~is_on_time).withColumn("batch", lit(batch_id))
        self.late_rows.replace(late_df, [batch_id])
        partitions = self._journal.record(
            aggregate_half_days(ensure_sliced(batch_df.where(is_on_time)), self._rules),
            batch_id,
        )
        location_stock = with_closing_stock(
            merge_half_days(self._journal.read(partitions)), self._rules
        )
        totals = location_stock.groupBy(*POSITION_KEYS, SLICE_COLUMN).agg(
            sum_or_zero("closing").alias("amount"),
            F.sum(col("morning_rows") + col("evening_rows")).alias("row_count"),
        )
        self.table.replace(totals, partitions)


class CurrentStock(StreamJob):
    """Maintains the latest snapshot per code and location in ``table``, bucketed by code."""

    inputs = ("stock_snapshots",)

    def __init__(self, folder: Location, buckets: int | None = None):
        table = UpsertTable(
            folder / "current_stock",
            CURRENT_STOCK_SCHEMA,
            "similars_code",
            _latest_snapshots,
            buckets,
        )
        super().__init__(folder, table)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of stock snapshots."""
        lots = batch_df.select(
            *CODE_LOCATION_KEYS,
            "snapshot_ts",
            lit(1).alias("lot_rows"),
            available_stock().alias("available"),
        )
        self.table.merge(lots, step=f"batch-{batch_id}")


def _latest_snapshots(parts: DataFrame) -> DataFrame:
    """Sum partial snapshots, which may span batches, and keep the latest per code and location."""
    newest_first = Window.partitionBy(*CODE_LOCATION_KEYS).orderBy(desc("snapshot_ts"))
    return (
        parts.groupBy(*CODE_LOCATION_KEYS, "snapshot_ts")
        .agg(F.sum("lot_rows").alias("lot_rows"), F.sum("available").alias("available"))
        .withColumn("place", row_number().over(newest_first))
        .where(col("place") == 1)
        .drop("place")
    )
