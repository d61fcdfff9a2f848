"""Streaming alerts for product codes with a new shortage."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from stockgap.folders import Location
from stockgap.functions.days import ONE_DAY, value_at_day_offset, on_days
from stockgap.operators.slices import ensure_sliced, estimate_task_count
from stockgap.plans.positions import compute_balance, is_flagged, is_planned
from stockgap.plans.stock import (
    POSITION_KEYS,
    SERIES_KEYS,
    with_closing_stock,
    aggregate_half_days,
    merge_half_days,
)
from stockgap.rules import DEFAULT_RULES, ShortageRules
from stockgap.schemas import DATE, DECIMAL, DECIMAL_SUM, LONG, TEXT, schema
from stockgap.sinks.buckets import BucketSpec, PartitionKey, DayBucketTable
from stockgap.sinks.journal import BatchJournal
from stockgap.sources.tables import Sources
from stockgap.streaming.runner import StreamJob
from stockgap.streaming.stock import HALF_DAYS_SCHEMA

ALERTS_SCHEMA = schema(
    ddate=DATE,
    region=TEXT,
    similars_code=LONG,
    amount=DECIMAL_SUM,
    buffer=DECIMAL,
    previous_amount=DECIMAL_SUM,
)


def find_new_shortages(daily_balance: DataFrame) -> DataFrame:
    """Return positions that are in shortage but were in stock the previous day.

    Missing stock data alone does not count as a shortage.
    """
    previous_balance = value_at_day_offset(
        struct("no_product", "amount"), SERIES_KEYS, -1
    )
    return (
        daily_balance.where(is_planned())
        .withColumn("before", previous_balance)
        .where(is_flagged() & col("reported") & (col("before.no_product") == 0))
        .select(
            *POSITION_KEYS,
            "amount",
            "buffer",
            col("before.amount").alias("previous_amount")
        )
    )


class ShortageAlerts(StreamJob):
    """Maintains active alerts in ``table``, using the targets and dictionary from ``sources``.

    New stock rows affect their own day and the next. Alerts for both days are recomputed, which
    handles inserts, updates and retractions in the same way.
    """

    inputs = ("stock_snapshots",)

    def __init__(
        self,
        folder: Location,
        sources: Sources,
        rules: ShortageRules = DEFAULT_RULES,
        buckets: int | None = None,
    ):
        self._buckets = BucketSpec.kept_in(folder, buckets)
        super().__init__(
            folder,
            DayBucketTable(folder / "shortage_alerts", ALERTS_SCHEMA, self._buckets),
        )
        self._journal = BatchJournal(
            folder / "journal", HALF_DAYS_SCHEMA, self._buckets
        )
        self._sources = sources
        self._rules = rules

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of stock snapshots."""
        updated_partitions = self._journal.record(
            aggregate_half_days(ensure_sliced(batch_df), self._rules), batch_id
        )
        output_partitions = _with_adjacent_days(updated_partitions, 1)
        input_partitions = _with_adjacent_days(output_partitions, -1)
        bucket_filter = self._buckets.number.isin(
            sorted({bucket for _, bucket in input_partitions})
        )
        targets = self._sources.buffer_targets.where(
            on_days(day for day, _ in input_partitions) & bucket_filter
        )
        half_days = self._journal.read(input_partitions)
        daily_balance = compute_balance(
            targets,
            with_closing_stock(merge_half_days(half_days), self._rules),
            self._sources.product_dictionary.where(bucket_filter),
            self._rules,
            width=estimate_task_count(
                self.folder.spark, targets.count() + half_days.count()
            ),
        )
        self.table.replace(find_new_shortages(daily_balance), output_partitions)


def _with_adjacent_days(
    partitions: Iterable[PartitionKey], offset: int
) -> set[PartitionKey]:
    return {
        (day + shift * ONE_DAY, bucket)
        for day, bucket in partitions
        for shift in (0, offset)
    }
