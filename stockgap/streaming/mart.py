"""Incremental mart updates from the stock, target and purchase list streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_date, when

from stockgap.folders import Location
from stockgap.operators.slices import SLICE_COLUMN, ensure_sliced
from stockgap.plans.mart import assemble_mart, expand_mart, mart_products, mart_slices
from stockgap.plans.prices import daily_prices
from stockgap.plans.purchases import CODE_DAY_KEYS
from stockgap.plans.stock import (
    LOCATION_DAY_KEYS,
    with_closing_stock,
    half_day_measures,
    is_included_location,
    merge_half_days,
)
from stockgap.rules import DEFAULT_RULES, ShortageRules
from stockgap.schemas import DECIMAL, INT, LONG, STORED_MART_SCHEMA, TEXT, schema
from stockgap.sinks.buckets import BucketSpec, DayBucketTable
from stockgap.sinks.journal import BatchJournal
from stockgap.sources.tables import Sources
from stockgap.streaming.runner import StreamJob
from stockgap.streaming.stock import HALF_DAYS_SCHEMA

_TARGET_SCHEMA = schema(buf_sign=TEXT, buffer_cfo=DECIMAL, buffer_ufo=DECIMAL)
_SUMMARIES_SCHEMA = schema(
    HALF_DAYS_SCHEMA, _TARGET_SCHEMA, source=TEXT, sign_defecture=INT, copies=LONG
)


class StreamingMart(StreamJob):
    """Maintains the mart in ``table``, using the dictionary, item master and prices in ``sources``.

    Each batch overwrites the (day, code bucket) partitions its rows belong to, regardless of age.
    """

    inputs = ("stock_snapshots", "buffer_targets", "purchase_lists")

    def __init__(
        self,
        folder: Location,
        sources: Sources,
        rules: ShortageRules = DEFAULT_RULES,
        buckets: int | None = None,
    ):
        self._buckets = BucketSpec.kept_in(folder, buckets)
        table = DayBucketTable(
            folder / "shortage_mart", STORED_MART_SCHEMA, self._buckets, rebalance=False
        )
        super().__init__(folder, table)
        self._journal = BatchJournal(
            folder / "journal", _SUMMARIES_SCHEMA, self._buckets, sort_by="source"
        )
        self._sources = sources
        self._rules = rules

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of rows from the three daily tables."""
        sources = self._sources
        rules = self._rules
        source_col = col("source")
        # Each table's rows are null in the others' columns, so one aggregation covers all three.
        summaries = (
            ensure_sliced(
                batch_df.where(
                    (source_col != "stock_snapshots") | is_included_location(rules)
                )
            )
            .groupBy(
                source_col,
                *LOCATION_DAY_KEYS,
                *_TARGET_SCHEMA.names,
                "sign_defecture",
                SLICE_COLUMN,
            )
            .agg(*half_day_measures(rules), count("*").alias("copies"))
        )
        partitions = self._journal.record(summaries, batch_id)

        bucket_filter = self._buckets.number.isin(
            sorted({bucket for _, bucket in partitions})
        )
        dictionary = sources.product_dictionary.where(bucket_filter)
        price_history = sources.price_history.join(dictionary, "i_code", "left_semi")
        state_df = self._journal.read(partitions)
        targets = state_df.where(source_col == "buffer_targets")
        targets = targets.select(*CODE_DAY_KEYS, *_TARGET_SCHEMA.names, "copies")
        grouped_lines = state_df.where(source_col == "purchase_lists").groupBy(
            *CODE_DAY_KEYS, "sign_defecture"
        )
        flags = grouped_lines.agg(F.sum("copies").alias("lines"))
        stock = state_df.where(source_col == "stock_snapshots")
        row_counts = state_df.select(
            *CODE_DAY_KEYS,
            when(source_col == "buffer_targets", col("copies")).alias("copies"),
            when(source_col == "purchase_lists", col("copies")).alias("lines"),
        )
        if slices := mart_slices(row_counts):
            stock = slices.deal(stock)
        mart_with_counts = assemble_mart(
            targets=targets,
            places=with_closing_stock(merge_half_days(stock), rules),
            flags=flags,
            products=mart_products(
                dictionary, sources.product_master.where(bucket_filter)
            ),
            prices=daily_prices(price_history, {day for day, _ in partitions}),
            rules=rules,
            slices=slices,
        )
        partition_id = (
            unix_date("ddate").cast("long") * self._buckets.count + self._buckets.number
        )
        self.table.replace(
            expand_mart(mart_with_counts, len(partitions), partition_id), partitions
        )
