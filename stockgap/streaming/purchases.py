"""Streaming view of which planned product codes buyers have listed or flagged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, greatest

from stockgap.folders import Location
from stockgap.functions.days import arrived_in_time
from stockgap.plans.purchases import CODE_DAY_KEYS
from stockgap.rules import DEFAULT_RULES, ShortageRules
from stockgap.schemas import DATE, INT, LONG, TEXT, TIME, schema
from stockgap.sinks.buckets import BucketSpec, DayBucketTable
from stockgap.sinks.journal import BatchJournal
from stockgap.streaming.runner import StreamJob

_EVENTS_SCHEMA = schema(
    source=TEXT, ddate=DATE, similars_code=LONG, create_date=TIME, sign_defecture=INT
)

PURCHASE_FLAGS_SCHEMA = schema(
    ddate=DATE,
    similars_code=LONG,
    line_count=LONG,
    sign_defecture=INT,
    first_listed=TIME,
)


class PurchaseFlags(StreamJob):
    """Maintains a summary of purchase list lines for each planned day and code in ``table``.

    Targets and lines may arrive in either order. Lines for a code with the same timestamp and flag
    are deduplicated as redeliveries. Rows loaded after their day's last refresh are ignored.
    """

    inputs = ("buffer_targets", "purchase_lists")

    def __init__(
        self,
        folder: Location,
        rules: ShortageRules = DEFAULT_RULES,
        buckets: int | None = None,
    ):
        bucket_spec = BucketSpec.kept_in(folder, buckets)
        super().__init__(
            folder,
            DayBucketTable(
                folder / "purchase_flags", PURCHASE_FLAGS_SCHEMA, bucket_spec
            ),
        )
        self._journal = BatchJournal(folder / "journal", _EVENTS_SCHEMA, bucket_spec)
        self._rules = rules

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of targets and purchase list lines."""
        is_purchase_line = col("source") == "purchase_lists"
        is_relevant = is_purchase_line | (greatest("buffer_cfo", "buffer_ufo") > 0)
        events = batch_df.where(
            is_relevant
            & arrived_in_time(self._rules)
            & col("similars_code").isNotNull()
        )
        partitions = self._journal.record(
            events.select(*_EVENTS_SCHEMA.names).distinct(), batch_id
        )
        flags = (
            self._journal.read(partitions)
            .distinct()
            .groupBy(*CODE_DAY_KEYS)
            .agg(
                bool_or(~is_purchase_line).alias("planned"),
                count_if(is_purchase_line).alias("line_count"),
                F.max(col("sign_defecture").eqNullSafe(1).cast("int")).alias(
                    "sign_defecture"
                ),
                F.min("create_date").alias("first_listed"),
            )
            .where("planned")
        )
        self.table.replace(flags, partitions)
