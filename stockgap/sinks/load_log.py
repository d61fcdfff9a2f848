"""The audit log of price loads, which also tracks archived files."""

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockgap.folders import Location
from stockgap.functions.days import timestamp_ntz_lit
from stockgap.functions.frames import empty_frame, small_frame
from stockgap.operators.pick import max_row_per_key
from stockgap.schemas import INT, LONG, TEXT, TIME, schema

STARTED = "started"
LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"

LOAD_LOG_SCHEMA = schema(
    run_time=TIME,
    revision=INT,
    outcome=TEXT,
    file_id=LONG,
    file_name=TEXT,
    rows_loaded=LONG,
    archive_name=TEXT,
    rows_oversized=LONG,
)


@dataclass(frozen=True)
class LoadLogEntry:
    """The status of one run's price load. ``revision`` orders the entries within a run."""

    run_time: datetime
    revision: int
    outcome: str
    file_id: int | None = None
    file_name: str | None = None
    rows_loaded: int = 0
    archive_name: str | None = None
    rows_oversized: int = 0


class LoadLog:
    """An append-only Parquet table of ``LoadLogEntry`` records."""

    def __init__(self, location: Location):
        self.location = location

    def append(self, entries: Sequence[LoadLogEntry]) -> None:
        """Append entries atomically by writing them as a single file."""
        if entries:
            df = small_frame(
                self.location.spark,
                [asdict(entry) for entry in entries],
                LOAD_LOG_SCHEMA,
            )
            df.coalesce(1).write.mode("append").parquet(self.location.path)

    def entries(self) -> DataFrame:
        """Read all log entries."""
        if not self.location.exists():
            return empty_frame(self.location.spark, LOAD_LOG_SCHEMA)
        return self.location.spark.read.schema(LOAD_LOG_SCHEMA).parquet(
            self.location.path
        )

    def runs(self) -> DataFrame:
        """Return the latest entry for each run."""
        return max_row_per_key(self.entries(), ["run_time"], LOAD_LOG_SCHEMA.names[1:])

    def taken_files(self) -> DataFrame:
        """Return the IDs of files that have been loaded or are claimed by an unfinished run."""
        loaded_df = self.entries().where(col("outcome") == LOADED)
        return loaded_df.unionByName(
            self.runs().where(col("outcome") == STARTED)
        ).select("file_id")

    def recall(self, run_times: Collection[datetime]) -> dict[datetime, LoadLogEntry]:
        """Return the latest entry for each requested run and for any run interrupted mid-load."""
        is_requested = col("run_time").isin(
            [timestamp_ntz_lit(run_time) for run_time in run_times]
        )
        rows = self.runs().where(is_requested | (col("outcome") == STARTED)).collect()
        return {row.run_time: LoadLogEntry(**row.asDict()) for row in rows}
