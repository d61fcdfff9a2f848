"""Incremental ingestion of daily source tables, partitioned by date for partition pruning."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from stockgap.folders import Location
from stockgap.functions.days import TimestampLike, as_datetime, timestamp_ntz_lit
from stockgap.schemas import DATE, INT, LONG, SOURCE_SCHEMAS, TEXT, TIME, schema
from stockgap.session import checkpoint
from stockgap.sinks.partitioned import PartitionedTable, overwrite_partitions
from stockgap.sources.tables import with_day

_SEEN_FILES_SCHEMA = schema(path=TEXT, modified=LONG, newest=TIME)
_MARKER_TIME_FORMAT = "%Y-%m-%d_%H-%M-%S.%f"


@dataclass(frozen=True)
class IngestionRun:
    """A run that ingests rows loaded after the previous run's watermark, up to ``through``."""

    number: int
    through: datetime


class IncrementalTable:
    """Unmodified source rows, including late arrivals, partitioned as ``ddate=<day>/run_no=<run>``.

    Each run records its watermark, writes its own partitions and then commits with a marker file.
    Uncommitted rows are invisible to readers, and a restart overwrites the same partitions. New
    rows must never arrive with a ``loaded_at`` at or before the committed watermark.
    """

    def __init__(self, location: Location, name: str):
        self.location = location
        self.name = name
        date_field = {} if "ddate" in SOURCE_SCHEMAS[name].names else {"ddate": DATE}
        self._table = PartitionedTable(
            location, schema(SOURCE_SCHEMAS[name], **date_field, run_no=INT)
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read committed rows with their ``run_no``, listing only the partitions for ``days``."""
        last_run = self.last_run()
        return self._table.read(days).where(
            col("run_no") <= (last_run.number if last_run else 0)
        )

    def last_run(self) -> IngestionRun | None:
        """Return the latest committed run, if any."""
        return self._latest("_FILED")

    def file(self, source_path: str, watermark: TimestampLike | None = None) -> None:
        """Ingest new source rows loaded up to ``watermark`` (default: all)."""
        if (planned_run := self._latest("_PLANNED")) != self.last_run():
            self._carry_out(planned_run, source_path)
        if run := self._plan(source_path, watermark and as_datetime(watermark)):
            self._carry_out(run, source_path)

    def write(self, df: DataFrame) -> None:
        """Write one run's rows, overwriting any partial output from an earlier attempt."""
        overwrite_partitions(
            df.to(self._table.schema), self.location, ["ddate", "run_no"]
        )

    def _plan(
        self, source_path: str, watermark: datetime | None
    ) -> IngestionRun | None:
        """Plan the next run and write a manifest of each source file's latest ``loaded_at``.

        Unchanged files from the previous manifest are not scanned again.
        """
        spark = self.location.spark
        last_run = self.last_run()
        if last_run and watermark and watermark <= last_run.through:
            return None
        df = self._source(source_path)
        if last_run:
            source_files = (
                spark.read.format("binaryFile")
                .load(source_path)
                .select(*_file_metadata_columns())
            )
            unchanged_files = self._seen_files(last_run).join(
                source_files, ["path", "modified"], "left_semi"
            )
            df = _filter_by_files(
                df, source_files.join(unchanged_files, "path", "left_anti")
            )
        manifest = df.groupBy("path", "modified").agg(
            F.max("loaded_at").alias("newest")
        )
        manifest = checkpoint(
            manifest.unionByName(unchanged_files) if last_run else manifest
        )
        watermark = watermark or manifest.agg(F.max("newest")).first()[0]
        if watermark is None or (last_run and watermark <= last_run.through):
            return None
        run = IngestionRun(last_run.number + 1 if last_run else 1, watermark)
        manifest.write.parquet(self._notes(run).path, "overwrite")
        (self._notes(run) / "_PLANNED").touch()
        return run

    def _carry_out(self, run: IngestionRun, source_path: str) -> None:
        df = self._source(source_path).where(
            col("loaded_at") <= timestamp_ntz_lit(run.through)
        )
        if last_run := self.last_run():
            pending_files = self._seen_files(run).where(
                col("newest") > timestamp_ntz_lit(last_run.through)
            )
            df = _filter_by_files(df, pending_files).where(
                col("loaded_at") > timestamp_ntz_lit(last_run.through)
            )
        self.write(with_day(df, self.name).withColumn("run_no", lit(run.number)))
        (self._notes(run) / "_FILED").touch()

    def _source(self, path: str) -> DataFrame:
        reader = self.location.spark.read.schema(SOURCE_SCHEMAS[self.name])
        return reader.parquet(path).select("*", *_file_metadata_columns())

    def _seen_files(self, run: IngestionRun) -> DataFrame:
        return self.location.spark.read.schema(_SEEN_FILES_SCHEMA).parquet(
            self._notes(run).path
        )

    def _notes(self, run: IngestionRun) -> Location:
        return (
            self.location / f"_runs/{run.number:08}_{run.through:{_MARKER_TIME_FORMAT}}"
        )

    def _latest(self, marker: str) -> IngestionRun | None:
        if not (marker_paths := (self.location / "_runs").glob(f"*/{marker}")):
            return None
        run_number, _, watermark = (
            marker_paths[-1].removesuffix(f"/{marker}").partition("_")
        )
        return IngestionRun(
            int(run_number), datetime.strptime(watermark, _MARKER_TIME_FORMAT)
        )


def _file_metadata_columns() -> list[Column]:
    modified = unix_micros("_metadata.file_modification_time")
    return [col("_metadata.file_path").alias("path"), modified.alias("modified")]


def _filter_by_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Filter ``df`` to rows from ``files``. Spark prunes all other files from the scan."""
    return df.where(
        col("path").isin([file.path for file in files.select("path").collect()])
    )
