"""Base class for jobs that union source tables into one stream and process its micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from stockgap.folders import Location
from stockgap.schemas import SOURCE_SCHEMAS
from stockgap.sinks.merged import UpsertTable
from stockgap.sinks.partitioned import PartitionedTable
from stockgap.sources.tables import with_day


class StreamJob(ABC):
    """Streams the source tables named in ``inputs`` and maintains the result in ``table``.

    The output, state and checkpoint are all stored in ``folder``, which must be exclusive to the job.
    """

    inputs: ClassVar[tuple[str, ...]]

    def __init__(self, folder: Location, table: PartitionedTable | UpsertTable):
        self.folder = folder
        self.table = table

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, which may be a replay. ``source`` holds each row's table name."""

    def start(
        self,
        data_dir: str,
        every: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start streaming the input tables in ``data_dir``, resuming from the last checkpoint.

        Args:
            every: Trigger interval for polling new files, such as ``"5 minutes"``.
                If omitted, the query stops after processing all available data.
            options: Spark file source options. ``maxBytesPerTrigger``, in bytes, limits batch size.
        """
        streams = [self._read(data_dir, name, options or {}) for name in self.inputs]
        combined_stream = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), streams
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            combined_stream.writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", (self.folder / "progress").path)
            .trigger(**trigger)
            .start()
        )

    def _read(self, data_dir: str, name: str, options: Mapping[str, str]) -> DataFrame:
        spark = self.folder.spark
        path = f"{data_dir}/{name}.parquet"
        if Location(spark, path).is_file():
            # Spark can stream a directory directly, but a single file requires a glob pattern.
            path = f"{data_dir}/{{{name}.parquet}}"
        stream = (
            spark.readStream.schema(SOURCE_SCHEMAS[name])
            .options(**options)
            .parquet(path)
        )
        return with_day(stream, name).withColumn("source", lit(name))
