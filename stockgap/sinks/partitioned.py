"""A table, usually partitioned by day, that supports per-partition overwrites."""

import uuid
from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.types import StructType

from stockgap.folders import Location
from stockgap.functions.frames import empty_frame
from stockgap.operators.slices import is_sliced

# With multiple partition columns, a tuple holds one value per column.
PartitionValue = date | int | str | tuple

COMPRESSION = "zstd"


def overwrite_partitions(
    df: DataFrame,
    location: Location,
    partition_by: Sequence[str],
    rebalance: bool = True,
) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

    Rebalancing writes a small partition as one file and splits a large one across tasks. It costs
    a shuffle, which can be skipped for tables with only a few partitions.
    """
    if rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(location.path, compression=COMPRESSION)


class PartitionedTable:
    """A Parquet table with Hive-style partition directories such as ``ddate=2024-03-01``.

    Disable ``rebalance`` when the input is already partitioned for writing.
    Sliced DataFrames (see ``is_sliced``) are never rebalanced.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        partition_by: str | tuple[str, ...] = "ddate",
        rebalance: bool = True,
    ):
        self.location = location
        self.schema = schema
        self.partition_by = (
            (partition_by,) if isinstance(partition_by, str) else partition_by
        )
        self.rebalance = rebalance

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read ``partitions`` (default: all), returning an empty DataFrame if none exist."""
        spark = self.location.spark
        root = self.location.path
        if partitions is None:
            paths = [root] if self.location.glob(f"{self.partition_by[0]}=*") else []
        else:
            paths = [f"{root}/{name}" for name in self._folders(partitions)]
        if not paths:
            return empty_frame(spark, self.schema)
        df = spark.read.schema(self.schema).option("basePath", root).parquet(*paths)
        return df.select(*self.schema.names)

    def replace(
        self, df: DataFrame, partitions: Collection[PartitionValue] | None = None
    ) -> None:
        """Replace the contents of ``partitions`` (default: all) with the matching rows of ``df``.

        Old rows stay readable until the new ones are completely written. A partition with no new
        rows is truncated, which Spark's dynamic overwrite alone would not do.
        """
        self.recover()
        if partitions is not None:
            df = df.where(self._is_in(partitions))
        partition_dirs = [self.location / name for name in self._folders(partitions)]
        old_files = [
            (partition_dir, partition_dir.any_name())
            for partition_dir in partition_dirs
        ]
        rebalance = not self._is_dealt(df)
        overwrite_partitions(
            df.to(self.schema), self.location, self.partition_by, rebalance
        )
        # File names are unique per write, so a partition that still has an old file got no rows.
        for partition_dir, old_file in old_files:
            if old_file and (partition_dir / old_file).exists():
                empty_df = empty_frame(self.location.spark, self.schema).drop(
                    *self.partition_by
                )
                empty_df.write.mode("overwrite").parquet(partition_dir.path)

    def rewrite(self, df: DataFrame, step: str | None = None) -> None:
        """Overwrite the partitions present in ``df``, where ``df`` is derived from this table.

        A crash mid-write could destroy the input needed for a retry, so the rows are fully staged
        first. Call ``recover`` before reading the input from the table.
        Pre-partitioned input is staged by partition and copied without a shuffle.
        """
        step = step or uuid.uuid4().hex
        with (self.location / "_staged").working_folder(step) as staging:
            writer = df.to(self.schema).write
            if self._is_dealt(df):
                writer = writer.partitionBy(*self.partition_by)
            writer.parquet(staging.path, compression=COMPRESSION)
            (staging / "_COMPLETE").touch()
            self._publish(staging, step)

    def recover(self) -> None:
        """Finish a ``rewrite`` that was interrupted after its rows had been staged."""
        staging_root = self.location / "_staged"
        for name in staging_root.names():
            if (staging_root / name / "_COMPLETE").exists() and not (
                staging_root / name / "_APPLIED"
            ).exists():
                self._publish(staging_root / name, name.rpartition(".")[0])

    def last_step(self) -> str | None:
        """Return the step name of the latest committed ``rewrite``, if any."""
        return (self.location / "_LAST_STEP").read_note()

    def _publish(self, staging: Location, step: str) -> None:
        reader = staging.spark.read.schema(self.schema).option("basePath", staging.path)
        partition_dirs = staging.glob(f"{self.partition_by[0]}=*")
        # A single scan would pack many partitions into one task, which would have to sort them all.
        paths = [f"{staging.path}/{name}" for name in partition_dirs] or [staging.path]
        df = reduce(DataFrame.union, map(reader.parquet, paths))
        overwrite_partitions(df, self.location, self.partition_by, not partition_dirs)
        (self.location / "_LAST_STEP").write_note(step)
        (staging / "_APPLIED").touch()

    def _is_dealt(self, df: DataFrame) -> bool:
        return not self.rebalance or is_sliced(df)

    def _is_in(self, partitions: Collection[PartitionValue]) -> Column:
        if len(self.partition_by) == 1:
            return col(*self.partition_by).isin(list(partitions))
        partition_keys = ["/".join(map(str, values)) for values in partitions]
        return concat_ws("/", *self.partition_by).isin(partition_keys)

    def _folders(self, partitions: Collection[PartitionValue] | None) -> list[str]:
        """List the relative paths of existing directories for ``partitions`` (all if ``None``)."""
        if partitions is None or not self.location.exists():
            return self.location.glob(
                "/".join(f"{column}=*" for column in self.partition_by)
            )
        path_template = "/".join(f"{column}=%s" for column in self.partition_by)
        requested_paths = sorted({path_template % values for values in partitions})
        return [path for path in requested_paths if (self.location / path).exists()]
