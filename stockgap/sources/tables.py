"""Storage-independent access to the source tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from stockgap.schemas import SOURCE_SCHEMAS

# Maps each table that receives daily rows to the column that determines a row's date.
DAY_COLUMNS = {
    "stock_snapshots": "snapshot_ts",
    "buffer_targets": "ddate",
    "purchase_lists": "create_date",
}


def with_day(df: DataFrame, name: str) -> DataFrame:
    """Add the ``ddate`` column to a daily table if it is missing.

    An existing ``ddate`` partition column is preserved so that date filters can prune partitions.
    """
    if name not in DAY_COLUMNS or "ddate" in df.columns:
        return df
    return df.withColumn("ddate", col(DAY_COLUMNS[name]).cast("date"))


class Sources:
    """Exposes the source tables as attributes, such as ``sources.stock_snapshots``.

    ``stockgap.schemas.SOURCE_SCHEMAS`` defines their names and columns. Tables are opened on every
    access, so a job requires only the tables it reads and long-running jobs pick up new files.
    """

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Sources:
        """Create sources backed by ``<data_dir>/<name>.parquet`` files or directories."""
        return cls(
            lambda name: spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
                f"{data_dir}/{name}.parquet"
            )
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Sources:
        """Create sources from ``<database>.<name>`` tables in any format, dropping extra columns."""

        def open_table(name: str) -> DataFrame:
            df = spark.table(f"{database}.{name}")
            columns = SOURCE_SCHEMAS[name].names
            if name in DAY_COLUMNS and "ddate" in df.columns and "ddate" not in columns:
                columns = [*columns, "ddate"]
            return df.select(*columns)

        return cls(open_table)

    def table(self, name: str) -> DataFrame:
        """Return the named table. The three daily tables always include ``ddate``."""
        return with_day(self._open_table(name), name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise AttributeError(f"There is no source table named {name!r}.")
        return self.table(name)

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a copy of these sources with the given tables overridden."""
        return Sources(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )

    def where_daily(self, condition: Column) -> Sources:
        """Return a copy with the same filter applied to stock, targets and purchase lists.

        The condition may use the columns they share: ``ddate``, ``similars_code``, ``loaded_at``.
        """
        return Sources(
            lambda name: (
                self.table(name).where(condition)
                if name in DAY_COLUMNS
                else self.table(name)
            )
        )
