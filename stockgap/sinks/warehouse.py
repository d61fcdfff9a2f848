"""The tables that the daily job persists between runs."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from stockgap.folders import Location
from stockgap.functions.days import TimestampLike
from stockgap.functions.numbers import sum_or_zero
from stockgap.schemas import (
    DECIMAL_SUM,
    DIGEST_SCHEMA,
    PRICE_HISTORY_SCHEMA,
    STORED_MART_SCHEMA,
)
from stockgap.sinks.filed import IncrementalTable
from stockgap.sinks.load_log import LoadLog
from stockgap.sinks.partitioned import PartitionedTable
from stockgap.sources.landing import (
    FolderLanding,
    LandingZone,
    FilteredLanding,
    TableLanding,
)
from stockgap.sources.tables import DAY_COLUMNS, Sources

PRICE_TABLE = "price_history"
MART_TABLE = "shortage_mart"

# The column summed for each table's control total.
_CONTROL_TOTAL_COLUMNS = {
    "stock_snapshots": "amount",
    "buffer_targets": "buffer_cfo",
    "purchase_lists": "sign_defecture",
    MART_TABLE: "amount",
}


@dataclass(frozen=True)
class Warehouse:
    """Price history, mart, load log, digests and ingested sources. Supports one writer at a time."""

    prices: PartitionedTable
    mart: PartitionedTable
    load_log: LoadLog
    digests: PartitionedTable
    filed: Mapping[str, IncrementalTable]

    @classmethod
    def at(cls, root: Location) -> Warehouse:
        """Open the warehouse at ``root``, which need not exist yet."""
        return cls(
            prices=PartitionedTable(root / PRICE_TABLE, PRICE_HISTORY_SCHEMA),
            mart=PartitionedTable(
                root / MART_TABLE, STORED_MART_SCHEMA, rebalance=False
            ),
            load_log=LoadLog(root / "price_loads"),
            digests=PartitionedTable(
                root / "shortage_digests", DIGEST_SCHEMA, "run_date"
            ),
            filed={
                name: IncrementalTable(root / f"filed/{name}", name)
                for name in DAY_COLUMNS
            },
        )

    def adopt_prices(self, sources: Sources) -> None:
        """Initialize the price history from ``sources``, unless it is already initialized."""
        if not self._adopted.exists():
            self.prices.replace(sources.price_history)
            self._adopted.touch()

    def with_stored_prices(self, sources: Sources) -> Sources:
        """Return sources that use this warehouse's price history once it is initialized."""

        def read_table(name: str) -> DataFrame:
            use_stored_prices = name == PRICE_TABLE and self._adopted.exists()
            return self.prices.read() if use_stored_prices else sources.table(name)

        return Sources(read_table)

    def remaining(self, landing: LandingZone) -> LandingZone:
        """Filter out landing zone files that this warehouse has loaded or started loading."""
        return FilteredLanding(landing, self.load_log.taken_files())

    def file_sources(
        self, data_dir: str, watermark: TimestampLike | None = None
    ) -> None:
        """Ingest stock, target and purchase rows loaded up to ``watermark`` into date partitions."""
        for name, table in self.filed.items():
            table.file(f"{data_dir}/{name}.parquet", watermark)

    def with_filed_days(
        self, sources: Sources, days: Collection[date] | None = None
    ) -> Sources:
        """Return sources that use this warehouse's ingested daily tables, pruned to ``days``."""
        if not any(table.last_run() for table in self.filed.values()):
            raise ValueError("No source rows have been filed in this warehouse yet.")
        ingested_tables = {
            name: table.read(days).drop("run_no") for name, table in self.filed.items()
        }
        return sources.replacing(**ingested_tables)

    def day_totals(self) -> DataFrame:
        """Compute daily price and mart control totals, to verify a restart or compare warehouses."""
        prices = self.prices.read().withColumn("table_name", lit(PRICE_TABLE))
        mart = self.mart.read().withColumn("table_name", lit(MART_TABLE))
        return (
            prices.unionByName(mart, allowMissingColumns=True)
            .groupBy("table_name", "ddate")
            .agg(
                count("*").alias("row_count"),
                F.sum("price_buy_nonds").alias("net_sum"),
                F.sum("price_buy_snds").alias("gross_sum"),
            )
        )

    def filing_totals(self, mart_run_no: int) -> DataFrame:
        """Compute control totals per day and run for the ingested sources and the mart.

        The mart's totals are reported under run number ``mart_run_no``.
        """
        tables = {name: table.read() for name, table in self.filed.items()}
        tables[MART_TABLE] = self.mart.read().withColumn("run_no", lit(mart_run_no))
        totals = [
            df.groupBy(lit(name).alias("table_name"), "ddate", "run_no").agg(
                count("*").alias("row_count"),
                count_distinct("similars_code").alias("code_count"),
                sum_or_zero(_CONTROL_TOTAL_COLUMNS[name])
                .cast(DECIMAL_SUM)
                .alias("value_sum"),
            )
            for name, df in tables.items()
        ]
        return reduce(DataFrame.union, totals)

    @property
    def _adopted(self) -> Location:
        return self.prices.location / "_ADOPTED"


def resolve_sources(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Sources:
    """Return the sources in ``data_dir``, using the stored prices if a warehouse is given."""
    sources = Sources.from_folder(spark, data_dir)
    if warehouse_dir is None:
        return sources
    return Warehouse.at(Location(spark, warehouse_dir)).with_stored_prices(sources)


def resolve_landing(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    landing_dir: str | None,
) -> LandingZone:
    """Return the price list landing zone, backed by ``landing_dir`` or else the feed tables.

    If a warehouse is given, files that it has loaded or started loading are excluded.
    """
    landing: LandingZone = TableLanding(Sources.from_folder(spark, data_dir))
    if landing_dir is not None:
        landing = FolderLanding(
            spark, landing_dir, f"{warehouse_dir or landing_dir}/archive"
        )
    if warehouse_dir is None:
        return landing
    return Warehouse.at(Location(spark, warehouse_dir)).remaining(landing)
