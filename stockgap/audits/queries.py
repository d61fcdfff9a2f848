"""Query entry points that run the audits on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from stockgap.audits import catalog, deliveries, mart, prices
from stockgap.functions.numbers import cast_decimals_to_double
from stockgap.plans.positions import build_daily_balance
from stockgap.sinks.warehouse import resolve_sources
from stockgap.sources.tables import Sources


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows per day that the mart would drop, skip or double-count."""
    return deliveries.daily_quality_metrics(Sources.from_folder(spark, data_dir))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure source arrival delays to check whether the refresh window is long enough."""
    return deliveries.late_arrival_metrics(Sources.from_folder(spark, data_dir))


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find half-days in which a department sent zero or multiple stock snapshots."""
    return deliveries.irregular_half_days(
        Sources.from_folder(spark, data_dir).stock_snapshots
    )


def heavy_stock_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that skew a department's snapshot rows, which suggests many small lots."""
    return deliveries.find_skewed_codes(
        Sources.from_folder(spark, data_dir).stock_snapshots
    )


def price_outliers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find purchase prices with likely data entry errors, such as a misplaced decimal point."""
    sources = resolve_sources(spark, data_dir, warehouse_dir)
    return cast_decimals_to_double(prices.find_price_outliers(sources.price_history))


def price_vat_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find price rows whose gross price is missing or implies an unusual VAT rate."""
    sources = resolve_sources(spark, data_dir, warehouse_dir)
    return cast_decimals_to_double(prices.find_vat_anomalies(sources.price_history))


def catalog_conflicts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find codes that the mart drops, duplicates or cannot price due to catalog conflicts."""
    return catalog.find_catalog_conflicts(
        resolve_sources(spark, data_dir, warehouse_dir)
    )


def mart_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target rows that the mart duplicates or drops, and identify the join responsible."""
    return mart.audit_join_fanout(Sources.from_folder(spark, data_dir))


def late_data_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions that are stale because rows arrived after their day's last refresh."""
    return cast_decimals_to_double(
        mart.audit_late_data_drift(Sources.from_folder(spark, data_dir))
    )


def mart_migration_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily metrics before and after fixing the bugs in the legacy SQL."""
    return cast_decimals_to_double(
        mart.legacy_differences(Sources.from_folder(spark, data_dir))
    )


def unplanned_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find private-label products sold without a target, whose shortages the mart cannot report."""
    return cast_decimals_to_double(
        mart.find_outflow_without_targets(
            build_daily_balance(Sources.from_folder(spark, data_dir))
        )
    )
