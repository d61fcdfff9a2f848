"""Queries that run each step of the mart against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from stockgap.functions.numbers import cast_decimals_to_double
from stockgap.plans import catalog, demand, mart, positions, stock
from stockgap.rules import LEGACY_RULES
from stockgap.sinks.warehouse import resolve_sources
from stockgap.sources.tables import Sources


def stm_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct private-label code and item pairs, with each code's item count."""
    return catalog.items_with_counts(
        Sources.from_folder(spark, data_dir).product_dictionary
    )


def demand_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the two regions' stock targets into labeled demand rows for private-label items."""
    sources = Sources.from_folder(spark, data_dir)
    return cast_decimals_to_double(
        demand.item_demand(sources.buffer_targets, sources.product_dictionary)
    )


def demand_asof_price(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return demand rows with the as-of purchase price and its age in days."""
    sources = resolve_sources(spark, data_dir, warehouse_dir)
    return cast_decimals_to_double(
        demand.priced_demand(
            sources.buffer_targets, sources.product_dictionary, sources.price_history
        )
    )


def stock_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return morning, evening and closing available stock per day, code and location."""
    location_stock = stock.daily_stock_by_location(
        Sources.from_folder(spark, data_dir).stock_snapshots
    )
    return cast_decimals_to_double(
        location_stock.select(
            *stock.LOCATION_DAY_KEYS, "region", "morning", "evening", "closing"
        )
    )


def region_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return private-label item stock per day, region and sales channel, using the mart's logic."""
    sources = Sources.from_folder(spark, data_dir)
    location_stock = stock.daily_stock_by_location(sources.stock_snapshots)
    return cast_decimals_to_double(
        stock.item_stock(location_stock, sources.product_dictionary)
    )


def stock_daily_outflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily outflow and inflow per region and code, from the change between snapshots."""
    location_stock = stock.daily_stock_by_location(
        Sources.from_folder(spark, data_dir).stock_snapshots
    )
    return cast_decimals_to_double(stock.daily_flows(location_stock))


def shortage_positions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return target, stock, shortage flag and price per day, region and private-label code."""
    return cast_decimals_to_double(
        positions.build_priced_positions(
            resolve_sources(spark, data_dir, warehouse_dir)
        )
    )


def shortage_mart_literal(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the mart with the legacy query's bugs, for reconciliation with historical figures."""
    sources = resolve_sources(spark, data_dir, warehouse_dir)
    return mart.to_dashboard_view(mart.build_mart(sources, rules=LEGACY_RULES))
