"""Publish the shortage digest after a daily run, using the prices loaded into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from stockgap.functions.days import on_days
from stockgap.functions.numbers import sum_or_zero
from stockgap.jobs.daily import RunReport
from stockgap.plans.positions import shortfall, is_flagged, build_priced_positions
from stockgap.plans.prices import with_net_price
from stockgap.rules import DEFAULT_RULES, ShortageRules
from stockgap.sinks.warehouse import Warehouse
from stockgap.sources.tables import Sources


def publish_digest(
    sources: Sources,
    warehouse: Warehouse,
    run: RunReport,
    rules: ShortageRules = DEFAULT_RULES,
    first_prices: DataFrame | None = None,
) -> None:
    """Write a run's position count, shortage count and shortfall value per day and region.

    ``repriced_count`` counts positions whose loaded price differs from the price history in
    ``sources``. A failed run publishes nothing, and republishing overwrites the run's rows.
    Pass that history's ``net_price_timelines`` as ``first_prices`` to reuse them across runs.
    """
    if run.failed:
        return
    baseline_positions = build_priced_positions(
        sources.where_daily(on_days(run.mart_days)), rules, first_prices
    )
    positions = with_net_price(
        baseline_positions.withColumnRenamed("net_price", "first_price"),
        sources.product_dictionary,
        warehouse.prices.read(),
        run.mart_days,
    )
    price = col("net_price")
    run_date = run.load.run_time.date()
    shortfall_value = when(is_flagged() & (price > 0), shortfall() * price)
    digest = positions.groupBy(lit(run_date).alias("run_date"), "ddate", "region").agg(
        count("*").alias("position_count"),
        count_if(is_flagged()).alias("short_count"),
        sum_or_zero(shortfall_value).cast("double").alias("gap_value"),
        (count_if(is_flagged()) - count(shortfall_value)).alias("unpriced_short"),
        count_if(~price.eqNullSafe(col("first_price"))).alias("repriced_count"),
    )
    warehouse.digests.replace(digest, [run_date])
