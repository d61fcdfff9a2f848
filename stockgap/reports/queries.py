"""Query entry points that run each report on a directory of source tables.

Default dates fall within the date range of the sample data.
"""

from pyspark.sql import DataFrame, SparkSession

from stockgap.folders import output_location
from stockgap.functions.days import TimestampLike
from stockgap.functions.numbers import cast_decimals_to_double
from stockgap.plans.demand import priced_demand
from stockgap.plans.demand import TARGET_COLUMNS
from stockgap.plans.mart import build_compact_mart, build_unpriced_mart
from stockgap.plans.positions import (
    build_daily_balance,
    build_positions,
    build_priced_positions,
)
from stockgap.plans.stock import daily_flows, daily_stock_by_location
from stockgap.reports import (
    assortment,
    dashboards,
    diagnosis,
    episodes,
    inventory,
    lineage,
    orders,
    pricing,
    purchasing,
    service,
)
from stockgap.sinks.warehouse import resolve_landing, resolve_sources
from stockgap.sources.tables import Sources


def shortage_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart's shortage rate by day, management and planning type, with all subtotals."""
    sources = Sources.from_folder(spark, data_dir)
    n_rows = sources.buffer_targets.count() * len(TARGET_COLUMNS)
    return dashboards.rate_cube(build_unpriced_mart(sources), n_rows)


def shortage_value_by_concern(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up monthly shortfall value at purchase prices by manufacturer, by owner and in total."""
    mart = build_compact_mart(resolve_sources(spark, data_dir, warehouse_dir))
    return cast_decimals_to_double(dashboards.value_by_concern(mart))


def shortage_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily shortage transitions: new, continuing, recovered and dropped from the plan."""
    return service.daily_shortage_transitions(
        build_positions(Sources.from_folder(spark, data_dir))
    )


def rolling_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's service level over trailing one-week and four-week windows."""
    return service.trailing_availability(
        build_positions(Sources.from_folder(spark, data_dir))
    )


def buffer_zone_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days per week that each code spent in each buffer zone (third of its target)."""
    return service.count_buffer_zone_days(
        build_positions(Sources.from_folder(spark, data_dir))
    )


def approx_fill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of stock relative to target, per week and region."""
    return service.fill_quantiles(build_positions(Sources.from_folder(spark, data_dir)))


def shortage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shortage episode with its duration, maximum shortfall and recovery status."""
    return cast_decimals_to_double(
        episodes.find_episodes(build_positions(Sources.from_folder(spark, data_dir)))
    )


def shortage_recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's shortage survival curve, accounting for right-censored episodes."""
    episodes_df = episodes.find_episodes(
        build_positions(Sources.from_folder(spark, data_dir))
    )
    return episodes.recovery_curve(episodes_df)


def purchase_reaction_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from the start of a shortage until buyers add the code to a purchase list."""
    sources = Sources.from_folder(spark, data_dir)
    return episodes.reaction_times(build_positions(sources), sources.purchase_lists)


def shortage_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify shortages by cause: missing snapshot, reserved stock, blocked stock or low stock."""
    return cast_decimals_to_double(
        diagnosis.classify_shortage_causes(Sources.from_folder(spark, data_dir))
    )


def shortage_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of shortage counts to the evening cutoff hour and target divisor."""
    return diagnosis.sweep_rule_parameters(Sources.from_folder(spark, data_dir))


def co_shortage_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of a manufacturer's codes that are short together, suggesting a supply failure."""
    sources = Sources.from_folder(spark, data_dir)
    return diagnosis.find_co_shortages(build_positions(sources), sources.product_master)


def top_shortage_codes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top 20 codes by shortfall value for each week and region."""
    priced_positions = build_priced_positions(
        resolve_sources(spark, data_dir, warehouse_dir)
    )
    return cast_decimals_to_double(purchasing.top_shortages_by_value(priced_positions))


def purchase_priority_list(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank each day's shortages by urgency, with a running cost for applying a budget limit."""
    priced_positions = build_priced_positions(
        resolve_sources(spark, data_dir, warehouse_dir)
    )
    return cast_decimals_to_double(purchasing.prioritize_shortages(priced_positions))


def transfer_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest transfers of surplus stock to the region where a code is short."""
    return cast_decimals_to_double(
        purchasing.suggest_transfers(
            build_positions(Sources.from_folder(spark, data_dir))
        )
    )


def shortage_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shortage's open order status, showing what to order and what to expedite."""
    sources = Sources.from_folder(spark, data_dir)
    return cast_decimals_to_double(
        orders.open_orders(build_positions(sources), sources.deliveries)
    )


def supplier_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead time statistics and open order line counts for each manufacturer."""
    sources = Sources.from_folder(spark, data_dir)
    return orders.lead_times(sources.deliveries, sources.product_master)


def buyer_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare computed shortage flags with the flags set by buyers, per day."""
    sources = Sources.from_folder(spark, data_dir)
    return purchasing.flag_agreement(build_positions(sources), sources.purchase_lists)


def stock_valuation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Value each department's daily closing private-label stock at that day's net prices."""
    sources = resolve_sources(spark, data_dir, warehouse_dir)
    location_stock = daily_stock_by_location(sources.stock_snapshots)
    return cast_decimals_to_double(
        inventory.inventory_valuation(
            location_stock, sources.product_dictionary, sources.price_history
        )
    )


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many days each position's stock will last at its recent outflow rate."""
    return cast_decimals_to_double(
        inventory.cover(build_daily_balance(Sources.from_folder(spark, data_dir)))
    )


def idle_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock with no outflow for at least three weeks."""
    location_stock = daily_stock_by_location(
        Sources.from_folder(spark, data_dir).stock_snapshots
    )
    return cast_decimals_to_double(
        inventory.find_idle_stock(daily_flows(location_stock))
    )


def abc_xyz_classes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify private-label codes by share of turnover (ABC) and outflow variability (XYZ)."""
    sources = resolve_sources(spark, data_dir, warehouse_dir)
    return cast_decimals_to_double(
        inventory.classify_abc_xyz(
            build_daily_balance(sources),
            sources.product_dictionary,
            sources.price_history,
        )
    )


def buffer_target_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive days with identical buffer targets into periods."""
    targets = Sources.from_folder(spark, data_dir).buffer_targets
    return cast_decimals_to_double(inventory.target_periods(targets))


def approx_stocked_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct stocked codes per week and department."""
    snapshots = Sources.from_folder(spark, data_dir).stock_snapshots
    sketches = assortment.write_daily_sketches(
        snapshots, output_location(spark, output_dir)
    )
    return assortment.estimate_weekly_stocked_codes(sketches.read())


def price_validity_periods(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Convert irregular price loads into validity periods per item, each with its net price change."""
    price_history = resolve_sources(spark, data_dir, warehouse_dir).price_history
    return cast_decimals_to_double(pricing.validity_periods(price_history))


def price_index_by_concern(
    spark: SparkSession,
    data_dir: str,
    first_week_end: TimestampLike = "2024-01-07",
    last_week_end: TimestampLike = "2024-03-03",
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute purchase price inflation per manufacturer as a weekly chained index."""
    sources = resolve_sources(spark, data_dir, warehouse_dir)
    return pricing.weekly_price_index(
        sources.price_history, sources.product_master, first_week_end, last_week_end
    )


def price_staleness(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report price age and missing price counts for each day's demand."""
    sources = resolve_sources(spark, data_dir, warehouse_dir)
    return pricing.staleness(
        priced_demand(
            sources.buffer_targets, sources.product_dictionary, sources.price_history
        )
    )


def price_pending_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """List the pending files in the landing folder with their load order."""
    return pricing.pending_files(
        resolve_landing(spark, data_dir, warehouse_dir, landing_dir)
    )


def price_latest_batch(
    spark: SparkSession,
    data_dir: str,
    run_time: TimestampLike = "2024-03-01 06:12:00",
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Dry-run a price load and return the history rows it would write."""
    landing = resolve_landing(spark, data_dir, warehouse_dir, landing_dir)
    return cast_decimals_to_double(pricing.rows_to_load(landing, run_time))


def price_file_diff(
    spark: SparkSession,
    data_dir: str,
    run_time: TimestampLike = "2024-03-01 06:12:00",
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Compare the latest pending price file with current prices, per item."""
    sources = resolve_sources(spark, data_dir, warehouse_dir)
    landing = resolve_landing(spark, data_dir, warehouse_dir, landing_dir)
    return cast_decimals_to_double(
        pricing.preview_load(landing, sources.price_history, run_time)
    )


def item_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes linked by shared items into families, so recoded goods count as one product."""
    return lineage.code_families(
        Sources.from_folder(spark, data_dir).product_dictionary
    )


def concern_top_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each manufacturer's ultimate owner."""
    return lineage.resolve_ultimate_owners(
        Sources.from_folder(spark, data_dir).product_master
    )


def family_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate shortages at the family level, counting recoded goods as one product."""
    sources = Sources.from_folder(spark, data_dir)
    pooled = lineage.pooled_shortages(
        build_daily_balance(sources), sources.product_dictionary
    )
    return cast_decimals_to_double(pooled)


def shortage_by_top_owner(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute shortage rate and value by month and ultimate owner, for supplier negotiations."""
    sources = resolve_sources(spark, data_dir, warehouse_dir)
    return cast_decimals_to_double(
        lineage.shortages_by_owner(
            build_priced_positions(sources), sources.product_master
        )
    )
