"""Aggregation of lot-level morning and evening snapshots into regional closing stock.

A *location* is a combination of department, storage and goods group. Morning and evening totals
are computed in one pass over the snapshots. Lots are aggregated per location before any join, so
a code with many lots causes no skew downstream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from stockgap.functions.labels import is_evening, stock_region
from stockgap.functions.numbers import zero_if_null
from stockgap.operators.slices import with_slice_key, ensure_sliced
from stockgap.plans.catalog import items_with_counts
from stockgap.rules import DEFAULT_RULES, ShortageRules

CODE_LOCATION_KEYS = ("similars_code", "depts", "storage_code", "goods_groups")
LOCATION_DAY_KEYS = ("ddate", *CODE_LOCATION_KEYS)
REGION_CODE_KEYS = ("region", "similars_code")
POSITION_KEYS = ("ddate", *REGION_CODE_KEYS)
# Window and join keys. Spark sorts fastest when the high-cardinality column comes first.
SERIES_KEYS = ("similars_code", "region")

HALF_DAY_MEASURES = ("morning", "evening", "morning_rows", "evening_rows")


def available_stock() -> Column:
    """Return a lot's unreserved stock, or null if either quantity is null."""
    return col("amount") - col("reserve")


def is_included_location(rules: ShortageRules = DEFAULT_RULES) -> Column:
    """Return whether a location's stock is included in the mart."""
    is_sale_storage = col("storage_code").isin(*rules.sale_storages)
    return is_sale_storage & col("goods_groups").isin(*rules.counted_groups)


def with_region(
    locations: DataFrame, rules: ShortageRules = DEFAULT_RULES
) -> DataFrame:
    """Add the ``region`` that each location serves."""
    return locations.withColumn(
        "region", stock_region(col("depts"), col("storage_code"), rules)
    )


def half_day_measures(rules: ShortageRules = DEFAULT_RULES) -> list[Column]:
    """Return aggregate expressions for morning and evening available stock and row counts."""
    is_evening_snapshot = is_evening(col("snapshot_ts"), rules)
    return [
        F.sum(when(~is_evening_snapshot, available_stock())).alias("morning"),
        F.sum(when(is_evening_snapshot, available_stock())).alias("evening"),
        count_if(~is_evening_snapshot).alias("morning_rows"),
        count_if(is_evening_snapshot).alias("evening_rows"),
    ]


def closing_sum(quantity: Column, rules: ShortageRules = DEFAULT_RULES) -> Column:
    """Aggregate the closing total of ``quantity`` over a location's lots for one day."""
    is_evening_snapshot = is_evening(col("snapshot_ts"), rules)
    return _closing_stock(
        F.sum(when(~is_evening_snapshot, quantity)),
        F.sum(when(is_evening_snapshot, quantity)),
        rules,
    )


def _closing_stock(morning: Column, evening: Column, rules: ShortageRules) -> Column:
    return (
        coalesce(evening, morning) if rules.morning_fallback else zero_if_null(evening)
    )


def aggregate_half_days(
    snapshots: DataFrame, rules: ShortageRules = DEFAULT_RULES, *measures: Column
) -> DataFrame:
    """Compute the half-day measures and any extra ``measures`` per day, code and included location."""
    grouped = snapshots.where(is_included_location(rules)).groupBy(
        *with_slice_key(snapshots, *LOCATION_DAY_KEYS)
    )
    return grouped.agg(*half_day_measures(rules), *measures)


def merge_half_days(partial_aggregates: DataFrame) -> DataFrame:
    """Merge ``aggregate_half_days`` results from separate batches of snapshots.

    The result is sliced, so the regional aggregation and the write reuse the same shuffle.
    """
    sums = [F.sum(name).alias(name) for name in HALF_DAY_MEASURES]
    # Pre-aggregated rows barely reduce, and each of the two aggregations holds them in two hash tables.
    partial_aggregates = ensure_sliced(partial_aggregates, weight=4)
    return partial_aggregates.groupBy(
        *with_slice_key(partial_aggregates, *LOCATION_DAY_KEYS)
    ).agg(*sums)


def with_closing_stock(
    half_day_stock: DataFrame, rules: ShortageRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``region`` and ``closing`` stock (evening, falling back to morning if the rules allow)."""
    closing = _closing_stock(col("morning"), col("evening"), rules)
    return with_region(half_day_stock, rules).withColumn("closing", closing)


def daily_stock_by_location(
    snapshots: DataFrame, rules: ShortageRules = DEFAULT_RULES
) -> DataFrame:
    """Compute morning, evening and closing stock per day, code and included location."""
    return with_closing_stock(aggregate_half_days(snapshots, rules), rules)


def channel_groups(rules: ShortageRules) -> dict[str, tuple[int, ...]]:
    """Map each sales channel's column name to its goods groups."""
    return {
        "amount_apt": rules.pharmacy_groups,
        "amount_opt": rules.wholesale_groups,
        "amount_total": rules.total_groups,
    }


def aggregate_channel_components(
    location_stock: DataFrame, rules: ShortageRules = DEFAULT_RULES
) -> DataFrame:
    """Sum closing stock per day, region and code into the two components of ``channel_amount``.

    The mart counts a location with both morning and evening snapshots once per item of the code.
    Summing those locations separately lets the item count be applied later, which avoids joining
    the dictionary to stock before it is aggregated.
    """
    has_both_snapshots = (col("morning_rows") > 0) & (col("evening_rows") > 0)
    components = []
    for groups in sorted(set(channel_groups(rules).values())):
        closing = when(col("goods_groups").isin(*groups), col("closing"))
        per_item_column, unscaled_column = _component_columns(groups)
        components.append(
            F.sum(when(has_both_snapshots, closing)).alias(per_item_column)
        )
        components.append(
            F.sum(when(~has_both_snapshots, closing)).alias(unscaled_column)
        )
    return location_stock.groupBy(*with_slice_key(location_stock, *POSITION_KEYS)).agg(
        *components
    )


def channel_amount(
    groups: tuple[int, ...], multiplier_column: str = "item_count"
) -> Column:
    """Return a channel's stock, or null if both components are null.

    Stock at locations with both morning and evening snapshots is scaled by ``multiplier_column``.
    """
    per_item_column, unscaled_column = _component_columns(groups)
    return coalesce(
        col(per_item_column) * col(multiplier_column) + zero_if_null(unscaled_column),
        unscaled_column,
    )


def _component_columns(groups: tuple[int, ...]) -> tuple[str, str]:
    """Name the component columns by goods groups, so channels with the same groups share them."""
    suffix = "_".join(map(str, groups))
    return f"per_item_{suffix}", f"once_{suffix}"


def item_stock(
    location_stock: DataFrame,
    dictionary: DataFrame,
    rules: ShortageRules = DEFAULT_RULES,
) -> DataFrame:
    """Return private-label item stock per day, region and sales channel, using the mart's logic."""
    amounts = [
        channel_amount(groups).alias(name)
        for name, groups in channel_groups(rules).items()
    ]
    return (
        aggregate_channel_components(location_stock, rules)
        .join(items_with_counts(dictionary), "similars_code")
        .select(*POSITION_KEYS, "i_code", *amounts)
    )


def flow_measures() -> list[Column]:
    """Return ``outflow`` and ``inflow`` aggregates, null if no location has both half-day values."""
    change = col("evening") - col("morning")
    return [
        F.sum(when(change > 0, 0).otherwise(-change)).alias("outflow"),
        F.sum(when(change < 0, 0).otherwise(change)).alias("inflow"),
    ]


def daily_flows(location_stock: DataFrame) -> DataFrame:
    """Sum outflow and inflow per day, region and code over locations with both half-day values."""
    morning = col("morning")
    evening = col("evening")
    return (
        location_stock.where(morning.isNotNull() & evening.isNotNull())
        .groupBy(*POSITION_KEYS)
        .agg(
            *flow_measures(),
            F.sum(evening).alias("evening_stock"),
            count_if((morning > 0) & (evening <= 0)).alias("sold_out_places"),
        )
    )
