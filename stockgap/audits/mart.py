"""Reconciliation checks between the mart and its source tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from stockgap.functions.days import arrived_in_time
from stockgap.functions.labels import is_short
from stockgap.functions.numbers import zero_if_null, safe_divide, sum_or_zero
from stockgap.plans.catalog import count_items_per_code
from stockgap.plans.mart import build_unpriced_mart
from stockgap.plans.positions import is_planned, aggregate_positions
from stockgap.plans.purchases import join_lists, aggregate_daily_purchases
from stockgap.plans.stock import (
    LOCATION_DAY_KEYS,
    POSITION_KEYS,
    REGION_CODE_KEYS,
    available_stock,
    closing_sum,
    aggregate_half_days,
    is_included_location,
    with_region,
)
from stockgap.rules import LEGACY_RULES, DEFAULT_RULES, ShortageRules
from stockgap.session import checkpoint
from stockgap.sources.tables import Sources


def audit_join_fanout(
    sources: Sources, rules: ShortageRules = DEFAULT_RULES
) -> DataFrame:
    """Find positions whose target rows the mart duplicates or drops, with each join's fan-out.

    Row counts are derived by multiplying the fan-out factors, without building the mart.
    """
    lots_df = with_region(
        sources.stock_snapshots.where(is_included_location(rules)), rules
    )
    planned_df = aggregate_positions(
        sources.buffer_targets,
        lots_df.select(*POSITION_KEYS, "depts"),
        sources.product_dictionary,
        count("buffer").alias("target_rows"),
        (count("depts") > 0).alias("reported"),
    ).where(is_planned())
    fanout_df = (
        join_lists(planned_df, aggregate_daily_purchases(sources.purchase_lists))
        .join(count_items_per_code(sources.product_dictionary), "similars_code")
        .join(
            sources.product_master.groupBy("similars_code").count(),
            "similars_code",
            "left",
        )
        .select(
            *POSITION_KEYS,
            "target_rows",
            "item_count",
            when(col("reported"), col("item_count")).otherwise(0).alias("stock_rows"),
            zero_if_null("count").alias("master_rows"),
            zero_if_null("lines").alias("list_rows"),
        )
    )
    inner_join_rows = col("target_rows") * col("item_count") * col("master_rows")
    left_join_fanout = greatest("stock_rows", lit(1)) * greatest("list_rows", lit(1))
    row_counts_df = fanout_df.withColumn(
        "mart_rows", inner_join_rows * left_join_fanout
    )
    return row_counts_df.where(col("mart_rows") != col("target_rows"))


def audit_late_data_drift(
    sources: Sources, rules: ShortageRules = DEFAULT_RULES
) -> DataFrame:
    """Compare published (``old``) and current (``new``) values of positions changed by late data.

    Both versions are computed in one aggregation, avoiding a second source scan and a join.
    """
    is_on_time = arrived_in_time(rules)
    location_stock_df = (
        sources.stock_snapshots.where(is_included_location(rules))
        .groupBy(*LOCATION_DAY_KEYS)
        .agg(
            closing_sum(available_stock(), rules).alias("closing"),
            closing_sum(when(is_on_time, available_stock()), rules).alias(
                "closing_in_time"
            ),
        )
    )
    positions_df = aggregate_positions(
        sources.buffer_targets,
        with_region(location_stock_df, rules),
        sources.product_dictionary,
        F.max(when(is_on_time, col("buffer"))).alias("old_buffer"),
        sum_or_zero("closing_in_time").alias("old_amount"),
        sum_or_zero("closing").alias("new_amount"),
    )
    old_buffer = col("old_buffer")
    new_buffer = col("buffer")
    old_amount = col("old_amount")
    new_amount = col("new_amount")
    has_changed = ~old_buffer.eqNullSafe(new_buffer) | (old_amount != new_amount)
    return positions_df.where(is_planned() & has_changed).select(
        *POSITION_KEYS,
        old_buffer,
        new_buffer.alias("new_buffer"),
        when(old_buffer.isNotNull(), old_amount).alias("old_amount"),
        new_amount,
        is_short(old_amount, old_buffer, rules).cast("int").alias("old_no_product"),
        is_short(new_amount, new_buffer, rules).cast("int").alias("new_no_product"),
    )


def legacy_differences(sources: Sources) -> DataFrame:
    """Compare the mart's shortage counts and stock with the legacy SQL, per day and management.

    Pharmacy management units differ because the legacy SQL dropped morning stock; the others
    differ because of its misspelled label.
    """
    half_days_df = checkpoint(aggregate_half_days(sources.stock_snapshots))

    def aggregate_totals(rules: ShortageRules, prefix: str) -> DataFrame:
        copies = col("copies")
        return (
            build_unpriced_mart(sources, rules, half_days_df)
            .groupBy("ddate", "management")
            .agg(
                F.sum(copies).alias("mart_rows"),
                F.sum(copies * col("no_product")).alias(f"{prefix}short_rows"),
                F.sum(copies * col("amount")).alias(f"{prefix}amount"),
            )
        )

    join_keys = ["ddate", "management", "mart_rows"]
    return aggregate_totals(DEFAULT_RULES, "").join(
        aggregate_totals(LEGACY_RULES, "legacy_"), join_keys
    )


def find_outflow_without_targets(balance_df: DataFrame) -> DataFrame:
    """Find regions and private-label codes that had outflow on days without a target.

    Targets are the mart's driving table, so it cannot report shortages for these days.
    """
    is_unplanned = ~is_planned() & (col("outflow") > 0)
    unplanned_outflow = F.sum(when(is_unplanned, col("outflow")))
    return (
        balance_df.groupBy(*REGION_CODE_KEYS)
        .agg(
            count_if(is_unplanned).alias("unplanned_days"),
            F.max(when(is_unplanned, col("ddate"))).alias("last_unplanned"),
            F.max(when(is_planned(), col("ddate"))).alias("last_planned"),
            unplanned_outflow.alias("unplanned_outflow"),
            safe_divide(unplanned_outflow, F.sum("outflow")).alias("unplanned_share"),
        )
        .where(col("unplanned_days") > 0)
    )
