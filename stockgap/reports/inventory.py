"""Inventory reports: valuation, turnover and buffer target history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    greatest,
    lit,
    max_by,
    stddev_pop,
    when,
)

from stockgap.functions.days import trailing_days_window
from stockgap.functions.numbers import safe_divide, sum_or_zero
from stockgap.operators.pick import max_row_per_key
from stockgap.operators.running import group_consecutive_days, running_totals
from stockgap.plans.positions import is_planned
from stockgap.plans.prices import with_net_price
from stockgap.plans.purchases import CODE_DAY_KEYS
from stockgap.plans.stock import POSITION_KEYS, REGION_CODE_KEYS, SERIES_KEYS

# Class upper bounds: cumulative percent of turnover (ABC) and coefficient of variation (XYZ).
A_PERCENT, B_PERCENT = 80, 95
X_VARIATION, Y_VARIATION = 0.5, 1.0


def inventory_valuation(
    location_stock: DataFrame, product_dictionary: DataFrame, price_history: DataFrame
) -> DataFrame:
    """Value each department's daily closing private-label stock at that day's net prices."""
    closing_stock = col("closing")
    net_price = col("net_price")
    stock_by_code = (
        location_stock.where(closing_stock.isNotNull())
        .groupBy(*CODE_DAY_KEYS, "depts")
        .agg(F.sum(closing_stock).alias("closing"))
    )
    return (
        with_net_price(stock_by_code, product_dictionary, price_history)
        .groupBy("ddate", "depts")
        .agg(
            F.sum(closing_stock).alias("quantity"),
            sum_or_zero(closing_stock * net_price).alias("net_value"),
            sum_or_zero(when(net_price.isNull(), closing_stock)).alias(
                "unpriced_quantity"
            ),
        )
    )


def cover(daily_balance: DataFrame, lookback_days: int = 14) -> DataFrame:
    """Compute each position's days of cover from its mean outflow over ``lookback_days``."""
    lookback_window = trailing_days_window(SERIES_KEYS, lookback_days)
    observed_days = count("outflow").over(lookback_window)
    mean_outflow = safe_divide(F.sum("outflow").over(lookback_window), observed_days)
    return (
        daily_balance.withColumns(
            {"observed_days": observed_days, "mean_outflow": mean_outflow}
        )
        .where(is_planned())
        .withColumn(
            "cover_days", safe_divide(greatest("amount", lit(0)), col("mean_outflow"))
        )
        .select(*POSITION_KEYS, "amount", "observed_days", "mean_outflow", "cover_days")
    )


def find_idle_stock(flows: DataFrame, min_days: int = 21) -> DataFrame:
    """Find region and code pairs that have stock but no outflow for at least ``min_days``."""
    last_seen = F.max("ddate")
    last_outflow = F.max(when(col("outflow") > 0, col("ddate")))
    return (
        flows.groupBy(*REGION_CODE_KEYS)
        .agg(
            last_seen.alias("last_seen"),
            last_outflow.alias("last_outflow"),
            datediff(last_seen, coalesce(last_outflow, F.min("ddate"))).alias(
                "idle_days"
            ),
            max_by("evening_stock", "ddate").alias("evening_stock"),
        )
        .where((col("idle_days") >= min_days) & (col("evening_stock") > 0))
    )


def classify_abc_xyz(
    daily_balance: DataFrame, product_dictionary: DataFrame, price_history: DataFrame
) -> DataFrame:
    """Classify codes by share of turnover (A, B, C) and outflow variability (X, Y, Z)."""
    outflow = col("outflow")
    net_price = col("net_price")
    daily_totals = (
        daily_balance.where(is_planned() & outflow.isNotNull())
        .groupBy(*CODE_DAY_KEYS)
        .agg(
            F.sum(outflow).alias("outflow"),
            count("*").alias("positions"),
            F.sum("no_product").alias("short"),
        )
    )
    code_metrics = (
        with_net_price(daily_totals, product_dictionary, price_history)
        .where(net_price > 0)
        .groupBy("similars_code")
        .agg(
            F.sum(outflow * net_price).alias("turnover"),
            safe_divide(stddev_pop(outflow), avg(outflow.cast("double"))).alias(
                "variation"
            ),
            safe_divide(F.sum("short"), F.sum("positions")).alias("short_share"),
        )
        .where(col("turnover") > 0)
    )
    ranked = running_totals(
        code_metrics,
        [],
        [desc("turnover"), "similars_code"],
        {"running": col("turnover")},
    )
    preceding_turnover_x100 = (col("running") - col("turnover")) * 100
    total_turnover = col("running_total")
    abc_class = when(preceding_turnover_x100 < total_turnover * A_PERCENT, "A").when(
        preceding_turnover_x100 < total_turnover * B_PERCENT, "B"
    )
    variation = F.round("variation", 6)
    xyz_class = when(variation < X_VARIATION, "X").when(variation < Y_VARIATION, "Y")
    return ranked.select(
        "similars_code",
        "turnover",
        abc_class.otherwise("C").alias("abc_class"),
        "variation",
        xyz_class.otherwise("Z").alias("xyz_class"),
        "short_share",
    )


def target_periods(targets: DataFrame) -> DataFrame:
    """Collapse consecutive days with identical targets into periods, using each day's latest load."""
    key_cols = ["similars_code", "buf_sign"]
    value_cols = ["buffer_cfo", "buffer_ufo"]
    latest_targets = max_row_per_key(
        targets, [*key_cols, "ddate"], ["loaded_at", *value_cols]
    )
    return (
        group_consecutive_days(latest_targets, [*key_cols, *value_cols])
        .agg(F.min("ddate").alias("first_day"), F.max("ddate").alias("last_day"))
        .select(*key_cols, "first_day", "last_day", *value_cols)
    )
