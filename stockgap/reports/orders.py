"""Supplier order reports: open orders and lead times."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from stockgap.functions.labels import is_short
from stockgap.functions.numbers import safe_divide, sum_or_zero
from stockgap.operators.joins import skew_aware_join
from stockgap.plans.positions import is_flagged
from stockgap.plans.stock import POSITION_KEYS, SERIES_KEYS
from stockgap.rules import DEFAULT_RULES, ShortageRules


def order_lines(deliveries: DataFrame) -> DataFrame:
    """Return deduplicated order lines that have a positive quantity and an ``order_date``.

    The receipt date ``ddate`` is renamed to ``received``.
    """
    valid_lines = deliveries.where(
        (col("quantity") > 0) & col("order_date").isNotNull()
    )
    return valid_lines.distinct().withColumnRenamed("ddate", "received")


def open_orders(
    positions: DataFrame, deliveries: DataFrame, rules: ShortageRules = DEFAULT_RULES
) -> DataFrame:
    """Return the quantity ``on_order`` for each shortage and whether it covers the shortage.

    A line is open from its order date through the day before receipt. Lines are pre-aggregated by
    order and receipt date, so join fan-out is bounded by the date range, not by order volume.
    """
    position_date = col("ddate")
    received_date = col("received")
    order_intervals = order_lines(deliveries).groupBy(
        *SERIES_KEYS, "order_date", "received"
    )
    order_intervals = order_intervals.agg(F.sum("quantity").alias("quantity"))
    is_open = (col("order_date") <= position_date) & (
        received_date.isNull() | (position_date < received_date)
    )
    order_state = (
        when(col("waiting_days").isNull(), "not_ordered")
        .when(
            is_short(col("amount") + col("on_order"), col("buffer"), rules),
            "too_little",
        )
        .otherwise("covered")
    )
    return (
        skew_aware_join(
            positions.where(is_flagged()), order_intervals, SERIES_KEYS, where=is_open
        )
        .groupBy(*POSITION_KEYS, "amount", "buffer")
        .agg(
            sum_or_zero("quantity").alias("on_order"),
            datediff(position_date, F.min("order_date")).alias("waiting_days"),
        )
        .select(
            *POSITION_KEYS, "on_order", "waiting_days", order_state.alias("order_state")
        )
    )


def lead_times(deliveries: DataFrame, product_master: DataFrame) -> DataFrame:
    """Compute received and open line counts and mean, median and p90 lead time per manufacturer.

    Each code is assigned to its smallest manufacturer ID, or null if it has none. Lines received
    before their order date are excluded. Quantiles are exact, computed from a histogram of lead
    times in days.
    """
    lead_days = col("days")
    line_count = col("count")
    manufacturers = product_master.groupBy("similars_code").agg(
        F.min("concerns").alias("concerns")
    )
    lines = order_lines(deliveries).withColumn(
        "days", datediff("received", "order_date")
    )
    received_count = when(lead_days.isNotNull(), line_count)
    manufacturer_window = Window.partitionBy("concerns")

    def quantile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("all") * percent, lead_days))

    return (
        skew_aware_join(
            lines.where(lead_days.isNull() | (lead_days >= 0)),
            manufacturers,
            ["similars_code"],
        )
        .groupBy("concerns", "days")
        .count()
        .withColumn(
            "so_far", F.sum(received_count).over(manufacturer_window.orderBy("days"))
        )
        .withColumn("all", F.sum(received_count).over(manufacturer_window))
        .groupBy("concerns")
        .agg(
            sum_or_zero(received_count).alias("received_lines"),
            sum_or_zero(when(lead_days.isNull(), line_count)).alias("open_lines"),
            safe_divide(F.sum(lead_days * line_count), F.sum(received_count)).alias(
                "mean_days"
            ),
            quantile(50).alias("median_days"),
            quantile(90).alias("days_90"),
        )
    )
