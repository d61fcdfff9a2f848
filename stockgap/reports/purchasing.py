"""Purchasing reports: replenishment priorities, stock transfers and buyer flag agreement."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    least,
    lit,
    row_number,
    when,
)

from stockgap.functions.days import week_start
from stockgap.functions.labels import is_short
from stockgap.functions.numbers import floor_quotient, zero_if_null, safe_divide
from stockgap.operators.running import running_totals
from stockgap.plans.positions import shortfall, is_flagged
from stockgap.plans.purchases import (
    CODE_DAY_KEYS,
    join_lists,
    aggregate_daily_purchases,
)
from stockgap.plans.stock import POSITION_KEYS, REGION_CODE_KEYS
from stockgap.rules import CENTRAL, SOUTH, DEFAULT_RULES, ShortageRules


def top_shortages_by_value(priced_positions: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` codes by shortfall value for each week and region."""
    # Filtering on row_number lets Spark keep only each task's top N rows before the shuffle.
    rank_window = Window.partitionBy("week_start", "region").orderBy(
        desc("gap_value"), "similars_code"
    )
    return (
        priced_positions.where(is_flagged() & (col("net_price") > 0))
        .groupBy(week_start(), *REGION_CODE_KEYS)
        .agg(
            count("*").alias("short_days"),
            F.sum(shortfall() * col("net_price")).alias("gap_value"),
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select(
            "week_start", "region", "place", "similars_code", "short_days", "gap_value"
        )
    )


def prioritize_shortages(priced_positions: DataFrame) -> DataFrame:
    """Rank shortages per day and region, lowest fill first, with a running replenishment cost."""
    quantity = ceil(shortfall()).cast("long")
    shortages = priced_positions.where(is_flagged()).select(
        *POSITION_KEYS,
        floor_quotient(col("amount") * 100, col("buffer")).alias("fill_percent"),
        quantity.alias("quantity"),
        when(col("net_price") > 0, quantity * col("net_price")).alias("net_cost"),
    )
    ranked = running_totals(
        shortages,
        group=["ddate", "region"],
        order=["fill_percent", desc_nulls_last("net_cost"), "similars_code"],
        amounts={"place": lit(1), "running_cost": zero_if_null("net_cost")},
    )
    return ranked.select(
        *POSITION_KEYS, "place", "fill_percent", "quantity", "net_cost", "running_cost"
    )


def suggest_transfers(
    positions: DataFrame, rules: ShortageRules = DEFAULT_RULES
) -> DataFrame:
    """Suggest transfers of surplus stock to the region where the same code is short that day."""
    # A short position has no surplus, so any surplus for its code and day is in the other region.
    surplus = F.max(-shortfall()).over(Window.partitionBy("similars_code", "ddate"))
    quantity = least(shortfall(), col("surplus"))
    return (
        positions.withColumn("surplus", surplus)
        .where(is_flagged() & (col("surplus") > 0))
        .select(
            *CODE_DAY_KEYS,
            when(col("region") == CENTRAL, SOUTH)
            .otherwise(CENTRAL)
            .alias("from_region"),
            col("region").alias("to_region"),
            quantity.alias("quantity"),
            (~is_short(col("amount") + quantity, col("buffer"), rules)).alias(
                "resolves"
            ),
        )
    )


def flag_agreement(positions: DataFrame, purchase_lists: DataFrame) -> DataFrame:
    """Count codes per day flagged as short by the rule only, by buyers only, by both or by neither."""
    rule_flagged = col("short")
    buyer_flagged = col("buyer_flag").eqNullSafe(1)
    both_count = count_if(rule_flagged & buyer_flagged)
    return (
        positions.groupBy(*CODE_DAY_KEYS)
        .agg(bool_or(is_flagged()).alias("short"))
        .transform(join_lists, aggregate_daily_purchases(purchase_lists))
        .groupBy("ddate")
        .agg(
            both_count.alias("both_count"),
            count_if(rule_flagged & ~buyer_flagged).alias("short_only"),
            count_if(~rule_flagged & buyer_flagged).alias("flagged_only"),
            count_if(~rule_flagged & ~buyer_flagged).alias("neither_count"),
            safe_divide(both_count, count_if(rule_flagged)).alias("noticed_share"),
        )
    )
