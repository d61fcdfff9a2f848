"""Shortage root cause analysis: data issues, rule parameter sensitivity and supply failures."""

from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    struct,
    unix_date,
    when,
)

from stockgap.functions.labels import is_short
from stockgap.functions.numbers import sum_or_zero
from stockgap.operators.similarity import find_similar_sets
from stockgap.plans.positions import is_flagged, is_planned, aggregate_positions
from stockgap.plans.stock import (
    LOCATION_DAY_KEYS,
    POSITION_KEYS,
    available_stock,
    closing_sum,
    is_included_location,
    with_region,
)
from stockgap.rules import DEFAULT_RULES, ShortageRules
from stockgap.sources.tables import Sources


def classify_shortage_causes(
    sources: Sources, rules: ShortageRules = DEFAULT_RULES
) -> DataFrame:
    """Classify each shortage as ``no_snapshot``, ``reserved``, ``blocked`` or ``low_stock``.

    ``on_hand`` is the stock before reservations, and ``all_places`` is the stock across all storages
    and goods groups. All three stock measures are computed in a single pass over the snapshots.
    """
    location_stock = sources.stock_snapshots.groupBy(*LOCATION_DAY_KEYS).agg(
        closing_sum(available_stock(), rules).alias("closing"),
        closing_sum(col("amount"), rules).alias("unreserved"),
    )
    positions = aggregate_positions(
        sources.buffer_targets,
        with_region(location_stock, rules),
        sources.product_dictionary,
        sum_or_zero(when(is_included_location(rules), col("closing"))).alias("amount"),
        sum_or_zero(when(is_included_location(rules), col("unreserved"))).alias(
            "on_hand"
        ),
        sum_or_zero("closing").alias("all_places"),
        count("depts").alias("places"),
    )

    def has_shortage(stock_col: str) -> Column:
        return is_short(col(stock_col), col("buffer"), rules)

    cause = (
        when(col("places") == 0, "no_snapshot")
        .when(~has_shortage("on_hand"), "reserved")
        .when(~has_shortage("all_places"), "blocked")
        .otherwise("low_stock")
    )
    shortages = positions.where(has_shortage("amount"))
    return shortages.select(
        *POSITION_KEYS, "on_hand", "all_places", cause.alias("cause")
    )


def sweep_rule_parameters(
    sources: Sources,
    cutoff_hours: Sequence[int] = (12, 16, 20),
    divisors: Sequence[int] = (2, 3, 4, 5),
    rules: ShortageRules = DEFAULT_RULES,
) -> DataFrame:
    """Count shortages and changed flags per region for each evening cutoff hour and divisor.

    All combinations are columns of a single aggregation, so the sources are read only once.
    """
    hours = sorted({*cutoff_hours, rules.evening_hour})
    closing_exprs = [
        closing_sum(available_stock(), replace(rules, evening_hour=hour)).alias(
            f"from_{hour}"
        )
        for hour in hours
    ]
    location_stock = (
        sources.stock_snapshots.where(is_included_location(rules))
        .groupBy(*LOCATION_DAY_KEYS)
        .agg(*closing_exprs)
    )
    positions = aggregate_positions(
        sources.buffer_targets,
        with_region(location_stock, rules),
        sources.product_dictionary,
        *[sum_or_zero(f"from_{hour}").alias(f"from_{hour}") for hour in hours],
    )

    def shortage_flag(hour: int, divisor: int) -> Column:
        scenario_rules = replace(rules, shortage_divisor=divisor)
        return is_short(col(f"from_{hour}"), col("buffer"), scenario_rules)

    baseline_flag = shortage_flag(rules.evening_hour, rules.shortage_divisor)
    scenario_metrics = [
        struct(
            lit(hour).alias("cut_hour"),
            lit(divisor).alias("divisor"),
            "region",
            count("*").alias("position_count"),
            count_if(shortage_flag(hour, divisor)).alias("short_count"),
            count_if(shortage_flag(hour, divisor) != baseline_flag).alias(
                "changed_count"
            ),
        )
        for hour in cutoff_hours
        for divisor in divisors
    ]
    by_region = positions.where(is_planned()).groupBy("region")
    return by_region.agg(array(*scenario_metrics).alias("settings")).select(
        inline("settings")
    )


def find_co_shortages(
    positions: DataFrame,
    product_master: DataFrame,
    min_days: int = 5,
    min_similarity: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Find pairs of codes from the same manufacturer that tend to be short on the same days.

    The Jaccard similarity of their shortage days must be at least ``min_similarity``.
    """
    manufacturers = (
        product_master.groupBy("similars_code")
        .agg(F.min("concerns").alias("block"))
        .dropna()
    )
    # The size of each collected set is bounded by the number of calendar days.
    shortage_days = (
        positions.where(is_flagged())
        .groupBy("similars_code")
        .agg(collect_set(unix_date("ddate")).alias("elements"))
    )
    day_sets = shortage_days.join(manufacturers, "similars_code").withColumnRenamed(
        "similars_code", "id"
    )
    return find_similar_sets(day_sets, min_days, min_similarity).select(
        col("block").alias("concerns"),
        col("id_a").alias("code_a"),
        col("id_b").alias("code_b"),
        col("overlap").cast("long").alias("both_days"),
        col("union").cast("long").alias("either_days"),
    )
