"""Detect snapshots that are likely recording errors rather than real stock movements.

Real movements persist: after a delivery or a sale, the next snapshot starts from the new level.
Errors are transient. Each snapshot is therefore scored by how far it falls outside the range of the
preceding and following half-days, scaled by the typical step size at its location.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    expr,
    first,
    greatest,
    least,
    lit,
    nvl2,
    percentile,
    row_number,
    when,
)

from stockgap.functions.labels import is_evening
from stockgap.functions.numbers import clamp, median_of_three, zero_if_null
from stockgap.operators.slices import estimate_task_count
from stockgap.plans.stock import CODE_LOCATION_KEYS, LOCATION_DAY_KEYS
from stockgap.rules import DEFAULT_RULES, ShortageRules

ANOMALY_THRESHOLD = 6.0

# Floor on the typical step for near-constant stock, as a fraction of the 90th-percentile level.
MIN_STEP = 0.02

_HALF_DAY_KEYS = (*CODE_LOCATION_KEYS, "ddate", "evening")


def score_snapshots(
    snapshots: DataFrame,
    rules: ShortageRules = DEFAULT_RULES,
    max_level_ratio: float = 20,
) -> DataFrame:
    """Score each snapshot per code and location, and label anomalies in ``finding``.

    ``expected`` is the reported amount clamped to the plausible range, and ``score`` is the
    deviation from it in units of ``usual_step``. A lot with a negative amount, a reserve above its
    amount or a missing quantity is invalid and adds ``ANOMALY_THRESHOLD`` to the score. Snapshots
    scoring at or above that threshold get a finding.

    Regardless of neighbouring snapshots, the expected amount is capped at ``max_level_ratio`` times
    the sum of the location's 90th-percentile level and its typical step. This catches errors that
    persist across several snapshots.
    """
    amount = col("amount")
    reserve = col("reserve")
    validation_error = (
        when(bool_or(amount < 0), "negative_amount")
        .when(bool_or(reserve > amount), "over_reserved")
        .when(bool_or(amount.isNull() | reserve.isNull()), "missing_quantity")
    )
    num_partitions = estimate_task_count(snapshots.sparkSession, snapshots.count())
    # Partition by day to aggregate lots first, avoiding skew from locations with many lots.
    snapshot_totals = (
        snapshots.repartition(num_partitions, "similars_code", "ddate")
        .groupBy(*LOCATION_DAY_KEYS, "snapshot_ts")
        .agg(
            F.sum(amount).cast("double").alias("amount"),
            validation_error.alias("fault"),
        )
        .withColumn("evening", is_evening(col("snapshot_ts"), rules))
        .repartition(num_partitions, *CODE_LOCATION_KEYS)
    )
    expected = col("expected")
    score = col("score")
    clamped_amount = when(amount.isNotNull(), clamp(amount, col("low"), col("high")))
    scaled_deviation = zero_if_null(F.abs(amount - expected) / col("usual_step"))
    outlier_type = when(
        score >= ANOMALY_THRESHOLD, when(amount > expected, "spike").otherwise("dip")
    )
    return (
        _with_plausible_ranges(snapshot_totals, max_level_ratio)
        .withColumn("expected", clamped_amount)
        .withColumn(
            "score", scaled_deviation + nvl2("fault", lit(ANOMALY_THRESHOLD), lit(0))
        )
        .withColumn("finding", coalesce("fault", outlier_type))
        .select(
            "snapshot_ts",
            *CODE_LOCATION_KEYS,
            "amount",
            "expected",
            "usual_step",
            "score",
            "finding",
        )
    )


def _with_plausible_ranges(
    snapshot_totals: DataFrame, max_level_ratio: float
) -> DataFrame:
    """Add each half-day's ``low`` and ``high`` bounds and the location's ``usual_step``.

    Location statistics use one ``level`` per half-day, regardless of the number of snapshots. It is
    stored on the half-day's first snapshot. All windows reuse the same partitioning and sort order,
    so none requires a shuffle.
    """
    location_window = Window.partitionBy(*CODE_LOCATION_KEYS)
    ordered_location_window = location_window.orderBy("ddate", "evening", "snapshot_ts")
    ordered_half_day_window = Window.partitionBy(*_HALF_DAY_KEYS).orderBy("snapshot_ts")
    full_half_day_window = ordered_half_day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    amount = col("amount")
    level = col("level")
    high_level = col("high_level")
    prev_levels, next_levels = (
        [
            expr(f"{window_fn}(level, {n}) IGNORE NULLS").over(ordered_location_window)
            for n in (1, 2, 3)
        ]
        for window_fn in ("lag", "lead")
    )
    # Include the median of each side in case the nearest neighbour is itself an error.
    reference_levels = [
        prev_levels[0],
        next_levels[0],
        median_of_three(*prev_levels),
        median_of_three(*next_levels),
    ]
    # At a series boundary, one side alone cannot distinguish a delivery from an error.
    is_boundary = prev_levels[0].isNull() | next_levels[0].isNull()
    usual_step = greatest(col("large_step"), high_level * MIN_STEP, lit(1))
    level_cap = (high_level + col("usual_step")) * max_level_ratio
    range_stats = {
        "usual_step": col("usual_step"),
        "low": least("low", high_level),
        "high": least(greatest("high", when(col("at_end"), high_level)), level_cap),
    }
    half_day_stats = {
        name: first(when(level.isNotNull(), value)).over(full_half_day_window)
        for name, value in range_stats.items()
    }
    mean_amount = avg(when(amount >= 0, amount)).over(full_half_day_window)
    return (
        snapshot_totals.withColumn(
            "level", when(row_number().over(ordered_half_day_window) == 1, mean_amount)
        )
        .withColumns(
            {
                "step": F.abs(level - prev_levels[0]),
                "low": when(is_boundary, 0).otherwise(least(*reference_levels)),
                "high": greatest(*reference_levels),
                "at_end": is_boundary,
            }
        )
        .withColumn("high_level", percentile(level, 0.9).over(location_window))
        .withColumn("large_step", percentile("step", 0.75).over(location_window))
        .withColumn("usual_step", usual_step)
        .withColumns(half_day_stats)
    )
