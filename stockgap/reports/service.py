"""Daily and weekly service-level metrics that compare stock positions with their targets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from stockgap.functions.days import (
    value_at_day_offset,
    trailing_days_window,
    week_start,
)
from stockgap.functions.numbers import zero_if_null
from stockgap.plans.positions import fill, is_flagged
from stockgap.plans.stock import POSITION_KEYS, REGION_CODE_KEYS, SERIES_KEYS

# A quantile's rank error is at most the number of positions divided by this value.
QUANTILE_ACCURACY = 1000


def daily_shortage_transitions(positions: DataFrame) -> DataFrame:
    """Count new, ongoing, recovered and dropped (no longer planned) shortages per day and region."""
    is_short = is_flagged()
    was_short = col("flag_before").eqNullSafe(1)
    counts = (
        positions.withColumn(
            "flag_before", value_at_day_offset("no_product", SERIES_KEYS, -1)
        )
        .groupBy("ddate", "region")
        .agg(
            count_if(is_short & ~was_short).alias("new_short"),
            count_if(is_short & was_short).alias("still_short"),
            count_if(~is_short & was_short).alias("recovered"),
        )
    )
    prev_short_count = zero_if_null(
        value_at_day_offset(col("new_short") + col("still_short"), ["region"], -1)
    )
    return counts.withColumn(
        "dropped", prev_short_count - col("still_short") - col("recovered")
    )


def trailing_availability(
    positions: DataFrame, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute each position's planned day count and in-stock rate over trailing windows."""
    columns = []
    for num_days in window_sizes:
        window = trailing_days_window(SERIES_KEYS, num_days)
        columns.append(count("*").over(window).alias(f"days_{num_days}"))
        columns.append(
            avg(1 - col("no_product")).over(window).alias(f"availability_{num_days}")
        )
    return positions.select(*POSITION_KEYS, *columns)


def count_buffer_zone_days(positions: DataFrame) -> DataFrame:
    """Count the days in each buffer zone per week, region and code.

    The zones are out of stock, each third of the target, and above the target.
    """
    amount, buffer = col("amount"), col("buffer")
    zone = (
        when(amount <= 0, "empty")
        .when(amount * 3 < buffer, "red")
        .when(amount * 3 < buffer * 2, "yellow")
        .when(amount <= buffer, "green")
        .otherwise("over")
    )
    zone_counts = [
        count_if(col("zone") == name).alias(f"{name}_days")
        for name in ("empty", "red", "yellow", "green", "over")
    ]
    return (
        positions.withColumn("zone", zone)
        .groupBy(week_start(), *REGION_CODE_KEYS)
        .agg(*zone_counts)
    )


def fill_quantiles(
    positions: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate quantiles of the stock-to-target ratio per week and region."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        positions.groupBy(week_start(), "region")
        .agg(
            count("*").alias("position_count"),
            percentile_approx(fill(), probabilities, QUANTILE_ACCURACY).alias("fills"),
        )
        .select("*", posexplode(lit(list(percentiles))).alias("place", "percent_point"))
        .withColumn("fill_ratio", get("fills", "place"))
        .select("week_start", "region", "percent_point", "position_count", "fill_ratio")
    )
