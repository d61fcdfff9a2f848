"""Daily outflow forecast that blends per-series weekday levels with pooled weekly seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    map_from_entries,
    median,
    percentile,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from stockgap.functions.days import ONE_DAY, TimestampLike, as_date
from stockgap.functions.numbers import zero_if_null, safe_divide
from stockgap.operators.running import exact_median
from stockgap.plans.stock import POSITION_KEYS, SERIES_KEYS
from stockgap.session import checkpoint

# A series' weekday level only gets weight if it is more than this many standard errors from the
# pooled estimate and has at least this many observations.
OWN_PATTERN_ERRORS = 2
OWN_PATTERN_DAYS = 2


def forecast_outflow(
    flows_df: DataFrame,
    predict_from: TimestampLike,
    horizon_days: int = 7,
    min_history: int = 14,
) -> DataFrame:
    """Return a daily ``forecast`` from ``predict_from`` per region and code with enough history.

    Medians are used because one mistyped snapshot can inflate outflow a thousandfold and distort
    the mean, which is also returned as ``history_mean``. Items that sell on fewer than half of their
    days have a median of 0, so their level is the probability of a sale times the median sale size.
    """
    start_date = as_date(predict_from)
    outflow = col("outflow")
    weekday = F.weekday("ddate")
    # A series has at most one row per day, so the date range bounds the window partition size.
    series_window = Window.partitionBy(*SERIES_KEYS)
    median_outflow = median(outflow).over(series_window)
    median_sale_size = median(when(outflow > 0, outflow)).over(series_window)
    history_df = checkpoint(
        flows_df.where(col("ddate") < start_date)
        .select(
            *SERIES_KEYS,
            weekday.alias("weekday"),
            outflow.cast("double"),
            count("*").over(series_window).alias("known_days"),
            F.sum(outflow).over(series_window).alias("history_sum"),
            when(median_outflow > 0, median_outflow).alias("usual"),
            when(outflow > 0, median_sale_size).otherwise(0).alias("evened"),
        )
        .where(col("known_days") >= min_history)
    )
    ratios_df = history_df.withColumn("multiple", outflow / col("usual"))
    weekday_factors_df = exact_median(ratios_df, ["weekday"], "multiple").select(
        "weekday", "median"
    )
    forecast_dates = sequence(
        lit(start_date), lit(start_date + (horizon_days - 1) * ONE_DAY)
    )
    pooled_estimate = col("level") * coalesce("median", lit(1))
    return (
        _estimate_levels(history_df)
        .withColumn("ddate", explode(forecast_dates))
        .withColumn("weekday", weekday)
        .join(broadcast(weekday_factors_df), "weekday", "left")
        .withColumn(
            "forecast",
            _shrink_estimate(col("weekdays")[col("weekday")], pooled_estimate),
        )
        .select(*POSITION_KEYS, "history_mean", "forecast")
    )


def _estimate_levels(history_df: DataFrame) -> DataFrame:
    """Estimate each series' overall ``level``, plus a level and standard error per weekday."""
    has_regular_demand = col("usual").isNotNull()
    quartiles = percentile("outflow", [0.25, 0.5, 0.75])
    spread = when(has_regular_demand, quartiles[2] - quartiles[0]).otherwise(
        stddev_pop("evened")
    )
    weekday_stats = struct(
        when(has_regular_demand, quartiles[1]).otherwise(avg("evened")).alias("level"),
        when(count("*") >= OWN_PATTERN_DAYS, spread / sqrt(count("*"))).alias("error"),
    )
    series_cols = [*SERIES_KEYS, "known_days", "history_sum", "usual"]
    return (
        history_df.groupBy(*series_cols, "weekday")
        .agg(weekday_stats.alias("own"), F.sum("evened").alias("evened"))
        .groupBy(*series_cols)
        .agg(
            coalesce("usual", F.sum("evened") / col("known_days")).alias("level"),
            map_from_entries(collect_list(struct("weekday", "own"))).alias("weekdays"),
        )
        .withColumn("history_mean", safe_divide(col("history_sum"), col("known_days")))
    )


def _shrink_estimate(weekday_stats: Column, pooled_estimate: Column) -> Column:
    """Shrink the weekday level towards the pooled estimate, more strongly the noisier it is."""
    deviation = weekday_stats["level"] - pooled_estimate
    weight = greatest(
        1 - safe_divide(OWN_PATTERN_ERRORS * weekday_stats["error"], deviation) ** 2,
        lit(0),
    )
    return greatest(pooled_estimate + zero_if_null(weight * deviation), lit(0.0))
