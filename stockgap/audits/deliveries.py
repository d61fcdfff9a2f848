"""Data quality checks for the daily stock, target and purchase list feeds."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    lag,
    lead,
    least,
    lit,
    nvl2,
    pmod,
    sequence,
    shiftright,
    unix_date,
    when,
)

from stockgap.functions.days import required_lookback_days
from stockgap.functions.labels import is_evening
from stockgap.functions.numbers import sum_or_zero
from stockgap.operators.joins import skew_aware_join
from stockgap.operators.slices import estimate_task_count
from stockgap.rules import KNOWN_METHODS, DEFAULT_RULES, ShortageRules
from stockgap.schemas import SOURCE_SCHEMAS
from stockgap.session import checkpoint
from stockgap.sources.tables import DAY_COLUMNS, Sources


def daily_quality_metrics(sources: Sources) -> DataFrame:
    """Count total, duplicate, null-containing and invalid rows per table and day."""
    invalid_conditions = _invalid_row_conditions()

    def summarize_table(table_name: str) -> DataFrame:
        data_cols = [
            column
            for column in SOURCE_SCHEMAS[table_name].names
            if column != "loaded_at"
        ]
        has_null = reduce(operator.or_, [col(column).isNull() for column in data_cols])
        df = sources.table(table_name)
        # Nearly all rows are distinct, so map-side partial aggregation would only waste memory.
        return (
            df.repartition(estimate_task_count(df.sparkSession, df.count()), *data_cols)
            .groupBy(*data_cols)
            .count()
            .groupBy(col(DAY_COLUMNS[table_name]).cast("date").alias("ddate"))
            .agg(
                F.sum("count").alias("row_count"),
                F.sum(col("count") - 1).alias("repeated_rows"),
                _sum_counts_where(has_null).alias("null_rows"),
                _sum_counts_where(invalid_conditions[table_name]).alias("invalid_rows"),
            )
        )

    return _union_daily_summaries(summarize_table)


def _invalid_row_conditions() -> dict[str, Column]:
    amount = col("amount")
    reserve = col("reserve")
    unknown_method = ~col("buf_sign").isin(*KNOWN_METHODS)
    return {
        "stock_snapshots": (amount < 0) | (reserve < 0) | (reserve > amount),
        "buffer_targets": (least("buffer_cfo", "buffer_ufo") < 0) | unknown_method,
        "purchase_lists": ~col("sign_defecture").isin(0, 1),
    }


def late_arrival_metrics(
    sources: Sources, rules: ShortageRules = DEFAULT_RULES
) -> DataFrame:
    """Report late-arriving row counts and the required lookback per table and day.

    ``late_rows`` missed the first refresh; ``missed_rows`` missed every refresh. The 99th
    percentile comes from a lookback histogram, so it is exact without sorting the source rows.
    """
    lookback = col("lookback")
    histogram_df = _union_daily_summaries(
        lambda name: (
            sources.table(name)
            .groupBy("ddate", required_lookback_days(rules).alias("lookback"))
            .count()
        )
    )
    window = Window.partitionBy("table_name", "ddate")
    covers_p99 = (
        F.sum("count").over(window.orderBy(lookback)) * 100
        >= F.sum("count").over(window) * 99
    )
    return (
        histogram_df.withColumn("suffices", covers_p99)
        .groupBy("table_name", "ddate")
        .agg(
            F.sum("count").alias("row_count"),
            _sum_counts_where(lookback > 1).alias("late_rows"),
            _sum_counts_where(lookback > rules.lookback_days).alias("missed_rows"),
            F.max(lookback).alias("max_lookback"),
            F.min(when(col("suffices"), lookback)).alias("lookback_99"),
        )
    )


def _union_daily_summaries(summarize: Callable[[str], DataFrame]) -> DataFrame:
    dfs = [
        summarize(name).select(lit(name).alias("table_name"), "*")
        for name in DAY_COLUMNS
    ]
    return reduce(DataFrame.unionByName, dfs)


def _sum_counts_where(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("count")))


def irregular_half_days(
    snapshots_df: DataFrame, rules: ShortageRules = DEFAULT_RULES
) -> DataFrame:
    """Find half-days with zero or multiple snapshots within each department's date range.

    Half-days are indexed sequentially. To fill gaps, each observed half-day is exploded to include
    the missing ones before it, and the last one also covers the rest of its day.
    """
    snapshot_ts = col("snapshot_ts")
    half_day_idx = unix_date(snapshot_ts.cast("date")) * 2 + is_evening(
        snapshot_ts, rules
    ).cast("int")
    reported_df = (
        snapshots_df.groupBy("depts", snapshot_ts)
        .count()
        .groupBy("depts", half_day_idx.alias("reported"))
        .agg(count("*").alias("snapshot_count"), F.sum("count").alias("row_count"))
    )
    dept_window = Window.partitionBy("depts").orderBy("reported")
    morning_idx = col("reported") - pmod("reported", 2)
    start_idx = coalesce(lag("reported").over(dept_window) + 1, morning_idx)
    end_idx = nvl2(lead("reported").over(dept_window), col("reported"), morning_idx + 1)
    count_cols = [
        when(col("half") == col("reported"), col(name)).otherwise(0).alias(name)
        for name in ("snapshot_count", "row_count")
    ]
    return (
        reported_df.withColumn("halves", sequence(start_idx, end_idx))
        .withColumn("half", explode("halves"))
        .select(
            "depts",
            date_from_unix_date(shiftright("half", 1)).alias("ddate"),
            when(pmod("half", 2) == 0, "morning")
            .otherwise("evening")
            .alias("day_half"),
            *count_cols,
        )
        .where(col("snapshot_count") != 1)
    )


def find_skewed_codes(snapshots_df: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find codes with at least ``min_percent`` of a department's snapshot rows, by exact count."""
    counts_df = snapshots_df.groupBy("depts", "similars_code").agg(
        count("*").alias("code_rows")
    )
    counts_df = checkpoint(counts_df)
    totals_df = counts_df.groupBy("depts").agg(F.sum("code_rows").alias("dept_rows"))
    is_skewed = col("code_rows") * 100 >= col("dept_rows") * min_percent
    return skew_aware_join(counts_df, totals_df, ["depts"], "inner", where=is_skewed)
