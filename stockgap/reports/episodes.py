"""Shortage episodes (consecutive shortage days), recovery curves and buyer reaction times."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    datediff,
    desc,
    product,
)

from stockgap.functions.days import value_at_day_offset, trailing_days_window
from stockgap.functions.numbers import sum_or_zero
from stockgap.operators.running import group_consecutive_days
from stockgap.plans.positions import shortfall, is_flagged
from stockgap.plans.purchases import aggregate_daily_purchases
from stockgap.plans.stock import SERIES_KEYS


def find_episodes(positions: DataFrame) -> DataFrame:
    """Return each shortage episode with its duration and maximum shortfall.

    An episode is ``recovered`` if a position exists for the day after it ends.
    """
    with_next_day_flag = positions.withColumn(
        "followed", value_at_day_offset("ddate", SERIES_KEYS, 1).isNotNull()
    )
    return _aggregate_episodes(
        with_next_day_flag,
        count("*").cast("int").alias("short_days"),
        F.max(shortfall()).alias("max_gap"),
        bool_and("followed").alias("recovered"),
    )


def recovery_curve(episodes: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of shortage duration for each region.

    Episodes with no observed end are right-censored: they count as at risk while observed,
    but not as recoveries.
    """
    region_window = Window.partitionBy("region")
    episode_count = col("recoveries") + col("censored")
    survival_factor = 1 - col("recoveries") / col("at_risk")
    return (
        episodes.groupBy("region", "short_days")
        .agg(
            count_if("recovered").alias("recoveries"),
            count_if(~col("recovered")).alias("censored"),
        )
        .withColumn(
            "at_risk",
            F.sum(episode_count).over(region_window.orderBy(desc("short_days"))),
        )
        .withColumn(
            "still_short",
            product(survival_factor).over(region_window.orderBy("short_days")),
        )
        .select(
            "region", "short_days", "at_risk", "recoveries", "censored", "still_short"
        )
    )


def reaction_times(positions: DataFrame, purchase_lists: DataFrame) -> DataFrame:
    """Compute the days from each episode's start until its code first appears on a purchase list.

    Also counts the lines listed during the episode. Shortage days and purchase-list days are
    unioned into one timeline per code to avoid a range join between episodes and lines.
    """
    timeline = positions.where(is_flagged()).unionByName(
        aggregate_daily_purchases(purchase_lists), allowMissingColumns=True
    )
    lookahead_window = Window.partitionBy("similars_code").orderBy(desc("ddate"))
    annotated = timeline.withColumns(
        {
            "next_listed": F.min("first_listed").over(lookahead_window),
            "lines_that_day": F.sum("lines").over(
                trailing_days_window(["similars_code"], 1)
            ),
        }
    )
    return _aggregate_episodes(
        annotated,
        F.min("next_listed").alias("first_listed"),
        datediff(F.min("next_listed").cast("date"), F.min("ddate")).alias("wait_days"),
        sum_or_zero("lines_that_day").alias("lines_during"),
    )


def _aggregate_episodes(positions: DataFrame, *measures: Column) -> DataFrame:
    by_episode = group_consecutive_days(positions.where(is_flagged()), SERIES_KEYS)
    date_bounds = [F.min("ddate").alias("first_day"), F.max("ddate").alias("last_day")]
    episodes = by_episode.agg(*date_bounds, *measures).drop("run")
    return episodes.select("region", *episodes.drop("region").columns)
