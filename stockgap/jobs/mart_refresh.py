"""Mart maintenance: full rebuilds, incremental refreshes and price restatements."""

import logging
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, grouping, struct, when

from stockgap.functions.days import TimestampLike, arrived_in_time, as_date, window_days
from stockgap.operators.asof import asof_left_join
from stockgap.operators.joins import split_by_keys
from stockgap.operators.slices import SLICE_COLUMN, SlicePartitioner, is_sliced
from stockgap.plans.mart import build_mart, build_compact_mart, expand_mart
from stockgap.plans.prices import PRICE_COLUMNS, daily_prices, fill_missing_prices
from stockgap.rules import DEFAULT_RULES, ShortageRules
from stockgap.session import checkpoint
from stockgap.sinks.partitioned import PartitionedTable
from stockgap.sources.tables import Sources

log = logging.getLogger(__name__)


def rebuild(
    sources: Sources, mart: PartitionedTable, rules: ShortageRules = DEFAULT_RULES
) -> None:
    """Rebuild and overwrite the entire mart from the current source data."""
    compact_mart = build_compact_mart(sources, rules=rules)
    # Only an unsliced mart still needs to be repartitioned by day.
    days = (
        []
        if is_sliced(compact_mart)
        else sources.buffer_targets.select("ddate").distinct().collect()
    )
    mart.replace(expand_mart(compact_mart, len(days)))


def rebuild_as_published(
    sources: Sources, mart: PartitionedTable, rules: ShortageRules = DEFAULT_RULES
) -> None:
    """Rebuild the mart as the daily refreshes published it, excluding late-arriving rows.

    Each day includes only the rows that had arrived by its last refresh. This is a row-level
    filter on the sources, so a single pass is equivalent to replaying every run.
    """
    rebuild(sources.where_daily(arrived_in_time(rules)), mart, rules)


def refresh(
    sources: Sources,
    mart: PartitionedTable,
    run_date: TimestampLike,
    lookback_days: int | None = None,
    rules: ShortageRules = DEFAULT_RULES,
) -> list[date]:
    """Overwrite the ``lookback_days`` partitions before ``run_date`` and return their dates.

    ``lookback_days`` defaults to ``rules.lookback_days``.
    """
    return backfill(sources, mart, [run_date], lookback_days, rules)


def backfill(
    sources: Sources,
    mart: PartitionedTable,
    run_dates: Iterable[TimestampLike],
    lookback_days: int | None = None,
    rules: ShortageRules = DEFAULT_RULES,
) -> list[date]:
    """Rerun the refresh for past run dates and return the overwritten days.

    Mart days are independent, so overlapping windows are computed once, in a single job.
    A day that yields no rows has its partition cleared; days outside the windows are untouched.
    """
    days = window_days(
        run_dates, rules.lookback_days if lookback_days is None else lookback_days
    )
    if days:
        mart.replace(build_mart(sources, days, rules), days)
        log.info("Replaced %d mart days from %s to %s.", len(days), days[0], days[-1])
    return days


def restate_prices(
    price_history: DataFrame, mart: PartitionedTable, since: TimestampLike
) -> list[date]:
    """Update mart prices from ``since`` onwards to match the price history.

    Only partitions with stale prices are rewritten, and their dates are returned. No other column
    changes, so published stock figures are preserved and the snapshots are never read.
    """
    mart.recover()
    mart_rows = mart.read().where(col("ddate") >= as_date(since))
    corrections, daily_counts = _find_price_corrections(mart_rows, price_history)
    days = sorted(row.ddate for row in corrections.select("ddate").distinct().collect())
    if days:
        is_stale_day = col("ddate").isin(days)
        affected, _ = split_by_keys(
            mart_rows.where(is_stale_day), corrections, "priced_item"
        )
        # Unaffected items skip the shuffle. Scan each day separately so no write task sorts many days.
        stale_partitions = reduce(DataFrame.union, [mart.read([day]) for day in days])
        _, unaffected = split_by_keys(stale_partitions, corrections, "priced_item")
        # Size the slices by full-day row counts, an upper bound on the number of affected rows.
        partitioner = SlicePartitioner.of(
            daily_counts.where(is_stale_day), col("day_rows")
        )
        mart.rewrite(
            unaffected.unionByName(
                _apply_price_corrections(affected, corrections, partitioner)
            )
        )
    log.info("Restated prices on %d mart days.", len(days))
    return days


def _find_price_corrections(
    mart_rows: DataFrame, price_history: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``corrected`` prices per stale item and day, and row counts (``day_rows``) per day.

    Grouping sets produce both in one scan. Daily total rows have null prices, so they also pass
    the stale-price filter.
    """
    keys = ["ddate", "priced_item", *PRICE_COLUMNS]
    stored_names = {name: f"stored_{name}" for name in PRICE_COLUMNS}
    prices_and_totals = (
        mart_rows.groupingSets([keys, ["ddate"]], *keys)
        .agg(when(grouping("priced_item") == 1, count("*")).alias("day_rows"))
        .withColumnsRenamed(stored_names)
    )
    prices = struct(*PRICE_COLUMNS)
    stored_prices = struct(
        *[col(stored_names[name]).alias(name) for name in PRICE_COLUMNS]
    )
    stale = _reprice(prices_and_totals, daily_prices(price_history)).where(
        stored_prices != prices
    )
    corrected = prices.alias("corrected")
    result = checkpoint(stale.select("ddate", "priced_item", "day_rows", corrected))
    is_total = col("day_rows").isNotNull()
    return result.where(~is_total).drop("day_rows"), result.where(is_total).select(
        "ddate", "day_rows"
    )


def _apply_price_corrections(
    affected: DataFrame, corrections: DataFrame, partitioner: SlicePartitioner
) -> DataFrame:
    """Apply ``corrected`` prices by item and day, leaving unmatched rows unchanged."""
    affected, corrections = (
        partitioner.deal(df, "priced_item") for df in (affected, corrections)
    )
    joined = affected.join(corrections, ["priced_item", "ddate", SLICE_COLUMN], "left")
    prices = {name: coalesce(f"corrected.{name}", name) for name in PRICE_COLUMNS}
    return joined.withColumns(prices).drop("corrected", SLICE_COLUMN)


def _reprice(df: DataFrame, prices: DataFrame) -> DataFrame:
    item_prices = prices.withColumnRenamed("i_code", "priced_item")
    priced = asof_left_join(df, item_prices, ["priced_item"], "ddate", "price_date")
    return fill_missing_prices(priced)
