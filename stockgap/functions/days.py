"""Run date, refresh window and late-arrival helpers, independent of system clock and time zone."""

import operator
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    greatest,
    lead,
    lit,
    trunc,
    unix_date,
    when,
)

from stockgap.rules import DEFAULT_RULES, ShortageRules

ONE_DAY = timedelta(days=1)

TimestampLike = date | datetime | str


def as_datetime(moment: TimestampLike) -> datetime:
    """Convert a date, datetime or ISO string to a naive datetime, dropping any time zone."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if isinstance(moment, datetime):
        return moment.replace(tzinfo=None)
    return datetime.combine(moment, time.min)


def as_date(moment: TimestampLike) -> date:
    """Convert a date, datetime or ISO string to a date."""
    return as_datetime(moment).date()


def timestamp_ntz_lit(moment: TimestampLike) -> Column:
    """Return a ``timestamp_ntz`` literal; ``lit(datetime)`` would apply the local time zone."""
    return lit(as_datetime(moment).isoformat()).cast("timestamp_ntz")


def date_range(start: TimestampLike, end: TimestampLike) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    start_date = as_date(start)
    return [
        start_date + n * ONE_DAY for n in range((as_date(end) - start_date).days + 1)
    ]


def window_days(run_dates: Iterable[TimestampLike], lookback_days: int) -> list[date]:
    """Return the dates to overwrite: the ``lookback_days`` days strictly before each run date."""
    if lookback_days < 1:
        raise ValueError(f"The lookback must be at least one day, not {lookback_days}.")
    offsets = range(1, lookback_days + 1)
    return sorted(
        {as_date(run_date) - n * ONE_DAY for run_date in run_dates for n in offsets}
    )


def on_days(days: Iterable[date]) -> Column:
    """Return a predicate that matches rows whose ``ddate`` is in ``days``.

    Uses range conditions so that predicate pushdown works even when ``ddate`` is derived
    from a timestamp.
    """
    day_set = set(days)
    starts = sorted(day for day in day_set if day - ONE_DAY not in day_set)
    ends = sorted(day for day in day_set if day + ONE_DAY not in day_set)
    ranges = [
        col("ddate").between(start, end)
        for start, end in zip(starts, ends, strict=True)
    ]
    return reduce(operator.or_, ranges, lit(False))


def week_start() -> Column:
    """Return the Monday on or before ``ddate``."""
    return trunc("ddate", "week").alias("week_start")


def trailing_days_window(keys: Iterable[str], num_days: int) -> WindowSpec:
    """Return a rolling window of ``num_days`` calendar days ending on each row's ``ddate``."""
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date("ddate"))
        .rangeBetween(1 - num_days, 0)
    )


def value_at_day_offset(
    value: Column | str, keys: Iterable[str], offset: int
) -> Column:
    """Return ``value`` for the next (``offset`` 1) or previous (-1) calendar day.

    The result is null if that day has no row. Rows must be unique by ``keys`` and ``ddate``.
    """
    window = Window.partitionBy(*keys).orderBy("ddate")
    is_adjacent = lead("ddate", offset).over(window) == date_add("ddate", offset)
    return when(is_adjacent, lead(value, offset).over(window))


def required_lookback_days(rules: ShortageRules = DEFAULT_RULES) -> Column:
    """Return the minimum lookback for a daily refresh to include a row, given its ``loaded_at``."""
    refresh_offset = datetime.combine(date.min, rules.refresh_time) - datetime.min
    # A refresh includes rows loaded exactly at the refresh time, hence the extra microsecond.
    last_missed_refresh = col("loaded_at") - lit(refresh_offset + timedelta.resolution)
    return greatest(datediff(last_missed_refresh.cast("date"), "ddate") + 1, lit(1))


def arrived_in_time(rules: ShortageRules = DEFAULT_RULES) -> Column:
    """Return whether a row arrived in time for the last daily refresh that covers its date."""
    return required_lookback_days(rules) <= rules.lookback_days
