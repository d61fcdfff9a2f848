"""Tests for date helpers, lookback windows and exact decimal arithmetic."""

import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from stockgap.functions.days import (
    as_datetime,
    required_lookback_days,
    on_days,
    timestamp_ntz_lit,
    window_days,
)
from stockgap.functions.numbers import floor_quotient, rounded_quotient
from tests.compare import collect_rows
from tests.tables import snapshot_row


@pytest.mark.parametrize(
    "run",
    [
        date(2024, 3, 1),
        datetime(2024, 3, 1, 6, 12),
        "2024-03-01",
        "2024-03-01T00:12:00+03:00",
    ],
)
def test_lookback_window_covers_days_before_run_date(run):
    assert window_days([run], 3) == [
        date(2024, 2, 27),
        date(2024, 2, 28),
        date(2024, 2, 29),
    ]


def test_overlapping_windows_cover_each_day_once():
    days = window_days(["2024-01-09", "2024-01-04", "2024-01-03", "2024-01-04"], 2)
    assert [day.day for day in days] == [1, 2, 3, 7, 8]


def test_lookback_must_be_positive():
    with pytest.raises(ValueError, match="at least one day"):
        window_days(["2024-01-09"], 0)


def test_timestamp_ntz_literal_preserves_time_in_dst_gap(spark):
    dst_gap_time = "2024-09-29 02:30:00"
    assert collect_rows(spark.range(1).select(timestamp_ntz_lit(dst_gap_time))) == [
        (as_datetime(dst_gap_time),)
    ]


def test_day_filter_selects_full_days_and_excludes_gaps(sources_of):
    days = [date(2024, 1, n) for n in range(1, 8)]
    rows = [
        snapshot_row(1, at, day)
        for day in days
        for at in ("00:00:00", "23:59:59.999999")
    ]
    snapshots_df = sources_of(stock_snapshots=rows).stock_snapshots
    filtered_df = snapshots_df.where(on_days([days[1], days[2], days[5]]))
    assert [day.day for (day,) in collect_rows(filtered_df, "ddate")] == [
        2,
        2,
        3,
        3,
        6,
        6,
    ]
    assert snapshots_df.where(on_days([])).isEmpty()


def test_required_lookback_treats_refresh_cutoff_as_inclusive(sources_of):
    expected = {
        "2024-01-02 00:00:00": 1,
        "2024-01-11 06:12:00": 1,
        "2024-01-11 06:12:00.000001": 2,
        "2024-01-13 06:12:00": 3,
        "2024-01-13 06:12:00.000001": 4,
    }
    snapshots_df = sources_of(
        stock_snapshots=[snapshot_row(1, loaded=ts) for ts in expected]
    ).stock_snapshots
    actual = dict(
        collect_rows(
            snapshots_df.select("loaded_at", required_lookback_days().alias("lookback"))
        )
    )
    assert actual == {as_datetime(ts): lookback for ts, lookback in expected.items()}


def test_quotients_avoid_floating_point_error(spark):
    numerators = map(
        Decimal, ["29", "-29", "0.15", "-0.15", "0", "57", "9007199254740993.01"]
    )
    pairs = [
        (a, Decimal(b)) for a in numerators for b in ("0.29", "0.1", "0.3", "0.57", "1")
    ]
    df = spark.createDataFrame(pairs, "a decimal(38, 2), b decimal(18, 2)")
    a, b = col("a"), col("b")
    assert df.select(floor_quotient(a, b), rounded_quotient(a, b)).collect() == [
        (math.floor(x / y), int((x / y).quantize(1, ROUND_HALF_UP))) for x, y in pairs
    ]
