"""Tests for the persisted mart across refreshes, backfills, price corrections and restarts."""

from datetime import datetime

import pytest

from stockgap.jobs import mart_refresh
from stockgap.jobs.daily import reload_past_prices, run_day
from stockgap.sinks.load_log import LoadLog
from stockgap.sinks.partitioned import PartitionedTable
from stockgap.sinks.warehouse import Warehouse
from stockgap.sources.landing import TableLanding
from tests.compare import collect_rows
from tests.files import Stop, list_data_files, rewritten_partitions
from tests.tables import (
    entry,
    january,
    snapshot_row,
    price_row,
    product,
    price_feed_rows,
    target_row,
)


def run_time_on(day):
    return datetime(2024, 1, day, 6, 12)


@pytest.fixture
def nine_days(sources_of):
    """Return a sources factory defaulting to one code with targets for January 1-9 and a price of 1."""
    default_tables = {
        "product_dictionary": [entry()],
        "product_master": [product(item="shown")],
        "buffer_targets": [target_row(30, day=january(day)) for day in range(1, 10)],
        "price_history": [price_row(1, day=january(1))],
    }
    return lambda **overrides: sources_of(**default_tables | overrides)


def mart_values_by_day(warehouse, column):
    return [
        (day.day, value)
        for day, value in collect_rows(warehouse.mart.read(), "ddate", column)
    ]


def test_refresh_overwrites_only_partitions_in_lookback_window(nine_days, warehouse):
    mart_refresh.rebuild(nine_days(), warehouse.mart)
    files_before = list_data_files(warehouse.mart.location)
    corrected_sources = nine_days(
        buffer_targets=[target_row(60, day=january(day)) for day in (3, 4, 6, 7)]
    )
    for run_date in ("2024-01-07", january(7)):
        mart_refresh.refresh(corrected_sources, warehouse.mart, run_date)
        expected = {1: 30, 2: 30, 3: 30, 4: 60, 6: 60, 7: 30, 8: 30, 9: 30}
        assert mart_values_by_day(warehouse, "buffer") == list(expected.items())
    assert rewritten_partitions(warehouse.mart.location, files_before) == [
        "2024-01-04",
        "2024-01-05",
        "2024-01-06",
    ]


def test_backfill_includes_late_arriving_rows(nine_days, warehouse):
    late_snapshots = [
        snapshot_row(20, day=january(day), loaded="2024-02-01") for day in range(1, 10)
    ]
    sources = nine_days(stock_snapshots=late_snapshots)
    mart_refresh.rebuild_as_published(sources, warehouse.mart)
    run_dates = [january(9), january(3), january(4), january(3)]
    mart_refresh.backfill(sources, warehouse.mart, run_dates, lookback_days=2)
    assert [amount for _, amount in mart_values_by_day(warehouse, "amount")] == [
        20,
        20,
        20,
        0,
        0,
        0,
        20,
        20,
        0,
    ]


def test_rebuild_as_published_matches_replayed_daily_refreshes(nine_days, output):
    load_times = {1: run_time_on(3), 10: run_time_on(5), 100: "2024-01-05 06:12:01"}
    sources = nine_days(
        buffer_targets=[target_row(30, day=january(2))],
        stock_snapshots=[
            snapshot_row(amount, day=january(2), loaded=ts)
            for amount, ts in load_times.items()
        ],
    )
    replayed = Warehouse.at(output / "replayed")
    rebuilt = Warehouse.at(output / "direct")
    for day in range(3, 7):
        sources_as_of_run = sources.where_daily(
            f"loaded_at <= timestamp_ntz '{run_time_on(day)}'"
        )
        mart_refresh.refresh(sources_as_of_run, replayed.mart, run_time_on(day))
    mart_refresh.rebuild_as_published(sources, rebuilt.mart)
    assert (
        mart_values_by_day(replayed, "amount")
        == mart_values_by_day(rebuilt, "amount")
        == [(2, 11)]
    )


def test_price_applies_from_load_date_and_failed_run_leaves_mart_unchanged(
    nine_days, warehouse
):
    files = [(1, "p.xlsx", january(5)), (2, "empty.xlsx", january(7))]
    sources = nine_days(price_files=files, price_feed=price_feed_rows(1, ("A", 0, 2)))
    reports = [
        run_day(sources, TableLanding(sources), warehouse, run_time_on(day))
        for day in (5, 6, 7)
    ]
    assert [report.load.outcome for report in reports] == [
        "loaded",
        "skipped",
        "failed",
    ]
    last_report = reports[-1]
    assert (last_report.failed, last_report.load.file_name, last_report.mart_days) == (
        True,
        "empty.xlsx",
        [],
    )
    assert mart_values_by_day(warehouse, "price_buy_nonds") == [
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 2),
    ]


@pytest.mark.parametrize(("reloaded_item", "net"), [("A", 5), ("another", 1)])
def test_price_reload_rewrites_only_affected_partitions(
    nine_days, warehouse, reloaded_item, net
):
    history = [
        price_row(1, day=january(1)),
        price_row(2, day=january(3)),
        price_row(3, day=january(8)),
    ]
    mart_refresh.rebuild(nine_days(price_history=history), warehouse.mart)
    files_before = list_data_files(warehouse.mart.location)
    sources = nine_days(
        price_history=history,
        price_files=[(1, "p.xlsx", january(2))],
        price_feed=price_feed_rows(1, (reloaded_item, 0, 5)),
        stock_snapshots=[snapshot_row(20, day=january(4))],
    )
    report = reload_past_prices(
        sources, TableLanding(sources), warehouse, run_time_on(3)
    )
    assert [value for _, value in mart_values_by_day(warehouse, "price_buy_nonds")] == [
        1,
        1,
        *[net] * 5,
        3,
        3,
    ]
    assert {amount for _, amount in mart_values_by_day(warehouse, "amount")} == {0}
    assert report.mart_days == [january(day) for day in range(3, 8)]
    assert rewritten_partitions(warehouse.mart.location, files_before) == [
        str(day) for day in report.mart_days
    ]
    assert (
        reload_past_prices(
            sources, TableLanding(sources), warehouse, run_time_on(3)
        ).mart_days
        == []
    )


def test_corrected_price_file_replaces_previously_loaded_prices(nine_days, warehouse):
    sources = nine_days(
        price_files=[
            (1, "mistyped.xlsx", january(7)),
            (2, "corrected.xlsx", january(20)),
        ],
        price_feed=price_feed_rows(1, ("A", 0, 500)) + price_feed_rows(2, ("A", 0, 5)),
    )
    job_args = (sources, TableLanding(sources), warehouse)
    for day in (7, 9):
        run_day(*job_args, run_time_on(day))
    assert mart_values_by_day(warehouse, "price_buy_nonds") == [
        (4, 1),
        (5, 1),
        (6, 1),
        (7, 500),
        (8, 500),
    ]

    with pytest.raises(ValueError, match="unknown.xlsx"):
        reload_past_prices(*job_args, run_time_on(7), "unknown.xlsx")
    reports = [
        reload_past_prices(*job_args, run_time_on(7), "corrected.xlsx")
        for _ in range(2)
    ]
    assert [report.mart_days for report in reports] == [[january(7), january(8)], []]
    assert mart_values_by_day(warehouse, "price_buy_nonds") == [
        (4, 1),
        (5, 1),
        (6, 1),
        (7, 5),
        (8, 5),
    ]
    assert run_day(*job_args, run_time_on(21)).load.outcome == "skipped"


@pytest.mark.parametrize("stopped_write", range(1, 6))
def test_rerun_recovers_from_crash_at_any_write(
    nine_days, output, monkeypatch, stopped_write
):
    sources = nine_days(
        price_history=[price_row(1, day=january(1)), price_row(7, day=january(5))],
        price_files=[(1, "older.xlsx", january(3)), (2, "newer.xlsx", january(4))],
        price_feed=price_feed_rows(1, ("A", 0, 8)) + price_feed_rows(2, ("A", 0, 9)),
    )
    write_counter = iter(range(1, 6))
    original_replace = PartitionedTable.replace
    original_append = LoadLog.append

    def replace_with_injected_crash(table, rows, partitions=None):
        should_crash = next(write_counter) == stopped_write
        original_replace(table, rows.limit(0) if should_crash else rows, partitions)
        if should_crash:
            raise Stop

    def append_with_injected_crash(log, loads):
        original_append(log, loads)
        if next(write_counter) == stopped_write:
            raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(PartitionedTable, "replace", replace_with_injected_crash)
        patch.setattr(LoadLog, "append", append_with_injected_crash)
        run_day(sources, TableLanding(sources), Warehouse.at(output), run_time_on(5))

    warehouse = Warehouse.at(output)
    run_day(sources, TableLanding(sources), warehouse, run_time_on(5))
    assert collect_rows(
        warehouse.day_totals(), "table_name", "ddate", "row_count", "net_sum"
    ) == [
        ("price_history", january(1), 1, 1),
        ("price_history", january(5), 1, 9),
        *[("shortage_mart", january(day), 1, 1) for day in (2, 3, 4)],
    ]
    archived_df = warehouse.load_log.entries().select("archive_name").dropna()
    assert collect_rows(archived_df) == [("newer_2024-01-05_06-12-00.xlsx",)]
