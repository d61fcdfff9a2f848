"""Test reports and audits on small datasets with hand-computed expected results."""

from datetime import datetime
from decimal import Decimal

import pytest

from stockgap.audits import deliveries, prices
from stockgap.audits.mart import audit_join_fanout
from stockgap.plans.mart import build_mart
from stockgap.reports import episodes, inventory, lineage, pricing, purchasing, service
from tests.compare import collect_rows
from tests.tables import (
    DAY,
    entry,
    january,
    purchase_row,
    snapshot_row,
    price_row,
    product,
    target_row,
)

SHORT, STOCKED = 1, 20


@pytest.fixture
def positions_of(spark):
    """Build positions with a target of 30 from (day of January, region, code, amount, price)."""

    def build(*rows):
        position_rows = [
            (
                january(day),
                region,
                code,
                Decimal(30),
                Decimal(amount),
                int(amount < 10),
                net,
            )
            for day, region, code, amount, net in rows
        ]
        return spark.createDataFrame(
            position_rows,
            "ddate date, region string, similars_code long, buffer decimal(18, 2), "
            "amount decimal(38, 2), no_product int, net_price long",
        )

    return build


@pytest.fixture
def one_series(positions_of):
    """Build one series: short on days 1-2, 4 and 6-8, in stock on 3 and 9, no target on 5."""
    amounts = {
        1: SHORT,
        2: -5,
        3: STOCKED,
        4: SHORT,
        6: SHORT,
        7: SHORT,
        8: SHORT,
        9: STOCKED,
    }
    return positions_of(
        *[(day, "ЦС", 1, amount, None) for day, amount in amounts.items()]
    )


def test_unplanned_day_ends_episode_without_recovery(one_series):
    episodes_df = episodes.find_episodes(one_series)
    assert collect_rows(
        episodes_df, "first_day", "short_days", "max_gap", "recovered"
    ) == [
        (january(1), 2, 35, True),
        (january(4), 1, 29, False),
        (january(6), 3, 29, True),
    ]
    curve = collect_rows(
        episodes.recovery_curve(episodes_df), "short_days", "at_risk", "still_short"
    )
    assert curve == [(1, 3, 1.0), (2, 2, 0.5), (3, 1, 0.0)]


def test_purchase_after_episode_counts_as_reaction_but_not_in_lines_during(
    one_series, sources_of
):
    purchases = [purchase_row(at="00:00:00", day=january(1))] * 2 + [
        purchase_row(day=january(5))
    ]
    reactions = episodes.reaction_times(
        one_series, sources_of(purchase_lists=purchases).purchase_lists
    )
    assert collect_rows(
        reactions, "first_day", "first_listed", "wait_days", "lines_during"
    ) == [
        (january(1), datetime(2024, 1, 1), 0, 2),
        (january(4), datetime(2024, 1, 5, 9), 1, 0),
        (january(6), None, None, 0),
    ]


def test_unplanned_day_does_not_extend_trailing_window(one_series):
    weekly = collect_rows(
        service.trailing_availability(one_series), "ddate", "days_7", "availability_7"
    )
    assert weekly[-1] == (january(9), 6, 2 / 6)


def test_priority_list_rounds_fill_down_quantity_up_and_sorts_unpriced_last(
    positions_of,
):
    inputs_by_code = {
        1: (0, None),
        2: (0, 1),
        3: (0, 2),
        4: (-0.25, 1),
        5: (8.75, 0),
        6: (STOCKED, 9),
    }
    positions = positions_of(
        *[
            (1, "ЦС", code, *amount_and_price)
            for code, amount_and_price in inputs_by_code.items()
        ]
    )
    columns = [
        "place",
        "similars_code",
        "fill_percent",
        "quantity",
        "net_cost",
        "running_cost",
    ]
    assert collect_rows(purchasing.prioritize_shortages(positions), *columns) == [
        (1, 4, -1, 31, 31, 31),
        (2, 3, 0, 30, 60, 91),
        (3, 2, 0, 30, 30, 121),
        (4, 1, 0, 30, None, 121),
        (5, 5, 29, 22, None, 121),
    ]


def test_transfer_never_leaves_source_region_below_target(positions_of):
    source_stock = {1: 30, 2: 38, 3: 39, 4: 100}
    positions = positions_of(
        *[(1, "ЦС", code, SHORT, None) for code in source_stock],
        *[(1, "РС", code, amount, None) for code, amount in source_stock.items()],
    )
    transfers = collect_rows(
        purchasing.suggest_transfers(positions), "similars_code", "quantity", "resolves"
    )
    assert transfers == [(2, 8, False), (3, 9, True), (4, 29, True)]


def test_stock_under_a_related_code_covers_a_shortage(positions_of, sources_of):
    linked_entries = [
        entry(1, "A"),
        entry(2, "A"),
        entry(2, "B", label=None),
        entry(3, "B"),
    ]
    sources = sources_of(
        product_dictionary=[*linked_entries, entry(4, "-"), entry(5, "-")]
    )
    amounts = {1: SHORT, 3: 50, 4: SHORT, 5: 50}
    positions = positions_of(
        *[(1, "ЦС", code, amount, None) for code, amount in amounts.items()]
    )
    pooled = lineage.pooled_shortages(positions, sources.product_dictionary)
    assert collect_rows(pooled) == [(january(1), "ЦС", 1, 2, 1, 60, 51, 0)]


def test_target_periods_merge_after_correction_and_split_on_missing_day(sources_of):
    targets = [target_row(30, None, january(day)) for day in (1, 3, 5)]
    targets += [
        target_row(99, None, january(2)),
        target_row(30, None, january(2), loaded="2024-01-09"),
    ]
    periods = inventory.target_periods(
        sources_of(buffer_targets=targets).buffer_targets
    )
    assert collect_rows(periods, "first_day", "last_day") == [
        (january(1), january(3)),
        (january(5), january(5)),
    ]


def test_price_index_chains_items_priced_at_week_start_and_end(sources_of):
    net_prices = {("A", 1): 10, ("A", 14): 40, ("B", 1): 5, ("C", 10): 1, ("C", 21): 8}
    sources = sources_of(
        price_history=[
            price_row(net, 0, january(day), item)
            for (item, day), net in net_prices.items()
        ],
        product_master=[product(item=item) for item in "AABC"],
    )
    weeks = (january(14), january(21))
    index = pricing.weekly_price_index(
        sources.price_history, sources.product_master, *weeks
    )
    assert dict(collect_rows(index, "item_count", "price_index")) == pytest.approx(
        {2: 200, 3: 400}
    )


def test_high_and_low_price_outliers_require_a_median(sources_of):
    net_prices = {
        "A": [3.33, 3.34, 9.99, 10.01, 30, 30.01, 0],
        "rarely priced": [1, 1, 1, 1000, -1],
    }
    history = [
        price_row(net, item=item)
        for item, values in net_prices.items()
        for net in values
    ]
    outliers = prices.find_price_outliers(
        sources_of(price_history=history).price_history
    )
    assert collect_rows(outliers, "price_buy_nonds", "median_net", "reason") == [
        (-1, None, "not_positive"),
        (0, 10, "not_positive"),
        (3.33, 10, "too_low"),
        (30.01, 10, "too_high"),
    ]


def test_detects_half_days_with_missing_or_multiple_snapshots(sources_of):
    rows = [
        snapshot_row(1, at, january(1)) for at in ("16:00:00", "16:00:00", "23:59:59")
    ]
    snapshots = sources_of(
        stock_snapshots=[*rows, snapshot_row(1, "15:59:59", january(3))]
    ).stock_snapshots
    assert [
        row[1:] for row in collect_rows(deliveries.irregular_half_days(snapshots))
    ] == [
        (january(1), "evening", 2, 3),
        (january(1), "morning", 0, 0),
        (january(2), "evening", 0, 0),
        (january(2), "morning", 0, 0),
        (january(3), "evening", 0, 0),
    ]


def test_fanout_audit_predicts_mart_row_count(sources_of):
    sources = sources_of(
        buffer_targets=[target_row(30)] * 2,
        product_dictionary=[entry(item=item) for item in "AABC"],
        stock_snapshots=[snapshot_row(None)],
        product_master=[product()] * 5,
        purchase_lists=[purchase_row()] * 7,
    )
    assert collect_rows(audit_join_fanout(sources)) == [
        (DAY, "ЦС", 1, 2, 3, 3, 5, 7, 630)
    ]
    assert build_mart(sources).count() == 630
