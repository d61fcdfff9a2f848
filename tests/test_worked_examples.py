"""Test reports and audits on small synthetic datasets with hand-calculated boundary cases."""

from datetime import date, datetime, timedelta

import pytest

from stockgap.registry import QUERIES
from tests.compare import collect_rows
from tests.tables import (
    DAY,
    entry,
    january,
    purchase_row,
    snapshot_row,
    delivery_row,
    price_row,
    product,
    price_feed_rows,
    target_row,
    write_tables,
)

CENTRAL = "ЦС"
MONDAY = january(8)
MONTH = january(1)


@pytest.fixture
def result(spark, tmp_path_factory):
    """Run a query on the given tables and return sorted rows, optionally selecting columns."""

    def run(query_name, *columns, **tables):
        data_dir = write_tables(tmp_path_factory.mktemp("tables"), **tables)
        return collect_rows(QUERIES[query_name](spark, data_dir), *columns)

    return run


def make_position_tables(stock):
    """Build tables with a target of 30 and the given closing stock, if any, per (code, day)."""
    return {
        "buffer_targets": [target_row(30, day=day, code=code) for code, day in stock],
        "stock_snapshots": [
            snapshot_row(n, day=d, code=c)
            for (c, d), n in stock.items()
            if n is not None
        ],
        "product_dictionary": [entry(code, f"I{code}") for code, _ in stock],
    }


def make_single_day_tables(*amounts):
    """Build position tables for ``DAY`` with one code per amount, numbered from 1."""
    return make_position_tables(
        {(code, DAY): amount for code, amount in enumerate(amounts, start=1)}
    )


def make_half_day_snapshots(
    morning_amount, evening_amount, day=DAY, code=1, place=(10, 31, 7)
):
    amount_by_time = {"15:59:59": morning_amount, "16:00:00": evening_amount}
    return [
        snapshot_row(amount, time, day, code, place=place)
        for time, amount in amount_by_time.items()
    ]


def test_cube_sums_row_counts_but_counts_distinct_codes(result):
    tables = make_single_day_tables(9.99, 10)
    tables["buffer_targets"].append(target_row(30, method="Symphony"))
    cube = result(
        "shortage_rate_cube", product_master=[product(1), product(2)], **tables
    )
    assert len(cube) == 12
    assert cube[-3:] == [
        (None, None, "ДБ", 2, 1, 2, 1, 0.5),
        (None, None, "Не ДБ", 1, 1, 1, 1, 1),
        (None, None, None, 3, 2, 2, 1, 2 / 3),
    ]


def test_null_manufacturer_name_is_not_treated_as_subtotal(result):
    products = [product(1, name=None), product(2)]
    prices = [price_row(2, 3, item="I1")]
    tables = make_single_day_tables(5, 0) | {
        "product_master": products,
        "price_history": prices,
    }
    assert result("shortage_value_by_concern", **tables) == [
        (MONTH, "concern", "Owner", "Maker", 0, 0, 0, 1),
        (MONTH, "concern", "Owner", None, 60, 50, 75, 0),
        (MONTH, "main_concern", "Owner", None, 60, 50, 75, 1),
        (MONTH, "total", None, None, 60, 50, 75, 1),
    ]


def test_tie_at_rank_twenty_is_broken_by_lowest_code(result):
    prices = [
        price_row(2 if code == 21 else 1, item=f"I{code}") for code in range(1, 22)
    ]
    top_codes = result(
        "top_shortage_codes", price_history=prices, **make_single_day_tables(*[0] * 22)
    )
    assert top_codes[0] == (MONDAY, CENTRAL, 1, 21, 1, 60)
    assert top_codes[1:] == [
        (MONDAY, CENTRAL, code + 1, code, 1, 30) for code in range(1, 20)
    ]


def test_daily_flow_counts_new_ongoing_recovered_and_dropped_shortages(result):
    next_day = january(11)
    stock = {
        (1, DAY): 0,
        (2, DAY): 0,
        (3, DAY): 0,
        (1, next_day): 0,
        (2, next_day): 10,
        (4, next_day): 0,
    }
    assert result(
        "shortage_daily_flow", **make_position_tables(stock | {(1, january(13)): 0})
    ) == [
        (DAY, CENTRAL, 3, 0, 0, 0),
        (next_day, CENTRAL, 1, 1, 1, 1),
        (january(13), CENTRAL, 1, 0, 0, 0),
    ]


def test_cutoff_hour_determines_closing_snapshots(result):
    tables = make_single_day_tables(None) | {
        "stock_snapshots": [snapshot_row(9, "12:00:00"), snapshot_row(6, "16:00:00")]
    }
    columns = ["cut_hour", "divisor", "short_count", "changed_count"]
    sweep = result("shortage_rule_sweep", *columns, **tables)
    assert [row[:2] for row in sweep if row[2:] == (1, 0)] == [
        (16, 2),
        (16, 3),
        (16, 4),
    ]
    assert [row[2:] for row in sweep].count((0, 1)) == 9


def test_shortage_causes_are_assigned_in_priority_order(result):
    blocked_location = (10, 40, 7)
    snapshots = [
        snapshot_row(10, code=2, reserve=5),
        snapshot_row(99, code=2, place=blocked_location),
    ]
    snapshots += [
        snapshot_row(10, code=3, place=blocked_location),
        snapshot_row(9, code=4),
    ]
    tables = make_single_day_tables(*[None] * 4) | {"stock_snapshots": snapshots}
    columns = ["similars_code", "on_hand", "all_places", "cause"]
    assert result("shortage_causes", *columns, **tables) == [
        (1, 0, 0, "no_snapshot"),
        (2, 10, 104, "reserved"),
        (3, 0, 10, "blocked"),
        (4, 9, 9, "low_stock"),
    ]


def test_shortages_roll_up_to_top_owner(result):
    products = [product(1), product(2, name="Owner", owner="Group")]
    prices = [price_row(2, item="I1")]
    tables = make_single_day_tables(5, 30, 0) | {
        "product_master": products,
        "price_history": prices,
    }
    assert result("shortage_by_top_owner", **tables) == [
        (MONTH, "Group", 2, 2, 1, 50, 0.5),
        (MONTH, None, 1, 1, 1, 0, 1),
    ]


def test_stock_of_unplanned_code_in_same_family_covers_shortage(result):
    dictionary = [entry(1), entry(2), entry(3, label="other"), entry(4, "B")]
    snapshots = [snapshot_row(10, code=2), snapshot_row(500, code=3)]
    tables = {
        "buffer_targets": [target_row(30), target_row(30, code=4)],
        "stock_snapshots": snapshots,
    }
    assert result("family_shortages", product_dictionary=dictionary, **tables) == [
        (DAY, CENTRAL, 1, 1, 1, 30, 10, 0)
    ]


def test_only_buyer_flag_value_one_counts_as_flagged(result):
    purchases = [
        purchase_row(1),
        purchase_row(1),
        purchase_row(0),
        purchase_row(2, code=2),
        purchase_row(1, code=3),
        purchase_row(1, code=None),
    ]
    agreement = result(
        "buyer_flag_agreement",
        purchase_lists=purchases,
        **make_single_day_tables(0, 0, 10, 10),
    )
    assert agreement == [(DAY, 1, 1, 1, 1, 0.5)]


def test_buffer_zones_change_at_exact_thirds_of_target(result):
    amounts = [0, 9.99, 10, 19.99, 20, 30, 30.01]
    stock = {(1, MONDAY + timedelta(n)): amount for n, amount in enumerate(amounts)}
    assert result("buffer_zone_days", **make_position_tables(stock)) == [
        (MONDAY, CENTRAL, 1, 1, 1, 2, 2, 1)
    ]


def test_outflow_and_inflow_are_not_netted_across_locations(result):
    snapshots = [
        *make_half_day_snapshots(7, 0),
        *make_half_day_snapshots(1, 4, place=(11, 31, 7)),
        snapshot_row(50, place=(12, 31, 7)),
    ]
    assert result("stock_daily_outflow", stock_snapshots=snapshots) == [
        (DAY, CENTRAL, 1, 7, 3, 4, 1)
    ]


def test_stock_is_valued_once_at_highest_item_price(result):
    tables = make_single_day_tables(4, 5)
    tables["product_dictionary"].append(entry(1, "B"))
    prices = [
        price_row(2, item="I1"),
        price_row(3, item="B"),
        price_row(9, day=january(11), item="I2"),
    ]
    assert result("stock_valuation", price_history=prices, **tables) == [
        (DAY, 10, 9, 12, 5)
    ]


def test_days_of_cover_uses_fourteen_day_lookback(result):
    day = january(20)
    snapshots = [
        *make_half_day_snapshots(99, 0, january(6)),
        *make_half_day_snapshots(6, 0, january(7)),
        *make_half_day_snapshots(12, 12, day),
    ]
    tables = make_position_tables({(1, day): None}) | {"stock_snapshots": snapshots}
    assert result("days_of_cover", **tables) == [(day, CENTRAL, 1, 12, 2, 3, 4)]


def test_stock_is_idle_at_twenty_one_days_without_outflow(result):
    snapshots = [
        *make_half_day_snapshots(6, 5, january(1)),
        *make_half_day_snapshots(5, 5, january(22)),
    ]
    snapshots += [
        *make_half_day_snapshots(6, 5, january(2), code=2),
        *make_half_day_snapshots(5, 5, january(22), code=2),
    ]
    idle_stock = result("idle_stock", stock_snapshots=snapshots)
    assert idle_stock == [(CENTRAL, 1, january(22), january(1), 21, 5)]


def test_abc_classes_change_at_exactly_eighty_and_ninety_five_percent(result):
    sales = {1: (40, 40), 2: (11.25, 3.75), 3: (5, 0)}
    daily_sales = {
        (code, january(10 + n)): sold[n] for code, sold in sales.items() for n in (0, 1)
    }
    snapshots = [
        row
        for (code, day), sold in daily_sales.items()
        for row in make_half_day_snapshots(sold, 0, day, code)
    ]
    prices = [price_row(1, item=f"I{code}") for code in sales]
    tables = make_position_tables(daily_sales) | {
        "stock_snapshots": snapshots,
        "price_history": prices,
    }
    assert result("abc_xyz_classes", **tables) == [
        (1, 80, "A", 0, "X", 1),
        (2, 15, "B", 0.5, "Y", 1),
        (3, 5, "C", 1, "Z", 1),
    ]


def test_order_is_open_through_day_before_receipt(result):
    deliveries = [
        delivery_row(5, january(3)),
        delivery_row(5, january(3)),
        delivery_row(4.99, code=2, received=january(11)),
    ]
    deliveries += [
        delivery_row(99, january(1), DAY, code=3),
        delivery_row(99, code=3, region="цс"),
    ]
    assert result(
        "shortage_open_orders",
        deliveries=deliveries,
        **make_single_day_tables(5, 5, 5, 10),
    ) == [
        (DAY, CENTRAL, 1, 5, 7, "covered"),
        (DAY, CENTRAL, 2, 4.99, 0, "too_little"),
        (DAY, CENTRAL, 3, 0, None, "not_ordered"),
    ]


def test_lead_times_exclude_open_orders_and_negative_durations(result):
    deliveries = [
        delivery_row(1, DAY, DAY + timedelta(lead_days), number=lead_days)
        for lead_days in (-1, *range(1, 11))
    ]
    lead_times = result(
        "supplier_lead_times",
        deliveries=[*deliveries, delivery_row(1)],
        product_master=[product()],
    )
    assert lead_times == [(7, 10, 1, 5.5, 5, 9)]


def test_validity_period_ends_when_either_price_changes(result):
    prices = [
        price_row(5, 6, january(1)),
        price_row(5, 6, january(2)),
        price_row(5, 7, january(4)),
    ]
    prices += [price_row(9, 9, january(6)), price_row(4, 7, january(6), at="07:00:00")]
    assert result("price_validity_periods", price_history=prices) == [
        ("A", january(1), january(4), 6, 5, None),
        ("A", january(4), january(6), 7, 5, 0),
        ("A", january(6), None, 7, 4, -1),
    ]


def test_price_file_backlog_latest_batch_and_diff(result):
    run_ts = datetime(2024, 3, 1, 6, 12)
    feed_values = [
        ("up", 2, 6),
        ("up", 1, 1),
        ("down", None, 4),
        ("same", 1, 5),
        ("new", 1, 1),
    ]
    tables = {
        "price_files": [(file_id, "p.xlsx", run_ts) for file_id in (1, 2, 3)],
        "price_ledger": [(3, run_ts)],
        "price_feed": price_feed_rows(2, *feed_values, ("unlisted", 1, None)),
        "price_history": [
            price_row(5, item=item) for item in ("up", "down", "same", "unlisted")
        ],
    }
    backlog = result("price_pending_files", **tables)
    assert backlog == [(1, "p.xlsx", 2, 0, 0, 0, 0), (2, "p.xlsx", 1, 6, 5, 4, 1)]
    batch = result("price_latest_batch", **tables)
    assert (len(batch), batch[0]) == (5, (run_ts, date(2024, 3, 1), "down", 0, 4))
    assert result("price_file_diff", **tables) == [
        ("down", 5, 4, "down"),
        ("new", None, 1, "new"),
        ("same", 5, 5, "same"),
        ("unlisted", 5, None, "unlisted"),
        ("up", 5, 6, "up"),
    ]


def test_vat_percent_rounds_half_away_from_zero(result):
    prices = [price_row(100, gross) for gross in (110, 110.49, 110.5, 0)] + [
        price_row(0, 5)
    ]
    columns = ["price_buy_snds", "vat_percent", "usual_percent"]
    audit = result("price_vat_audit", *columns, price_history=prices)
    assert audit == [(0, None, 10), (110.5, 11, 10)]


def test_price_is_stale_after_fourteen_days(result):
    prices = [
        price_row(1, day=DAY - timedelta(13 + code), item=f"I{code}") for code in (1, 2)
    ]
    staleness = result(
        "price_staleness", price_history=prices, **make_single_day_tables(0, 0, 0)
    )
    assert staleness == [(DAY, CENTRAL, 3, 1, 1, 14.5, 15)]


def test_duplicates_nulls_and_invalid_rows_are_counted_separately(result):
    tables = {
        "stock_snapshots": [
            snapshot_row(1, reserve=2),
            snapshot_row(1, reserve=2, loaded="2025-01-01"),
            snapshot_row(None),
        ],
        "buffer_targets": [
            target_row(method="db"),
            target_row(method=None),
            target_row(0),
        ],
        "purchase_lists": [purchase_row(2), purchase_row(1, code=None)],
    }
    assert result("source_quality_report", **tables) == [
        ("buffer_targets", DAY, 3, 0, 1, 1),
        ("purchase_lists", DAY, 2, 0, 1, 1),
        ("stock_snapshots", DAY, 3, 1, 1, 2),
    ]


def test_reports_each_catalog_conflict_type(result):
    tables = {
        "product_dictionary": [
            entry(1),
            entry(1, "B"),
            entry(2),
            entry(3, "C"),
            entry(3, "-", ""),
        ],
        "product_master": [product(1), product(1), product(2, None)],
        "price_history": [price_row(1)],
        "buffer_targets": [target_row(code=4)],
    }
    assert result("catalog_conflicts", **tables) == [
        (1, "several_items"),
        (1, "several_master_rows"),
        (1, "shared_item"),
        (2, "master_item_differs"),
        (2, "shared_item"),
        (3, "mixed_label"),
        (3, "never_priced"),
        (3, "not_in_master"),
        (4, "not_in_dictionary"),
    ]


def test_typical_lookback_ignores_latest_one_percent_of_arrivals(result):
    purchases = [purchase_row(loaded="2024-01-11 06:12:00")] * 98
    purchases += [
        purchase_row(loaded="2024-01-11 06:12:01"),
        purchase_row(loaded="2024-01-13 06:12:01"),
    ]
    audit = result("late_arrival_audit", purchase_lists=purchases)
    assert audit == [("purchase_lists", DAY, 100, 2, 1, 4, 2)]


def test_row_loaded_one_second_after_last_refresh_causes_drift(result):
    on_time_ts = "2024-01-13 06:12:00"
    late_ts = "2024-01-13 06:12:01"
    tables = make_single_day_tables(None, None, None)
    tables["stock_snapshots"] = [
        snapshot_row(10, loaded=on_time_ts),
        snapshot_row(10, code=2, loaded=late_ts),
    ]
    tables["buffer_targets"][2] = target_row(30, code=3, loaded=late_ts)
    assert result("late_data_drift", **tables) == [
        (DAY, CENTRAL, 2, 30, 30, 0, 10, 1, 0),
        (DAY, CENTRAL, 3, None, 30, None, 0, None, 1),
    ]


def test_code_with_exactly_one_percent_of_rows_is_heavy_hitter(result):
    snapshots = (
        [snapshot_row(1)] * 197
        + [snapshot_row(None, code=2)] * 2
        + [snapshot_row(1, code=3)]
    )
    assert result("heavy_stock_codes", stock_snapshots=snapshots) == [
        (10, 1, 197, 200),
        (10, 2, 2, 200),
    ]


def test_legacy_rules_drop_morning_stock_and_non_pharmacy_rows(result):
    tables = make_single_day_tables(None) | {"product_master": [product()]}
    tables["buffer_targets"].append(target_row(30, method="DB APT"))
    tables["stock_snapshots"] = [
        snapshot_row(4),
        snapshot_row(8, "08:00:00", place=(11, 31, 7)),
    ]
    assert result("mart_migration_diff", **tables) == [
        (DAY, CENTRAL, 1, 0, 12, 1, 0),
        (DAY, "ЦС_АБ", 1, 0, 12, 1, 4),
    ]


def test_legacy_rules_attribute_blank_item_stock_to_other_items(result):
    tables = {
        "product_dictionary": [entry(item=item) for item in ("", "A", "B")],
        "product_master": [product()],
        "buffer_targets": [target_row(30, method="DB APT")],
        "stock_snapshots": [
            *make_half_day_snapshots(0, 5),
            snapshot_row(1, place=(11, 31, 7)),
        ],
    }
    mart = result("shortage_mart_literal", "amount", "no_product", **tables)
    assert mart == [(6, 1)] * 3 + [(21, 0)] * 6


def test_outflow_without_target_is_unplanned_demand(result):
    snapshots = [
        *make_half_day_snapshots(9, 8),
        *make_half_day_snapshots(8, 5, january(11)),
        *make_half_day_snapshots(5, 5, january(12)),
    ]
    tables = make_single_day_tables(None) | {"stock_snapshots": snapshots}
    assert result("unplanned_demand", **tables) == [
        (CENTRAL, 1, 1, january(11), DAY, 3, 0.75)
    ]
