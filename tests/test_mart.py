"""Tests for the mart's business rules, using small inputs with hand-calculated results."""

from dataclasses import replace
from datetime import timedelta

import pytest

from stockgap.plans.mart import build_mart
from stockgap.plans.positions import build_priced_positions
from stockgap.rules import LEGACY_RULES, DEFAULT_RULES
from stockgap.sources.tables import Sources
from tests.compare import assert_same_rows, collect_rows
from tests.tables import (
    DAY,
    entry,
    purchase_row,
    snapshot_row,
    price_row,
    product,
    target_row,
)


@pytest.fixture
def one_code(sources_of):
    """Return a sources factory defaulting to one private-label code with a central target of 30."""
    default_tables = {
        "product_dictionary": [entry()],
        "product_master": [product()],
        "buffer_targets": [target_row(30)],
    }
    return lambda **overrides: sources_of(**default_tables | overrides)


def test_populates_all_mart_columns(one_code):
    sources = one_code(
        stock_snapshots=[snapshot_row(12, reserve=3)],
        purchase_lists=[purchase_row(1)],
        price_history=[price_row(net=100, gross=110)],
    )
    assert collect_rows(build_mart(sources)) == [
        (
            DAY,
            "ЦС",
            1,
            7,
            "Maker",
            "Owner",
            "A",
            1,
            1,
            "ДБ",
            1,
            9.0,
            30.0,
            100.0,
            110.0,
            "A",
        )
    ]


def test_missing_stock_purchases_and_price_default_to_zero_and_flag_shortage(one_code):
    columns = [
        "amount",
        "no_product",
        "sign_defecture",
        "price_buy_nonds",
        "price_buy_snds",
    ]
    assert collect_rows(build_mart(one_code()), *columns) == [(0, 1, 0, 0, 0)]


@pytest.mark.parametrize(
    ("lots", "amount", "short"),
    [
        pytest.param([snapshot_row(10)], 10, 0, id="a third of the target is enough"),
        pytest.param([snapshot_row(9.99)], 9.99, 1, id="anything less is short"),
        pytest.param(
            [snapshot_row(50, "15:59:59"), snapshot_row(4, "16:00:00")],
            4,
            1,
            id="evening wins",
        ),
        pytest.param([snapshot_row(50, "15:59:59")], 50, 0, id="morning stands in"),
        pytest.param(
            [snapshot_row(50, "08:00:00"), snapshot_row(None)],
            50,
            0,
            id="unknown evening",
        ),
        pytest.param(
            [snapshot_row(50, "08:00:00"), snapshot_row(0)], 0, 1, id="empty evening"
        ),
        pytest.param(
            [snapshot_row(6, "08:00:00"), snapshot_row(5, place=(10, 34, 7))],
            11,
            0,
            id="place by place",
        ),
        pytest.param(
            [snapshot_row(6), snapshot_row(6), snapshot_row(9, reserve=None)],
            12,
            0,
            id="repeated lots add up",
        ),
        pytest.param(
            [snapshot_row(9, place=(10, 40, 7)), snapshot_row(9, place=(10, 31, 44))],
            0,
            1,
            id="uncounted",
        ),
        pytest.param(
            [snapshot_row(8, place=(15, 34, 7)), snapshot_row(9, place=(15, 36, 7))],
            8,
            1,
            id="regions",
        ),
    ],
)
def test_computes_closing_stock_and_shortage_flag(one_code, lots, amount, short):
    mart_df = build_mart(one_code(stock_snapshots=lots))
    assert collect_rows(mart_df, "amount", "no_product") == [(amount, short)]


def test_derives_management_and_planning_type(one_code):
    methods = ["DB", "Symphony", "DB APT", "db", None]
    targets = [
        target_row(n, 10 + n, method=method)
        for n, method in enumerate(methods, start=1)
    ]
    mart_df = build_mart(
        one_code(buffer_targets=[*targets, target_row(0, -1), target_row(None, None)])
    )
    assert collect_rows(mart_df, "buffer", "management", "sign_db") == [
        (1, "ЦС", "ДБ"),
        (2, "ЦС", "Не ДБ"),
        (3, "ЦС_АБ", "Не ДБ"),
        (4, "РС", "Не ДБ"),
        (5, "РС", "Не ДБ"),
        (11, "РС", "ДБ"),
        (12, "РС", "Не ДБ"),
        (13, "РС_АБ", "Не ДБ"),
        (14, "РС", "Не ДБ"),
        (15, "РС", "Не ДБ"),
    ]


def test_includes_only_private_label_codes_with_item_and_master_row(sources_of):
    excluded_entries = [entry(2, "-"), entry(3, None), entry(4, label="CTM")]
    sources = sources_of(
        product_dictionary=[entry(1), entry(1), *excluded_entries, entry(5)],
        product_master=[product(code) for code in (1, 2, 3, 4, 6)],
        buffer_targets=[target_row(30, code=code) for code in range(1, 7)],
    )
    assert collect_rows(build_mart(sources), "similars_code") == [(1,)]


def test_item_fan_out_multiplies_rows_and_stock_in_mart_but_not_positions(one_code):
    sources = one_code(
        product_dictionary=[entry(item="A"), entry(item="B")],
        stock_snapshots=[
            snapshot_row(9, "08:00:00"),
            snapshot_row(4),
            snapshot_row(1, place=(10, 34, 7)),
        ],
        price_history=[price_row(5, item="A"), price_row(8, item="B")],
    )
    mart_rows = collect_rows(build_mart(sources), "i_code", "amount", "price_buy_nonds")
    assert mart_rows == [("A", 2 * 4 + 1, 5)] * 2 + [("A", 2 * 4 + 1, 8)] * 2
    assert collect_rows(build_priced_positions(sources), "amount", "net_price") == [
        (4 + 1, 8)
    ]


def test_emits_one_row_per_matching_purchase_line(one_code):
    unmatched_rows = [purchase_row(1, day=DAY + timedelta(1)), purchase_row(code=None)]
    purchase_rows = [
        purchase_row(1),
        purchase_row(1),
        purchase_row(0),
        purchase_row(None),
        *unmatched_rows,
    ]
    mart_df = build_mart(one_code(purchase_lists=purchase_rows))
    assert collect_rows(mart_df, "sign_defecture") == [(0,), (0,), (1,), (1,)]


def test_forward_fills_prices_and_breaks_ties_by_latest_load(one_code):
    days = [DAY + timedelta(n) for n in range(5)]
    history = [
        price_row(net=1, day=days[1]),
        price_row(net=9, gross=99, day=days[3]),
        price_row(net=8, gross=1, day=days[3], at="12:00:00"),
        price_row(net=2, gross=3, day=days[3], at="12:00:00"),
    ]
    sources = one_code(
        buffer_targets=[target_row(30, day=day) for day in days], price_history=history
    )
    expected = list(zip(days, [0, 1, 1, 2, 2], strict=True))
    assert collect_rows(build_mart(sources), "ddate", "price_buy_nonds") == expected
    assert (
        collect_rows(build_mart(sources, days[2::2]), "ddate", "price_buy_nonds")
        == expected[2::2]
    )


def test_legacy_rules_drop_morning_stock_and_assign_stock_only_to_pharmacy_targets(
    one_code,
):
    sources = one_code(
        buffer_targets=[target_row(30, method="DB"), target_row(30, method="DB APT")],
        stock_snapshots=[
            snapshot_row(20),
            snapshot_row(50, "08:00:00", place=(10, 34, 7)),
        ],
    )
    columns = ["management", "amount", "no_product"]
    assert collect_rows(build_mart(sources), *columns) == [
        ("ЦС", 70, 0),
        ("ЦС_АБ", 70, 0),
    ]
    assert collect_rows(build_mart(sources, rules=LEGACY_RULES), *columns) == [
        ("ЦС", 0, 1),
        ("ЦС_АБ", 20, 0),
    ]


def test_dynamic_buffer_uses_wholesale_stock_and_other_targets_use_total_stock(
    one_code,
):
    sources = one_code(
        buffer_targets=[target_row(30, method="DB"), target_row(30, method="Symphony")],
        stock_snapshots=[
            snapshot_row(1, place=(10, 31, 7)),
            snapshot_row(20, place=(10, 31, 25)),
        ],
    )
    mart_df = build_mart(sources, rules=replace(DEFAULT_RULES, wholesale_groups=(7,)))
    assert collect_rows(mart_df, "sign_db", "amount") == [("ДБ", 1), ("Не ДБ", 21)]


def test_catalog_sources_ignore_extra_columns(spark, one_code):
    sources = one_code(stock_snapshots=[snapshot_row(12)], price_history=[price_row(5)])
    daily_tables = ["stock_snapshots", "buffer_targets", "purchase_lists"]
    for name in [
        *daily_tables,
        "product_dictionary",
        "product_master",
        "price_history",
    ]:
        sources.table(name).selectExpr(
            "*", "'any' AS region"
        ).createOrReplaceGlobalTempView(name)
    assert_same_rows(
        build_mart(Sources.from_catalog(spark, "global_temp")), build_mart(sources)
    )
