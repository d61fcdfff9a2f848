"""Tests for selecting, cleaning, loading and archiving price files."""

import os
from datetime import date, datetime

import pytest

from stockgap.jobs import queries as jobs
from stockgap.jobs.mart_refresh import rebuild
from stockgap.jobs.price_archive import rebuild_history, restore_history
from stockgap.jobs.price_load import load_prices
from stockgap.jobs.price_tables import upsert_current_prices, validate_feed
from stockgap.reports import queries as reports
from stockgap.reports.pricing import summarize_price_files
from stockgap.sources.landing import FolderLanding, TableLanding, read_workbook_folder
from stockgap.sources.tables import Sources
from tests.compare import collect_rows
from tests.excel import make_price_list
from tests.files import Stop, list_data_files, rewritten_partitions
from tests.tables import (
    DAY,
    entry,
    price_row,
    product,
    price_feed_rows,
    target_row,
    write_tables,
)

RUN_TIME = datetime(2024, 1, 10, 6, 12)
NEXT_RUN_TIME = datetime(2024, 1, 11, 6, 12)
EARLIER_DAY = date(2024, 1, 1)
OLD_PRICES = [(EARLIER_DAY, "old", 1), (DAY, "old", 2)]


@pytest.fixture
def landing_of(sources_of, warehouse):
    """Return a landing factory that seeds warehouse prices for the run date and an earlier date."""

    def build(files, feed, ledger=()):
        history = [price_row(net, day=day, item=item) for day, item, net in OLD_PRICES]
        sources = sources_of(
            price_files=files,
            price_feed=feed,
            price_ledger=ledger,
            price_history=history,
        )
        warehouse.adopt_prices(sources)
        return TableLanding(sources)

    return build


def read_net_prices(warehouse):
    return collect_rows(warehouse.prices.read(), "ddate", "i_code", "price_buy_nonds")


def test_selects_latest_pending_file(landing_of, warehouse):
    files = [
        (9, "older.xlsx", "2024-01-09 00:00:00"),
        (1, "equally new.xlsx", RUN_TIME),
        (2, "prices.v2.xlsx", RUN_TIME),
        (3, ".hidden.xlsx", RUN_TIME),
        (4, "LOUD.XLSX", RUN_TIME),
        (5, "unfinished.xlsx.tmp", RUN_TIME),
        (6, "loaded before.xlsx", RUN_TIME),
        (7, "too new.xlsx", "2024-01-10 06:12:01"),
    ]
    feed = [
        row for file in files for row in price_feed_rows(file[0], ("A", 1, file[0]))
    ]
    [load] = load_prices(
        landing_of(files, feed, ledger=[(6, RUN_TIME), (6, RUN_TIME)]),
        warehouse,
        [RUN_TIME],
    )
    assert (load.outcome, load.file_id) == ("loaded", 2)
    assert load.archive_name == "prices.v2_2024-01-10_06-12-00.xlsx"
    assert read_net_prices(warehouse) == [(EARLIER_DAY, "old", 1), (DAY, "A", 2)]


def test_rows_are_cleaned_timestamped_and_counted(landing_of, warehouse):
    sheet_rows = [
        ("A", 11, 10),
        ("A", 11, 10),
        (" b", None, -1),
        (None, 5, 5),
        ("C", 5, None),
    ]
    feed = price_feed_rows(1, *sheet_rows) + price_feed_rows(
        1, ("D", 1, 1), name="notes"
    )
    [load] = load_prices(
        landing_of([(1, "p.xlsx", RUN_TIME)], feed), warehouse, [RUN_TIME.isoformat()]
    )
    assert load.rows_loaded == 3
    assert collect_rows(warehouse.prices.read([DAY])) == [
        (RUN_TIME, DAY, " b", 0, -1),
        (RUN_TIME, DAY, "A", 11, 10),
        (RUN_TIME, DAY, "A", 11, 10),
    ]


@pytest.mark.parametrize(
    ("files", "feed", "outcome", "prices"),
    [
        ([], [], "skipped", OLD_PRICES),
        (
            [(1, "p.xlsx", RUN_TIME)],
            price_feed_rows(1, ("A", 1, 1), name="notes"),
            "failed",
            OLD_PRICES,
        ),
        (
            [(1, "p.xlsx", RUN_TIME)],
            price_feed_rows(1, ("A", 1, None)),
            "loaded",
            OLD_PRICES[:1],
        ),
    ],
)
def test_load_with_no_file_no_rows_or_no_valid_rows(
    landing_of, warehouse, files, feed, outcome, prices
):
    [load] = load_prices(landing_of(files, feed), warehouse, [RUN_TIME])
    assert (load.outcome, load.rows_loaded) == (outcome, 0)
    assert read_net_prices(warehouse) == prices


def test_rerun_is_idempotent_with_another_file_pending(landing_of, warehouse):
    files = [(1, "p.xlsx", EARLIER_DAY), (2, "p.xlsx", RUN_TIME)]
    landing = landing_of(
        files, price_feed_rows(1, ("A", 1, 1)) + price_feed_rows(2, ("A", 2, 2))
    )
    first_result = load_prices(landing, warehouse, [RUN_TIME])
    files_before = list_data_files(warehouse.prices.location)
    log_before = collect_rows(warehouse.load_log.entries())
    assert load_prices(landing, warehouse, [RUN_TIME]) == first_result
    assert rewritten_partitions(warehouse.prices.location, files_before) == []
    assert collect_rows(warehouse.load_log.entries()) == log_before


@pytest.mark.parametrize("at_once", [True, False])
def test_empty_file_blocks_older_files_but_not_newer_files(
    landing_of, warehouse, at_once
):
    arrivals = {
        1: "2024-01-10",
        2: "2024-01-10",
        3: "2024-01-10",
        4: "2024-01-12",
        5: "2024-01-13",
    }
    files = [(file_id, "p.xlsx", day) for file_id, day in arrivals.items()]
    landing = landing_of(
        files, [row for n in (1, 2, 3, 5) for row in price_feed_rows(n, ("A", 0, n))]
    )
    runs = [RUN_TIME.replace(day=day) for day in range(9, 15)]
    for batch in [runs] if at_once else [[run] for run in runs]:
        load_prices(landing, warehouse, batch)
    logged = collect_rows(warehouse.load_log.runs(), "run_time", "outcome", "file_id")
    assert [entry[1:] for entry in logged] == [
        ("skipped", None),
        ("loaded", 3),
        ("loaded", 2),
        ("failed", 4),
        ("loaded", 5),
        ("failed", 4),
    ]
    stored = [(day.day, net) for day, _, net in read_net_prices(warehouse)]
    assert stored == [(1, 1), (10, 3), (11, 2), (13, 5)]


def test_later_run_overwrites_same_day_partition(landing_of, warehouse):
    files = [(1, "p.xlsx", RUN_TIME), (2, "p.xlsx", "2024-01-10 09:00:00")]
    landing = landing_of(
        files, price_feed_rows(1, ("A", 1, 1)) + price_feed_rows(2, ("B", 2, 2))
    )
    load_prices(landing, warehouse, ["2024-01-10 12:00:00", RUN_TIME])
    assert read_net_prices(warehouse) == [(EARLIER_DAY, "old", 1), (DAY, "B", 2)]


@pytest.mark.parametrize(
    ("then", "loaded"),
    [(RUN_TIME, [(RUN_TIME, 1)]), (NEXT_RUN_TIME, [(RUN_TIME, 1), (NEXT_RUN_TIME, 2)])],
)
def test_interrupted_load_resumes_with_same_file(
    landing_of, warehouse, monkeypatch, then, loaded
):
    files = [(1, "first.xlsx", EARLIER_DAY), (2, "turned up since.xlsx", RUN_TIME)]
    feed = price_feed_rows(1, ("A", 1, 1)) + price_feed_rows(2, ("A", 2, 2))

    def simulate_crash(*_):
        raise Stop

    landing = landing_of(files[:1], feed)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(warehouse.prices, "replace", simulate_crash)
        load_prices(landing, warehouse, [RUN_TIME])
    assert collect_rows(warehouse.load_log.runs(), "outcome", "archive_name") == [
        ("started", None)
    ]

    load_prices(landing_of(files, feed), warehouse, [then])
    archived = warehouse.load_log.entries().where("outcome = 'loaded'")
    assert collect_rows(archived, "run_time", "file_id") == loaded
    assert read_net_prices(warehouse)[1:] == [
        (run.date(), "A", net) for run, net in loaded
    ]


def test_excel_files_are_loaded_from_a_folder_and_archived(
    spark, tmp_path, output, warehouse
):
    incoming = tmp_path / "incoming"
    archive = tmp_path / "archive"
    incoming.mkdir()
    landing = FolderLanding(spark, str(incoming), str(archive))

    def write_file(name, content, day):
        (incoming / name).write_bytes(content)
        os.utime(incoming / name, (0, datetime(2024, 1, day).timestamp()))

    def run_load(day):
        return load_prices(landing, warehouse, [RUN_TIME.replace(day=day)])[0].outcome

    assert run_load(9) == "skipped"
    first_workbook = make_price_list(
        ("A", 11.5, 10.25), (1234, None, 7), ("no net", 1, None)
    )
    write_file("прайс [1].xlsx", first_workbook, day=5)
    write_file("notes.txt", b"", day=6)
    assert [run_load(10), run_load(11)] == ["loaded", "skipped"]
    write_file("прайс [1].xlsx", make_price_list(("A", 13, 12)), day=7)
    assert run_load(12) == "loaded"
    # Deliberately not a workbook.
    write_file("broken.xlsx", b"code;gross;net", day=8)
    assert run_load(13) == "failed"

    stored = [(day.day, item, net) for day, item, net in read_net_prices(warehouse)]
    assert stored == [(10, "1234", 7), (10, "A", 10.25), (12, "A", 12)]
    assert (
        archive / "прайс [1]_2024-01-10_06-12-00.xlsx"
    ).read_bytes() == first_workbook
    assert len(list(archive.glob("[!.]*.xlsx"))) == 2
    assert sorted(file.name for file in incoming.iterdir()) == [
        "broken.xlsx",
        "notes.txt",
    ]

    rebuilt = rebuild_history(read_workbook_folder(spark, str(archive)), output)
    assert collect_rows(rebuilt.read()) == collect_rows(warehouse.prices.read())


@pytest.fixture
def folder(spark, tmp_path, output):
    """Return a FolderLanding and a helper that adds a file with its mtime on a day in January."""
    (tmp_path / "incoming").mkdir()

    def write_file(name, content, day):
        (tmp_path / "incoming" / name).write_bytes(content)
        os.utime(tmp_path / "incoming" / name, (0, datetime(2024, 1, day).timestamp()))

    return (
        FolderLanding(spark, str(tmp_path / "incoming"), (output / "archive").path),
        write_file,
    )


def test_files_are_neither_missed_nor_loaded_twice(folder, warehouse):
    landing, write_file = folder
    newer_workbook = make_price_list(("A", 1, 2.675), ("too dear", 1, 1e16))
    write_file("a.xlsx", make_price_list(("A", 1, 1)), day=1)
    write_file("_new.xlsx", newer_workbook, day=2)
    [load] = load_prices(landing, warehouse, [RUN_TIME])
    assert (load.file_name, load.rows_loaded, load.rows_oversized) == (
        "_new.xlsx",
        1,
        1,
    )

    write_file("zero.xlsx", b"", day=3)
    write_file("_new.xlsx", newer_workbook, day=4)
    [load] = load_prices(landing, warehouse, [NEXT_RUN_TIME])
    assert (load.file_name, load.outcome) == ("zero.xlsx", "failed")
    assert read_net_prices(warehouse) == [(DAY, "A", 2.68)]
    assert collect_rows(summarize_price_files(landing, warehouse)) == [
        ("archive", "_new_2024-01-10_06-12-00.xlsx", "ok", 1, 2.68, None),
        ("landing", "a.xlsx", "ok", 1, 1, 2),
        ("landing", "zero.xlsx", "unreadable", 0, 0, 1),
    ]


def test_load_interrupted_after_archiving_completes_on_retry(
    folder, warehouse, monkeypatch
):
    landing, write_file = folder
    write_file("older.xlsx", make_price_list(("A", 1, 1)), day=1)
    write_file("p.xlsx", make_price_list(("A", 2, 2)), day=2)

    def archive_then_crash(*args, original_archive=landing.archive):
        original_archive(*args)
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(landing, "archive", archive_then_crash)
        load_prices(landing, warehouse, [RUN_TIME])
    [load] = load_prices(landing, warehouse, [RUN_TIME])
    assert (load.outcome, load.file_name, load.rows_loaded) == ("loaded", "p.xlsx", 1)
    assert read_net_prices(warehouse) == [(DAY, "A", 2)]


@pytest.mark.parametrize("real_folder", [False, True])
def test_preview_matches_next_load(
    spark, tmp_path, folder, output, warehouse, real_folder
):
    files = [(number, "p.xlsx", f"2024-01-0{number}") for number in (1, 2)]
    feed = price_feed_rows(1, ("A", 1, 1)) + price_feed_rows(2, ("A", 2, 2))
    data_dir = write_tables(tmp_path / "tables", price_files=files, price_feed=feed)
    landing, write_file = folder
    for number in (1, 2):
        write_file(f"{number}.xlsx", make_price_list(("A", number, number)), day=number)
    landing_dir = landing.folder.path if real_folder else None
    path_kwargs = {"warehouse_dir": output.path, "landing_dir": landing_dir}
    if not real_folder:
        landing = TableLanding(Sources.from_folder(spark, data_dir))
    load_prices(landing, warehouse, [RUN_TIME])
    assert collect_rows(
        reports.price_pending_files(spark, data_dir, **path_kwargs), "clean_rows"
    ) == [(1,)]
    preview = collect_rows(
        reports.price_latest_batch(spark, data_dir, NEXT_RUN_TIME, **path_kwargs)
    )
    load_prices(landing, warehouse, [NEXT_RUN_TIME])
    assert preview == collect_rows(warehouse.prices.read([NEXT_RUN_TIME.date()])) != []


def test_reports_include_newly_loaded_prices(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path / "tables",
        buffer_targets=[target_row(30)],
        product_dictionary=[entry()],
        price_history=[price_row(1, day=EARLIER_DAY)],
        price_files=[(1, "p.xlsx", RUN_TIME)],
        price_feed=price_feed_rows(1, ("A", 2, 2)),
    )
    jobs.price_load(spark, data_dir, RUN_TIME, output.path)
    for warehouse_dir, age in ((None, 9), (output.path, 0)):
        staleness = reports.price_staleness(spark, data_dir, warehouse_dir)
        assert collect_rows(staleness, "max_age_days") == [(age,)]


def test_restore_history_overwrites_partitions_and_updates_mart(
    spark, sources_of, output, warehouse
):
    workbook = make_price_list(("A", 0, 2.345), ("A", 1e16, 9))
    sources = sources_of(
        buffer_targets=[target_row(30, day=date(2024, 1, 5)), target_row(30)],
        product_dictionary=[entry()],
        product_master=[product()],
        price_history=[price_row(1, day=EARLIER_DAY), price_row(7)],
        price_workbooks=[
            (1, "p_2024-01-01_06-12-00.xlsx", workbook),
            (2, "p.xlsx", workbook),
        ],
    )
    rebuild(sources, warehouse.mart)
    for corrected_dates in ([date(2024, 1, 5)], []):
        assert (
            restore_history(sources.price_workbooks, sources, warehouse, output)
            == corrected_dates
        )
    assert collect_rows(warehouse.mart.read(), "price_buy_nonds") == [(2.35,), (7,)]
    assert collect_rows(
        spark.read.parquet((output / "rows_left_out").path), "row_no"
    ) == [(3,)]


def test_subsequent_upsert_includes_new_history_rows(sources_of, output):
    for history in (
        [price_row(10, day=EARLIER_DAY)],
        [price_row(10, day=EARLIER_DAY), price_row(20)],
    ):
        table = upsert_current_prices(sources_of(price_history=history), output)
    assert collect_rows(table.read(), "price_buy_nonds") == [(20,)]


def test_rejects_non_utf8_locale_that_would_hide_files(spark, tmp_path):
    system = spark._jvm.System
    original_encoding = system.setProperty("sun.jnu.encoding", "ANSI_X3.4-1968")
    try:
        with pytest.raises(RuntimeError, match="UTF-8 locale"):
            FolderLanding(spark, str(tmp_path), str(tmp_path / "archive"))
    finally:
        system.setProperty("sun.jnu.encoding", original_encoding)


def test_every_sheet_row_is_either_clean_or_quarantined(sources_of, output):
    feed = price_feed_rows(
        1, ("A", 2, 1), ("-", None, 0), (None, None, 1), (None, 2, None)
    )
    for _ in range(2):
        clean, quarantine = validate_feed(
            sources_of(price_feed=feed).price_feed, output
        )
    columns = ["row_no", "verdict", "price_buy_snds"]
    assert collect_rows(clean.read(), *columns) == [
        (2, "ok", 2),
        (3, "gross_filled", 0),
    ]
    assert collect_rows(quarantine.read(), *columns) == [
        (4, "no_code", None),
        (5, "no_net_price", 2),
    ]


def test_out_of_order_upsert_does_not_overwrite_newer_price(sources_of, output):
    history = [price_row(1, item="A"), price_row(1, item="B")]
    feed = price_feed_rows(1, ("A", 0, 5), ("B", 0, 5), ("C", 0, 5)) + price_feed_rows(
        2, ("A", 0, 9)
    )
    newer = (2, "p.xlsx", NEXT_RUN_TIME)
    older = (1, "p.xlsx", EARLIER_DAY)
    for files in ([newer], [older], [older, newer]):
        sources = sources_of(price_history=history, price_files=files, price_feed=feed)
        table = upsert_current_prices(sources, output)
    assert collect_rows(table.read(), "i_code", "price_buy_nonds") == [
        ("A", 9),
        ("B", 1),
        ("C", 5),
    ]
