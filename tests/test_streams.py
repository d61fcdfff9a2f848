"""Tests that streaming jobs match the batch result regardless of arrival order and batching."""

import random
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from stockgap import specs
from stockgap.registry import QUERIES
from stockgap.sinks.buckets import BucketSpec
from stockgap.sources.tables import Sources
from stockgap.streaming.alerts import ShortageAlerts
from stockgap.streaming.mart import StreamingMart
from stockgap.streaming.prices import StreamingPrices
from stockgap.streaming.purchases import PurchaseFlags
from stockgap.streaming.stock import ClosingStock, CurrentStock
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.files import Stop, list_data_files, rewritten_partitions
from tests.tables import (
    DAY,
    add_file,
    entry,
    purchase_row,
    snapshot_row,
    generate_edge_case_tables,
    price_row,
    product,
    price_feed_rows,
    target_row,
    write_tables,
)

NEXT_DAY = DAY + timedelta(1)
JOBS = {
    "price_landing_stream": StreamingPrices,
    "mart_update_stream": StreamingMart,
    "stock_close_stream": ClosingStock,
    "current_stock_stream": CurrentStock,
    "shortage_alert_stream": ShortageAlerts,
    "purchase_flag_stream": PurchaseFlags,
}


@pytest.fixture
def data_dir(tmp_path):
    return tmp_path / "tables"


@pytest.fixture
def deliver(data_dir):
    """Return a function that appends rows to source tables and runs a job to completion."""

    def append_and_run(job, **tables):
        for name, rows in tables.items():
            add_file(data_dir, name, rows)
        job.start(str(data_dir)).awaitTermination()

    return append_and_run


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_out_of_order_input_and_crash(
    spark, data_dir, output, monkeypatch, name
):
    job_class = JOBS[name]
    tables = generate_edge_case_tables(seed=2)
    streaming_tables = {table: tables.pop(table) for table in job_class.inputs}
    write_tables(data_dir, **tables)
    BucketSpec.kept_in(output, 2)
    for rows in streaming_tables.values():
        random.Random(3).shuffle(rows)

    def append_chunk_and_run(chunk_index):
        for table, rows in streaming_tables.items():
            add_file(data_dir, table, rows[chunk_index::3])
        return QUERIES[name](spark, str(data_dir), output.path)

    def apply_and_crash(self, batch_df, batch_id, original_apply=job_class.apply):
        original_apply(self, batch_df, batch_id)
        raise Stop

    append_chunk_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        patch.setattr(job_class, "apply", apply_and_crash)
        append_chunk_and_run(1)
    assert_same_rows(
        append_chunk_and_run(2), run_sql(specs.load_statement(name), data_dir)
    )


def test_late_rows_update_only_their_mart_date_partition(
    spark, data_dir, output, deliver
):
    write_tables(data_dir, product_dictionary=[entry()], product_master=[product()])
    job = StreamingMart(output, Sources.from_folder(spark, str(data_dir)))
    deliver(job, buffer_targets=[target_row(30), target_row(30, day=NEXT_DAY)])
    files_before = list_data_files(job.table.location)
    deliver(
        job,
        stock_snapshots=[snapshot_row(20, loaded="2025-01-01")],
        purchase_lists=[purchase_row(), purchase_row()],
    )
    columns = ["ddate", "no_product", "sign_defecture"]
    assert collect_rows(job.table.read(), *columns) == [
        (DAY, 0, 1),
        (DAY, 0, 1),
        (NEXT_DAY, 1, 0),
    ]
    assert rewritten_partitions(job.table.location, files_before) == [f"{DAY}/0"]


def test_single_late_row_rewrites_one_bucket(spark, data_dir, output, deliver):
    codes = range(20)
    catalog = {
        "product_dictionary": map(entry, codes),
        "product_master": map(product, codes),
    }
    write_tables(data_dir, **{name: list(rows) for name, rows in catalog.items()})
    job = StreamingMart(output, Sources.from_folder(spark, str(data_dir)), buckets=4)
    deliver(
        job,
        buffer_targets=[
            target_row(30, day=d, code=n) for d in (DAY, NEXT_DAY) for n in codes
        ],
    )
    files_before = list_data_files(job.table.location)
    deliver(job, stock_snapshots=[snapshot_row(20, code=7)])
    assert (
        len(files_before),
        len(rewritten_partitions(job.table.location, files_before)),
    ) == (8, 1)
    assert collect_rows(job.table.read(), "ddate", "similars_code", "amount") == [
        (day, n, 20 * ((day, n) == (DAY, 7))) for day in (DAY, NEXT_DAY) for n in codes
    ]


def test_alerts_are_raised_updated_and_retracted(spark, data_dir, output, deliver):
    targets = [target_row(30), target_row(30, day=NEXT_DAY)]
    write_tables(data_dir, product_dictionary=[entry()], buffer_targets=targets)
    job = ShortageAlerts(output, Sources.from_folder(spark, str(data_dir)))

    def ingest_and_collect_alerts(row):
        deliver(job, stock_snapshots=[row])
        return collect_rows(job.table.read(), "ddate", "amount", "previous_amount")

    assert ingest_and_collect_alerts(snapshot_row(20, "08:00:00")) == []
    assert ingest_and_collect_alerts(snapshot_row(5, "08:00:00", NEXT_DAY)) == [
        (NEXT_DAY, 5, 20)
    ]
    assert ingest_and_collect_alerts(snapshot_row(2, "18:00:00", NEXT_DAY)) == [
        (NEXT_DAY, 2, 20)
    ]
    assert ingest_and_collect_alerts(snapshot_row(6, "18:00:00")) == []


def test_closing_stock_quarantines_rows_beyond_allowed_lateness(output, deliver):
    job = ClosingStock(output)
    deliver(job, stock_snapshots=[snapshot_row(100, loaded="2024-01-13 06:12:01")])
    deliver(
        job,
        stock_snapshots=[
            snapshot_row(7, loaded="2024-01-13 06:12:00"),
            snapshot_row(9, "08:00:00"),
        ],
    )
    assert collect_rows(job.table.read()) == [(DAY, "ЦС", 1, 7, 2)]
    assert collect_rows(job.late_rows.read(), "ddate", "amount") == [(DAY, 100)]


def test_latest_price_file_per_day_is_loaded_and_recorded(
    spark, data_dir, output, deliver
):
    earlier_day = date(2024, 1, 1)
    write_tables(data_dir, price_history=[price_row(1, day=earlier_day), price_row(2)])
    job = StreamingPrices(output, Sources.from_folder(spark, str(data_dir)))
    newer_rows = price_feed_rows(2, ("A", 0, 8), ("B", 0, 9), ("C", 0, None))
    deliver(
        job,
        price_files=[(2, "newer.xlsx", f"{DAY} 12:00:00")],
        price_feed=newer_rows[:1],
    )
    older_rows = price_feed_rows(1, ("A", 0, 5))
    deliver(
        job, price_files=[(1, "older.xlsx", f"{DAY} 11:00:00")], price_feed=older_rows
    )
    deliver(job, price_feed=newer_rows[1:])
    stored = collect_rows(job.table.read(), "ddate", "price_buy_nonds")
    assert stored == [(earlier_day, 1), (DAY, 8), (DAY, 9)]
    assert collect_rows(job.loaded_files.read(), "file_name", "rows_loaded") == [
        ("newer.xlsx", 2)
    ]


def test_stream_reads_date_partitioned_sources(data_dir, output, sources_of, deliver):
    job = PurchaseFlags(output)
    for day in (DAY, NEXT_DAY):
        daily_sources = sources_of(
            buffer_targets=[target_row(30, day=day)],
            purchase_lists=[purchase_row(day=day)],
        )
        for name in job.inputs:
            daily_sources.table(name).write.parquet(
                f"{data_dir}/{name}.parquet", "append", "ddate"
            )
        deliver(job)
    assert collect_rows(job.table.read(), "ddate", "line_count") == [
        (DAY, 1),
        (NEXT_DAY, 1),
    ]


def test_running_stream_processes_new_files(data_dir, output):
    add_file(data_dir, "stock_snapshots", [snapshot_row(5, day=NEXT_DAY)])
    job = CurrentStock(output)
    query = job.start(
        str(data_dir), every="100 milliseconds", options={"maxFilesPerTrigger": "1"}
    )
    try:
        query.processAllAvailable()
        add_file(data_dir, "stock_snapshots", [snapshot_row(99, loaded="2025-01-01")])
        add_file(
            data_dir,
            "stock_snapshots",
            [snapshot_row(3, day=NEXT_DAY), snapshot_row(None, day=NEXT_DAY)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(job.table.read(), "lot_rows", "available") == [(3, 8)]
