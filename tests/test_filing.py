"""Tests for exactly-once ingestion into date partitions and partition pruning on refresh."""

import os
from pathlib import Path

import pytest

from stockgap.jobs.mart_refresh import refresh
from stockgap.plans.mart import build_mart
from stockgap.sinks.filed import IncrementalTable
from stockgap.sources.tables import Sources
from tests.compare import collect_rows
from tests.files import Stop, list_data_files, rewritten_partitions
from tests.tables import (
    add_file,
    entry,
    january,
    snapshot_row,
    product,
    target_row,
    write_tables,
)


def test_refresh_reads_only_lookback_partitions_and_includes_late_rows(
    spark, tmp_path, warehouse
):
    days = [january(n) for n in range(1, 10)]
    data_dir = write_tables(
        tmp_path / "tables",
        stock_snapshots=[
            *(snapshot_row(1, day=d) for d in days),
            snapshot_row(5, day=days[4], loaded="2025-01-01"),
        ],
        buffer_targets=[target_row(30, day=day) for day in days],
        product_dictionary=[entry()],
        product_master=[product()],
    )
    warehouse.file_sources(data_dir)
    window = days[3:6]
    sources = warehouse.with_filed_days(Sources.from_folder(spark, data_dir), window)
    input_files = [Path(name) for name in build_mart(sources, window).inputFiles()]
    stock_partitions = [
        path.parts[-3] for path in input_files if "stock_snapshots" in str(path)
    ]
    assert sorted(stock_partitions) == [f"ddate={day}" for day in window]
    refresh(sources, warehouse.mart, days[6])
    mart_rows = collect_rows(warehouse.mart.read(), "ddate", "amount")
    assert mart_rows == list(zip(window, [1, 6, 1], strict=True))


def test_ingestion_appends_only_new_rows_and_recovers_from_crash(
    tmp_path, output, monkeypatch
):
    table = IncrementalTable(output, "stock_snapshots")
    source_dir = tmp_path / "stock_snapshots.parquet"
    add_file(
        tmp_path,
        "stock_snapshots",
        [snapshot_row(1, day=january(1)), snapshot_row(None, day=january(2))],
    )
    table.file(str(source_dir), "2024-01-02 18:00:00")
    files_before = list_data_files(output)

    # Fully ingested files are never read again, so corrupting one must not affect later runs.
    [ingested_file] = source_dir.iterdir()
    original_stat = ingested_file.stat()
    ingested_file.write_bytes(b"x" * original_stat.st_size)
    os.utime(ingested_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    late_row = snapshot_row(2, day=january(1), loaded="2024-01-03")
    new_rows = [
        late_row,
        late_row,
        snapshot_row(3, day=january(3)),
        snapshot_row(4, day=january(9)),
    ]
    add_file(tmp_path, "stock_snapshots", new_rows)

    def crash_after_partial_write(rows, original_write=table.write):
        original_write(rows.where("amount = 2"))
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(table, "write", crash_after_partial_write)
        table.file(str(source_dir), "2024-01-05")
    assert table.read().count() == 2
    for cutoff in (None, None, "2024-01-05"):
        table.file(str(source_dir), cutoff)
    ingested_rows = collect_rows(table.read(), "run_no", "amount")
    assert ingested_rows == [(1, 1), (1, None), (2, 2), (2, 2), (2, 3), (3, 4)]
    assert rewritten_partitions(output, files_before) == [
        "2024-01-01/2",
        "2024-01-03/2",
        "2024-01-09/3",
    ]
