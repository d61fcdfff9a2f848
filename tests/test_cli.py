"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from stockgap.cli import STREAMS, main
from stockgap.registry import QUERIES
from tests.compare import collect_rows
from tests.tables import (
    DAY,
    entry,
    snapshot_row,
    product,
    price_feed_rows,
    target_row,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path, output):
    """Provide a CLI runner that uses minimal sources and an empty warehouse and returns the exit code."""
    data_dir = write_tables(
        tmp_path / "tables",
        stock_snapshots=[snapshot_row(20, loaded="2024-02-01")],
        buffer_targets=[target_row(30)],
        product_dictionary=[entry()],
        product_master=[product()],
        price_files=[(1, "p.xlsx", "2024-01-09"), (2, "empty.xlsx", "2024-01-20")],
        price_feed=price_feed_rows(1, ("A", 6, 5)),
    )

    def run_command(command, *args):
        warehouse_args = (
            [] if command in ("query", "stream") else ["--warehouse", output.path]
        )
        return main([command, "--sources", data_dir, *warehouse_args, *args])

    return run_command


def test_daily_runs_populate_warehouse_and_exit_nonzero_on_failure(run, warehouse):
    exit_codes = [
        run("daily", "--run-time", f"2024-01-{day} 06:12") for day in (10, 11, 21)
    ]
    assert exit_codes == [0, 0, 1]
    assert collect_rows(
        warehouse.mart.read(), "ddate", "amount", "price_buy_nonds"
    ) == [(DAY, 20, 5)]


def test_daily_run_can_ingest_sources_and_publish_digest(run, warehouse):
    assert run("daily", "--run-time", "2024-01-11 06:12", "--filed", "--digest") == 0
    assert collect_rows(warehouse.digests.read(), "ddate", "short_count") == [(DAY, 1)]
    assert run("file-sources") == run("refresh", "2024-01-11", "--filed") == 0
    assert collect_rows(warehouse.mart.read(), "amount") == [(20,)]


def test_rebuild_refresh_and_reload(run, warehouse):
    steps = [
        (["rebuild", "--as-published"], (0, 0)),
        (["reload-prices", "--run-time", "2024-01-09 06:12"], (0, 5)),
        (["refresh", "2024-01-15", "--lookback", "5"], (20, 5)),
        (["rebuild", "--rules", "legacy"], (0, 5)),
    ]
    for args, expected in steps:
        assert run(*args) == 0
        assert collect_rows(warehouse.mart.read(), "amount", "price_buy_nonds") == [
            expected
        ]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_processes_available_files_and_commits_checkpoint(run, output, name):
    rate_limit_args = ["--option", "maxBytesPerTrigger=1000000"]
    assert run("stream", name, "--output", output.path, *rate_limit_args) == 0
    assert (output / "progress" / "commits").names() == ["0"]


def test_query_accepts_parameters_and_saves_result(spark, run, tmp_path):
    result_path = str(tmp_path / "saved")
    assert (
        run(
            "query",
            "price_file_diff",
            "--set",
            "run_time=2024-01-10",
            "--save",
            result_path,
        )
        == 0
    )
    assert collect_rows(spark.read.parquet(result_path)) == [("A", None, 5, "new")]


def test_query_rejects_unknown_parameter(run, capsys):
    with pytest.raises(SystemExit):
        run("query", "price_file_diff", "--set", "day=2024-01-10")
    assert "run_time" in capsys.readouterr().err


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()
