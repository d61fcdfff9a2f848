"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stockgap.folders import Location
from stockgap.session import build_session
from stockgap.sinks.warehouse import Warehouse
from stockgap.sources.tables import Sources
from tests.tables import generate_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """A local session, in a time zone far from UTC so that any dependence on it shows."""
    # The JVM must be able to list Cyrillic file names.
    os.environ["LC_ALL"] = "C.UTF-8"
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Change session settings for one test."""
    previous = {}

    def change(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            previous.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield change
    for name, value in previous.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """The sample tables at a size that every branch and model has rows for."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small random tables that are dense in nulls, ties, repeats and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """All source tables, without a row."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def sources_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Sources]:
    """Build sources from rows given by table name; the other tables are empty."""
    return lambda **tables: Sources.from_folder(
        spark, write_tables(tmp_path_factory.mktemp("sources"), **tables)
    )


@pytest.fixture
def output(spark: SparkSession, tmp_path: Path) -> Location:
    """A new folder for a job's tables."""
    return Location(spark, str(tmp_path / "output"))


@pytest.fixture
def warehouse(output: Location) -> Warehouse:
    """An empty warehouse."""
    return Warehouse.at(output)


@pytest.fixture
def small_tasks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Let a task hold so few rows that test data needs more tasks than the session has."""
    for name in ("USUAL_TASK_ROWS", "LARGE_TASK_ROWS"):
        monkeypatch.setattr(f"stockgap.operators.slices.{name}", 50)
