"""Query wrappers that run a batch job on a directory of source tables and return its result.

Without an ``output_dir``, a job writes to a new scratch directory, making the call a dry run.
The default dates fall within the date range of the sample tables.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockgap.folders import output_location
from stockgap.functions.days import TimestampLike, date_range, window_days
from stockgap.functions.numbers import cast_decimals_to_double
from stockgap.jobs import mart_refresh, price_archive, price_tables
from stockgap.jobs.daily import filter_sources_by_days, run_day
from stockgap.jobs.digest import publish_digest
from stockgap.jobs.price_load import load_prices
from stockgap.plans.mart import to_dashboard_view
from stockgap.plans.prices import net_price_timelines
from stockgap.rules import DEFAULT_RULES
from stockgap.session import checkpoint
from stockgap.sinks.warehouse import Warehouse
from stockgap.sources.landing import TableLanding
from stockgap.sources.tables import Sources


def daily_run(
    spark: SparkSession,
    data_dir: str,
    run_time: TimestampLike = "2024-03-01 06:12:00",
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily job: load the latest price file, if any, then refresh and return the mart."""
    sources, warehouse = _open(spark, data_dir, output_dir)
    run_day(sources, TableLanding(sources), warehouse, run_time)
    return to_dashboard_view(warehouse.mart.read())


def daily_run_sequence(
    spark: SparkSession,
    data_dir: str,
    first_day: TimestampLike = "2024-02-26",
    last_day: TimestampLike = "2024-03-01",
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily job on consecutive days, continuing past failed runs, and return the mart."""
    sources, warehouse = _open(spark, data_dir, output_dir)
    for run_time in _scheduled_runs(first_day, last_day):
        run_day(sources, TableLanding(sources), warehouse, run_time)
    return to_dashboard_view(warehouse.mart.read())


def daily_run_reports(
    spark: SparkSession,
    data_dir: str,
    first_day: TimestampLike = "2024-02-26",
    last_day: TimestampLike = "2024-03-01",
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily job on consecutive days and return shortage digests at the loaded prices."""
    sources, warehouse = _open(spark, data_dir, output_dir)
    run_times = _scheduled_runs(first_day, last_day)
    days = window_days(run_times, DEFAULT_RULES.lookback_days)
    # Runs never modify the source rows or source prices, so materialize them once for all runs.
    filtered_sources = filter_sources_by_days(sources, days)
    first_prices = checkpoint(
        net_price_timelines(sources.product_dictionary, sources.price_history, days)
    )
    for run_time in run_times:
        run = run_day(filtered_sources, TableLanding(sources), warehouse, run_time)
        publish_digest(filtered_sources, warehouse, run, first_prices=first_prices)
    return warehouse.digests.read()


def price_load(
    spark: SparkSession,
    data_dir: str,
    run_time: TimestampLike = "2024-03-01 06:12:00",
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the run day's prices with the latest pending file and return the price history."""
    sources, warehouse = _open(spark, data_dir, output_dir)
    warehouse.adopt_prices(sources)
    load_prices(TableLanding(sources), warehouse, [run_time])
    return cast_decimals_to_double(warehouse.prices.read())


def price_load_run_log(
    spark: SparkSession,
    data_dir: str,
    first_day: TimestampLike = "2024-02-01",
    last_day: TimestampLike = "2024-03-04",
    output_dir: str | None = None,
) -> DataFrame:
    """Process the landing zone, one file per daily run, and return the run log."""
    sources, warehouse = _open(spark, data_dir, output_dir)
    warehouse.adopt_prices(sources)
    load_prices(TableLanding(sources), warehouse, _scheduled_runs(first_day, last_day))
    return warehouse.load_log.runs().select(
        col("run_time").cast("date").alias("run_date"),
        "outcome",
        "file_id",
        "rows_loaded",
        "archive_name",
    )


def shortage_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the out-of-stock mart for all days."""
    sources, warehouse = _open(spark, data_dir, output_dir)
    mart_refresh.rebuild(warehouse.with_stored_prices(sources), warehouse.mart)
    return to_dashboard_view(warehouse.mart.read())


def mart_as_published(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the mart with each day as of its last daily refresh."""
    sources, warehouse = _open(spark, data_dir, output_dir)
    mart_refresh.rebuild_as_published(
        warehouse.with_stored_prices(sources), warehouse.mart
    )
    return to_dashboard_view(warehouse.mart.read())


def price_feed_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the price rows of all landing files into clean and quarantined rows; return both."""
    feed = Sources.from_folder(spark, data_dir).price_feed
    clean, quarantine = price_tables.validate_feed(
        feed, output_location(spark, output_dir)
    )
    return cast_decimals_to_double(clean.read().unionByName(quarantine.read()))


def price_current_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all pending files and return each item's current price."""
    sources = Sources.from_folder(spark, data_dir)
    output = output_location(spark, output_dir)
    return cast_decimals_to_double(
        price_tables.upsert_current_prices(sources, output).read()
    )


def price_workbook_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each Excel price list can be loaded and how many of its rows are valid."""
    return price_archive.check_workbooks(
        Sources.from_folder(spark, data_dir).price_workbooks
    )


def price_workbook_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cleaned, typed price rows of all Excel price lists."""
    workbooks = Sources.from_folder(spark, data_dir).price_workbooks
    return price_archive.import_workbooks(workbooks, output_location(spark, output_dir))


def price_archive_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the price history from the archived workbooks and return it."""
    workbooks = Sources.from_folder(spark, data_dir).price_workbooks
    return price_archive.rebuild_history(
        workbooks, output_location(spark, output_dir)
    ).read()


def _open(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Sources, Warehouse]:
    return Sources.from_folder(spark, data_dir), Warehouse.at(
        output_location(spark, output_dir)
    )


def _scheduled_runs(
    first_day: TimestampLike, last_day: TimestampLike
) -> list[datetime]:
    days = date_range(first_day, last_day)
    return [datetime.combine(day, DEFAULT_RULES.refresh_time) for day in days]
