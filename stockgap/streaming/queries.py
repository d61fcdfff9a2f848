"""Queries that run a streaming job over a folder of source tables and return its stored result.

When rerun with the same ``output_dir``, a job reads only the files that arrived since its last run.
Without an ``output_dir``, it starts from the beginning in a new scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from stockgap.folders import output_location
from stockgap.functions.numbers import cast_decimals_to_double
from stockgap.plans.mart import to_dashboard_view
from stockgap.sources.tables import Sources
from stockgap.streaming.alerts import ShortageAlerts
from stockgap.streaming.mart import StreamingMart
from stockgap.streaming.prices import StreamingPrices
from stockgap.streaming.purchases import PurchaseFlags
from stockgap.streaming.runner import StreamJob
from stockgap.streaming.stock import ClosingStock, CurrentStock


def price_landing_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the price history, with each landed file overwriting its arrival date's prices."""
    job = StreamingPrices(
        output_location(spark, output_dir), Sources.from_folder(spark, data_dir)
    )
    return _run_to_completion(job, data_dir)


def mart_update_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the mart, updated from streaming stock, target and purchase rows of any date."""
    job = StreamingMart(
        output_location(spark, output_dir), Sources.from_folder(spark, data_dir)
    )
    return to_dashboard_view(_run_to_completion(job, data_dir))


def stock_close_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return daily regional closing stock from streaming snapshots, excluding late rows."""
    return _run_to_completion(
        ClosingStock(output_location(spark, output_dir)), data_dir
    )


def current_stock_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest stock per code and location, regardless of snapshot arrival order."""
    return _run_to_completion(
        CurrentStock(output_location(spark, output_dir)), data_dir
    )


def shortage_alert_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return alerts for new shortages, excluding those retracted by later data."""
    job = ShortageAlerts(
        output_location(spark, output_dir), Sources.from_folder(spark, data_dir)
    )
    return _run_to_completion(job, data_dir)


def purchase_flag_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return planned codes with line counts and flags from the target and purchase list streams."""
    return _run_to_completion(
        PurchaseFlags(output_location(spark, output_dir)), data_dir
    )


def _run_to_completion(job: StreamJob, data_dir: str) -> DataFrame:
    job.start(data_dir).awaitTermination()
    return cast_decimals_to_double(job.table.read())
