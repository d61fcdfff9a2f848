"""Query entry points that run the models on a directory of source tables.

The default dates fall within the date range of the sample tables.
"""

from pyspark.sql import DataFrame, SparkSession

from stockgap.functions.days import TimestampLike
from stockgap.functions.numbers import cast_decimals_to_double
from stockgap.models import anomalies, buyers, outflow, risk, segments, targets, vat
from stockgap.plans.positions import build_daily_balance, build_positions
from stockgap.plans.stock import daily_flows, daily_stock_by_location
from stockgap.sinks.warehouse import resolve_sources
from stockgap.sources.tables import Sources


def shortage_risk_model(
    spark: SparkSession, data_dir: str, predict_from: TimestampLike = "2024-02-19"
) -> DataFrame:
    """Predict the probability of a next-day shortage for each in-stock position."""
    return risk.shortage_risk(
        build_daily_balance(Sources.from_folder(spark, data_dir)), predict_from
    )


def buyer_flag_model(
    spark: SparkSession, data_dir: str, predict_from: TimestampLike = "2024-02-19"
) -> DataFrame:
    """Predict the probability that a buyer would flag a code as out of stock, reviewed or not."""
    sources = Sources.from_folder(spark, data_dir)
    return buyers.predict_flag_probabilities(
        build_daily_balance(sources), sources.purchase_lists, predict_from
    )


def outflow_forecast(
    spark: SparkSession, data_dir: str, predict_from: TimestampLike = "2024-02-26"
) -> DataFrame:
    """Forecast one week of daily outflow per code and region, as a basis for stock targets."""
    location_stock_df = daily_stock_by_location(
        Sources.from_folder(spark, data_dir).stock_snapshots
    )
    return outflow.forecast_outflow(daily_flows(location_stock_df), predict_from)


def gross_price_imputation(
    spark: SparkSession,
    data_dir: str,
    predict_from: TimestampLike = "2024-02-01",
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Estimate gross prices from net prices, to impute missing values stored as zero."""
    sources = resolve_sources(spark, data_dir, warehouse_dir)
    estimates_df = vat.estimate_gross(
        sources.price_history, sources.product_master, predict_from
    )
    return cast_decimals_to_double(estimates_df)


def stock_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster codes into four segments by stock behaviour relative to target."""
    profiles_df = segments.behaviour_profiles(
        build_positions(Sources.from_folder(spark, data_dir))
    )
    return segments.segment_profiles(profiles_df)


def stock_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per snapshot, code and location to detect recording errors."""
    return anomalies.score_snapshots(
        Sources.from_folder(spark, data_dir).stock_snapshots
    )


def buffer_recommendation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recommend stock targets from estimated outflow and lead times, with their capital impact."""
    return targets.recommend_targets(resolve_sources(spark, data_dir, warehouse_dir))
