"""Detect data entry errors in purchase prices before they affect the mart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from stockgap.functions.numbers import rounded_quotient
from stockgap.operators.joins import skew_aware_join
from stockgap.operators.pick import mode_per_key
from stockgap.operators.running import exact_median
from stockgap.schemas import PRICE_HISTORY_SCHEMA


def find_price_outliers(
    prices_df: DataFrame, factor: int = 3, min_rows: int = 5
) -> DataFrame:
    """Find net prices that are non-positive or over ``factor`` times above or below the median.

    Medians are computed per item and require at least ``min_rows`` positive prices.
    """
    net = col("price_buy_nonds")
    median = col("median_net")
    medians_df = (
        exact_median(prices_df.where(net > 0), ["i_code"], "price_buy_nonds")
        .where(col("rows") >= min_rows)
        .select("i_code", col("median").alias("median_net"))
    )
    reason = (
        when(net <= 0, "not_positive")
        .when(net > median * factor, "too_high")
        .when(net * factor < median, "too_low")
    )
    return (
        skew_aware_join(prices_df, medians_df, ["i_code"])
        .select("load_date", "ddate", "i_code", net, median, reason.alias("reason"))
        .where(col("reason").isNotNull())
    )


def find_vat_anomalies(prices_df: DataFrame) -> DataFrame:
    """Find rows whose gross price is missing or implies a VAT rate other than the item's mode."""
    net = col("price_buy_nonds")
    gross = col("price_buy_snds")
    rate = col("vat_percent")
    rates_df = prices_df.where(net > 0).select(
        *PRICE_HISTORY_SCHEMA.names,
        when(gross > 0, rounded_quotient((gross - net) * 100, net)).alias(
            "vat_percent"
        ),
    )
    modes_df = mode_per_key(rates_df, ["i_code"], "vat_percent").toDF(
        "i_code", "usual_percent"
    )
    return skew_aware_join(rates_df, modes_df, ["i_code"]).where(
        rate.isNull() | (rate != col("usual_percent"))
    )
