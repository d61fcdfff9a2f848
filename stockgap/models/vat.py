"""Gross price imputation from net prices, for rows that were zero-filled during ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from stockgap.functions.days import TimestampLike, as_date
from stockgap.functions.numbers import safe_divide
from stockgap.operators.joins import skew_aware_join
from stockgap.operators.pick import mode_per_key
from stockgap.schemas import PRICE_HISTORY_SCHEMA
from stockgap.session import checkpoint


def estimate_gross(
    price_history_df: DataFrame,
    product_master_df: DataFrame,
    predict_from: TimestampLike,
) -> DataFrame:
    """Compute ``gross_estimate`` for rows on or after ``predict_from`` with a positive net price.

    VAT has a few fixed rates, so each item uses the mode of its historical gross-to-net factor.
    New items fall back to the mode across their manufacturer's items, then across all items.
    """
    net_price = col("price_buy_nonds")
    gross_price = col("price_buy_snds")
    is_historical = col("ddate") < as_date(predict_from)
    factors_df = price_history_df.withColumn(
        "factor", F.round(safe_divide(gross_price, net_price), 2)
    )
    train_df = factors_df.where(is_historical & (net_price > 0) & (col("factor") > 0))
    item_factors_df = checkpoint(mode_per_key(train_df, ["i_code"], "factor"))

    manufacturers_df = mode_per_key(product_master_df, ["i_code"], "concerns")
    manufacturer_factors_df = mode_per_key(
        item_factors_df.join(manufacturers_df, "i_code"), ["concerns"], "factor"
    )
    fallback_df = skew_aware_join(
        manufacturers_df,
        manufacturer_factors_df.toDF("concerns", "maker_factor"),
        ["concerns"],
        "inner",
    )
    factor_lookup_df = item_factors_df.join(fallback_df, "i_code", "full")
    global_factor = mode_per_key(item_factors_df, [], "factor").scalar()

    factor = coalesce("factor", "maker_factor", global_factor, lit(1))
    joined_df = skew_aware_join(
        price_history_df.where(~is_historical & (net_price > 0)),
        factor_lookup_df,
        ["i_code"],
    )
    return joined_df.select(
        *PRICE_HISTORY_SCHEMA.names, (net_price * factor).alias("gross_estimate")
    )
