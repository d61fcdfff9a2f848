"""Predict when buyers will flag a code as out of stock, based on their historical flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, lit, when

from stockgap.functions.days import TimestampLike, as_date, value_at_day_offset
from stockgap.functions.numbers import safe_divide
from stockgap.models.logistic import (
    feature_array,
    fit_logistic_regression,
    piecewise_linear_features,
)
from stockgap.plans.positions import fill, is_flagged, is_planned
from stockgap.plans.purchases import (
    CODE_DAY_KEYS,
    join_lists,
    aggregate_daily_purchases,
)
from stockgap.rules import CENTRAL, SOUTH
from stockgap.session import checkpoint

FILL_KNOTS = (-0.01, 0.0, 0.1, 0.25, 0.35, 0.5, 1.0)


def predict_flag_probabilities(
    balance: DataFrame, purchase_lists: DataFrame, predict_from: TimestampLike
) -> DataFrame:
    """Predict the probability of a buyer flag per planned code and day, from ``predict_from`` on.

    Features are derived from stock on the current and previous day, never from the purchase lists,
    so unreviewed codes are scored the same way as reviewed ones. ``buyer_flag`` is the actual label.
    """
    is_shortage = is_flagged()
    region = col("region")
    daily_code_stats = (
        balance.where(is_planned())
        .groupBy(*CODE_DAY_KEYS)
        .agg(
            F.min(fill()).alias("lowest"),
            coalesce(F.min(when(col("reported"), fill())), lit(1)).alias(
                "lowest_reported"
            ),
            safe_divide(F.sum("amount"), F.sum("buffer")).alias("overall"),
            bool_or(is_shortage & (region == CENTRAL)).alias("short_central"),
            bool_or(is_shortage & (region == SOUTH)).alias("short_south"),
            bool_and("reported").alias("reported"),
        )
        .transform(join_lists, aggregate_daily_purchases(purchase_lists))
        .withColumn(
            "yesterday",
            coalesce(value_at_day_offset("lowest", ["similars_code"], -1), "lowest"),
        )
    )
    fill_columns = ("lowest", "lowest_reported", "overall", "yesterday")
    features = [
        *[
            feature
            for name in fill_columns
            for feature in piecewise_linear_features(col(name), FILL_KNOTS)
        ],
        *[col(name) for name in ("short_central", "short_south", "reported")],
    ]
    examples = checkpoint(
        daily_code_stats.select(
            *CODE_DAY_KEYS, "buyer_flag", feature_array(features).alias("features")
        )
    )
    is_training = col("ddate") < as_date(predict_from)
    probability = fit_logistic_regression(
        examples.where(is_training).withColumnRenamed("buyer_flag", "label")
    )
    return examples.where(~is_training).select(
        *CODE_DAY_KEYS, "buyer_flag", probability.alias("flag_chance")
    )
