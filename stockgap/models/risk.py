"""Next-day shortage risk model for in-stock positions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, date_add, expm1, log1p, weekday

from stockgap.functions.days import (
    ONE_DAY,
    TimestampLike,
    as_date,
    value_at_day_offset,
    trailing_days_window,
)
from stockgap.functions.numbers import zero_if_null
from stockgap.models.logistic import (
    feature_array,
    fit_logistic_regression,
    piecewise_linear_features,
)
from stockgap.plans.positions import fill, is_flagged, is_planned
from stockgap.plans.stock import POSITION_KEYS, SERIES_KEYS
from stockgap.rules import DEFAULT_RULES, ShortageRules
from stockgap.session import checkpoint

RECENT_DAYS = 28
FILL_KNOTS = (0.0, 0.4, 0.5, 0.7, 1.0, 2.0)
SLACK_KNOTS = (0.0, 0.5, 1.0, 1.5, 2.0, 3.0, 6.0)
SATURDAY, SUNDAY = 5, 6

# Added to the typical outflow to avoid division by zero for items with no recent outflow.
MIN_OUTFLOW = 0.05


def shortage_risk(
    balance_df: DataFrame,
    predict_from: TimestampLike,
    rules: ShortageRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the next-day shortage ``risk`` for in-stock positions on or after ``predict_from``.

    The main feature is slack: the days of supply above the shortage threshold at typical outflow.
    To avoid leakage, features use no future data and training excludes outcomes on or after
    ``predict_from``.
    """
    trailing_window = trailing_days_window(SERIES_KEYS, RECENT_DAYS)
    history_df = balance_df.where(is_planned()).withColumns(
        {
            "fill": fill(),
            # Average in log space so that one mistyped snapshot cannot dominate.
            "usual_outflow": expm1(avg(log1p("outflow")).over(trailing_window)),
            "short_share": avg("no_product").over(trailing_window),
            "silent_share": avg((~col("reported")).cast("int")).over(trailing_window),
            "short_yesterday": value_at_day_offset("no_product", SERIES_KEYS, -1),
            "label": value_at_day_offset("no_product", SERIES_KEYS, 1),
        }
    )
    stock_above_threshold = (col("fill") - 1 / rules.shortage_divisor) * col("buffer")
    next_day_of_week = weekday(date_add("ddate", 1))
    features = [
        *piecewise_linear_features(col("fill"), FILL_KNOTS),
        *piecewise_linear_features(
            stock_above_threshold / (zero_if_null("usual_outflow") + MIN_OUTFLOW),
            SLACK_KNOTS,
        ),
        *[col(name) for name in ("short_share", "silent_share", "short_yesterday")],
        log1p("usual_outflow"),
        next_day_of_week == SATURDAY,
        next_day_of_week == SUNDAY,
    ]
    in_stock_df = history_df.where(~is_flagged()).withColumn(
        "features", feature_array(features)
    )
    features_df = checkpoint(in_stock_df.select(*POSITION_KEYS, "label", "features"))
    start_date = as_date(predict_from)
    risk = fit_logistic_regression(
        features_df.where(col("ddate") < start_date - ONE_DAY)
    )
    return features_df.where(col("ddate") >= start_date).select(
        *POSITION_KEYS, risk.alias("risk")
    )
