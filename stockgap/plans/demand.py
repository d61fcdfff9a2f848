"""Demand: target stock levels per region."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, datediff, inline, lit, struct

from stockgap.functions.labels import management_label, planning_kind
from stockgap.plans.catalog import private_label_items
from stockgap.plans.prices import daily_prices, join_priced_items, fill_missing_prices
from stockgap.rules import CENTRAL, SOUTH

TARGET_COLUMNS = {CENTRAL: "buffer_cfo", SOUTH: "buffer_ufo"}


def unpivot_regional_targets(targets: DataFrame) -> DataFrame:
    """Unpivot targets to one row per region with a positive target, and add planning labels.

    The two target columns become ``region`` and ``buffer``; other columns are preserved.
    """
    id_columns = [
        name for name in targets.columns if name not in TARGET_COLUMNS.values()
    ]
    region_structs = [
        struct(lit(region).alias("region"), col(column).alias("buffer"))
        for region, column in TARGET_COLUMNS.items()
    ]
    # Use ``inline`` because ``unpivot`` would discard Spark's partitioning information.
    return (
        targets.select(*id_columns, inline(array(*region_structs)))
        .where(col("buffer") > 0)
        .withColumns(
            {
                "management": management_label(col("region"), col("buf_sign")),
                "sign_db": planning_kind(col("buf_sign")),
                "replenishment": lit(1),
            }
        )
    )


def item_demand(targets: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row per regional target and private-label item of its code."""
    return (
        unpivot_regional_targets(targets)
        .join(private_label_items(dictionary), "similars_code")
        .select(
            "ddate",
            "region",
            "management",
            "similars_code",
            "i_code",
            "replenishment",
            "buffer",
            "sign_db",
        )
    )


def priced_demand(
    targets: DataFrame, dictionary: DataFrame, price_history: DataFrame
) -> DataFrame:
    """Return the ``item_demand`` rows with the as-of price, its effective date and its age."""
    priced = join_priced_items(
        unpivot_regional_targets(targets),
        private_label_items(dictionary),
        daily_prices(price_history),
    )
    return fill_missing_prices(priced).select(
        "ddate",
        "management",
        "similars_code",
        "i_code",
        "buffer",
        "price_buy_nonds",
        "price_buy_snds",
        "price_date",
        datediff("ddate", "price_date").alias("price_age_days"),
    )
