"""Purchase prices: price sheet cleaning and as-of price lookups."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, greatest, lit

from stockgap.functions.numbers import zero_if_null
from stockgap.operators.asof import read_timelines, to_timelines
from stockgap.operators.joins import skew_aware_join
from stockgap.operators.pick import max_row_per_key
from stockgap.plans.catalog import private_label_items

PRICE_COLUMNS = ("price_buy_snds", "price_buy_nonds")

# Sort order for deduplicating an item's prices: the greatest row takes precedence.
PRICE_PRECEDENCE = ("ddate", "load_date", *PRICE_COLUMNS)


def is_valid_price_row() -> Column:
    """Return whether a price sheet row has both an item code and a net price."""
    return col("item_code").isNotNull() & col("price_no_vat").isNotNull()


def clean_prices(price_sheet: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Drop invalid rows, rename columns to match the price history and fill null gross prices with 0."""
    return price_sheet.where(is_valid_price_row()).select(
        *extra_columns,
        col("item_code").alias("i_code"),
        zero_if_null("price_with_vat").alias("price_buy_snds"),
        col("price_no_vat").alias("price_buy_nonds"),
    )


def to_price_history(price_sheet: DataFrame, load_time_column: str) -> DataFrame:
    """Convert a price sheet to cleaned price history rows, timestamped from ``load_time_column``."""
    load_ts = col(load_time_column)
    return clean_prices(
        price_sheet, load_ts.alias("load_date"), load_ts.cast("date").alias("ddate")
    )


def latest_prices(price_history: DataFrame) -> DataFrame:
    """Return the latest price for each item."""
    return max_row_per_key(price_history, ["i_code"], PRICE_PRECEDENCE)


def daily_prices(
    price_history: DataFrame, days: Collection[date] | None = None
) -> DataFrame:
    """Deduplicate to one price per item and effective date (``price_date``).

    If ``days`` is given, earlier loads are reduced to the latest one per item before the shuffle,
    so an incremental refresh does not carry years of prices through its joins.
    """
    period = col("ddate")
    if days:
        price_history = price_history.where(col("ddate") <= max(days))
        period = greatest(period, lit(min(days)))
    deduplicated = max_row_per_key(
        price_history, ["i_code", period.alias("period")], PRICE_PRECEDENCE
    )
    return deduplicated.select(
        "i_code", col("ddate").alias("price_date"), *PRICE_COLUMNS
    )


def join_priced_items(df: DataFrame, items: DataFrame, prices: DataFrame) -> DataFrame:
    """Join ``df`` to ``items`` by code and add each item's price as of the row's ``ddate``.

    ``prices`` comes from ``daily_prices``; items with no price yet get nulls. Prices are joined to
    the items first, so the much larger ``df`` goes through one join instead of two.
    """
    priced_items = _join_price_timelines(items, prices)
    return read_timelines(
        skew_aware_join(df, priced_items, ["similars_code"], "inner"), "ddate"
    )


def with_net_price(
    df: DataFrame,
    dictionary: DataFrame,
    price_history: DataFrame,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Add ``net_price``, the highest as-of net price among a code's items.

    The price is precomputed for each change date, so ``df`` goes through one join with no fan-out.
    Rows for codes that are not private label are dropped. Pass the ``days`` covered by ``df`` to
    skip prices that were effective only before or after them.
    """
    return join_net_price(df, net_price_timelines(dictionary, price_history, days))


def net_price_timelines(
    dictionary: DataFrame,
    price_history: DataFrame,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Build a ``net_price`` timeline per private-label code, valid for ``days`` (default: all)."""
    keys = ["similars_code"]
    items = _join_price_timelines(
        private_label_items(dictionary), daily_prices(price_history, days)
    )
    change_dates = items.select(
        *keys, explode_outer("_since").alias("change_date")
    ).distinct()
    max_prices = (
        read_timelines(
            skew_aware_join(items, change_dates, keys, "inner"), "change_date"
        )
        .groupBy(*keys, "change_date")
        .agg(F.max("price_buy_nonds").alias("net_price"))
    )
    return to_timelines(max_prices, keys, "change_date")


def join_net_price(df: DataFrame, timelines: DataFrame) -> DataFrame:
    """Inner join ``df`` to ``net_price_timelines`` output and add ``net_price`` as of ``ddate``."""
    joined = skew_aware_join(df, timelines, ["similars_code"], "inner")
    return read_timelines(joined, "ddate").drop("change_date")


def _join_price_timelines(items: DataFrame, prices: DataFrame) -> DataFrame:
    return skew_aware_join(
        items, to_timelines(prices, ["i_code"], "price_date"), ["i_code"]
    )


def fill_missing_prices(df: DataFrame) -> DataFrame:
    """Replace nulls in both price columns with 0, following the mart's convention."""
    return df.withColumns({name: zero_if_null(name) for name in PRICE_COLUMNS})
