"""Positions: the deduplicated mart, with one row per day, region and private-label code.

Targets and stock are unioned and aggregated rather than joined. This takes one shuffle, with
map-side aggregation of both inputs. The result has at most two rows per code and day, so per-code
windows are bounded by the date range regardless of skew in the sources.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stockgap.functions.labels import is_short
from stockgap.functions.numbers import safe_divide, sum_or_zero
from stockgap.plans.catalog import private_label_codes
from stockgap.plans.demand import unpivot_regional_targets
from stockgap.plans.prices import join_net_price, with_net_price
from stockgap.plans.stock import POSITION_KEYS, flow_measures, daily_stock_by_location
from stockgap.rules import DEFAULT_RULES, ShortageRules
from stockgap.sources.tables import Sources


def is_planned() -> Column:
    """Return whether a day, region and code has a positive target, which makes it a position."""
    return col("buffer").isNotNull()


def is_flagged() -> Column:
    """Return whether a position or mart row is flagged as a shortage."""
    return col("no_product") == 1


def shortfall() -> Column:
    """Return the target quantity minus the stock."""
    return col("buffer") - col("amount")


def fill() -> Column:
    """Return the ratio of stock to target."""
    return safe_divide(col("amount"), col("buffer"))


def aggregate_positions(
    targets: DataFrame,
    location_stock: DataFrame,
    dictionary: DataFrame | None,
    *measures: Column,
    width: int | None = None,
) -> DataFrame:
    """Compute the maximum target (``buffer``) and ``measures`` per day, region and code.

    Measures may aggregate any column of ``location_stock`` or the regional targets. Days with stock
    but no target get a null ``buffer``. If ``dictionary`` is given, only private-label codes are
    returned. If ``width`` is given, rows are repartitioned by code into that many partitions, so
    per-code windows need no further shuffle.
    """
    combined = unpivot_regional_targets(targets).unionByName(
        location_stock, allowMissingColumns=True
    )
    if width:
        combined = combined.repartition(width, "similars_code")
    aggregated = combined.groupBy(*POSITION_KEYS).agg(
        F.max("buffer").alias("buffer"), *measures
    )
    if dictionary is None:
        return aggregated
    return aggregated.join(
        private_label_codes(dictionary), "similars_code", "left_semi"
    )


def compute_balance(
    targets: DataFrame,
    location_stock: DataFrame,
    dictionary: DataFrame | None,
    rules: ShortageRules = DEFAULT_RULES,
    *measures: Column,
    width: int | None = None,
) -> DataFrame:
    """Compute target, closing stock, shortage flag and flows for each day with a target or stock.

    ``reported`` is true if any included location has a row. Additional ``measures`` are appended.
    See ``aggregate_positions`` for ``width``.
    """
    aggregated = aggregate_positions(
        targets,
        location_stock,
        dictionary,
        sum_or_zero("closing").alias("amount"),
        (count("depts") > 0).alias("reported"),
        *flow_measures(),
        *measures,
        width=width,
    )
    has_shortage = is_short(col("amount"), col("buffer"), rules)
    return aggregated.withColumn("no_product", has_shortage.cast("int"))


def build_daily_balance(
    sources: Sources, rules: ShortageRules = DEFAULT_RULES
) -> DataFrame:
    """Run ``compute_balance`` on the source tables."""
    location_stock = daily_stock_by_location(sources.stock_snapshots, rules)
    return compute_balance(
        sources.buffer_targets, location_stock, sources.product_dictionary, rules
    )


def build_positions(
    sources: Sources, rules: ShortageRules = DEFAULT_RULES
) -> DataFrame:
    """Build one row per position with its ``buffer``, ``amount`` and ``no_product``."""
    return _select_planned_positions(build_daily_balance(sources, rules))


def build_priced_positions(
    sources: Sources,
    rules: ShortageRules = DEFAULT_RULES,
    timelines: DataFrame | None = None,
) -> DataFrame:
    """Build positions with their ``net_price``. The price join also filters to private-label codes.

    Pass ``timelines`` to reuse a precomputed ``net_price_timelines`` result for the sources.
    """
    location_stock = daily_stock_by_location(sources.stock_snapshots, rules)
    all_positions = _select_planned_positions(
        compute_balance(sources.buffer_targets, location_stock, None, rules)
    )
    if timelines is not None:
        return join_net_price(all_positions, timelines)
    return with_net_price(
        all_positions, sources.product_dictionary, sources.price_history
    )


def _select_planned_positions(daily_balance: DataFrame) -> DataFrame:
    return daily_balance.where(is_planned()).select(
        *POSITION_KEYS, "buffer", "amount", "no_product"
    )
