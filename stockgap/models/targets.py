"""Stock target recommendations that balance shortage cost against holding cost.

A target must cover a region's demand over the review period plus the lead time. Demand is
estimated from the region's outflow, and lead time from its purchase lists and deliveries. Safety
stock follows the newsvendor model: stock is added until the marginal holding cost equals the
marginal saving in shortage cost.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    sqrt,
    var_pop,
    when,
)

from stockgap.functions.labels import is_evening
from stockgap.functions.numbers import median_of_three, zero_if_null, sum_or_zero
from stockgap.plans.positions import compute_balance, is_flagged, is_planned
from stockgap.plans.prices import with_net_price
from stockgap.plans.purchases import join_lists, aggregate_daily_purchases
from stockgap.plans.stock import (
    POSITION_KEYS,
    REGION_CODE_KEYS,
    SERIES_KEYS,
    available_stock,
    with_closing_stock,
    aggregate_half_days,
)
from stockgap.rules import DEFAULT_RULES, ShortageRules
from stockgap.sources.tables import Sources

# A stock increase counts as a delivery if it is at least this fraction of the resulting stock.
DELIVERY_SHARE = 0.2
# Purchase lists have no region, so a line is attributed to regions with a fill ratio below this.
REORDER_FILL = 2 / 3


@dataclass(frozen=True)
class EconomicAssumptions:
    """Assumptions behind the recommendations, to be configured by the buying team.

    Attributes:
        lost_margin: shortage cost per unit, as a fraction of net price.
        lost_goodwill: additional fixed shortage cost per unit, in currency. Favours cheap items.
        yearly_holding: annual holding cost per unit, as a fraction of net price.
        review_days: days between consecutive orders.
        refill_days: prior lead time in days, weighted as one observation.
        min_history: minimum days of observed demand required to change the current target.
        tolerance: maximum relative difference at which a target is not worth changing.
        phantom_ratio: outlier threshold. A day's outflow is treated as a recording error if it
            exceeds this multiple of both the target and the surrounding closing stock levels.
    """

    lost_margin: float = 0.10
    lost_goodwill: float = 5.0
    yearly_holding: float = 0.30
    review_days: float = 7.0
    refill_days: float = 2.0
    min_history: int = 14
    tolerance: float = 0.15
    phantom_ratio: float = 5.0


DEFAULT_ECONOMICS = EconomicAssumptions()


def recommend_targets(
    sources: Sources,
    economics: EconomicAssumptions = DEFAULT_ECONOMICS,
    rules: ShortageRules = DEFAULT_RULES,
) -> DataFrame:
    """Recommend a target and ``action`` per planned region and code, with supporting metrics.

    The target is set so that, with probability ``service_level``, stock is still above the shortage
    threshold when a delivery arrives. ``capital_change`` is the target change valued at net price.
    ``error_days`` counts the days excluded as recording errors; all other days get full weight.
    """
    location_stock_df = with_closing_stock(
        aggregate_half_days(sources.stock_snapshots, rules, _is_misreported(rules)),
        rules,
    )
    has_extra_lots = col("evening_rows").between(1, col("morning_rows") - 1)
    quality_flags = [
        bool_or("misreported").alias("misreported"),
        bool_or(has_extra_lots).alias("extra_lots"),
    ]
    daily_df = compute_balance(
        sources.buffer_targets,
        location_stock_df,
        sources.product_dictionary,
        rules,
        *quality_flags,
    )
    stats_df = _compute_series_stats(daily_df, sources.purchase_lists, economics)
    priced_df = with_net_price(
        stats_df, sources.product_dictionary, sources.price_history
    )

    price = when(col("net_price") > 0, col("net_price").cast("double"))
    shortage_cost = economics.lost_margin + zero_if_null(
        economics.lost_goodwill / price
    )
    odds = shortage_cost / (economics.yearly_holding * economics.review_days / 365)
    usable_share = 1 - 1 / rules.shortage_divisor
    required_stock = ceil(_demand_quantile(odds, economics.review_days) / usable_share)

    current_target = col("current_buffer")
    has_enough_history = col("observed_days") >= economics.min_history
    recommended_target = when(
        has_enough_history, greatest(required_stock, lit(1))
    ).otherwise(current_target)
    target_change = col("recommended_buffer") - current_target
    action = (
        when(~has_enough_history, "too_little_history")
        .when(F.abs(target_change) <= current_target * economics.tolerance, "keep")
        .when(target_change > 0, "raise")
        .otherwise("lower")
    )
    return priced_df.withColumn("recommended_buffer", recommended_target).select(
        *REGION_CODE_KEYS,
        "current_buffer",
        "recommended_buffer",
        action.alias("action"),
        "short_share",
        "daily_outflow",
        "error_days",
        "refill_days",
        (odds / (1 + odds)).alias("service_level"),
        price.alias("net_price"),
        (target_change * price).alias("capital_change"),
    )


def _demand_quantile(odds: Column, review_days: float) -> Column:
    """Return the demand quantile over lead time plus review period at the service-level ``odds``.

    Assumes a logistic distribution, which is close to normal with heavier tails.
    """
    coverage_days = col("refill_days") + review_days
    outflow = col("daily_outflow")
    stddev = sqrt(
        coverage_days * col("outflow_variance") + outflow**2 * col("refill_variance")
    )
    return outflow * coverage_days + stddev * math.sqrt(3) / math.pi * log(odds)


def _compute_series_stats(
    daily_df: DataFrame, purchase_lists_df: DataFrame, economics: EconomicAssumptions
) -> DataFrame:
    """Compute outflow and lead time stats per region and code, as of its last planned ``ddate``."""
    quantity_cols = [
        col(name).cast("double") for name in ("buffer", "amount", "outflow")
    ]
    joined_df = join_lists(daily_df, aggregate_daily_purchases(purchase_lists_df))
    flag_cols = ["no_product", "reported", "misreported", "extra_lots"]
    daily_df = joined_df.select(*POSITION_KEYS, "lines", *flag_cols, *quantity_cols)
    daily_df = daily_df.withColumn(
        "error", col("misreported") | _is_spurious_outflow(economics.phantom_ratio)
    )
    planned_date = when(is_planned(), col("ddate"))
    mean_lead_time, mean_squared_lead_time = (
        (sum_or_zero(col("wait") ** power) + economics.refill_days**power)
        / (count("wait") + 1)
        for power in (1, 2)
    )
    return (
        _with_lead_times(daily_df.withColumn("demand", _observed_demand()))
        .groupBy(*REGION_CODE_KEYS)
        .agg(
            F.max(planned_date).alias("ddate"),
            max_by("buffer", planned_date).alias("current_buffer"),
            avg("no_product").alias("short_share"),
            count("demand").alias("observed_days"),
            count_if("error").alias("error_days"),
            avg("demand").alias("daily_outflow"),
            var_pop("demand").alias("outflow_variance"),
            mean_lead_time.alias("refill_days"),
            greatest(mean_squared_lead_time - mean_lead_time**2, lit(0)).alias(
                "refill_variance"
            ),
        )
        .where(col("ddate").isNotNull())
    )


def _is_misreported(rules: ShortageRules) -> Column:
    """Build an aggregate flag for days when a location's morning and evening are not comparable.

    Multiple snapshots in one half-day double-count stock. A lot with a negative or null quantity
    makes the total invalid.
    """
    snapshot_ts = col("snapshot_ts")
    in_evening = is_evening(col("snapshot_ts"), rules)
    has_morning_duplicates, has_evening_duplicates = (
        ~F.min(ts).eqNullSafe(F.max(ts))
        for ts in (when(~in_evening, snapshot_ts), when(in_evening, snapshot_ts))
    )
    has_invalid_stock = bool_or(coalesce(available_stock() < 0, lit(True)))
    return (has_morning_duplicates | has_evening_duplicates | has_invalid_stock).alias(
        "misreported"
    )


def _is_spurious_outflow(outlier_ratio: float) -> Column:
    """Flag outflow caused by a transient spike in recorded stock.

    The spike must either far exceed all other levels or come from extra lots, as duplicate rows do.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    date_window = series_window.orderBy("ddate")
    amount = col("amount")
    # An error can persist into an evening snapshot, so take the minimum of two days on each side.
    stock_before, stock_after = (
        least(
            offset_fn(amount, 1).over(date_window),
            offset_fn(amount, 2).over(date_window),
        )
        for offset_fn in (lag, lead)
    )
    baseline_stock = greatest(
        stock_before, amount, stock_after, F.max("buffer").over(series_window)
    )
    outflow = col("outflow")
    has_reverted = (outflow > 0) & (
        lag(amount).over(date_window) - amount < outflow / 2
    )
    is_spurious = (outflow > outlier_ratio * baseline_stock) | (
        col("extra_lots") & has_reverted
    )
    return coalesce(is_spurious, lit(False))


def _observed_demand() -> Column:
    """Return daily outflow, or null if it is missing, erroneous or zero during a stockout."""
    outflow = col("outflow")
    is_observed = (outflow > 0) | ((outflow == 0) & (col("amount") > 0))
    return when(is_observed & ~col("error"), outflow)


def _with_lead_times(daily_df: DataFrame) -> DataFrame:
    """Add ``wait`` on delivery days: days since the cycle's first shortage or purchase list line."""
    date_window = Window.partitionBy(*SERIES_KEYS).orderBy("ddate")
    amount, level = col("amount"), col("level")
    # A three-day rolling median removes one-day errors and reporting gaps but keeps level shifts.
    adjacent_amounts = [
        coalesce(offset_fn(amount).over(date_window), amount)
        for offset_fn in (lag, lead)
    ]
    is_delivery = (level > 0) & (
        level - lag(level).over(date_window) >= level * DELIVERY_SHARE
    )
    is_on_purchase_list = (col("lines") > 0) & (amount < col("buffer") * REORDER_FILL)
    reorder_date = when(
        col("reported") & (is_flagged() | is_on_purchase_list), col("ddate")
    )
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    first_reorder_date = F.min(reorder_date).over(
        Window.partitionBy(*SERIES_KEYS, "cycle")
    )
    return (
        daily_df.withColumn("level", median_of_three(amount, *adjacent_amounts))
        .withColumn("delivery", when(is_delivery, col("ddate")))
        .withColumn("cycle", count("delivery").over(preceding_window))
        .withColumn("wait", datediff("delivery", first_reorder_date))
    )
