"""Dashboard aggregates, computed from the compact mart with rows weighted by ``copies``."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    grouping,
    lit,
    struct,
    trunc,
    when,
)

from stockgap.functions.numbers import sum_or_zero
from stockgap.operators.slices import estimate_task_count
from stockgap.plans.positions import shortfall, is_flagged


def rate_cube(compact_mart: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Cube row counts, code counts and shortage rate by day, management and planning type.

    Pass an estimated row count as ``n_rows`` to avoid a ``count()`` when sizing the partitions.
    """
    dimensions = ["ddate", "management", "sign_db"]
    grouping_sets = [
        subset for size in range(4) for subset in combinations(dimensions, size)
    ]
    sum_exprs = [F.sum(name).alias(name) for name in ("mart_rows", "short_rows")]
    grouping_masks = [
        struct(*[lit(name in subset).alias(name) for name in dimensions])
        for subset in grouping_sets
    ]
    n_rows = compact_mart.count() if n_rows is None else n_rows
    num_partitions = estimate_task_count(
        compact_mart.sparkSession, n_rows * len(grouping_masks)
    )
    # Keeping the code in every grouping key turns both distinct counts into plain counts. Exploding
    # the masks preserves the partitioning by code, whereas native grouping sets would shuffle again.
    return (
        compact_mart.repartition(num_partitions, "similars_code")
        .groupBy(*dimensions, "similars_code")
        .agg(
            F.sum("copies").alias("mart_rows"),
            _sum_over_shortages(lit(1)).alias("short_rows"),
        )
        .withColumn("by", explode(array(*grouping_masks)))
        .withColumns({name: when(col("by")[name], col(name)) for name in dimensions})
        .groupBy(*dimensions, "similars_code")
        .agg(*sum_exprs)
        .groupBy(*dimensions)
        .agg(
            *sum_exprs,
            count("*").alias("code_count"),
            count_if(col("short_rows") > 0).alias("short_codes"),
        )
        .withColumn("shortage_rate", col("short_rows") / col("mart_rows"))
    )


def value_by_concern(compact_mart: DataFrame) -> DataFrame:
    """Roll up monthly target and shortfall value by manufacturer, by owner and in total."""
    net_price = col("price_buy_nonds")
    gross_price = col("price_buy_snds")
    measures = {
        "target_net": F.sum(col("buffer") * net_price * col("copies")),
        "gap_net": _sum_over_shortages(shortfall() * net_price),
        "gap_gross": _sum_over_shortages(shortfall() * gross_price),
        "unpriced_short_rows": _sum_over_shortages((net_price == 0).cast("int")),
    }
    keys = ["month_start", "main_concern_name", "concern_name"]
    rollup_level = (
        when(grouping("main_concern_name") == 1, "total")
        .when(grouping("concern_name") == 1, "main_concern")
        .otherwise("concern")
    )
    return (
        compact_mart.withColumn("month_start", trunc("ddate", "month"))
        .groupBy(*keys)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            rollup_level.alias("rollup_level"),
            *[F.sum(name).alias(name) for name in measures],
        )
        .select(
            "month_start",
            "rollup_level",
            "main_concern_name",
            "concern_name",
            *measures,
        )
    )


def _sum_over_shortages(value: Column) -> Column:
    return sum_or_zero(when(is_flagged(), value * col("copies")))
