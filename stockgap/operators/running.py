"""Distributed running totals and medians for groups of any size, and consecutive-day grouping."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    lit,
    spark_partition_id,
    struct,
    when,
)

from stockgap.functions.numbers import zero_if_null
from stockgap.session import checkpoint


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add running totals per group without shuffling a whole group into one partition.

    Each non-null expression in ``amounts`` adds two columns: ``name``, its inclusive cumulative sum
    by ``order``, and ``name_total``, its group total. A constant amount of 1 yields row numbers.

    Rows are range-partitioned, summed within each partition, then offset by the totals of preceding
    partitions. Range boundaries are sampled, so a checkpoint keeps the partitioning stable.
    """
    partitioned_df = checkpoint(
        df.withColumns(dict(amounts))
        .repartitionByRange(*group, *order)
        .withColumns({"_slice": spark_partition_id(), "_group": struct(lit(0), *group)})
    )
    partition_window = Window.partitionBy("_slice", "_group")
    running_window = partition_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_cols = {}
    for name in amounts:
        total_cols[name] = F.sum(name).over(running_window) + zero_if_null(
            f"_before.{name}"
        )
        total_cols[f"{name}_total"] = coalesce(
            f"_total.{name}", F.sum(name).over(partition_window)
        )
    # Only a partition's first and last groups can span other partitions, so at most two rows per
    # partition are broadcast, regardless of the number of rows and groups.
    offsets_df = broadcast(_cross_partition_offsets(partitioned_df, list(amounts)))
    return (
        partitioned_df.join(offsets_df, ["_slice", "_group"], "left")
        .withColumns(total_cols)
        .drop("_slice", "_group", "_before", "_total")
    )


def _cross_partition_offsets(
    partitioned_df: DataFrame, amount_cols: Sequence[str]
) -> DataFrame:
    """Compute per-partition offsets and group totals for groups that span multiple partitions."""
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        partitioned_df.groupBy("_slice", "_group")
        .agg(*[F.sum(name).alias(name) for name in amount_cols])
        .select(
            "_slice",
            "_group",
            struct(
                *[
                    F.sum(name).over(preceding_window).alias(name)
                    for name in amount_cols
                ]
            ).alias("_before"),
            struct(
                *[F.sum(name).over(group_window).alias(name) for name in amount_cols]
            ).alias("_total"),
            count("*").over(group_window).alias("_parts"),
        )
        .where(col("_parts") > 1)
        .drop("_parts")
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the non-null count (``rows``) and exact ``median`` of ``value_col`` per key.

    Spark's built-in ``median`` holds all of a key's distinct values in one task's memory. This
    version counts each value and ranks them with ``running_totals`` instead.
    """
    counts_df = df.where(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    ranked_df = running_totals(counts_df, keys, [value_col], {"rank": col("count")})
    midpoint_offset = col("rank") * 2 - col("rank_total")
    lower_median = F.min(when(midpoint_offset >= 0, col(value_col)))
    upper_median = F.min(when(midpoint_offset > 0, col(value_col)))
    return ranked_df.groupBy(*keys).agg(
        F.sum("count").alias("rows"),
        ((lower_median + upper_median) / 2).alias("median"),
    )


def group_consecutive_days(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group rows by ``keys`` and ``run`` of consecutive days (gaps and islands).

    The input must be unique by ``keys`` and ``ddate``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("ddate"))
    return df.withColumn("run", date_sub("ddate", row_number)).groupBy(*keys, "run")
