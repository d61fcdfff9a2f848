"""Select one row or value per key, using partial aggregation to reduce skew before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def max_row_per_key(
    df: DataFrame, keys: Sequence[str | Column], order_cols: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of ``order_cols`` per key, with nulls sorting lowest."""
    max_df = df.groupBy(*keys).agg(F.max(struct(*order_cols)).alias("_best"))
    return max_df.select("*", "_best.*").drop("_best")


def mode_per_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the most frequent non-null ``value_col`` per key, choosing the smallest on ties."""
    counts_df = df.where(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    return counts_df.groupBy(*keys).agg(
        F.min(struct(-col("count"), value_col))[value_col].alias(value_col)
    )
