"""Private-label codes and the items used to look up their prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from stockgap.operators.joins import skew_aware_join
from stockgap.rules import NO_ITEM_PLACEHOLDER, PRIVATE_LABEL


def is_private_label_item() -> Column:
    """Return whether a dictionary row maps a code to a private-label item (exact string match)."""
    is_private_label = (col("stm") == PRIVATE_LABEL) & (
        col("i_code") != NO_ITEM_PLACEHOLDER
    )
    return is_private_label & col("similars_code").isNotNull()


def private_label_items(dictionary: DataFrame) -> DataFrame:
    """Return the distinct private-label (``similars_code``, ``i_code``) pairs."""
    return (
        dictionary.where(is_private_label_item())
        .select("similars_code", "i_code")
        .distinct()
    )


def private_label_codes(dictionary: DataFrame) -> DataFrame:
    """Return the distinct codes that have a private-label item."""
    return dictionary.where(is_private_label_item()).select("similars_code").distinct()


def count_items_per_code(dictionary: DataFrame, *measures: Column) -> DataFrame:
    """Compute ``item_count`` and any additional ``measures`` per private-label code."""
    items_by_code = private_label_items(dictionary).groupBy("similars_code")
    return items_by_code.agg(count("*").alias("item_count"), *measures)


def items_with_counts(dictionary: DataFrame, *measures: Column) -> DataFrame:
    """Join each private-label item to its code's aggregates from ``count_items_per_code``."""
    counts = count_items_per_code(dictionary, *measures)
    return skew_aware_join(
        private_label_items(dictionary), counts, ["similars_code"], "inner"
    )
