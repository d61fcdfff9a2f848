"""Purchase lists, pre-aggregated to a few rows per day and code before any join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

CODE_DAY_KEYS = ("ddate", "similars_code")


def join_lists(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Left join ``count_lines_by_flag`` or ``aggregate_daily_purchases`` output on code and day."""
    return rows.join(summary, ["similars_code", "ddate"], "left")


def count_lines_by_flag(purchase_lists: DataFrame) -> DataFrame:
    """Count ``lines`` per day, code and ``sign_defecture``."""
    return purchase_lists.groupBy(*CODE_DAY_KEYS, "sign_defecture").agg(
        count("*").alias("lines")
    )


def aggregate_daily_purchases(purchase_lists: DataFrame) -> DataFrame:
    """Compute the ``lines`` count, ``first_listed`` time and ``buyer_flag`` per day and code.

    The flag is 1 if any line marks the code as out of stock, and null if every line's flag is null.
    """
    return (
        purchase_lists.where(col("similars_code").isNotNull())
        .groupBy(*CODE_DAY_KEYS)
        .agg(
            count("*").alias("lines"),
            F.min("create_date").alias("first_listed"),
            F.max((col("sign_defecture") == 1).cast("int")).alias("buyer_flag"),
        )
    )
