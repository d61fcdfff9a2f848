"""Replicate rows according to a count column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
)

from stockgap.session import get_shuffle_partitions

COPIES_PER_BATCH = 4096


def replicate_rows(
    df: DataFrame,
    count_col: str,
    batch: int = COPIES_PER_BATCH,
    task: Column | None = None,
) -> DataFrame:
    """Replicate each row by the positive count in ``count_col``, then drop that column.

    Counts are split into batches before being exploded. A row's first batch goes to partition
    ``task`` (default: a hash of the row) modulo the number of shuffle partitions, and later batches
    follow round-robin. This spreads a row with a very large count across many tasks.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    start_partition = pmod(F.hash("*") if task is None else task, lit(num_partitions))
    batches_df = _explode_batches(
        df.withColumn("_task", start_partition), count_col, batch
    ).repartitionById(
        num_partitions, ((col("_task") + col("_batch")) % num_partitions).cast("int")
    )
    return _explode_copies(batches_df.drop("_task"), count_col, batch)


def replicate_rows_without_shuffle(
    df: DataFrame, count_col: str, batch: int = COPIES_PER_BATCH
) -> DataFrame:
    """Like ``replicate_rows`` without the shuffle, for counts that are already evenly distributed."""
    return _explode_copies(_explode_batches(df, count_col, batch), count_col, batch)


def _explode_batches(df: DataFrame, count_col: str, batch: int) -> DataFrame:
    batch_ids = sequence(lit(0), expr(f"(`{count_col}` - 1) DIV {batch}"))
    return df.withColumn("_batch", explode(batch_ids))


def _explode_copies(batches_df: DataFrame, count_col: str, batch: int) -> DataFrame:
    copies_in_batch = least(col(count_col) - col("_batch") * batch, lit(batch)).cast(
        "int"
    )
    replicated_df = batches_df.withColumn(
        "_copy", explode(array_repeat(lit(True), copies_in_batch))
    )
    return replicated_df.drop(count_col, "_batch", "_copy")
