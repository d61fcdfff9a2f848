"""Helpers for intermediate tables, size-checked broadcasts and Arrow batch sizing."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from stockgap.folders import Location
from stockgap.session import get_checkpoint_dir

Materialiser = Callable[[DataFrame], DataFrame]

BROADCAST_BYTES_KEY = "spark.stockgap.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 32
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function that writes a DataFrame to shared storage and reads it back.

    The tables survive executor loss and are deleted when the context exits.
    """
    table_ids = itertools.count()
    with Location(spark, get_checkpoint_dir(spark)).working_folder(
        "working"
    ) as working_dir:

        def materialise(df: DataFrame) -> DataFrame:
            path = f"{working_dir.path}/{next(table_ids)}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield materialise


def broadcast_if_small(df: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint if a materialised table fits within ``spark.stockgap.broadcastBytes``.

    Row size is estimated as a fixed key size plus ``extra_bytes``. Larger tables fall back to a
    shuffle join.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
    estimated_bytes = df.agg(F.sum(lit(_ROW_BYTES) + extra_bytes)).first()[0] or 0
    return broadcast(df) if estimated_bytes <= max_bytes else df


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session sets its own limit.

    Hashing uses about 30 times the text size in memory, so Spark's 64 MB default is too large.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, "4m")
