"""Segments of codes by how their stock behaves, from chronically short to overstocked."""

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, col, count_if, lit

from stockgap.functions.numbers import clamp, safe_divide
from stockgap.plans.positions import fill
from stockgap.plans.stock import REGION_CODE_KEYS
from stockgap.session import checkpoint

FEATURE_COLUMNS = ("short_share", "over_share", "mean_fill")
SEED = 1
PROFILES_PER_TASK = 200_000
MIN_TASKS = 8


def behaviour_profiles(positions: DataFrame, min_days: int = 14) -> DataFrame:
    """Per region and code: the share of days short, the share over target, and the mean fill."""
    days = F.count("*")
    # Summed as decimals, the mean is the same to the last bit in whatever order the days come.
    fill_sum = F.sum(clamp(fill(), 0.0, 1.0).cast("decimal(18, 16)"))
    return (
        positions.groupBy(*REGION_CODE_KEYS)
        .agg(
            days.alias("days"),
            (F.sum("no_product") / days).alias("short_share"),
            (count_if(col("amount") > col("buffer")) / days).alias("over_share"),
            safe_divide(fill_sum, days).alias("mean_fill"),
        )
        .where(col("days") >= min_days)
        .drop("days")
    )


def segment_profiles(profiles: DataFrame, segments: int = 4) -> DataFrame:
    """Add each profile's k-means ``segment``, numbered from 0 by rising mean fill.

    Even a seeded start depends on the layout of the rows, so they are laid out by their content
    and number alone, whatever the cluster.
    """
    profiles = checkpoint(profiles)
    count = profiles.count()
    if count == 0:
        return profiles.withColumn("segment", lit(0))
    points = checkpoint(
        profiles.repartition(
            max(ceil(count / PROFILES_PER_TASK), MIN_TASKS), *REGION_CODE_KEYS
        )
        .sortWithinPartitions(*REGION_CODE_KEYS)
        .withColumn("features", array_to_vector(array(*FEATURE_COLUMNS)))
    )
    clustered = KMeans(k=segments, seed=SEED).fit(points).transform(points)
    fills = (
        clustered.groupBy("prediction").agg(avg("mean_fill").alias("fill")).collect()
    )
    rising = [
        row.prediction
        for row in sorted(fills, key=lambda row: (row.fill, row.prediction))
    ]
    segment = array_position(lit(rising), col("prediction")) - 1
    return clustered.select(*profiles.columns, segment.cast("int").alias("segment"))
