"""Approximate distinct counts of in-stock codes, from daily sketches mergeable over any period.

A theta sketch retains the smallest hashes of its input codes, so its size is bounded and its
estimate is unaffected by duplicate rows or row order.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from stockgap.folders import Location
from stockgap.functions.days import week_start
from stockgap.plans.stock import is_included_location
from stockgap.rules import DEFAULT_RULES, ShortageRules
from stockgap.schemas import BINARY, DATE, INT, schema
from stockgap.sinks.partitioned import PartitionedTable

# Sketches are exact up to 2 ** 14 distinct codes; above that, the standard error is 0.8%.
SKETCH_LG_CONFIG_K = 14

DAILY_SKETCHES_SCHEMA = schema(ddate=DATE, depts=INT, sketch=BINARY)


def write_daily_sketches(
    snapshots: DataFrame,
    output_dir: Location,
    days: Collection[date] | None = None,
    rules: ShortageRules = DEFAULT_RULES,
) -> PartitionedTable:
    """Write a sketch of the sellable codes per day and department for ``days`` (default: all)."""
    sketches = (
        snapshots.where(is_included_location(rules) & (col("amount") > col("reserve")))
        .groupBy("ddate", "depts")
        .agg(theta_sketch_agg("similars_code", SKETCH_LG_CONFIG_K).alias("sketch"))
    )
    table = PartitionedTable(
        output_dir / "stocked_code_sketches", DAILY_SKETCHES_SCHEMA
    )
    table.replace(sketches, days)
    return table


def estimate_weekly_stocked_codes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct in-stock codes by week and department, with subtotals, from the sketches."""
    estimate = theta_sketch_estimate(theta_union_agg("sketch", SKETCH_LG_CONFIG_K))
    weekly = sketches.select(week_start(), "depts", "sketch")
    return weekly.cube("week_start", "depts").agg(estimate.alias("stocked_codes"))
