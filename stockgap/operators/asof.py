"""As-of join: match each row to the latest record for its key at or before the row's timestamp.

Each key's history is collected into one sorted array (a timeline), bounded in size by the date
range. Rows are equi-joined to their timeline and search it in a fixed number of steps. This avoids
fanning out the large, skewed side of the join or comparing it against every validity period.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    get,
    inline,
    lit,
    raise_error,
    size,
    sort_array,
    struct,
    when,
)

from stockgap.operators.joins import skew_aware_join

# The k-ary search is unrolled into plain expressions, as a lambda would break whole-stage codegen.
_SEARCH_FANOUT = 8
_SEARCH_STEPS = 5
# Enough for 89 years of daily changes.
MAX_HISTORY_LENGTH = _SEARCH_FANOUT**_SEARCH_STEPS - 1


def to_timelines(history_df: DataFrame, on: Sequence[str], since: str) -> DataFrame:
    """Collect a history into one row per key, for use with ``read_timelines``.

    The input must be unique by ``on`` and ``since``. The result can be joined to other tables first,
    so rows can look up records by a different key in a single join. The job fails if any key has
    more than ``MAX_HISTORY_LENGTH`` records.
    """
    record = struct(*[name for name in history_df.columns if name not in on])
    valid_from = col(since)
    entry = when(
        valid_from.isNotNull(), struct(valid_from.alias("since"), record.alias("fact"))
    )
    timeline = sort_array(collect_list(entry))
    length_error = raise_error(
        f"A key has more than {MAX_HISTORY_LENGTH} facts in its history."
    )
    validated_timeline = when(
        size(timeline) > MAX_HISTORY_LENGTH, length_error
    ).otherwise(timeline)
    timelines_df = history_df.groupBy(*on).agg(validated_timeline.alias("entries"))
    return timelines_df.selectExpr(
        *on, "entries.since AS _since", "entries.fact AS _facts"
    )


def read_timelines(df: DataFrame, at: str) -> DataFrame:
    """Replace each row's timeline with its column values as of ``at``, or nulls if none apply yet."""
    df = df.withColumn("_found", lit(-1))
    for step in reversed(range(_SEARCH_STEPS)):
        stride = _SEARCH_FANOUT**step
        probes = (
            f"get(_since, _found + {branch * stride}) <= `{at}`"
            for branch in range(1, _SEARCH_FANOUT)
        )
        when_clauses = " ".join(
            f"WHEN ({probe}) IS NOT TRUE THEN {branch}"
            for branch, probe in enumerate(probes)
        )
        match_index = expr(
            f"_found + {stride} * CASE {when_clauses} ELSE {_SEARCH_FANOUT - 1} END"
        )
        df = df.withColumn("_found", match_index)
    # The generator blocks predicate pushdown on the matched columns. Filters pushed through the
    # search would grow by a factor of ``_SEARCH_FANOUT`` at every step.
    matched_cols = inline(array(get("_facts", "_found")))
    return df.select("*", matched_cols).drop("_since", "_facts", "_found")


def asof_left_join(
    df: DataFrame, history_df: DataFrame, on: Sequence[str], at: str, since: str
) -> DataFrame:
    """Left join each row to the latest ``history_df`` record for its key with ``since <= at``."""
    return read_timelines(
        skew_aware_join(df, to_timelines(history_df, on, since), on), at
    )
