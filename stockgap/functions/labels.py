"""Classify targets and stock by region, management unit, planning type and shortage status."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, hour, when

from stockgap.rules import (
    CENTRAL,
    DYNAMIC_LABEL,
    DYNAMIC_METHOD,
    KNOWN_METHODS,
    NOT_DYNAMIC_LABEL,
    PHARMACY_METHOD,
    PHARMACY_SUFFIX,
    SOUTH,
    ShortageRules,
)


def management_label(region: Column, method: Column) -> Column:
    """Return a target's management unit. Unknown methods map to ``SOUTH`` regardless of region."""
    suffix = when(method == PHARMACY_METHOD, PHARMACY_SUFFIX).otherwise("")
    return when(method.isin(*KNOWN_METHODS), concat(region, suffix)).otherwise(SOUTH)


def planning_kind(method: Column) -> Column:
    """Return the mart's ``sign_db`` label, marking whether a target is a plain dynamic buffer."""
    return when(method == DYNAMIC_METHOD, DYNAMIC_LABEL).otherwise(NOT_DYNAMIC_LABEL)


def stock_region(dept: Column, storage: Column, rules: ShortageRules) -> Column:
    """Map a department and storage location to the region they serve."""
    is_shared_south = (dept == rules.shared_dept) & storage.isin(
        *rules.shared_south_storages
    )
    return when(dept.isin(*rules.south_depts) | is_shared_south, SOUTH).otherwise(
        CENTRAL
    )


def is_evening(snapshot_ts: Column, rules: ShortageRules) -> Column:
    """Return whether a snapshot was taken at or after the evening cutoff hour."""
    return hour(snapshot_ts) >= rules.evening_hour


def is_short(amount: Column, buffer: Column, rules: ShortageRules) -> Column:
    """Return whether stock is below ``buffer / shortage_divisor``.

    Multiplies instead of dividing to keep the comparison exact.
    """
    return amount * rules.shortage_divisor < buffer
