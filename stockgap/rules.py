"""Business rules and constants that determine what the mart counts and flags."""

from dataclasses import dataclass, replace
from datetime import time

# Labels as they appear in the source tables and the mart. The letters are Cyrillic.
PRIVATE_LABEL = "СТМ"
NO_ITEM_PLACEHOLDER = "-"
CENTRAL = "ЦС"
SOUTH = "РС"
PHARMACY_SUFFIX = "_АБ"
DYNAMIC_LABEL = "ДБ"
NOT_DYNAMIC_LABEL = "Не ДБ"

# Planning methods, as found in ``buffer_targets.buf_sign``.
DYNAMIC_METHOD = "DB"
PHARMACY_METHOD = "DB APT"
SYMPHONY_METHOD = "Symphony"
KNOWN_METHODS = (DYNAMIC_METHOD, PHARMACY_METHOD, SYMPHONY_METHOD)


@dataclass(frozen=True)
class ShortageRules:
    """Settings for the shortage calculation. The defaults match the daily mart.

    Attributes:
        sale_storages: storage locations that hold sellable stock.
        counted_groups: goods groups to include when reading stock.
        pharmacy_groups, wholesale_groups, total_groups: goods groups of each sales channel.
        south_depts: departments that belong entirely to the southern region.
        shared_dept, shared_south_storages: the department that serves both regions, and its
            southern storage locations.
        evening_hour: snapshots at or after this hour count as end-of-day stock.
        shortage_divisor: stock below the target divided by this number is a shortage.
        lookback_days: number of days before the run date that a refresh overwrites.
        refresh_time: time of day of the refresh, used as the cutoff for late-arriving rows.
        morning_fallback: whether to use morning stock when a location has no evening snapshot.
        pharmacy_stock_only: whether stock is matched to pharmacy targets only.
        blank_item_lost: whether the evening stock of an item with an empty item code is
            attributed to the other items of the same product code.
    """

    sale_storages: tuple[int, ...] = (31, 34, 36, 39)
    counted_groups: tuple[int, ...] = (7, 25, 26, 31)
    pharmacy_groups: tuple[int, ...] = (7, 25, 26, 31, 44)
    wholesale_groups: tuple[int, ...] = (7, 25, 26, 31, 44)
    total_groups: tuple[int, ...] = (7, 25, 26, 31, 44)
    south_depts: tuple[int, ...] = (26, 126)
    shared_dept: int = 15
    shared_south_storages: tuple[int, ...] = (36, 39)
    evening_hour: int = 16
    shortage_divisor: int = 3
    lookback_days: int = 3
    refresh_time: time = time(6, 12)
    morning_fallback: bool = True
    pharmacy_stock_only: bool = False
    blank_item_lost: bool = False


DEFAULT_RULES = ShortageRules()

# The legacy query lost morning-only stock in a join that filled unmatched rows with zeros, and
# treated an empty item code as unmatched. A misspelled label meant that stock matched only pharmacy
# targets. These rules reproduce its output for reconciliation.
LEGACY_RULES = replace(
    DEFAULT_RULES,
    morning_fallback=False,
    pharmacy_stock_only=True,
    blank_item_lost=True,
)
