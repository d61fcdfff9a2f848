"""Scheduler entry points: the daily run and the price reload for a past day."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from stockgap.functions.days import TimestampLike, on_days
from stockgap.jobs.mart_refresh import refresh, restate_prices
from stockgap.jobs.price_load import assign_file, load_prices
from stockgap.rules import DEFAULT_RULES, ShortageRules
from stockgap.session import materialize_to_scratch
from stockgap.sinks.load_log import FAILED, LOADED, LoadLogEntry
from stockgap.sinks.warehouse import Warehouse
from stockgap.sources.landing import LandingZone
from stockgap.sources.tables import DAY_COLUMNS, Sources


@dataclass(frozen=True)
class RunReport:
    """Result of a run: its price load entry and the mart days it overwrote."""

    load: LoadLogEntry
    mart_days: list[date]

    @property
    def failed(self) -> bool:
        """Whether the run aborted on an empty price file, leaving prices and mart unchanged."""
        return self.load.outcome == FAILED


def run_day(
    sources: Sources,
    landing: LandingZone,
    warehouse: Warehouse,
    run_time: TimestampLike,
    rules: ShortageRules = DEFAULT_RULES,
) -> RunReport:
    """Load and archive the latest pending price file, if any, then refresh the recent mart days.

    The run time is passed in rather than read from the clock, so any past run can be replayed.
    To resume an interrupted run, call this again with the same run time.
    """
    warehouse.adopt_prices(sources)
    [load] = load_prices(landing, warehouse, [run_time])
    if load.outcome == FAILED:
        return RunReport(load, [])
    current_sources = warehouse.with_stored_prices(sources)
    return RunReport(
        load, refresh(current_sources, warehouse.mart, run_time, rules=rules)
    )


def filter_sources_by_days(sources: Sources, days: Collection[date]) -> Sources:
    """Filter the stock, target and list tables to ``days`` for reuse across runs.

    Spark cannot push down filters on TIMESTAMP_NTZ columns, so every read would be a full scan.
    The tables are filtered once and materialized to scratch; files that arrive later are not seen.
    """
    filtered = sources.where_daily(on_days(days))
    return sources.replacing(
        **{name: materialize_to_scratch(filtered.table(name)) for name in DAY_COLUMNS}
    )


def reload_past_prices(
    sources: Sources,
    landing: LandingZone,
    warehouse: Warehouse,
    run_time: TimestampLike,
    file_name: str | None = None,
) -> RunReport:
    """Load prices for a past run and restate every affected mart day.

    Loads the corrected price list ``file_name`` if given, otherwise the latest file that was
    pending at ``run_time``.
    """
    warehouse.adopt_prices(sources)
    if file_name is not None:
        assign_file(landing, warehouse, run_time, file_name)
    [load] = load_prices(landing, warehouse, [run_time])
    if load.outcome != LOADED:
        return RunReport(load, [])
    return RunReport(
        load, restate_prices(warehouse.prices.read(), warehouse.mart, run_time)
    )
