"""Price load: each run overwrites its day's price partition with the latest pending file.

A load has three persisted steps, so a run interrupted at any point can be resumed:

1. Record the selected file in the load log, so that a retry uses the same file.
2. Overwrite the run day's partition in the price history, which is idempotent.
3. Archive the file and log it as loaded, after which repeating the load is a no-op.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql.functions import array, col, count_if, desc, lit, map_from_arrays

from stockgap.functions.days import TimestampLike, as_datetime, timestamp_ntz_lit
from stockgap.plans.prices import to_price_history, is_valid_price_row
from stockgap.sinks.load_log import FAILED, LOADED, SKIPPED, STARTED, LoadLogEntry
from stockgap.sinks.warehouse import Warehouse
from stockgap.sources.landing import (
    LandingZone,
    PriceFile,
    archive_name,
    get_candidate_files,
)

log = logging.getLogger(__name__)


def load_prices(
    landing: LandingZone, warehouse: Warehouse, run_times: Iterable[TimestampLike]
) -> list[LoadLogEntry]:
    """Load prices for each run in chronological order and return each run's log entry.

    A run is *skipped* if no file is pending. It is marked *failed* if its file's price sheet has no
    rows, in which case prices are unchanged and the file stays pending. Interrupted loads are also
    completed, whichever run started them. Catching up on many runs takes no more Spark jobs than
    a single run.
    """
    requested = sorted({as_datetime(run_time) for run_time in run_times})
    loads = warehouse.load_log.recall(requested)
    completed = {run_time for run_time, load in loads.items() if load.outcome == LOADED}
    pending_runs = sorted({*requested, *loads} - completed)
    if pending_runs:
        loads |= {
            load.run_time: load
            for load in _load(landing, warehouse, pending_runs, loads)
        }
    return [loads[run_time] for run_time in requested]


def assign_file(
    landing: LandingZone, warehouse: Warehouse, run_time: TimestampLike, file_name: str
) -> None:
    """Assign the pending file ``file_name`` to a run, for the next ``load_prices`` call to load.

    Use this to backfill a past day with a corrected price list: the file may be newer than the
    run, and the run may already have loaded another file.
    """
    run_ts = as_datetime(run_time)
    previous = warehouse.load_log.recall([run_ts]).get(run_ts)
    matching_files = (
        warehouse.remaining(landing).files().where(col("file_name") == file_name)
    )
    if latest_file := matching_files.orderBy(
        desc("modified_at"), desc("file_id")
    ).first():
        load = LoadLogEntry(
            run_ts, _next_revision(previous), STARTED, latest_file.file_id, file_name
        )
        warehouse.load_log.append([load])
    elif previous is None or previous.file_name != file_name:
        raise ValueError(f"No price file named {file_name!r} is waiting.")


def _next_revision(previous: LoadLogEntry | None) -> int:
    return previous.revision + 1 if previous else 1


def _load(
    landing: LandingZone,
    warehouse: Warehouse,
    run_times: Sequence[datetime],
    previous_loads: Mapping[datetime, LoadLogEntry],
) -> list[LoadLogEntry]:
    pending_files = get_candidate_files(warehouse.remaining(landing).files(), run_times)
    in_progress = [load for load in previous_loads.values() if load.outcome == STARTED]
    row_counts = _count_rows(
        landing, [file.file_id for file in (*pending_files, *in_progress)]
    )
    # A file is archived only after its prices are written, so these loads just need a log entry.
    archived_counts = {
        load.file_id: (load.rows_loaded, load.rows_oversized)
        for load in in_progress
        if load.file_id not in row_counts
        and landing.has_moved(archive_name(load.file_name, load.run_time))
    }

    planned = _assign_files_to_runs(
        run_times, previous_loads, pending_files, row_counts | archived_counts
    )
    warehouse.load_log.append(planned)

    started = [load for load in planned if load.outcome == STARTED]
    if unwritten := [load for load in started if load.file_id not in archived_counts]:
        _replace_price_days(landing, warehouse, unwritten)
    loaded = [_mark_loaded(load) for load in started]
    for load in loaded:
        if load.file_id not in archived_counts:
            landing.archive(load.file_name, load.archive_name)
    warehouse.load_log.append(loaded)

    outcomes = list({load.run_time: load for load in (*planned, *loaded)}.values())
    for load in outcomes:
        _log_load_outcome(load)
    return outcomes


def _count_rows(
    landing: LandingZone, file_ids: Sequence[int]
) -> dict[int, tuple[int, int]]:
    """Return (valid, oversized) row counts by file id, omitting files with no price-sheet rows."""
    if not file_ids:
        return {}
    by_file = landing.sheet_rows(file_ids).groupBy("file_id")
    counts = by_file.agg(
        count_if(is_valid_price_row()), count_if("oversized")
    ).collect()
    return {file_id: (n_valid, n_oversized) for file_id, n_valid, n_oversized in counts}


def _assign_files_to_runs(
    run_times: Sequence[datetime],
    previous_loads: Mapping[datetime, LoadLogEntry],
    files: Iterable[PriceFile],
    row_counts: Mapping[int, tuple[int, int]],
) -> list[LoadLogEntry]:
    """Assign each run its in-progress file, or else the latest file pending at its run time."""
    pending_files, planned = set(files), []
    for run_time in run_times:
        previous = previous_loads.get(run_time)
        revision = _next_revision(previous)
        eligible = (file for file in pending_files if file.modified_at <= run_time)
        selected = (
            previous
            if previous and previous.outcome == STARTED
            else max(eligible, default=None)
        )
        if selected is None:
            planned.append(LoadLogEntry(run_time, revision, SKIPPED))
            continue
        outcome = STARTED if selected.file_id in row_counts else FAILED
        load = LoadLogEntry(
            run_time, revision, outcome, selected.file_id, selected.file_name
        )
        n_valid, n_oversized = row_counts.get(selected.file_id, (0, 0))
        planned.append(replace(load, rows_loaded=n_valid, rows_oversized=n_oversized))
        if outcome == STARTED:
            pending_files.discard(selected)
    return planned


def _replace_price_days(
    landing: LandingZone, warehouse: Warehouse, loads: Sequence[LoadLogEntry]
) -> None:
    latest_by_day = {load.run_time.date(): load for load in loads}
    run_time_by_file = {
        load.file_id: timestamp_ntz_lit(load.run_time)
        for load in latest_by_day.values()
    }
    run_time_map = map_from_arrays(
        lit(list(run_time_by_file)), array(*run_time_by_file.values())
    )
    rows = landing.sheet_rows(run_time_by_file).withColumn(
        "run_time", run_time_map[col("file_id")]
    )
    warehouse.prices.replace(to_price_history(rows, "run_time"), latest_by_day)


def _mark_loaded(load: LoadLogEntry) -> LoadLogEntry:
    name = archive_name(load.file_name, load.run_time)
    return replace(load, revision=load.revision + 1, outcome=LOADED, archive_name=name)


def _log_load_outcome(load: LoadLogEntry) -> None:
    if load.outcome == LOADED:
        log.info(
            "Run %s loaded %d rows of %r.",
            load.run_time,
            load.rows_loaded,
            load.file_name,
        )
        if load.rows_oversized:
            log.warning(
                "It left out %d rows with a price too large to store.",
                load.rows_oversized,
            )
    elif load.outcome == FAILED:
        log.error("Run %s failed: %r has no price rows.", load.run_time, load.file_name)
    else:
        log.info("Run %s found no waiting price file.", load.run_time)
