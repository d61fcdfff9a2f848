"""Helpers for inspecting a table's data files to detect which partitions a job has rewritten."""

from pathlib import Path

from stockgap.folders import Location


class Stop(Exception):
    """Raised by tests to simulate a crash."""


def list_data_files(location: Location) -> set[Path]:
    """List a table's Parquet files. Spark gives every file it writes a unique name."""
    return set(Path(location.path).glob("*=*/**/*.parquet"))


def rewritten_partitions(location: Location, files_before: set[Path]) -> list[str]:
    """Return the values of the partitions whose files differ from ``files_before``."""
    changed_dirs = {
        path.parent.relative_to(location.path)
        for path in list_data_files(location) ^ files_before
    }
    return sorted(
        "/".join(part.partition("=")[2] for part in folder.parts)
        for folder in changed_dirs
    )
