"""Landing zones for price lists, which arrive at irregular times and are pending until loaded."""

import uuid
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lit,
    regexp_extract,
    row_number,
    size,
    timestamp_millis,
    try_make_timestamp_ntz,
    when,
    xxhash64,
)

from stockgap.folders import Location
from stockgap.functions.days import timestamp_ntz_lit
from stockgap.functions.frames import small_frame
from stockgap.operators.joins import skew_aware_join
from stockgap.schemas import BINARY, LONG, TEXT, schema
from stockgap.session import checkpoint
from stockgap.sources.tables import Sources
from stockgap.sources.workbooks import (
    PRICE_SHEET,
    decode_price_sheets,
    to_stored_prices,
)

EXTENSION = ".xlsx"

# Load time suffix of archived file names: the format Python writes and the regex Spark parses.
_TIMESTAMP_FORMAT = "%Y-%m-%d_%H-%M-%S"
_TIMESTAMP_PATTERN = r"_(\d{4})-(\d\d)-(\d\d)_(\d\d)-(\d\d)-([0-5]\d)\.xlsx\z"

_LISTING_SCHEMA = schema(file_name=TEXT, modified_ms=LONG)
_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True, order=True)
class PriceFile:
    """A pending price file, ordered by modification time. The newest is loaded first."""

    modified_at: datetime
    file_id: int
    file_name: str


def is_price_list() -> Column:
    """Return whether ``file_name`` is a non-hidden Excel file. The check is case-sensitive."""
    return col("file_name").endswith(EXTENSION) & ~col("file_name").startswith(".")


def get_candidate_files(
    files: DataFrame, run_times: Sequence[datetime]
) -> list[PriceFile]:
    """Collect only the files that the given runs could load, regardless of backlog size.

    Among files that first become visible to the same run, ``n`` runs load at most the ``n`` newest.
    """
    run_timestamps = array(*[timestamp_ntz_lit(run_time) for run_time in run_times])
    newest_first = Window.partitionBy("runs_left").orderBy(
        desc("modified_at"), desc("file_id")
    )
    candidates = (
        files.withColumn(
            "runs_left",
            size(F.filter(run_timestamps, lambda ts: ts >= files.modified_at)),
        )
        .withColumn("place", row_number().over(newest_first))
        .where((col("place") <= len(run_times)) & (col("place") <= col("runs_left")))
        .select("modified_at", "file_id", "file_name")
    )
    return [PriceFile(*row) for row in candidates.collect()]


def archive_name(file_name: str, run_time: datetime) -> str:
    """Return the archive file name for a file loaded at ``run_time``."""
    return (
        f"{file_name.removesuffix(EXTENSION)}_{run_time:{_TIMESTAMP_FORMAT}}{EXTENSION}"
    )


def parse_archived_load_time() -> Column:
    """Parse the load time from an archived ``file_name``, or return null if missing or invalid."""
    parts = [
        regexp_extract("file_name", _TIMESTAMP_PATTERN, n).try_cast("int")
        for n in range(1, 7)
    ]
    return when(parts[0] > 0, try_make_timestamp_ntz(*parts))


def filter_price_sheet(feed: DataFrame) -> DataFrame:
    """Filter a decoded feed to the rows from the price sheet."""
    return feed.where(col("sheet_name") == PRICE_SHEET).drop("sheet_name")


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read price lists as ``workbook_id``, ``file_name``, ``modified_at`` and ``file_bytes``.

    The ID is a hash of the file name and content. A name reused with different prices therefore
    counts as a new file, while an old file that is touched or redelivered does not.
    """
    location = Location(spark, folder)
    return _with_content(_list_workbooks(location), location)


def _list_workbooks(folder: Location) -> DataFrame:
    """List workbooks directly, as Spark's file sources skip empty and underscore-prefixed files."""
    listing = small_frame(folder.spark, list(folder.files()), _LISTING_SCHEMA).where(
        is_price_list()
    )
    modified_at = timestamp_millis("modified_ms").cast("timestamp_ntz")
    return listing.select("file_name", modified_at.alias("modified_at"))


def _with_content(listing: DataFrame, folder: Location) -> DataFrame:
    uri = folder.uri()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = FileSystem.from_uri(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, name in enumerate(batch["file_name"].to_pylist(), start=1):
                with filesystem.open_input_file(f"{path}/{name}") as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    chunk = batch.slice(end - len(contents), len(contents))
                    yield chunk.append_column("file_bytes", pa.array(contents))
                    contents, buffered_bytes = [], 0

    files = listing.select("file_name", "modified_at")
    files = files.mapInArrow(read_files, schema(files.schema, file_bytes=BINARY))
    return files.withColumn("workbook_id", xxhash64("file_name", "file_bytes"))


class LandingZone(Protocol):
    """Interface used by the price load to list, read and archive incoming price lists."""

    def files(self) -> DataFrame:
        """Return the pending price lists as ``file_id``, ``file_name`` and ``modified_at``."""

    def sheet_rows(self, file_ids: Collection[int]) -> DataFrame:
        """Read the given files as ``file_id``, ``item_code``, ``price_with_vat``, ``price_no_vat``.

        Rows flagged ``oversized`` had a price too large to store and have both prices set to null.
        """

    def waiting_rows(self) -> DataFrame:
        """Return the price sheet rows of all pending files."""

    def archive(self, file_name: str, archived_as: str) -> None:
        """Archive a loaded file under the name ``archived_as``."""

    def has_moved(self, archived_as: str) -> bool:
        """Return whether a file has been moved to the archive under the given name."""


class TableLanding:
    """Landing zone for price lists that an upstream tool has decoded into the source tables."""

    def __init__(self, sources: Sources):
        self._sources = sources

    def files(self) -> DataFrame:
        """Return the price lists not recorded as loaded in the source ledger."""
        price_files = self._sources.price_files.where(is_price_list())
        return price_files.join(self._sources.price_ledger, "file_id", "left_anti")

    def sheet_rows(self, file_ids: Collection[int]) -> DataFrame:
        """Return the feed's price sheet rows for the given files."""
        df = filter_price_sheet(self._sources.price_feed).withColumn(
            "oversized", lit(False)
        )
        return df.where(col("file_id").isin(list(file_ids)))

    def waiting_rows(self) -> DataFrame:
        """Return all pending price sheet rows with their file name and modification time."""
        return skew_aware_join(
            filter_price_sheet(self._sources.price_feed),
            self.files(),
            ["file_id"],
            "inner",
        )

    def archive(self, file_name: str, archived_as: str) -> None:
        """Do nothing: rows stay in the feed, so the load log entry is the only archive record."""

    def has_moved(self, archived_as: str) -> bool:
        """Return False, since files are never removed from the feed."""
        return False


class FolderLanding:
    """Landing zone for a folder of Excel files, which move to the archive folder once loaded.

    Raises ``RuntimeError`` if the JVM cannot list non-ASCII names, unless ``ascii_only`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        archive_folder: str,
        ascii_only: bool = False,
    ):
        self.folder = Location(spark, folder)
        self.archive_folder = Location(spark, archive_folder)
        self._identified: DataFrame | None = None
        if not ascii_only and self.folder.hides_non_ascii_names():
            raise RuntimeError(
                "Start Spark in a UTF-8 locale, or it misses Cyrillic file names."
            )

    def files(self) -> DataFrame:
        """Return the folder's current price lists, with timestamps in the session time zone."""
        self._identified = checkpoint(self.workbooks().drop("file_bytes"))
        return self._identified.selectExpr(
            "workbook_id AS file_id", "file_name", "modified_at"
        )

    def workbooks(self) -> DataFrame:
        """Read the price lists with their content. See ``read_workbook_folder``."""
        return read_workbook_folder(self.folder.spark, self.folder.path)

    def archived_files(self) -> DataFrame:
        """Return the ``file_name`` of each archived price list."""
        names = [{"file_name": name} for name in self.archive_folder.names()]
        return small_frame(self.folder.spark, names, schema(file_name=TEXT)).where(
            is_price_list()
        )

    def sheet_rows(self, file_ids: Collection[int]) -> DataFrame:
        """Decode the given files, skipping any that are invalid or have changed since listing."""
        if self._identified is None:
            self.files()
        is_requested = col("workbook_id").isin(list(file_ids))
        workbooks = _with_content(self._identified.where(is_requested), self.folder)
        return _decode_workbooks(workbooks.where(is_requested))

    def waiting_rows(self) -> DataFrame:
        """Decode all price lists in the folder."""
        return _decode_workbooks(self.workbooks())

    def archive(self, file_name: str, archived_as: str) -> None:
        """Move the file to the archive, keeping any file it replaces under a suffixed name."""
        target = self.archive_folder / archived_as
        if target.exists():
            target.move_to(
                self.archive_folder / f"{archived_as}.replaced-{uuid.uuid4().hex}"
            )
        (self.folder / file_name).move_to(target)

    def has_moved(self, archived_as: str) -> bool:
        """Return whether the archive contains a file with the given name."""
        return (self.archive_folder / archived_as).exists()


class FilteredLanding:
    """Landing zone wrapper that filters out files whose ``file_id`` is in ``excluded_files``."""

    def __init__(self, landing: LandingZone, excluded_files: DataFrame):
        self._landing = landing
        self._taken = excluded_files
        self.sheet_rows = landing.sheet_rows
        self.archive = landing.archive
        self.has_moved = landing.has_moved

    def files(self) -> DataFrame:
        """Return the price lists that are still pending."""
        return self._landing.files().join(self._taken, "file_id", "left_anti")

    def waiting_rows(self) -> DataFrame:
        """Return the price sheet rows of the files that are still pending."""
        return self._landing.waiting_rows().join(self._taken, "file_id", "left_anti")


def _decode_workbooks(workbooks: DataFrame) -> DataFrame:
    prices = to_stored_prices(decode_price_sheets(workbooks)).where(
        col("row_no").isNotNull()
    )
    columns = ["item_code", "price_with_vat", "price_no_vat", "oversized"]
    return prices.select(col("workbook_id").alias("file_id"), *columns)
