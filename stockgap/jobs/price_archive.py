"""Batch jobs that validate and import Excel price lists and rebuild the price history from them."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import StructType

from stockgap.folders import Location
from stockgap.jobs.mart_refresh import restate_prices
from stockgap.operators.joins import skew_aware_join
from stockgap.plans.prices import clean_prices, to_price_history, is_valid_price_row
from stockgap.schemas import DATE, DOUBLE, LONG, TEXT, TIME, schema
from stockgap.session import checkpoint
from stockgap.sinks.partitioned import PartitionedTable
from stockgap.sinks.warehouse import Warehouse
from stockgap.sources import xlsx
from stockgap.sources.landing import parse_archived_load_time
from stockgap.sources.tables import Sources
from stockgap.sources.workbooks import decode_price_sheets, to_stored_prices

log = logging.getLogger(__name__)

SKIPPED_WORKBOOKS_SCHEMA = schema(workbook_id=LONG, file_name=TEXT, reason=TEXT)

# Keep prices as doubles, as in the Excel cells, so the archive is read back without rounding.
ARCHIVED_PRICES_SCHEMA = schema(
    load_date=TIME,
    ddate=DATE,
    i_code=TEXT,
    price_buy_snds=DOUBLE,
    price_buy_nonds=DOUBLE,
)


def check_workbooks(workbooks: DataFrame) -> DataFrame:
    """Return each workbook's status and its counts of rows, valid rows and missing gross prices."""
    return _summarise_workbooks(decode_price_sheets(workbooks)).drop("file_name")


def import_workbooks(workbooks: DataFrame, output: Location) -> DataFrame:
    """Return all cleaned price rows, recording workbooks with none in ``workbooks_left_out``."""
    sheets = checkpoint(decode_price_sheets(workbooks))
    _report_skipped(_find_workbooks_without_prices(sheets), output)
    return clean_prices(sheets, "workbook_id", "row_no")


def rebuild_history(workbooks: DataFrame, output: Location) -> PartitionedTable:
    """Rebuild the price history from archived workbooks, parsing load times from file names.

    Each load overwrote its whole day, so only the latest load with valid rows is kept per day.
    Workbooks with no load time or no prices are recorded in ``workbooks_left_out``.
    """
    history = PartitionedTable(output / "archived_prices", ARCHIVED_PRICES_SCHEMA)
    history.replace(
        to_price_history(_get_latest_daily_loads(workbooks, output), "load_time")
    )
    return history


def restore_history(
    workbooks: DataFrame, sources: Sources, warehouse: Warehouse, output: Location
) -> list[date]:
    """Restore warehouse prices from the archive, as in ``rebuild_history``, and reprice the mart.

    The restore is idempotent and leaves other price partitions untouched. Rows with a price too
    large to store are recorded in ``rows_left_out``. Returns the restated mart days.
    """
    warehouse.adopt_prices(sources)
    rows = checkpoint(to_stored_prices(_get_latest_daily_loads(workbooks, output)))
    oversized = rows.where("oversized").withColumn("reason", lit("oversized_price"))
    _report_skipped(
        oversized, output, "rows", schema(SKIPPED_WORKBOOKS_SCHEMA, row_no=LONG)
    )
    history = to_price_history(rows, "load_time")
    days = [row.ddate for row in history.select("ddate").distinct().collect()]
    if not days:
        return []
    warehouse.prices.replace(history, days)
    return restate_prices(warehouse.prices.read(), warehouse.mart, min(days))


def _get_latest_daily_loads(workbooks: DataFrame, output: Location) -> DataFrame:
    """Return the valid sheet rows of each day's latest load, with their ``load_time``."""
    has_load_time = parse_archived_load_time().isNotNull()
    sheets = checkpoint(decode_price_sheets(workbooks.where(has_load_time)))
    undated = workbooks.where(~has_load_time).withColumn("reason", lit("no_load_time"))
    _report_skipped(
        _find_workbooks_without_prices(sheets).unionByName(
            undated.to(SKIPPED_WORKBOOKS_SCHEMA)
        ),
        output,
    )

    rows = sheets.where(is_valid_price_row()).withColumn(
        "load_time", parse_archived_load_time()
    )
    by_day = rows.groupBy(col("load_time").cast("date").alias("day"))
    return skew_aware_join(
        rows,
        by_day.agg(F.max("load_time").alias("load_time")),
        ["load_time"],
        "left_semi",
    )


def _summarise_workbooks(sheets: DataFrame) -> DataFrame:
    return sheets.groupBy("workbook_id", "file_name", "status").agg(
        F.count("row_no").alias("sheet_rows"),
        count_if(is_valid_price_row()).alias("kept_rows"),
        count_if(is_valid_price_row() & col("price_with_vat").isNull()).alias(
            "gross_missing"
        ),
    )


def _find_workbooks_without_prices(sheets: DataFrame) -> DataFrame:
    reason = when(col("status") == xlsx.OK, "no_usable_rows").otherwise(col("status"))
    skipped = _summarise_workbooks(sheets).where(col("kept_rows") == 0)
    return skipped.select("workbook_id", "file_name", reason.alias("reason"))


def _report_skipped(
    skipped: DataFrame,
    output: Location,
    kind: str = "workbooks",
    table_schema: StructType = SKIPPED_WORKBOOKS_SCHEMA,
) -> None:
    table = PartitionedTable(output / f"{kind}_left_out", table_schema, "reason")
    table.replace(skipped)
    if count := table.read().count():
        log.warning("%d %s were left out; see %s.", count, kind, table.location.path)
