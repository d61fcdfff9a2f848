"""Tables maintained alongside the price history: the validated feed and current item prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from stockgap.folders import Location
from stockgap.functions.numbers import zero_if_null
from stockgap.plans.prices import to_price_history, is_valid_price_row, latest_prices
from stockgap.schemas import DATE, DECIMAL, LONG, TEXT, TIME, schema
from stockgap.sinks.merged import UpsertTable
from stockgap.sinks.partitioned import PartitionedTable
from stockgap.sources.landing import TableLanding, filter_price_sheet
from stockgap.sources.tables import Sources

ACCEPTED_VERDICTS = ("ok", "gross_filled")

VALIDATED_ROWS_SCHEMA = schema(
    file_id=LONG,
    row_no=LONG,
    verdict=TEXT,
    i_code=TEXT,
    price_buy_snds=DECIMAL,
    price_buy_nonds=DECIMAL,
)
CURRENT_PRICES_SCHEMA = schema(
    i_code=TEXT,
    ddate=DATE,
    load_date=TIME,
    price_buy_snds=DECIMAL,
    price_buy_nonds=DECIMAL,
)


def classify_feed_rows(feed: DataFrame) -> DataFrame:
    """Label each price-sheet row with a ``verdict`` based on the price load's validation rules."""
    gross = col("price_with_vat")
    verdict = (
        when(col("price_no_vat").isNull(), "no_net_price")
        .when(col("item_code").isNull(), "no_code")
        .when(gross.isNull(), "gross_filled")
        .otherwise("ok")
    )
    return filter_price_sheet(feed).select(
        "file_id",
        "row_no",
        verdict.alias("verdict"),
        col("item_code").alias("i_code"),
        when(is_valid_price_row(), zero_if_null(gross))
        .otherwise(gross)
        .alias("price_buy_snds"),
        col("price_no_vat").alias("price_buy_nonds"),
    )


def validate_feed(
    feed: DataFrame, output: Location
) -> tuple[PartitionedTable, PartitionedTable]:
    """Write each price-sheet row to the clean or quarantine table and return both tables."""
    folder = output / "validated_feed"
    target_table = when(col("verdict").isin(*ACCEPTED_VERDICTS), "clean").otherwise(
        "quarantine"
    )
    parent_table = PartitionedTable(
        folder, schema(VALIDATED_ROWS_SCHEMA, table=TEXT), ("table", "verdict"), False
    )
    parent_table.replace(classify_feed_rows(feed).withColumn("table", target_table))
    clean, quarantine = (
        PartitionedTable(folder / f"table={name}", VALIDATED_ROWS_SCHEMA, "verdict")
        for name in ("clean", "quarantine")
    )
    return clean, quarantine


def upsert_current_prices(sources: Sources, output: Location) -> UpsertTable:
    """Upsert the price history and all pending files into a table with one row per item.

    Prices from a file are timestamped with its modification time and the latest price is kept,
    so merges are order-independent and idempotent.
    """
    table = UpsertTable(
        output / "current_prices", CURRENT_PRICES_SCHEMA, "i_code", latest_prices
    )
    pending_prices = to_price_history(
        TableLanding(sources).waiting_rows(), "modified_at"
    )
    table.merge(sources.price_history.unionByName(pending_prices))
    return table
