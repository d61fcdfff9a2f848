"""Decode Excel price lists into DataFrames. Each workbook is decoded on an executor."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from stockgap.schemas import DECIMAL, LONG, TEXT, schema
from stockgap.sources import xlsx

# Sheet name and column headers of a supplier's price list. The item header's suffix varies.
PRICE_SHEET = "products_stm_only"
ITEM_HEADER = "Код товара"
GROSS_HEADER = "Закупочная цена с НДС"
NET_HEADER = "Закупочная цена без НДС"

_CELLS_SCHEMA = schema(
    workbook_id=LONG,
    file_name=TEXT,
    status=TEXT,
    row_no=LONG,
    cells=ArrayType(schema(kind=TEXT, text=TEXT)),
)
_ROWS_PER_BATCH = 10_000

# Pickle the decoder by value so this library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(xlsx)


def decode_price_sheets(workbooks: DataFrame) -> DataFrame:
    """Decode workbooks (``workbook_id``, ``file_name``, ``file_bytes``) into raw price rows.

    Each sheet row yields ``row_no``, ``item_code``, ``price_with_vat`` and ``price_no_vat``. Each
    workbook also yields one row with these columns null, so even an unusable workbook reports its
    ``status``: ``ok``, ``unreadable``, ``no_sheet``, ``no_column`` or ``empty``.
    """
    header_patterns = [
        re.compile(pattern)
        for pattern in (ITEM_HEADER, rf"{GROSS_HEADER}\Z", rf"{NET_HEADER}\Z")
    ]
    row_type = pa.struct(to_arrow_schema(_CELLS_SCHEMA))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded_rows = []
        for batch in batches:
            for values in zip(*batch.columns, strict=True):
                *metadata, content = (value.as_py() for value in values)
                status, rows = xlsx.read_columns(content, PRICE_SHEET, header_patterns)
                decoded_rows.extend(
                    (*metadata, status, *row) for row in [(None, None), *rows]
                )
                if len(decoded_rows) >= _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(decoded_rows, row_type)
                    )
                    decoded_rows = []
        yield pa.RecordBatch.from_struct_array(pa.array(decoded_rows, row_type))

    item, gross, net = (col("cells")[index] for index in range(3))
    return (
        _repartition_for_decoding(
            workbooks.select("workbook_id", "file_name", "file_bytes")
        )
        .mapInArrow(decode_batches, _CELLS_SCHEMA)
        .withColumns(
            {
                "item_code": _parse_item_code(item),
                "price_with_vat": _parse_price(gross),
                "price_no_vat": _parse_price(net),
            }
        )
        .drop("cells")
    )


def to_stored_prices(df: DataFrame) -> DataFrame:
    """Cast both decoded prices to the price history's decimal type, rounding half away from zero.

    If either price overflows, the row is flagged ``oversized`` and both prices are set to null.
    """
    prices = {
        name: col(name).try_cast(DECIMAL) for name in ("price_with_vat", "price_no_vat")
    }
    gross_overflow, net_overflow = (
        col(name).isNotNull() & prices[name].isNull() for name in prices
    )
    return df.withColumn("oversized", gross_overflow | net_overflow).withColumns(
        {name: when(~col("oversized"), price) for name, price in prices.items()}
    )


def _repartition_for_decoding(workbooks: DataFrame) -> DataFrame:
    """Repartition a scan with few splits across all cores; decoding costs far more than reading."""
    parallelism = workbooks.sparkSession.sparkContext.defaultParallelism
    return (
        workbooks
        if workbooks.rdd.getNumPartitions() > parallelism
        else workbooks.repartition(parallelism)
    )


def _parse_price(cell: Column) -> Column:
    """Parse a finite number from a numeric cell. Text cells yield null even if they look numeric."""
    number = cell["text"].try_cast("double")
    return when((cell["kind"] == xlsx.NUMBER) & (F.abs(number) < float("inf")), number)


def _parse_item_code(cell: Column) -> Column:
    """Return a text cell unchanged, or the digits of a code that Excel stored as an integer."""
    digits = cell["text"].try_cast("decimal(38, 0)").cast("string")
    return when(cell["kind"] == xlsx.TEXT, cell["text"]).when(
        _parse_price(cell) % 1 == 0, digits
    )
