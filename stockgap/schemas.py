"""Schemas of the tables that the library reads and writes."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
DECIMAL = DecimalType(18, 2)
DECIMAL_SUM = DecimalType(38, 2)


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by nullable ``columns`` in order."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


SOURCE_SCHEMAS = {
    "stock_snapshots": schema(
        snapshot_ts=TIME,
        similars_code=LONG,
        depts=INT,
        storage_code=INT,
        goods_groups=INT,
        amount=DECIMAL,
        reserve=DECIMAL,
        loaded_at=TIME,
    ),
    "buffer_targets": schema(
        ddate=DATE,
        similars_code=LONG,
        buf_sign=TEXT,
        buffer_cfo=DECIMAL,
        buffer_ufo=DECIMAL,
        loaded_at=TIME,
    ),
    "purchase_lists": schema(
        create_date=TIME, similars_code=LONG, sign_defecture=INT, loaded_at=TIME
    ),
    "product_dictionary": schema(
        similars_code=LONG, i_code=TEXT, stm=TEXT, item_name=TEXT
    ),
    "product_master": schema(
        similars_code=LONG,
        concerns=LONG,
        concern_name=TEXT,
        main_concern_name=TEXT,
        i_code=TEXT,
    ),
    "price_history": schema(
        load_date=TIME,
        ddate=DATE,
        i_code=TEXT,
        price_buy_snds=DECIMAL,
        price_buy_nonds=DECIMAL,
    ),
    "price_files": schema(file_id=LONG, file_name=TEXT, modified_at=TIME),
    "price_feed": schema(
        file_id=LONG,
        sheet_name=TEXT,
        row_no=LONG,
        item_code=TEXT,
        price_with_vat=DECIMAL,
        price_no_vat=DECIMAL,
    ),
    "price_ledger": schema(file_id=LONG, loaded_at=TIME),
    "price_workbooks": schema(workbook_id=LONG, file_name=TEXT, file_bytes=BINARY),
    "deliveries": schema(
        delivery_id=LONG,
        similars_code=LONG,
        region=TEXT,
        quantity=DECIMAL,
        order_date=DATE,
        ddate=DATE,
    ),
}

PRICE_HISTORY_SCHEMA = SOURCE_SCHEMAS["price_history"]

MART_SCHEMA = schema(
    ddate=DATE,
    management=TEXT,
    similars_code=LONG,
    concerns=LONG,
    concern_name=TEXT,
    main_concern_name=TEXT,
    i_code=TEXT,
    replenishment=INT,
    no_product=INT,
    sign_db=TEXT,
    sign_defecture=INT,
    amount=DECIMAL_SUM,
    buffer=DECIMAL,
    price_buy_nonds=DECIMAL,
    price_buy_snds=DECIMAL,
)

# The mart exposes the product master's ``i_code`` but looks up prices by the dictionary's. Storing
# that join key too lets a price correction be applied without rereading stock data.
STORED_MART_SCHEMA = schema(MART_SCHEMA, priced_item=TEXT)

DIGEST_SCHEMA = schema(
    run_date=DATE,
    ddate=DATE,
    region=TEXT,
    position_count=LONG,
    short_count=LONG,
    gap_value=DOUBLE,
    unpriced_short=LONG,
    repriced_count=LONG,
)
