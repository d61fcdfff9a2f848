"""Source table builders for tests. All names, codes and values are synthetic."""

import random
import uuid
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stockgap.schemas import SOURCE_SCHEMAS

DAY = date(2024, 1, 10)
SHEET = "products_stm_only"


def january(day):
    """Return the date for the given day of January 2024."""
    return date(2024, 1, day)


def snapshot_row(
    amount, at="18:00:00", day=DAY, code=1, reserve=0, place=(10, 31, 7), loaded=None
):
    """Build a ``stock_snapshots`` row; ``place`` is a (department, storage, goods group) tuple."""
    return (f"{day} {at}", code, *place, amount, reserve, loaded or f"{day} {at}")


def target_row(central=0, south=0, day=DAY, code=1, method="DB", loaded=None):
    """Build a ``buffer_targets`` row."""
    return (day, code, method, central, south, loaded or f"{day} 02:00:00")


def purchase_row(flag=1, at="09:00:00", day=DAY, code=1, loaded=None):
    """Build a ``purchase_lists`` row."""
    return (f"{day} {at}", code, flag, loaded or f"{day} {at}")


def entry(code=1, item="A", label="СТМ"):
    """Build a ``product_dictionary`` row."""
    return (code, item, label, "pack")


def product(code=1, item="A", maker=7, name="Maker", owner="Owner"):
    """Build a ``product_master`` row."""
    return (code, maker, name, owner, item)


def price_row(net, gross=0, day=DAY, item="A", at="06:12:00"):
    """Build a ``price_history`` row."""
    return (f"{day} {at}", day, item, gross, net)


def delivery_row(quantity, ordered=DAY, received=None, code=1, region="ЦС", number=1):
    """Build a ``deliveries`` row."""
    return (number, code, region, quantity, ordered, received)


def price_feed_rows(file_id, *rows, name=SHEET):
    """Build the ``price_feed`` rows for one sheet from (item, gross, net) tuples."""
    return [(file_id, name, row_no, *row) for row_no, row in enumerate(rows, start=2)]


def add_file(data_dir: Path, name: str, rows: list[tuple]) -> None:
    """Append rows to a source table as a new Parquet file."""
    schema = to_arrow_schema(SOURCE_SCHEMAS[name])
    columns = [
        pa.array([_serialize_value(row[column_index]) for row in rows]).cast(field.type)
        for column_index, field in enumerate(schema)
    ]
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(columns, schema=schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all source tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    for name in SOURCE_SCHEMAS:
        add_file(data_dir, name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def _serialize_value(value: object) -> bytes | str | None:
    return value if value is None or isinstance(value, bytes) else str(value)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random low-cardinality tables with frequent ties, duplicates, nulls and boundary values."""
    rng = random.Random(seed)
    pick = rng.choice
    days = [date(2024, 1, 28) + timedelta(n) for n in range(36) if n != 9]
    codes = [0, 1, 2, 3, 4, 5, 6, 7, -8, 2**40]
    items = ["A", "a", "A ", "B", "C", "D", "E", "F", "G", "Я", "", "-"]
    names = ["Alfa", "Beta", "Gamma", "Дельта", "alfa", "😀", "ﬁ", None]
    times = [
        "00:00:00",
        "07:30:00",
        "07:30:00",
        "15:59:59",
        "16:00:00",
        "20:00:00",
        "23:59:59",
    ]
    locations = [
        (10, 31, 7),
        (10, 31, 7),
        (15, 34, 25),
        (15, 36, 26),
        (26, 39, 31),
        (126, 31, 7),
    ]
    excluded_locations = [(10, 40, 7), (26, 31, 44)]
    net_prices = [10, 10, 10, 10.01, 20, 2, 0.05, 1000, 0, -3]
    gross_prices = [11, 11, 12, 10.05, 9.95, 22, 0, -1]

    def random_load_time(day: date) -> datetime:
        refresh_time = datetime.fromisoformat(f"{day} 06:12:00") + timedelta(
            pick([0, 0, 1, 1, 3, 3, 9])
        )
        return refresh_time + timedelta(microseconds=pick([-1, 0, 0, 1]))

    def generate_with_duplicates(count: int, make_row) -> list[tuple]:
        rows = [make_row(pick(days)) for _ in range(count)]
        return rows + rng.sample(rows, count // 10)

    def random_snapshot_row(day: date) -> tuple:
        amount = pick([0, 1, 2, 3, 3.33, 10, 40, -2, None])
        reserve = pick([0, 0, 0, 1, 9, -1, None])
        snapshot_time = pick(times)
        code = pick(codes)
        location = pick(locations + excluded_locations)
        return snapshot_row(
            amount, snapshot_time, day, code, reserve, location, random_load_time(day)
        )

    def random_target_row(day: date) -> tuple:
        sizes = [3, 6, 9, 9.99, 10, 30, 30, 0.01, 0, -6, None]
        method = pick(["DB", "DB", "DB APT", "Symphony", "db", "DB ", None])
        return target_row(
            pick(sizes),
            pick(sizes),
            day,
            pick([*codes, 99]),
            method,
            random_load_time(day),
        )

    def random_purchase_row(day: date) -> tuple:
        return purchase_row(
            pick([0, 1, 1, 2, None]),
            pick(times),
            day,
            pick([*codes, None]),
            random_load_time(day),
        )

    def random_price_row(day: date) -> tuple:
        day -= timedelta(pick([0, 0, 40]))
        return price_row(
            pick(net_prices),
            pick(gross_prices),
            day,
            pick(items[:7] + items[9:]),
            pick(times[:3]),
        )

    def random_delivery_row(day: date) -> tuple:
        received = pick(
            [
                None,
                *(day + timedelta(lead_days) for lead_days in (-1, 0, 1, 1, 2, 3, 9)),
            ]
        )
        quantity = pick([0.01, 1, 1, 3, 0, -1, None])
        region = pick(["ЦС", "РС", "цс", "PC", None])
        ordered = pick([day, day, None])
        return delivery_row(
            quantity, ordered, received, pick(codes), region, pick(range(10**9))
        )

    extensions = [".xlsx"] * 6 + [".xlsx.xlsx", ".XLSX", ".csv"]
    files = [
        (
            n,
            pick(["p", "p", "п", ".p"]) + pick(extensions),
            f"{pick(days)} 06:12:0{pick([0, 0, 1])}",
        )
        for n in rng.sample(range(100), 40)
    ]
    feed_rows = []
    for file_id in [*(file[0] for file in files), 777]:
        for sheet_name in (SHEET, "other"):
            sheet_rows = [
                (
                    pick([*items, None]),
                    pick([*gross_prices, None]),
                    pick([*net_prices, None, None]),
                )
                for _ in range(pick([0, 1, 1, 9, 9, 9, 9, 9]))
            ]
            feed_rows += price_feed_rows(file_id, *sheet_rows, name=sheet_name)
    constant_stock_rows = [
        snapshot_row(5, at, day, code=50)
        for day in days
        for at in ("08:00:00", "18:00:00")
    ]
    labels = ["СТМ", "СТМ", "СТМ", "стм", "CTM", None]
    return {
        "stock_snapshots": generate_with_duplicates(2500, random_snapshot_row)
        + constant_stock_rows,
        "buffer_targets": generate_with_duplicates(900, random_target_row),
        "purchase_lists": generate_with_duplicates(300, random_purchase_row),
        "product_dictionary": generate_with_duplicates(
            40,
            lambda _: entry(pick([*codes, None]), pick([*items, None]), pick(labels)),
        ),
        "product_master": generate_with_duplicates(
            16,
            lambda _: product(
                pick(codes),
                pick([*items, None]),
                pick([1, 1, 2, None]),
                pick(names),
                pick(names),
            ),
        ),
        "price_history": generate_with_duplicates(200, random_price_row),
        "price_files": files,
        "price_feed": feed_rows,
        "price_ledger": [(pick(range(100)), "2024-01-01 06:12:00") for _ in range(15)],
        "deliveries": generate_with_duplicates(300, random_delivery_row),
    }
