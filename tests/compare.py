"""Helpers for comparing Spark results with each other and with DuckDB query results."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from stockgap.schemas import SOURCE_SCHEMAS


def run_sql(sql: str, data_dir: str | Path, **tables: DataFrame) -> pa.Table:
    """Run SQL in DuckDB, registering ``tables`` and the source tables in ``data_dir`` as views."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        for name in SOURCE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).to_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect sorted rows with decimals cast to floats, optionally selecting only ``columns``."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def to_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a result to a sorted pandas DataFrame with decimals cast to floats."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _normalise_table(table).to_pandas(date_as_object=False)


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert equal columns, types and rows. Row order is ignored; duplicate counts must match."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _column_types(actual_table) == _column_types(expected_table)
    assert actual_table.num_rows == expected_table.num_rows
    for row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table), strict=True
    ):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (f.name, pa.float64() if pa.types.is_decimal(f.type) else f.type)
        for f in table.schema
    ]


def _normalise_table(table: pa.Table) -> pa.Table:
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    columns = [
        (
            column.cast(pa.string()).cast(pa.float64())
            if pa.types.is_decimal(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(column.to_pylist() for column in _normalise_table(table).columns),
            strict=True,
        )
    )


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-12)
    return a == b
