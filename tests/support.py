"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import SCHEMAS, get_table_path

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,4)": pa.decimal128(18, 4),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_invoice_line(**overrides) -> dict:
    """Build a valid sale line with optional overrides. Timestamps and prices may be strings."""
    row = {
        "invoice_no": "100",
        "stock_code": "A1",
        "description": "MUG",
        "quantity": 1,
        "invoice_date": "2024-05-01 10:00",
        "unit_price": "2.5",
        "customer_id": 1,
        "country": "United Kingdom",
        "batch_no": 1,
        "received_at": "2024-05-01 10:05",
        **overrides,
    }
    parsers = {
        "invoice_date": datetime.fromisoformat,
        "received_at": datetime.fromisoformat,
        "unit_price": Decimal,
    }
    return row | {
        key: parse(row[key])
        for key, parse in parsers.items()
        if isinstance(row[key], str)
    }


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's schema; line_id defaults to the row number."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema((name, ARROW_TYPES[data_type]) for name, data_type in columns)
    rows_with_ids = [
        {"line_id": line_id, **row} for line_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_ids, schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables and return its column names and rows."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for name in SCHEMAS:
            connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_numeric = [repr(value) for value in row if not isinstance(value, int | float)]
    return non_numeric, [value for value in row if isinstance(value, int | float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, with a float tolerance to allow for summation order."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    rows, expected = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    assert len(rows) == len(expected), f"{rows[:10]} != {expected[:10]}"
    for row, expected_row in zip(rows, expected, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert actual.columns == columns
    assert_rows_equal(actual, rows)
