"""Helpers for comparing DataFrames with each other and with DuckDB results."""

import csv
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from billsift.queries.sql import load_sql
from tests.ledgers import INPUT_TABLES


def run_sql(folder, sql):
    """Run `sql` in DuckDB against the ledger in `folder` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(folder, query_name):
    """Return a query's expected result by running its reference SQL against the ledger in `folder`."""
    return run_sql(folder, load_sql(query_name))


def read_csv_rows(folder):
    """Read a folder of CSV files into dicts, in file name order, without using Spark."""
    rows = []
    for part in sorted(Path(folder.removeprefix("file:")).glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file, strict=True)
    return rows


def row_counts(data):
    """Count the occurrences of each row in a DataFrame or Arrow table."""
    table = data.toArrow() if hasattr(data, "toArrow") else data
    return Counter(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual, expected):
    """Assert that columns match in order and rows match in any order. Doubles are compared exactly."""
    assert actual.columns == expected.schema.names
    actual = row_counts(actual)
    expected = row_counts(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_same_types(actual, expected):
    """Assert that column types match the reference SQL, ignoring DuckDB's choice of widths. Integers must be 64-bit."""

    def widen_decimal(dtype):
        return pa.decimal128(38, dtype.scale) if pa.types.is_decimal(dtype) else dtype

    def to_expected_type(dtype):
        return (
            pa.int64()
            if pa.types.is_integer(dtype)
            or widen_decimal(dtype) == pa.decimal128(38, 0)
            else widen_decimal(dtype)
        )

    actual_types = {
        field.name: widen_decimal(field.type)
        for field in to_arrow_schema(actual.schema)
    }
    assert actual_types == {
        field.name: to_expected_type(field.type) for field in expected.schema
    }


def to_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_nulls_first_key,
    )


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]
