"""Lossless reading and writing of RFC 4180 CSV files with headers.

Preserves leading zeros, decimal precision, surrounding whitespace, quotes and line breaks.
"""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.functions.csv_cells import unescape_field, split_record, cast_field
from billsift.functions.text import select_with_barrier
from billsift.schemas import Table
from billsift.sources.csv_records import read_records

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Cast every column to string: amounts with two decimals and no exponent, dates as YYYY-MM-DD."""
    return df.selectExpr(*(f"string({column}) AS {column}" for column in df.columns))


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as CSV to a new directory. Reading the part files in name order preserves row order.

    Nulls and empty strings are both written as empty fields.
    """
    cast_to_strings(df).write.options(**_CSV_OPTIONS).csv(path)


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, as string columns.

    Empty fields become null. A record with the wrong number of fields fails the read.
    """
    header_names, records_df = _split_records(
        spark, path, inch_marks=False, numbered=False
    )
    return records_df.select(
        *(
            F.expr(unescape_field(f"cells[{i}]")).alias(name)
            for i, name in enumerate(header_names)
        )
    )


def read_csv(
    spark: SparkSession,
    path: str,
    table: Table,
    position_col: str | None = None,
    inch_marks: bool = False,
) -> DataFrame:
    """Read CSV files with the schema of `table`, matching columns by header name. Missing columns are null.

    A malformed record or invalid value fails the read with its file and line number. With `inch_marks`, quotes in
    unquoted fields are treated as literals. If `position_col` is set, a 1-based record number is added as the first
    column under that name. Evaluation is lazy, so the files must not change until the result has been consumed.
    """
    header_names, records_df = _split_records(
        spark, path, inch_marks, numbered=bool(position_col)
    )
    if table.columns[0] not in header_names:
        raise ValueError(f"{path} has no column {table.columns[0]}")
    if duplicate_columns := [
        column for column in table.columns if header_names.count(column) > 1
    ]:
        raise ValueError(f"{path} has more than one column {duplicate_columns[0]}")

    def build_cast_expr(column: str, data_type: str) -> str:
        if column not in header_names:
            return f"CAST(NULL AS {data_type})"
        if data_type == "string":
            return column
        error_expr = _raise_error_expr(
            f"{table.name}.{column} is not a valid {data_type}", column
        )
        return f"coalesce({cast_field(column, data_type)}, nvl2({column}, {error_expr}, NULL))"

    string_exprs = (
        f"{unescape_field(f'cells[{header_names.index(column)}]')} AS {column}"
        for column in table.columns
        if column in header_names
    )
    cast_exprs = (
        f"{build_cast_expr(column, data_type)} AS {column}"
        for column, data_type in table.types.items()
    )
    return records_df.selectExpr("*", *string_exprs).selectExpr(
        *([f"position AS {position_col}"] if position_col else []), *cast_exprs
    )


def _split_records(
    spark: SparkSession, path: str, inch_marks: bool, numbered: bool
) -> tuple[list[str], DataFrame]:
    """Return the header names and the records split into `cells`, validating field counts and skipping blank lines."""
    headers, records_df = read_records(spark, path, inch_marks, numbered)
    header_names = next(csv.reader(list(headers.values())[:1]), [])
    for file, header in headers.items():
        if next(csv.reader([header])) != header_names:
            raise ValueError(
                f"in {file}, the header does not conform to that of the first file"
            )
    non_blank_df = records_df.filter("record <> ''")
    parsed_df = non_blank_df.selectExpr(
        "*", select_with_barrier(f"{split_record('record', inch_marks)} AS cells")
    )
    validated_cells_expr = f"""CASE
        WHEN cells IS NULL THEN {_raise_error_expr("Unescaped quote or line break in", "record")}
        WHEN size(cells) <> {len(header_names)} THEN {_raise_error_expr(f"Not {len(header_names)} cells in", "record")}
        ELSE cells
    END AS cells"""
    return header_names, parsed_df.selectExpr(
        "file",
        "line_no",
        *(["position"] if numbered else []),
        select_with_barrier(validated_cells_expr),
    )


def _raise_error_expr(message: str, value_expr: str) -> str:
    return f"raise_error(concat(file, ', line ', line_no, ': {message}: ', left({value_expr}, 200)))"
