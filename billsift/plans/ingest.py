"""Jobs that ingest a ledger from CSV, attach external Parquet tables in place, and export a ledger to CSV."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from billsift import schemas
from billsift.operators import cleaning
from billsift.operators.checks import aggregate_line_sums, with_line_sums
from billsift.operators.frames import create_empty_table, union_by_name
from billsift.operators.profiling import profile_dataset
from billsift.plans.result import JobResult, Reports
from billsift.schemas import (
    GROUND_TRUTH,
    INVOICES,
    LEDGER_TABLES,
    LINE_ITEMS,
    PARTIES,
    Table,
)
from billsift.session import run_concurrently
from billsift.sources.csv_files import read_csv
from billsift.sources.exports import export_tables, find_tables
from billsift.sources.folders import Folder
from billsift.sources.store import Store

REQUIRED_TABLES = (INVOICES, LINE_ITEMS)

# Tables that become stale and must be dropped when the ledger is replaced.
DERIVED_TABLES = (
    schemas.VALIDATION_FINDINGS,
    schemas.DUPLICATE_FINDINGS,
    schemas.REVIEW_QUEUE,
    schemas.BRIEFING,
    schemas.APPLIED_CHANGES,
    schemas.INVOICES_BY_BLOCK,
    schemas.QUARANTINE,
    schemas.SALVAGED_INVOICES,
    schemas.SALVAGED_LINES,
    schemas.UNREADABLE_RECORDS,
)


class KeyConstraintError(ValueError):
    """Raised when a table's primary key contains null or duplicate values."""


def ingest(spark: SparkSession, csv_folder: str, store_folder: str) -> JobResult:
    """Load and clean a ledger's CSV files, overwrite the stored ledger, and clear its findings.

    Line items are numbered in file order. Returns the stored invoices with the count and sum of their line items.
    An inch mark in an unquoted field is read as text. Any other malformed input fails the job with its file and line
    and leaves the store unchanged; use `plans.salvage` to load such files.
    """
    source_paths = find_csv_tables(spark, csv_folder)
    store = Store(spark, store_folder)
    available_tables = [table for table in LEDGER_TABLES if table.name in source_paths]

    def read_table(table: Table) -> DataFrame:
        position_column = "line_id" if table is LINE_ITEMS else None
        return read_csv(
            spark, source_paths[table.name], table, position_column, inch_marks=True
        )

    tables = run_concurrently(
        spark, *(partial(read_table, table) for table in available_tables)
    )
    write_ledger(
        store,
        dict(zip(source_paths, tables, strict=True)),
        compute_source_fingerprint(spark, csv_folder),
    )
    store.commit()
    invoices = store.read(schemas.STORED_INVOICES).select(
        *INVOICES.columns, "party_name_norm"
    )
    return JobResult(
        with_line_sums(invoices, aggregate_line_sums(store.read(LINE_ITEMS))),
        _build_ledger_reports(store),
    )


def attach(spark: SparkSession, parquet_folder: str, store_folder: str) -> JobResult:
    """Register the `<name>.parquet` tables in `parquet_folder` as the store's ledger, without cleaning or copying them."""
    source = Folder(spark, parquet_folder)
    store = Store(spark, store_folder)
    store.drop(*LEDGER_TABLES, *DERIVED_TABLES)
    for table in LEDGER_TABLES:
        if source.exists(f"{table.name}.parquet"):
            store.attach(table, source.path(f"{table.name}.parquet"))
    if not store.has(INVOICES):
        raise FileNotFoundError(
            f"there is no {INVOICES.name}.parquet in {parquet_folder}"
        )
    store.commit()
    return JobResult(store.read(INVOICES), _build_ledger_reports(store))


def export_csv(
    spark: SparkSession, ledger: Mapping[str, DataFrame], csv_folder: str
) -> dict[str, str]:
    """Export ledger tables, keyed by name, overwriting any previous export. Returns each table's CSV folder."""
    tables = {
        table.name: ledger[table.name].select(table.columns)
        for table in LEDGER_TABLES
        if table.name in ledger
    }
    return export_tables(
        spark, tables, csv_folder, superseded=[table.name for table in LEDGER_TABLES]
    )


def find_csv_tables(spark: SparkSession, csv_folder: str) -> dict[str, str]:
    """Return the path of each ledger table's `<name>.csv`, which may be a file or a folder of files."""
    paths = find_tables(spark, csv_folder, [table.name for table in LEDGER_TABLES])
    for table in REQUIRED_TABLES:
        if table.name not in paths:
            raise FileNotFoundError(f"there is no {table.name}.csv in {csv_folder}")
    return paths


def compute_source_fingerprint(spark: SparkSession, csv_folder: str) -> str:
    """Return a fingerprint that changes whenever any of the ledger's CSV files changes."""
    return " ".join(
        map(
            Folder(spark, csv_folder).fingerprint,
            find_csv_tables(spark, csv_folder).values(),
        )
    )


def write_ledger(
    store: Store, ledger: Mapping[str, DataFrame], source_fingerprint: str | None = None
) -> None:
    """Clean and write all four tables, using empty ones for any not in `ledger`, and validate keys. Does not commit."""
    spark = store.spark

    def get_table_or_empty(table: Table) -> DataFrame:
        return (
            ledger[table.name]
            if table.name in ledger
            else create_empty_table(spark, table)
        )

    def ensure_line_ids(lines: DataFrame) -> DataFrame:
        return lines if "line_id" in lines.columns else cleaning.with_line_ids(lines)

    run_concurrently(
        spark,
        lambda: store.replace(
            schemas.STORED_PARTIES,
            cleaning.with_normalized_name(get_table_or_empty(PARTIES)),
        ),
        lambda: store.replace(
            schemas.STORED_INVOICES,
            cleaning.clean_invoices(get_table_or_empty(INVOICES)),
            source_fingerprint,
        ),
        lambda: store.replace(
            schemas.STORED_LINES, ensure_line_ids(get_table_or_empty(LINE_ITEMS))
        ),
        lambda: store.replace(GROUND_TRUTH, get_table_or_empty(GROUND_TRUTH)),
    )
    store.drop(*DERIVED_TABLES)
    key_checks = union_by_name(
        cleaning.count_key_violations(table.name, store.read(table), *table.key)
        for table in (PARTIES, INVOICES)
    )
    if failed_checks := key_checks.filter("violations > 0").collect():
        raise KeyConstraintError(
            "; ".join(
                f"{row.table_name}.{row.column_name} breaks {row.rule} {row.violations} times"
                for row in failed_checks
            )
        )


def read_ledger(store: Store) -> tuple[DataFrame, DataFrame]:
    """Read the stored invoices and line items. Either may be empty, but a missing table raises `FileNotFoundError`."""
    for table in REQUIRED_TABLES:
        if not store.has(table):
            raise FileNotFoundError(f"the store in {store.folder} has no {table.name}")
    return store.read(INVOICES), store.read(LINE_ITEMS)


def _build_ledger_reports(store: Store) -> Reports:
    return {
        "Rows per table": lambda: profile_dataset(*map(store.read, LEDGER_TABLES)),
        "Constraints": lambda: cleaning.count_constraint_violations(
            *map(store.read, (PARTIES, INVOICES, LINE_ITEMS))
        ),
    }
