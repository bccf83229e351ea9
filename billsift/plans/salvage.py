"""The job that recovers records from malformed CSV files and reports the locations of unparseable ones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from billsift.operators.cleaning import clean_invoices
from billsift.operators.feeds import parse_feed
from billsift.operators.frames import get_latest_per_key, union_by_name, aggregate_by
from billsift.plans.ingest import DERIVED_TABLES, find_csv_tables
from billsift.plans.result import JobResult
from billsift.schemas import (
    INVOICES,
    LEDGER_TABLES,
    LINE_ITEMS,
    SALVAGED_INVOICES,
    SALVAGED_LINES,
    STORED_INVOICES,
    UNREADABLE_RECORDS,
    Table,
)
from billsift.session import run_concurrently
from billsift.sources.damaged_csv import recover_records
from billsift.sources.store import Store

SOURCE_LOCATION_COLUMNS = ("file", "line_no", "n_lines")
PREVIEW_ROWS = 10


def salvage(spark: SparkSession, csv_folder: str, store_folder: str) -> JobResult:
    """Load `invoices.csv` and `line_items.csv`, each a file or folder, tolerating any headers and malformed records.

    Parsed records are stored with typed columns, and rejected records with their reason and raw text. Both include
    the source file and line number. Parsed records also become the store's ledger, ready for auditing. Its invoices
    are deduplicated on `record_id`, keeping the last by file name and line number. The output overwrites any
    previous run in a single commit.

    Returns one row per record, with a null `reason` if it was parsed successfully.
    """
    source_paths = find_csv_tables(spark, csv_folder)
    invoices, lines = run_concurrently(
        spark,
        *(
            partial(read_damaged, spark, source_paths[table.name], table)
            for table in (INVOICES, LINE_ITEMS)
        ),
    )
    store = Store(spark, store_folder)
    store.drop(*LEDGER_TABLES, *DERIVED_TABLES)

    def write_invoices() -> None:
        store.replace(SALVAGED_INVOICES, invoices.filter("reason IS NULL"))
        latest_invoices = get_latest_per_key(
            store.read(SALVAGED_INVOICES), INVOICES.key, *SALVAGED_INVOICES.key
        )
        store.replace(STORED_INVOICES, clean_invoices(latest_invoices))

    def write_lines() -> None:
        store.replace(SALVAGED_LINES, lines.filter("reason IS NULL"))
        store.attach(LINE_ITEMS, store.path(SALVAGED_LINES))

    rejected_df = _union_with_table_name(invoices, lines).filter("reason IS NOT NULL")
    run_concurrently(
        spark,
        write_invoices,
        write_lines,
        partial(store.replace, UNREADABLE_RECORDS, rejected_df),
    )
    store.commit()

    rejected_df = store.read(UNREADABLE_RECORDS)
    records = union_by_name(
        [
            rejected_df,
            _union_with_table_name(
                store.read(SALVAGED_INVOICES), store.read(SALVAGED_LINES)
            ),
        ]
    )
    group_keys = ["table_name", "coalesce(reason, 'loaded') AS outcome"]
    reports = {
        "Records": lambda: aggregate_by(
            records, group_keys, "count(*) AS n_records"
        ).orderBy("table_name", "outcome"),
        "First unreadable records": lambda: rejected_df.orderBy(
            *UNREADABLE_RECORDS.key
        ).limit(PREVIEW_ROWS),
    }
    return JobResult(
        records, reports, {UNREADABLE_RECORDS.name: store.path(UNREADABLE_RECORDS)}
    )


def read_damaged(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Return each record at `path` with its source location and the columns of `table` or a rejection `reason`."""
    records = recover_records(spark, path).withColumnsRenamed(
        {"header": "csv_header", "record": "csv_record"}
    )
    return parse_feed(records, table, SOURCE_LOCATION_COLUMNS, inch_marks=True)


def _union_with_table_name(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    table_dfs = ((INVOICES, invoices), (LINE_ITEMS, lines))
    return union_by_name(
        df.selectExpr(f"'{table.name}' AS table_name", "*") for table, df in table_dfs
    )
