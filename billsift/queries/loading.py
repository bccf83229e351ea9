"""Queries for loading, cleaning, exporting and profiling a ledger."""

from pyspark.sql import DataFrame, SparkSession

from billsift.operators import cleaning, feeds, profiling
from billsift.plans.audit import run_erp_audit
from billsift.plans.ingest import export_csv
from billsift.schemas import (
    INVOICE_FEED,
    INVOICES,
    LEDGER_TABLES,
    LINE_FEED,
    LINE_ITEMS,
    QUARANTINE,
)
from billsift.session import scratch_folder
from billsift.sources.csv_files import read_csv_as_strings
from billsift.sources.parquet import ParquetLedger
from billsift.sources.store import Store


def csv_typed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw invoice feed and return the accepted records with typed columns."""
    return feeds.get_accepted_records(
        feeds.parse_feed(ParquetLedger(spark, folder).invoice_feed, INVOICES)
    )


def csv_line_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw line item feed and return the accepted records with typed columns."""
    return feeds.get_accepted_records(
        feeds.parse_feed(ParquetLedger(spark, folder).line_feed, LINE_ITEMS)
    )


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the rejected records from both feeds and return them with their rejection reasons."""
    ledger = ParquetLedger(spark, folder)
    rejected_invoices = feeds.get_rejected_records(
        feeds.parse_feed(ledger.invoice_feed, INVOICES), INVOICE_FEED
    )
    rejected_lines = feeds.get_rejected_records(
        feeds.parse_feed(ledger.line_feed, LINE_ITEMS), LINE_FEED
    )
    store = Store(spark, scratch_folder(spark))
    store.replace(QUARANTINE, rejected_invoices.union(rejected_lines))
    store.commit()
    return store.read(QUARANTINE)


def job_erp_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the raw invoice and line item feeds and return the review queue."""
    ledger = ParquetLedger(spark, folder)
    return run_erp_audit(
        ledger.invoice_feed, ledger.line_feed, scratch_folder(spark)
    ).rows


def csv_dataset_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the four ledger tables to CSV and read the invoices back as strings."""
    ledger = ParquetLedger(spark, folder)
    files = export_csv(
        spark,
        {table.name: ledger.read(table) for table in LEDGER_TABLES},
        scratch_folder(spark),
    )
    return read_csv_as_strings(spark, files[INVOICES.name])


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each party name with the normalized form used for matching."""
    return cleaning.with_normalized_name(
        ParquetLedger(spark, folder).parties.select("party_id", "party_name")
    )


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return each party name variant on the invoices and the number of variants sharing its normalized name."""
    return cleaning.count_name_variants(ParquetLedger(spark, folder).invoices)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the violations of each primary-key, not-null and foreign-key constraint."""
    ledger = ParquetLedger(spark, folder)
    return cleaning.count_constraint_violations(
        ledger.parties, ledger.invoices, ledger.line_items
    )


def line_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign unique, consecutive and deterministic IDs to the line items."""
    return cleaning.with_line_ids(ParquetLedger(spark, folder).line_items)


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report the size of each ledger table and the ledger's label coverage."""
    return profiling.profile_dataset(
        *map(ParquetLedger(spark, folder).read, LEDGER_TABLES)
    )


def leading_zero_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoices whose invoice number has a leading zero."""
    return profiling.find_leading_zero_invoices(ParquetLedger(spark, folder).invoices)


def approx_ledger_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct party counts, distinct invoice number counts and typical amounts per currency."""
    return profiling.estimate_currency_profile(ParquetLedger(spark, folder).invoices)
