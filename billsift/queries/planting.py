"""Queries that inject synthetic defects into a ledger and check whether the audit detects them."""

from pyspark.sql import DataFrame, SparkSession

from billsift.operators.defects import InjectedLedger
from billsift.operators.drills import evaluate_injected_integrity_defects
from billsift.plans.plant import run_injection_test, inject_defects
from billsift.session import scratch_folder
from billsift.sources.parquet import ParquetLedger


def job_plant_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Export the ledger with injected duplicates and integrity errors, and return its ground truth."""
    ledger = ParquetLedger(spark, folder)
    return inject_defects(
        ledger.invoices, ledger.line_items, scratch_folder(spark)
    ).rows


def planted_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full invoice table with injected duplicates and integrity errors."""
    return _build_injected_ledger(spark, folder).invoices


def planted_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return all line items, including those of the injected duplicates."""
    return _build_injected_ledger(spark, folder).line_items


def plant_duplicate_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Generate near-duplicates of clean invoices for the four known problem types."""
    return _build_injected_ledger(spark, folder).copies()


def plant_integrity_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Corrupt one field per invoice in a sample of clean invoices."""
    return _build_injected_ledger(spark, folder).edits()


def planted_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Report which injected duplicates are detected by fuzzy and exact matching."""
    ledger = ParquetLedger(spark, folder)
    return run_injection_test(ledger.invoices, ledger.line_items).rows


def integrity_vs_answer_key(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the injected integrity errors with the validation findings."""
    return evaluate_injected_integrity_defects(_build_injected_ledger(spark, folder))


def _build_injected_ledger(spark: SparkSession, folder: str) -> InjectedLedger:
    ledger = ParquetLedger(spark, folder)
    return InjectedLedger(ledger.invoices, ledger.line_items)
