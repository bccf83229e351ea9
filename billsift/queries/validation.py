"""Queries for integrity checks and reconciliations."""

from pyspark.sql import DataFrame, SparkSession

from billsift.operators import checks, reconciliation
from billsift.plans.validate import validate
from billsift.queries.workspace import scratch_store
from billsift.sources.parquet import ParquetLedger


def job_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the four integrity checks on every invoice, store the findings and return them."""
    return validate(spark, scratch_store(spark, folder)).rows


def rule_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return violations of the three user-defined payment rules."""
    return checks.apply_rules(
        ParquetLedger(spark, folder).invoices, checks.PAYMENT_RULES
    )


def findings_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count findings and flagged invoices, per check and overall."""
    ledger = ParquetLedger(spark, folder)
    return checks.summarize_findings(
        checks.check_invoices(ledger.invoices, ledger.line_items)
    )


def findings_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first six findings, ordered by check and record."""
    ledger = ParquetLedger(spark, folder)
    return checks.preview_findings(
        checks.check_invoices(ledger.invoices, ledger.line_items)
    )


def findings_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize invoice data quality by month for payables and receivables."""
    ledger = ParquetLedger(spark, folder)
    return checks.summarize_findings_by_month(ledger.invoices, ledger.line_items)


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each invoice's amount and tax from its line items."""
    return reconciliation.compute_invoice_totals(
        ParquetLedger(spark, folder).line_items
    )


def due_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each invoice's stated due date with the date derived from its payment terms."""
    return reconciliation.compute_due_dates(ParquetLedger(spark, folder).invoices)


def line_sum_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between invoice headers and line items, including orphan line items."""
    ledger = ParquetLedger(spark, folder)
    return reconciliation.reconcile_lines(ledger.invoices, ledger.line_items)


def sum_error_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the line items of invoices that fail the sum check, flagging those likely to cause the mismatch."""
    ledger = ParquetLedger(spark, folder)
    return reconciliation.get_sum_error_evidence(ledger.invoices, ledger.line_items)
