"""Queries for the review queue and the views used by reviewers and controllers."""

from pyspark.sql import DataFrame, SparkSession

from billsift.operators import queue, risk
from billsift.operators.checks import check_invoices
from billsift.operators.duplicate_graph import DuplicateGraph
from billsift.operators.feedback import exclude_dismissed_pairs
from billsift.operators.linkage import flag_duplicates
from billsift.plans.audit import write_all_findings
from billsift.plans.report import export_worklist, report
from billsift.plans.review import review
from billsift.plans.validate import validate
from billsift.queries.workspace import scratch_store
from billsift.session import scratch_folder
from billsift.sources.parquet import ParquetLedger
from billsift.sources.store import Store


def job_review(spark: SparkSession, folder: str) -> DataFrame:
    """Build the review queue: one row per invoice with a failed check or a likely duplicate, with all its reasons."""
    store_folder = scratch_store(spark, folder)
    validate(spark, store_folder)
    return review(spark, store_folder).rows


def job_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the audit briefing: totals, fuzzy versus exact matching, problems by type and the top ten cases."""
    store_folder = scratch_store(spark, folder)
    store = Store.open(spark, store_folder)
    write_all_findings(store)
    store.commit()
    return report(spark, store_folder).rows


def queue_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per review reason for each queued invoice."""
    return queue.rank_reasons(_build_ledger_reasons(ParquetLedger(spark, folder)))


def top_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-priority invoices with their individual review reasons."""
    ledger = ParquetLedger(spark, folder)
    findings = check_invoices(ledger.invoices, ledger.line_items)
    return queue.top_cases(
        findings, DuplicateGraph.of(ledger.invoices), ledger.invoices
    )


def worklist_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the full ranked queue to CSV and return the rows read back."""
    ledger = ParquetLedger(spark, folder)
    worklist = queue.rank_queue(
        queue.build_queue(_build_ledger_reasons(ledger), ledger.invoices)
    )
    return export_worklist(worklist, scratch_folder(spark)).rows


def queue_after_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Build the review queue, excluding pairs dismissed by reviewers."""
    ledger = ParquetLedger(spark, folder)
    pairs = exclude_dismissed_pairs(
        flag_duplicates(ledger.invoices), ledger.pair_reviews
    )
    findings = check_invoices(ledger.invoices, ledger.line_items)
    return queue.build_queue(queue.build_reasons(findings, pairs), ledger.invoices)


def priority_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Count the invoices that need review in each priority band."""
    ledger = ParquetLedger(spark, folder)
    return queue.count_by_priority_band(
        _assess_ledger(ledger).filter("priority IS NOT NULL"), ledger.invoices
    )


def auto_approvable(spark: SparkSession, folder: str) -> DataFrame:
    """Return invoices with no validation or duplicate findings."""
    return risk.auto_approvable(_assess_ledger(ParquetLedger(spark, folder)))


def party_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how many of each party's invoices need review and why."""
    ledger = ParquetLedger(spark, folder)
    return risk.summarize_party_risk(_assess_ledger(ledger), ledger.parties)


def duplicate_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the financial exposure from likely duplicates, split into paid and still preventable amounts."""
    invoices = ParquetLedger(spark, folder).invoices
    return risk.compute_duplicate_exposure(
        invoices, DuplicateGraph.of(invoices).standing()
    )


def _build_ledger_reasons(ledger: ParquetLedger) -> DataFrame:
    return queue.build_reasons(
        check_invoices(ledger.invoices, ledger.line_items),
        flag_duplicates(ledger.invoices),
    )


def _assess_ledger(ledger: ParquetLedger) -> DataFrame:
    return risk.assess_invoices(
        ledger.invoices,
        ledger.line_items,
        DuplicateGraph.of(ledger.invoices).standing(),
    )
