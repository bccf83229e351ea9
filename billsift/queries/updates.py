"""Queries that merge ERP updates and report the resulting changes to findings, duplicates and the review queue."""

from pyspark.sql import DataFrame, SparkSession

from billsift.operators import changes
from billsift.operators.checks import check_invoices
from billsift.operators.linkage import flag_duplicates
from billsift.operators.queue import build_reasons, build_queue
from billsift.plans.refresh import RefreshResult, apply_updates, refresh
from billsift.plans.review import write_duplicates
from billsift.plans.validate import write_findings
from billsift.queries.workspace import scratch_store
from billsift.schemas import REVIEW_QUEUE
from billsift.session import materialize, run_concurrently
from billsift.sources.parquet import ParquetLedger
from billsift.sources.store import Store


def merge_invoice_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored invoices after applying all inserts, corrections and voids."""
    return refresh(
        ParquetLedger(spark, folder).invoice_updates, scratch_store(spark, folder)
    ).rows


def refresh_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored findings opened, closed or changed by the updates."""
    store = Store.open(spark, scratch_store(spark, folder))
    write_findings(store)
    return _apply_all_updates(store, folder).findings


def refresh_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored duplicate pairs added, removed or rescored by the updates."""
    store = Store.open(spark, scratch_store(spark, folder))
    write_duplicates(store)
    return _apply_all_updates(store, folder).pairs


def queue_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the review queue entries added, removed or changed by the updates."""
    ledger = ParquetLedger(spark, folder)

    def build_review_queue(invoices: DataFrame) -> DataFrame:
        reasons = build_reasons(
            check_invoices(invoices, ledger.line_items), flag_duplicates(invoices)
        )
        return build_queue(reasons, invoices)

    merged_invoices = changes.merge_changes(ledger.invoices, ledger.invoice_updates)
    old_queue, new_queue = run_concurrently(
        spark,
        lambda: build_review_queue(ledger.invoices),
        lambda: build_review_queue(materialize(merged_invoices)),
    )
    return changes.classify_queue_changes(
        changes.diff_tables(old_queue, new_queue, REVIEW_QUEUE.key)
    )


def _apply_all_updates(store: Store, folder: str) -> RefreshResult:
    result = apply_updates(store, ParquetLedger(store.spark, folder).invoice_updates)
    store.commit()
    return result
