"""Queries for payment runs, payment backtesting and publishing audit results."""

from pyspark.sql import DataFrame, SparkSession

from billsift.plans.pay import backtest, run_payments
from billsift.plans.publish import publish
from billsift.plans.refresh import refresh
from billsift.queries.workspace import scratch_store
from billsift.session import scratch_folder
from billsift.sources.parquet import ParquetLedger


def job_payment_run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all updates and return a release, hold or block decision per payable, plus double payments to recover."""
    ledger = ParquetLedger(spark, folder)
    store_folder = scratch_store(spark, folder)
    refresh(ledger.invoice_updates, store_folder)
    return run_payments(
        store_folder, ledger.pair_reviews, f"{scratch_folder(spark)}/decisions.csv"
    ).rows


def job_payment_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Return what the audit would have flagged for each payment in the updates, as of the time it was recorded."""
    return backtest(
        scratch_store(spark, folder), ParquetLedger(spark, folder).invoice_updates
    ).rows


def job_publish_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the audited ledger before and after all updates, and return the second delivery's control totals."""
    store_folder = scratch_store(spark, folder)
    delivery_folder = scratch_folder(spark)
    publish(spark, store_folder, delivery_folder)
    refresh(ParquetLedger(spark, folder).invoice_updates, store_folder)
    return publish(spark, store_folder, delivery_folder).rows
