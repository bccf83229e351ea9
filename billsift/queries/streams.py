"""Queries that run each streaming job until all available input is processed and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from billsift import schemas
from billsift.plans.refresh import read_merged_invoices
from billsift.queries.workspace import scratch_store
from billsift.schemas import INVOICE_UPDATES
from billsift.session import scratch_folder
from billsift.sources.parquet import ParquetLedger
from billsift.sources.store import Store
from billsift.streaming import monitors
from billsift.streaming.ledger import ingest_feed, maintain_queue, upsert_invoices


def stream_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the stream of raw records and return the cleaned invoices."""
    ledger = ParquetLedger(spark, folder)
    store_folder = scratch_folder(spark)
    ingest_feed(ledger.stream(schemas.INVOICE_FEED), store_folder).awaitTermination()
    return (
        Store(spark, store_folder).read(schemas.STORED_INVOICES).drop("last_change_id")
    )


def stream_upsert_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change stream and return the merged invoices."""
    ledger = ParquetLedger(spark, folder)
    store_folder = scratch_store(spark, folder)
    upsert_invoices(ledger.stream(INVOICE_UPDATES), store_folder).awaitTermination()
    return read_merged_invoices(Store(spark, store_folder))


def stream_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change stream and return the updated review queue."""
    ledger = ParquetLedger(spark, folder)
    store_folder = scratch_store(spark, folder)
    maintain_queue(ledger.stream(INVOICE_UPDATES), store_folder).awaitTermination()
    return Store(spark, store_folder).read(schemas.REVIEW_QUEUE)


def stream_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each incoming invoice version and return the findings."""
    ledger = ParquetLedger(spark, folder)
    store_folder = scratch_folder(spark)
    monitors.validate_versions(
        ledger.stream(INVOICE_UPDATES), ledger.line_items, store_folder
    ).awaitTermination()
    return Store(spark, store_folder).read(schemas.VERSION_FINDINGS)


def stream_daily_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of incoming invoice versions, header validation failures and late arrivals."""
    ledger = ParquetLedger(spark, folder)
    store_folder = scratch_folder(spark)
    monitors.count_daily_findings(
        ledger.stream(INVOICE_UPDATES), store_folder
    ).awaitTermination()
    return Store(spark, store_folder).read(schemas.DAILY_FINDINGS)


def stream_screen_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for incoming invoice versions that duplicate an invoice in the ledger."""
    ledger = ParquetLedger(spark, folder)
    store_folder = scratch_folder(spark)
    monitors.screen_arrivals(
        ledger.stream(INVOICE_UPDATES), ledger.invoices, store_folder
    ).awaitTermination()
    return Store(spark, store_folder).read(schemas.DUPLICATE_ALERTS)


def stream_duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate pairs within the stream of incoming invoice versions."""
    ledger = ParquetLedger(spark, folder)
    store_folder = scratch_folder(spark)
    monitors.pair_arrivals(
        ledger.stream(INVOICE_UPDATES), store_folder
    ).awaitTermination()
    return Store(spark, store_folder).read(schemas.VERSION_PAIRS)


def stream_line_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each invoice's running line item total with its header."""
    ledger = ParquetLedger(spark, folder)
    store_folder = scratch_folder(spark)
    monitors.total_lines(
        ledger.stream(schemas.LINE_ITEMS), ledger.invoices, store_folder
    ).awaitTermination()
    return Store(spark, store_folder).read(schemas.LINE_BALANCES)
