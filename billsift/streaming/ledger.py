"""Streaming jobs that keep the stored ledger up to date."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from billsift.operators import feeds
from billsift.operators.changes import filter_newer_records
from billsift.operators.cleaning import clean_invoices
from billsift.plans.audit import write_all_findings
from billsift.plans.refresh import (
    apply_updates,
    apply_invoice_changes,
    optimize_for_lookups,
    write_queue,
)
from billsift.plans.review import load_match_settings
from billsift.schemas import (
    INVOICE_FEED,
    INVOICES,
    QUARANTINE,
    REVIEW_QUEUE,
    STORED_INVOICES,
)
from billsift.session import materialize, run_concurrently
from billsift.settings import DEFAULT_MATCH_SETTINGS, MatchSettings
from billsift.sources.lookups import lookup_by_key
from billsift.sources.store import Store
from billsift.streaming.sink import write_to_store


def ingest_feed(
    invoice_feed: DataFrame, store_folder: str, every: str | None = None
) -> StreamingQuery:
    """Parse and clean incoming invoices, keeping the latest export per record id and quarantining invalid records.

    Any findings, duplicate pairs and review queue in the store are updated along with the invoices.
    """

    def ingest_batch(store: Store, parsed: DataFrame) -> None:
        latest = feeds.get_latest_accepted_records(parsed)
        newer = filter_newer_records(
            latest,
            lookup_by_key(store.read(STORED_INVOICES), parsed, "record_id"),
            "feed_id",
        )
        rejected = feeds.get_rejected_records(parsed, INVOICE_FEED)
        rejected = rejected.join(
            lookup_by_key(store.read(QUARANTINE), rejected, "feed_id"),
            [*QUARANTINE.key],
            "left_anti",
        )
        run_concurrently(
            store.spark,
            lambda: apply_invoice_changes(
                store,
                materialize(clean_invoices(newer).selectExpr("*", "false AS deleted")),
            ),
            lambda: store.append(QUARANTINE, rejected),
        )

    return write_to_store(
        feeds.parse_feed(invoice_feed, INVOICES),
        store_folder,
        "invoice_feed",
        ingest_batch,
        every,
    )


def upsert_invoices(
    updates: DataFrame, store_folder: str, every: str | None = None
) -> StreamingQuery:
    """Apply incoming upserts and deletes to the stored invoices and to any derived tables in the store."""
    return write_to_store(
        updates, store_folder, "invoice_updates", apply_updates, every
    )


def maintain_queue(
    updates: DataFrame,
    store_folder: str,
    every: str | None = None,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
) -> StreamingQuery:
    """Keep invoices, findings, duplicate pairs and the review queue up to date. The first run does a full audit."""
    store = Store.open(updates.sparkSession, store_folder)
    if not store.has(REVIEW_QUEUE) or load_match_settings(store) != settings:
        write_all_findings(store, settings)
        write_queue(store)
        optimize_for_lookups(store)
        store.commit()
    return upsert_invoices(updates, store_folder, every)
