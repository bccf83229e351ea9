"""Incremental refresh that merges ERP changes into a store and recomputes only the affected results."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from billsift import schemas
from billsift.operators import changes
from billsift.operators.checks import check_invoices
from billsift.operators.cleaning import with_normalized_name
from billsift.operators.frames import (
    broadcast_if_small,
    prepare_skew_join_lookup,
    union_by_name,
    aggregate_by,
)
from billsift.operators.linkage import duplicates_involving
from billsift.operators.queue import build_reasons, build_queue
from billsift.operators.scoring import join_pair_fields, with_block_hash
from billsift.plans.result import JobResult
from billsift.plans.review import load_queue, load_match_settings
from billsift.plans.validate import load_rules
from billsift.schemas import (
    DUPLICATE_FINDINGS,
    INVOICES,
    REVIEW_QUEUE,
    STORED_INVOICES,
    VALIDATION_FINDINGS,
    Table,
)
from billsift.session import materialize, run_concurrently
from billsift.sources.lookups import KeyRanges, lookup_by_key
from billsift.sources.store import Store, sort_for_data_skipping

RESULT_TABLES = (VALIDATION_FINDINGS, DUPLICATE_FINDINGS, REVIEW_QUEUE)


@dataclass(frozen=True)
class RefreshResult:
    """The changes a refresh made to each result table; None if the table is not in the store."""

    findings: DataFrame | None
    pairs: DataFrame | None
    queue: DataFrame | None


def refresh(updates: DataFrame, store_folder: str) -> JobResult:
    """Apply `updates` in one atomic commit, so an interrupted job changes nothing. Returns the merged invoices."""
    store = Store.open(updates.sparkSession, store_folder)
    result = apply_updates(store, updates)
    store.commit()
    tables = {
        "Findings": result.findings,
        "Duplicate pairs": result.pairs,
        "Review queue": result.queue,
    }
    reports = {
        title: lambda rows=rows: aggregate_by(rows, ["change"], "count(*) AS n_rows")
        for title, rows in tables.items()
        if rows is not None
    }
    return JobResult(read_merged_invoices(store), reports)


def read_merged_invoices(store: Store) -> DataFrame:
    """Read the stored invoices, each with the id of its last applied change, if any."""
    return store.read(STORED_INVOICES).select(*INVOICES.columns, "last_change_id")


def write_queue(store: Store) -> None:
    """Materialize the review queue as a table that later updates maintain incrementally. Does not commit."""
    store.replace(REVIEW_QUEUE, load_queue(store))


def optimize_for_lookups(store: Store) -> None:
    """Sort the stored results by record, and write a copy of the invoices sorted by block. Does not commit.

    This enables data skipping: an update reads only the files containing its records and their candidate matches.
    """
    hashed = with_block_hash(store.read(INVOICES), load_match_settings(store).block_on)
    run_concurrently(
        store.spark,
        partial(
            store.replace,
            schemas.INVOICES_BY_BLOCK,
            sort_for_data_skipping(schemas.INVOICES_BY_BLOCK, hashed),
        ),
        *(partial(store.sort, table) for table in filter(store.has, RESULT_TABLES)),
    )


def apply_updates(store: Store, updates: DataFrame) -> RefreshResult:
    """Merge `updates` using `apply_invoice_changes`. Does not commit.

    The latest applied change is tracked for each record, including deletes, so replayed changes and changes that
    arrive after a newer one have no effect.
    """
    applied_changes = store.read(schemas.APPLIED_CHANGES)
    if store.has(schemas.APPLIED_CHANGES):
        applied_changes = lookup_by_key(applied_changes, updates, "record_id")
    new_changes = materialize(
        changes.filter_newer_records(
            changes.get_latest_changes(updates),
            applied_changes,
            *changes.RECENCY_COLUMNS,
        )
    )
    rows = with_normalized_name(new_changes).selectExpr(
        "*", "change_id AS last_change_id", "op = 'delete' AS deleted"
    )
    result, _ = run_concurrently(
        store.spark,
        lambda: apply_invoice_changes(store, rows),
        lambda: store.upsert(schemas.APPLIED_CHANGES, new_changes),
    )
    return result


def apply_invoice_changes(store: Store, rows: DataFrame) -> RefreshResult:
    """Upsert `rows`, deleting those marked `deleted`, and refresh any stored findings, pairs and queue."""
    store.drop(schemas.BRIEFING)
    before, upserted = store.read(INVOICES), rows.filter("NOT deleted").select(
        INVOICES.columns
    )
    write_invoices = partial(store.upsert, STORED_INVOICES, rows, "deleted")
    if not any(map(store.has, RESULT_TABLES)):
        write_invoices()
        return RefreshResult(None, None, None)

    changed = _RecordFilter(broadcast_if_small(rows.select("record_id")))
    if store.has(schemas.INVOICES_BY_BLOCK) and (
        settings := load_match_settings(store)
    ):
        hashed = with_block_hash(rows, settings.block_on)
        before = lookup_by_key(
            store.read(schemas.INVOICES_BY_BLOCK),
            hashed.filter("NOT deleted"),
            "block_hash",
        )
        store.upsert(schemas.INVOICES_BY_BLOCK, hashed, "deleted")
    findings, pairs, _ = run_concurrently(
        store.spark,
        lambda: (
            _refresh_findings(store, upserted, changed)
            if store.has(VALIDATION_FINDINGS)
            else None
        ),
        lambda: (
            _refresh_pairs(store, before, upserted, changed)
            if store.has(DUPLICATE_FINDINGS)
            else None
        ),
        write_invoices,
    )
    return RefreshResult(
        findings,
        pairs,
        _refresh_queue(store, changed, pairs) if store.has(REVIEW_QUEUE) else None,
    )


class _RecordFilter:
    """Filters a table to a set of distinct record `ids`, using their key `ranges` for data skipping."""

    def __init__(self, ids: DataFrame):
        self.ids = ids
        self.ranges = KeyRanges(ids, "record_id")

    def rows_in(self, rows: DataFrame) -> DataFrame:
        return self.ranges.narrow(rows, "record_id").join(
            self.ids, "record_id", "left_semi"
        )


def _refresh_findings(
    store: Store, upserted: DataFrame, changed: _RecordFilter
) -> DataFrame:
    old = changed.rows_in(store.read(VALIDATION_FINDINGS))
    lines = lookup_by_key(store.read(schemas.LINE_ITEMS), upserted, "record_id")
    new = check_invoices(upserted, lines, load_rules(store))
    return changes.classify_finding_changes(
        _write_diff(store, VALIDATION_FINDINGS, old, new)
    )


def _refresh_pairs(
    store: Store, before: DataFrame, upserted: DataFrame, changed: _RecordFilter
) -> DataFrame:
    stored_pairs = changed.ranges.narrow(
        store.read(DUPLICATE_FINDINGS), *schemas.PAIR_IDS
    )
    joined_pairs = join_pair_fields(stored_pairs, changed.ids.toDF("id"), "left")
    old = joined_pairs.filter("id_a IS NOT NULL OR id_b IS NOT NULL").drop(
        "id_a", "id_b"
    )
    new = duplicates_involving(
        upserted,
        before.join(changed.ids, "record_id", "left_anti"),
        load_match_settings(store),
    )
    return changes.classify_pair_changes(
        _write_diff(store, DUPLICATE_FINDINGS, old, new)
    )


def _refresh_queue(
    store: Store, changed: _RecordFilter, changed_pairs: DataFrame | None
) -> DataFrame:
    """Rebuild the queue rows for the changed invoices and for both sides of every changed duplicate pair."""
    affected = changed
    if changed_pairs is not None:
        pair_record_ids = changed_pairs.selectExpr(
            "explode(array(record_id_a, record_id_b)) AS record_id"
        )
        affected = _RecordFilter(
            prepare_skew_join_lookup(
                union_by_name([changed.ids, pair_record_ids]).distinct()
            )
        )
    old = affected.rows_in(store.read(REVIEW_QUEUE))
    findings = affected.ranges.narrow(store.read(VALIDATION_FINDINGS), "record_id")
    pairs = affected.ranges.narrow(store.read(DUPLICATE_FINDINGS), *schemas.PAIR_IDS)
    reasons = build_reasons(findings, pairs).join(
        affected.ids, "record_id", "left_semi"
    )
    new = build_queue(reasons, affected.rows_in(store.read(INVOICES)))
    return changes.classify_queue_changes(_write_diff(store, REVIEW_QUEUE, old, new))


def _write_diff(
    store: Store, table: Table, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Upsert or delete only the rows that differ between `old` and `new`, and return the diff."""
    diff = materialize(changes.diff_tables(old, new, table.key))
    store.upsert(
        table,
        diff.selectExpr(*table.key, "new.*", "new IS NULL AS gone"),
        deleted="gone",
    )
    return diff
