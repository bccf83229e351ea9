"""Tests that each streaming job converges to the batch result regardless of arrival order or interruptions."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from billsift import schemas
from billsift.operators.checks import PAYMENT_RULES
from billsift.plans import refresh
from billsift.plans.ingest import attach
from billsift.plans.validate import load_rules, validate
from billsift.schemas import INVOICE_FEED, INVOICE_UPDATES, INVOICES, LINE_ITEMS
from billsift.settings import MatchSettings
from billsift.sources import lookups
from billsift.sources.parquet import ParquetLedger
from billsift.sources.store import Store
from billsift.streaming import monitors
from billsift.streaming.ledger import ingest_feed, maintain_queue, upsert_invoices
from tests.compare import assert_same_rows, run_reference_sql, to_sorted_tuples
from tests.ledgers import (
    BASE_TIMESTAMP,
    make_arrow_table,
    make_df,
    invoice,
    line,
    write_ledger,
)

# Reference query name -> (streaming job, source table, static tables, output table).
STREAMS = {
    "stream_feed_ingest": (ingest_feed, INVOICE_FEED, [], schemas.STORED_INVOICES),
    "stream_upsert_invoices": (
        upsert_invoices,
        INVOICE_UPDATES,
        [],
        schemas.STORED_INVOICES,
    ),
    "stream_review_queue": (maintain_queue, INVOICE_UPDATES, [], schemas.REVIEW_QUEUE),
    "stream_validate": (
        monitors.validate_versions,
        INVOICE_UPDATES,
        [LINE_ITEMS],
        schemas.VERSION_FINDINGS,
    ),
    "stream_daily_findings": (
        monitors.count_daily_findings,
        INVOICE_UPDATES,
        [],
        schemas.DAILY_FINDINGS,
    ),
    "stream_screen_duplicates": (
        monitors.screen_arrivals,
        INVOICE_UPDATES,
        [INVOICES],
        schemas.DUPLICATE_ALERTS,
    ),
    "stream_duplicate_pairs": (
        monitors.pair_arrivals,
        INVOICE_UPDATES,
        [],
        schemas.VERSION_PAIRS,
    ),
    "stream_line_sums": (
        monitors.total_lines,
        LINE_ITEMS,
        [INVOICES],
        schemas.LINE_BALANCES,
    ),
}

ORIGINAL_COMMIT = Store.commit


def upsert(record_id, **overrides):
    return invoice(record_id, **overrides) | {
        "change_id": record_id,
        "op": "upsert",
        "changed_at": BASE_TIMESTAMP,
    }


def fail_before_commit(store):
    raise OSError(f"simulated failure before version {store.version + 1}")


def fail_after_commit(store):
    ORIGINAL_COMMIT(store)
    raise OSError(f"simulated failure after version {store.version}")


def test_stream_compacts_output_and_builds_line_item_lookup_once(
    spark, sample_folder, tmp_path, monkeypatch
):
    ledger = ParquetLedger(spark, sample_folder)
    source = ParquetLedger(spark, tmp_path)
    rows = pq.read_table(ledger.path(INVOICE_UPDATES))
    store_folder = tmp_path / "store"
    Path(source.path(INVOICE_UPDATES)).mkdir()
    for part in range(40):
        pq.write_table(
            rows.take(list(range(part, len(rows), 40))),
            f"{source.path(INVOICE_UPDATES)}/{part}.parquet",
        )
    # Writing the lookup table a second time would fail because this folder would already exist.
    monkeypatch.setattr(lookups, "scratch_folder", lambda _: str(tmp_path / "prepared"))

    def commit_then_compact(store):
        ORIGINAL_COMMIT(store)
        if store.version == 5:
            concurrent_writer = Store.open(spark, store_folder)
            concurrent_writer.compact(schemas.VERSION_FINDINGS)
            ORIGINAL_COMMIT(concurrent_writer)

    monkeypatch.setattr(Store, "commit", commit_then_compact)
    monitors.validate_versions(
        source.stream(INVOICE_UPDATES, 1), ledger.line_items, store_folder
    ).awaitTermination()
    store = Store.open(spark, store_folder)
    findings_df = store.read(schemas.VERSION_FINDINGS)
    assert (
        list(store.last_batches.values()) == [39] and (tmp_path / "prepared").exists()
    )
    assert len({Path(file).parent for file in findings_df.inputFiles()}) <= 8
    assert_same_rows(findings_df, run_reference_sql(sample_folder, "stream_validate"))


def test_static_lookup_prunes_files_by_key(spark, many_tasks):
    lookup = lookups.StaticLookupTable(
        spark.range(80_000).selectExpr("id * 7919 % 80000 AS record_id"), "record_id"
    )
    keys_df = spark.sql(
        f"SELECT explode(array(5L, 79990L, NULL, {2**63 - 1}L, {-(2**63)}L)) AS record_id"
    )
    rows_scanned = []
    for _ in range(2):
        matched_df = lookup.matching(keys_df)
        assert to_sorted_tuples(matched_df) == [(5,), (79_990,)]
        scan = (
            matched_df._jdf.queryExecution()
            .executedPlan()
            .finalPhysicalPlan()
            .collectLeaves()
            .head()
        )
        rows_scanned.append(scan.metrics().apply("numOutputRows").value())
    assert rows_scanned[1] < rows_scanned[0] / 2
    assert lookup.matching(keys_df.limit(0)).isEmpty()


def test_review_queue_update_pushes_down_filters_to_every_scan(
    spark, tmp_path, monkeypatch
):
    invoices = [invoice(n, party_id=f"V{n // 2}") for n in range(40)]
    write_ledger(
        tmp_path, {INVOICES.name: invoices, LINE_ITEMS.name: list(map(line, range(40)))}
    )
    attach(spark, tmp_path, tmp_path / "store")
    maintain_queue(
        ParquetLedger(spark, tmp_path).stream(INVOICE_UPDATES), tmp_path / "store"
    ).awaitTermination()
    store = Store.open(spark, tmp_path / "store")
    tables = (INVOICES, LINE_ITEMS, schemas.INVOICES_BY_BLOCK, *refresh.RESULT_TABLES)
    filters_by_path = {}
    materialize = refresh.materialize
    find_duplicates = refresh.duplicates_involving

    def record_filters(df):
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName().startswith("Scan parquet"):
                path = leaf.relation().location().rootPaths().head().toString()
                filters_by_path.setdefault(path, []).append(
                    leaf.metadata().apply("PushedFilters")
                )
        return df

    monkeypatch.setattr(
        refresh, "materialize", lambda df: materialize(record_filters(df))
    )
    monkeypatch.setattr(
        refresh,
        "duplicates_involving",
        lambda new, old, settings: find_duplicates(new, record_filters(old), settings),
    )
    changes = refresh.apply_updates(
        store, make_df(spark, INVOICE_UPDATES, [upsert(3, party_id="V10")])
    )
    changed_pairs = to_sorted_tuples(changes.pairs, *schemas.PAIR_IDS, "change")
    assert changed_pairs == [(2, 3, "removed"), (3, 20, "added"), (3, 21, "added")]
    assert all(
        "GreaterThanOrEqual" in filters
        for table in tables
        for filters in filters_by_path[store.path(table)]
    )


def test_pair_arrivals_finds_pairs_after_restart_with_new_blocking_key(spark, tmp_path):
    source = ParquetLedger(spark, tmp_path)
    Path(source.path(INVOICE_UPDATES)).mkdir()
    for n, column in enumerate(["party_id", "invoice_amount"]):
        pq.write_table(
            make_arrow_table(INVOICE_UPDATES, [upsert(n)]),
            f"{source.path(INVOICE_UPDATES)}/{n}.parquet",
        )
        settings = MatchSettings(block_on=(column,))
        monitors.pair_arrivals(
            source.stream(INVOICE_UPDATES), tmp_path / "store", settings=settings
        ).awaitTermination()
    assert to_sorted_tuples(
        Store.open(spark, tmp_path / "store").read(schemas.VERSION_PAIRS),
        *schemas.PAIR_IDS,
    ) == [(0, 1)]


def test_ingest_feed_updates_stored_findings(spark, awkward_folder, tmp_path):
    attach(spark, awkward_folder, tmp_path)
    initial_findings = to_sorted_tuples(validate(spark, tmp_path).rows)
    ingest_feed(
        ParquetLedger(spark, awkward_folder).stream(INVOICE_FEED), tmp_path
    ).awaitTermination()
    updated_findings = to_sorted_tuples(
        Store.open(spark, tmp_path).read(schemas.VALIDATION_FINDINGS)
    )
    assert (
        initial_findings
        != updated_findings
        == to_sorted_tuples(validate(spark, tmp_path).rows)
    )


def test_stream_with_missing_checkpoint_fails_instead_of_skipping_batches(
    spark, awkward_folder, tmp_path
):
    store = Store(spark, tmp_path)
    store.last_batches[schemas.DAILY_FINDINGS.name] = 5
    store.commit()
    updates_df = ParquetLedger(spark, awkward_folder).stream(INVOICE_UPDATES)
    with pytest.raises(StreamingQueryException, match="is at batch 5"):
        monitors.count_daily_findings(updates_df, tmp_path).awaitTermination()


def test_maintain_queue_preserves_stored_validation_rules(
    spark, empty_folder, tmp_path
):
    attach(spark, empty_folder, tmp_path)
    validate(spark, tmp_path, PAYMENT_RULES)
    maintain_queue(
        ParquetLedger(spark, empty_folder).stream(INVOICE_UPDATES), tmp_path
    ).awaitTermination()
    assert load_rules(Store.open(spark, tmp_path)) == PAYMENT_RULES
