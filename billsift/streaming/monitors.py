"""Streaming jobs that check incoming invoices and line items. Each writes its results to its own store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from billsift import schemas
from billsift.operators import checks
from billsift.operators.changes import invoice_versions
from billsift.operators.frames import aggregate_by
from billsift.operators.linkage import (
    find_duplicate_versions,
    match_versions_to_history,
)
from billsift.operators.reconciliation import line_balances
from billsift.operators.scoring import block_key, with_block_hash
from billsift.session import run_concurrently
from billsift.settings import DEFAULT_MATCH_SETTINGS, MatchSettings
from billsift.sources.lookups import StaticLookupTable, lookup_by_key
from billsift.sources.store import Store, sort_for_data_skipping
from billsift.streaming.sink import write_to_store

LATE_THRESHOLD_HOURS = 24


def validate_versions(
    updates: DataFrame,
    line_items: DataFrame,
    store_folder: str,
    every: str | None = None,
    rules: Sequence[checks.Rule] = checks.STANDARD_RULES,
) -> StreamingQuery:
    """Validate each incoming invoice version independently and append its findings to `version_findings`."""
    line_sums = StaticLookupTable(checks.aggregate_line_sums(line_items), "record_id")

    def validate(store: Store, versions: DataFrame) -> None:
        enriched = checks.with_line_sums(versions, line_sums.matching(versions))
        store.append(
            schemas.VERSION_FINDINGS,
            checks.apply_rules(enriched, rules, ["change_id", "record_id"]),
        )

    return write_to_store(
        invoice_versions(updates),
        store_folder,
        schemas.VERSION_FINDINGS.name,
        validate,
        every,
    )


def count_daily_findings(
    updates: DataFrame, store_folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert counts of versions, header rule failures and late arrivals per UTC change date into `daily_findings`."""
    counts = aggregate_by(
        invoice_versions(updates),
        [
            "date_from_unix_date(int(floor(unix_seconds(changed_at) / 86400))) AS change_day"
        ],
        "count(*) AS n_versions",
        *checks.failure_count_exprs(checks.HEADER_RULES),
        f"count_if(unix_micros(received_at) - unix_micros(changed_at) > {LATE_THRESHOLD_HOURS * 3_600_000_000}) AS n_late",
    )

    def upsert_counts(store: Store, changed_days: DataFrame) -> None:
        store.upsert(schemas.DAILY_FINDINGS, changed_days)

    return write_to_store(
        counts,
        store_folder,
        schemas.DAILY_FINDINGS.name,
        upsert_counts,
        every,
        "update",
    )


def screen_arrivals(
    updates: DataFrame,
    history: DataFrame,
    store_folder: str,
    every: str | None = None,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
) -> StreamingQuery:
    """Append an alert to `duplicate_alerts` when an incoming version likely duplicates an invoice in `history`."""
    history_lookup = StaticLookupTable(
        with_block_hash(history, settings.block_on), "block_hash"
    )

    def append_alerts(store: Store, versions: DataFrame) -> None:
        candidates = history_lookup.matching(
            with_block_hash(versions, settings.block_on)
        )
        store.append(
            schemas.DUPLICATE_ALERTS,
            match_versions_to_history(versions, candidates, settings),
        )

    return write_to_store(
        invoice_versions(updates),
        store_folder,
        schemas.DUPLICATE_ALERTS.name,
        append_alerts,
        every,
    )


def pair_arrivals(
    updates: DataFrame,
    store_folder: str,
    every: str | None = None,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
) -> StreamingQuery:
    """Append likely duplicate pairs of incoming versions to `version_pairs`, regardless of the time between arrivals.

    Previous versions are stored in a table rather than in keyed state, where a large party would be a hot key for one
    task. The table is sorted by block hash, and re-sorted if the stream restarts with a different `block_on`.
    """
    table = schemas.INVOICE_VERSIONS
    recipe = block_key(settings.block_on)

    def append_pairs(store: Store, versions: DataFrame) -> None:
        if store.recipe(table) != recipe:
            store.replace(
                table,
                sort_for_data_skipping(
                    table, with_block_hash(store.read(table), settings.block_on)
                ),
                recipe,
            )
        hashed = with_block_hash(versions, settings.block_on)
        previous_versions = lookup_by_key(store.read(table), hashed, "block_hash")
        run_concurrently(
            store.spark,
            lambda: store.append(
                schemas.VERSION_PAIRS,
                find_duplicate_versions(versions, previous_versions, settings),
            ),
            lambda: store.append(table, hashed.sortWithinPartitions("block_hash")),
        )

    return write_to_store(
        invoice_versions(updates),
        store_folder,
        schemas.VERSION_PAIRS.name,
        append_pairs,
        every,
    )


def total_lines(
    line_items: DataFrame,
    invoices: DataFrame,
    store_folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Reconcile each record's running line item total against its header amount and upsert into `line_balances`."""
    amount_lookup = StaticLookupTable(
        invoices.select("record_id", "invoice_amount"), "record_id"
    )

    def upsert_balances(store: Store, line_sums: DataFrame) -> None:
        store.upsert(
            schemas.LINE_BALANCES,
            line_balances(line_sums, amount_lookup.matching(line_sums)),
        )

    running_totals = checks.aggregate_line_sums(line_items)
    return write_to_store(
        running_totals,
        store_folder,
        schemas.LINE_BALANCES.name,
        upsert_balances,
        every,
        "update",
    )
