"""End-to-end audit jobs, from raw files to a verdict for every invoice."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from billsift import schemas
from billsift.operators import feeds
from billsift.operators.checks import STANDARD_RULES, Rule
from billsift.operators.frames import aggregate_by
from billsift.operators.queue import (
    DEFAULT_TOP_CASES,
    build_queue,
    rank_queue,
    assign_verdicts,
)
from billsift.plans.ingest import ingest, compute_source_fingerprint, write_ledger
from billsift.plans.report import load_briefing, load_worklist
from billsift.plans.result import JobResult
from billsift.plans.review import (
    build_queue_reports,
    write_duplicates,
    load_queue,
    load_reasons,
    load_match_settings,
)
from billsift.plans.validate import write_findings, load_rules
from billsift.schemas import BRIEFING, INVOICES, LINE_ITEMS, QUARANTINE, WORKLIST
from billsift.session import materialize, run_concurrently
from billsift.settings import DEFAULT_MATCH_SETTINGS, MatchSettings
from billsift.sources.exports import export_tables
from billsift.sources.store import Store


def run_full_audit(
    spark: SparkSession,
    csv_folder: str,
    store_folder: str,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
    rules: Sequence[Rule] = STANDARD_RULES,
    top_n: int = DEFAULT_TOP_CASES,
) -> JobResult:
    """Run the ingest, validate, review and report stages, and return a verdict for every invoice.

    Each stage commits its tables with a record of its inputs and is skipped if those are unchanged. An interrupted
    audit therefore resumes from the last commit, and new files or settings rerun only the stages that depend on them.
    """
    if Store(spark, store_folder).recipe(INVOICES) != compute_source_fingerprint(
        spark, csv_folder
    ):
        ingest(spark, csv_folder, store_folder)
    store = Store.open(spark, store_folder)
    if load_rules(store) != tuple(rules):
        write_findings(store, rules)
        store.commit()
    if load_match_settings(store) != settings:
        write_duplicates(store, settings)
        store.commit()
    if store.recipe(BRIEFING) != f"top {top_n}":
        # The briefing has only a few dozen rows, so write a single file for readability.
        tables = {
            BRIEFING.name: load_briefing(store, top_n).repartition(1),
            WORKLIST.name: load_worklist(store),
        }
        export_tables(spark, tables, store_folder)
        store.note(BRIEFING, f"top {top_n}")
        store.commit()

    invoices = store.read(INVOICES)
    queue = load_queue(store)
    files = {
        table.name: store.folder.path(f"{table.name}.csv")
        for table in (BRIEFING, WORKLIST)
    }
    return JobResult(
        assign_verdicts(invoices, queue), build_queue_reports(queue, invoices), files
    )


def run_erp_audit(
    invoice_feed: DataFrame,
    line_feed: DataFrame,
    store_folder: str,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
) -> JobResult:
    """Audit two raw ERP exports, with no party master and no labels, and return the queue with each source `feed_id`.

    The quarantine, ledger and findings are overwritten in a single commit. The worklist is overwritten afterwards.
    """
    spark = invoice_feed.sparkSession
    invoices, lines = run_concurrently(
        spark,
        lambda: materialize(feeds.parse_feed(invoice_feed, INVOICES)),
        lambda: materialize(feeds.parse_feed(line_feed, LINE_ITEMS)),
    )
    rejected = feeds.get_rejected_records(invoices, schemas.INVOICE_FEED).union(
        feeds.get_rejected_records(lines, schemas.LINE_FEED)
    )

    store = Store(spark, store_folder)
    write_ledger(
        store,
        {
            INVOICES.name: feeds.get_latest_accepted_records(invoices),
            LINE_ITEMS.name: feeds.get_accepted_records(lines),
        },
    )
    run_concurrently(
        spark,
        lambda: store.replace(QUARANTINE, rejected),
        lambda: write_all_findings(store, settings),
    )
    stored_invoices = store.read(schemas.STORED_INVOICES)
    worklist = rank_queue(build_queue(load_reasons(store), stored_invoices, "feed_id"))
    store.commit()
    files = export_tables(
        spark,
        {WORKLIST.name: worklist.select(WORKLIST.columns)},
        store_folder,
        [BRIEFING.name],
    )

    queue = worklist.drop("queue_rank")
    reports = {
        "Rejected records": lambda: aggregate_by(
            store.read(QUARANTINE), ["feed", "reason"], "count(*) AS n_records"
        ),
        **build_queue_reports(queue, stored_invoices),
    }
    return JobResult(queue, reports, files)


def write_all_findings(
    store: Store, settings: MatchSettings = DEFAULT_MATCH_SETTINGS
) -> None:
    """Write the two independent findings tables concurrently. Does not commit.

    Uses the rules from the store's last validation, falling back to the standard rules.
    """
    rules = load_rules(store) or STANDARD_RULES
    run_concurrently(
        store.spark,
        lambda: write_findings(store, rules),
        lambda: write_duplicates(store, settings),
    )
