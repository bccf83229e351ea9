"""Reporting job for the stored findings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.functions.text import array_literal
from billsift.operators.briefing import SECTIONS, briefing
from billsift.operators.queue import (
    INVOICE_DETAIL_COLUMNS,
    DEFAULT_TOP_CASES,
    rank_queue,
    build_top_cases,
)
from billsift.plans.result import JobResult
from billsift.plans.review import load_queue, load_reasons
from billsift.schemas import (
    DUPLICATE_FINDINGS,
    GROUND_TRUTH,
    INVOICES,
    VALIDATION_FINDINGS,
    WORKLIST,
)
from billsift.sources.csv_files import read_csv
from billsift.sources.exports import export_tables
from billsift.sources.store import Store


def report(
    spark: SparkSession,
    store_folder: str,
    top: int = DEFAULT_TOP_CASES,
    csv_folder: str | None = None,
    list_all: bool = False,
) -> JobResult:
    """Return the audit briefing with the `top` highest-priority cases.

    Optionally list the full worklist or export it to `csv_folder`. Validation and duplicate detection are not rerun:
    the metrics come from the last validation and review.
    """
    store = Store.open(spark, store_folder)
    briefing_df = load_briefing(store, top)
    reports = {
        "Briefing": lambda: briefing_df.filter("section <> 'top_cases'").orderBy(
            F.expr(f"array_position({array_literal(SECTIONS)}, section)"), "item"
        ),
        "Top cases": lambda: build_top_cases(
            load_reasons(store), store.read(INVOICES), top
        ).select(
            "record_id",
            "priority",
            *INVOICE_DETAIL_COLUMNS,
            F.explode(F.split("reasons", r" \| ")).alias("reason"),
        ),
    }
    files = (
        export_tables(spark, {WORKLIST.name: load_worklist(store)}, csv_folder)
        if csv_folder
        else {}
    )
    return JobResult(
        briefing_df,
        reports,
        files,
        {"Worklist": lambda: load_worklist(store)} if list_all else {},
    )


def export_worklist(worklist: DataFrame, csv_folder: str) -> JobResult:
    """Write the worklist to CSV in rank order, overwriting any previous export, and return the rows read back."""
    spark = worklist.sparkSession
    files = export_tables(
        spark, {WORKLIST.name: worklist.select(WORKLIST.columns)}, csv_folder
    )
    return JobResult(read_csv(spark, files[WORKLIST.name], WORKLIST), files=files)


def load_briefing(store: Store, top: int) -> DataFrame:
    """Build the briefing from the stored ledger and findings."""
    return briefing(
        *map(
            store.read,
            (INVOICES, VALIDATION_FINDINGS, DUPLICATE_FINDINGS, GROUND_TRUTH),
        ),
        top,
    )


def load_worklist(store: Store) -> DataFrame:
    """Build and rank the full review queue from the stored findings."""
    return rank_queue(load_queue(store))
