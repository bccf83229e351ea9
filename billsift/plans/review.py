"""The job that finds duplicates and builds the review queue."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from billsift.operators.linkage import flag_duplicates
from billsift.operators.queue import (
    build_reasons,
    build_queue,
    count_by_priority_band,
    summarize_queue,
    get_top_cases,
)
from billsift.plans.result import JobResult, Reports
from billsift.schemas import (
    BRIEFING,
    DUPLICATE_FINDINGS,
    INVOICES,
    INVOICES_BY_BLOCK,
    REVIEW_QUEUE,
    VALIDATION_FINDINGS,
)
from billsift.settings import DEFAULT_MATCH_SETTINGS, MatchSettings, Weights
from billsift.sources.store import Store

PREVIEW_ROWS = 12


def review(
    spark: SparkSession,
    store_folder: str,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
) -> JobResult:
    """Overwrite the stored duplicates with pairs that meet `settings.threshold`, and return the review queue."""
    store = Store.open(spark, store_folder)
    write_duplicates(store, settings)
    store.commit()
    queue = load_queue(store)
    return JobResult(queue, build_queue_reports(queue, store.read(INVOICES)))


def build_queue_reports(queue: DataFrame, invoices: DataFrame) -> Reports:
    """Build reports on queue size, priority bands and the highest-priority cases."""
    return {
        "Invoices": lambda: summarize_queue(queue, invoices),
        "Priority bands": lambda: count_by_priority_band(queue, invoices).orderBy(
            "band"
        ),
        "Worst cases": lambda: get_top_cases(queue, PREVIEW_ROWS),
    }


def write_duplicates(
    store: Store, settings: MatchSettings = DEFAULT_MATCH_SETTINGS
) -> None:
    """Write the flagged pairs with their match settings, and drop stale derived tables."""
    store.replace(
        DUPLICATE_FINDINGS,
        flag_duplicates(store.read(INVOICES), settings),
        json.dumps(asdict(settings)),
    )
    store.drop(REVIEW_QUEUE, BRIEFING, INVOICES_BY_BLOCK)


def load_match_settings(store: Store) -> MatchSettings | None:
    """Return the settings used for the stored duplicates, or None if duplicate detection has not run."""
    if not (settings_json := store.recipe(DUPLICATE_FINDINGS)):
        return None
    fields = json.loads(settings_json)
    return MatchSettings(
        **fields
        | {
            "block_on": tuple(fields["block_on"]),
            "weights": Weights(*fields["weights"]),
        }
    )


def load_reasons(store: Store) -> DataFrame:
    """Build review reasons from the stored validation and duplicate findings. Either table may be empty or missing."""
    return build_reasons(
        store.read(VALIDATION_FINDINGS), store.read(DUPLICATE_FINDINGS)
    )


def load_queue(store: Store) -> DataFrame:
    """Build the review queue from the stored findings."""
    return build_queue(load_reasons(store), store.read(INVOICES))
