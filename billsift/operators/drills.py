"""Run the audit on a ledger with injected defects and evaluate the results against the ground truth labels."""

from pyspark.sql import DataFrame

from billsift.operators.checks import (
    DATE_SANITY,
    LINE_ITEM_SUM,
    MISSING_PO,
    check_invoices,
)
from billsift.operators.defects import InjectedLedger
from billsift.operators.duplicate_graph import DuplicateGraph
from billsift.operators.frames import with_group_aggregates
from billsift.operators.labels import get_duplicate_labels
from billsift.operators.linkage import EXACT_MATCH_KEY
from billsift.operators.scoring import (
    join_pair_fields,
    select_match_fields,
    with_scores,
)
from billsift.session import materialize
from billsift.settings import DEFAULT_MATCH_SETTINGS, MatchSettings

# The check expected to detect each integrity defect.
CHECK_FOR_DEFECT = {
    "broken_sum": LINE_ITEM_SUM.name,
    "bad_date": DATE_SANITY.name,
    "missing_po": MISSING_PO.name,
}


def evaluate_injected_duplicates(
    ledger: InjectedLedger, settings: MatchSettings = DEFAULT_MATCH_SETTINGS
) -> DataFrame:
    """Score each injected duplicate against its original and report whether fuzzy and exact matching found the pair."""
    grouped = with_group_aggregates(
        ledger.invoices, EXACT_MATCH_KEY, "min(record_id) AS exact_group"
    )
    invoices = materialize(grouped)
    fuzzy_graph = DuplicateGraph.of(invoices, settings)

    pairs = join_pair_fields(
        get_duplicate_labels(ledger.answer_key),
        select_match_fields(invoices, (), "exact_group"),
    )
    return with_scores(
        fuzzy_graph.mark(pairs, "caught"),
        settings,
        "problem_type",
        "seq",
        "duplicate_of",
        "number_b AS invoice_id",
        "name_b AS party_name",
        "caught",
        "exact_group_a = exact_group_b AS exact_caught",
    ).select(
        "problem_type",
        "seq",
        "duplicate_of",
        "invoice_id",
        "party_name",
        "confidence",
        "caught",
        "exact_caught",
    )


def evaluate_injected_integrity_defects(ledger: InjectedLedger) -> DataFrame:
    """Count injected, detected and total flagged records per integrity defect type, excluding injected duplicates."""
    findings = check_invoices(ledger.invoices, ledger.line_items)
    labels = ledger.answer_key.select("record_id", "problem_type", "duplicate_of")
    findings_and_labels = findings.join(labels, "record_id", "left").unionByName(
        labels, allowMissingColumns=True
    )
    row_exprs = (
        f"""'{defect}', '{check}',
            count_if(problem_type = '{defect}' AND check_name IS NULL),
            count_if(problem_type = '{defect}' AND check_name = '{check}'),
            count_if(duplicate_of IS NULL AND check_name = '{check}')"""
        for defect, check in CHECK_FOR_DEFECT.items()
    )
    return findings_and_labels.selectExpr(
        f"stack({len(CHECK_FOR_DEFECT)}, {', '.join(row_exprs)}) AS (problem_type, check_name, planted, caught, flagged)"
    )
