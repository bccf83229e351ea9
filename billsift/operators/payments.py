"""Payment decisions for payables, preventing duplicate payments and holding invoices with unresolved audit issues."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from billsift.functions.numbers import total
from billsift.operators.checks import (
    STANDARD_RULES,
    Rule,
    any_failure_expr,
    aggregate_line_sums,
    with_line_sums,
)
from billsift.operators.duplicate_graph import DuplicateGraph
from billsift.operators.feedback import get_latest_verdicts
from billsift.operators.frames import aggregate_by, with_group_aggregates
from billsift.operators.graphs import connected_components
from billsift.operators.scoring import join_pair_fields
from billsift.schemas import MONEY_SUM, PAIR_IDS
from billsift.session import materialize, run_concurrently
from billsift.settings import DEFAULT_MATCH_SETTINGS, MatchSettings

PAYABLE = "AP"


def decide_payments(
    invoices: DataFrame,
    line_items: DataFrame,
    reviews: DataFrame,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> DataFrame:
    """Return each payable's canonical invoice (see `resolve_confirmed_duplicates`) and first matching `action`.

    - `recover`: already paid, but a duplicate of the canonical invoice.
    - `block`: an unpaid duplicate of the canonical invoice.
    - `settled`: already paid. This is determined by `payment_date` alone, not `status`.
    - `hold`: fails a rule (including warnings) or belongs to a flagged pair with no current verdict.
    - `release`: cleared for payment.

    Verdicts are ignored unless they reference two distinct invoices in the ledger.
    """
    verdicts = get_latest_verdicts(reviews)
    verdicts = materialize(
        join_pair_fields(verdicts, invoices.selectExpr("record_id AS id")).select(
            verdicts.columns
        )
    )
    canonical_ids, unreviewed_counts = run_concurrently(
        invoices.sparkSession,
        lambda: resolve_confirmed_duplicates(invoices, verdicts),
        lambda: count_unreviewed_pairs(DuplicateGraph.of(invoices, settings), verdicts),
    )
    payables = with_line_sums(
        invoices.filter(f"direction = '{PAYABLE}'"), aggregate_line_sums(line_items)
    )
    action_expr = f"""CASE
        WHEN kept <> record_id THEN nvl2(payment_date, 'recover', 'block')
        WHEN payment_date IS NOT NULL THEN 'settled'
        WHEN {any_failure_expr(rules=rules)} OR n_unjudged > 0 THEN 'hold'
        ELSE 'release'
    END AS action"""
    return (
        payables.join(canonical_ids, "record_id", "left")
        .join(unreviewed_counts, "record_id", "left")
        .selectExpr(
            "record_id",
            "party_id",
            "invoice_amount",
            "currency",
            "coalesce(kept, record_id) AS kept_record_id",
            action_expr,
        )
    )


def resolve_confirmed_duplicates(invoices: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Map each reviewer-confirmed duplicate to the canonical invoice (`kept`) of its connected component.

    The canonical invoice is the earliest paid. On a tie, or if none is paid, the lowest `record_id` is used.
    """
    components = connected_components(
        verdicts.filter("label = 1").select(*PAIR_IDS).toDF("id_a", "id_b")
    )
    payment_dates = invoices.select("record_id", "payment_date")
    members_with_dates = materialize(
        components.toDF("record_id", "bill").join(payment_dates, "record_id")
    )
    first_paid_expr = "min_by(record_id, struct(payment_date IS NULL, payment_date, record_id)) AS kept"
    return with_group_aggregates(members_with_dates, ["bill"], first_paid_expr).select(
        "record_id", "kept"
    )


def count_unreviewed_pairs(graph: DuplicateGraph, verdicts: DataFrame) -> DataFrame:
    """Count the flagged pairs without a verdict for each flagged invoice, as `n_unjudged`.

    Subtracts reviewed pairs from the invoice's degree to avoid enumerating the pairs of large duplicate clusters.
    """
    graph = graph.materialized()
    reviewed_pairs = graph.mark(verdicts, "is_flagged").filter("is_flagged")
    counts = graph.degrees().union(
        reviewed_pairs.selectExpr("explode(array(record_id_a, record_id_b))", "-1L")
    )
    return aggregate_by(counts, ["record_id"], "sum(n_partners) AS n_unjudged")


def sum_by_action(decisions: DataFrame) -> DataFrame:
    """Return the invoice count and total amount per action and currency."""
    return aggregate_by(
        decisions,
        ["action", "upper(currency) AS currency"],
        "count(*) AS n_invoices",
        f"CAST({total('invoice_amount')} AS {MONEY_SUM}) AS total_amount",
    )
