"""Audit risk views that need each invoice's flags and priority, but not the reason text.

These use the per-invoice summary from `DuplicateGraph.standing` instead of the flagged pairs, so they scale linearly
with ledger size even when duplicate clusters are very large.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from billsift.functions.numbers import double, total
from billsift.operators.checks import (
    ERROR,
    STANDARD_RULES,
    WARNING,
    Rule,
    any_failure_expr,
    aggregate_line_sums,
    with_line_sums,
)
from billsift.operators.frames import aggregate_by
from billsift.schemas import MONEY_SUM
from billsift.settings import DEFAULT_PRIORITIES, Priorities


def assess_invoices(
    invoices: DataFrame,
    line_items: DataFrame,
    duplicate_status: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    priorities: Priorities = DEFAULT_PRIORITIES,
) -> DataFrame:
    """Add `is_duplicate`, `has_error`, `has_warning` and the queue `priority`, which is null for a clean invoice."""
    joined = with_line_sums(invoices, aggregate_line_sums(line_items)).join(
        duplicate_status, "record_id", "left"
    )
    return joined.selectExpr(
        *invoices.columns,
        "confidence IS NOT NULL AS is_duplicate",
        f"{any_failure_expr(ERROR, rules)} AS has_error",
        f"{any_failure_expr(WARNING, rules)} AS has_warning",
        f"""greatest(
            confidence,
            IF(has_error, {double(priorities.error)}, NULL),
            IF(has_warning, {double(priorities.warning)}, NULL)
        ) AS priority""",
    )


def auto_approvable(assessed_invoices: DataFrame) -> DataFrame:
    """Return the payment details of invoices with no errors, warnings or duplicate flags."""
    return assessed_invoices.filter("priority IS NULL").selectExpr(
        "record_id",
        "invoice_id",
        "party_id",
        "due_date",
        "invoice_amount",
        "upper(currency) AS currency",
    )


def summarize_party_risk(assessed_invoices: DataFrame, parties: DataFrame) -> DataFrame:
    """Count the invoices that need review for each party in the ledger, with a breakdown by issue type."""
    counts = aggregate_by(
        assessed_invoices,
        ["party_id"],
        "count(*) AS n_invoices",
        "count_if(is_duplicate) AS n_duplicates",
        "count_if(has_error) AS n_errors",
        "count_if(has_warning) AS n_warnings",
        "count(priority) AS n_review",
        "count(priority) / count(*) AS review_rate",
        "coalesce(max(priority), 0D) AS max_priority",
    )
    party_names = parties.selectExpr("party_id", "party_name AS master_name")
    return counts.join(party_names, "party_id", "left").select(
        "party_id", "master_name", *counts.columns[1:]
    )


def compute_duplicate_exposure(
    invoices: DataFrame, duplicate_status: DataFrame
) -> DataFrame:
    """Return the counts and amounts of likely resubmissions per direction and currency, split into paid and open."""
    return aggregate_by(
        invoices.join(
            duplicate_status.filter("is_resubmission"), "record_id", "left_semi"
        ),
        ["direction", "upper(currency) AS currency"],
        "count(payment_date) AS n_paid",
        f"CAST({total('IF(payment_date IS NOT NULL, invoice_amount, NULL)')} AS {MONEY_SUM}) AS paid_amount",
        "count_if(payment_date IS NULL) AS n_open",
        f"CAST({total('IF(payment_date IS NULL, invoice_amount, NULL)')} AS {MONEY_SUM}) AS open_amount",
    )
