"""Payment jobs that decide the next payment run and backtest past payments. Neither modifies the store.

Both use the rules and match settings from the store's last audit, falling back to the defaults.
"""

from pyspark.sql import DataFrame

from billsift.operators.checks import STANDARD_RULES, Rule
from billsift.operators.history import (
    InvoiceHistory,
    backtest_payments,
    summarize_backtest,
)
from billsift.operators.payments import decide_payments, sum_by_action
from billsift.plans.ingest import read_ledger
from billsift.plans.result import JobResult
from billsift.plans.review import load_match_settings
from billsift.plans.validate import load_rules
from billsift.session import materialize
from billsift.settings import DEFAULT_MATCH_SETTINGS, MatchSettings
from billsift.sources.exports import export_table
from billsift.sources.store import Store


def run_payments(store_folder: str, reviews: DataFrame, output_path: str) -> JobResult:
    """Write a payment decision for every stored payable as CSV to `output_path`, overwriting the previous output."""
    store = Store.open(reviews.sparkSession, store_folder)
    decisions = materialize(
        decide_payments(*read_ledger(store), reviews, *_load_audit_config(store))
    )
    files = {"decisions": export_table(decisions, output_path)}
    return JobResult(
        decisions,
        {"Payables": lambda: sum_by_action(decisions).orderBy("action", "currency")},
        files,
    )


def backtest(store_folder: str, updates: DataFrame) -> JobResult:
    """Run a point-in-time audit of each payment in `updates`, using the stored ledger as the initial snapshot."""
    store = Store.open(updates.sparkSession, store_folder)
    invoices, line_items = read_ledger(store)
    audited_payments = backtest_payments(
        InvoiceHistory(invoices, updates), line_items, *_load_audit_config(store)
    )
    return JobResult(
        audited_payments,
        {"Payments": lambda: summarize_backtest(audited_payments).orderBy("warning")},
    )


def _load_audit_config(store: Store) -> tuple[MatchSettings, tuple[Rule, ...]]:
    return (
        load_match_settings(store) or DEFAULT_MATCH_SETTINGS,
        load_rules(store) or STANDARD_RULES,
    )
