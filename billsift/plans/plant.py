"""Jobs that inject labelled defects into an unlabelled ledger."""

from pyspark.sql import DataFrame

from billsift.operators.defects import InjectedLedger
from billsift.operators.drills import (
    evaluate_injected_duplicates,
    evaluate_injected_integrity_defects,
)
from billsift.operators.grading import count_by_problem_type
from billsift.operators.labels import summarize_labels
from billsift.operators.numbering import sort_with_salt
from billsift.plans.ingest import export_csv
from billsift.plans.result import JobResult
from billsift.schemas import GROUND_TRUTH, INVOICES, LINE_ITEMS
from billsift.settings import (
    DEFAULT_DEFECT_PLAN,
    DEFAULT_MATCH_SETTINGS,
    DefectPlan,
    MatchSettings,
)


def inject_defects(
    invoices: DataFrame,
    line_items: DataFrame,
    csv_folder: str,
    plan: DefectPlan = DEFAULT_DEFECT_PLAN,
) -> JobResult:
    """Inject defects and export the ledger and its ground truth as CSV for `ingest`. Returns the ground truth."""
    injected = InjectedLedger(invoices, line_items, plan)
    ledger = {
        INVOICES.name: injected.invoices.orderBy("record_id"),
        LINE_ITEMS.name: sort_with_salt(injected.line_items, ["record_id"]),
        GROUND_TRUTH.name: injected.answer_key.orderBy("record_id"),
    }
    files = export_csv(invoices.sparkSession, ledger, csv_folder)
    reports = {
        "Planted defects": lambda: summarize_labels(injected.answer_key).orderBy(
            "problem_family", "problem_type"
        )
    }
    return JobResult(injected.answer_key, reports, files)


def run_injection_test(
    invoices: DataFrame,
    line_items: DataFrame,
    plan: DefectPlan = DEFAULT_DEFECT_PLAN,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
) -> JobResult:
    """Inject defects, audit the result without the labels, and return whether each injected duplicate was detected."""
    injected = InjectedLedger(invoices, line_items, plan)
    duplicate_results = evaluate_injected_duplicates(injected, settings)
    reports = {
        "Copies caught per trick": lambda: count_by_problem_type(
            duplicate_results.select("problem_type", "caught", "exact_caught")
        ).selectExpr(
            "*",
            "try_divide(caught, planted) AS recall",
            "try_divide(exact_caught, planted) AS exact_recall",
        ),
        "Integrity defects caught": lambda: evaluate_injected_integrity_defects(
            injected
        ),
    }
    return JobResult(duplicate_results, reports)
