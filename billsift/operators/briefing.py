"""The audit briefing: key metrics for a financial controller, in one long-format table of sections and items."""

from pyspark.sql import DataFrame

from billsift.functions.numbers import share
from billsift.operators.frames import cross_join_summaries, union_by_name, aggregate_by
from billsift.operators.grading import count_by_problem_type, enrich_labelled_pairs
from billsift.operators.labels import get_duplicate_labels
from billsift.operators.queue import (
    DEFAULT_TOP_CASES,
    build_reasons,
    compute_case_priorities,
    summarize_queue,
    build_top_cases,
)
from billsift.schemas import PAIR_IDS
from billsift.session import materialize

SECTIONS = ("summary", "headline", "planted", "caught", "findings", "top_cases")


def briefing(
    invoices: DataFrame,
    findings: DataFrame,
    flagged_pairs: DataFrame,
    ground_truth: DataFrame,
    top_n: int = DEFAULT_TOP_CASES,
) -> DataFrame:
    """Return one row (`section`, `item`, `value`, `note`) per metric, from precomputed findings and flagged pairs."""
    reasons = build_reasons(findings, flagged_pairs)
    outcomes = materialize(get_label_outcomes(invoices, flagged_pairs, ground_truth))
    return union_by_name(
        [
            _unpivot_section(
                "summary", summarize_queue(compute_case_priorities(reasons), invoices)
            ),
            _unpivot_section(
                "headline", compare_fuzzy_and_exact(outcomes, flagged_pairs)
            ),
            count_by_problem_type(outcomes.select("problem_type", "caught")).selectExpr(
                "stack(2, 'planted', trick, double(planted), 'caught', trick, double(caught)) AS (section, item, value)"
            ),
            aggregate_by(
                findings,
                ["check_name AS item", "severity AS note"],
                "double(count(*)) AS value",
            ).selectExpr("'findings' AS section", "*"),
            build_top_cases(reasons, invoices, top_n).selectExpr(
                "'top_cases' AS section",
                "string(record_id) AS item",
                "priority AS value",
                "reasons AS note",
            ),
        ]
    )


def get_label_outcomes(
    invoices: DataFrame, flagged_pairs: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """For each duplicate label, return whether its pair is in `flagged_pairs` and whether exact matching detects it."""
    labels = enrich_labelled_pairs(
        get_duplicate_labels(ground_truth).select("problem_type", *PAIR_IDS), invoices
    )
    return labels.join(
        flagged_pairs.selectExpr(*PAIR_IDS, "true AS caught"), list(PAIR_IDS), "left"
    ).selectExpr(
        "problem_type",
        *PAIR_IDS,
        "caught IS TRUE AS caught",
        "is_exact AS exact_caught",
    )


def compare_fuzzy_and_exact(outcomes: DataFrame, flagged_pairs: DataFrame) -> DataFrame:
    """Return one row comparing fuzzy and exact recall on the true pairs. False positives do not count as detections."""
    true_pairs = (
        outcomes.filter("record_id_a IS NOT NULL").drop("problem_type").distinct()
    )
    counts = cross_join_summaries(
        true_pairs.selectExpr(
            "count(*) AS true_pairs",
            "count_if(exact_caught) AS exact_caught",
            "count_if(caught) AS fuzzy_caught",
        ),
        flagged_pairs.selectExpr("count(*) AS fuzzy_flagged"),
    )
    return counts.selectExpr(
        "*",
        f"{share('exact_caught', 'true_pairs')} AS exact_recall",
        f"{share('fuzzy_caught', 'true_pairs')} AS fuzzy_recall",
        "fuzzy_caught - exact_caught AS gain",
    )


def _unpivot_section(section: str, metrics: DataFrame) -> DataFrame:
    """Unpivot the single-row `metrics` DataFrame into one item per column."""
    stack_args = ", ".join(
        f"'{column}', double({column})" for column in metrics.columns
    )
    return metrics.selectExpr(
        f"'{section}' AS section",
        f"stack({len(metrics.columns)}, {stack_args}) AS (item, value)",
    )
