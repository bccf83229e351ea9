"""The validation job."""

import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from billsift.operators.checks import (
    STANDARD_RULES,
    Rule,
    check_invoices,
    summarize_findings,
    preview_findings,
)
from billsift.plans.result import JobResult
from billsift.schemas import (
    BRIEFING,
    INVOICES,
    LINE_ITEMS,
    REVIEW_QUEUE,
    VALIDATION_FINDINGS,
)
from billsift.sources.store import Store


def validate(
    spark: SparkSession, store_folder: str, rules: Sequence[Rule] = STANDARD_RULES
) -> JobResult:
    """Validate all stored invoices, overwrite the stored findings and return the new ones."""
    store = Store.open(spark, store_folder)
    write_findings(store, rules)
    store.commit()
    findings = store.read(VALIDATION_FINDINGS)
    return JobResult(
        findings,
        {
            "Findings per check": lambda: summarize_findings(findings),
            "First findings": lambda: preview_findings(findings),
        },
    )


def write_findings(store: Store, rules: Sequence[Rule] = STANDARD_RULES) -> None:
    """Write the findings with their validation rules, and drop stale derived tables."""
    if not store.has(LINE_ITEMS) and (
        line_rule_names := [rule.name for rule in rules if rule.needs_lines]
    ):
        raise FileNotFoundError(
            f"the store has no {LINE_ITEMS.name}, which the rule {line_rule_names[0]} needs"
        )
    findings = check_invoices(store.read(INVOICES), store.read(LINE_ITEMS), rules)
    store.replace(VALIDATION_FINDINGS, findings, json.dumps(list(rules)))
    store.drop(REVIEW_QUEUE, BRIEFING)


def load_rules(store: Store) -> tuple[Rule, ...] | None:
    """Return the rules used for the stored findings, or None if the ledger has not been validated."""
    rules_json = store.recipe(VALIDATION_FINDINGS)
    return (
        tuple(Rule(*fields) for fields in json.loads(rules_json))
        if rules_json
        else None
    )
