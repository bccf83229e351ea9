"""Integrity checks that validate each invoice independently."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from billsift.functions.numbers import share, total
from billsift.functions.text import literal, array_literal
from billsift.operators.frames import aggregate_by
from billsift.schemas import MONEY_SUM

ERROR = "error"
WARNING = "warning"

# Fields required to process an invoice.
REQUIRED_COLUMNS = ("invoice_id", "party_id", "invoice_date", "invoice_amount")


class Rule(NamedTuple):
    """A validation rule, failing where `condition` is true. `condition` and `detail` are SQL over invoice columns."""

    name: str
    severity: str
    condition: str
    detail: str

    @property
    def needs_lines(self) -> bool:
        return bool(
            re.search(
                r"\b(n_lines|line_sum)\b",
                f"{self.condition} {self.detail}",
                re.IGNORECASE,
            )
        )


LINE_ITEM_SUM = Rule(
    "line_item_sum",
    ERROR,
    "invoice_amount <> line_sum",
    "concat('header ', invoice_amount, ' != sum of lines ', line_sum)",
)
REQUIRED_FIELDS = Rule(
    "required_fields",
    ERROR,
    " OR ".join(f"{column} IS NULL" for column in REQUIRED_COLUMNS),
    "concat_ws(' ', 'missing required:', {})".format(
        ", ".join(
            f"IF({column} IS NULL, '{column}', NULL)" for column in REQUIRED_COLUMNS
        )
    ),
)
DATE_SANITY = Rule(
    "date_sanity",
    ERROR,
    "due_date < invoice_date",
    "concat('due_date ', due_date, ' before invoice_date ', invoice_date)",
)
MISSING_PO = Rule(
    "missing_po", WARNING, "po_number IS NULL", "'no PO number; cannot three-way match'"
)

HEADER_RULES = (REQUIRED_FIELDS, DATE_SANITY, MISSING_PO)
STANDARD_RULES = (LINE_ITEM_SUM, *HEADER_RULES)

# Examples of custom rules; not part of the standard audit.
PAYMENT_RULES = (
    Rule(
        "paid_before_billed",
        ERROR,
        "payment_date < invoice_date",
        "concat('payment_date ', payment_date, ' before invoice_date ', invoice_date)",
    ),
    Rule(
        "paid_without_date",
        WARNING,
        "status = 'paid' AND payment_date IS NULL",
        "'paid without payment_date'",
    ),
    Rule(
        "non_positive_amount",
        WARNING,
        "invoice_amount <= 0",
        "concat('amount ', invoice_amount)",
    ),
)

# Sort order for findings: the standard checks first, then any others.
CHECK_ORDER_EXPR = (
    f"coalesce(nullif(array_position({array_literal(rule.name for rule in STANDARD_RULES)}, check_name), 0),"
    f" {len(STANDARD_RULES) + 1})"
)


def aggregate_line_sums(line_items: DataFrame) -> DataFrame:
    """Compute `n_lines` and the exact `line_sum` per `record_id`, using partial aggregation before the shuffle."""
    return aggregate_by(
        line_items,
        ["record_id"],
        "count(*) AS n_lines",
        f"CAST({total('line_total')} AS {MONEY_SUM}) AS line_sum",
    )


def with_line_sums(invoices: DataFrame, line_sums: DataFrame) -> DataFrame:
    """Add `n_lines` and `line_sum` from `aggregate_line_sums`, defaulting to 0 for invoices with no line items."""
    return invoices.join(line_sums, "record_id", "left").selectExpr(
        *invoices.columns,
        "coalesce(n_lines, 0) AS n_lines",
        "coalesce(line_sum, 0) AS line_sum",
    )


def apply_rules(
    df: DataFrame, rules: Sequence[Rule], keys: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Evaluate all rules in a single pass and return one finding per row and failed rule."""
    if not rules:
        raise ValueError("at least one rule is needed")
    finding_exprs = (f"""IF({rule.condition}, named_struct(
            'check_name', {literal(rule.name)}, 'severity', {literal(rule.severity)}, 'detail', string({rule.detail})
        ), NULL)""" for rule in rules)
    return df.selectExpr(*keys, f"inline(array({', '.join(finding_exprs)}))").filter(
        "check_name IS NOT NULL"
    )


def check_invoices(
    invoices: DataFrame, line_items: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Validate invoices and return the findings. Rules may use `n_lines` and `line_sum` as well as invoice columns."""
    return apply_rules(with_line_sums(invoices, aggregate_line_sums(line_items)), rules)


def any_failure_expr(
    severity: str | None = None, rules: Sequence[Rule] = STANDARD_RULES
) -> str:
    """Build a non-nullable SQL predicate that is true if any rule fails, optionally limited to rules of `severity`."""
    conditions = [
        f"({rule.condition})" for rule in rules if severity in (None, rule.severity)
    ]
    return f"coalesce({' OR '.join(conditions) or 'false'}, false)"


def failure_count_exprs(rules: Sequence[Rule]) -> list[str]:
    """Build one aggregate expression per rule that counts failing rows, aliased to the rule name."""
    return [f"count_if({rule.condition}) AS `{rule.name}`" for rule in rules]


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Count findings and flagged invoices per check, with a grand total row labelled 'all'."""
    rollup_rows = findings.selectExpr(
        "record_id",
        "stack(2, check_name, severity, 'all', 'all') AS (check_name, severity)",
    )
    total_placeholder = findings.sparkSession.sql("SELECT NULL, 'all', 'all'")
    return aggregate_by(
        rollup_rows.union(total_placeholder),
        ["check_name", "severity"],
        "count(record_id) AS n_findings",
        "count(DISTINCT record_id) AS n_invoices",
    )


def preview_findings(findings: DataFrame, limit: int = 6) -> DataFrame:
    """Return the first `limit` findings, ordered by check, then record."""
    ranked = findings.selectExpr("*", f"{CHECK_ORDER_EXPR} AS check_order")
    return (
        ranked.orderBy("check_order", "check_name", "record_id")
        .limit(limit)
        .drop("check_order")
    )


def summarize_findings_by_month(
    invoices: DataFrame, line_items: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Compute the invoice count, per-rule failure counts and invoice error rate for each month and direction."""
    return aggregate_by(
        with_line_sums(invoices, aggregate_line_sums(line_items)),
        ["trunc(invoice_date, 'month') AS invoice_month", "direction"],
        "count(*) AS n_invoices",
        *failure_count_exprs(rules),
        f"{share(f'count_if({any_failure_expr(ERROR, rules)})', 'count(*)')} AS error_rate",
    )
