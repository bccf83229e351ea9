"""Recompute invoice totals and due dates from line items and payment terms, and report discrepancies."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsift.functions.text import literal
from billsift.operators.checks import LINE_ITEM_SUM, aggregate_line_sums, with_line_sums
from billsift.operators.frames import prepare_skew_join_lookup, aggregate_by
from billsift.operators.numbering import with_group_row_numbers
from billsift.schemas import LINE_ITEMS, MONEY_SUM

# Default tax rate applied to the subtotal.
TAX_RATE = Decimal("0.08")

# Days until payment is due under each of the known terms.
TERM_DAYS = {
    "Net 15": 15,
    "Net 30": 30,
    "Net 45": 45,
    "Net 60": 60,
    "Due on receipt": 0,
}

_LINE_TOTAL_EXPR = "CAST(qty AS decimal(19,0)) * unit_price"


def compute_invoice_totals(
    line_items: DataFrame, tax_rate: Decimal = TAX_RATE
) -> DataFrame:
    """Compute each record's exact subtotal (quantity times unit price) and its tax, rounded half to even."""
    subtotals = aggregate_by(
        line_items,
        ["record_id"],
        "count(*) AS n_lines",
        "count_if(qty IS NULL OR unit_price IS NULL) AS n_unpriced",
        f"coalesce(sum({_LINE_TOTAL_EXPR}), 0) AS subtotal",
    )
    return subtotals.selectExpr(
        "*", f"CAST(bround(subtotal * {tax_rate:f}BD, 2) AS decimal(38,2)) AS tax"
    )


def compute_due_dates(
    invoices: DataFrame, term_days: Mapping[str, int] = TERM_DAYS
) -> DataFrame:
    """Compute each invoice's expected due date and the stated date's offset in days, or null for unknown terms."""
    map_entries = ", ".join(
        f"{literal(terms)}, {days:d}L" for terms, days in term_days.items()
    )
    return invoices.selectExpr(
        "record_id",
        f"try_element_at(map({map_entries}), payment_terms) AS term_days",
        "date_add(invoice_date, int(term_days)) AS expected_due_date",
        "bigint(datediff(due_date, expected_due_date)) AS days_off",
    )


def reconcile_lines(invoices: DataFrame, line_items: DataFrame) -> DataFrame:
    """Return records whose header and lines do not reconcile, including orphaned lines and headers without lines."""
    compared = (
        _select_headers(invoices)
        .join(aggregate_line_sums(line_items), "record_id", "full")
        .selectExpr(
            "record_id",
            """CASE
            WHEN has_header IS NULL THEN 'no_header'
            WHEN invoice_amount IS NULL THEN 'no_amount'
            WHEN n_lines IS NULL THEN 'no_lines'
            WHEN invoice_amount <> line_sum THEN 'mismatch'
        END AS issue""",
            "invoice_amount",
            "coalesce(n_lines, 0) AS n_lines",
            "coalesce(line_sum, 0) AS line_sum",
            f"CAST(invoice_amount - coalesce(line_sum, 0) AS {MONEY_SUM}) AS difference",
        )
    )
    return compared.filter("issue IS NOT NULL")


def line_balances(line_sums: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add a `balance` status to the output of `aggregate_line_sums`, comparing each current sum to its header amount."""
    return line_sums.join(_select_headers(invoices), "record_id", "left").selectExpr(
        *line_sums.columns,
        """CASE
            WHEN has_header IS NULL THEN 'no_header'
            WHEN invoice_amount IS NULL THEN 'no_amount'
            WHEN line_sum < invoice_amount THEN 'short'
            WHEN line_sum > invoice_amount THEN 'over'
            ELSE 'balanced'
        END AS balance""",
    )


def _select_headers(invoices: DataFrame) -> DataFrame:
    return invoices.selectExpr("record_id", "invoice_amount", "true AS has_header")


def get_sum_error_evidence(invoices: DataFrame, line_items: DataFrame) -> DataFrame:
    """Return the lines of invoices failing the sum check, numbered by descending total, with hints on suspect lines."""
    failed_ids = (
        with_line_sums(invoices, aggregate_line_sums(line_items))
        .filter(LINE_ITEM_SUM.condition)
        .select("record_id")
    )
    sort_order = [
        "record_id",
        F.desc_nulls_last("line_total"),
        *map(F.asc_nulls_last, ("description", "qty", "unit_price")),
    ]
    numbered = with_group_row_numbers(
        line_items.select(LINE_ITEMS.columns).join(
            prepare_skew_join_lookup(failed_ids), "record_id", "left_semi"
        ),
        sort_order,
        {"line_no": ["record_id"], "repeat_no": LINE_ITEMS.columns},
    )
    return numbered.selectExpr(
        "record_id",
        "line_no",
        "description",
        "qty",
        "unit_price",
        "line_total",
        f"""CASE
            WHEN line_total IS NULL THEN 'no_total'
            WHEN {_LINE_TOTAL_EXPR} <> line_total THEN 'miscalculated'
            WHEN repeat_no > 1 THEN 'repeated'
        END AS hint""",
    )
