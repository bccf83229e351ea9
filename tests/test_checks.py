"""Tests for the messages and edge cases of findings and the review queue, using hand-written expected values."""

from decimal import Decimal

import pytest

from billsift import DefectPlan, MatchSettings, Priorities, Weights
from billsift.operators.checks import Rule, apply_rules, check_invoices
from billsift.operators.labels import true_pairs, with_labels
from billsift.operators.queue import build_reasons, build_queue
from billsift.operators.reconciliation import compute_invoice_totals
from billsift.operators.recurrence import find_recurring_series
from billsift.schemas import (
    DUPLICATE_FINDINGS,
    GROUND_TRUTH,
    INVOICES,
    LINE_ITEMS,
    PAIR_IDS,
)
from tests.compare import to_sorted_tuples
from tests.ledgers import day, make_df, invoice, line


def test_built_in_checks_report_expected_findings(spark):
    invoices = [
        invoice(1),
        invoice(2),
        invoice(3),
        invoice(4, invoice_amount=None, invoice_id=None, invoice_date=None),
        invoice(5, due_date=day(-1)),
        invoice(6, due_date=day(0), po_number="", party_id=" "),
        invoice(7, po_number=None, direction="AR"),
    ]
    lines = [
        line(1, "50.00"),
        line(1, "50.00"),
        line(1, None),
        line(2, "1099.99"),
        *map(line, (5, 6, 7, 99)),
    ]
    assert to_sorted_tuples(
        check_invoices(
            make_df(spark, INVOICES, invoices), make_df(spark, LINE_ITEMS, lines)
        )
    ) == [
        (2, "line_item_sum", "error", "header 100.00 != sum of lines 1099.99"),
        (3, "line_item_sum", "error", "header 100.00 != sum of lines 0.00"),
        (
            4,
            "required_fields",
            "error",
            "missing required: invoice_id invoice_date invoice_amount",
        ),
        (
            5,
            "date_sanity",
            "error",
            "due_date 2025-12-31 before invoice_date 2026-01-01",
        ),
        (7, "missing_po", "warning", "no PO number; cannot three-way match"),
    ]


def test_custom_rule_requires_only_referenced_columns(spark):
    df = spark.createDataFrame(
        [(1, 5), (2, 50), (3, None)], "record_id bigint, pages int"
    )
    findings = apply_rules(df, [Rule("it's long", "note", "pages > 10", "pages")])
    assert to_sorted_tuples(findings) == [(2, "it's long", "note", "50")]


def test_reason_order_is_deterministic(spark):
    invoices = make_df(spark, INVOICES, [invoice(5, po_number=None, due_date=day(-1))])
    findings = check_invoices(invoices, make_df(spark, LINE_ITEMS, [line(5)]))
    scored_pairs = [
        (1, 5, 1.0),
        (5, 9, 0.9),
        (5, 8, 0.9692),
        (5, 7, 0.9),
        (2, 5, 0.925),
    ]
    columns = (*PAIR_IDS, "confidence")
    pairs = make_df(
        spark,
        DUPLICATE_FINDINGS,
        [dict(zip(columns, pair, strict=True)) for pair in scored_pairs],
    )

    (queue_entry,) = (
        build_queue(build_reasons(findings, pairs), invoices)
        .filter("record_id = 5")
        .collect()
    )
    assert (queue_entry.priority, queue_entry.n_problems, queue_entry.verdict) == (
        1.0,
        7,
        "needs_review",
    )
    assert queue_entry.reasons.split(" | ") == [
        "date_sanity: due_date 2025-12-31 before invoice_date 2026-01-01",
        "missing_po: no PO number; cannot three-way match",
        "duplicate: likely same bill as record 8 (confidence 0.97)",
        "duplicate: likely same bill as record 7 (confidence 0.9)",
        "duplicate: likely same bill as record 9 (confidence 0.9)",
        "duplicate: likely same bill as record 1 (confidence 1.0)",
        "duplicate: likely same bill as record 2 (confidence 0.93)",
    ]
    reranked = build_reasons(
        findings, pairs.limit(0), Priorities(error=0.5, warning=0.6)
    )
    assert to_sorted_tuples(build_queue(reranked, invoices), "priority") == [(0.6,)]


def test_tax_is_rounded_half_to_even_once_per_invoice(spark):
    lines = make_df(
        spark,
        LINE_ITEMS,
        [line(1, "0.25"), line(2, "0.35"), line(3, "0.04"), line(3, "0.04")],
    )
    assert to_sorted_tuples(
        compute_invoice_totals(lines, Decimal("0.1")), "record_id", "tax"
    ) == [
        (1, Decimal("0.02")),
        (2, Decimal("0.04")),
        (3, Decimal("0.01")),
    ]


def test_pair_labels_are_symmetric(spark):
    ground_truth = true_pairs(
        make_df(
            spark,
            GROUND_TRUTH,
            [{"record_id": 5, "problem_family": "duplicate", "duplicate_of": 9}],
        )
    )
    pairs = spark.createDataFrame([(9, 5), (5, 9), (5, 6)], list(PAIR_IDS))
    assert to_sorted_tuples(with_labels(pairs, ground_truth)) == [
        (5, 6, 0),
        (5, 9, 1),
        (9, 5, 1),
    ]


@pytest.mark.parametrize(
    ("settings", "arguments"),
    [
        (MatchSettings, {"block_on": "party_id"}),
        (MatchSettings, {"weights": Weights(id_sim=-0.1)}),
        (MatchSettings, {"decay_days": 0}),
        (DefectPlan, {"counts": {"smudge": 1}}),
        (DefectPlan, {"rates": {"bad_date": -0.1}}),
    ],
)
def test_rejects_invalid_settings(settings, arguments):
    with pytest.raises(ValueError):
        settings(**arguments)


def test_recurring_series_require_regular_intervals(spark):
    offsets_by_party = {
        "monthly": [0, 31, 59, 59, 90, 150],
        "erratic": [0, 7, 40, 55, 140],
        "daily": [0, 1, 2, 3],
        "new": [0, 7],
    }
    party_dates = [
        (party, day(offset))
        for party, offsets in offsets_by_party.items()
        for offset in offsets
    ] + [("monthly", None)]
    rows = [
        invoice(n, party_id=party, invoice_date=date)
        for n, (party, date) in enumerate(party_dates)
    ]
    assert to_sorted_tuples(find_recurring_series(make_df(spark, INVOICES, rows))) == [
        ("monthly", Decimal("100.00"), 6, 5, day(0), day(150), 31, 0.75)
    ]
