"""Tests that payment runs prevent duplicate payments and that backtests use point-in-time ledger state."""

import random
from datetime import timedelta

import pytest

from billsift.operators import intervals, numbering
from billsift.operators.frames import aggregate_by
from billsift.operators.history import InvoiceHistory, backtest_payments
from billsift.operators.payments import decide_payments
from billsift.plans.ingest import attach
from billsift.plans.pay import backtest, run_payments
from billsift.plans.validate import validate
from billsift.queries import payments
from billsift.schemas import INVOICE_UPDATES, INVOICES, LINE_ITEMS, PAIR_REVIEWS
from billsift.sources.folders import Folder
from billsift.sources.parquet import ParquetLedger
from tests.compare import (
    assert_same_rows,
    read_csv_rows,
    run_reference_sql,
    to_sorted_tuples,
)
from tests.ledgers import BASE_TIMESTAMP, day, make_df, invoice, line, write_ledger


def make_reviews(*verdicts):
    return [
        {
            "review_id": n,
            "record_id_a": a,
            "record_id_b": b,
            "verdict": verdict,
            "reviewed_at": BASE_TIMESTAMP,
        }
        for n, (a, b, verdict) in enumerate(verdicts)
    ]


def updates(spark, *rows):
    """Build hourly change events with descending IDs, in reverse arrival order. A bare record ID is a delete."""
    changes = [
        (
            {"op": "upsert", **row}
            if isinstance(row, dict)
            else {"op": "delete", "record_id": row}
        )
        for row in rows
    ]
    events = [
        {
            **change,
            "change_id": -hour,
            "changed_at": BASE_TIMESTAMP + timedelta(hours=hour),
        }
        for hour, change in enumerate(changes)
    ]
    return make_df(spark, INVOICE_UPDATES, [*reversed(events), events[0]])


@pytest.mark.usefixtures("folded_or_not")
def test_assigns_each_payment_action_and_applies_verdicts_transitively(spark):
    def make_unique_party_invoice(record_id, **overrides):
        return invoice(record_id, party_id=f"V{record_id}00", **overrides)

    linked = [
        make_unique_party_invoice(1),
        make_unique_party_invoice(2, payment_date=day(9)),
        make_unique_party_invoice(3, direction="AR"),
        make_unique_party_invoice(4, payment_date=day(5)),
    ]
    others = [
        make_unique_party_invoice(5),
        make_unique_party_invoice(6),
        make_unique_party_invoice(7),
        make_unique_party_invoice(8, po_number=None),
        make_unique_party_invoice(9, status="paid"),
    ]
    invoices = [*linked, *others, *map(invoice, (11, 12, 13))]
    reviews = make_reviews(
        *(
            (a, b, "duplicate")
            for a, b in [
                (2, 1),
                (2, 3),
                (4, 3),
                (6, 5),
                (7, 99),
                (99, 5),
                (7, 7),
                (11, 12),
            ]
        ),
        *((a, b, "distinct") for a, b in [(1, 4), (12, 11), (11, 13), (12, 9)]),
        (12, 13, "unsure"),
    )
    lines = make_df(spark, LINE_ITEMS, map(line, range(14)))
    decisions = decide_payments(
        make_df(spark, INVOICES, invoices), lines, make_df(spark, PAIR_REVIEWS, reviews)
    )
    assert to_sorted_tuples(decisions, "record_id", "kept_record_id", "action") == [
        (1, 4, "block"),
        (2, 4, "recover"),
        (4, 4, "settled"),
        (5, 5, "release"),
        (6, 5, "block"),
        (7, 7, "release"),
        (8, 8, "hold"),
        (9, 9, "release"),
        (11, 11, "release"),
        (12, 12, "hold"),
        (13, 13, "hold"),
    ]


def test_payment_run_overwrites_exact_output_path_unless_line_items_are_missing(
    spark, tmp_path
):
    store_folder = tmp_path / "store"
    output_path = str(tmp_path / "out" / "this week")
    write_ledger(
        tmp_path, {"invoices": map(invoice, (1, 2)), "line_items": map(line, (1, 2))}
    )
    attach(spark, tmp_path, store_folder)

    def read_output():
        return sorted(
            (row["record_id"], row["invoice_amount"], row["action"])
            for row in read_csv_rows(output_path)
        )

    run_payments(store_folder, make_df(spark, PAIR_REVIEWS, []), output_path)
    assert read_output() == [("1", "100.00", "hold"), ("2", "100.00", "hold")]
    result = run_payments(
        store_folder,
        make_df(spark, PAIR_REVIEWS, make_reviews((2, 1, "duplicate"))),
        output_path,
    )
    assert to_sorted_tuples(result.reports["Payables"]()) == [
        ("block", "USD", 1, 100),
        ("release", "USD", 1, 100),
    ]

    make_df(spark, INVOICES, [invoice(3)]).write.parquet(
        f"{tmp_path}/headers/invoices.parquet"
    )
    attach(spark, tmp_path / "headers", store_folder)
    with pytest.raises(FileNotFoundError, match="no line_items"):
        run_payments(store_folder, make_df(spark, PAIR_REVIEWS, []), output_path)
    assert read_output() == [("1", "100.00", "release"), ("2", "100.00", "block")]


def test_backtest_uses_ledger_state_as_of_each_payment(spark):
    paid = {"payment_date": day(40)}
    changes = updates(
        spark,
        invoice(1, **paid),
        invoice(1, status="paid", **paid),
        invoice(3, po_number=None, **paid),
        1,
        invoice(2, invoice_id="0412809", **paid),
        invoice(3, party_id="V2"),
        {**invoice(3, **paid), "op": "UPSERT"},
        invoice(3, party_id="V2", po_number=None, **paid),
        invoice(1, **paid),
    )
    history = InvoiceHistory(
        make_df(spark, INVOICES, [invoice(1), invoice(2, invoice_id="0412809")]),
        changes,
    )
    backtest_df = backtest_payments(
        history, make_df(spark, LINE_ITEMS, map(line, (1, 2, 3)))
    ).drop("invoice_amount")
    assert to_sorted_tuples(backtest_df)[::-1] == [
        (0, 1, 0, 1, 0, 2, 0.9692),
        (-2, 3, 1, 2, 1, 1, 1.0),
        (-4, 2, 0, 1, 1, 3, 0.9692),
        (-7, 3, 1, 0, 0, None, 0.3),
        (-8, 1, 0, 1, 1, 2, 0.9692),
    ]


def test_backtest_handles_thousands_of_paid_duplicates_without_enumerating_pairs(spark):
    n_copies = 3000
    changes = updates(
        spark,
        *(invoice(record_id, payment_date=day(1)) for record_id in range(n_copies)),
    )
    backtest_df = backtest_payments(
        InvoiceHistory(make_df(spark, INVOICES, []), changes),
        make_df(spark, LINE_ITEMS, []),
    )
    assert to_sorted_tuples(
        backtest_df, "record_id", "n_duplicates", "n_already_paid", "best_match_id"
    ) == [
        (record_id, record_id, record_id, 0 if record_id else None)
        for record_id in range(n_copies)
    ]


@pytest.mark.usefixtures("many_tasks")
def test_backtest_with_skew_handling_matches_reference_sql(
    spark, awkward_folder, monkeypatch
):
    monkeypatch.setattr(intervals, "CROWDED_INTERVALS", 1)
    monkeypatch.setattr(numbering, "MAX_WINDOW_ROWS", 1)
    backtest_df = payments.job_payment_backtest(spark, awkward_folder)
    assert_same_rows(
        backtest_df, run_reference_sql(awkward_folder, "job_payment_backtest")
    )


def test_backtest_does_not_modify_store(spark, awkward_folder, tmp_path):
    attach(spark, awkward_folder, tmp_path)
    validate(spark, tmp_path)
    fingerprint_before = Folder(spark, tmp_path).fingerprint(".")
    result = backtest(tmp_path, ParquetLedger(spark, awkward_folder).invoice_updates)
    n_payments = sum(row.n_payments for row in result.reports["Payments"]().collect())
    assert n_payments == len(run_reference_sql(awkward_folder, "job_payment_backtest"))
    assert Folder(spark, tmp_path).fingerprint(".") == fingerprint_before


@pytest.mark.parametrize("end", [63, 64])
def test_point_in_time_join_sums_active_intervals_with_bounded_fanout(spark, end):
    rng = random.Random(end)
    spans = [(0, end), *(sorted(rng.choices(range(end + 1), k=2)) for _ in range(500))]
    intervals_df = spark.createDataFrame(
        [(*span, n) for n, span in enumerate(spans)],
        "since long, until long, number long",
    )
    hot_key_exprs = ("1 AS key", f"{len(spans)} AS n_intervals")
    points_df = spark.range(end).selectExpr("id AS moment", *hot_key_exprs)
    joined_df = intervals.join_point_in_time(
        points_df,
        intervals_df.selectExpr("*", *hot_key_exprs),
        "key",
        {"number": "sum"},
        end,
    )
    assert to_sorted_tuples(
        aggregate_by(joined_df, ["moment"], "sum(number)", "count(*) <= 8")
    ) == [
        (
            point,
            sum(n for n, (since, until) in enumerate(spans) if since <= point < until),
            True,
        )
        for point in range(end)
    ]
