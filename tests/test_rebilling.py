"""Tests that the line item join finds every pair and stays efficient with very common lines or very long invoices."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from billsift.operators import blocks, frames, rebilling
from billsift.operators.rebilling import (
    LINE_COLUMNS,
    OverlapSettings,
    find_overlapping_invoices,
    find_rebilled_invoices,
)
from billsift.schemas import INVOICES, LINE_ITEMS
from tests.compare import to_sorted_tuples
from tests.ledgers import day, make_df, invoice, line


def brute_force_pairs(invoices, lines, settings):
    line_counts = defaultdict(Counter)
    for row in lines:
        line_counts[row["record_id"]][
            tuple(row[column] for column in LINE_COLUMNS)
        ] += 1
    dates = {
        row["record_id"]: row["invoice_date"]
        for row in invoices
        if row["record_id"] in line_counts
    }
    pairs = []
    for a, b in itertools.combinations(sorted(dates), 2):
        n_shared = (line_counts[a] & line_counts[b]).total()
        n_union = (line_counts[a] | line_counts[b]).total()
        within_max_gap = (
            None in (dates[a], dates[b])
            or abs(dates[a] - dates[b]).days <= settings.max_gap
        )
        if within_max_gap and 100 * n_shared >= settings.percent * n_union:
            pairs.append(
                (
                    a,
                    b,
                    line_counts[a].total(),
                    line_counts[b].total(),
                    n_shared,
                    n_shared / n_union,
                )
            )
    return pairs


def tables(spark, invoices, lines):
    return make_df(spark, INVOICES, invoices), make_df(spark, LINE_ITEMS, lines)


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "settings", [OverlapSettings(), OverlapSettings(percent=20, max_gap=0)], ids=str
)
def test_overlapping_invoices_match_brute_force(spark, monkeypatch, settings):
    monkeypatch.setattr(blocks, "MIN_SLICE_ROWS", 8)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    rng = random.Random(1)
    dates = [
        None,
        *map(day, (0, 29, 30, 58, 59, -20_455, -20_426, *range(100, 160, 7))),
    ]
    invoices = [invoice(n, invoice_date=rng.choice(dates)) for n in range(300)]
    edge_cases = [
        {"description": None},
        {"description": ""},
        {"qty": None},
        {"unit_price": None},
        {"line_total": None},
    ]
    variants = (
        [{}] * 8
        + edge_cases
        + [{"description": name} for name in ("bolts", "Bolts ", *"abcdef")]
    )
    lines = [
        line(n, **fields)
        for n in range(310)
        for fields in rng.choices(variants, k=rng.choice([0, 1, 1, 2, 3, 4, 9]))
    ]
    # Three very long invoices. The first two have a Jaccard similarity of exactly 0.5, the last two just below it.
    invoices += [invoice(1000), invoice(1001), invoice(1002)]
    qty_ranges = {1000: range(1500), 1001: range(500, 2000), 1002: range(1001, 2501)}
    lines += [
        line(record_id, qty=qty + 2)
        for record_id, qty_range in qty_ranges.items()
        for qty in qty_range
    ]
    expected = brute_force_pairs(invoices, lines, settings)
    assert (
        to_sorted_tuples(
            find_overlapping_invoices(*tables(spark, invoices, lines), settings)
        )
        == expected
    )
    assert (1000, 1001, 1500, 1500, 1000, 0.5) in expected and len(expected) > 900


def test_line_shared_by_all_invoices_does_not_cause_join_explosion(spark, monkeypatch):
    joins = []
    monkeypatch.setattr(
        rebilling,
        "Blocks",
        lambda *args: joins.append(blocks.Blocks(*args)) or joins[-1],
    )
    lines = [line(n, description="Freight") for n in range(3001)] + [
        line(n, qty=n // 2) for n in range(3000)
    ]
    pairs_df = find_overlapping_invoices(
        *tables(spark, map(invoice, range(3001)), lines)
    )
    assert Counter(row.overlap for row in pairs_df.collect()) == {1.0: 1500, 0.5: 3000}
    assert joins[0].workload.pairs < 4 * 3001


@pytest.mark.usefixtures("folded_or_not")
def test_rebilled_invoices_exclude_flagged_duplicates(spark):
    invoices = [
        invoice(1),
        invoice(2),
        invoice(3, party_id="V2"),
        invoice(4, invoice_id="X-77"),
    ]
    pairs_df = find_rebilled_invoices(*tables(spark, invoices, map(line, range(1, 5))))
    assert to_sorted_tuples(pairs_df, "record_id_a", "record_id_b") == [
        (1, 3),
        (1, 4),
        (2, 3),
        (2, 4),
        (3, 4),
    ]
