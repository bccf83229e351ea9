"""Tests for parties large enough that their pairs are scored as similarity matrices (grids)."""

import random
import tracemalloc
from collections import Counter
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from billsift.functions import tiles
from billsift.functions.similarity import TextBatch, WordSetBatch
from billsift.operators import search
from billsift.schemas import INVOICES, PAIR_IDS, SIGNALS
from billsift.settings import Weights
from tests import brute_force
from tests.ledgers import BASE_TIMESTAMP, day, invoice, line, write_ledger

# These party names and invoice numbers are synthetic test data.
NAMES = ["Acme Corp"] * 20 + [
    "ACME Tools",
    "Acne",
    "Tools & Co",
    "Ltd",
    "Zeta " + "long" * 20,
    "",
    None,
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "7",
    "INV-2024-000123",
    "\u00e9\U0001f600" * 4,
    "12" * 32,
    "123" * 50,
]


def large_party(n_invoices):
    """Build ledger tables for one vendor, where every tenth invoice duplicates the previous one."""
    rng = random.Random(n_invoices)
    invoices = []
    labels = []
    for record_id in range(n_invoices):
        row = invoice(
            record_id,
            invoice_id=(
                rng.choice(EDGE_CASE_NUMBERS)
                if rng.random() < 0.03
                else f"{rng.randrange(200) * 4999:06d}"
            ),
            party_name=rng.choice(NAMES),
            invoice_amount=rng.choice([None, *map(Decimal, range(30))]),
            invoice_date=None if rng.random() < 0.03 else day(rng.randrange(700)),
            due_date=day(730),
        )
        if record_id % 10 == 9:
            row = {**invoices[-1], "record_id": record_id}
            labels.append(
                {
                    "record_id": record_id,
                    "duplicate_of": record_id - 1,
                    "problem_family": "duplicate",
                }
            )
        invoices.append(row)
    lines = [line(row["record_id"], row["invoice_amount"]) for row in invoices]
    review = {
        "review_id": 1,
        "record_id_a": 8,
        "record_id_b": 9,
        "verdict": "duplicate",
        "reviewed_at": BASE_TIMESTAMP,
    }
    return {
        "invoices": invoices,
        "line_items": lines,
        "ground_truth": labels,
        "pair_reviews": [review],
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_ledger(tmp_path_factory.mktemp("large_party"), large_party(700))


def index_by_pair(pairs_df):
    return pairs_df.set_index(list(PAIR_IDS), verify_integrity=True).sort_index()


def capture_return_values(monkeypatch, target, name):
    """Patch a function to record its return values, and return the list that collects them."""
    original, results = getattr(target, name), []
    monkeypatch.setattr(
        target,
        name,
        lambda *args, **kwargs: results.append(original(*args, **kwargs))
        or results[-1],
    )
    return results


def assert_pairs_aggregated(df):
    n_rows, n_pairs = df.selectExpr("count(*)", "sum(n_pairs)").first()
    assert n_rows < n_pairs / 2


def make_tile_batch(member_overrides):
    """Build a batch with one all-pairs tile. Each member is specified as overrides of the default fields."""
    rows = [
        {"number": "7", "words": "acme", "tally": 0, "amount": 0, "day": 0} | overrides
        for overrides in member_overrides
    ]
    return pa.record_batch({"members": [rows], "n_first": [len(rows)]})


def compared(batches, floor=0, pooled=False):
    return pa.Table.from_batches(
        tiles.compare_tiles(batches, 30, Weights(), floor, [], [], pooled)
    ).to_pandas()


def count_pairs_by_signals(df):
    grouped = df.groupby(list(SIGNALS))
    return Counter(
        (grouped.n_pairs.sum() if "n_pairs" in df else grouped.size()).to_dict()
    )


def test_text_similarity_grids_match_pairwise_scores():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_NUMBERS,
        *(
            "".join(rng.choices("abc", k=length))
            for length in (7, 8, 9, 16, 17, 32, 33, 63, 64, 65)
        ),
    ]
    for subset in (
        texts,
        [text for text in texts if len(text or "") <= 64],
        [None, ""],
    ):
        numbers = TextBatch(pa.array(subset, pa.string()))
        indices = np.arange(len(subset))
        scores = (
            2.0
            * numbers.lcs_grid(indices, indices)
            / np.maximum(numbers.sizes[:, None] + numbers.sizes, 1)
        )
        assert scores.tolist() == [
            [brute_force.similarity_ratio(a, b) for b in subset] for a in subset
        ]

    names = WordSetBatch(
        pa.array([" ".join(sorted(brute_force.tokenize_name(name))) for name in NAMES])
    )
    for left, right in ((range(len(NAMES)), range(18, len(NAMES))), ([0], [21])):
        scores, codes = names.similarity_grid(np.array(left), np.array(right))
        assert scores[codes].tolist() == [
            [brute_force.name_similarity(NAMES[a], NAMES[b]) for b in right]
            for a in left
        ]


def test_large_tile_rarely_falls_back_to_pairwise_comparison(monkeypatch):
    lcs, pair_counts = TextBatch.lcs, []
    monkeypatch.setattr(
        TextBatch,
        "lcs",
        lambda texts, left, right: pair_counts.append(len(left))
        or lcs(texts, left, right),
    )
    members = [
        {"number": str(n), "words": "acme", "tally": 0, "amount": n, "day": n}
        for n in range(1500)
    ]
    tile = pa.record_batch({"members": [members], "n_first": [len(members)]})
    batch_sizes = [
        len(batch) for batch in tiles.compare_tiles([tile], 30, (1, 1, 1, 1), 0, [], [])
    ]
    assert sum(batch_sizes) == 1500 * 1499 // 2
    assert (
        sum(pair_counts) < sum(batch_sizes) / 5
        and max(batch_sizes) < 2 * tiles.PAIRS_PER_BATCH
    )


def test_pairs_with_equal_scores_are_aggregated_across_tiles(monkeypatch):
    batches = [
        make_tile_batch(
            {"number": str(n % 7), "amount": n % 3, "day": n % 5} for n in range(300)
        )
    ] * 4
    aggregated = compared(batches, pooled=True)
    assert (
        len(aggregated.dropna(subset="is_below"))
        == len(count_pairs_by_signals(aggregated))
        == 20
    )
    assert count_pairs_by_signals(aggregated) == count_pairs_by_signals(
        compared(batches)
    )
    for limit in (10, 50):
        monkeypatch.setattr(tiles, "MAX_WAITING_POOLS", limit)
        assert count_pairs_by_signals(
            compared(batches, pooled=True)
        ) == count_pairs_by_signals(aggregated)


@pytest.mark.parametrize("pooled", [False, True])
def test_pairs_with_dissimilar_names_are_filtered_within_task(pooled):
    tile = make_tile_batch({"words": ("abc", "xyz")[n % 2]} for n in range(300))
    assert count_pairs_by_signals(compared([tile], 0.9, pooled)) == {
        (1, 1, 1, 1): 150 * 149
    }


def test_typical_invoice_pairs_are_counted_without_sorting(monkeypatch):
    sort_results = capture_return_values(monkeypatch, tiles, "_count_by_sorting")
    typical = (
        {"number": f"{n * 7919:08d}", "amount": n % 50, "day": n % 90}
        for n in range(1200)
    )
    outliers = ({"number": "4" * n, "words": "ac" + "m" * n} for n in range(9, 60))
    batches = [make_tile_batch(random.Random(1).sample([*typical, *outliers], 1251))]
    assert count_pairs_by_signals(
        compared(batches, pooled=True)
    ) == count_pairs_by_signals(compared(batches))
    assert sum(counts.sum() for _, counts in sort_results) < 1251 * 1250 / 2 / 4


def test_small_party_pairs_are_also_aggregated():
    batches = [make_tile_batch({"day": n, "copies": 2} for n in range(10))] * 30
    aggregated = compared(batches, pooled=True).sort_values("date_sim")
    assert aggregated.n_pairs.tolist() == [30 * 4 * n for n in range(1, 10)]


def test_counting_above_threshold_skips_name_similarity_grid(monkeypatch):
    rng = random.Random(2)
    numbers = [f"{rng.randrange(10**9):09d}" for _ in range(200)] * 3
    members = (
        {"number": text, "words": f"acme{n}", "amount": n, "day": 9 * n}
        for n, text in enumerate(numbers)
    )
    batches = [make_tile_batch(members)]
    all_pairs = compared(batches)
    expected = count_pairs_by_signals(
        all_pairs[all_pairs[list(SIGNALS)].to_numpy() @ Weights() >= 0.4999]
    )
    name_grids = capture_return_values(monkeypatch, WordSetBatch, "similarity_grid")
    assert count_pairs_by_signals(compared(batches, 0.4999, pooled=True)) == expected
    assert expected.total() >= 600 and not name_grids


def test_grid_counting_materializes_only_text_scores_for_all_pairs():
    side = tiles.MAX_GRID_SIDE
    tile = make_tile_batch(
        {"number": f"{n * 7919:010d}", "amount": n % 50, "day": n % 700}
        for n in range(2 * side)
    )
    batches = [pa.record_batch({"members": tile["members"], "n_first": [side]})]
    expected = count_pairs_by_signals(compared(batches))
    assert count_pairs_by_signals(compared(batches, pooled=True)) == expected
    tracemalloc.start()
    try:
        compared(batches, pooled=True)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * side**2


def test_lcs_grid_falls_back_to_pairwise_only_when_both_texts_are_long(monkeypatch):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("abcd", k=length)) for length in [*range(0, 40, 2), 70, 300]
    ]
    batch = TextBatch(pa.array(texts))
    indices = np.arange(len(texts))
    lcs_results = capture_return_values(monkeypatch, TextBatch, "lcs")
    scores = (
        2.0
        * batch.lcs_grid(indices, indices)
        / np.maximum(batch.sizes[:, None] + batch.sizes, 1)
    )
    assert scores.tolist() == [
        [brute_force.similarity_ratio(a, b) for b in texts] for a in texts
    ]
    assert sum(map(len, lcs_results)) == 2 * 2


def test_large_name_similarity_grid_matches_pairwise_scores():
    rng = random.Random(4)
    names = [
        " ".join("".join(rng.choices("abcd", k=3)) for _ in range(n % 4))
        for n in range(90)
    ]
    word_sets = WordSetBatch(
        pa.array([" ".join(sorted(brute_force.tokenize_name(name))) for name in names])
    )
    scores, codes = word_sets.similarity_grid(np.arange(50), np.arange(30, 90))
    assert scores[codes].tolist() == [
        [brute_force.name_similarity(a, b) for b in names[30:]] for a in names[:50]
    ]
    assert len(scores) == len(np.unique(scores[codes]))
