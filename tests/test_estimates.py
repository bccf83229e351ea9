"""Tests that compare sampling, sketches and fuzzy name matching with exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest

from billsift.operators import copies
from billsift.operators.duplicate_graph import DuplicateGraph
from billsift.operators.feedback import sample_pairs_for_review
from billsift.operators.profiling import estimate_currency_profile
from billsift.operators.spelling import find_similar_parties
from billsift.queries import loading
from billsift.schemas import INVOICES, PARTIES
from tests import brute_force
from tests.compare import run_sql, to_sorted_tuples
from tests.ledgers import make_df, invoice


@pytest.mark.parametrize("ledger", ["larger_folder", "awkward_folder", "empty_folder"])
def test_currency_profile_is_within_error_bounds(spark, request, ledger):
    folder = request.getfixturevalue(ledger)
    exact = run_sql(
        folder,
        """SELECT upper(currency) AS code, count(*) AS n, count(DISTINCT party_id) AS parties,
            count(DISTINCT invoice_id) AS numbers, list(invoice_amount) AS amounts
        FROM invoices GROUP BY code""",
    ).to_pylist()
    estimates = {
        row.currency: row
        for row in loading.approx_ledger_profile(spark, folder).collect()
    }
    assert set(estimates) == {group["code"] for group in exact}
    for group in exact:
        row, amounts = estimates[group["code"]], sorted(
            amount for amount in group["amounts"] if amount is not None
        )
        assert row.n_invoices == group["n"]
        assert (row.n_parties, row.n_numbers) == pytest.approx(
            (group["parties"], group["numbers"]), rel=0.03
        )
        for quantile, amount in zip((0.5, 0.9, 0.99), row[-3:], strict=True):
            ranks = range(
                bisect_left(amounts, amount) + 1, bisect_right(amounts, amount) + 1
            )
            assert (
                min(abs(rank - quantile * len(amounts)) for rank in ranks)
                <= 0.005 * len(amounts) + 1
            )


def test_sketches_stay_accurate_at_capacity_and_return_null_without_amounts(spark):
    invoices = spark.range(0, 400_001, numPartitions=8).selectExpr(
        "IF(id = 0, 'eur', 'USD') AS currency",
        "string(id % 90000) AS party_id",
        "string(id) AS invoice_id",
        "CAST(nullif(id, 0) AS decimal(18,2)) AS invoice_amount",
    )
    eur_profile, usd_profile = to_sorted_tuples(estimate_currency_profile(invoices))
    assert eur_profile == ("EUR", 1, 1, 1, None, None, None)
    assert usd_profile[2:4] == pytest.approx((90_000, 400_000), rel=0.03)
    assert usd_profile[4:] == pytest.approx((200_000, 360_000, 396_000), abs=2_000)


def test_pairs_are_sampled_uniformly_from_exact_duplicate_groups(spark, monkeypatch):
    monkeypatch.setattr(copies, "FOLD_ABOVE_ROWS", 1)
    numbers = ["412809"] * 40 + ["0412809"] * 15 + ["412809-A"]
    rows = [
        invoice(record_id, invoice_id=number)
        for record_id, number in enumerate(numbers)
    ]
    graph = DuplicateGraph.of(make_df(spark, INVOICES, rows)).materialized()
    assert to_sorted_tuples(
        graph.sample("1", 2_000, seed=1).drop("stratum")
    ) == brute_force.flagged(rows)

    sampled_pairs = to_sorted_tuples(graph.sample("1", 770, seed=1), "id_a", "id_b")
    sample_counts = Counter((numbers[a], numbers[b]) for a, b in set(sampled_pairs))
    assert sample_counts.total() == 770
    for number_pair, n_pairs in Counter(combinations(numbers, 2)).items():
        assert sample_counts[number_pair] == pytest.approx(
            n_pairs / 2, abs=2 * n_pairs**0.5
        )


@pytest.mark.parametrize("n_copies", [2_000, 2_001, 4_001])
def test_no_invoice_is_oversampled_in_large_duplicate_group(spark, n_copies):
    graph = DuplicateGraph.of(make_df(spark, INVOICES, map(invoice, range(n_copies))))
    sampled_pairs = set(
        to_sorted_tuples(sample_pairs_for_review(graph), "record_id_a", "record_id_b")
    )
    assert (
        len(sampled_pairs) == 100
        and max(
            Counter(record_id for pair in sampled_pairs for record_id in pair).values()
        )
        <= 4
    )


@pytest.mark.parametrize("floor", [0.9, 0.8])
def test_similar_party_search_matches_brute_force_on_misspelled_names(spark, floor):
    # The company names and their misspellings are synthetic.
    rng = random.Random(11)
    vocabulary = [
        "north",
        "plc",
        "ab",
        "42",
        "hydraulics",
        "laboratories",
        "morales",
        "jones",
        "international",
        "x",
    ]

    def add_typos(name):
        for _ in range(rng.randint(0, 4)):
            index = rng.randrange(len(name))
            name = (
                name[:index]
                + rng.choice(["", "", " ", *"aeirstz9"])
                + name[index + rng.randint(0, 1) :]
                or "q"
            )
        return name

    base_names = [
        " ".join(rng.sample(vocabulary, rng.randint(1, 7))) for _ in range(25)
    ]
    names = {
        f"V{number:03d}": add_typos(rng.choice(base_names)) for number in range(130)
    }
    scored = (
        (a, b, round(brute_force.name_similarity(names[a], names[b]), 4))
        for a, b in combinations(names, 2)
    )
    parties = make_df(
        spark,
        PARTIES,
        [
            {"party_id": party_id, "party_name": name}
            for party_id, name in names.items()
        ],
    )
    assert (
        to_sorted_tuples(find_similar_parties(parties, floor))
        == [pair for pair in scored if floor <= pair[2] < 1]
        != []
    )
