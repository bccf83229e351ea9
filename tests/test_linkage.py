"""Tests that duplicate detection finds exactly the same pairs as brute force on every code path."""

import random
from decimal import Decimal
from itertools import combinations

import pytest

from billsift import MatchSettings, Weights
from billsift.operators import blocks, copies, frames, numbering, search
from billsift.operators.blocks import Blocks
from billsift.operators.duplicate_graph import DuplicateGraph
from billsift.operators.linkage import duplicates_involving, flag_duplicates
from billsift.operators.scoring import (
    candidate_pairs,
    select_match_fields,
    score_candidates,
    score_listed_pairs,
)
from billsift.schemas import INVOICES, PAIR_IDS
from tests import brute_force
from tests.compare import to_sorted_tuples
from tests.ledgers import make_edge_case_ledger, day, make_df, invoice

EDGE_CASE_INVOICES = make_edge_case_ledger(seed=3, size=120)["invoices"]


@pytest.fixture
def crowded(monkeypatch, many_tasks):
    """Lower the size thresholds so that a small ledger exercises the code paths for very large parties."""
    monkeypatch.setattr(blocks, "MIN_SLICE_ROWS", 3)
    monkeypatch.setattr(blocks, "MAX_SLICE_ROWS", 7)
    monkeypatch.setattr(blocks, "MIN_WORK_PER_TASK", 500)
    monkeypatch.setattr(copies, "FOLD_ABOVE_ROWS", 1)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(numbering, "MAX_WINDOW_ROWS", 1)


def make_flat_fee_invoices(n_invoices, days):
    """Build same-amount invoices for one vendor, with random invoice numbers and a few resubmissions."""
    rng = random.Random(n_invoices)
    rows = [
        invoice(
            record_id,
            invoice_id=f"{rng.randrange(10**7):07d}",
            invoice_date=day(rng.randrange(days)),
        )
        for record_id in range(n_invoices)
    ]
    edits = (
        lambda n: n,
        lambda n: "0" + n,
        lambda n: n + "-A",
        lambda n: n[1:],
        lambda n: n[:3] + "x" + n[4:],
    )
    resubmissions = (
        {
            **row,
            "record_id": n_invoices + offset,
            "invoice_id": rng.choice(edits)(row["invoice_id"]),
        }
        for offset, row in enumerate(rng.sample(rows, n_invoices // 10))
    )
    return [*rows, *resubmissions]


@pytest.mark.parametrize(
    ("parties", "expected"),
    [
        ({1: "V1", 2: "V1", 3: "V2"}, [(1, 2)]),
        ({1: "V1", 2: "V1", 3: "V1"}, [(1, 2), (1, 3), (2, 3)]),
        ({1: "V1", 2: "V2", 3: "v1"}, []),
        ({5: "V1", 2: "V1"}, [(2, 5)]),
        ({1: None, 2: None, 3: ""}, [(1, 2)]),
    ],
)
def test_candidate_pairs_share_party_id(spark, parties, expected):
    invoices = spark.createDataFrame(
        list(parties.items()), "record_id bigint, party_id string"
    )
    assert to_sorted_tuples(candidate_pairs(invoices)) == expected


def test_scores_at_threshold_boundary(spark):
    cases = [
        ({}, {}, 1.0),
        ({}, {"invoice_id": "0412809", "currency": "EUR"}, 0.9692),
        ({"invoice_id": "123"}, {"invoice_id": "00123"}, 0.9),
        ({}, {"invoice_date": day(20)}, 0.9),
        ({}, {"invoice_date": day(21)}, 0.895),
        ({}, {"invoice_amount": Decimal("100.01")}, 0.75),
        ({"invoice_amount": None}, {"invoice_amount": None}, 1.0),
        ({"invoice_date": None}, {"invoice_date": None}, 0.85),
        ({"party_name": "Group Ltd"}, {"party_name": "Group Ltd"}, 0.8),
        ({"invoice_id": ""}, {"invoice_id": ""}, 0.6),
    ]
    rows = [
        invoice(2 * n + side, party_id=str(n), **case[side])
        for n, case in enumerate(cases)
        for side in (0, 1)
    ]
    invoices = make_df(spark, INVOICES, rows)
    expected = [(2 * n, case[2]) for n, case in enumerate(cases)]
    assert (
        to_sorted_tuples(score_candidates(invoices), "record_id_a", "confidence")
        == expected
    )
    assert to_sorted_tuples(flag_duplicates(invoices), "record_id_a", "confidence") == [
        row for row in expected if row[1] >= 0.9
    ]


def test_score_listed_pairs_preserves_id_order_and_drops_unknown_ids(spark):
    invoices = make_df(
        spark, INVOICES, [invoice(1), invoice(2, party_id="V2", invoice_id="0412809")]
    )
    pairs = spark.createDataFrame([(2, 1), (1, 2), (1, 1), (1, 99)], list(PAIR_IDS))
    scored = score_listed_pairs(pairs, invoices)
    assert to_sorted_tuples(scored, *PAIR_IDS, "confidence") == [
        (1, 1, 1.0),
        (1, 2, 0.9692),
        (2, 1, 0.9692),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        *(
            MatchSettings(threshold=threshold)
            for threshold in (1.1, 1.0, 0.85, 0.75, 0.6, 0.45, 0.0)
        ),
        MatchSettings(block_on=(), threshold=0.8),
        MatchSettings(block_on=("direction", "currency"), decay_days=1, threshold=0.86),
        MatchSettings(weights=Weights(0, 0.5, 0, 0.5), decay_days=7),
        MatchSettings(weights=Weights(2, 0, 1, 0), threshold=1.9),
    ],
    ids=str,
)
def test_search_matches_brute_force_across_settings(spark, settings):
    duplicates = flag_duplicates(make_df(spark, INVOICES, EDGE_CASE_INVOICES), settings)
    assert to_sorted_tuples(duplicates) == brute_force.flagged(
        EDGE_CASE_INVOICES, settings
    )


@pytest.mark.parametrize("threshold", [0.9, 0.7])
def test_splitting_large_cells_by_invoice_number_matches_brute_force(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(blocks, "MIN_SLICE_ROWS", 20)
    monkeypatch.setattr(blocks, "SHUFFLE_COST", 0.2)
    monkeypatch.setattr(search, "HUGE_CELL_ROWS", 60)
    rows = make_flat_fee_invoices(300, days=8) + EDGE_CASE_INVOICES[2:40]
    settings = MatchSettings(threshold=threshold)
    expected = brute_force.flagged(rows, settings)

    duplicates = flag_duplicates(make_df(spark, INVOICES, rows), settings)
    assert "variant" in duplicates._jdf.queryExecution().optimizedPlan().toString()
    assert to_sorted_tuples(duplicates) == expected

    new_ids = {row["record_id"] for row in rows[::2]}
    duplicates = duplicates_involving(
        make_df(spark, INVOICES, rows[::2]),
        make_df(spark, INVOICES, rows[1::2]),
        settings,
    )
    assert to_sorted_tuples(duplicates) == [
        row for row in expected if new_ids & set(row[:2])
    ]


def test_splitting_large_cell_by_invoice_number_prunes_most_pairs(spark):
    fields = select_match_fields(
        make_df(spark, INVOICES, make_flat_fee_invoices(12_000, days=1)[:12_000]),
        ["party_id"],
    )
    cells = search.Search(MatchSettings(), fields).cells
    assert (
        search.split_by_subsequence(cells, "0.75D").workload.pairs
        < cells.workload.pairs / 100
    )


def test_skewed_block_is_split_into_small_tiles(spark):
    df = spark.range(6_000).selectExpr(
        "id", "struct(IF(id % 3 = 0, -1, id DIV 9) AS party) AS block"
    )
    tiles = Blocks(df).tiles("id").selectExpr("size(members) AS n", "n_first").collect()
    assert max(tile.n for tile in tiles) < 3 * blocks.MIN_SLICE_ROWS
    n_pairs = sum(
        tile.n_first * (tile.n - tile.n_first) or tile.n * (tile.n - 1) // 2
        for tile in tiles
    )
    assert n_pairs == Blocks(df).pairs().count() == 2_000 * 1_999 // 2 + 666 * 15 + 6


@pytest.mark.usefixtures("crowded")
def test_empty_slice_does_not_duplicate_pairs(spark):
    df = spark.range(800).selectExpr("id", "struct(id DIV 8 AS party) AS block")
    tiles = Blocks(df).tiles("id").selectExpr("size(members) AS n", "n_first").collect()
    assert (
        sum(
            tile.n_first * (tile.n - tile.n_first) or tile.n * (tile.n - 1) // 2
            for tile in tiles
        )
        == 100 * 28
    )


@pytest.mark.usefixtures("crowded")
def test_all_oversized_blocks_are_sliced_when_too_many_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_BROADCAST_BLOCKS", 2)
    df = spark.range(200).selectExpr("id", "struct(id % 5 AS party) AS block")
    assert to_sorted_tuples(Blocks(df).pairs()) == [
        (a, b) for a, b in combinations(range(200), 2) if a % 5 == b % 5
    ]
    assert Blocks(df).tiles("id").selectExpr("max(size(members))").first()[0] < 30


@pytest.mark.parametrize(
    ("threshold", "shuffle_cost"), [(0.5, 0.2), (0.5, 250), (0.4, 0.2)]
)
def test_large_party_uses_tiled_scoring_at_low_threshold(
    spark, monkeypatch, threshold, shuffle_cost
):
    monkeypatch.setattr(blocks, "MIN_SLICE_ROWS", 20)
    monkeypatch.setattr(blocks, "SHUFFLE_COST", shuffle_cost)
    monkeypatch.setattr(search, "HUGE_CELL_ROWS", 60)
    hot_key_rows = [
        {**row, "invoice_amount": Decimal(row["record_id"] % 7)}
        for row in make_flat_fee_invoices(200, days=300)
    ]
    rows = hot_key_rows + EDGE_CASE_INVOICES[2:60]
    settings = MatchSettings(threshold=threshold)
    duplicates = flag_duplicates(make_df(spark, INVOICES, rows), settings)
    assert "MapInArrow" in duplicates._jdf.queryExecution().optimizedPlan().toString()
    assert to_sorted_tuples(duplicates) == brute_force.flagged(rows, settings)


def test_large_duplicate_group_is_counted_without_enumerating_pairs(spark):
    n_copies = 200_000
    duplicates = (
        make_df(spark, INVOICES, [invoice(0)])
        .drop("record_id")
        .selectExpr(f"explode(sequence(1L, {n_copies}))", "*")
    )
    invoices = make_df(
        spark, INVOICES, [invoice(0, invoice_id="0412809"), invoice(-1, invoice_id="9")]
    ).union(duplicates)
    clusters = (
        DuplicateGraph.of(invoices)
        .clusters()
        .groupBy("cluster_id", "cluster_size", "cluster_pairs")
        .count()
    )
    assert to_sorted_tuples(clusters) == [
        (0, n_copies + 1, (n_copies + 1) * n_copies // 2, n_copies + 1)
    ]
