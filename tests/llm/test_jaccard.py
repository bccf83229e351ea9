"""Tests that the size-aware Jaccard join finds the same connected components as an all-pairs comparison."""

import itertools
import re

import numpy as np
import pytest

from billsift.llm import jaccard, prefix_lists, queries
from billsift.llm.jaccard import JaccardJoin, JaccardSettings, drop_near_duplicates
from billsift.llm.prefix_lists import choose_boundary
from tests.compare import row_counts, to_sorted_tuples
from tests.llm.corpora import (
    apply_random_edits,
    make_df,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
    words,
)


def make_shingles(text, width=5):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, len(tokens) > 0))
    )


def brute_force_components(rows, width=5, percent=80):
    shingle_sets = [(doc_id, make_shingles(text, width)) for doc_id, text in rows]
    component_ids = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (a, left), (b, right) in itertools.combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        n_shared = len(left & right)
        if (
            100 * n_shared >= percent * (len(left) + len(right) - n_shared)
            and component_ids[a] != component_ids[b]
        ):
            low, high = sorted([component_ids[a], component_ids[b]])
            component_ids = {
                doc_id: low if component_id == high else component_id
                for doc_id, component_id in component_ids.items()
            }
    return sorted(
        (
            (doc_id, len(shingles), component_ids[doc_id])
            for doc_id, shingles in shingle_sets
        ),
        key=repr,
    )


def make_corpus():
    """Build near-threshold clusters of varying text length, a long chain, shared boilerplate, ties and edge cases."""
    texts = [
        apply_random_edits(random_text(n, n), variant, variant % 5)
        for n in (1, 4, 5, 9, 14, 30, 50, 64, 90, 200)
        for variant in range(12)
    ]
    texts += [
        " ".join(words("chain", 400)[start : start + 60]) for start in range(0, 300, 6)
    ]
    texts += [
        f"{random_text('footer', 60)} {random_text(f'own {n}', n)}" for n in range(30)
    ]
    texts += [
        " ".join(words(f"nested {n}", n)[:prefix_len])
        for n in (9, 14, 54)
        for prefix_len in (n, 4 + (n - 4) * 4 // 5)
    ]
    texts += [
        "Ab\tCD",
        "ab  cd\n",
        "Été",
        "été",
        "ab cd",
        random_text("two", 30),
        "no id",
    ]
    return [
        (index * 37 % 1009, text) for index, text in enumerate(texts)
    ] + make_edge_case_documents()


def components(spark, rows, settings=JaccardSettings()):
    return sorted(
        to_sorted_tuples(
            JaccardJoin(
                with_conflicting_columns(make_df(spark, rows)), settings
            ).components()
        ),
        key=repr,
    )


@pytest.mark.parametrize(
    "boundary", [None, 0, 48, 300], ids=["by cost", "all scanned", "both", "subsets"]
)
def test_components_match_brute_force_for_each_size_boundary(
    spark, monkeypatch, boundary
):
    monkeypatch.setattr(prefix_lists, "SLICE_SETS", 4)
    assert components(
        spark, make_corpus(), JaccardSettings(boundary=boundary)
    ) == brute_force_components(make_corpus())


def test_second_pass_alone_matches_brute_force(spark, monkeypatch, small_batches):
    monkeypatch.setattr(jaccard, "HEADS_TRIED", 0)
    monkeypatch.setattr(prefix_lists, "SLICE_SETS", 4)
    assert components(
        spark, make_corpus(), JaccardSettings(3, 70, boundary=30)
    ) == brute_force_components(make_corpus(), 3, 70)


def test_links_and_exact_duplicates_cover_all_similar_pairs(spark):
    rows = sorted(set(make_corpus()) - set(make_edge_case_documents()))
    canonical_ids = {make_shingles(text): doc_id for doc_id, text in reversed(rows)}
    scored_pairs = (
        (canonical_ids[a], canonical_ids[b], len(a & b) / len(a | b))
        for a, b in itertools.permutations(canonical_ids, 2)
    )
    join = JaccardJoin(make_df(spark, rows), JaccardSettings(boundary=48))
    assert to_sorted_tuples(join.links()) == sorted(
        pair for pair in scored_pairs if pair[0] > pair[1] and pair[2] >= 0.8
    )
    assert to_sorted_tuples(join.copies) == [
        (n, canonical_ids[make_shingles(text)])
        for n, text in rows
        if n not in canonical_ids.values()
    ]


@pytest.mark.parametrize(
    "fewest_edits", [0, 2], ids=["with the original", "without it"]
)
def test_large_near_duplicate_cluster_needs_few_comparisons(
    spark, monkeypatch, fewest_edits
):
    rows = [
        (n, apply_random_edits(random_text("crowd", 150), n, fewest_edits + n % 7))
        for n in range(900)
    ]
    original_verify = jaccard._verified
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    assert components(spark, rows) == brute_force_components(rows)
    assert sum(pair_counts) < 5 * len(rows)


@pytest.mark.parametrize("level", [0, 20], ids=["no repeat seen", "every cell full"])
def test_prefix_lists_are_sliced_by_actual_length_despite_wrong_frequency_estimates(
    spark, monkeypatch, level
):
    monkeypatch.setattr(prefix_lists, "SLICE_SETS", 8)
    levels = np.full(prefix_lists.FREQUENCY_BUCKETS, level, np.int8)
    monkeypatch.setattr(prefix_lists, "_frequency_levels", lambda *_: levels)
    rows = [
        (n, f"{random_text(n // 2, 20)} {n} {random_text('footer', 20)}")
        for n in range(200)
    ]
    join = JaccardJoin(make_df(spark, rows), JaccardSettings(percent=70, boundary=0))
    slice_sizes = row_counts(join._entries.select("key", "slice"))
    assert (
        max(slice_sizes.values()) < 3 * 8
        and min(row_counts(join._entries.select("key")).values()) > 1
    )
    assert sorted(
        to_sorted_tuples(join.components()), key=repr
    ) == brute_force_components(rows, percent=70)


def test_size_boundary_increases_with_scan_cost():
    n_sets = np.ones(200)
    low_cost_boundary, high_cost_boundary = (
        choose_boundary(n_sets, np.where(np.arange(200) <= 100, cost, 0), 80)
        for cost in (1, 1e6)
    )
    assert low_cost_boundary < 15 and high_cost_boundary == 100


def test_query_on_sample_matches_brute_force(spark, sample_folder):
    rows = to_sorted_tuples(
        queries.read_table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    assert sorted(
        to_sorted_tuples(queries.near_duplicate_groups(spark, sample_folder)), key=repr
    ) == brute_force_components(rows)


def test_deduplication_keeps_one_row_per_component(spark):
    text = random_text("kept", 100)
    expected_rows = [
        (1, text),
        (4, None),
        (5, None),
        (6, "a"),
        (None, text),
        (None, text),
    ]
    docs = with_conflicting_columns(
        make_df(
            spark, [*expected_rows, (1, text), (2, text), (3, f"{text} more"), (6, "b")]
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_counts(deduplicated_df) == row_counts(
        with_conflicting_columns(make_df(spark, expected_rows))
    )


def test_empty_input(spark):
    assert components(spark, []) == []
