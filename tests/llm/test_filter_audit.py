"""Tests that the recursive filter audit matches the counts from applying the filters in every order."""

import itertools
import random
from collections import Counter

import pytest

from billsift.llm.filter_audit import (
    TEXT_FILTERS,
    audit_filters,
    compute_filter_signals,
)
from tests.compare import row_counts
from tests.llm.corpora import (
    make_df,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
    words,
)


def brute_force_audit(rows, letters):
    """Compute the expected audit from rows of (group, failed filter letters, is_good)."""
    audit, shapley = [], Counter()
    for group, order in itertools.product(
        {group or "" for group, *_ in rows}, itertools.permutations(letters)
    ):
        remaining = group_rows = [row for row in rows if (row[0] or "") == group]
        for step, letter in enumerate(order, 1):
            removed, remaining = (
                [row for row in remaining if (letter in row[1]) == fails]
                for fails in (True, False)
            )
            n_redundant = sum(letter in row[1] for row in group_rows) - len(removed)
            n_unique = sum(row[1] == letter for row in group_rows)
            n_good_removed = sum(row[2] is True for row in removed)
            audit.append(
                (
                    group,
                    "".join(order),
                    step,
                    len(remaining),
                    len(removed),
                    n_redundant,
                    n_unique,
                    n_good_removed,
                )
            )
            shapley[group, letter] += len(removed)
    return Counter((*row, shapley[row[0], row[1][row[2] - 1]]) for row in audit)


def test_audit_matches_brute_force_beyond_recursion_row_limit(
    spark, configure, many_tasks
):
    configure({"spark.sql.cteRecursionRowLimit": 20})
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["a", "a", "b", "", None]),
            "".join(sorted(rng.sample("WXYZ", n % 4))),
            rng.choice([True, None]),
        )
        for n in range(300)
    ]
    rows.append(("clean", "", False))
    # These column names deliberately collide with the audit's own columns.
    df = spark.createDataFrame(rows, "mask string, part string, n boolean")
    filters = {
        letter: f"nullif(contains(part, '{letter}'), false)" for letter in "WXYZ"
    }
    audit_df = audit_filters(df, filters, "mask", {"good_lost": "n"})
    assert audit_df.columns[-2:] == ["good_lost", "shapley"] and row_counts(
        audit_df
    ) == brute_force_audit(rows, "WXYZ")


def test_text_filters_at_thresholds_and_on_edge_cases(spark):
    cases = {
        1: (random_text(1, 50), ""),
        2: (random_text(2, 49), "A"),
        3: (" ".join(words(3, 64) + ["x"] * 36), ""),
        4: (" ".join(words(4, 63) + ["x"] * 37), "B"),
        5: (f"{random_text(5, 54)} É\U0001f600{'A' * 20}", ""),
        6: (f"{random_text(5, 54)} É{'A' * 21}", "C"),
        7: (f"{random_text(7, 60)}|", "D"),
        8: (f"{random_text(7, 60)}<", ""),
        9: (random_text(1, 50), "E"),
        10: ("no id", "A"),
    }
    edge_case_failures = {9001: "AE", 9005: ""}
    expected = [(n, failed_filters) for n, (_, failed_filters) in cases.items()] + [
        (n, edge_case_failures.get(n, "A")) for n, _ in make_edge_case_documents()
    ]
    docs = with_conflicting_columns(
        make_df(
            spark,
            [(n, text) for n, (text, _) in cases.items()] + make_edge_case_documents(),
        )
    )
    signals_df = compute_filter_signals(
        docs.selectExpr("*", "0 AS n_words"), "salt", "`a.b c`", "n_words"
    )
    failure_exprs = ", ".join(
        f"IF({condition}, '{letter}', '')" for letter, condition in TEXT_FILTERS.items()
    )
    assert row_counts(
        signals_df.filter("salt = `a.b c`").selectExpr(
            "doc_id", f"concat({failure_exprs})"
        )
    ) == Counter(expected)


def test_empty_input(spark):
    assert (
        audit_filters(
            compute_filter_signals(make_df(spark, [])), TEXT_FILTERS
        ).collect()
        == []
    )


@pytest.mark.parametrize("letters", [[], ["AB"], list("ABCDEFGH")])
def test_rejects_invalid_filter_names_or_count(spark, letters):
    with pytest.raises(ValueError, match="one letter"):
        audit_filters(spark.range(1), dict.fromkeys(letters, "true"))
