"""Tests that term-partitioned BM25 search returns the same ranking as scoring every document for every item."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from billsift.llm import lexical_search, posting_lists
from billsift.llm.lexical_search import SearchSettings, rank_documents
from tests.compare import row_counts
from tests.llm.corpora import (
    make_df,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
    words,
)


def terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_ranking(rows, query_rows, settings):
    docs = [
        (doc_id, term_freqs) for doc_id, text in rows if (term_freqs := terms(text))
    ]
    n_terms = sum(term_freqs.total() for _, term_freqs in docs)
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    idf_weights = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    terms_by_item = defaultdict(Counter)
    ranking = Counter()
    for item_id, text in set(query_rows):
        terms_by_item[item_id] += terms(text)
    for item_id, query_terms in terms_by_item.items():
        scored_docs = []
        for doc_id, term_freqs in docs:
            length_norm = (
                100
                - settings.b_percent
                + settings.b_percent * term_freqs.total() * len(docs) // n_terms
            )
            tf_weights = {
                term: 10**9
                * term_freqs[term]
                // (1000 * term_freqs[term] + settings.k1_tenths * length_norm)
                for term in query_terms & term_freqs
            }
            if score := sum(
                query_terms[term] * idf_weights[term] * tf_weight
                for term, tf_weight in tf_weights.items()
            ):
                scored_docs.append((doc_id, score))
        scored_docs.sort(key=lambda entry: (-entry[1], entry[0] is not None, entry[0]))
        ranking.update(
            (item_id, rank, *entry)
            for rank, entry in enumerate(scored_docs[: settings.top], 1)
        )
    return ranking


def zipf_text(seed, n_words):
    return " ".join(
        random.Random(seed).choices(
            words("lexicon", 600), [1 / n for n in range(1, 601)], k=n_words
        )
    )


def make_corpus():
    texts = [zipf_text(n, 3 + n % 60) for n in range(400)] + [
        zipf_text("copy", 12)
    ] * 60
    texts += ["Été ÉTÉ été,x_Y", "don't A1-b2", "no id"]
    return [
        (index * 37 % 1009, text) for index, text in enumerate(texts)
    ] + make_edge_case_documents()


def items():
    texts = [zipf_text(f"item {n}", 1 + n) for n in range(25)]
    texts += [
        zipf_text("copy", 12),
        "ÉTÉ y DON",
        "no ID",
        "unheard",
        None,
        "",
        "?!",
        "x" * 300_000,
        random_text("long", 500),
    ]
    return [*enumerate(texts), (3, texts[3]), (4, "a1"), (None, texts[9])]


def run_ranking(spark, rows, queries, settings=SearchSettings()):
    docs = with_conflicting_columns(make_df(spark, rows))
    queries = make_df(spark, queries).toDF("item_id", "text")
    return rank_documents(docs, with_conflicting_columns(queries), settings)


def test_default_ranking_matches_brute_force_with_one_cogroup_per_stage(spark):
    result_df = run_ranking(spark, make_corpus(), items())
    assert (
        result_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("FlatMapCoGroupsInArrow")
        == 3
    )
    assert row_counts(result_df) == brute_force_ranking(
        make_corpus(), items(), SearchSettings()
    )


def test_sharded_ranking_matches_brute_force_with_saturated_filter_and_no_broadcast(
    spark, monkeypatch, small_batches
):
    monkeypatch.setattr(lexical_search, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(posting_lists, "FILTER_BITS", 64)
    settings = SearchSettings(
        top=3,
        k1_tenths=12,
        b_percent=100,
        n_stages=2,
        bundle_items=8,
        shard_documents=30,
    )
    assert row_counts(
        run_ranking(spark, make_corpus(), items(), settings)
    ) == brute_force_ranking(make_corpus(), items(), settings)


@pytest.mark.parametrize(
    ("outlook", "left"),
    [
        (0, [0, 5, 0, 9, 0, 0]),
        (2, [3, 5, 0, 9, 5, 0]),
        (3, [3, 5, 0, 9, 5, 3]),
        (9, [3, 5, 1, 9, 5, 3]),
    ],
)
def test_prunes_accumulators_that_cannot_reach_top_k(outlook, left):
    lexical_search._prune_accumulators(
        scores := np.array([3, 5, 1, 9, 5, 3]), outlook, top=2
    )
    assert scores.tolist() == left


@pytest.mark.parametrize(
    ("rows", "asked"), [([], [(1, "a")]), ([(1, "a"), (2, None)], [])]
)
def test_empty_tables(spark, rows, asked):
    assert run_ranking(spark, rows, asked).collect() == []
