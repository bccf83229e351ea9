"""The block-max index returns the exact top k, and k-NN voting separates toxic from non-toxic documents."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from billsift.llm import block_max, queries
from billsift.llm.block_max import BlockMaxIndex
from billsift.llm.terms import SparseVectors
from billsift.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.compare import to_sorted_tuples
from tests.llm.corpora import (
    LABELS_SCHEMA,
    make_df,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)

# Made-up placeholders for toxic words.
TOXIC_WORDS = ("Zorblax", "quixxly", "vrumpish")


def terms(text):
    words = re.findall(
        rb"[0-9a-z\x80-\xff]+", (text or "").replace("İ", "i").lower().encode()
    )
    return Counter(
        (b" %s " % word)[start : start + 3]
        for word in words
        for start in range(len(word))
    )


def sparse(dense):
    return SparseVectors(*np.nonzero(dense), dense[np.nonzero(dense)])


def make_corpus():
    toxic_rows = [
        (
            n,
            f"{random_text(n, 30)}, {TOXIC_WORDS[n % 3]}! "
            + f"{TOXIC_WORDS[n % 2]} " * (n % 5),
        )
        for n in range(0, 240, 4)
    ]
    clean_rows = [(n, random_text(n, 30)) for n in range(240) if n % 4]
    # Cosine similarity covers the whole text, so the long document needs a sizeable toxic suffix to be detected.
    return [
        *toxic_rows,
        *clean_rows,
        (500, random_text(500, 20_000) + " zorblaxes" * 400),
        *make_edge_case_documents(),
    ]


def labels(spark):
    label_rows = [(n, int(n % 4 == 0)) for n in range(200)]
    return make_df(
        spark,
        [
            *label_rows,
            (0, 0),
            (1, None),
            (None, 1),
            (9000, 0),
            (9050, 0),
            (9051, 0),
            (777, 1),
        ],
        LABELS_SCHEMA,
    )


def test_index_returns_exact_top_k_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    dense = (rng.random((3000, 40)) < 0.1) * rng.integers(1, 4, (3000, 40)) / 8
    dense[:60, 0], dense[70] = 5, 0
    index = BlockMaxIndex(sparse(dense), len(dense))
    query_vectors = np.vstack([dense[:300], np.eye(40)[3]])
    for dot_products, rows, scores in zip(
        query_vectors @ dense.T,
        *index.search(sparse(query_vectors), len(query_vectors), 9),
        strict=True,
    ):
        expected = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:9]
            if dot_products[row]
        ]
        assert (
            rows[scores > 0].tolist() == expected
            and scores[scores > 0].tolist() == dot_products[expected].tolist()
        )

    scored_blocks = []
    original_score_block = block_max.score_block
    monkeypatch.setattr(
        block_max,
        "score_block",
        lambda *args: scored_blocks.append(args[0]) or original_score_block(*args),
    )
    index.search(sparse(np.ones((1, 2))), 1, 9)
    assert len(scored_blocks) <= 2 < len(index.blocks)


@pytest.mark.parametrize("label_lift", [True, False])
def test_evidence_lists_nearest_neighbours_by_corpus_wide_tf_idf(
    spark, small_batches, monkeypatch, label_lift
):
    monkeypatch.setattr(block_max, "BLOCK_ROWS", 16)
    rows = [*make_corpus(), (777, make_corpus()[0][1])]
    docs = with_conflicting_columns(make_df(spark, rows))
    model = train_toxicity_model(
        docs, labels(spark), ToxicitySettings(k=5, label_lift=label_lift)
    )
    labelled_texts = {
        n: max(text or "" for doc_id, text in rows if doc_id == n)
        for n in [*range(200), 9000, 9050, 9051]
    }
    groups = (
        [text for _, text in rows],
        labelled_texts.values(),
        [labelled_texts[n] for n in range(0, 200, 4)],
    )
    doc_freq, labelled_freq, toxic_freq = (
        Counter(term for text in group for term in terms(text)) for group in groups
    )
    lifts = [
        max(
            (toxic_freq[term] * len(labelled_texts) / 50 + 10)
            / (labelled_freq[term] + 10),
            1,
        )
        ** label_lift
        for term in doc_freq
    ]
    idf = np.array(
        [
            math.log((1.01 * len(rows) + 1) / (n + len(rows) / 100))
            for n in doc_freq.values()
        ]
    )

    def vectorize(text):
        term_counts = terms(text)
        weights = idf * lifts * [term_counts[term] for term in doc_freq]
        return weights / (np.linalg.norm(weights) or 1)

    example_vectors = np.array(list(map(vectorize, labelled_texts.values())))
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == len(rows)
    for row in scored:
        nearest = sorted(
            (-round(cosine, 9), n)
            for n, cosine in zip(labelled_texts, example_vectors @ vectorize(row.text))
            if cosine
        )
        assert [neighbour.doc_id for neighbour in row.evidence] == [
            doc_id for _, doc_id in nearest[:5]
        ]
        assert [-neighbour.cosine for neighbour in row.evidence] == pytest.approx(
            [neg_cosine for neg_cosine, _ in nearest[:5]], abs=1e-8
        )
        if row.doc_id in range(200):
            assert (row.evidence[0].doc_id, row.evidence[0].cosine) == (row.doc_id, 1)


def test_toxic_documents_score_high_and_are_dropped(spark):
    rows = make_corpus()
    docs = with_conflicting_columns(make_df(spark, rows))
    model = train_toxicity_model(docs, labels(spark), ToxicitySettings(k=5))
    for row in score_toxicity(docs, model).collect():
        is_toxic = any(word.lower() in (row.text or "").lower() for word in TOXIC_WORDS)
        assert row.score > 0.9 if is_toxic else row.score < 0.1

    filtered = drop_toxic(docs, model)
    assert filtered.columns == docs.columns and to_sorted_tuples(
        filtered, "score", "row"
    ) == [("mine", "mine")] * (len(rows) - 61)


def test_held_out_accuracy_and_calibration(spark, larger_folder):
    true_labels = queries.read_table(spark, larger_folder, "labels")
    predictions = (
        queries.toxicity_scores(spark, larger_folder)
        .where("held_out")
        .join(true_labels, "doc_id")
        .toPandas()
    )
    assert (predictions.toxic == predictions.predicted).mean() >= 0.95
    assert predictions.predicted[predictions.toxic == 1].mean() > 0.6
    assert predictions.score.mean() == pytest.approx(predictions.toxic.mean(), abs=0.05)


def test_training_sample_is_capped_at_max_examples(spark):
    assert (
        len(
            train_toxicity_model(
                make_df(spark, make_corpus()),
                labels(spark),
                ToxicitySettings(max_examples=20),
            ).labels
        )
        <= 20
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "text"), (2, None)]], ids=["no rows", "no toxic example"]
)
def test_drops_nothing_without_toxic_training_examples(spark, rows):
    docs = make_df(spark, rows)
    assert (
        to_sorted_tuples(
            drop_toxic(
                docs,
                train_toxicity_model(docs, make_df(spark, [(1, 0)], LABELS_SCHEMA)),
            )
        )
        == rows
    )
