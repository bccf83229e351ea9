"""The byte-level CNN computes correct outputs and gradients, and learns to predict the quality labels."""

import numpy as np
import pyarrow as pa
import pytest

from billsift.llm import quality, queries
from billsift.llm.byte_cnn import (
    CHUNK_BYTES,
    FILTER_BYTES,
    PADDING_BYTE,
    ByteCnn,
    split_into_chunks,
)
from billsift.llm.quality import QualitySettings, score_quality, train_quality_model
from tests.compare import to_sorted_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    LABELS_SCHEMA,
    make_df,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)

TEXTS = ["", "é", "a" * CHUNK_BYTES, random_text(1, 19), random_text(2, 90)]
FAST_SETTINGS = QualitySettings(steps=60, n_filters=8, n_hidden=8)


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    return ByteCnn(
        *(
            rng.normal(0, 0.4, weights.shape)
            for weights in ByteCnn.untrained(4, 3, rng).weights()
        )
    )


def test_every_byte_ngram_is_contained_in_a_chunk():
    for length in [*range(118, 136), *range(245, 258), 1000]:
        text = random_text(length, 200)[:length]
        chunks = [
            bytes(row)
            for row in split_into_chunks(pa.array(["before", text, "after"])[1:2]).rows
        ]
        ngrams = (
            text[start : start + FILTER_BYTES].encode() for start in range(length)
        )
        assert all(any(ngram in chunk for chunk in chunks) for ngram in ngrams)
        assert all(
            chunk.rstrip(bytes([PADDING_BYTE])) in text.encode() for chunk in chunks
        )


def test_forward_pass_matches_naive_convolution(network):
    def convolve_at(chunk, start):
        return sum(
            network.filters[offset, chunk[start + offset]]
            for offset in range(FILTER_BYTES)
        )

    def predict_probability(text):
        starts = range(CHUNK_BYTES - FILTER_BYTES + 1)
        chunks = split_into_chunks(pa.array([text])).rows
        pooled = np.max(
            [[convolve_at(chunk, start) for start in starts] for chunk in chunks],
            axis=1,
        )
        features = np.maximum(pooled @ network.hidden + network.hidden_bias, 0).mean(
            axis=0
        )
        return 1 / (1 + np.exp(-features @ network.output - network.output_bias[0]))

    assert network.probabilities(split_into_chunks(pa.array(TEXTS))) == pytest.approx(
        list(map(predict_probability, TEXTS))
    )


def test_gradients_match_finite_differences(network):
    chunks = split_into_chunks(pa.array(TEXTS))
    labels = np.array([0, 1, 0, 1, 1])

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.probabilities(chunks))).mean()

    for weights, gradient in zip(
        network.weights(), network.gradients(chunks, labels), strict=True
    ):
        delta = np.random.default_rng(2).normal(0, 1e-7, weights.shape)
        baseline_loss = compute_loss()
        weights += delta
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        weights -= delta


def test_held_out_accuracy(spark, larger_folder):
    labels = queries.read_table(spark, larger_folder, "labels")
    held_out = queries.quality_scores(spark, larger_folder).filter("held_out")
    predictions = to_sorted_tuples(
        held_out.join(labels, "doc_id"), "quality", "predicted"
    )
    assert sum(label == predicted for label, predicted in predictions) >= 0.95 * len(
        predictions
    )
    assert predictions.count((0, 0)) > 2 * predictions.count((0, 1))


def test_scoring_covers_edge_cases_and_tail_of_long_text(spark, small_batches):
    rows = [(n, random_text(n, 40) if n % 2 else "$$$ " * 60) for n in range(40)]
    rows += [
        (100, random_text(100, 500)),
        (101, random_text(100, 500) + " $$$" * 3000),
        *make_edge_case_documents(),
    ]
    labels = [
        *((n, n % 2) for n in range(40)),
        (1, 1),
        (1, None),
        (None, 0),
        (9000, 0),
        (9005, 1),
        (9051, 1),
        (777, 0),
    ]
    docs = with_conflicting_columns(make_df(spark, rows))
    scored = score_quality(
        docs,
        train_quality_model(docs, make_df(spark, labels, LABELS_SCHEMA), FAST_SETTINGS),
    )
    assert set(scored.columns) == {"doc_id", "text", *CONFLICTING_COLUMNS}
    scores = to_sorted_tuples(scored, "doc_id", "score")
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    score_by_id = dict(scores)
    assert score_by_id[101] < 0.5 < score_by_id[100] and score_by_id[
        9000
    ] == pytest.approx(score_by_id[9001])

    retrained_model = train_quality_model(
        make_df(spark, rows[::-1], partitions=1),
        make_df(spark, labels, LABELS_SCHEMA),
        FAST_SETTINGS,
    )
    assert dict(
        to_sorted_tuples(score_quality(docs, retrained_model), "doc_id", "score")
    ) == pytest.approx(score_by_id)


def test_training_can_sample_every_chunk_of_long_example(spark, monkeypatch):
    text = random_text("long", 2000)
    seen_chunks = set()
    monkeypatch.setattr(
        quality,
        "_descend",
        lambda _, sampled_chunks, *args: seen_chunks.update(
            map(bytes, np.vstack(sampled_chunks))
        ),
    )
    train_quality_model(
        make_df(spark, [(1, text)]),
        make_df(spark, [(1, 1)], LABELS_SCHEMA),
        FAST_SETTINGS,
    )
    assert (
        seen_chunks == set(map(bytes, split_into_chunks(pa.array([text])).rows))
        and len(seen_chunks) > 100
    )


def test_empty_training_set_and_empty_input(spark):
    untrained_model = train_quality_model(
        make_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert to_sorted_tuples(
        score_quality(make_df(spark, [(1, "text")]), untrained_model), "score"
    ) == [(0.5,)]
    assert score_quality(make_df(spark, []), untrained_model).collect() == []
