"""Toxicity scoring by k-nearest-neighbour voting over labelled examples, with the neighbours returned as evidence.

Texts are represented as TF-IDF vectors over all their terms (see `terms`). A term with term frequency n and document
frequency d in a corpus of N documents has weight n * ln((N + s + 1) / (d + s)). The smoothing constant s = N / 100
keeps very rare terms, such as those from serial numbers, from dominating the similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsift.llm.batches import lengths_to_offsets, split_batches, with_text_columns
from billsift.llm.block_max import BlockMaxIndex
from billsift.llm.examples import sample_labelled_documents
from billsift.llm.terms import N_TERMS, SparseVectors, count_terms
from billsift.operators.frames import get_parallelism, aggregate_by
from billsift.session import materialize

SCORE_SCHEMA = (
    "score double, evidence array<struct<doc_id: bigint, label: int, cosine: double>>"
)
# IDF smoothing: the fraction of the corpus size added to every document frequency.
SMOOTHING = 0.01
# Pseudo-count of examples, at the base toxicity rate, added to every term to limit lift caused by sampling noise.
PRIOR_DOC_COUNT = 10
# Added to the denominator of every vote so that a few low-similarity neighbours cannot produce a high score.
NEUTRAL_VOTE_WEIGHT = 0.1


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. All terms of up to `max_examples` labelled documents are indexed, and the `k` nearest vote.

    With `label_lift`, a term's weight is multiplied by r if examples containing it are toxic at r > 1 times the base
    rate (based on Debole and Sebastiani, 2003). No term is down-weighted or dropped. Without it, a text's neighbours
    tend to share its topic rather than its few offensive words.
    """

    max_examples: int = 4000
    k: int = 7
    label_lift: bool = True
    seed: int = 0


@dataclass(frozen=True)
class Weighting:
    """The sorted `terms` of a corpus and their weight `factors`. The last entry is for out-of-vocabulary terms."""

    terms: np.ndarray
    factors: np.ndarray

    def lifted(self, examples: SparseVectors, labels: np.ndarray) -> "Weighting":
        indices = np.searchsorted(self.terms, examples.terms)
        toxic_counts = np.bincount(indices, labels[examples.owners], len(self.terms))
        lifts = (toxic_counts / labels.mean() + PRIOR_DOC_COUNT) / (
            np.bincount(indices, None, len(self.terms)) + PRIOR_DOC_COUNT
        )
        return replace(self, factors=self.factors * np.maximum(lifts, 1))

    def unit_vectors(self, counts: SparseVectors) -> SparseVectors:
        indices = np.searchsorted(self.terms, counts.terms)
        weights = (
            counts.values
            * self.factors[np.where(self.terms[indices] == counts.terms, indices, -1)]
        )
        return counts._replace(
            values=weights
            / np.sqrt(np.bincount(counts.owners, weights**2))[counts.owners]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The indexed examples, and the calibration slope and intercept that map a vote to the log-odds of label 1."""

    weighting: Weighting
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    k: int
    calibration: tuple[float, float] = (0.0, 0.0)

    def score(self, texts: pa.Array) -> pa.RecordBatch:
        indices, cosines = self.index.search(
            self.weighting.unit_vectors(count_terms(texts)), len(texts), self.k
        )
        is_match = cosines > 0
        neighbours = {
            "doc_id": self.doc_ids[indices[is_match]],
            "label": self.labels[indices[is_match]],
            "cosine": cosines[is_match],
        }
        evidence = pa.ListArray.from_arrays(
            lengths_to_offsets(is_match.sum(axis=1)),
            pa.record_batch(neighbours).to_struct_array(),
        )
        slope, intercept = self.calibration
        return pa.record_batch(
            {
                "score": _sigmoid(
                    slope * _compute_weighted_votes(evidence) + intercept
                ),
                "evidence": evidence,
            }
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on a sample of the documents that have `labels` (`doc_id`, `label`; see `sample_labelled_documents`).

    Examples are deduplicated by text and label, keeping the smallest id. Inverse document frequencies are computed
    over all `docs`. Calibration is fitted on leave-one-out votes. If the sample is empty or has no toxic examples,
    every text scores below 0.5.
    """
    sample = sample_labelled_documents(
        docs, labels, settings.max_examples, settings.seed
    )
    examples = materialize(
        aggregate_by(sample, ["text", "label"], "min(doc_id) AS doc_id").repartition(
            get_parallelism(docs)
        )
    )
    weighting = _fit_idf_weighting(docs)
    term_counts = with_text_columns(
        examples, _to_term_lists, "terms array<int>, counts array<int>"
    )
    table = term_counts.drop("text").toArrow().sort_by([("doc_id", "ascending")])
    terms, counts = (table[name].combine_chunks() for name in ("terms", "counts"))
    vectors = SparseVectors(
        *map(
            np.asarray,
            (terms.value_parent_indices(), terms.flatten(), counts.flatten()),
        )
    )
    example_labels = table["label"].to_numpy()
    if settings.label_lift and example_labels.any():
        weighting = weighting.lifted(vectors, example_labels)
    index = BlockMaxIndex(weighting.unit_vectors(vectors), len(table))
    model = ToxicityModel(
        weighting, index, table["doc_id"].to_numpy(), example_labels, settings.k
    )

    exclude_self_expr = f"slice(filter(evidence, voter -> voter.doc_id <> doc_id), 1, {settings.k}) AS others"
    leave_one_out = (
        score_toxicity(examples, replace(model, k=settings.k + 1))
        .selectExpr("doc_id", exclude_self_expr)
        .toArrow()
    )
    votes = _compute_weighted_votes(
        leave_one_out.sort_by([("doc_id", "ascending")])["others"].combine_chunks()
    )
    return replace(model, calibration=_calibrate(votes, model.labels))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (the probability of label 1) and `evidence` (the nearest labelled examples) to every row.

    Both depend only on the text, which is never truncated, so duplicate rows get the same score. Evidence is ordered
    by descending similarity, with ties broken by ascending id. A text that shares no term with any example, such as
    a null or empty one, gets no evidence and the minimum vote. Empty input gives empty output. Existing `score` and
    `evidence` columns are replaced; all others are preserved.
    """
    return with_text_columns(docs, model.score, SCORE_SCHEMA)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving the input columns."""
    other_columns = F.struct("*").dropFields("text").alias("row")
    non_toxic = score_toxicity(docs.select(other_columns, "text"), model).filter(
        F.col("score") < threshold
    )
    return non_toxic.select("text", "row.*").to(docs.schema.toNullable())


def _compute_weighted_votes(evidence: pa.ListArray) -> np.ndarray:
    """Return the toxic fraction of each row's neighbours, weighted by squared cosine similarity."""
    row_indices = evidence.value_parent_indices().to_numpy()
    neighbours = evidence.flatten()
    weights = neighbours.field("cosine").to_numpy() ** 2
    toxic_weights = np.bincount(
        row_indices, weights * neighbours.field("label").to_numpy(), len(evidence)
    )
    return toxic_weights / (
        np.bincount(row_indices, weights, len(evidence)) + NEUTRAL_VOTE_WEIGHT
    )


def _fit_idf_weighting(docs: DataFrame) -> Weighting:
    partial_counts = docs.select("text").mapInArrow(
        _count_document_frequencies, "term bigint, n bigint"
    )
    totals = (
        aggregate_by(partial_counts, ["term"], "sum(n) AS n")
        .toArrow()
        .sort_by([("term", "ascending")])
    )
    terms, doc_freqs = (column.to_numpy()[:-1] for column in totals.columns)
    n_documents = totals["n"].to_numpy()[-1:].sum()
    smoothing = SMOOTHING * max(n_documents, 1)
    return Weighting(
        np.append(terms, N_TERMS),
        np.log((n_documents + smoothing + 1) / (np.append(doc_freqs, 0) + smoothing)),
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield document frequencies per sub-batch, with the document count under the sentinel term `N_TERMS`."""
    for batch in split_batches(batches):
        terms, counts = np.unique(count_terms(batch["text"]).terms, return_counts=True)
        yield pa.record_batch(
            {"term": np.append(terms, N_TERMS), "n": np.append(counts, len(batch))}
        )


def _to_term_lists(texts: pa.Array) -> pa.RecordBatch:
    row_indices, terms, counts = count_terms(texts)
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in (terms, counts)
    ]
    return pa.record_batch(list_arrays, ["terms", "counts"])


def _calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept using Newton's method (Platt, 1999).

    One pseudo-example at each end of the vote range and light L2 regularization keep the coefficients finite.
    """
    features = np.column_stack([np.append(votes, [0, 1]), np.ones(len(votes) + 2)])
    targets = np.append(labels, [0, 1])
    l2_penalty = 0.05
    coefficients = np.zeros(2)
    for _ in range(30):
        probabilities = _sigmoid(features @ coefficients)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, features.T @ (probabilities - targets) + l2_penalty * coefficients
        )
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
