"""Score document quality with a byte-level convolutional network trained on labelled documents."""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from billsift.llm.batches import (
    lengths_to_offsets,
    split_batches,
    get_text_buffers,
    with_text_columns,
)
from billsift.llm.byte_cnn import CHUNK_BYTES, ByteCnn, Chunks, split_into_chunks
from billsift.llm.examples import sample_labelled_documents
from billsift.session import materialize

# Number of chunks per example in each training step.
CHUNKS_PER_STEP = 2


@dataclass(frozen=True)
class QualitySettings:
    """Model size and training hyperparameters.

    Training samples chunks uniformly from each of up to `max_examples` labelled documents. Sampling runs on the
    executors, so only the chunks used in training are collected (20 MB by default). Scoring reads every byte.

    `cipher_share` is the fraction of training chunks augmented with a random permutation of the letters A-Z. With few
    examples, this keeps the model from overfitting to vocabulary instead of learning structure. Lower it when the
    label depends on specific words.
    """

    max_examples: int = 8000
    n_filters: int = 32
    n_hidden: int = 32
    steps: int = 1200
    batch_size: int = 64
    learning_rate: float = 0.01
    cipher_share: float = 0.5
    seed: int = 0


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> ByteCnn:
    """Train the model on `labels` (`doc_id`, `label`; see `sample_labelled_documents`).

    With no labelled documents, the model scores every text 0.5.
    """
    sample = materialize(
        sample_labelled_documents(docs, labels, settings.max_examples, settings.seed)
    )
    rng = np.random.default_rng(settings.seed)
    model = ByteCnn.untrained(settings.n_filters, settings.n_hidden, rng)
    if n_examples := sample.count():
        samples_per_doc = math.ceil(settings.steps * settings.batch_size / n_examples)
        sample_chunks = partial(
            _sample_chunks,
            n_draws=samples_per_doc * CHUNKS_PER_STEP,
            seed=settings.seed,
        )
        examples = sample.mapInArrow(
            sample_chunks, "label int, chunks binary"
        ).toArrow()
        examples = examples.sort_by([("chunks", "ascending"), ("label", "ascending")])
        inputs = get_text_buffers(examples["chunks"].combine_chunks())[0].reshape(
            -1, CHUNKS_PER_STEP, CHUNK_BYTES
        )
        _descend(
            model,
            inputs,
            np.repeat(examples["label"].to_numpy(), samples_per_doc),
            settings,
            rng,
        )
    return model


def score_quality(docs: DataFrame, model: ByteCnn) -> DataFrame:
    """Add a `score` column with the probability of label 1, computed solely from each row's full text.

    Null text is scored as empty text, which is a single chunk of padding. Duplicate rows get the same score, and empty
    input gives empty output. An existing `score` column is replaced; all other columns are preserved.
    """
    return with_text_columns(
        docs,
        lambda texts: pa.record_batch(
            {"score": model.probabilities(split_into_chunks(texts))}
        ),
        "score double",
    )


def _sample_chunks(
    batches: Iterator[pa.RecordBatch], n_draws: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Sample `n_draws` chunks from each text with replacement. The result depends only on the text and `seed`."""
    for batch in split_batches(batches):
        chunks, chunk_counts = split_into_chunks(batch["text"])
        sampled_chunks = [
            np.random.default_rng([seed, zlib.crc32(doc_chunks)])
            .choice(doc_chunks, n_draws)
            .tobytes()
            for doc_chunks in np.split(chunks, lengths_to_offsets(chunk_counts)[1:-1])
        ]
        yield pa.record_batch(
            {"label": batch["label"], "chunks": pa.array(sampled_chunks, pa.binary())}
        )


def _descend(
    model: ByteCnn,
    inputs: np.ndarray,
    labels: np.ndarray,
    settings: QualitySettings,
    rng: np.random.Generator,
) -> None:
    """Train `model` in place on shuffled `inputs` with Adam (Kingma and Ba, 2015) and linear learning rate decay."""
    moments = [np.zeros((2, *weights.shape), np.float32) for weights in model.weights()]
    batches = rng.permutation(len(inputs))[
        : settings.steps * settings.batch_size
    ].reshape(settings.steps, -1)
    for step, batch_indices in enumerate(batches, 1):
        augmented = _augment_with_substitution(
            inputs[batch_indices].reshape(-1, CHUNK_BYTES), settings.cipher_share, rng
        )
        gradients = model.gradients(
            Chunks(augmented, np.full(len(batch_indices), CHUNKS_PER_STEP)),
            labels[batch_indices],
        )
        lr = settings.learning_rate * (1 - (step - 1) / settings.steps)
        for weights, gradient, (first_moment, second_moment) in zip(
            model.weights(), gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )


def _augment_with_substitution(
    rows: np.ndarray, fraction: float, rng: np.random.Generator
) -> np.ndarray:
    """Apply a random, case-preserving substitution cipher to a `fraction` of the chunks, one cipher per chunk."""
    ciphers = np.tile(np.arange(256, dtype=np.uint8), (len(rows), 1))
    n_augmented = round(fraction * len(rows))
    permutations = rng.permuted(ciphers[:n_augmented, :26], axis=1)
    for ascii_offset in map(ord, "Aa"):
        ciphers[:n_augmented, ascii_offset : ascii_offset + 26] = (
            ascii_offset + permutations
        )
    return np.take_along_axis(ciphers, rows, axis=1)
