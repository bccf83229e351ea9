"""Tests that the three model-training queries flag the correct held-out rows and exclude them from training."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from billsift.llm import queries
from tests.compare import to_sorted_tuples
from tests.llm.corpora import random_text


def hash_bucket(doc_id, n_buckets):
    return zlib.crc32(str(doc_id).encode()) % n_buckets


def write_tables(folder, corrupt):
    """Write the documents and labels tables. If `corrupt` is set, flip held-out labels and replace held-out languages."""
    ids = range(90)
    labels = [n % 2 ^ (corrupt and hash_bucket(n, 5) == 0) for n in ids]
    languages = [
        "zz" if corrupt and hash_bucket(n, 3) == 1 else ("aa", "bb")[n % 2] for n in ids
    ]
    texts = [random_text(n, 12) + " xyzzy" * (n % 2 * n % 9) for n in ids]
    folder.mkdir()
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, "lang": languages}),
        folder / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": ids, "quality": labels, "toxic": labels}),
        folder / "labels.parquet",
    )
    return str(folder)


@pytest.mark.parametrize(
    ("query", "divisor", "held_out", "cut"),
    [
        (queries.quality_scores, 5, 0, 0.3),
        (queries.toxicity_scores, 5, 0, 0.5),
        (queries.language_predictions, 3, 1, None),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, tmp_path, query, divisor, held_out, cut
):
    baseline, corrupted = (
        to_sorted_tuples(query(spark, write_tables(tmp_path / str(corrupt), corrupt)))
        for corrupt in (False, True)
    )
    assert baseline == corrupted
    assert [row[:2] for row in baseline] == [
        (n, hash_bucket(n, divisor) == held_out) for n in range(90)
    ]
    if cut:
        assert [row[3] for row in baseline] == [
            int(row[2] >= cut) for row in baseline
        ] and {row[3] for row in baseline} == {0, 1}
