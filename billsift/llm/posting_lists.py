"""Build an inverted index of documents in bounded-size shards during the scan, without a shuffle."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from billsift.llm.batches import lengths_to_offsets, split_batches, get_text_buffers
from billsift.operators.frames import aggregate_by
from billsift.session import materialize

# A term is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Translation table applying the same rule to UTF-8 bytes: every separator becomes a space.
_TERM_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

# Size of the query-term Bloom filter sent to every task: 2 MB, regardless of the number of terms.
FILTER_BITS = 1 << 24
# A shard is flushed early once it has this many postings.
POSTINGS_PER_SHARD = 2_000_000

SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "docs": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
    }
)


def index_documents(
    docs: DataFrame, query_terms: DataFrame, shard_documents: int
) -> tuple[DataFrame, DataFrame]:
    """Index documents by `query_terms` in shards of about `shard_documents`, skipping documents with no terms at all.

    The first result has one row per `shard` with its ascending `doc_ids` and their `lengths` in terms. The second has
    one row per `shard` and `term` with the matching `docs` (indices into `doc_ids`) and term frequencies (`counts`).
    It covers every query term, plus a few false positives from the Bloom filter.
    """
    index_partition = partial(
        _build_shards,
        passes=_build_term_filter(query_terms),
        shard_documents=shard_documents,
    )
    rows = materialize(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
            index_partition, from_arrow_schema(SHARD_SCHEMA)
        )
    )
    shards = (
        rows.where("term IS NULL")
        .select("shard", "doc_ids", "counts")
        .toDF("shard", "doc_ids", "lengths")
    )
    return shards, rows.where("term IS NOT NULL").drop("doc_ids")


def _build_term_filter(query_terms: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of the terms, as `FILTER_BITS` bits packed into 64-bit words."""
    bits = query_terms.selectExpr(f"xxhash64(term) & {FILTER_BITS - 1} AS bit")
    words = aggregate_by(
        bits,
        ["shiftright(bit, 6) AS place"],
        "bit_or(shiftleft(1L, int(bit & 63))) AS word",
    ).toArrow()
    term_filter = np.zeros(FILTER_BITS // 64, np.int64)
    term_filter[words["place"].to_numpy()] = words["word"].to_numpy()
    return term_filter


def _build_shards(
    batches: Iterator[pa.RecordBatch], passes: np.ndarray, shard_documents: int
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << 32
    documents = []
    postings = []
    for batch in split_batches(batches, shard_documents):
        batch_documents, batch_postings = _count_terms(
            batch, passes, first_doc=sum(map(len, documents))
        )
        documents.append(batch_documents)
        postings.append(batch_postings)
        if (
            sum(map(len, documents)) >= shard_documents
            or sum(map(len, postings)) >= POSTINGS_PER_SHARD
        ):
            yield from _build_inverted_index(
                shard, pa.concat_batches(documents), pa.concat_batches(postings)
            )
            shard, documents, postings = shard + 1, [], []
    if any(map(len, documents)):
        yield from _build_inverted_index(
            shard, pa.concat_batches(documents), pa.concat_batches(postings)
        )


def _count_terms(
    batch: pa.RecordBatch, passes: np.ndarray, first_doc: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return document ids and lengths, and per-document frequencies of the terms in the Bloom filter `passes`.

    Documents with no terms are skipped. The rest are numbered from `first_doc` in the `doc` column.
    """
    data, offsets = get_text_buffers(batch["text"])
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(_TERM_BYTE_TABLE)),
    ]
    token_lists = pc.ascii_split_whitespace(
        pa.Array.from_buffers(pa.large_string(), len(batch), buffers)
    )
    tokens = token_lists.flatten().dictionary_encode()
    row_indices = token_lists.value_parent_indices().to_numpy()
    term_ids = tokens.indices.to_numpy()
    terms = tokens.dictionary.cast(pa.string())

    # Use seed 42 to match Spark's `xxhash64`.
    hashes = (
        xxhash.xxh64_intdigest(term, 42)
        for term in terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    bits = np.fromiter(hashes, np.uint64, len(terms)).view(np.int64) & (FILTER_BITS - 1)
    is_term = pc.binary_length(terms).to_numpy() > 0
    doc_lengths = np.bincount(row_indices[is_term[term_ids]], minlength=len(batch))
    token_mask = (is_term & (passes[bits >> 6] >> (bits & 63) & 1 == 1))[term_ids]
    keys, counts = np.unique(
        row_indices[token_mask] << 32 | term_ids[token_mask], return_counts=True
    )
    doc_indices = first_doc + np.cumsum(doc_lengths > 0) - 1
    return (
        pa.record_batch({"doc_id": batch["doc_id"], "length": doc_lengths}).filter(
            doc_lengths > 0
        ),
        pa.record_batch(
            {
                "term": terms.take(keys & 0xFFFFFFFF),
                "doc": doc_indices[keys >> 32],
                "count": counts,
            }
        ),
    )


def _build_inverted_index(
    shard: int, documents: pa.RecordBatch, postings: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's document metadata row (with a null `term`), then one posting list row per term."""
    doc_order = pc.array_sort_indices(
        documents["doc_id"], null_placement="at_start"
    ).to_numpy()
    doc_ids, doc_lengths = (
        column.to_pylist() for column in documents.take(doc_order).columns
    )
    yield pa.RecordBatch.from_pylist(
        [{"shard": shard, "doc_ids": doc_ids, "counts": doc_lengths}], SHARD_SCHEMA
    )

    terms = postings["term"].dictionary_encode()
    term_ids = terms.indices.to_numpy()
    n_terms = len(terms.dictionary)
    term_order = np.argsort(term_ids, kind="stable")
    offsets = lengths_to_offsets(np.bincount(term_ids, minlength=n_terms))
    columns = (
        np.argsort(doc_order)[postings["doc"].to_numpy()],
        postings["count"].to_numpy(),
    )
    docs, counts = (
        pa.ListArray.from_arrays(offsets, column[term_order].astype(np.int32))
        for column in columns
    )
    null_doc_ids = pa.nulls(n_terms, SHARD_SCHEMA.field("doc_ids").type)
    yield pa.record_batch(
        [np.full(n_terms, shard), terms.dictionary, docs, counts, null_doc_ids],
        schema=SHARD_SCHEMA,
    )
