"""Helpers for processing text with NumPy and Arrow in bounded-size batches."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SUB_BATCH_BYTES = 2 << 20
SUB_BATCH_ROWS = 1024


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int = SUB_BATCH_ROWS
) -> Iterator[pa.RecordBatch]:
    """Split batches by `text` size and row count. Oversized rows get their own batch, and null texts become empty."""
    for batch in batches:
        batch = batch.set_column(
            batch.schema.get_field_index("text"), "text", batch["text"].fill_null("")
        )
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            n_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + SUB_BATCH_BYTES, "right"))
                - 1
                - start
            )
            n_rows = min(max(n_within_limit, 1), max_rows, SUB_BATCH_ROWS)
            yield batch.slice(start, n_rows)
            start += n_rows


def release_memory_after(results: Iterable) -> Iterator:
    """Yield a task's `results`, then release unused memory to the operating system.

    Spark reuses Python workers across stages, so their allocators would otherwise retain each task's peak memory.
    """
    yield from results
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_batches(
    df: DataFrame, transform: Callable[[Iterator], Iterator], schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow` for a memory-intensive transform; see `release_memory_after`."""
    return df.mapInArrow(
        lambda batches: release_memory_after(transform(batches)), schema
    )


def with_text_columns(
    docs_df: DataFrame, compute: Callable[[pa.Array], pa.RecordBatch], schema_ddl: str
) -> DataFrame:
    """Add the `schema_ddl` columns by applying `compute` to the `text` column only. Does not shuffle."""
    schema = StructType.fromDDL(schema_ddl)

    def compute_batch(texts: pa.Array) -> pa.Array:
        sub_batches = split_batches([pa.record_batch({"text": texts})])
        return pa.concat_batches(
            [compute(batch["text"]) for batch in sub_batches]
        ).to_struct_array()

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return release_memory_after(map(compute_batch, batches))

    return docs_df.drop(*schema.names).select(
        "*", F.inline(F.array(F.arrow_udf(compute_batches, schema)("text")))
    )


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their start offsets, including the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value. The first element is always true."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def key_change_mask(batch: pa.RecordBatch, key_columns: Sequence[str]) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of the integer `key_columns`."""
    arrays = (
        array
        for column in key_columns
        for array in (batch[column].fill_null(0), batch[column].is_null())
    )
    return np.logical_or.reduce(
        [run_start_mask(array.to_numpy(zero_copy_only=False)) for array in arrays]
    )
