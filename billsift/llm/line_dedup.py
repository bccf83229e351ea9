"""Deduplicate boilerplate lines, such as menus and footers, across documents, keeping each in only one document.

Only line hashes are sorted. They are range-partitioned by hash, document and position, so even the most frequent line
is spread evenly across tasks. Each task streams its rows and keeps a line in its first document. A second pass over
the few rows at partition boundaries resolves lines that span multiple partitions.
"""

import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsift.functions.text import select_with_barrier, literal
from billsift.llm.batches import key_change_mask, release_memory_after
from billsift.llm.joins import DOCUMENT_KEY, select_keyed_texts, sparse_join
from billsift.operators.frames import aggregate_by
from billsift.session import materialize

LINE_KEY = ("hash_high", "hash_low")
OCCURRENCE_SCHEMA = "hash_high bigint, hash_low bigint, doc_id bigint, text_hash bigint, position int, n_lines int"
KEPT_LINES_TYPE = pa.struct(
    {"text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
)
RAW_DEFLATE_WBITS = -15


@dataclass(frozen=True)
class LineDedupSettings:
    """Thresholds for classifying a line as boilerplate.

    A line is boilerplate if its key has at least `min_length` code points and appears in at least `min_documents`
    documents. The key is the line with leading and trailing ASCII whitespace trimmed and A-Z lowercased.
    """

    min_length: int = 40
    min_documents: int = 5

    def __post_init__(self):
        if self.min_documents < 2:
            raise ValueError("min_documents must be at least 2")


def build_keep_bitmaps(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Return the `DOCUMENT_KEY` and `keep_bitmap` (see `pack_bitmap`) of each document with lines to drop.

    Texts are split on line feeds; a null or empty text is a single empty line. A boilerplate line is kept only in the
    document with the largest id, which retains all its occurrences. Null ids rank lowest, and ties between different
    texts are broken by text hash. Rows with the same id and text count as one document. Texts and lines are never
    truncated. Empty input gives empty output. Only `doc_id` and `text` are read.
    """
    sort_cols = [*LINE_KEY, F.desc("doc_id"), "text_hash", "position"]
    flag_lines = partial(_flag_repeated_lines, min_documents=settings.min_documents)
    flagged_schema = f"{OCCURRENCE_SCHEMA}, dropped boolean"
    occurrences = materialize(_explode_line_occurrences(docs, settings.min_length))
    partitioned = occurrences.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    first_pass = materialize(partitioned.mapInArrow(flag_lines, flagged_schema))
    boundary_rows = (
        first_pass.filter("NOT dropped")
        .drop("dropped")
        .repartition(*LINE_KEY)
        .sortWithinPartitions(*sort_cols)
    )
    dropped = first_pass.union(
        boundary_rows.mapInArrow(flag_lines, flagged_schema)
    ).filter("dropped")
    by_document = aggregate_by(
        dropped, [*DOCUMENT_KEY, "n_lines"], "collect_set(position) AS positions"
    )
    bitmap = F.arrow_udf(_pack_bitmaps, "binary")("n_lines", "positions")
    return by_document.select(*DOCUMENT_KEY, bitmap.alias("keep_bitmap"))


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row as two structs: `kept` (filtered `text`, `n_lines`, `n_dropped`) and `row` (other columns).

    The bitmaps are broadcast if they are small enough; see `sparse_join`.
    """
    rows = docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))
    keyed = rows.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text", "row"
    )
    with_bitmaps = sparse_join(
        keyed, materialize(bitmaps), DOCUMENT_KEY, "left", "length(keep_bitmap)"
    )
    filtered_col = F.arrow_udf(
        _filter_line_batches, "text string, n_lines bigint, n_dropped bigint"
    )("text", "keep_bitmap")
    return with_bitmaps.select("row", filtered_col.alias("kept"))


def drop_repeated_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove duplicate boilerplate lines from `text`, preserving all rows and other columns. Null text stays null."""
    deduplicated = apply_keep_bitmaps(docs, build_keep_bitmaps(docs, settings))
    return deduplicated.select("kept.text", "row.*").to(docs.schema.toNullable())


def pack_bitmap(n_lines: int, dropped: Sequence[int]) -> bytes:
    """Encode one bit per line (MSB first, set if the line is kept), compressed as a raw DEFLATE stream."""
    keep_mask = np.ones(n_lines, bool)
    keep_mask[dropped] = False
    return zlib.compress(np.packbits(keep_mask), wbits=RAW_DEFLATE_WBITS)


def unpack_bitmap(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Decode a bitmap into a boolean mask of the lines to keep."""
    return np.unpackbits(
        np.frombuffer(zlib.decompress(bitmap, RAW_DEFLATE_WBITS), np.uint8),
        count=n_lines,
    ).view(bool)


def _explode_line_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    """Return one row per line whose key has at least `min_length` code points.

    `lower` is faster than `translate`, but only gives the correct key for ASCII lines.
    """
    with_lines = select_keyed_texts(docs).selectExpr(
        select_with_barrier(*DOCUMENT_KEY, r"split(text, '\n') AS lines")
    )
    with_counts = with_lines.selectExpr(
        select_with_barrier("*", "size(lines) AS n_lines")
    )
    lines = with_counts.selectExpr(
        *DOCUMENT_KEY, "n_lines", "posexplode(lines) AS (position, line)"
    )
    trimmed = lines.filter(f"octet_length(line) >= {min_length}").selectExpr(
        "*",
        select_with_barrier(f"btrim(line, {literal(string.whitespace)}) AS trimmed"),
    )
    translate_expr = (
        f"translate(trimmed, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    keyed = trimmed.filter(f"length(trimmed) >= {min_length}").selectExpr(
        "*",
        select_with_barrier(
            f"if(length(trimmed) = octet_length(trimmed), lower(trimmed), {translate_expr}) AS key"
        ),
    )
    hash_exprs = ("xxhash64(key) AS hash_high", "xxhash64(1, key) AS hash_low")
    return keyed.selectExpr(*hash_exprs, *DOCUMENT_KEY, "position", "n_lines")


def _flag_repeated_lines(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Scan sorted occurrences, yielding confirmed duplicates as `dropped` and partition boundary rows as not dropped.

    When `min_documents` consecutive documents contain a line, it is dropped from all but the first. So at most that
    many documents need to be carried between batches or compared across partitions. Rows may be yielded twice.
    """

    def with_dropped_flag(rows: pa.RecordBatch, dropped: bool) -> pa.RecordBatch:
        return rows.append_column("dropped", pa.array(np.full(len(rows), dropped)))

    carryover, at_partition_start = [], True
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        rows = rows.filter(key_change_mask(rows, rows.column_names))
        is_new_line = key_change_mask(rows, LINE_KEY)
        is_new_doc = key_change_mask(rows, LINE_KEY + DOCUMENT_KEY)
        line_idx = np.cumsum(is_new_line) - 1
        doc_idx = np.cumsum(is_new_doc) - 1
        is_boilerplate = np.bincount(line_idx, is_new_doc) >= min_documents
        yield with_dropped_flag(
            rows.filter(
                is_boilerplate[line_idx] & (doc_idx > doc_idx[is_new_line][line_idx])
            ),
            dropped=True,
        )
        if at_partition_start:
            yield with_dropped_flag(rows.filter(doc_idx < min_documents), dropped=False)
            at_partition_start = doc_idx[-1] < min_documents
        carryover = [rows.filter(doc_idx > doc_idx[-1] - min_documents)]
    for rows in carryover:
        yield with_dropped_flag(rows, dropped=False)


def _pack_bitmaps(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
    return pa.array(
        map(pack_bitmap, n_lines.to_pylist(), dropped.to_pylist()), pa.binary()
    )


def _filter_line_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    return release_memory_after(
        _filter_lines(texts, bitmaps) for texts, bitmaps in batches
    )


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def apply_bitmap(
        text: bytes | None, bitmap: bytes | None
    ) -> tuple[bytes | None, int, int]:
        if bitmap is None:
            return text, (text or b"").count(b"\n") + 1, 0
        lines = (text or b"").split(b"\n")
        kept_lines = list(compress(lines, unpack_bitmap(bitmap, len(lines))))
        return text and b"\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)

    rows = zip(texts.cast(pa.binary()), bitmaps, strict=True)
    return pa.array(
        [apply_bitmap(text.as_py(), bitmap.as_py()) for text, bitmap in rows],
        KEPT_LINES_TYPE,
    )
