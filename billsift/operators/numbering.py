"""Distributed row numbering for data that is too large to sort in one task.

A window function processes each group, or the whole table, in a single task. Here the rows are range-partitioned into
chunks of roughly equal size. Each chunk is numbered independently and then shifted by a per-chunk offset.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from billsift.operators.frames import aggregate_by
from billsift.session import materialize

SortOrder = Sequence[Column | str]

# Maximum group size for a plain window function.
MAX_WINDOW_ROWS = 100_000


def sort_with_salt(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Sort like `orderBy`, with a salt that spreads equal sort keys across tasks and is stable across retries."""
    return (
        rows.selectExpr("*", "spark_partition_id() AS _source")
        .orderBy(*order, "_source")
        .drop("_source")
    )


def with_row_number(rows: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Prepend a 1-based row number column `name`, sorted by `order`. The output partitions follow the same order."""
    chunked = materialize(_sort_into_chunks(rows, order))
    offsets, running_count = {}, 0
    for chunk, size in sorted(aggregate_by(chunked, ["_chunk"], "count(*)").collect()):
        offsets[chunk] = running_count
        running_count += size
    return chunked.selectExpr(
        f"{_chunk_offset_expr(offsets)} + _place AS {name}", *rows.columns
    )


def with_group_row_numbers(
    rows: DataFrame, order: SortOrder, groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add 1-based row numbers sorted by `order`. `groups` maps each output column name to its grouping keys.

    `order` must keep each group's rows contiguous, and only identical rows may tie.
    """
    local_number_exprs = (
        f"row_number() OVER (PARTITION BY _chunk, {', '.join(keys)} ORDER BY _place) AS {name}"
        for name, keys in groups.items()
    )
    chunked = materialize(
        _sort_into_chunks(rows, order).selectExpr("*", *local_number_exprs)
    )
    boundaries = aggregate_by(
        chunked,
        ["_chunk AS chunk"],
        "min_by(struct(*), _place) AS first",
        "max_by(struct(*), _place) AS last",
    )
    chunks = sorted(boundaries.collect(), key=lambda row: row.chunk)
    # Only a chunk's first group can continue from an earlier chunk.
    global_number_exprs = (
        f"{name} + IF({name} = _place, {_chunk_offset_expr(_compute_chunk_offsets(chunks, name, keys))}, 0L) AS {name}"
        for name, keys in groups.items()
    )
    return chunked.selectExpr(*rows.columns, *global_number_exprs)


def with_row_number_by_key(
    rows: DataFrame, key: str, order: SortOrder, name: str
) -> DataFrame:
    """Number rows per key with a plain window, using `with_group_row_numbers` in the rare case of an oversized group."""
    rows = materialize(rows)
    if (
        aggregate_by(rows, [key], "count(*) AS n")
        .filter(f"n > {MAX_WINDOW_ROWS}")
        .isEmpty()
    ):
        return rows.withColumn(
            name,
            F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("bigint"),
        )
    return with_group_row_numbers(rows, [key, *order], {name: [key]})


def _sort_into_chunks(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Sort `rows`, adding the partition id (`_chunk`) and the 1-based position within that partition (`_place`)."""
    return sort_with_salt(rows, order).selectExpr(
        *rows.columns,
        "spark_partition_id() AS _chunk",
        f"monotonically_increasing_id() % {2**33} + 1 AS _place",
    )


def _compute_chunk_offsets(
    chunks: list[Row], name: str, keys: Sequence[str]
) -> dict[int, int]:
    """Compute each chunk's offset: the number of rows that its first group has in earlier chunks."""
    offsets = {}
    for previous, current in pairwise(chunks):
        if all(previous.last[key] == current.first[key] for key in keys):
            group_fills_chunk = previous.last[name] == previous.last["_place"]
            offsets[current.chunk] = previous.last[name] + (
                offsets.get(previous.chunk, 0) if group_fills_chunk else 0
            )
    return offsets


def _chunk_offset_expr(offsets: Mapping[int, int]) -> str:
    offset_literals = ", ".join(
        f"{offsets.get(chunk, 0)}L" for chunk in range(max(offsets, default=0) + 1)
    )
    return f"coalesce(get(array({offset_literals}), _chunk), 0L)"
