"""Skew-aware pairwise joins within blocks, with large blocks spread across tasks.

Adaptive query execution detects skew by input bytes, so it misses a modestly sized block that yields billions of pairs.
This module collects block sizes first. A large block is split into slices by hashing the row id, and each pair of
slices gets its own join key, called a tile. Every pair is produced exactly once, and work is balanced across tasks.
"""

import math
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsift.functions.text import select_with_barrier
from billsift.operators import frames
from billsift.session import materialize

MIN_SLICE_ROWS = 256
MAX_SLICE_ROWS = 4096
TILES_PER_TASK = 32

# Broadcast the sizes of up to this many large blocks. Beyond that, fall back to a shuffle join.
MAX_BROADCAST_BLOCKS = 50_000

MAX_ROWS_PER_TASK = 2_000_000
MAX_PAIRS_PER_TASK = 200_000_000
MIN_WORK_PER_TASK = 25_000
MAX_TASKS = 200_000

# Shuffling one row costs about as much as filtering out this many pairs inside a join.
SHUFFLE_COST = 250


class JoinWorkload(NamedTuple):
    """Statistics used to estimate the cost of a join."""

    rows: int
    pairs: float
    largest_block: int

    @property
    def cost(self) -> float:
        return SHUFFLE_COST * self.rows + self.pairs


class Blocks:
    """Rows to pair on the blocking key `block`, a struct so that null fields match. `id` uniquely identifies a row.

    With one DataFrame this is a self-join; with two, rows of `left` are paired with rows of `right`.
    """

    def __init__(self, left: DataFrame, right: DataFrame | None = None):
        self.left = left
        self.right = left if right is None else right
        self.within = right is None

    @cached_property
    def workload(self) -> JoinWorkload:
        """Join statistics, computed in one pass over the blocking keys."""
        totals = self._census.slice(0, 1).select(JoinWorkload._fields).to_pylist()
        return JoinWorkload(**totals[0]) if totals else JoinWorkload(0, 0, 0)

    @cached_property
    def tasks(self) -> int:
        """The number of tasks needed to bound per-task work and, if there is enough work, to use every core."""
        n_rows = self.workload.rows
        n_pairs = self.workload.pairs
        required_tasks = max(n_rows / MAX_ROWS_PER_TASK, n_pairs / MAX_PAIRS_PER_TASK)
        usable_parallelism = min(
            (n_rows + n_pairs) / MIN_WORK_PER_TASK, frames.get_parallelism(self.left)
        )
        return min(math.ceil(max(required_tasks, usable_parallelism, 1)), MAX_TASKS)

    def pairs(self, condition: str = "true", *extra_exprs: str) -> DataFrame:
        """Return the pairs that satisfy `condition`. Each side's columns and `extra_exprs` are suffixed `_a` and `_b`.

        A self-join returns each pair once, with `id_a < id_b`, and requires a symmetric `condition`.
        """
        left, right = self.left, self.right
        if extra_exprs:
            left, right = (
                rows.selectExpr("*", select_with_barrier(*extra_exprs))
                for rows in (left, right)
            )
        if not self.within:
            left = self._shuffle(
                left, "slices_a", "slices_b", "slice * slices_b + met"
            ).drop("slice", "met")
            right = self._shuffle(
                right, "slices_b", "slices_a", "met * slices_b + slice"
            ).drop("slice", "met")
            return _join_tiles(left, right, condition)

        # Both sides reuse one shuffle. Their filters are on generated columns, so they are not pushed down below it.
        tiled = self._shuffle_within(left)
        if not self._needs_slicing:
            unsliced = tiled.drop("slice", "met")
            return _join_tiles(unsliced, unsliced, f"id_a < id_b AND ({condition})")
        with_side = tiled.selectExpr(
            "* EXCEPT (slice, met)", select_with_barrier("slice - met AS side")
        )
        unique_pair_condition = f"(side_a < side_b OR id_a < id_b) AND ({condition})"
        paired = _join_tiles(
            with_side.filter("side <= 0"),
            with_side.filter("side >= 0"),
            unique_pair_condition,
        )
        return order_pair_sides(
            paired, "id", [column for column in left.columns if column != "block"]
        )

    def tiles(self, *fields: str) -> DataFrame:
        """Return one row per tile of a self-join, for operations that are cheaper per tile than per pair.

        `members` contains the `fields` of the rows in one or two slices, and `n_first` is the size of the first slice.
        A two-slice tile covers the pairs across its slices; a single-slice tile covers the pairs within that slice.
        """
        rows = self.left.selectExpr(
            "id", "block", select_with_barrier(f"struct({', '.join(fields)}) AS member")
        )
        slices = frames.aggregate_by(
            self._shuffle_within(rows),
            ["tile", "block"],
            "collect_list(IF(slice <= met, member, NULL)) AS first",
            "collect_list(IF(slice > met, member, NULL)) AS second",
            "bool_and(slice = met) AS is_single",
        )
        # Drop two-slice tiles with an empty slice: they have no pairs but would be mistaken for single-slice tiles.
        non_empty = slices.filter("is_single OR least(size(first), size(second)) > 0")
        tiles = non_empty.selectExpr(
            "concat(first, second) AS members", "size(first) AS n_first"
        )
        return tiles.filter("size(members) > 1")

    def split(self, size_threshold: int, condition: str) -> tuple["Blocks", "Blocks"]:
        """Split into the blocks that exceed `size_threshold` rows and satisfy `condition`, and the remaining blocks."""
        split_condition = (
            f"(greatest(n_a, n_b) > {size_threshold} AND ({condition})) IS TRUE"
        )

        def filter_blocks(predicate: str) -> Blocks:
            sides = [self.left] if self.within else [self.left, self.right]
            return Blocks(
                *(
                    self._with_sizes(rows).filter(predicate).select(rows.columns)
                    for rows in sides
                )
            )

        return filter_blocks(split_condition), filter_blocks(f"NOT ({split_condition})")

    @cached_property
    def _sizes(self) -> DataFrame:
        """Each block's hash and its row count on each side."""
        hash_expr = "xxhash64(block) AS own_hash"
        if self.within:
            return frames.aggregate_by(
                self.left, [hash_expr], "count(*) AS n_a", "count(*) AS n_b"
            )
        hashes = self.left.selectExpr(hash_expr, "true AS is_left").union(
            self.right.selectExpr(hash_expr, "false")
        )
        return frames.aggregate_by(
            hashes,
            ["own_hash"],
            "count_if(is_left) AS n_a",
            "count_if(NOT is_left) AS n_b",
        )

    @cached_property
    def _crowded(self) -> DataFrame:
        """`block_hash`, `n_a` and `n_b` of every block that may need slicing."""
        if len(self._census) > MAX_BROADCAST_BLOCKS:
            large_blocks = self._sizes.filter(f"greatest(n_a, n_b) > {MIN_SLICE_ROWS}")
            return materialize(large_blocks.withColumnRenamed("own_hash", "block_hash"))
        block_sizes = self._census.slice(1).select(["block_hash", "n_a", "n_b"])
        return F.broadcast(self.left.sparkSession.createDataFrame(block_sizes))

    @cached_property
    def _census(self) -> pa.Table:
        """A totals row, then `block_hash` and per-side row counts for the largest blocks above `MIN_SLICE_ROWS`."""
        group_keys_expr = f"IF(greatest(n_a, n_b) > {MIN_SLICE_ROWS}, array(NULL, own_hash), array(NULL))"
        block_stats = frames.aggregate_by(
            self._sizes.selectExpr("*", f"explode({group_keys_expr}) AS block_hash"),
            ["block_hash"],
            "sum(n_a) AS n_a",
            "sum(n_b) AS n_b",
            "sum(n_a + n_b) AS rows",
            f"sum({'n_a / 2 * (n_a - 1)' if self.within else 'double(n_a) * n_b'}) AS pairs",
            "max(greatest(n_a, n_b)) AS largest_block",
        )
        return (
            block_stats.orderBy(F.expr("-rows"), "block_hash")
            .limit(MAX_BROADCAST_BLOCKS + 1)
            .toArrow()
        )

    @cached_property
    def _slice_rows(self) -> int:
        """Rows per slice. Smaller slices balance load by giving each task more tiles, but increase row replication."""
        target_rows = math.isqrt(
            int(self.workload.pairs) // (self.tasks * TILES_PER_TASK)
        )
        return min(max(target_rows, MIN_SLICE_ROWS), MAX_SLICE_ROWS)

    @property
    def _needs_slicing(self) -> bool:
        return self.workload.largest_block > self._slice_rows

    def _with_sizes(self, rows: DataFrame) -> DataFrame:
        """Add `n_a` and `n_b` to the rows of large blocks. Block hash collisions only result in finer slicing."""
        return rows.join(self._crowded, F.expr("xxhash64(block) = block_hash"), "left")

    def _shuffle_within(self, rows: DataFrame) -> DataFrame:
        return self._shuffle(
            rows,
            "slices_a",
            "slices_a",
            "least(slice, met) * slices_a + greatest(slice, met)",
        )

    def _shuffle(
        self, rows: DataFrame, own_slices: str, other_slices: str, tile_expr: str
    ) -> DataFrame:
        """Replicate and shuffle each row to every `tile` pairing its `slice` with a slice (`met`) of the other side."""
        if not self._needs_slicing:
            tiled = rows.selectExpr(
                "*", "0 AS slice", "0 AS met", "xxhash64(block) AS tile"
            )
            return tiled.repartition(self.tasks, "tile", "block")
        sliced = self._with_sizes(rows).selectExpr(
            *rows.columns,
            f"greatest(ceil(n_a / {self._slice_rows}), 1) AS slices_a",
            f"greatest(ceil(n_b / {self._slice_rows}), 1) AS slices_b",
        )
        if self.workload.pairs / self._slice_rows > self.workload.rows:
            # Replicas outnumber the input rows, so repartition first to parallelize the explode.
            sliced = sliced.repartition(self.tasks, "id")
        replicated = sliced.selectExpr(
            "*",
            f"pmod(xxhash64(id), {own_slices}) AS slice",
            f"explode(sequence(0, {other_slices} - 1)) AS met",
        )
        tiled = replicated.selectExpr(
            *rows.columns, "slice", "met", f"xxhash64(block) ^ ({tile_expr}) AS tile"
        )
        return tiled.repartition(self.tasks, "tile", "block")


def add_column_suffix(rows: DataFrame, suffix: str) -> DataFrame:
    """Append `suffix` to every column name."""
    return rows.toDF(*(column + suffix for column in rows.columns))


def order_pair_sides(
    pairs: DataFrame, order_by: str, columns: list[str], *extra_exprs: str
) -> DataFrame:
    """Select both sides' `columns`, swapped as needed so side a has the lower `order_by` value, then `extra_exprs`."""
    return pairs.selectExpr(
        *(
            f"IF({order_by}_a < {order_by}_b, {column}_a, {column}_b) AS {column}_a"
            for column in columns
        ),
        *(
            f"IF({order_by}_a < {order_by}_b, {column}_b, {column}_a) AS {column}_b"
            for column in columns
        ),
        *extra_exprs,
    )


def _join_tiles(left: DataFrame, right: DataFrame, condition: str) -> DataFrame:
    join_condition = F.expr(f"tile_a = tile_b AND block_a = block_b AND ({condition})")
    joined = add_column_suffix(left, "_a").join(
        add_column_suffix(right, "_b").hint("merge"), join_condition
    )
    return joined.drop("tile_a", "tile_b", "block_a", "block_b")
