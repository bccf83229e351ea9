"""Executor-side scoring of `Blocks.tiles`: a vectorized version of the per-pair signals in `functions.signals`.

Pairs in small tiles are enumerated and compared in batches. A large tile is compared as a grid (the cross product of
two slices), which avoids materializing the pairs and preprocesses each text only once. When only counts are needed,
pairs with identical signals are aggregated into one row, called a pool. When every pair is needed, pairs with
identical signals share a row until Spark explodes it.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise, product, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from billsift.functions.draws import (
    FIRST_TICKET,
    LAST_TICKET,
    iter_pair_hash_bands,
    extend_hashes,
)
from billsift.functions.similarity import (
    PAIRS_PER_BATCH,
    TextBatch,
    WordSetBatch,
    ranges,
)
from billsift.schemas import SIGNALS

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Grids below the minimum are not worth the setup cost. A maximum-size grid uses tens of megabytes.
MIN_GRID_SIDE = 128
MAX_GRID_SIDE = 1280
# Arrays with wide dtypes are computed one band of rows at a time so they fit in the CPU cache.
PAIRS_PER_BAND = 24_000
# Aggregate with one counter per key up to this many possible keys per grid. Above that, sort the pairs instead.
MAX_COUNTERS = 16_384
# Compare names pair by pair when less than this fraction of a grid's pairs is selected.
SPARSE_DENSITY_THRESHOLD = 0.02
# A grid has high name cardinality when its distinct name pairs exceed this fraction of all its pairs.
DISTINCT_NAMES_RATIO = 0.1
# Each task buffers about this many pools (tens of megabytes) to merge those with identical signals.
MAX_WAITING_POOLS = 600_000
# Spark unpacks all pairs in a row before emitting the first, so keep each row small enough to fit in the cache.
MAX_PAIRS_PER_ROW = 512

# Pair statuses: excluded from the sample, pooled above or below the cutoff, or emitted individually.
DROPPED, ABOVE, SINGLE, BELOW = range(4)
POOL_COLUMNS = {"n_pairs": "bigint", "is_below": "boolean"}

IndexPairs = tuple[np.ndarray, np.ndarray]


class Digit(NamedTuple):
    """A composite key component: one integer in [`low`, `high`] per grid pair, computed lazily per slice by `of`."""

    of: Callable[[slice], np.ndarray]
    low: int
    high: int

    @classmethod
    def given(cls, values: np.ndarray) -> "Digit":
        return cls(values.__getitem__, values.min(), values.max())


class TileMembers:
    """The flattened members of a batch of tiles, addressed by index."""

    def __init__(self, tiles: pa.RecordBatch):
        self.fields = pa.RecordBatch.from_struct_array(tiles["members"].flatten())
        sizes = tiles["members"].value_lengths().to_numpy()
        stops = sizes.cumsum()
        bounds = np.stack(
            [stops - sizes, stops - sizes + tiles["n_first"].to_numpy(), stops]
        )
        # Split a large self-join into the cross product of its halves plus a self-join of each half.
        while (
            is_large := (bounds[1] == bounds[2])
            & (bounds[2] - bounds[0] >= 2 * MIN_GRID_SIDE)
        ).any():
            start, _, stop = bounds[:, is_large]
            mid = (start + stop) // 2
            bounds = np.hstack(
                [
                    bounds[:, ~is_large],
                    [start, mid, stop],
                    [start, mid, mid],
                    [mid, stop, stop],
                ]
            )
        is_grid = np.diff(bounds, axis=0).prod(axis=0) >= MIN_GRID_SIDE**2
        self._large = bounds[:, is_grid]
        self._small = bounds[:, ~is_grid]
        self.copies = (
            self.fields["copies"].to_numpy()
            if "copies" in self.fields.column_names
            else None
        )
        self.has_draw = "draw" in self.fields.column_names
        if self.has_draw:
            self.ids, self.tickets, self.lowest, self.highest = map(
                np.asarray, self.fields["draw"].flatten()
            )

    def loose_pairs(self) -> Iterator[IndexPairs]:
        """Yield the member indices of pairs not covered by a grid, applying sampling if enabled."""
        start, mid, stop = self._small
        indices = ranges(start, stop - start)
        for left, right in _iter_pair_indices(stop - start, mid - start):
            yield (
                self._drawn(indices[left], indices[right])
                if self.has_draw
                else (indices[left], indices[right])
            )

    def grids(self) -> Iterator["Grid"]:
        for start, mid, stop in self._large.T:
            for sides in product(self._groups(start, mid), self._groups(mid, stop)):
                # NumPy vectorizes along rows, so use the longer side for the columns.
                left, right = sorted(sides, key=len)
                for rows in np.array_split(left, math.ceil(len(left) / MAX_GRID_SIDE)):
                    for columns in np.array_split(
                        right, math.ceil(len(rows) * len(right) / MAX_GRID_SIDE**2)
                    ):
                        yield Grid(self, rows, columns)

    def sides(
        self, field_names: Sequence[str], left: np.ndarray, right: np.ndarray
    ) -> dict[str, pa.Array]:
        sides = (("_a", left), ("_b", right))
        return {
            name + suffix: self.fields[name].take(indices)
            for suffix, indices in sides
            for name in field_names
        }

    def n_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            np.ones(len(left), np.int64)
            if self.copies is None
            else self.copies[left] * self.copies[right]
        )

    def unpooled(self, left: np.ndarray, right: np.ndarray) -> dict[str, pa.Array]:
        """Build the `POOL_COLUMNS` for pairs emitted as individual rows."""
        return {
            "n_pairs": pa.array(self.n_pairs(left, right)),
            "is_below": pa.nulls(len(left), pa.bool_()),
        }

    def pooled(
        self, field_names: Sequence[str], n_pairs: np.ndarray, is_below: np.ndarray
    ) -> dict[str, pa.Array]:
        """Build the all-null `sides` columns and the `POOL_COLUMNS` for pooled rows."""
        nulls = pa.nulls(len(n_pairs), pa.int64())
        return self.sides(field_names, nulls, nulls) | {
            "n_pairs": pa.array(n_pairs),
            "is_below": pa.array(is_below),
        }

    def _groups(self, start: int, stop: int) -> list[np.ndarray]:
        return self._by_kind(
            start + np.argsort(self.ids[start:stop])
            if self.has_draw
            else np.arange(start, stop)
        )

    def _by_kind(self, indices: np.ndarray) -> list[np.ndarray]:
        """Partition `indices` into groups that get separate grids, preserving order within each group."""
        return [indices]

    def _drawn(self, left: np.ndarray, right: np.ndarray) -> IndexPairs:
        lower = np.where(self.ids[left] < self.ids[right], left, right)
        hashes = extend_hashes(self.tickets[lower], self.ids[left + right - lower])
        meets_lower_bound = hashes >= np.minimum(self.lowest[left], self.lowest[right])
        sampled = np.flatnonzero(
            meets_lower_bound
            & (hashes <= np.maximum(self.highest[left], self.highest[right]))
        )
        return left[sampled], right[sampled]


class Invoices(TileMembers):
    """Tile members with the invoice fields used for matching."""

    def __init__(self, tiles: pa.RecordBatch, decay_days: int):
        super().__init__(tiles)
        self.decay_days = decay_days
        self.numbers, self.names = TextBatch(self.fields["number"]), WordSetBatch(
            self.fields["words"]
        )
        self.amounts = pc.dictionary_encode(
            self.fields["amount"], null_encoding="encode"
        ).indices.to_numpy()
        self.days = self.fields["day"].cast(pa.float64()).to_numpy(zero_copy_only=False)

    def amount_sim(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (self.amounts[left] == self.amounts[right]).astype(float)

    def date_sim(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.fmax(1 - abs(self.days[left] - self.days[right]) / self.decay_days, 0)

    def signals(
        self, left: np.ndarray, right: np.ndarray, *text_sims: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return all four signals for each pair, given precomputed `id_sim` and `name_sim`."""
        return dict(
            zip(
                SIGNALS,
                [*text_sims, self.amount_sim(left, right), self.date_sim(left, right)],
                strict=True,
            )
        )

    def may_reach(
        self,
        floor: float,
        weights: Sequence[float],
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        id_weight, name_weight, amount_weight, date_weight = weights
        bound = (
            id_weight
            * self.numbers.ceiling(self.fields["tally"].to_numpy(), left, right)
            + name_weight
        )
        return (
            bound
            + amount_weight * self.amount_sim(left, right)
            + date_weight * self.date_sim(left, right)
            >= floor
        )

    def belong(
        self,
        regions: Sequence[tuple[bool, int | None]],
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        is_guest, region_ids = self._cells
        same_amount = self.amounts[left] == self.amounts[right]
        gap = abs(self.days[left] - self.days[right])
        matches = [
            (same_amount == expected) & (max_gap is None or gap <= max_gap)
            for expected, max_gap in regions
        ]
        return (np.select(matches, range(len(matches)), -1) == region_ids[left]) & ~(
            is_guest[left] & is_guest[right]
        )

    def _by_kind(self, indices: np.ndarray) -> list[np.ndarray]:
        """Split out large groups with the same name and number length, since their pairs have few distinct signals."""
        keys = self.names.codes[indices] << 32 | self.numbers.sizes[indices]
        _, keys, counts = np.unique(keys, return_inverse=True, return_counts=True)
        keys[counts[keys] < 2 * MIN_GRID_SIDE] = -1
        return [indices[keys == key] for key in np.unique(keys)]

    @cached_property
    def _cells(self) -> tuple[np.ndarray, np.ndarray]:
        return (
            self.fields["guest"].to_numpy(zero_copy_only=False),
            self.fields["region"].to_numpy(),
        )


class Grid:
    """The cross product of the members indexed by `left` (rows) and `right` (columns)."""

    def __init__(self, members: TileMembers, left: np.ndarray, right: np.ndarray):
        self._members = members
        self.left = left
        self.right = right
        self.shape = len(left), len(right)

    @property
    def has_many_names(self) -> bool:
        """Whether comparing all distinct names costs more than pruning pairs first."""
        n_left, n_right = (
            len(np.unique(self._members.names.codes[side]))
            for side in (self.left, self.right)
        )
        return n_left * n_right > DISTINCT_NAMES_RATIO * math.prod(self.shape)

    def drawn(self) -> np.ndarray:
        """Return a mask of the sampled pairs, or all true if sampling is disabled."""
        mask = np.ones(self.shape, bool)
        if self._members.has_draw:
            for rows, _, is_sampled in self._tickets():
                mask[rows] = is_sampled
        return mask

    def may_reach(self, floor: float, weights: Sequence[float]) -> np.ndarray:
        """Return a mask of the pairs that would reach `floor` if their names matched, within float32 tolerance."""
        scale = max(sum(weights), floor)
        id_weight, name_weight, amount_weight, date_weight = np.float32(
            np.divide(weights, scale)
        )
        sizes, same_amount, (gaps, gap_cap) = (
            self._members.numbers.sizes,
            self._same_amount,
            self._gaps,
        )
        sizes_a = np.float32(np.maximum(sizes[self.left, None], 1))
        sizes_b = np.float32(sizes[self.right])
        daily_decay = date_weight / np.float32(self._members.decay_days)
        threshold = floor / scale - name_weight - 1e-5
        is_candidate = np.empty(self.shape, bool)
        for rows in self._bands():
            partial_score = self._common[rows] * (2 * id_weight)
            partial_score /= sizes_a[rows] + sizes_b
            partial_score += same_amount(rows) * amount_weight
            gap = gaps(rows)
            partial_score += (date_weight - gap * daily_decay) * (gap < gap_cap)
            is_candidate[rows] = partial_score >= np.float32(threshold)
        return is_candidate

    def pairs(
        self, mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the member indices and flat grid index of each pair in `mask`, in batches of rows."""
        n_rows, n_columns = self.shape
        rows_per_batch = max(
            n_rows * PAIRS_PER_BATCH // max(np.count_nonzero(mask), 1), 1
        )
        for start in range(0, n_rows, rows_per_batch):
            cells = (
                np.flatnonzero(mask[start : start + rows_per_batch]) + start * n_columns
            )
            if len(cells):
                rows = cells // n_columns
                yield self.left[rows], self.right[cells - rows * n_columns], cells

    def compared(self, mask: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the member indices, `id_sim` and `name_sim` of each pair in `mask`."""
        sizes = self._members.numbers.sizes
        is_sparse = _is_sparse(mask)
        for left, right, cells in self.pairs(mask):
            id_sim = (
                2.0
                * self._common.take(cells)
                / np.maximum(sizes[left] + sizes[right], 1)
            )
            if is_sparse:
                yield left, right, id_sim, self._members.names.similarity(left, right)
            else:
                name_sims, codes = self._names
                yield left, right, id_sim, name_sims.take(codes.take(cells))

    def fates(self, cutoff: tuple[int, int] | None) -> np.ndarray:
        """Return the status of each pair.

        Given a `cutoff`, a sampled pair is `SINGLE` if its hash is in that range, its members are `partners`, or
        either id is null.
        """
        if cutoff is None:
            return self.drawn().view(np.uint8)
        fields = self._members.fields
        statuses = np.empty(self.shape, np.uint8)
        for rows, hashes, is_sampled in self._tickets():
            statuses[rows] = (
                np.uint8(ABOVE) + (hashes <= cutoff[1]) + (hashes < cutoff[0])
            ) * is_sampled
        for view, side, other_side in (
            (statuses, self.left, self.right),
            (statuses.T, self.right, self.left),
        ):
            partners, ids = fields["partners"].take(side), self._members.ids[other_side]
            starts, stops = (
                ids.searchsorted(np.asarray(partners.flatten()), edge)
                for edge in ("left", "right")
            )
            cells = np.repeat(
                partners.value_parent_indices().to_numpy(), stops - starts
            ), ranges(starts, stops - starts)
            for selector in (cells, np.asarray(fields["id"].take(side).is_null())):
                view[selector] = np.where(view[selector] == DROPPED, DROPPED, SINGLE)
        return statuses

    def pool(self, statuses: np.ndarray | None, *digits: Digit) -> list[np.ndarray]:
        """Group `ABOVE` and `BELOW` pairs by status and `digits`, returning each count, `BELOW` flag and digits.

        If `statuses` is None, all pairs are treated as `ABOVE`.
        """
        copies = self._members.copies
        encoder = CompositeKeyEncoder(
            [Digit.given(np.uint8([ABOVE]) if statuses is None else statuses), *digits]
        )
        band_keys = (encoder.of(self, rows) for rows in self._bands(PAIRS_PER_BATCH))
        if encoder.n_possible <= MAX_COUNTERS and copies is None:
            counts = sum(
                np.bincount(keys, minlength=encoder.n_possible) for keys in band_keys
            )
            unique_keys = np.flatnonzero(counts)
            n_pairs = counts[counts > 0]
        else:
            weights = (
                None
                if copies is None
                else np.outer(copies[self.left], copies[self.right]).ravel()
            )
            unique_keys, n_pairs = _count_by_sorting(
                np.concatenate([*band_keys]), weights
            )
        status, *digits = encoder.digits(unique_keys)
        return _filter_columns(
            (status == ABOVE) | (status == BELOW), [n_pairs, status == BELOW, *digits]
        )

    def pool_by_signals(
        self, statuses: np.ndarray | None
    ) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Aggregate pairs with identical signals and return each pool's signals, pair count and `BELOW` flag."""
        n_pairs, is_below, *digits = self.pool(statuses, *self._digits())
        return self._signals(*digits), n_pairs, is_below

    def runs(self) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray, IndexPairs]]:
        """Group sampled pairs into runs with identical signals, yielding signals, run offsets and member indices."""
        encoder = CompositeKeyEncoder(self._digits())
        is_sampled = self.drawn()
        n_columns = self.shape[1]
        for rows in self._bands(
            2
            * PAIRS_PER_BATCH
            * is_sampled.size
            // max(np.count_nonzero(is_sampled), 1)
        ):
            keys = encoder.of(self, rows)
            cells, starts = _group_into_runs(
                np.flatnonzero(is_sampled[rows]), keys, encoder.n_possible
            )
            row = cells // n_columns
            members = self.left[rows].take(row), self.right.take(
                cells - row * n_columns
            )
            yield self._signals(*encoder.digits(keys[cells[starts]])), starts, members

    def _digits(self) -> list[Digit]:
        """Return the small integer key components from which `_signals` derives each pair's signals."""
        sizes, (name_sims, codes), (gaps, gap_cap) = (
            self._members.numbers.sizes,
            self._names,
            self._gaps,
        )
        dtype = np.min_scalar_type(sizes[self.left].max() + sizes[self.right].max())
        sizes_a = sizes[self.left, None].astype(dtype)
        sizes_b = sizes[self.right].astype(dtype)
        return [
            Digit(codes.__getitem__, 0, len(name_sims) - 1),
            Digit(
                lambda rows: sizes_a[rows] + sizes_b,
                sizes_a.min() + sizes_b.min(),
                sizes_a.max() + sizes_b.max(),
            ),
            Digit.given(self._common),
            Digit(self._same_amount, 0, 1),
            Digit(gaps, 0, gap_cap),
        ]

    def _signals(self, *digits: np.ndarray) -> dict[str, np.ndarray]:
        name_sim_code, total_length, lcs_length, same_amount, gap = digits
        return {
            "id_sim": 2.0 * lcs_length / np.maximum(total_length, 1),
            "name_sim": self._names[0][name_sim_code],
            "amount_sim": same_amount.astype(float),
            "date_sim": np.where(
                gap < self._gaps[1], 1 - gap / self._members.decay_days, 0
            ),
        }

    def _bands(self, n_pairs: int = PAIRS_PER_BAND) -> list[slice]:
        rows_per_band = 1 + n_pairs // len(self.right)
        return [
            slice(start, start + rows_per_band)
            for start in range(0, len(self.left), rows_per_band)
        ]

    def _tickets(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each band's row slice, pair hashes and sample mask."""
        members = self._members
        left = self.left
        right = self.right
        bands = self._bands()
        checks = [
            (np.greater_equal, members.lowest, FIRST_TICKET),
            (np.less_equal, members.highest, LAST_TICKET),
        ]
        checks = [
            (op, bounds[left, None], bounds[right])
            for op, bounds, limit in checks
            if (bounds != limit).any()
        ]
        ids, member_hashes = members.ids, members.tickets
        band_hashes = iter_pair_hash_bands(
            member_hashes[left], ids[left], member_hashes[right], ids[right], bands
        )
        for rows, hashes in zip(bands, band_hashes, strict=True):
            is_sampled = np.ones(hashes.shape, bool)
            for op, bounds_a, bounds_b in checks:
                is_sampled &= op(hashes, bounds_a[rows]) | op(hashes, bounds_b)
            yield rows, hashes, is_sampled

    @cached_property
    def _common(self) -> np.ndarray:
        return self._members.numbers.lcs_grid(self.left, self.right)

    @cached_property
    def _names(self) -> tuple[np.ndarray, np.ndarray]:
        return self._members.names.similarity_grid(self.left, self.right)

    @property
    def _same_amount(self) -> Callable[[slice], np.ndarray]:
        """A function that maps a row slice to a mask of the pairs with equal amounts."""
        amounts, codes = np.unique(
            self._members.amounts[np.r_[self.left, self.right]], return_inverse=True
        )
        left, right = np.split(
            codes.astype(np.min_scalar_type(len(amounts))), [len(self.left)]
        )
        return lambda rows: left[rows, None] == right

    @cached_property
    def _gaps(self) -> tuple[Callable[[slice], np.ndarray], int]:
        """A function that maps a row slice to date gaps in days, and the cap that represents any gap scoring 0."""
        days = self._members.days[np.r_[self.left, self.right]]
        days -= np.fmin.reduce(days)
        span = int(np.fmax.reduce(days, initial=0))
        gap_cap = math.ceil(min(self._members.decay_days, span + 1))
        dtype = np.min_scalar_type(-(span + 2 * gap_cap + 1))
        left, right = np.split(days, [len(self.left)])
        left, right = np.nan_to_num(left, nan=-gap_cap), np.nan_to_num(
            right, nan=span + gap_cap
        )
        left, right, caps = (
            left.astype(dtype),
            right.astype(dtype),
            np.full(len(right), gap_cap, dtype),
        )

        def compute_gaps(rows: slice) -> np.ndarray:
            gaps = left[rows, None] - right
            return np.minimum(np.abs(gaps, out=gaps), caps, out=gaps)

        return compute_gaps, gap_cap


class CompositeKeyEncoder:
    """Encodes each combination of a grid's non-negative `digits` as a single mixed-radix integer key."""

    def __init__(self, digits: Sequence[Digit]):
        self._digits = digits
        # Constant digits take no space in the key and are never evaluated.
        self._bases = [1 if low == high else int(high) + 1 for _, low, high in digits]
        self._fixed = [int(low) if low == high else 0 for _, low, high in digits]
        self.n_possible = math.prod(self._bases)

    def of(self, grid: Grid, rows: slice) -> np.ndarray:
        shape = len(grid.left[rows]), len(grid.right)
        keys = np.zeros(shape, np.min_scalar_type(max(self.n_possible, MAX_COUNTERS)))
        for digit, base in zip(self._digits, self._bases, strict=True):
            if base > 1:
                keys *= base
                keys += digit.of(rows).astype(keys.dtype)
        return keys.ravel()

    def digits(self, keys: np.ndarray) -> list[np.ndarray]:
        digits = []
        for base, fixed in zip(self._bases[::-1], self._fixed[::-1], strict=True):
            quotient = keys // base
            digits.append((keys - quotient * base).astype(np.int64) + fixed)
            keys = quotient
        return digits[::-1]


def compare_tiles(
    batches: Iterator[pa.RecordBatch],
    decay_days: int,
    weights: Sequence[float],
    floor: float,
    carried: Sequence[str],
    regions: Sequence[tuple[bool, int | None]],
    pooled: bool = False,
    cutoff: tuple[int, int] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Return the four signals and both members' `carried` fields for each pair scoring at least `floor`.

    If `regions` is given, a pair counts only in the first region whose amount and date gap conditions it meets, and
    is skipped where both members are guests. Members with a `draw` field form only the pairs selected by that
    `PairSampler`. See `score_blocks` for the other parameters.
    """
    invoices = (Invoices(tiles, decay_days) for tiles in batches)
    scored = (
        rows
        for batch in invoices
        for rows in _compare(batch, weights, floor, carried, regions, pooled, cutoff)
    )
    if floor > 0:
        scored = (rows.filter(_weighted_sum(weights, rows) >= floor) for rows in scored)
    return _merge_pools_by_score(scored) if pooled else scored


def _compare(
    members: Invoices,
    weights: Sequence[float],
    floor: float,
    carried: Sequence[str],
    regions: Sequence[tuple[bool, int | None]],
    pooled: bool,
    cutoff: tuple[int, int] | None,
) -> Iterator[pa.RecordBatch]:
    """Score one batch of tiles for `compare_tiles`. Each output batch holds either pools or individual pairs."""

    def build_batch(
        left: np.ndarray, right: np.ndarray, id_sim: np.ndarray, name_sim: np.ndarray
    ) -> pa.RecordBatch:
        columns = members.signals(left, right, id_sim, name_sim)
        if pooled and cutoff is None:
            n_pairs = members.n_pairs(left, right)
            return pa.record_batch(
                columns | members.pooled(carried, n_pairs, np.zeros(len(left), bool))
            )
        columns |= members.sides(carried, left, right)
        return pa.record_batch(
            columns | members.unpooled(left, right) if pooled else columns
        )

    for pairs in members.loose_pairs():
        if regions:
            pairs = _filter_columns(members.belong(regions, *pairs), pairs)
        if floor > 0:
            pairs = _filter_columns(members.may_reach(floor, weights, *pairs), pairs)
        yield build_batch(
            *pairs, members.numbers.similarity(*pairs), members.names.similarity(*pairs)
        )
    for grid in members.grids():
        mask = None
        if not pooled or (floor > 0 and grid.has_many_names):
            mask = (
                grid.drawn() & grid.may_reach(floor, weights)
                if floor > 0
                else grid.drawn()
            )
        if pooled and (mask is None or not _is_sparse(mask)):
            statuses = grid.fates(cutoff) if members.has_draw else None
            signals, *pools = grid.pool_by_signals(statuses)
            yield pa.record_batch(signals | members.pooled(carried, *pools))
            if statuses is None:
                continue
            mask = statuses == SINGLE
        for pairs in grid.compared(mask):
            yield build_batch(
                *(
                    _filter_columns(members.belong(regions, *pairs[:2]), pairs)
                    if regions
                    else pairs
                )
            )


def list_tiles(
    batches: Iterator[pa.RecordBatch], decay_days: int, carried: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Score like `compare_tiles` with no floor. Each row holds the four signals and the `pairs` that share them."""

    def build_batch(
        signals: dict[str, np.ndarray], starts: np.ndarray, pairs: IndexPairs
    ) -> pa.RecordBatch:
        sides = pa.record_batch(members.sides(carried, *pairs)).to_struct_array()
        return pa.record_batch(
            signals
            | {"pairs": pa.ListArray.from_arrays(np.r_[starts, len(sides)], sides)}
        )

    for tiles in batches:
        members = Invoices(tiles, decay_days)
        for pairs in members.loose_pairs():
            signals = members.signals(
                *pairs,
                members.numbers.similarity(*pairs),
                members.names.similarity(*pairs),
            )
            yield build_batch(signals, np.arange(len(pairs[0])), pairs)
        for grid in members.grids():
            yield from starmap(build_batch, grid.runs())


def pool_tiles(
    batches: Iterator[pa.RecordBatch], carried: Sequence[str], cutoff: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    """Yield pools and individual pairs like `compare_tiles`, without computing signals."""
    for tiles in batches:
        members = TileMembers(tiles)
        for pairs in members.loose_pairs():
            yield pa.record_batch(
                members.sides(carried, *pairs) | members.unpooled(*pairs)
            )
        for grid in members.grids():
            statuses = grid.fates(cutoff)
            yield pa.record_batch(members.pooled(carried, *grid.pool(statuses)))
            for *pairs, _ in grid.pairs(statuses == SINGLE):
                yield pa.record_batch(
                    members.sides(carried, *pairs) | members.unpooled(*pairs)
                )


def _weighted_sum(weights: Sequence[float], rows: pa.RecordBatch) -> np.ndarray:
    return sum(
        weight * rows[signal].to_numpy()
        for weight, signal in zip(weights, SIGNALS, strict=True)
    )


def _merge_pools_by_score(scored: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge pools with identical signals across grids and tiles. Individual pairs pass through unchanged."""
    buffer = []
    for batch in filter(len, scored):
        if batch["is_below"].null_count:
            yield batch
            continue
        buffer.append(batch)
        if sum(map(len, buffer)) > MAX_WAITING_POOLS:
            buffer = [_aggregate_pools(buffer)]
            if len(buffer[0]) > MAX_WAITING_POOLS / 2:
                yield buffer.pop()
    if buffer:
        yield _aggregate_pools(buffer)


def _aggregate_pools(pools: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    grouped = pa.Table.from_batches(pools).group_by(
        [*SIGNALS, "is_below"], use_threads=False
    )
    sums = grouped.aggregate([("n_pairs", "sum")]).rename_columns(
        {"n_pairs_sum": "n_pairs"}
    )
    null_columns = {
        field.name: pa.nulls(len(sums), field.type) for field in pools[0].schema
    }
    return pa.record_batch(
        null_columns | {name: sums[name].combine_chunks() for name in sums.column_names}
    )


def _count_by_sorting(
    keys: np.ndarray, weights: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    if weights is not None:
        weights = weights[keys.argsort()]
    keys.sort()
    starts = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1]
    counts = (
        np.diff(starts, append=len(keys))
        if weights is None
        else np.add.reduceat(weights, starts)
    )
    return keys[starts].astype(np.int64), counts


def _group_into_runs(
    cells: np.ndarray, keys: np.ndarray, n_possible: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return `cells` (indices into `keys`) sorted into equal-key runs that each fit in a row, and the run offsets."""
    index_bits = len(keys).bit_length()
    dtype = np.uint32 if n_possible << index_bits <= 2**32 else np.uint64
    # An oversized key loses its high bits here, which can only make the runs shorter.
    packed = keys.take(cells).astype(dtype) << index_bits | cells.astype(dtype)
    packed.sort()
    cells = (packed & (2**index_bits - 1)).astype(np.intp)
    sorted_keys = keys.take(cells)
    is_start = np.empty(len(cells), bool)
    is_start[1:] = sorted_keys[1:] != sorted_keys[:-1]
    is_start[::MAX_PAIRS_PER_ROW] = True
    return cells, np.flatnonzero(is_start)


def _is_sparse(mask: np.ndarray) -> bool:
    return np.count_nonzero(mask) < SPARSE_DENSITY_THRESHOLD * mask.size


def _filter_columns(
    mask: np.ndarray, columns: Sequence[np.ndarray]
) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [values[indices] for values in columns]


def _iter_pair_indices(
    sizes: np.ndarray, n_first: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the member indices of every pair in consecutive tiles, in batches of about `PAIRS_PER_BATCH`."""
    indices = np.arange(sizes.sum())
    tile_end = np.repeat(sizes.cumsum(), sizes)
    second_start = tile_end - np.repeat(sizes - n_first, sizes)
    cross_start = np.where(indices < second_start, second_start, tile_end)
    n_partners = tile_end - np.where(second_start == tile_end, indices + 1, cross_start)
    split_points = np.flatnonzero(np.diff(n_partners.cumsum() // PAIRS_PER_BATCH)) + 1
    for start, stop in pairwise([0, *split_points, len(indices)]):
        counts = n_partners[start:stop]
        partners = np.arange(counts.sum()) + np.repeat(
            tile_end[start:stop] - counts.cumsum(), counts
        )
        yield np.repeat(indices[start:stop], counts), partners
