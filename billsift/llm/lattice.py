"""Locality-sensitive hashing of unit vectors using the E8 lattice (Conway and Sloane, 1982; Jegou et al., 2008)."""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

# Standard deviation, in lattice units, of a projected coordinate's difference between two vectors at the threshold.
PROJECTION_SCALE = 0.14
MAX_LATTICES = 7
# Cost of shuffling a row to a cell, measured in within-cell comparisons.
COMPARISONS_PER_ROW = 1000
SIMULATION_PAIRS = 4000
NO_CELL = np.iinfo(np.int64).max


def _build_e8_roots() -> np.ndarray:
    """Return the 240 root vectors of E8, the nearest neighbours of the origin."""
    integer_roots = [
        point
        for point in itertools.product((-1, 0, 1), repeat=8)
        if point.count(0) == 6
    ]
    half_integer_roots = [
        point
        for point in itertools.product((-0.5, 0.5), repeat=8)
        if sum(point) % 2 == 0
    ]
    return np.array(integer_roots + half_integer_roots)


E8_ROOTS = _build_e8_roots()


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each 8-dimensional row: all integers or all half-integers, with an even sum."""
    integers = _nearest_d8(points)
    half_integers = _nearest_d8(points - 0.5) + 0.5
    integer_is_nearer = ((points - integers) ** 2).sum(axis=1) <= (
        (points - half_integers) ** 2
    ).sum(axis=1)
    return np.where(integer_is_nearer[:, None], integers, half_integers)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Round each row. If its sum is odd, round the coordinate with the largest rounding error the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_dims = np.abs(points - rounded)[odd_rows].argmax(axis=1)
    rounded[odd_rows, max_error_dims] += np.where(
        points[odd_rows, max_error_dims] > rounded[odd_rows, max_error_dims], 1, -1
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """LSH with `n_tables` tables. A cell is one lattice point in each of `n_lattices` random 8-dimensional projections."""

    scale: float
    n_lattices: int
    n_probes: int
    n_tables: int
    seed: int

    def cells(self, unit_vectors: np.ndarray, table_index: int) -> np.ndarray:
        """Return a row of 64-bit cell ids per vector: its home cell, then the `n_probes` nearest neighbouring cells."""
        rng = np.random.default_rng([self.seed, table_index, unit_vectors.shape[1]])
        projection = rng.normal(
            0, self.scale, (unit_vectors.shape[1], self.n_lattices * 8)
        )
        points = (
            unit_vectors @ projection + rng.uniform(0, 2, self.n_lattices * 8)
        ).reshape(-1, 8)
        nearest = nearest_e8(points)

        # Cell ids are linear in the coordinates, so a neighbour's id is the home id plus a fixed offset per root vector.
        bias, coefficients = np.split(
            rng.integers(-(2**63), 2**63, 1 + self.n_lattices * 8), [1]
        )
        home_cells = (
            bias
            + (2 * nearest).astype(np.int64).reshape(len(unit_vectors), -1)
            @ coefficients
        )
        offsets = (
            coefficients.reshape(-1, 8) @ (2 * E8_ROOTS.T).astype(np.int64)
        ).ravel()
        probe_scores = ((points - nearest) @ E8_ROOTS.T).reshape(len(unit_vectors), -1)
        probe_indices = np.argpartition(-probe_scores, self.n_probes, axis=1)[
            :, : self.n_probes
        ]
        return np.column_stack(
            [home_cells, home_cells[:, None] + offsets[probe_indices]]
        )


def lowest_shared_cells(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Given the `cells` of paired vectors, return each pair's lowest shared cell id, or `NO_CELL` if there is none."""
    lowest = np.full(len(left), NO_CELL)
    for left_cells, right_cells in itertools.product(left.T, right.T):
        np.minimum(lowest, left_cells, out=lowest, where=left_cells == right_cells)
    return lowest


def tune_lattice_hash(
    n_vectors: int,
    threshold: float,
    recall: float,
    n_probes: int,
    seed: int,
    background_cosines: Sequence[float] = (0,),
) -> LatticeHash:
    """Return the cheapest configuration in which a pair exactly at `threshold` collides with probability `recall`.

    Collision probability depends only on cosine similarity, so it is estimated from random pairs. Finer cells need
    more tables, which pays off when there are many vectors or unrelated pairs have high `background_cosines`.
    """
    rng = np.random.default_rng(seed)
    base, orthogonal = np.linalg.qr(
        rng.normal(size=(SIMULATION_PAIRS, 128, 2))
    ).Q.transpose(2, 0, 1)

    def simulate_cells(config: LatticeHash, cosine: float) -> np.ndarray:
        rotated = cosine * base + math.sqrt(max(1 - cosine**2, 0)) * orthogonal
        return np.concatenate(
            [config.cells(chunk, 0) for chunk in np.array_split(rotated, 4)]
        )

    coarsest = LatticeHash(
        PROJECTION_SCALE / math.sqrt(2 - 2 * threshold), 1, n_probes, 1, seed
    )
    home_cells = simulate_cells(coarsest, 1)[:, 0]
    false_positive_rates = np.array(
        [
            np.mean(simulate_cells(coarsest, cosine)[:, 0] == home_cells)
            for cosine in background_cosines
        ]
    )
    false_positive_rates = false_positive_rates.clip(1 / SIMULATION_PAIRS)

    configs = []
    for n_lattices in range(1, MAX_LATTICES + 1):
        config = replace(coarsest, n_lattices=n_lattices)
        n_collisions = (
            lowest_shared_cells(
                simulate_cells(config, 1), simulate_cells(config, threshold)
            )
            != NO_CELL
        ).sum()
        n_tables = math.ceil(
            math.log(1 - recall)
            / math.log(1 - (n_collisions + 1) / (SIMULATION_PAIRS + 2))
        )
        configs.append(replace(config, n_tables=n_tables))

    def estimate_cost(config: LatticeHash) -> float:
        rows_per_cell = (
            n_vectors
            * (1 + n_probes)
            * np.mean(false_positive_rates**config.n_lattices)
        )
        return config.n_tables * (COMPARISONS_PER_ROW + rows_per_cell)

    return min(configs, key=estimate_cost)
