"""Sign sketches for estimating the angle between two vectors, with one bit per random hyperplane (Charikar, 2002)."""

import itertools
import math

import numpy as np

SKETCH_BITS = 256


def compute_sign_sketches(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Return one row of packed bits per vector, indicating which side of each hyperplane it is on."""
    planes = np.random.default_rng([seed, vectors.shape[1]]).normal(
        size=(vectors.shape[1], SKETCH_BITS)
    )
    return np.packbits(vectors @ planes > 0, axis=1)


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between the sketches in `left` and `right`."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_block, right_block in zip(
        left.view(np.uint64).T, right.view(np.uint64).T, strict=True
    ):
        distances += np.bitwise_count(left_block[:, None] ^ right_block)
    return distances


def sketch_radius(cosine: float, miss_rate: float) -> int:
    """Return the smallest Hamming radius that misses a pair of similarity `cosine` with probability <= `miss_rate`.

    Each hyperplane separates the pair with probability angle / pi, so the distance follows a binomial distribution.
    """
    p_mismatch = math.acos(cosine) / math.pi
    distances = range(SKETCH_BITS, -1, -1)
    pmf = (
        math.comb(SKETCH_BITS, n)
        * p_mismatch**n
        * (1 - p_mismatch) ** (SKETCH_BITS - n)
        for n in distances
    )
    return next(
        n
        for n, tail_prob in zip(distances, itertools.accumulate(pmf))
        if tail_prob > miss_rate
    )
