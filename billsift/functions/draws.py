"""Deterministic, hash-based random sampling.

`rand(seed)` depends on how rows are partitioned and changes when a task is retried. A hash of the seed, a salt
and the row's key does not, and different salts give independent draws.
"""

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from billsift.functions.text import literal

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIRST_TICKET, LAST_TICKET = -(2**63), 2**63 - 1
# The five primes of the XXH64 specification.
_XXHASH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


class PairSampler(NamedTuple):
    """Selects the pairs whose hash (the `ticket` of both ids, lower id first) falls within a range.

    `lowest` and `highest` are per-row expressions. A pair's range is the smallest one covering both rows' ranges.
    """

    seed: int
    purpose: str
    lowest: str = f"{FIRST_TICKET}L"
    highest: str = f"{LAST_TICKET}L"


def ticket(seed: int, salt: str, *keys: str) -> str:
    """Hash the seed, salt and row keys to a uniformly distributed bigint."""
    return f"xxhash64({seed:d}L, {literal(salt)}, {', '.join(keys)})"


def hash_to_fraction(seed: int, salt: str, *keys: str) -> str:
    """Map the row's `ticket` hash to a double in (0, 1]."""
    return f"((shiftright({ticket(seed, salt, *keys)}, 11) + {2**52 + 1}L) / {2**53}D)"


def draw(n_choices: int | str, seed: int, salt: str, *keys: str) -> str:
    """Draw a uniformly distributed bigint from 0 to `n_choices` - 1."""
    return f"pmod({ticket(seed, salt, *keys)}, {n_choices})"


def fraction_to_hash_threshold(fraction: float) -> int:
    """Return the threshold below which the given `fraction` of all hash values falls."""
    return min(max(FIRST_TICKET + round(fraction * 2**64), FIRST_TICKET), LAST_TICKET)


def extend_hashes(hashes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Extend each `ticket` hash with one more bigint key. Spark hashes each key using the running hash as the seed."""
    return _finalize_hash(_prepare_seed(hashes) ^ _prepare_input(keys))


def iter_pair_hash_bands(
    hashes_a: np.ndarray,
    ids_a: np.ndarray,
    hashes_b: np.ndarray,
    ids_b: np.ndarray,
    bands: Iterable[slice],
) -> Iterator[np.ndarray]:
    """Yield the pair hashes (lower id first) of each band of `ids_a` against all of `ids_b`. Both must be sorted."""
    seeds_a = _prepare_seed(hashes_a)
    inputs_a = _prepare_input(ids_a)
    seeds_b = _prepare_seed(hashes_b)
    inputs_b = _prepare_input(ids_b)
    n_lower = ids_b.searchsorted(ids_a)
    for rows in bands:
        first, last = n_lower[rows][[0, -1]]
        mixed = np.empty((len(ids_a[rows]), len(ids_b)), np.uint64)
        np.bitwise_xor(inputs_a[rows, None], seeds_b[:first], out=mixed[:, :first])
        np.bitwise_xor(seeds_a[rows, None], inputs_b[first:], out=mixed[:, first:])
        b_is_lower = ids_a[rows, None] > ids_b[first:last]
        np.bitwise_xor(
            inputs_a[rows, None],
            seeds_b[first:last],
            out=mixed[:, first:last],
            where=b_is_lower,
        )
        yield _finalize_hash(mixed)


def _prepare_seed(hashes: np.ndarray) -> np.ndarray:
    # XXH64 rotates the XOR of seed and input. Rotating each one up front avoids a rotation per pair.
    return _rotate_left(hashes.view(np.uint64) + (_XXHASH64_PRIMES[4] + 8), 27)


def _prepare_input(keys: np.ndarray) -> np.ndarray:
    return _rotate_left(
        _rotate_left(keys.view(np.uint64) * _XXHASH64_PRIMES[1], 31)
        * _XXHASH64_PRIMES[0],
        27,
    )


def _finalize_hash(values: np.ndarray) -> np.ndarray:
    """Apply the final XXH64 mixing and avalanche steps in place."""
    values *= _XXHASH64_PRIMES[0]
    values += _XXHASH64_PRIMES[3]
    values ^= values >> 33
    values *= _XXHASH64_PRIMES[1]
    values ^= values >> 29
    values *= _XXHASH64_PRIMES[2]
    values ^= values >> 32
    return values.view(np.int64)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    wrapped = values >> (64 - bits)
    values <<= bits
    values |= wrapped
    return values
