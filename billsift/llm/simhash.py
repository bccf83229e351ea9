"""Compute SimHash fingerprints of word windows and their multi-index keys, using only built-in Spark functions.

Each fingerprint bit is a majority vote over that bit in the window's word hashes (Charikar, 2002).
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame

from billsift.functions.text import select_with_barrier

N_BLOCKS = 4
BLOCK_BITS = 16
# Split the generated code into a new method after this many words, because the JVM does not compile very long methods.
WORDS_PER_METHOD = 16
# Words with at most this many characters are assumed to be frequent.
SHORT_WORD_LENGTH = 3


def hash_words(words: str) -> str:
    """Return a SQL expression that hashes each word, combining short words with the next word.

    Otherwise, repeated short words would dominate most bits of any window. Length is used as a proxy for frequency, so
    a fingerprint does not depend on any other document or item.
    """
    next_word = (
        f"if(length(word) <= {SHORT_WORD_LENGTH}, get({words}, place + 1), NULL)"
    )
    return f"transform({words}, (word, place) -> xxhash64(word, {next_word}))"


def with_window_fingerprints(
    window_starts: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Add `size` and `fingerprint` for each of the odd `sizes` whose window at `start` fits within `hashes`.

    A window's 64 counters are bit-sliced: bit b of `digit_d` is binary digit d of the count for bit b. Adding two more
    words then updates all 64 counters in one addition, and each size is computed incrementally from the previous one.
    """
    retained_cols, digits = window_starts.columns, ["digit_0"]
    df = window_starts.selectExpr(*retained_cols, f"{_hash_at(0)} AS digit_0")
    for size in range(1, max(sizes) + 1, 2):
        if size > 1:
            sums = _add_to_bit_counters(digits, _hash_at(size - 2), _hash_at(size - 1))[
                : size.bit_length()
            ]
            digits = [f"digit_{i}" for i in range(len(sums))]
            df = df.selectExpr(
                *retained_cols,
                *(f"{expr} AS {name}" for expr, name in zip(sums, digits, strict=True)),
            )
        if size in sizes:
            df = df.selectExpr(
                "*", f"{_bits_above_threshold(digits, size // 2)} AS fingerprint_{size}"
            )
            retained_cols = [*retained_cols, f"fingerprint_{size}"]
        if size % WORDS_PER_METHOD == WORDS_PER_METHOD - 1:
            df = df.selectExpr(select_with_barrier("*"))
    size_structs = ", ".join(
        f"struct({size} AS size, fingerprint_{size} AS fingerprint)" for size in sizes
    )
    return df.selectExpr(
        *window_starts.columns, f"inline(array({size_structs}))"
    ).filter("start + size <= size(hashes)")


def with_block_keys(windows: DataFrame) -> DataFrame:
    """Return one row per fingerprint block, with a `key` encoding the window size, block index and block bits."""
    keys = (
        f"shiftleft(bigint(size * {N_BLOCKS} + {block}), {BLOCK_BITS})"
        f" | shiftrightunsigned(fingerprint, {block * BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1}"
        for block in range(N_BLOCKS)
    )
    return windows.selectExpr("*", f"explode(array({', '.join(keys)})) AS key")


def with_probe_keys(windows: DataFrame, radius: int) -> DataFrame:
    """Return one row per key to probe for fingerprints within `radius` bits (Norouzi, Punjani and Fleet, 2012).

    Any such fingerprint has a block that differs by at most `radius` // `N_BLOCKS` bits, so no match is missed.
    """
    flip_masks = (
        sum(1 << bit for bit in bits)
        for n_bits in range(radius // N_BLOCKS + 1)
        for bits in itertools.combinations(range(BLOCK_BITS), n_bits)
    )
    probe_keys = ", ".join(f"key ^ {mask}" for mask in flip_masks)
    return with_block_keys(windows).selectExpr(
        *windows.columns, f"explode(array({probe_keys})) AS key"
    )


def _hash_at(offset: int) -> str:
    return f"coalesce(get(hashes, start + {offset}), 0L)"


def _add_to_bit_counters(digits: Sequence[str], hash_a: str, hash_b: str) -> list[str]:
    """Return SQL for the counter digits after adding two hashes, using a full adder followed by ripple carry."""
    hash_xor = f"({hash_a} ^ {hash_b})"
    sums = [f"{digits[0]} ^ {hash_xor}"]
    carry = f"({hash_a} & {hash_b} | {digits[0]} & {hash_xor})"
    for digit in digits[1:]:
        sums.append(f"{digit} ^ {carry}")
        carry = f"({digit} & {carry})"
    return [*sums, carry]


def _bits_above_threshold(digits: Sequence[str], threshold: int) -> str:
    """Return a SQL expression for the mask of bits whose count exceeds `threshold`."""
    mask = "0L"
    for i, digit in enumerate(digits):
        mask = f"({digit} {'&' if threshold >> i & 1 else '|'} {mask})"
    return mask
