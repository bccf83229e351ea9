"""Find candidate shingle matches between documents and a very large set of items, using only built-in Spark functions.

Item shingles are inserted into a blocked Bloom filter with a fixed size, so it can always be broadcast. All bits of a
shingle are in one 64-bit cell (Putze, Sanders and Singler, 2007), so a membership test takes one lookup. There are no
false negatives. False positives increase as the filter fills up, which costs time but does not affect final results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsift.operators.frames import aggregate_by

SIEVE_CELLS = 1 << 20
BITS_PER_SHINGLE = 5


def find_shared_shingle_positions(
    docs: DataFrame, keys: Sequence[str], items: DataFrame, width: int
) -> DataFrame:
    """Return the document `keys` and zero-based word offset (`place`) of each shingle that may occur in an item.

    Both inputs need a `words` array. A shingle is `width` consecutive words, or the whole item if it is shorter.
    `docs` is scanned once and not shuffled.
    """
    items_with_width = items.selectExpr(
        "words", f"least(size(words), {width}) AS width"
    )
    widths = sorted(
        row.width for row in items_with_width.select("width").distinct().collect()
    ) or [width]
    cell_expr = f"pmod(shingle, {SIEVE_CELLS}) AS cell"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(shingle, {58 - 6 * i}) & 63))"
        for i in range(BITS_PER_SHINGLE)
    )

    item_positions = items_with_width.selectExpr(
        "*", "explode(sequence(0, size(words) - width)) AS place"
    )
    bloom_filter = aggregate_by(
        item_positions.selectExpr(f"{_shingle_hash(width)} AS shingle"),
        [cell_expr],
        f"bit_or({bitmask}) AS taken",
    )
    doc_positions = docs.selectExpr(
        *keys, "words", "explode(sequence(0, size(words))) AS place"
    )
    hashes = ", ".join(map(_shingle_hash, widths))
    doc_shingles = doc_positions.selectExpr(
        *keys, "place", f"explode(array({hashes})) AS shingle"
    ).selectExpr("*", cell_expr)
    return (
        doc_shingles.join(F.broadcast(bloom_filter), "cell")
        .filter(f"({bitmask}) & ~taken = 0")
        .select(*keys, "place")
    )


def _shingle_hash(width: int) -> str:
    """Return SQL that hashes `width` words starting at `place`. Out-of-range words are null and don't affect the hash."""
    return f"xxhash64({', '.join(f'get(words, place + {offset})' for offset in range(width))})"
