"""Build prefix-filter posting lists such that similar shingle sets are guaranteed to share a list.

With shingles ordered rarest first, two similar sets share at least two shingles in their short prefixes. Small sets
generate candidates by enumerating the two-shingle subsets of the prefix. Large sets would have too many subsets, so
they scan single-shingle posting lists and count overlaps. The size boundary is chosen to minimize estimated cost.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from billsift.llm.batches import map_batches, split_batches
from billsift.llm.shingles import parity_sketch, set_digest, shingle_sets
from billsift.operators.frames import prepare_skew_join_lookup, aggregate_by

SUBSET_SIZE = 2
# Number of one-byte buckets in the shingle frequency table sent to every task.
FREQUENCY_BUCKETS = 1 << 22
# Number of shingles a task buffers while counting repeats.
SHINGLES_PER_BATCH = 4_000_000
# Posting lists are split into slices of about this many sets.
SLICE_SETS = 512
# Shuffling one posting costs about as much as scanning this many.
SCANS_PER_ENTRY = 20
# Upper limit for the boundary search; a set of this size has thousands of subsets.
MAX_BOUNDARY = 512

PREFIX_SCHEMA = "doc_id bigint, size int, digest binary, sketch array<bigint>, prefix array<bigint>, scan_cost double"


def compute_set_prefixes(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Summarize the shingle set of each (`doc_id`, `text`) row as a `PREFIX_SCHEMA` row."""
    extract_prefixes = partial(
        _extract_prefixes,
        levels=_frequency_levels(texts, width),
        width=width,
        percent=percent,
    )
    return map_batches(texts, extract_prefixes, PREFIX_SCHEMA)


def _frequency_levels(texts: DataFrame, width: int) -> np.ndarray:
    """Estimate, for each hash bucket, log2 of the number of sets containing the bucket's most frequent shingle.

    Every text is read, but a task only reports shingles it sees at least twice. This is accurate for frequent shingles,
    and errors affect only the cost of the join, not its result: any ordering works as long as all sets share it.
    """
    partial_counts = map_batches(
        texts.select("text"),
        partial(_count_repeated_shingles, width=width),
        "shingle bigint, n bigint",
    )
    totals = aggregate_by(partial_counts, ["shingle"], "sum(n) AS n")
    bucket_expr = f"int(shingle & {FREQUENCY_BUCKETS - 1}) AS cell"
    buckets = aggregate_by(
        totals, [bucket_expr], "tinyint(ceil(log2(max(n)))) AS level"
    ).toArrow()
    levels = np.zeros(FREQUENCY_BUCKETS, np.int8)
    levels[buckets["cell"].to_numpy()] = buckets["level"].to_numpy()
    return levels


def _count_repeated_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    def count_repeats(sets: dict[bytes, np.ndarray]) -> pa.RecordBatch:
        shingles = np.concatenate(list(sets.values()))
        shingles.sort()
        repeated, n_duplicates = np.unique(
            shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True
        )
        return pa.record_batch({"shingle": repeated, "n": n_duplicates + 1})

    buffered_sets = {}
    for batch in split_batches(batches):
        buffered_sets.update(
            (set_digest(shingles), shingles)
            for shingles in shingle_sets(batch["text"], width)
        )
        if (
            sum(map(len, buffered_sets.values())) >= SHINGLES_PER_BATCH
            or len(buffered_sets) >= SHINGLES_PER_BATCH // 64
        ):
            yield count_repeats(buffered_sets)
            buffered_sets = {}
    if buffered_sets:
        yield count_repeats(buffered_sets)


def _prefix_length(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Return the number of shingles a similar set may be missing plus `SUBSET_SIZE`, capped at `size`."""
    return np.minimum(size, size * (100 - percent) // 100 + SUBSET_SIZE)


def _extract_prefixes(
    batches: Iterator[pa.RecordBatch], levels: np.ndarray, width: int, percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = shingle_sets(batch["text"], width)
        prefixes = []
        for shingles in sets:
            rarest_first = np.argsort(
                levels[shingles & (FREQUENCY_BUCKETS - 1)], kind="stable"
            )
            prefixes.append(
                shingles[rarest_first[: _prefix_length(len(shingles), percent)]]
            )
        prefix_levels = [
            levels[prefix & (FREQUENCY_BUCKETS - 1)] for prefix in prefixes
        ]
        # Cap the cost at one slice: most of a longer posting list is resolved by its head and never scanned.
        scan_costs = [
            np.minimum(np.ldexp(1.0, log_freqs), SLICE_SETS).sum()
            for log_freqs in prefix_levels
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": pa.array(map(len, sets), pa.int32()),
                "digest": pa.array(map(set_digest, sets), pa.binary()),
                "sketch": pa.array(map(parity_sketch, sets), pa.list_(pa.int64())),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "scan_cost": pa.array(scan_costs, pa.float64()),
            }
        )


def estimate_optimal_boundary(sets: DataFrame, percent: int) -> int:
    """Estimate the largest set size to treat as small, from the set count and scan cost per size."""
    size_stats = aggregate_by(
        sets, [f"least(size, {MAX_BOUNDARY + 1})"], "count(*)", "sum(scan_cost)"
    )
    n_sets, scan_costs = np.zeros((2, MAX_BOUNDARY + 2))
    for size, count, scan_cost in size_stats.collect():
        n_sets[size], scan_costs[size] = count, scan_cost
    return choose_boundary(n_sets, scan_costs, percent)


def choose_boundary(n_sets: np.ndarray, scan_costs: np.ndarray, percent: int) -> int:
    """Return the lowest-cost boundary, given set counts and scan costs (in postings) indexed by set size."""
    sizes = np.arange(len(n_sets))
    prefix_lengths = _prefix_length(sizes, percent)

    def estimate_cost(boundary: int) -> float:
        is_small = sizes <= boundary
        can_match_large = 100 * sizes >= percent * (boundary + 1)
        n_entries = n_sets @ (
            is_small * prefix_lengths * (prefix_lengths - 1) / 2
            + can_match_large * prefix_lengths
        )
        return SCANS_PER_ENTRY * n_entries + scan_costs[~is_small].sum()

    return min(range(len(sizes) - 1), key=estimate_cost)


def build_posting_entries(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Return one row per set and posting list `key`; `proves` is the number of shared shingles a key match implies.

    Small sets are indexed by prefix subsets. Large sets are indexed by single prefix shingles, as are small sets big
    enough to match a large one. `position` is the index of the key's last shingle in the set. A list's `n_slices` is
    computed from its exact entry count, never from the estimated frequencies.
    """
    shingles = sets.selectExpr(
        "doc_id", "size", "prefix", "posexplode(prefix) AS (position, shingle)"
    )
    can_match_large = f"100L * size >= {percent * (boundary + 1)}"
    # `partner` is an earlier position that completes a pair; `partner = position` denotes a single-shingle key.
    paired = shingles.filter(f"position > 0 OR {can_match_large}").selectExpr(
        "*",
        f"explode(sequence(if(size <= {boundary}, 0, position), position - if({can_match_large}, 0, 1))) AS partner",
    )
    entries = paired.selectExpr(
        "if(partner = position, shingle, xxhash64(prefix[partner], shingle)) AS key",
        f"if(partner = position, 1, {SUBSET_SIZE}) AS proves",
        "doc_id",
        "size",
        "position",
    )
    hot_keys = aggregate_by(
        entries, ["key"], f"int(ceil(count(*) / {SLICE_SETS})) AS n_slices"
    ).filter("n_slices > 1")
    return entries.join(prepare_skew_join_lookup(hot_keys), "key", "left").fillna(
        {"n_slices": 1}
    )
