"""Cluster documents by word-shingle Jaccard similarity with an exact size-aware join (after Deng, Tao and Li, 2018).

Small sets enumerate subsets and large sets scan inverted lists; `prefix_lists` builds both kinds of posting list.

Two passes over the lists avoid comparing all pairs in a large cluster of near duplicates. The first compares each set
with the heads of its lists, which connects most of a cluster. The second checks only pairs in different components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billsift.llm.batches import map_batches, split_batches
from billsift.llm.joins import salted_join
from billsift.llm.prefix_lists import (
    SUBSET_SIZE,
    estimate_optimal_boundary,
    build_posting_entries,
    compute_set_prefixes,
)
from billsift.llm.shingles import SKETCH_WORDS, set_digest, shingle_sets
from billsift.operators.frames import (
    prepare_skew_join_lookup,
    union_by_name,
    aggregate_by,
    with_group_aggregates,
)
from billsift.operators.graphs import connected_components
from billsift.session import materialize

# For posting lists with more sets than this, sketch filtering saves more than shuffling the sketches costs.
SKETCH_LIST_SIZE_THRESHOLD = 16
HEADS_TRIED = 2
PARTNERS_PER_BATCH = 64

EXPLODE_SLICES_EXPR = "explode(sequence(0, n_slices - 1)) AS slice"


@dataclass(frozen=True)
class JaccardSettings:
    """Documents match if their sets of `width`-word shingles have a Jaccard similarity of at least `percent`.

    Sets of up to `boundary` shingles are treated as small. It affects only performance and defaults to a cost-based value.
    """

    width: int = 5
    percent: int = 80
    boundary: int | None = None

    def __post_init__(self):
        if self.width < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "width must be positive, and percent above 50 and at most 100"
            )


class JaccardJoin:
    """Similarity self-join of documents on their full text (see `shingle_sets`). The threshold is inclusive.

    Identical shingle sets are deduplicated: `copies` maps each duplicate `doc_id` to its `original`, the smallest id
    with that set. Rows with null or blank text, or a null id, match nothing. Rows that share an id are treated as one
    document with the matches of all its texts. Texts are never truncated, empty input yields no components, and only
    `doc_id` and `text` are read.
    """

    def __init__(self, docs: DataFrame, settings: JaccardSettings = JaccardSettings()):
        self._texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        self._settings = settings
        self._rows = materialize(
            compute_set_prefixes(self._texts, settings.width, settings.percent)
        )
        valid_rows = self._rows.filter("doc_id IS NOT NULL AND size > 0")
        duplicates = materialize(_copies(valid_rows.select("doc_id", "digest")))
        self.copies = duplicates.select("doc_id", "original")
        self._sets = valid_rows.join(
            prepare_skew_join_lookup(duplicates.select("doc_id", "digest")),
            ["doc_id", "digest"],
            "left_anti",
        )
        self.boundary = settings.boundary
        if self.boundary is None:
            self.boundary = estimate_optimal_boundary(self._sets, settings.percent)
        entries = build_posting_entries(self._sets, self.boundary, settings.percent)
        self._entries = materialize(_slice_posting_lists(entries, settings.percent))

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets as `id_a`, `id_b` (the smaller id) and `similarity`.

        The edge count is quadratic in the size of a near-duplicate cluster. `components` skips most of these edges.
        """
        return self._links_across(
            self._entries.withColumn("component", F.col("doc_id"))
        )

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest id in its component, or null)."""
        head_pairs = _pairs_with_heads(self._entries, self._settings.percent)
        initial_edges = materialize(
            _verified(head_pairs, self._texts, self._settings).drop("similarity")
        )
        initial_components = prepare_skew_join_lookup(
            connected_components(initial_edges).withColumnRenamed("id", "doc_id")
        )
        entries = self._entries.join(initial_components, "doc_id", "left")
        cross_edges = self._links_across(
            entries.withColumn("component", F.coalesce("component", "doc_id"))
        )
        components = connected_components(
            initial_edges.union(cross_edges.drop("similarity")).union(self.copies)
        )
        return self._rows.join(
            components.withColumnRenamed("id", "doc_id"), "doc_id", "left"
        ).selectExpr(
            "doc_id",
            "bigint(size) AS n_shingles",
            "coalesce(component, doc_id) AS component_id",
        )

    def _links_across(self, entries: DataFrame) -> DataFrame:
        """Return the matching pairs of sets in `entries` with different `component` values."""
        unresolved = materialize(
            _filter_multi_component_lists(entries, self._settings.percent)
        )
        pairs = _find_cross_component_pairs(
            _with_sketches(unresolved, self._sets),
            self.boundary,
            self._settings.percent,
        )
        return _verified(pairs, self._texts, self._settings)


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the first row of each component, ordered by id and then text. Rows with a null id are always kept."""
    components = JaccardJoin(docs, settings).components()
    id_stats = aggregate_by(
        components,
        ["doc_id"],
        "count(*) AS n_rows",
        "min(component_id) = doc_id AS stays",
    )
    affected = materialize(id_stats.filter("NOT stays OR stays AND n_rows > 1"))
    unaffected = docs.join(
        prepare_skew_join_lookup(affected.select("doc_id")), "doc_id", "left_anti"
    )
    duplicate_id_rows = docs.join(
        prepare_skew_join_lookup(affected.filter("stays").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    deduplicated = aggregate_by(
        duplicate_id_rows, ["doc_id"], "min_by(struct(*), struct(text)) AS kept"
    ).select("kept.*")
    return unaffected.unionByName(deduplicated).to(docs.schema.toNullable())


def _copies(members: DataFrame) -> DataFrame:
    """Return the members whose shingle set duplicates that of a smaller id, with the smallest such id as `original`."""
    groups = aggregate_by(
        members, ["digest"], "min(doc_id) AS original", "max(doc_id) AS last"
    )
    duplicate_groups = groups.filter("original < last").drop("last")
    return salted_join(members, duplicate_groups, "digest", ["doc_id"]).filter(
        "doc_id > original"
    )


def _slice_posting_lists(entries: DataFrame, percent: int) -> DataFrame:
    """Split posting lists into slices and add each slice's head, the set with the fewest rarer shingles.

    In single-slice lists, drop singletons and entries that fail the position filter against even the smallest set.
    """
    slice_window = Window.partitionBy("key", "slice")
    ordered_window = slice_window.orderBy("position", "doc_id", "size")
    sliced = entries.withColumn(
        "slice", F.expr("int(pmod(xxhash64(key, doc_id), n_slices))")
    )
    with_stats = sliced.withColumns(
        {
            "n_sets": F.count("*").over(slice_window),
            "least": F.min("size").over(slice_window),
        }
    )
    candidates = with_stats.filter(
        f"n_slices > 1 OR n_sets > 1 AND {_passes_position_filter('size', 'position', 'least', percent)}"
    )
    pruned = candidates.withColumn("n_sets", F.count("*").over(slice_window)).filter(
        "n_slices > 1 OR n_sets > 1"
    )
    head_columns = {
        f"head_{column}": F.first(column).over(ordered_window)
        for column in ("doc_id", "size", "position")
    }
    return pruned.drop("n_sets", "least").withColumns(head_columns)


def _passes_position_filter(
    size: str, position: str, other_size: str, percent: int
) -> str:
    """Build a SQL predicate for whether a set can reach the required overlap with its second shared shingle at `position`."""
    return f"{100 + percent}L * ({size} - {position} + {SUBSET_SIZE - 1}) >= {percent}L * ({size} + {other_size})"


def _passes_candidate_filters(other_prefix: str, percent: int) -> str:
    """Build the SQL position and size filters between an entry and the one whose columns start with `other_prefix`."""
    size = f"{other_prefix}_size"
    position = f"{other_prefix}_position"
    return (
        f"{_passes_position_filter('size', 'position', size, percent)} AND {_passes_position_filter(size, position, 'size', percent)}"
        f" AND 100L * least(size, {size}) >= {percent}L * greatest(size, {size})"
    )


def _pairs_with_heads(entries: DataFrame, percent: int) -> DataFrame:
    """Pair each set with the top-ranked heads of its posting lists. A multi-slice list uses its best slice head."""
    head_expr = "struct(head_position, head_doc_id, head_size)"
    list_heads = aggregate_by(
        entries.filter("n_slices > 1"), ["key", "n_slices"], f"min({head_expr}) AS head"
    )
    replicated_heads = list_heads.selectExpr("key", "head", EXPLODE_SLICES_EXPR)
    multi_slice = entries.filter("n_slices > 1").join(
        replicated_heads, ["key", "slice"]
    )
    single_slice = entries.filter("n_slices = 1").selectExpr(
        "*", f"{head_expr} AS head"
    )
    with_heads = single_slice.unionByName(multi_slice).select(
        "doc_id", "size", "position", "proves", "head.*"
    )
    candidates = with_heads.filter(
        f"doc_id <> head_doc_id AND {_passes_candidate_filters('head', percent)}"
    )
    pairs = aggregate_by(
        candidates,
        ["doc_id AS id_a", "head_doc_id AS id_b"],
        "sum(proves) AS n_shared",
        "sum(position - head_position + 1) AS promise",
    )
    rank = F.expr("row_number() OVER (PARTITION BY id_a ORDER BY promise DESC, id_b)")
    top_pairs = (
        pairs.filter(f"n_shared >= {SUBSET_SIZE}")
        .withColumn("place", rank)
        .filter(f"place <= {HEADS_TRIED}")
    )
    return top_pairs.select("id_a", "id_b")


def _filter_multi_component_lists(entries: DataFrame, percent: int) -> DataFrame:
    """Keep the entries of posting lists that span multiple components, and add each list's `largest` component."""
    component_stats = aggregate_by(
        entries,
        ["key", "n_slices", "component"],
        "count(*) AS n_sets",
        "min(size) AS least_size",
    )
    list_stats = aggregate_by(
        component_stats,
        ["key", "n_slices"],
        "count(*) AS n_components",
        f"sum(n_sets) > {SKETCH_LIST_SIZE_THRESHOLD} AS is_long",
        "max_by(component, struct(n_sets, component)) AS largest",
        "min(least_size) AS least_size",
    )
    multi_component = list_stats.filter("n_components > 1").selectExpr(
        "key", "is_long", "largest", "least_size", EXPLODE_SLICES_EXPR
    )
    candidates = entries.join(multi_component, ["key", "slice"]).filter(
        _passes_position_filter("size", "position", "least_size", percent)
    )
    return candidates.drop("least_size", "head_doc_id", "head_size", "head_position")


def _with_sketches(entries: DataFrame, sets: DataFrame) -> DataFrame:
    """Add each set's `sketch` to its entries in long posting lists."""
    long_list_entries = entries.filter("is_long")
    required_sets = sets.join(
        prepare_skew_join_lookup(long_list_entries.select("doc_id").distinct()),
        "doc_id",
        "left_semi",
    )
    sketches = required_sets.select("doc_id", "size", "sketch").distinct()
    return union_by_name(
        [
            long_list_entries.join(sketches, ["doc_id", "size"]),
            entries.filter("NOT is_long"),
        ]
    )


def _find_cross_component_pairs(
    entries: DataFrame, boundary: int, percent: int
) -> DataFrame:
    """Return candidate pairs in different components that share a subset, or two shingles if either set is large.

    At least one set of each such pair is outside its list's largest component, so only those sets probe the list.
    """
    probe_columns = (
        f"{column} AS stray_{column}"
        for column in ("doc_id", "size", "position", "component", "sketch")
    )
    probes = entries.filter("component <> largest").selectExpr(
        "key", EXPLODE_SLICES_EXPR, *probe_columns
    )
    hamming_distance = " + ".join(
        f"bit_count(sketch[{word}] ^ stray_sketch[{word}])"
        for word in range(SKETCH_WORDS)
    )
    candidates = probes.join(entries, ["key", "slice"]).filter(
        f"(component = largest OR component < stray_component) AND {_passes_candidate_filters('stray', percent)}"
        f" AND (proves = {SUBSET_SIZE} OR greatest(size, stray_size) > {boundary})"
        f" AND (NOT is_long OR {100 + percent}L * ({hamming_distance}) <= {100 - percent}L * (size + stray_size))"
    )
    pair_key = [
        "greatest(doc_id, stray_doc_id) AS id_a",
        "least(doc_id, stray_doc_id) AS id_b",
    ]
    return (
        aggregate_by(candidates, pair_key, "sum(proves) AS n_shared")
        .filter(f"n_shared >= {SUBSET_SIZE}")
        .drop("n_shared")
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return the `pairs` (`id_a`, `id_b`) that meet the threshold, with their exact Jaccard `similarity`.

    The candidates for each `id_b` are hashed into batches, and its text is shuffled once per batch.
    """
    with_counts = with_group_aggregates(
        materialize(pairs), ["id_b"], "count(*) AS n_partners"
    )
    batch_expr = (
        f"pmod(xxhash64(id_a), ceil(n_partners / {PARTNERS_PER_BATCH})) AS batch"
    )
    assignments = with_counts.selectExpr(
        "id_b", batch_expr, "explode(array(id_a, id_b)) AS doc_id"
    ).distinct()
    batches = texts.join(prepare_skew_join_lookup(assignments), "doc_id").repartition(
        "id_b", "batch"
    )
    sorted_batches = batches.sortWithinPartitions(
        "id_b", "batch", F.expr("doc_id <> id_b")
    )
    verify = partial(_verify_pairs, settings=settings)
    return map_batches(
        sorted_batches, verify, "id_a bigint, id_b bigint, similarity double"
    )


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], settings: JaccardSettings
) -> Iterator[pa.RecordBatch]:
    """Compare each text with the texts of its `id_b`, which must precede it in the input."""

    def jaccard_similarity(left: np.ndarray, right: np.ndarray) -> float:
        """Return the similarity, or 0 if below the threshold. The threshold check uses integer arithmetic."""
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        union_size = max(len(left) + len(right) - intersection_size, 1)
        return (
            intersection_size / union_size
            if 100 * intersection_size >= settings.percent * union_size
            else 0
        )

    current_id, reference_sets = None, {}
    for batch in split_batches(batches):
        similarities = np.zeros(len(batch))
        rows = zip(
            batch["doc_id"].to_pylist(),
            batch["id_b"].to_pylist(),
            shingle_sets(batch["text"], settings.width),
        )
        for row_index, (doc_id, id_b, shingles) in enumerate(rows):
            if id_b != current_id:
                current_id, reference_sets = id_b, {}
            if doc_id == id_b:
                reference_sets[set_digest(shingles)] = shingles
            else:
                similarities[row_index] = max(
                    jaccard_similarity(shingles, reference)
                    for reference in reference_sets.values()
                )
        yield pa.record_batch(
            {"id_a": batch["doc_id"], "id_b": batch["id_b"], "similarity": similarities}
        ).filter(similarities > 0)
