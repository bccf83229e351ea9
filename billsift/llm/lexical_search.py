"""Rank all documents for many queries by BM25, using a term-partitioned pipeline (Moffat et al., 2007).

Each term is assigned to one stage, from rarest to most frequent. Queries are batched into bundles, replicated per
document shard, that hold sparse score accumulators. Each stage cogroups a bundle with that stage's posting lists for
it, adds their integer score contributions, and prunes accumulators that can no longer reach their query's top k
(Turtle and Flood, 1995). Frequent terms come last, so the shuffled accumulators stay sparse. The ranking is exact.

Even a term that occurs in every document is partitioned by shard, and a task holds one bundle at a time.
"""

import math
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsift.llm.joins import salted_join
from billsift.llm.posting_lists import TERM_PATTERN, index_documents
from billsift.operators.frames import aggregate_by
from billsift.session import materialize

BUNDLE_KEY = ("shard", "bundle")
# An accumulator's cell is a flat index: query slot * documents in the shard + document index within the shard.
BUNDLE_SCHEMA = "shard bigint, bundle bigint, doc_ids array<bigint>, damping array<bigint>, cells array<int>, scores array<bigint>"
# Upper bound on a term's score contribution per unit of weight, regardless of term frequency.
SATURATION_SCALE = 1_000_000
# Each stage's terms are about ten times as frequent as the previous stage's, which lowers their IDF weight by this much.
WEIGHT_PER_STAGE = round(1000 * math.log(10))
BROADCAST_BYTES = 32 << 20


@dataclass(frozen=True)
class SearchSettings:
    """BM25 settings: the `top` documents are returned per query, with k1 given in tenths and b in percent.

    The other fields affect only performance. A task holds about 8 * `bundle_items` * `shard_documents` bytes.
    """

    top: int = 10
    k1_tenths: int = 8
    b_percent: int = 75
    n_stages: int = 3
    bundle_items: int = 256
    shard_documents: int = 4096

    def __post_init__(self):
        if min(self.top, self.n_stages, self.bundle_items, self.shard_documents) < 1:
            raise ValueError(
                "top, n_stages, bundle_items and shard_documents must be positive"
            )
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must lie between 0 and 100"
            )


def rank_documents(
    docs: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return the top documents scoring above 0 per query (`item_id`, `text`) as `item_id`, `rank`, `doc_id`, `score`.

    Given N documents with a `TERM_PATTERN` match and L terms in total, a term with document frequency df has weight
    floor(1000 ln((2N + 2) / (2df + 1))). A document of n terms has length norm m = 100 - b + (b n N div L). Each query
    term, including repeats, with frequency tf in the document adds its weight times 10^9 tf div (1000 tf + k1 m).

    Texts are never truncated. Null or empty texts have no terms and produce no rows, and empty input gives empty output.
    Ties are broken by ascending `doc_id`, nulls first. Every row of `docs` is a document, including duplicates. Queries
    are deduplicated by id and text, and different texts with the same id, including null, form one query. No other
    columns are read from either input.
    """
    query_terms, n_bundles = _bundle_query_terms(queries, settings.bundle_items)
    shards, lists = index_documents(docs, query_terms, settings.shard_documents)
    n_documents, n_terms = (
        shards.selectExpr("explode(lengths) n")
        .selectExpr("count(*)", "coalesce(sum(n), 1)")
        .first()
    )
    bundle_lists = _join_term_usage(
        lists, _aggregate_term_usage(query_terms, lists, n_documents, settings.n_stages)
    )

    relative_length = (
        f"CAST(n AS decimal(19, 0)) * {settings.b_percent * n_documents} DIV {n_terms}"
    )
    bundles = shards.selectExpr(
        "shard",
        f"explode(sequence(0L, {n_bundles - 1}L)) AS bundle",
        "doc_ids",
        f"transform(lengths, n -> {settings.k1_tenths} * ({100 - settings.b_percent} + {relative_length})) AS damping",
        "CAST(array() AS array<int>) AS cells",
        "CAST(array() AS array<bigint>) AS scores",
    )
    for stage in range(settings.n_stages):
        # Both sides derive from the same index, so re-alias the columns to avoid ambiguous references in Spark.
        stage_lists = bundle_lists.filter(f"stage = {stage}").toDF(
            *bundle_lists.columns
        )
        cogrouped = bundles.groupBy(*BUNDLE_KEY).cogroup(
            stage_lists.groupBy(*BUNDLE_KEY)
        )
        bundles = cogrouped.applyInArrow(
            partial(_accumulate_scores, settings.top), BUNDLE_SCHEMA
        )
    return _select_top_k(
        bundles,
        query_terms.select("bundle", "slot", "item_id").distinct(),
        settings.top,
    )


def _bundle_query_terms(queries: DataFrame, bundle_items: int) -> tuple[DataFrame, int]:
    """Return each query's `bundle`, `slot` in that bundle and `repeats` per `term`, along with the bundle count."""
    n_bundles = max(math.ceil(queries.count() / bundle_items), 1)
    lowercase_expr = (
        f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    terms = (
        queries.select("item_id", "text")
        .distinct()
        .selectExpr(
            "item_id",
            f"explode(regexp_extract_all({lowercase_expr}, r'{TERM_PATTERN}', 0)) AS term",
        )
    )
    term_counts = aggregate_by(terms, ["item_id", "term"], "count(*) AS repeats")
    bundled = term_counts.selectExpr(
        "*", f"pmod(xxhash64(item_id), {n_bundles}) AS bundle"
    )
    slot_expr = "dense_rank() OVER (PARTITION BY bundle ORDER BY item_id) - 1 AS slot"
    return materialize(bundled.selectExpr("*", slot_expr)), n_bundles


def _aggregate_term_usage(
    query_terms: DataFrame, lists: DataFrame, n_documents: int, n_stages: int
) -> DataFrame:
    """Return the assigned `stage` and the query `uses` for each `term` and `bundle`.

    Each use holds the query's `slot`, its score multiplier `factor`, and `outlook`, an upper bound on what later stages add.
    """
    weight_expr = f"floor(1000 * ln({2 * n_documents + 2}D / (2 * sum(size(docs)) + 1))) AS weight"
    stage_expr = f"greatest({n_stages - 1} - weight DIV {WEIGHT_PER_STAGE}, 0) AS stage"
    weighted = query_terms.join(
        aggregate_by(lists, ["term"], weight_expr).filter("weight > 0"), "term"
    )
    later_stages_window = "PARTITION BY bundle, slot ORDER BY stage RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"
    term_usage = weighted.selectExpr(
        "*", stage_expr, "weight * repeats AS factor"
    ).selectExpr(
        "*",
        f"{SATURATION_SCALE} * coalesce(sum(factor) OVER ({later_stages_window}), 0) AS outlook",
    )
    return materialize(
        aggregate_by(
            term_usage,
            ["term", "bundle", "stage"],
            "collect_list(struct(slot, factor, outlook)) uses",
        )
    )


def _join_term_usage(lists: DataFrame, term_usage: DataFrame) -> DataFrame:
    """Replicate each posting list for every bundle that uses its term."""
    n_bytes = term_usage.selectExpr(
        "coalesce(sum(octet_length(term) + 64 + 40 * size(uses)), 0)"
    ).first()[0]
    if n_bytes <= BROADCAST_BYTES:
        return lists.join(F.broadcast(term_usage), "term")
    return salted_join(lists, term_usage, "term", ["shard"])


def _accumulate_scores(top: int, bundle: pa.Table, lists: pa.Table) -> pa.Table:
    """Add the score contributions of the posting `lists` to `bundle`, and prune accumulators that cannot reach the top k."""
    if not len(lists):
        return bundle
    length_norms, cells, scores = (
        bundle[name][0].values.to_numpy() for name in ("damping", "cells", "scores")
    )
    docs, term_freqs, term_usage = (
        lists[name].combine_chunks() for name in ("docs", "counts", "uses")
    )
    doc_indices = docs.flatten().to_numpy()
    term_freqs = term_freqs.flatten().to_numpy().astype(np.int64)
    saturations = (
        1000
        * SATURATION_SCALE
        * term_freqs
        // (1000 * term_freqs + length_norms[doc_indices])
    )
    slots, factors, max_gains = (
        field.to_numpy() for field in term_usage.flatten().flatten()
    )

    accumulators = np.zeros(
        (
            max(slots.max(), cells.max(initial=0) // len(length_norms)) + 1,
            len(length_norms),
        ),
        np.int64,
    )
    accumulators.flat[cells] = scores
    ends = np.cumsum(docs.value_lengths().to_numpy())
    spans = list(map(slice, [0, *ends], ends))
    for term, slot, factor in zip(
        term_usage.value_parent_indices().to_numpy(), slots, factors, strict=True
    ):
        accumulators[slot][doc_indices[spans[term]]] += (
            factor * saturations[spans[term]]
        )
    for slot, max_gain in dict(zip(slots, max_gains, strict=True)).items():
        _prune_accumulators(accumulators[slot], max_gain, top)

    cells = np.flatnonzero(accumulators)
    updated = bundle.drop_columns(["cells", "scores"]).append_column(
        "cells", pa.array([cells], pa.list_(pa.int32()))
    )
    return updated.append_column(
        "scores", pa.array([accumulators.flat[cells]], pa.list_(pa.int64()))
    )


def _prune_accumulators(scores: np.ndarray, max_gain: int, top: int) -> None:
    """Zero, in place, the scores that cannot reach the `top` results even after adding `max_gain`. Lower indices win ties.

    A pruned document may reappear at a later stage with a partial score, but is then pruned again.
    """
    if len(scores) > top:
        cutoff_score = np.partition(scores, -top)[-top]
        cutoff_index = np.flatnonzero(scores == cutoff_score)[
            top - np.count_nonzero(scores > cutoff_score) - 1
        ]
        scores[
            scores + max_gain < cutoff_score + (np.arange(len(scores)) > cutoff_index)
        ] = 0


def _select_top_k(bundles: DataFrame, slots: DataFrame, top: int) -> DataFrame:
    """Select each query's top documents across all shards. Spark applies the `top` limit per task before the shuffle."""
    scored = bundles.selectExpr(
        "bundle", "doc_ids", "inline(arrays_zip(cells, scores)) AS (cell, score)"
    ).selectExpr(
        "bundle",
        "cell DIV size(doc_ids) AS slot",
        "doc_ids[cell % size(doc_ids)] AS doc_id",
        "score",
    )
    ranked = scored.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY bundle, slot ORDER BY score DESC, doc_id) AS rank",
    )
    return (
        ranked.filter(f"rank <= {top}")
        .join(slots, ["bundle", "slot"])
        .select("item_id", "rank", "doc_id", "score")
    )
