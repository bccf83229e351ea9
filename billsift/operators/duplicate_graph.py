"""A compact representation of flagged pairs that scales to invoices with many exact duplicates.

An invoice entered n times produces n(n-1)/2 flagged pairs. Counts, clusters, samples and per-invoice results never
enumerate those pairs, and methods that return pairs expand only the ones they need.
"""

from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsift.functions.draws import draw, hash_to_fraction
from billsift.functions.numbers import double, count_unordered_pairs
from billsift.operators.blocks import Blocks, order_pair_sides
from billsift.operators.copies import Copies
from billsift.operators.frames import (
    prepare_skew_join_lookup,
    aggregate_by,
    with_group_aggregates,
)
from billsift.operators.graphs import connected_components
from billsift.operators.scoring import select_match_fields, score_blocks, with_scores
from billsift.operators.search import Search
from billsift.schemas import SCORES
from billsift.session import materialize
from billsift.settings import DEFAULT_MATCH_SETTINGS, MatchSettings

_INTRA_GROUP_PAIRS_EXPR = f"{count_unordered_pairs('copies_a')} AS n_pairs"


class DuplicateGraph:
    """Matches from `search`, stored as `links` between exact-duplicate groups, with both sides' `carried` columns.

    Each link holds the group ids (`id_a`, `id_b`), the scores, and the number of pairs it represents (`n_pairs`).
    Pairs within a group are represented by a self-link. `condition` filters the links and must not depend on ids.
    """

    def __init__(self, search: Search, *carried: str, condition: str = "true"):
        self._within = search.history is None
        self._carried = carried
        self._copies = Copies.if_many(search.rows, search.cells)
        pair_columns = [
            column + suffix for column in ("id", *carried) for suffix in ("_a", "_b")
        ]
        if self._copies is None:
            self.links = search.matches(
                *pair_columns,
                "n_pairs" if search.is_pooled else "1L AS n_pairs",
                condition=condition,
            )
            return
        n_pairs_expr = (
            "copies_a * copies_b AS n_pairs" if self._within else "copies_a AS n_pairs"
        )
        group_search = search.over(self._copies.groups)
        self.links = group_search.matches(
            *pair_columns,
            "n_pairs" if group_search.is_pooled else n_pairs_expr,
            condition=condition,
        )
        if self._within:
            # Even exact duplicates can fall below the threshold: a missing number, name or date scores 0.
            self_links = with_scores(
                self._copies.mirrored().filter(condition),
                search.settings,
                *pair_columns,
                _INTRA_GROUP_PAIRS_EXPR,
            )
            self.links = self.links.union(
                self_links.filter(f"confidence >= {double(search.settings.threshold)}")
            )

    @classmethod
    def of(
        cls, invoices: DataFrame, settings: MatchSettings = DEFAULT_MATCH_SETTINGS
    ) -> "DuplicateGraph":
        """Build the graph of flagged pairs in `invoices`."""
        return cls(Search(settings, select_match_fields(invoices, settings.block_on)))

    @classmethod
    def link_counts(
        cls, invoices: DataFrame, settings: MatchSettings = DEFAULT_MATCH_SETTINGS
    ) -> DataFrame:
        """Return only the links' `n_pairs` and scores. Omitting the ids is much cheaper at low thresholds."""
        search = Search(
            settings, select_match_fields(invoices, settings.block_on), counting=True
        )
        return cls(search).links.select("n_pairs", *SCORES)

    def materialized(self) -> "DuplicateGraph":
        """Return a copy of this graph with its links materialized for reuse across queries."""
        graph = copy(self)
        graph.links = materialize(self.links)
        return graph

    def pairs(self, link_filter: str = "true") -> DataFrame:
        """Expand the filtered links into pairs (ids, carried columns, scores), ordering sides as in `Blocks.pairs`."""
        links = self.links.filter(link_filter).drop("n_pairs")
        if self._copies is None:
            return links
        if not self._within:
            return self._copies.unfold(links, "id_a")
        tagged_links = links.selectExpr("*", "id_a = id_b AS is_inner")
        expanded_pairs = self._copies.unfold(
            self._copies.unfold(tagged_links, "id_a"), "id_b"
        ).filter("id_a < id_b OR NOT is_inner")
        return order_pair_sides(
            expanded_pairs, "id", ["id", *self._carried], *SCORES
        ).select(links.columns)

    def pairs_of(self, records: DataFrame) -> DataFrame:
        """Return the record ids and confidence of flagged pairs involving any of `records`."""
        if self._copies is None:
            matched_pairs = self._ends().join(records, F.expr("id = record_id"))
        else:
            record_links = self._ends().join(
                records.join(self._copies.members.toDF("record_id", "id"), "record_id"),
                "id",
            )
            matched_pairs = self._copies.unfold(record_links, "partner").filter(
                "partner <> record_id"
            )
        return matched_pairs.selectExpr(
            "least(record_id, partner) AS record_id_a",
            "greatest(record_id, partner) AS record_id_b",
            "confidence",
        ).distinct()

    def sample(self, stratum_expr: str, sample_size: int, seed: int) -> DataFrame:
        """Sample up to `sample_size` pairs per value of `stratum_expr`, uniformly and without replacement.

        Each pair gets an exponential waiting time, and those with the smallest are selected. A link contributes at most
        `sample_size` pairs, whose times are generated as order statistics without computing the rest (Renyi, 1953).
        """
        spacing_expr = f"-ln({hash_to_fraction(seed, 'waiting time', 'id_a', 'id_b', 'earlier')}) / (n_pairs - earlier)"
        waiting_times = self.links.selectExpr(
            "*", f"explode(sequence(0, least(n_pairs, {sample_size:d}) - 1)) AS turn"
        ).selectExpr(
            "*",
            f"{stratum_expr} AS stratum",
            f"aggregate(sequence(0, turn), 0D, (sum, earlier) -> sum + {spacing_expr}) AS time",
        )
        # Spark applies the limit within each task before the shuffle, so a full stratum is never sent to one partition.
        ranked = waiting_times.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY stratum ORDER BY time, id_a, id_b, turn) AS n",
        )
        quotas = aggregate_by(
            ranked.filter(f"n <= {sample_size:d}"),
            ["stratum", *self.links.columns],
            "count(*) AS quota",
        )
        # Sample without replacement: draw an index among the remaining pairs, then offset it past those already chosen.
        remaining_index_expr = draw(
            "n_pairs - turn", seed, "pair", "id_a", "id_b", "turn"
        )
        next_index_expr = f"aggregate(sort_array(taken), {remaining_index_expr}, (nth, gone) -> nth + int(gone <= nth))"
        sampled_indices_expr = f"""aggregate(
            sequence(0, quota - 1), CAST(array() AS array<bigint>), (taken, turn) -> array_append(taken, {next_index_expr})
        )"""
        sampled = quotas.selectExpr("*", f"explode({sampled_indices_expr}) AS nth")
        return (sampled if self._copies is None else self._copies.pick(sampled)).select(
            "stratum", "id_a", "id_b", *SCORES
        )

    def standing(self) -> DataFrame:
        """Return each flagged invoice's highest `confidence` and whether it is a resubmission of an earlier one."""
        groups = aggregate_by(
            self._ends(),
            ["id"],
            "max(confidence) AS confidence",
            "min(partner) AS first_partner",
        )
        return self._per_invoice(groups).selectExpr(
            "record_id", "confidence", "first_partner < record_id AS is_resubmission"
        )

    def degrees(self) -> DataFrame:
        """Return the number of invoices that each flagged invoice matches, as `n_partners`."""
        endpoints = self.links.selectExpr("explode(array(id_a, id_b)) AS id", "n_pairs")
        groups = aggregate_by(endpoints, ["id"], "sum(n_pairs) AS n_partners")
        if self._copies is not None:
            groups = groups.join(self._copies.groups, "id").selectExpr(
                "id", "n_partners DIV copies AS n_partners"
            )
        return self._per_invoice(groups).select("record_id", "n_partners")

    def clusters(self) -> DataFrame:
        """Assign each flagged invoice to its cluster (connected component), identified by the first invoice in it."""
        links = materialize(self.links.select("id_a", "id_b", "n_pairs"))
        components = connected_components(links).withColumnRenamed(
            "component", "cluster_id"
        )
        groups = components.join(
            aggregate_by(links, ["id_a AS id"], "sum(n_pairs) AS n_pairs"), "id", "left"
        )
        with_cluster_stats = with_group_aggregates(
            materialize(self._per_invoice(groups)),
            ["cluster_id"],
            "count(*) AS cluster_size",
            "sum(n_pairs) FILTER (WHERE record_id = id) AS cluster_pairs",
        )
        return with_cluster_stats.selectExpr(
            "record_id",
            "cluster_id",
            "cluster_size",
            "cluster_pairs",
            "record_id = cluster_id AS is_original",
        )

    def mark(self, pairs: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean `flag_column` indicating whether each pair of distinct records is flagged."""
        with_groups = pairs
        for suffix in ("_a", "_b"):
            if self._copies is None:
                with_groups = with_groups.selectExpr(
                    "*", f"record_id{suffix} AS group{suffix}"
                )
            else:
                members = self._copies.members.toDF(
                    f"record_id{suffix}", f"group{suffix}"
                )
                with_groups = with_groups.join(members, f"record_id{suffix}", "left")
        link_lookup = self.links.selectExpr(
            "array(id_a, id_b) AS ends", "true AS linked"
        )
        joined = with_groups.selectExpr(
            "*", "sort_array(array(group_a, group_b)) AS ends"
        ).join(link_lookup, "ends", "left")
        return joined.selectExpr(*pairs.columns, f"linked IS TRUE AS {flag_column}")

    def _ends(self) -> DataFrame:
        """Return each link in both directions, as `id`, `partner` and `confidence`."""
        return self.links.selectExpr(
            "stack(2, id_a, id_b, id_b, id_a) AS (id, partner)", "confidence"
        )

    def _per_invoice(self, groups: DataFrame) -> DataFrame:
        """Repeat each group's row for every `record_id` in the group."""
        if self._copies is None:
            return groups.selectExpr("id AS record_id", "*")
        return self._copies.members.toDF("record_id", "id").join(
            prepare_skew_join_lookup(groups), "id"
        )


def score_all_links(
    invoices: DataFrame, settings: MatchSettings = DEFAULT_MATCH_SETTINGS
) -> DataFrame:
    """Return `n_pairs` and scores per link, as in `DuplicateGraph`, for all candidate pairs regardless of threshold."""
    fields = select_match_fields(invoices, settings.block_on)
    blocks = Blocks(fields)
    copies = Copies.if_many(fields, blocks)
    if copies is None:
        return score_blocks(blocks, settings, pooled=True).select("n_pairs", *SCORES)
    inter_group_links = score_blocks(Blocks(copies.groups), settings, pooled=True)
    self_links = with_scores(copies.mirrored(), settings, _INTRA_GROUP_PAIRS_EXPR)
    return inter_group_links.select("n_pairs", *SCORES).union(self_links)
