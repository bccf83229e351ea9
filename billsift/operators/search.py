"""Candidate search that finds all pairs meeting a confidence threshold while pruning most of the others.

The threshold implies a lower bound on each signal. At the default settings the amounts must be equal, the dates at
most 20 days apart and the invoice numbers at least 75% similar. These bounds become join keys that partition each
block into small cells: by amount, by date band and, for cells that are still oversized, by subsequences of the invoice
number. Pruning is exact; only pairs that provably cannot meet the threshold are skipped.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsift.functions import signals
from billsift.functions.numbers import ROUNDING_TOLERANCE, double
from billsift.functions.text import deletion_variants
from billsift.operators import blocks
from billsift.operators.blocks import Blocks
from billsift.operators.frames import (
    prepare_skew_join_lookup,
    prefilter_by_keys,
    union_by_name,
    aggregate_by,
)
from billsift.operators.scoring import DIGIT_COUNTS_EXPR, score_blocks, with_scores
from billsift.schemas import SCORES
from billsift.settings import MatchSettings

# Cells above this size are split further by the invoice number.
HUGE_CELL_ROWS = 40_000
# Above this many pairs per row, scoring them costs more than reading the rows a second time.
HIGH_PAIRS_PER_ROW = 4
# Below this similarity, unrelated invoice numbers share subsequences too often for those to be selective join keys.
SELECTIVE_ID_SIM = 0.7
# Below this similarity, invoice numbers with a common prefix qualify so often that pooled pair counting is cheaper.
POOLED_ID_SIM = 0.8
# Invoice numbers with more subsequences than this are compared directly instead.
MAX_SUBSEQUENCES = 5_000


class SearchRegion(NamedTuple):
    """Bounds on pairs that can meet the threshold. A pair belongs to the first region matching its amount and date gap."""

    same_amount: bool
    max_gap: int | None
    min_id_sim: float


UNCONSTRAINED_REGION = SearchRegion(same_amount=False, max_gap=None, min_id_sim=0)


def get_search_regions(settings: MatchSettings) -> list[SearchRegion]:
    """Return the regions in which a pair can meet the threshold, given that no signal exceeds 1."""
    weights = settings.weights
    total_slack = max(sum(weights) - settings.threshold + ROUNDING_TOLERANCE, 0)

    def get_min_id_sim(slack: float) -> float:
        return max(1 - slack / weights.id_sim, 0) if weights.id_sim else 0

    regions = []
    for same_amount, slack in (
        (True, total_slack),
        (False, total_slack - weights.amount_sim),
    ):
        if slack < 0:
            continue
        if slack < weights.date_sim:
            max_gap = math.floor(slack / weights.date_sim * settings.decay_days)
            regions.append(SearchRegion(same_amount, max_gap, get_min_id_sim(slack)))
        elif get_min_id_sim(slack - weights.date_sim) >= SELECTIVE_ID_SIM:
            regions.append(
                SearchRegion(
                    same_amount, math.floor(settings.decay_days), get_min_id_sim(slack)
                )
            )
            regions.append(
                SearchRegion(
                    same_amount, None, get_min_id_sim(slack - weights.date_sim)
                )
            )
        else:
            regions.append(SearchRegion(same_amount, None, get_min_id_sim(slack)))
    return regions


def explode_into_cells(rows: DataFrame, regions: list[SearchRegion]) -> DataFrame:
    """Emit each row once per cell, with the cell key as its `block`.

    A row near the end of a date band is also replicated into the next band, flagged as `guest`.
    """
    cell_exprs = []
    for region_index, region in enumerate(regions):
        eligible = "size > 0" if region.min_id_sim > 0 else "true"
        cell_fields = f"'region', {region_index}, 'cell_amount', {'amount' if region.same_amount else 'NULL'}"
        if region.max_gap is None:
            cell_exprs.append(
                f"IF({eligible}, named_struct({cell_fields}, 'band', 0L, 'guest', false), NULL)"
            )
            continue
        band_width = 2 * region.max_gap + 1
        band = f"floor(day / {band_width})"
        max_band = f"floor((day + {region.max_gap}) / {band_width})"
        cell_exprs += [
            f"IF({eligible} AND day IS NOT NULL, named_struct({cell_fields}, 'band', {band}, 'guest', false), NULL)",
            f"IF({eligible} AND {max_band} > {band}, named_struct({cell_fields}, 'band', {max_band}, 'guest', true), NULL)",
        ]
    cell_key = "region, cell_amount, band"
    return (
        rows.selectExpr("*", f"inline(array({', '.join(cell_exprs)}))")
        .filter("region IS NOT NULL")
        .selectExpr(
            f"* EXCEPT (block, {cell_key})", f"struct(block.*, {cell_key}) AS block"
        )
    )


@dataclass(frozen=True, eq=False)
class Search:
    """A pair search over the match fields in `rows`, as a self-join or against a usually much larger `history`.

    `settings` controls both scoring and pruning, unless `bound` supplies different weights and a threshold for pruning.
    A `counting` search needs no ids, so it may pool pairs with identical scores.
    """

    settings: MatchSettings
    rows: DataFrame
    history: DataFrame | None = None
    bound: MatchSettings | None = None
    counting: bool = False

    @property
    def regions(self) -> list[SearchRegion]:
        return self._layout[0]

    @property
    def cells(self) -> Blocks:
        return self._layout[1]

    @property
    def is_pooled(self) -> bool:
        """Whether `matches` pools pairs and can select an `n_pairs` column, as in `score_blocks`."""
        return (
            self.counting
            and self.history is None
            and self.regions == [UNCONSTRAINED_REGION]
        )

    def over(self, rows: DataFrame) -> "Search":
        """Return a copy of this search that runs on `rows`."""
        return replace(self, rows=rows)

    def matches(self, *kept: str, condition: str = "true") -> DataFrame:
        """Return the `kept` columns and scores of the pairs that meet the threshold and satisfy `condition`.

        Both arguments can refer to any column of either side, suffixed `_a` and `_b` as in `Blocks.pairs`.
        """
        tiled_cells, pairwise_cells = self._routes()
        scored_dfs = []
        if tiled_cells:
            regions = () if self.regions == [UNCONSTRAINED_REGION] else self.regions
            scored = score_blocks(
                tiled_cells,
                self.settings,
                self.bound or self.settings,
                regions,
                pooled=self.is_pooled,
            )
            scored_dfs.append(scored.filter(condition).selectExpr(*kept, *SCORES))
        if pairwise_cells:
            candidates = self._candidates(
                pairwise_cells, f"{self._in_own_cell()} AND ({condition})"
            )
            scored_dfs.append(with_scores(candidates, self.settings, *kept))
        return union_by_name(scored_dfs).filter(
            f"confidence >= {double(self.settings.threshold)}"
        )

    def _routes(self) -> tuple[Blocks | None, Blocks | None]:
        """Split the cells between tiled scoring and pairwise scoring.

        Tiled scoring is cheaper when many pairs need a score. Pairwise scoring is cheaper when the join can prune nearly
        all pairs by invoice number. Using both scans the rows twice, which only pays off for a huge cell or many pairs.
        """
        dense_regions = [
            str(index)
            for index, region in enumerate(self.regions)
            if region.min_id_sim < SELECTIVE_ID_SIM
        ]
        if self.history is not None or not dense_regions:
            return None, self.cells
        n_rows, n_pairs, max_cell_rows = self.cells.workload
        if (
            self.regions != [UNCONSTRAINED_REGION]
            and max_cell_rows <= HUGE_CELL_ROWS
            and n_pairs <= HIGH_PAIRS_PER_ROW * n_rows
        ):
            return None, self.cells
        if len(dense_regions) == len(self.regions):
            return self.cells, None
        is_dense = f"block.region IN ({', '.join(dense_regions)})"
        return Blocks(self.cells.left.filter(is_dense)), Blocks(
            self.cells.left.filter(f"NOT {is_dense}")
        )

    @cached_property
    def _layout(self) -> tuple[list[SearchRegion], Blocks]:
        regions = get_search_regions(self.bound or self.settings)
        if not regions[-1].same_amount and regions[-1].max_gap is None:
            # The last region's cells are full blocks, so they cover all other regions unless split by invoice number.
            full_blocks = self._cells([UNCONSTRAINED_REGION])
            id_sim_cutoff = POOLED_ID_SIM if self.counting else SELECTIVE_ID_SIM
            if (
                regions[-1].min_id_sim < id_sim_cutoff
                or full_blocks.workload.largest_block <= HUGE_CELL_ROWS
            ):
                return [UNCONSTRAINED_REGION], full_blocks
        return regions, self._cells(regions)

    def _cells(self, regions: list[SearchRegion]) -> Blocks:
        cells = explode_into_cells(self.rows, regions)
        if self.history is None:
            return Blocks(cells)
        return Blocks(
            cells,
            prefilter_by_keys(
                explode_into_cells(self.history, regions), cells, "block"
            ),
        )

    def _in_own_cell(self) -> str:
        """Build a deduplication predicate that is true in only one of the cells that two rows may share."""
        not_both_replicas = "NOT (guest_a AND guest_b)"
        if len(self.regions) == 1:
            return not_both_replicas
        when_clauses = []
        for region_index, region in enumerate(self.regions):
            within_gap = (
                "true"
                if region.max_gap is None
                else f"abs(day_a - day_b) <= {region.max_gap}"
            )
            when_clauses.append(
                f"WHEN (amount_a <=> amount_b) = {region.same_amount} AND {within_gap} THEN {region_index}"
            )
        return f"{not_both_replicas} AND block_a.region = CASE {' '.join(when_clauses)} END"

    def _within_reach(self) -> str:
        """Build a predicate that prunes pairs whose digit counts, amounts and dates cannot meet the threshold."""
        bound = self.bound or self.settings
        upper_bounds = (
            signals.similarity_upper_bound("tally_a", "size_a", "tally_b", "size_b"),
            "1",
            (
                "1"
                if self.regions[-1].same_amount
                else signals.amount_match("amount_a", "amount_b")
            ),
            signals.date_proximity("day_a", "day_b", bound.decay_days),
        )
        return f"{signals.weighted_sum(bound.weights, upper_bounds)} >= {double(bound.threshold - ROUNDING_TOLERANCE)}"

    def _pairs(self, cells: Blocks, condition: str) -> DataFrame:
        """Return the pairs to score. Pruning by digit counts pays off only if pairs outnumber rows."""
        if cells.workload.pairs <= cells.workload.rows:
            return cells.pairs(condition)
        return cells.pairs(
            f"{self._within_reach()} AND {condition}", DIGIT_COUNTS_EXPR
        ).drop("tally_a", "tally_b")

    def _candidates(self, cells: Blocks, condition: str) -> DataFrame:
        """Return the `_pairs` of `cells`, splitting oversized cells by invoice number if that lowers the estimated cost."""
        workload = cells.workload
        if (
            workload.largest_block <= HUGE_CELL_ROWS
            or workload.pairs < workload.cost / 2
        ):
            return self._pairs(cells, condition)
        min_id_sim = f"array({', '.join(double(region.min_id_sim) for region in self.regions)})[block.region]"
        huge_cells, regular_cells = cells.split(
            HUGE_CELL_ROWS, f"{min_id_sim} >= {double(SELECTIVE_ID_SIM)}"
        )
        sub_blocks = split_by_subsequence(huge_cells, min_id_sim)
        if sub_blocks.workload.cost >= huge_cells.workload.cost:
            return self._pairs(cells, condition)
        sub_block_pairs = self._pairs(
            sub_blocks,
            f"id_a < id_b AND {condition}" if huge_cells.within else condition,
        )
        return self._pairs(regular_cells, condition).unionByName(
            sub_block_pairs.distinct()
        )


def split_by_subsequence(cells: Blocks, min_id_sim: str) -> Blocks:
    """Split each cell so that any two of its rows with invoice number similarity >= `min_id_sim` share a sub-block.

    Two such numbers have a common subsequence whose length follows from their sizes, so each row is indexed by all its
    subsequences of that length. Size combinations with too few rows to justify the cost use length 0, which leaves all
    their rows in one block.
    """
    size_counts = (
        aggregate_by(rows, ["block", "size"], "count(*) AS n")
        for rows in (cells.left, cells.right)
    )
    left_counts, right_counts = (
        counts.withColumnsRenamed({"size": f"size{side}", "n": f"n{side}"})
        for counts, side in zip(size_counts, ("_a", "_b"), strict=True)
    )
    should_split = f"""greatest(variants_a, variants_b) <= {MAX_SUBSEQUENCES}
        AND {blocks.SHUFFLE_COST} * (n_a * variants_a + n_b * variants_b) < double(n_a) * n_b"""
    length_lookup = prepare_skew_join_lookup(
        left_counts.join(right_counts, "block")
        .selectExpr("*", f"int(ceil({min_id_sim} * (size_a + size_b) / 2)) AS common")
        .filter("common <= least(size_a, size_b)")
        .selectExpr(
            "*",
            *(
                f"{_subsequence_bound_expr(f'size{side}', 'common')} AS variants{side}"
                for side in ("_a", "_b")
            ),
        )
        .selectExpr(
            "xxhash64(block) AS cell",
            "size_a",
            "size_b",
            f"IF({should_split}, common, 0) AS common",
        )
    )

    def index_by_subsequence(rows: DataFrame, side: str) -> DataFrame:
        variants = (
            f"IF(common = 0, array(''), {deletion_variants('number', 'size - common')})"
        )
        return (
            rows.repartition(cells.tasks, "id")
            .join(
                length_lookup, F.expr(f"xxhash64(block) = cell AND size = size{side}")
            )
            .selectExpr("*", f"explode({variants}) AS variant")
            .withColumn(
                "block",
                F.struct("block", "block.region", "size_a", "size_b", "variant"),
            )
            .select(rows.columns)
        )

    return Blocks(
        index_by_subsequence(cells.left, "_a"), index_by_subsequence(cells.right, "_b")
    )


def _subsequence_bound_expr(size: str, length: str) -> str:
    """Build SQL for a close upper bound on the number of `length` subsequences in a string of `size`; null if too large."""
    deletions = f"({size} - {length})"
    return f"pow({size} - ({deletions} - 1) / 2, {deletions}) / factorial({deletions})"
