"""Detect invoices with overlapping line items, regardless of their headers, using an exact multiset similarity join.

Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008): with lines sorted by ascending frequency, two similar invoices
must share a line in their prefixes. Candidates are therefore joined only on prefix lines and nearby dates. Frequent
lines sort last and generate candidates only for invoices that consist largely of them. Skewed line keys are split into
tiles, and no step collects all lines of an invoice in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from billsift.functions.text import digest
from billsift.operators.blocks import Blocks, order_pair_sides
from billsift.operators.duplicate_graph import DuplicateGraph
from billsift.operators.frames import prepare_skew_join_lookup, aggregate_by
from billsift.operators.scoring import RECORD_ID_ALIASES
from billsift.session import materialize, run_concurrently
from billsift.settings import DEFAULT_MATCH_SETTINGS, MatchSettings

# Two lines match if all of these columns are exactly equal (null-safe).
LINE_COLUMNS = ("description", "qty", "unit_price", "line_total")
# Lines of similar frequency are hashed into this many tiers, which sets the granularity of the line ordering.
TIERS_PER_LEVEL = 64
# Sentinel date bands that let an undated invoice match any date, as the shorter and the longer side respectively.
_UNDATED, _ALL_DATES = 2**40, 2**40 + 1


@dataclass(frozen=True)
class OverlapSettings:
    """Overlap thresholds: at least `percent` Jaccard similarity of lines, and dates at most `max_gap` days apart."""

    percent: int = 50
    max_gap: int = 29

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.max_gap < 0:
            raise ValueError(
                "percent must be above 0 and at most 100, and max_gap not negative"
            )


def find_rebilled_invoices(
    invoices: DataFrame,
    line_items: DataFrame,
    overlap_settings: OverlapSettings = OverlapSettings(),
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
) -> DataFrame:
    """Return the pairs from `find_overlapping_invoices` whose headers differ too much to be flagged as duplicates."""
    pairs, graph = run_concurrently(
        invoices.sparkSession,
        lambda: find_overlapping_invoices(invoices, line_items, overlap_settings),
        lambda: DuplicateGraph.of(invoices, settings).materialized(),
    )
    return graph.mark(pairs, "is_flagged").filter("NOT is_flagged").drop("is_flagged")


def find_overlapping_invoices(
    invoices: DataFrame,
    line_items: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Return all overlapping invoice pairs with their line counts, `shared_lines` and Jaccard similarity (`overlap`).

    Repeated lines count once per occurrence, and the smaller of the two counts is treated as shared. A null date
    matches any date. Orphaned lines are ignored. Lines are compared by a 128-bit digest.
    """
    line_index = materialize(_build_shared_line_index(invoices, line_items))
    pairs = _candidates(_with_overlap_upper_bound(line_index), settings)
    # Look up the lines of the shorter invoice (side b) in the longer one.
    probe_lines = pairs.join(
        line_index.selectExpr("id AS id_b", "line", "copies AS sought"), "id_b"
    )
    matched_lines = probe_lines.join(
        line_index.selectExpr("id AS id_a", "line", "copies"), ["id_a", "line"]
    )
    shared_counts = aggregate_by(
        matched_lines, pairs.columns, "sum(least(sought, copies)) AS shared_lines"
    )
    similar_pairs = shared_counts.filter(
        _min_overlap_condition("shared_lines", "lines_a", "lines_b", settings.percent)
    )
    overlap_expr = "shared_lines / (lines_a + lines_b - shared_lines) AS overlap"
    ordered_pairs = order_pair_sides(
        similar_pairs, "id", ["id", "lines"], "shared_lines", overlap_expr
    ).withColumnsRenamed(RECORD_ID_ALIASES)
    return ordered_pairs.select(
        *RECORD_ID_ALIASES.values(), "lines_a", "lines_b", "shared_lines", "overlap"
    )


def _build_shared_line_index(invoices: DataFrame, line_items: DataFrame) -> DataFrame:
    """Index each `line` that occurs in multiple records, with its count per invoice (`copies`) and frequency `tier`.

    Each row also has the invoice's `day` and total line count (`lines`), which includes unshared lines.
    """
    line_counts = materialize(
        aggregate_by(
            line_items,
            ["record_id AS id", f"{digest(*LINE_COLUMNS)} AS line"],
            "count(*) AS copies",
        )
    )
    tier_expr = f"int(log2(count(*))) * {TIERS_PER_LEVEL} + pmod(hash(line), {TIERS_PER_LEVEL}) AS tier"
    tiers = (
        aggregate_by(line_counts, ["line"], "count(*) AS n_holders", tier_expr)
        .filter("n_holders > 1")
        .drop("n_holders")
    )
    invoice_days = invoices.selectExpr(
        "record_id AS id", "unix_date(invoice_date) AS day"
    )
    headers = aggregate_by(line_counts, ["id"], "sum(copies) AS lines").join(
        invoice_days, "id"
    )
    tiers, headers = run_concurrently(
        invoices.sparkSession,
        lambda: prepare_skew_join_lookup(tiers),
        lambda: prepare_skew_join_lookup(headers),
    )
    return line_counts.join(tiers, "line").join(headers, "id")


def _with_overlap_upper_bound(line_index: DataFrame) -> DataFrame:
    """Add `prospect`, an upper bound on the lines shared with another invoice if this is their first common line.

    The bound is the invoice's line count in this tier and all later ones. The window processes one row per tier,
    regardless of invoice size.
    """
    tier_counts = aggregate_by(line_index, ["id", "tier"], "sum(copies) AS copies")
    upper_bounds = tier_counts.selectExpr(
        "id",
        "tier",
        "sum(copies) OVER (PARTITION BY id ORDER BY tier DESC) AS prospect",
    )
    return line_index.drop("copies").join(upper_bounds, ["id", "tier"]).drop("tier")


def _candidates(line_index: DataFrame, settings: OverlapSettings) -> DataFrame:
    """Return the distinct candidate pairs that may overlap, with `lines_b <= lines_a`.

    The shorter invoice must share a larger fraction of its lines, so its prefix is shorter. It is indexed under the one
    or two date bands within `max_gap` of its date, and the longer invoice probes its own band.
    """
    percent = settings.percent
    max_gap = settings.max_gap
    prefix_lines = materialize(
        line_index.filter(f"100 * prospect >= {percent} * lines")
    )
    undated_lines = prepare_skew_join_lookup(
        prefix_lines.filter("day IS NULL")
        .selectExpr("line", "true AS has_undated")
        .distinct()
    )
    prefix_lines = prefix_lines.join(undated_lines, "line", "left")

    def date_band_expr(offset_days: int) -> str:
        return f"floor((day + {offset_days}L) / {2 * max_gap + 1})"

    def assign_blocks(df: DataFrame, *band_exprs: str) -> DataFrame:
        banded = df.selectExpr(
            "*", f"explode(array_distinct(array({', '.join(band_exprs)}))) AS band"
        )
        return banded.dropna(subset="band").selectExpr(
            "struct(line, band) AS block", "id", "lines", "prospect", "day"
        )

    longer_side = assign_blocks(
        prefix_lines,
        f"coalesce({date_band_expr(0)}, {_ALL_DATES})",
        f"IF(has_undated AND day IS NOT NULL, {_UNDATED}, NULL)",
    )
    shorter_side = assign_blocks(
        prefix_lines.filter(
            _min_overlap_condition("prospect", "lines", "lines", percent)
        ),
        f"coalesce({date_band_expr(-max_gap)}, {_UNDATED})",
        date_band_expr(max_gap),
        f"IF(has_undated, {_ALL_DATES}, NULL)",
    )
    pairs = Blocks(longer_side, shorter_side).pairs(
        f"""(lines_b < lines_a OR lines_b = lines_a AND id_b < id_a)
        AND (abs(day_a - day_b) > {max_gap}) IS NOT TRUE
        AND {_min_overlap_condition("least(prospect_a, prospect_b)", "lines_a", "lines_b", percent)}"""
    )
    return pairs.select("id_a", "id_b", "lines_a", "lines_b").distinct()


def _min_overlap_condition(
    shared_lines: str, lines_a: str, lines_b: str, percent: int
) -> str:
    return f"{100 + percent} * {shared_lines} >= {percent} * ({lines_a} + {lines_b})"
