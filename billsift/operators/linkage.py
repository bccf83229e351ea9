"""Record linkage for detecting likely duplicate invoices."""

from dataclasses import replace

from pyspark.sql import DataFrame

from billsift.functions.numbers import double, share, total
from billsift.operators.blocks import Blocks, order_pair_sides
from billsift.operators.duplicate_graph import DuplicateGraph
from billsift.operators.frames import prefilter_by_keys, aggregate_by
from billsift.operators.scoring import (
    RECORD_ID_ALIASES,
    join_pair_fields,
    block_key,
    select_match_fields,
)
from billsift.operators.search import Search
from billsift.schemas import MONEY_SUM, PAIR_IDS, SCORES
from billsift.session import materialize, run_concurrently
from billsift.settings import DEFAULT_MATCH_SETTINGS, MatchSettings

# Columns compared by a standard ERP duplicate check.
EXACT_MATCH_KEY = ("party_id", "invoice_id", "invoice_amount")

NEAR_MISS_MIN_CONFIDENCE = 0.70


def flag_duplicates(
    invoices: DataFrame, settings: MatchSettings = DEFAULT_MATCH_SETTINGS
) -> DataFrame:
    """Return the scored within-block pairs that meet the threshold, with `record_id_a < record_id_b`."""
    return (
        DuplicateGraph.of(invoices, settings)
        .pairs()
        .withColumnsRenamed(RECORD_ID_ALIASES)
    )


def find_near_misses(
    invoices: DataFrame,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
    floor: float = NEAR_MISS_MIN_CONFIDENCE,
) -> DataFrame:
    """Return the scored pairs whose confidence is at least `floor` but below the threshold."""
    graph = DuplicateGraph.of(invoices, replace(settings, threshold=floor))
    return graph.pairs(f"confidence < {double(settings.threshold)}").withColumnsRenamed(
        RECORD_ID_ALIASES
    )


def find_cross_block_duplicates(
    invoices: DataFrame, settings: MatchSettings = DEFAULT_MATCH_SETTINGS
) -> DataFrame:
    """Return the scored cross-block pairs that meet the threshold, which `flag_duplicates` misses."""
    search = Search(
        settings,
        select_match_fields(invoices, (), f"{block_key(settings.block_on)} AS home"),
    )
    return (
        DuplicateGraph(search, condition="home_a <> home_b")
        .pairs()
        .withColumnsRenamed(RECORD_ID_ALIASES)
    )


def duplicates_involving(
    arrivals: DataFrame,
    others: DataFrame,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
) -> DataFrame:
    """Return the `flag_duplicates` pairs for the union of both DataFrames, excluding pairs entirely within `others`."""
    matches = _match_new_records(arrivals, others, settings, "record_id")
    return order_pair_sides(matches, "record_id", ["record_id"], *SCORES)


def find_duplicate_versions(
    arrivals: DataFrame,
    prior_versions: DataFrame,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
) -> DataFrame:
    """Like `duplicates_involving`, for invoice versions keyed by `change_id`. A record never matches itself."""
    matches = _match_new_records(arrivals, prior_versions, settings, "change_id")
    return order_pair_sides(
        matches, "record_id", ["id", "record_id"], "confidence"
    ).selectExpr("id_a AS change_id_a", "id_b AS change_id_b", *PAIR_IDS, "confidence")


def match_versions_to_history(
    versions: DataFrame,
    history: DataFrame,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
) -> DataFrame:
    """Match each invoice version to the other invoices in `history` that it likely duplicates."""
    version_fields = select_match_fields(
        versions, settings.block_on, "record_id", id_column="change_id"
    )
    matches = _find_cross_record_pairs(
        Search(
            settings,
            version_fields,
            select_match_fields(history, settings.block_on, "record_id"),
        )
    )
    return matches.selectExpr(
        "id_a AS change_id",
        "id_b AS matched_record_id",
        "record_id_a AS record_id",
        *SCORES,
    )


def _match_new_records(
    arrivals: DataFrame, others: DataFrame, settings: MatchSettings, id_column: str
) -> DataFrame:
    new, existing = (
        select_match_fields(df, settings.block_on, "record_id", id_column=id_column)
        for df in (arrivals, others)
    )
    within_batch_pairs, cross_batch_pairs = run_concurrently(
        arrivals.sparkSession,
        lambda: _find_cross_record_pairs(Search(settings, new)),
        lambda: _find_cross_record_pairs(Search(settings, new, existing)),
    )
    return within_batch_pairs.union(cross_batch_pairs)


def _find_cross_record_pairs(search: Search) -> DataFrame:
    return DuplicateGraph(
        search, "record_id", condition="record_id_a <> record_id_b"
    ).pairs()


def find_exact_matches(invoices: DataFrame) -> DataFrame:
    """Return the pairs with the same party, invoice number and amount (null-safe), as a standard ERP check would."""
    keyed = invoices.selectExpr(
        "record_id AS id", f"{block_key(EXACT_MATCH_KEY)} AS block", *EXACT_MATCH_KEY
    )
    key_exprs = (f"{column}_a AS {column}" for column in EXACT_MATCH_KEY)
    return (
        Blocks(keyed)
        .pairs()
        .selectExpr("id_a AS record_id_a", "id_b AS record_id_b", *key_exprs)
    )


def find_leading_zero_groups(invoices: DataFrame) -> DataFrame:
    """Find each party's groups of invoice numbers that differ only in leading zeros, regardless of amount."""
    normalized = invoices.selectExpr(
        "*", "trim(LEADING '0' FROM invoice_id) AS bare_number"
    ).filter("bare_number <> ''")
    groups = aggregate_by(
        normalized,
        ["party_id", "bare_number"],
        "count(DISTINCT invoice_id) AS n_spellings",
        "count(*) AS n_invoices",
        "min(record_id) AS first_record_id",
        "count(DISTINCT invoice_amount) AS n_amounts",
        f"CAST({total('invoice_amount')} AS {MONEY_SUM}) AS total_amount",
    )
    return groups.filter("n_spellings > 1")


def compute_line_overlap(pairs: DataFrame, line_items: DataFrame) -> DataFrame:
    """Compute each scored pair's line counts, shared line count and multiset Jaccard similarity."""
    pairs = materialize(pairs.select(*PAIR_IDS, "confidence"))
    paired_ids = pairs.selectExpr(
        "explode(array(record_id_a, record_id_b)) AS record_id"
    )
    line_counts = materialize(
        aggregate_by(
            prefilter_by_keys(line_items, paired_ids, "record_id"),
            [
                "record_id AS id",
                "struct(description, qty, unit_price, line_total) AS line",
            ],
            "count(*) AS copies",
        )
    )
    # Look up the shorter invoice's lines in the longer one, so a large invoice is not replicated for each of its pairs.
    pairs_with_sizes = join_pair_fields(
        pairs, aggregate_by(line_counts, ["id"], "sum(copies) AS n"), "left"
    ).selectExpr(
        *pairs.columns,
        "coalesce(n_a, 0) AS lines_a",
        "coalesce(n_b, 0) AS lines_b",
        "IF(lines_a <= lines_b, record_id_a, record_id_b) AS shorter",
        "IF(lines_a <= lines_b, record_id_b, record_id_a) AS longer",
    )
    joined_lines = pairs_with_sizes.join(
        line_counts.toDF("shorter", "line", "sought"), "shorter", "left"
    ).join(line_counts.toDF("longer", "line", "present"), ["longer", "line"], "left")
    overlap_counts = aggregate_by(
        joined_lines,
        [*pairs.columns, "lines_a", "lines_b"],
        "sum(least(sought, coalesce(present, 0))) AS shared_lines",
    )
    return overlap_counts.selectExpr(
        "*", f"{share('shared_lines', 'lines_a + lines_b - shared_lines')} AS overlap"
    )
