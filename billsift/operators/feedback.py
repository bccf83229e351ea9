"""Select pairs for manual review and evaluate the detector against reviewer verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsift.functions.numbers import f1_score, share
from billsift.operators.duplicate_graph import DuplicateGraph
from billsift.operators.frames import get_latest_per_key, aggregate_by
from billsift.operators.scoring import RECORD_ID_ALIASES, score_listed_pairs
from billsift.schemas import PAIR_IDS
from billsift.settings import DEFAULT_MATCH_SETTINGS, SEED, MatchSettings


def sample_pairs_for_review(
    graph: DuplicateGraph, pairs_per_band: int = 100, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of up to `pairs_per_band` flagged pairs in each of three confidence bands."""
    graph = graph.materialized()
    band_expr = "CASE WHEN confidence >= 1 THEN 'identical' WHEN confidence >= 0.95D THEN 'high' ELSE 'low' END"
    band_counts = F.broadcast(
        aggregate_by(
            graph.links, [f"{band_expr} AS stratum"], "sum(n_pairs) AS band_pairs"
        )
    )
    sampled = graph.sample(band_expr, pairs_per_band, seed).withColumnsRenamed(
        RECORD_ID_ALIASES
    )
    return sampled.join(band_counts, "stratum").selectExpr(
        "stratum AS band",
        "bigint(row_number() OVER (PARTITION BY stratum ORDER BY record_id_a, record_id_b)) AS seq",
        "band_pairs",
        *PAIR_IDS,
        "confidence",
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest conclusive verdict for each unordered pair of two different records.

    `label` is 1 for duplicate and 0 for distinct.
    """
    conclusive = reviews.filter(
        "verdict IN ('duplicate', 'distinct') AND record_id_a <> record_id_b"
    ).selectExpr(
        "least(record_id_a, record_id_b) AS record_id_a",
        "greatest(record_id_a, record_id_b) AS record_id_b",
        "bigint(verdict = 'duplicate') AS label",
        "reviewed_at",
        "review_id",
    )
    return get_latest_per_key(conclusive, PAIR_IDS, "reviewed_at", "review_id").select(
        *PAIR_IDS, "label"
    )


def exclude_dismissed_pairs(flagged_pairs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Drop the flagged pairs whose latest conclusive verdict is `distinct`."""
    return flagged_pairs.join(
        get_latest_verdicts(reviews).filter("label = 0"), list(PAIR_IDS), "left_anti"
    )


def get_unreviewed_pairs(flagged_pairs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the flagged pairs that have no conclusive verdict yet."""
    return flagged_pairs.join(get_latest_verdicts(reviews), list(PAIR_IDS), "left_anti")


def compute_threshold_curve(
    reviews: DataFrame,
    invoices: DataFrame,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
) -> DataFrame:
    """Compute precision, recall and F1 on the reviewed pairs, using each distinct confidence as a threshold."""
    reviewed_pairs = score_listed_pairs(
        get_latest_verdicts(reviews), invoices, settings
    )
    counts = aggregate_by(
        reviewed_pairs,
        ["confidence AS threshold"],
        "count(*) AS n",
        "sum(label) AS n_confirmed",
    )
    # Confidence has four decimal places, so these unpartitioned windows process at most about 10,000 rows.
    cumulative_counts = counts.selectExpr(
        "threshold",
        "sum(n) OVER (ORDER BY threshold DESC) AS flagged",
        "sum(n_confirmed) OVER (ORDER BY threshold DESC) AS confirmed",
        "sum(n_confirmed) OVER () AS all_confirmed",
    )
    return cumulative_counts.selectExpr(
        "* EXCEPT (all_confirmed)",
        f"{share('confirmed', 'flagged')} AS precision",
        f"{share('confirmed', 'all_confirmed')} AS recall",
        f"{f1_score('precision', 'recall')} AS f1",
    )
