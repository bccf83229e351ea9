"""Evaluate the duplicate detector against ground truth labels.

True positives are counted by scoring the labelled pairs directly, which is linear in the number of labels. Predicted
pairs are only counted, so they are never shuffled for a join.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsift.functions.names import normalize_name
from billsift.functions.numbers import (
    double,
    f1_score,
    count_unordered_pairs,
    round_exact,
    share,
    total,
)
from billsift.functions.text import literal, array_literal
from billsift.operators.duplicate_graph import DuplicateGraph
from billsift.operators.frames import (
    prefilter_by_keys,
    cross_join_summaries,
    union_by_name,
    aggregate_by,
)
from billsift.operators.graphs import connected_components
from billsift.operators.labels import get_duplicate_labels
from billsift.operators.linkage import EXACT_MATCH_KEY
from billsift.operators.scoring import (
    join_pair_fields,
    block_key,
    select_match_fields,
    with_scores,
)
from billsift.schemas import PAIR_IDS
from billsift.session import materialize
from billsift.settings import DEFAULT_MATCH_SETTINGS, DUPLICATE_DEFECTS, MatchSettings

# Default confidence thresholds for a threshold sweep.
SWEEP_THRESHOLDS = (0.95, 0.90, 0.85, 0.80, 0.75, 0.70, 0.65, 0.60, 0.50)

# Candidate blocking keys, as Spark SQL expressions over invoice columns.
BLOCK_KEYS = {
    "none": (),
    "party": ("party_id",),
    "party_amount": ("party_id", "invoice_amount"),
    "party_month": ("party_id", "trunc(invoice_date, 'month')"),
    "name": (normalize_name("party_name"),),
}


def enrich_labelled_pairs(
    pairs: DataFrame,
    invoices: DataFrame,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
) -> DataFrame:
    """Add both invoices' match fields to each labelled pair, along with the flags that need no scoring.

    `is_valid`: the pair references two distinct, existing invoices. `is_candidate`: they also share a block.
    `is_exact`: the pair is valid and an exact match.
    """
    fields = select_match_fields(
        _filter_referenced_invoices(pairs, invoices),
        settings.block_on,
        f"{block_key(EXACT_MATCH_KEY)} AS exact",
    )
    return join_pair_fields(pairs, fields, "left").selectExpr(
        "*",
        "(id_a <> id_b) IS TRUE AS is_valid",
        "is_valid AND block_a = block_b AS is_candidate",
        "is_valid AND exact_a = exact_b AS is_exact",
    )


def score_labelled_pairs(
    pairs: DataFrame,
    invoices: DataFrame,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
) -> DataFrame:
    """Add scores and the `enrich_labelled_pairs` flags to each pair. Scores are only meaningful for valid pairs."""
    enriched = enrich_labelled_pairs(pairs, invoices, settings)
    return with_scores(
        enriched, settings, *pairs.columns, "is_valid", "is_candidate", "is_exact"
    )


def _filter_referenced_invoices(pairs: DataFrame, invoices: DataFrame) -> DataFrame:
    """Prefilter invoices by the ids in `pairs` to avoid shuffling the whole ledger.

    The label set is usually small, but Spark cannot broadcast the preserved side of an outer join.
    """
    return prefilter_by_keys(
        invoices,
        pairs.selectExpr("explode(array(record_id_a, record_id_b)) AS record_id"),
        "record_id",
    )


def sweep_thresholds(
    invoices: DataFrame,
    truth: DataFrame,
    thresholds: Sequence[float] | None = None,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
) -> DataFrame:
    """Compute precision, recall and F1 per threshold from one search. Recall counts pairs lost to blocking as misses."""
    thresholds = thresholds or SWEEP_THRESHOLDS
    link_counts = DuplicateGraph.link_counts(
        invoices, replace(settings, threshold=min(thresholds))
    )
    return evaluate_links(
        link_counts, score_labelled_pairs(truth, invoices, settings), thresholds
    )


def evaluate_links(
    link_counts: DataFrame, labelled: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute sweep metrics from `link_counts` at the lowest threshold and true pairs from `score_labelled_pairs`."""
    pair_counts = union_by_name(
        [
            link_counts.select("confidence", "n_pairs"),
            labelled.selectExpr(
                "IF(is_candidate, confidence, NULL) AS confidence", "1L AS n_true"
            ),
        ]
    )
    threshold_structs = (f"""named_struct(
            'threshold', {threshold},
            'flagged', {total(f"IF(confidence >= {threshold}, n_pairs, 0)")},
            'true_positives', {total(f"IF(confidence >= {threshold}, n_true, 0)")}
        )""" for threshold in map(double, thresholds))
    counts = pair_counts.selectExpr(
        f"array({', '.join(threshold_structs)}) AS counts", "count(n_true) AS n_true"
    )
    metrics = counts.selectExpr("inline(counts)", "n_true").selectExpr(
        "*",
        f"{share('true_positives', 'flagged')} AS precision",
        f"{share('true_positives', 'n_true')} AS recall",
        f"{f1_score('precision', 'recall')} AS f1",
    )
    return metrics.selectExpr(
        "threshold",
        "flagged",
        "true_positives",
        "flagged - true_positives AS false_positives",
        "n_true - true_positives AS missed",
        *(
            f"{round_exact(metric)} AS {metric}"
            for metric in ("precision", "recall", "f1")
        ),
    )


def select_best_threshold(sweep: DataFrame) -> DataFrame:
    """Return the sweep row with the highest F1, breaking ties by the highest threshold."""
    return sweep.orderBy(F.desc("f1"), F.desc("threshold")).limit(1)


def count_pairs(
    invoices: DataFrame, key: Sequence[str], output_column: str
) -> DataFrame:
    """Count the invoice pairs that share `key` from group sizes alone, returning one row with `output_column`."""
    return aggregate_by(invoices, key, "count(*) AS n").selectExpr(
        f"{total(count_unordered_pairs('n'))} AS {output_column}"
    )


def compute_exact_match_baseline(invoices: DataFrame, truth: DataFrame) -> DataFrame:
    """Return one row of exact-match metrics, the baseline for the fuzzy detector."""
    return evaluate_exact_matching(invoices, enrich_labelled_pairs(truth, invoices))


def evaluate_exact_matching(invoices: DataFrame, labelled: DataFrame) -> DataFrame:
    """Like `compute_exact_match_baseline`, for true pairs already processed by `enrich_labelled_pairs`."""
    counts = cross_join_summaries(
        count_pairs(invoices, EXACT_MATCH_KEY, "exact_flagged"),
        labelled.selectExpr(
            "count_if(is_exact) AS exact_true_positives", "count(*) AS n_true_pairs"
        ),
    )
    return counts.selectExpr(
        "n_true_pairs",
        "exact_flagged",
        "exact_true_positives",
        f"{round_exact(share('exact_true_positives', 'exact_flagged'))} AS exact_precision",
        f"{round_exact(share('exact_true_positives', 'n_true_pairs'))} AS exact_recall",
    )


def compute_recall_by_problem_type(
    invoices: DataFrame,
    ground_truth: DataFrame,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
) -> DataFrame:
    """Count the labels per problem type, and how many are found by the detector and by exact matching."""
    labels = get_duplicate_labels(ground_truth).select("problem_type", *PAIR_IDS)
    return count_by_problem_type(
        score_labelled_pairs(labels, invoices, settings).selectExpr(
            "problem_type",
            f"is_candidate AND confidence >= {double(settings.threshold)} AS caught",
            "is_exact AS exact_caught",
        )
    )


def count_by_problem_type(outcomes: DataFrame) -> DataFrame:
    """Return one row per known duplicate `problem_type`, with its row count and the true count of each flag column."""
    flags = [column for column in outcomes.columns if column != "problem_type"]
    row_exprs = (
        ", ".join(
            [
                literal(problem_type),
                *(
                    f"count_if(problem_type = '{problem_type}' AND {flag})"
                    for flag in ["true", *flags]
                ),
            ]
        )
        for problem_type in DUPLICATE_DEFECTS
    )
    return outcomes.selectExpr(
        f"stack({len(DUPLICATE_DEFECTS)}, {', '.join(row_exprs)}) AS (trick, planted, {', '.join(flags)})"
    )


def classify_pair_outcomes(
    flagged: DataFrame,
    invoices: DataFrame,
    truth: DataFrame,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
) -> DataFrame:
    """Classify each flagged or true pair as a true positive, a false positive, or a false negative with its cause."""
    labelled = score_labelled_pairs(truth, invoices, settings)
    joined = labelled.join(
        flagged.selectExpr(*PAIR_IDS, "confidence AS flagged_at"),
        list(PAIR_IDS),
        "full",
    )
    return joined.selectExpr(
        *PAIR_IDS,
        """CASE
            WHEN is_valid IS NULL THEN 'false_alarm'
            WHEN flagged_at IS NOT NULL THEN 'caught'
            WHEN NOT is_valid THEN 'bad_label'
            WHEN NOT is_candidate THEN 'lost_by_blocking'
            ELSE 'below_threshold'
        END AS outcome""",
        "IF(is_candidate, confidence, flagged_at) AS confidence",
    )


def compare_block_keys(
    invoices: DataFrame,
    truth: DataFrame,
    keys: Mapping[str, Sequence[str]] = BLOCK_KEYS,
) -> DataFrame:
    """Compute each blocking key's candidate pair count and recall ceiling, the fraction of true pairs it retains."""
    key_exprs = (
        f"array({', '.join(f'string({part})' for part in parts or ['NULL'])})"
        for parts in keys.values()
    )
    projection = ["record_id AS id", f"array({', '.join(key_exprs)}) AS keys"]
    memberships = invoices.selectExpr(*projection).selectExpr(
        "posexplode(keys) AS (place, key)"
    )
    blocks = aggregate_by(memberships, ["place", "key"], "count(*) AS n")
    labelled = (
        join_pair_fields(
            truth,
            _filter_referenced_invoices(truth, invoices).selectExpr(*projection),
            "left",
        )
        .selectExpr("*", f"explode(sequence(0, {len(keys) - 1})) AS place")
        .selectExpr(
            "place", "(id_a <> id_b AND keys_a[place] = keys_b[place]) IS TRUE AS kept"
        )
    )
    key_indices = invoices.sparkSession.range(0, len(keys), numPartitions=1).selectExpr(
        "int(id) AS place"
    )
    return aggregate_by(
        union_by_name([blocks.drop("key"), labelled, key_indices]),
        ["place"],
        f"{total('n')} AS n_invoices",
        "count(n) AS n_blocks",
        "coalesce(max(n), 0) AS largest_block",
        f"{total(count_unordered_pairs('n'))} AS candidate_pairs",
        "count(kept) AS n_true_pairs",
        "count_if(kept) AS n_kept",
        f"{share('count_if(kept)', 'count(kept)')} AS recall_ceiling",
    ).selectExpr(f"{array_literal(keys)}[place] AS block_key", "* EXCEPT (place)")


def evaluate_clusters(predicted: DataFrame, truth: DataFrame) -> DataFrame:
    """Return one row comparing the `predicted` clusters (`record_id`, `cluster_id`) with the ground truth clusters."""
    true_clusters = connected_components(
        truth.filter("record_id_a < record_id_b").toDF("id_a", "id_b")
    )
    members = predicted.selectExpr("record_id AS id", "cluster_id AS found_in").join(
        true_clusters.toDF("id", "true_in"), "id", "full"
    )
    overlaps = materialize(
        aggregate_by(members, ["found_in", "true_in"], "count(*) AS n")
    )

    def compute_cluster_sizes(side: str, other_side: str) -> DataFrame:
        """Return each cluster's size and the cluster on the other side that fully contains it, if any."""
        clusters = overlaps.filter(f"{side}_in IS NOT NULL")
        return aggregate_by(
            clusters,
            [f"{side}_in"],
            "sum(n) AS n",
            f"IF(count(*) = 1, min({other_side}_in), NULL) AS {other_side}_in",
        )

    predicted_sizes = compute_cluster_sizes("found", "true")
    true_sizes = compute_cluster_sizes("true", "found")
    link_count_expr = total(count_unordered_pairs("n"))
    counts = cross_join_summaries(
        predicted_sizes.selectExpr(
            "count(*) AS found_clusters", f"{link_count_expr} AS found_links"
        ),
        true_sizes.selectExpr(
            "count(*) AS true_clusters", f"{link_count_expr} AS true_links"
        ),
        predicted_sizes.join(
            true_sizes, ["found_in", "true_in"], "left_semi"
        ).selectExpr("count(*) AS identical_clusters"),
        overlaps.dropna().selectExpr(f"{link_count_expr} AS shared_links"),
    )
    return counts.selectExpr(
        "found_clusters",
        "true_clusters",
        "identical_clusters",
        "found_links",
        "true_links",
        "shared_links",
        f"{share('shared_links', 'found_links')} AS precision",
        f"{share('shared_links', 'true_links')} AS recall",
    )
