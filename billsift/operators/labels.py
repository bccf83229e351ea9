"""Ground truth labels: the invoice pairs that auditors have marked as duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsift.operators.frames import prepare_skew_join_lookup, aggregate_by
from billsift.operators.graphs import find_roots
from billsift.operators.scoring import (
    join_pair_fields,
    candidate_pairs,
    score_candidates,
)
from billsift.schemas import PAIR_IDS
from billsift.settings import DEFAULT_MATCH_SETTINGS, MatchSettings

DUPLICATE_FAMILY = "duplicate"
INTEGRITY_FAMILY = "integrity"

_EVIDENCE_COLUMNS = {
    "number": "invoice_id",
    "name": "party_name",
    "date": "invoice_date",
    "amount": "invoice_amount",
}


def get_duplicate_labels(ground_truth: DataFrame) -> DataFrame:
    """Return the duplicate labels with their ids added in canonical pair order. Both are null if `duplicate_of` is."""
    return ground_truth.filter(f"problem_family = '{DUPLICATE_FAMILY}'").selectExpr(
        "*",
        "nvl2(duplicate_of, least(record_id, duplicate_of), NULL) AS record_id_a",
        "nvl2(duplicate_of, greatest(record_id, duplicate_of), NULL) AS record_id_b",
    )


def true_pairs(ground_truth: DataFrame) -> DataFrame:
    """Return the distinct unordered pairs labelled as duplicates, without validation or transitive closure."""
    return (
        get_duplicate_labels(ground_truth)
        .filter("duplicate_of IS NOT NULL")
        .select(*PAIR_IDS)
        .distinct()
    )


def with_labels(pairs: DataFrame, truth: DataFrame) -> DataFrame:
    """Add `label`: 1 if the pair is in `true_pairs`, in either order, otherwise 0."""
    same_pair = F.expr(
        "least(record_id_a, record_id_b) = true_a AND greatest(record_id_a, record_id_b) = true_b"
    )
    return pairs.join(truth.toDF("true_a", "true_b"), same_pair, "left").selectExpr(
        "* EXCEPT (true_a, true_b)", "bigint(true_a IS NOT NULL) AS label"
    )


def build_labelled_candidates(
    invoices: DataFrame,
    truth: DataFrame,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
    scored: bool = True,
) -> DataFrame:
    """Return every candidate pair with its `label` and, if `scored`, its scores.

    Labels are joined to the invoices before pairing, which avoids shuffling the much larger set of pairs.
    """
    generate_pairs = score_candidates if scored else candidate_pairs
    return label_pairs_from_partners(
        generate_pairs(with_partners(invoices, truth), settings, "partners")
    )


def with_partners(invoices: DataFrame, truth: DataFrame) -> DataFrame:
    """Add the `partners` column from `build_partner_lists`, which is null for most invoices."""
    return invoices.join(
        prepare_skew_join_lookup(build_partner_lists(truth)), "record_id", "left"
    )


def label_pairs_from_partners(pairs: DataFrame) -> DataFrame:
    """Replace each pair's `partners` columns with a `label` that is 1 if either side lists the other."""
    is_true_pair = "array_contains(partners_a, record_id_b) OR array_contains(partners_b, record_id_a)"
    return pairs.selectExpr(
        "* EXCEPT (partners_a, partners_b)",
        f"bigint(({is_true_pair}) IS TRUE) AS label",
    )


def build_partner_lists(truth: DataFrame) -> DataFrame:
    """Convert `true_pairs` to `partners` adjacency lists, storing each pair under its lower-degree record.

    This keeps lists short even for high-degree records: the length is at most sqrt(2 * number of pairs).
    """
    endpoints = truth.selectExpr("explode(array(record_id_a, record_id_b)) AS id")
    pairs_with_degrees = join_pair_fields(
        truth, aggregate_by(endpoints, ["id"], "count(*) AS n")
    )
    return aggregate_by(
        pairs_with_degrees,
        ["IF(n_a < n_b, record_id_a, record_id_b) AS record_id"],
        "collect_list(IF(n_a < n_b, record_id_b, record_id_a)) AS partners",
    )


def summarize_labels(ground_truth: DataFrame) -> DataFrame:
    """Count labels and distinct labelled records per problem family and type."""
    return aggregate_by(
        ground_truth,
        ["problem_family", "problem_type"],
        "count(*) AS n_labels",
        "count(DISTINCT record_id) AS n_records",
    )


def get_duplicate_evidence(ground_truth: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the invoice number, party name, date and amount of each labelled duplicate and its original."""
    labels = get_duplicate_labels(ground_truth).selectExpr(
        "record_id AS record_id_a", "duplicate_of AS record_id_b", "problem_type"
    )
    enriched = join_pair_fields(
        labels.distinct(), invoices.withColumnRenamed("record_id", "id")
    )
    return enriched.selectExpr(
        "record_id_a AS record_id",
        "record_id_b AS duplicate_of",
        "problem_type",
        *(
            f"{column}{suffix} AS {role}_{field}"
            for field, column in _EVIDENCE_COLUMNS.items()
            for suffix, role in (("_a", "copy"), ("_b", "original"))
        ),
    )


def find_label_roots(ground_truth: DataFrame) -> DataFrame:
    """Find each labelled duplicate's parent (its earliest paired record) and the root invoice of that chain."""
    pairs = get_duplicate_labels(ground_truth).filter("record_id_a < record_id_b")
    return find_roots(
        aggregate_by(
            pairs, ["record_id_b AS record_id"], "min(record_id_a) AS parent_id"
        )
    )
