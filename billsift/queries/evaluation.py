"""Queries that evaluate duplicate detection against ground truth labels and reviewer verdicts."""

from pyspark.sql import DataFrame, SparkSession

from billsift.operators import feedback, grading, labels
from billsift.operators.duplicate_graph import DuplicateGraph
from billsift.operators.linkage import flag_duplicates
from billsift.operators.tuning import evaluate_weight_grid
from billsift.plans.detect import grade
from billsift.queries.workspace import scratch_store
from billsift.settings import DEFAULT_MATCH_SETTINGS
from billsift.sources.parquet import ParquetLedger


def true_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct unordered pairs labelled as duplicates."""
    return labels.true_pairs(ParquetLedger(spark, folder).ground_truth)


def answer_key_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Count ground truth labels by problem family and type."""
    return labels.summarize_labels(ParquetLedger(spark, folder).ground_truth)


def duplicate_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Join each labelled duplicate to its original invoice."""
    ledger = ParquetLedger(spark, folder)
    return labels.get_duplicate_evidence(ledger.ground_truth, ledger.invoices)


def label_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each labelled duplicate to its root invoice."""
    return labels.find_label_roots(ParquetLedger(spark, folder).ground_truth)


def job_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the detector at its best threshold with the exact-match baseline."""
    return grade(spark, scratch_store(spark, folder)).rows


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 at nine thresholds."""
    return grading.sweep_thresholds(
        ParquetLedger(spark, folder).invoices, true_pairs(spark, folder)
    )


def threshold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 at the default threshold. Much cheaper than sweeping down to 0.50."""
    invoices = ParquetLedger(spark, folder).invoices
    return grading.sweep_thresholds(
        invoices, true_pairs(spark, folder), [DEFAULT_MATCH_SETTINGS.threshold]
    )


def exact_match_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall for a standard ERP duplicate check, without fuzzy matching."""
    return grading.compute_exact_match_baseline(
        ParquetLedger(spark, folder).invoices, true_pairs(spark, folder)
    )


def pair_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify pairs as true positives, false positives or false negatives, with the cause of each false negative."""
    invoices = ParquetLedger(spark, folder).invoices
    return grading.classify_pair_outcomes(
        flag_duplicates(invoices), invoices, true_pairs(spark, folder)
    )


def recall_by_trick(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the recall of fuzzy and exact matching on labelled duplicates, by problem type."""
    ledger = ParquetLedger(spark, folder)
    return grading.compute_recall_by_problem_type(ledger.invoices, ledger.ground_truth)


def blocking_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compare five blocking keys by candidate pair count and maximum achievable recall."""
    return grading.compare_block_keys(
        ParquetLedger(spark, folder).invoices, true_pairs(spark, folder)
    )


def weight_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate a grid of 969 weight combinations against the ground truth."""
    return evaluate_weight_grid(
        ParquetLedger(spark, folder).invoices, true_pairs(spark, folder)
    )


def cluster_grading(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate duplicate detection at the cluster level."""
    predicted_clusters = DuplicateGraph.of(
        ParquetLedger(spark, folder).invoices
    ).clusters()
    return grading.evaluate_clusters(predicted_clusters, true_pairs(spark, folder))


def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 100 flagged pairs per confidence band for manual review."""
    return feedback.sample_pairs_for_review(
        DuplicateGraph.of(ParquetLedger(spark, folder).invoices)
    )


def threshold_from_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each candidate threshold against the manually reviewed pairs."""
    ledger = ParquetLedger(spark, folder)
    return feedback.compute_threshold_curve(ledger.pair_reviews, ledger.invoices)
