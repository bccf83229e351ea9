"""Tests for physical plan properties that timing on small datasets cannot reveal."""

import re

import pytest

from billsift.operators import frames
from billsift.operators.labels import build_labelled_candidates, build_partner_lists
from tests.compare import to_sorted_tuples


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_partner_lists_stay_small_for_invoice_with_many_labels(spark):
    invoices = spark.range(300).selectExpr("id AS record_id", "'V1' AS party_id")
    true_pairs = (
        spark.range(5_000)
        .filter("id <> 7")
        .selectExpr("least(id, 7) record_id_a", "greatest(id, 7) record_id_b")
    )
    assert (
        build_partner_lists(true_pairs).selectExpr("max(size(partners))").first()[0]
        == 1
    )
    positives = (
        build_labelled_candidates(invoices, true_pairs, scored=False)
        .filter("label = 1")
        .drop("label")
    )
    assert to_sorted_tuples(positives) == to_sorted_tuples(
        true_pairs.filter("record_id_b < 300")
    )


@pytest.mark.usefixtures("many_tasks")
def test_skewed_partition_is_split_in_lookup_and_group_aggregate_joins(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, id % 100, 0) AS party"
    )
    party_counts = frames.aggregate_by(df, ["party"], "count(*) AS n")
    assert "skew=true" in get_executed_plan(
        df.join(frames.prepare_skew_join_lookup(party_counts), "party")
    )
    assert "skew=true" in get_executed_plan(
        frames.with_group_aggregates(df, ["party"], "count(*) AS n")
    )
