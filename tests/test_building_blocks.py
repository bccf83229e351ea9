"""Tests for row numbering, connected components and root finding, forced to run across multiple tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from billsift.operators.graphs import connected_components, find_roots
from billsift.operators.numbering import with_row_number, with_group_row_numbers
from tests import brute_force
from tests.compare import to_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_row_numbers_are_contiguous_and_skewed_key_spans_partitions(spark):
    df = spark.range(0, 9_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 500, nullif(id % 997, 3)) AS value"
    )
    numbered = with_row_number(df, [F.desc_nulls_last("value")], "n")
    assert to_sorted_tuples(numbered) == [
        (n, value) for n, (value,) in enumerate(reversed(to_sorted_tuples(df)), start=1)
    ]
    assert (
        max(
            row[1] for row in numbered.groupBy(F.spark_partition_id()).count().collect()
        )
        < 3_000
    )


def test_group_row_numbers_continue_across_partitions(spark):
    df = spark.range(0, 6_000, numPartitions=8).selectExpr(
        "IF(id % 4 = 0, nullif(id % 50, 8), 25) AS bill",
        "IF(id % 3 = 0, id % 7, NULL) AS item",
    )
    numbered = with_group_row_numbers(
        df, ["bill", "item"], {"in_bill": ["bill"], "in_item": ["bill", "item"]}
    )
    group_counts, expected = Counter(), []
    for bill, item in to_sorted_tuples(df):
        group_counts.update([bill, (bill, item)])
        expected.append((bill, item, group_counts[bill], group_counts[bill, item]))
    assert to_sorted_tuples(numbered) == expected


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [
        *((node, node + 1) for node in range(-300, 300)),
        *((5_000, leaf) for leaf in range(4_500, 4_900)),
        *(
            (rng.randrange(10_000, 10_600), rng.randrange(10_000, 10_600))
            for _ in range(330)
        ),
        (7_000, 7_000),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "id_a bigint, id_b bigint")
    )
    assert to_sorted_tuples(actual) == sorted(brute_force.components(edges).items())


def test_finds_roots_in_long_chain(spark):
    parents = spark.range(1, 300).selectExpr(
        "id AS record_id", "IF(id < 200, id - 1, 50) AS parent_id"
    )
    expected = [(n, n - 1, 0, n) if n < 200 else (n, 50, 0, 51) for n in range(1, 300)]
    assert to_sorted_tuples(find_roots(parents)) == expected
