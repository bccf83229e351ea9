"""Tests that compare the classifier with the exact optimum of its objective, found by full-batch Newton's method."""

import numpy as np
import pytest

from billsift.functions.draws import ticket, extend_hashes
from billsift.schemas import PAIR_IDS, SIGNALS
from tests.brute_force import probabilities

IDS, FEATURES = list(PAIR_IDS), list(SIGNALS)


def index_by_pair(pairs):
    table = pairs.toArrow() if hasattr(pairs, "toArrow") else pairs
    return table.to_pandas().set_index(IDS, verify_integrity=True).sort_index()


@pytest.fixture(scope="module", params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_numpy_sampling_hashes_match_spark(spark):
    keys = spark.range(-50, 50).selectExpr(
        "id AS a", "IF(id % 2 = 0, id, xxhash64(id)) AS b"
    )
    hashed = keys.selectExpr(
        ticket(7, "test", "a"), "b", ticket(7, "test", "a", "b")
    ).toArrow()
    a_hashes, b_keys, expected_hashes = (column.to_numpy() for column in hashed.columns)
    np.testing.assert_array_equal(extend_hashes(a_hashes, b_keys), expected_hashes)
