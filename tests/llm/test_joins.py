"""Tests that every sparse join strategy returns the same rows as a regular join and shuffles only when needed."""

from collections import Counter

import pyarrow as pa
import pytest

from billsift.llm import joins
from billsift.session import materialize
from tests.compare import row_counts
from tests.llm.corpora import make_df

CHANGES_SCHEMA = pa.schema({"doc_id": pa.int64(), "change": pa.string()})
JOIN_STRATEGIES = {
    "broadcast": {},
    "sieve": {"BROADCAST_BYTES": 0},
    "sieve with collisions": {"BROADCAST_BYTES": 0, "SIEVE_BITS": 128},
    "shuffle": {"BROADCAST_BYTES": 0, "SIEVE_BITS": 1},
}


@pytest.mark.parametrize("way", JOIN_STRATEGIES)
def test_all_join_strategies_return_same_rows(spark, many_tasks, monkeypatch, way):
    for name, value in JOIN_STRATEGIES[way].items():
        monkeypatch.setattr(joins, name, value)
    rows = [(n, f"text {n}") for n in [*range(-100, 100), 5, 6, None, None]]
    changes_by_id = {n: f"change {n}" for n in [*range(-100, 150, 5), None]}
    docs = materialize(make_df(spark, rows))
    changes_df = materialize(make_df(spark, changes_by_id.items(), CHANGES_SCHEMA))
    left_join_df, anti_join_df = (
        joins.sparse_join(docs, changes_df, ["doc_id"], how, "length(change)")
        for how in ("left", "left_anti")
    )
    plan = left_join_df._jdf.queryExecution().executedPlan().toString()
    assert ("hashpartitioning(coalesce(doc_id" in plan) == (way != "broadcast")
    assert ("sieve_bits" in plan) == ("sieve" in way)
    assert row_counts(left_join_df) == Counter(
        (n, text, changes_by_id.get(n)) for n, text in rows
    )
    assert row_counts(anti_join_df) == Counter(
        row for row in rows if row[0] not in changes_by_id
    )
