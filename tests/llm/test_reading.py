"""Tests for how the corpus queries read and repartition the documents table."""

import pytest

from billsift.llm import queries
from tests.compare import row_counts
from tests.llm.corpora import make_df, make_edge_case_documents


@pytest.mark.parametrize(
    ("n_files", "row_group_bytes", "is_dealt"),
    [(1, queries.ROW_GROUP_BYTES, True), (1, 100, False), (3, 2**40, False)],
)
def test_repartitions_only_a_single_small_file(
    spark, tmp_path, monkeypatch, n_files, row_group_bytes, is_dealt
):
    monkeypatch.setattr(queries, "ROW_GROUP_BYTES", row_group_bytes)
    source_docs = make_df(spark, make_edge_case_documents(), partitions=n_files)
    source_docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs = queries.read_documents(spark, str(tmp_path))
    assert row_counts(docs) == row_counts(source_docs)
    assert (
        "Exchange" in docs._jdf.queryExecution().executedPlan().toString()
    ) == is_dealt
