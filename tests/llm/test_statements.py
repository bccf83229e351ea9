"""Every corpus query expressible in SQL must exactly match its brute-force reference SQL."""

import duckdb
import pytest

from billsift.llm import queries, statements
from tests.compare import assert_same_rows, assert_same_types

REFERENCE_SQL = {
    queries.warc_round_trip: statements.WARC_ROUND_TRIP_SQL,
    queries.near_duplicate_groups: statements.NEAR_DUPLICATE_GROUPS_SQL,
    queries.deduplicated_lines: statements.DEDUPLICATED_LINES_SQL,
    queries.ranked_documents: statements.RANKED_DOCUMENTS_SQL,
    queries.rule_verdicts: statements.RULE_VERDICTS_SQL,
    queries.filter_interactions: statements.FILTER_INTERACTIONS_SQL,
}
# These are the only 32-bit integer columns.
ORDINAL_COLUMNS = ("rank", "step")


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, larger_folder, query):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark", "labels"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{larger_folder}/{table}.parquet'"
            )
        expected = connection.sql(REFERENCE_SQL[query]).to_arrow_table()
    actual = query(spark, larger_folder)
    assert_same_rows(actual, expected)
    int32_columns = [name for name, dtype in actual.dtypes if dtype == "int"]
    assert int32_columns == [name for name in ORDINAL_COLUMNS if name in actual.columns]
    assert_same_types(actual.drop(*int32_columns), expected.drop_columns(int32_columns))
