"""General-purpose DataFrame helpers shared across operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.schemas import Table
from billsift.session import materialize

# Maximum number of rows to broadcast: tens of megabytes for a few narrow columns.
BROADCAST_ROWS = 1_000_000


def get_parallelism(rows: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's Spark session."""
    return rows.sparkSession.sparkContext.defaultParallelism


def create_empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the schema of `table`."""
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {column}"
        for column, data_type in table.types.items()
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(summaries)
    return unioned.selectExpr(
        *(f"max({column}) AS {column}" for column in unioned.columns)
    )


def aggregate_by(rows: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by `keys` and compute `agg_exprs`, both given as Spark SQL expressions."""
    return rows.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Add group-level aggregates to each row, like a window function but without holding a whole group in one task.

    `rows` is scanned twice. The null-safe join condition gives the summary a separate shuffle, which adaptive query
    execution (AQE) needs in order to split a skewed partition.
    """
    summary = aggregate_by(rows, [f"{key} AS group_{key}" for key in keys], *agg_exprs)
    join_condition = F.expr(" AND ".join(f"{key} <=> group_{key}" for key in keys))
    return rows.join(summary, join_condition).drop(*(f"group_{key}" for key in keys))


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], *order_by: str
) -> DataFrame:
    """Return the row with the greatest `order_by` values per key. Each task keeps one row per key before shuffling."""
    value_columns = ", ".join(column for column in rows.columns if column not in keys)
    latest = aggregate_by(
        rows,
        keys,
        f"max_by(struct({value_columns}), struct({', '.join(order_by)})) AS latest",
    )
    return latest.select(*keys, "latest.*")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is at most `BROADCAST_ROWS`. Meant for narrow rows, like ids and counts."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def prepare_skew_join_lookup(rows: DataFrame) -> DataFrame:
    """Prepare a narrow lookup DataFrame for a join with a table that has skewed keys.

    If the lookup is too large to broadcast, materializing it gives it a separate shuffle, which adaptive query
    execution (AQE) needs in order to split the other side's skewed partitions.
    """
    return broadcast_if_small(materialize(rows))


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter out rows whose `key` is not in `keys_df` during the scan, if `keys_df` is small enough to broadcast.

    This is only an optimization for a subsequent join: rows with non-matching keys may remain.
    """
    if keys_df.count() > BROADCAST_ROWS:
        return rows
    key_hashes = F.broadcast(keys_df.selectExpr(f"xxhash64({key}) AS wanted_hash"))
    return rows.join(key_hashes, F.expr(f"xxhash64({key}) = wanted_hash"), "left_semi")
