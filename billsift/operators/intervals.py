"""Point-in-time aggregation over validity intervals, without joining every point to every interval containing it.

Keys with few intervals use a plain join. For hot keys, intervals are decomposed into segment tree nodes (Bentley,
1977) and pre-aggregated per node, and each point joins only to its ancestor nodes. Each interval and point expands to
a number of rows logarithmic in the time range, and both sides spread a hot key across many tasks.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsift.operators.frames import aggregate_by

# Above this many intervals per key, a segment tree is cheaper than a plain join.
CROWDED_INTERVALS = 64


def join_point_in_time(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    aggregations: Mapping[str, str],
    end: int,
) -> DataFrame:
    """Join each row of `points` to partial aggregates that cover each interval containing its `moment` exactly once.

    Intervals are half-open integer ranges [`since`, `until`) between 0 and `end`. `aggregations` maps each value column
    to an aggregate function, such as `sum` or `min`, which the caller must reapply to the result. Both DataFrames need
    an `n_intervals` column. It only affects performance, but must be the same in all rows of a key.
    """
    height = end.bit_length()
    is_hot_key = f"n_intervals > {CROWDED_INTERVALS}"
    levels = f"sequence(0, {height})"

    def ancestor_expr(point: str) -> str:
        return f"shiftright({point} + {2**height}L, level)"

    # At each level, only the two boundary nodes can be fully inside the interval while their parents are not.
    start_node = f"({ancestor_expr('since - 1')} + 1)"
    stop_node = ancestor_expr("until")
    boundary_nodes = f"array_compact(array(IF({start_node} % 2 = 1, {start_node}, NULL), IF({stop_node} % 2 = 1, {stop_node} - 1, NULL)))"
    covering_nodes = f"flatten(transform(filter({levels}, level -> {start_node} < {stop_node}), level -> {boundary_nodes}))"
    interval_nodes = intervals.filter("since < until").selectExpr(
        "*", f"explode(IF({is_hot_key}, {covering_nodes}, array(0L))) AS node"
    )
    node_aggregates = aggregate_by(
        interval_nodes,
        [
            f"{key} AS own_key",
            "node AS own_node",
            "IF(node = 0, since, 0) since",
            f"IF(node = 0, until, {end}L) until",
        ],
        *(
            f"{aggregate}({column}) AS {column}"
            for column, aggregate in aggregations.items()
        ),
    )
    ancestors = f"transform({levels}, level -> {ancestor_expr('moment')})"
    point_nodes = points.selectExpr(
        "*", f"explode(IF({is_hot_key}, {ancestors}, array(0L))) AS node"
    )
    # Null-safe equality forces a separate shuffle of the node aggregates, so that AQE can split a skewed partition.
    join_condition = F.expr(
        f"{key} <=> own_key AND node = own_node AND since <= moment AND moment < until"
    )
    return point_nodes.join(node_aggregates, join_condition).select(
        *points.columns, *aggregations
    )
