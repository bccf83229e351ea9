"""Graph algorithms over record pairs that scale to long paths and high-degree nodes."""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billsift.functions.draws import ticket
from billsift.functions.forest import contract_edges
from billsift.operators.frames import (
    prepare_skew_join_lookup,
    aggregate_by,
    with_group_aggregates,
)
from billsift.session import materialize

MAX_FINAL_PASS_EDGES = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `id` in the edge list (`id_a`, `id_b`) with the lowest id in its connected `component`.

    In each pass, every task contracts its own edges, then contracted nodes that share a member are linked. A task
    keeps the node with the lowest random priority, so each pass removes a constant fraction of the nodes and never
    adds edges (randomised contraction; Boegeholz, Brand and Todor, 2020). Once a count shows that the remaining edges
    fit in one task, a final pass runs on a single partition.
    """
    id_type = edges.schema["id_a"].dataType.simpleString()
    root_mappings, is_final_pass = [], False
    for iteration in itertools.count():
        prioritized = _with_random_priorities(edges, iteration)
        # Rebalancing splits the skewed partition of a high-degree node.
        partitioned = (
            prioritized.coalesce(1)
            if is_final_pass
            else prioritized.hint("rebalance", "owner")
        )
        contracted = materialize(
            partitioned.drop("owner").mapInArrow(
                contract_edges, f"id {id_type}, root {id_type}"
            )
        )
        # A node has at most one row per task, so this window stays small even for high-degree nodes.
        parents = contracted.withColumn(
            "parent", F.min("root").over(Window.partitionBy("id"))
        )
        edges = materialize(
            parents.filter("root <> parent")
            .selectExpr("root AS id_a", "parent AS id_b")
            .distinct()
        )
        root_mappings.append(aggregate_by(contracted, ["id"], "min(root) AS root"))
        if not (n_remaining := edges.count()):
            break
        is_final_pass = n_remaining <= MAX_FINAL_PASS_EDGES

    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        root_lookup = prepare_skew_join_lookup(roots.toDF("root", "final"))
        roots = mapping.join(root_lookup, "root", "left").selectExpr(
            "id", "coalesce(final, root) AS root"
        )
    return with_group_aggregates(roots, ["root"], "min(id) AS component").select(
        "id", "component"
    )


def _with_random_priorities(edges: DataFrame, iteration: int) -> DataFrame:
    """Add both endpoints' random priorities for this pass. The higher one, `owner`, is the edge's partition key."""
    return edges.selectExpr(
        "id_a",
        "id_b",
        f"{ticket(iteration, 'contraction', 'id_a')} AS ticket_a",
        f"{ticket(iteration, 'contraction', 'id_b')} AS ticket_b",
        "greatest(ticket_a, ticket_b) AS owner",
    )


def find_roots(parents: DataFrame) -> DataFrame:
    """Add `root_id` and `depth` to each record in a forest of (`record_id`, `parent_id`) rows.

    Uses pointer jumping, so a path of length n takes about log2(n) passes.
    """
    paths = materialize(parents.selectExpr("*", "parent_id AS root_id", "1L AS depth"))
    while True:
        ancestors = paths.selectExpr(
            "record_id AS root_id", "root_id AS further", "depth AS steps"
        )
        paths = materialize(
            paths.join(ancestors, "root_id", "left").selectExpr(
                *parents.columns,
                "coalesce(further, root_id) AS root_id",
                "depth + coalesce(steps, 0) AS depth",
                "steps IS NOT NULL AS moved",
            )
        )
        if paths.filter("moved").isEmpty():
            return paths.drop("moved")
