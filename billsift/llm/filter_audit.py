"""Measure filter overlap and the rows removed at each step of every possible filter order.

Each document is reduced to a bitmask of the filters it fails, and documents are counted per group (`part`) and mask. A
recursive CTE then extends each filter prefix with every unused filter, tracks the applied filters in a bitmask and
computes each step's metrics from the group's counts. Shared prefixes are computed once, and no text is read twice.
"""

import string
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsift.functions.text import select_with_barrier
from billsift.llm.joins import salted_join
from billsift.llm.text_measures import extract_words
from billsift.operators.frames import aggregate_by
from billsift.session import materialize

# At this limit, the audit produces about 35,000 rows per group.
MAX_FILTERS = 7

# Failure conditions for five common filters, keyed by letter and evaluated on the output of `compute_filter_signals`.
TEXT_FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct_words < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_characters",
    "D": "has_symbol",
    "E": "is_copy",
}


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, str],
    group_expr: str = "''",
    losses: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per group (`part`), permutation of filter letters (`filter_order`) and one-based `step`.

    `filters` maps uppercase letters to failure conditions; a null result passes. `group_expr` is the SQL expression
    for `part`, with null treated as an empty string. The row counts within each group are:

    - `kept`: rows remaining after this step.
    - `removed`: rows removed at this step.
    - `redundant`: rows that fail this step's filter but were already removed.
    - `unique_fails`: rows that fail only this step's filter.
    - each key in `losses`: rows removed at this step that meet the corresponding condition.
    - `shapley`: rows removed by this step's filter, summed over all orders (Shapley value times the number of orders).

    Duplicate rows are counted separately, and empty input gives empty output. Only referenced columns are read.
    """
    if not 0 < len(filters) <= MAX_FILTERS or not set(filters) <= set(
        string.ascii_uppercase
    ):
        raise ValueError(
            f"there must be 1 to {MAX_FILTERS} filters, each named by one letter from A to Z"
        )
    losses = losses or {}
    mask_expr = " | ".join(
        f"IF({condition}, {1 << i}, 0)" for i, condition in enumerate(filters.values())
    )
    count_conditions = {"n": "true"} | {
        f"loss_{i}": condition for i, condition in enumerate(losses.values())
    }
    mask_counts = aggregate_by(
        df,
        [f"coalesce(string({group_expr}), '') AS part", f"{mask_expr} AS mask"],
        *(
            f"count_if({condition}) AS {name}"
            for name, condition in count_conditions.items()
        ),
    )
    counts_by_group = materialize(
        aggregate_by(
            mask_counts,
            ["part"],
            f"collect_list(struct(mask, {', '.join(count_conditions)})) AS cells",
        )
    )
    steps = materialize(
        df.sparkSession.sql(
            _build_prefix_query(list(filters), list(count_conditions)[1:]),
            cells=counts_by_group,
        )
    )

    filter_orders = steps.filter(f"length(prefix) = {len(filters)}").selectExpr(
        "part",
        "prefix AS filter_order",
        f"explode(sequence(1, {len(filters)})) AS step",
    )
    audit = filter_orders.withColumn("prefix", F.left("filter_order", "step")).join(
        steps, ["part", "prefix"]
    )
    shapley_expr = "sum(removed) OVER (PARTITION BY part, right(prefix, 1)) AS shapley"
    loss_aliases = dict(zip(list(count_conditions)[1:], losses, strict=True))
    return audit.selectExpr("* EXCEPT (prefix)", shapley_expr).withColumnsRenamed(
        loss_aliases
    )


def compute_filter_signals(docs: DataFrame, *carried: str) -> DataFrame:
    """Return each row's `doc_id`, the `carried` passthrough columns and the full-text signals used by `TEXT_FILTERS`.

    Words are split on ASCII whitespace and are case-sensitive. Null text is treated as empty. `is_copy` is true if a
    row with a smaller id has the same text, by SHA-256, so it is false for null ids and rows tied for the smallest id.
    A signal replaces any passthrough column with the same name.
    """
    texts = docs.select(
        F.struct("doc_id", *carried).alias("own"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    text_stats = materialize(
        texts.selectExpr(
            "*", select_with_barrier(f"{extract_words('text')} AS words")
        ).selectExpr(
            "own",
            "bigint(size(words)) AS n_words",
            "bigint(size(array_distinct(words))) AS n_distinct_words",
            "bigint(regexp_count(text, '[A-Z]')) AS n_capitals",
            "bigint(length(text)) AS n_characters",
            "text RLIKE '[#$%&*|]' AS has_symbol",
            "unhex(sha2(text, 256)) AS digest",
        )
    )
    digest_groups = aggregate_by(
        text_stats, ["digest"], "min(own.doc_id) AS original", "count(*) AS n_rows"
    )
    joined = salted_join(
        text_stats,
        digest_groups.filter("n_rows > 1").drop("n_rows"),
        "digest",
        ["own"],
        "left",
    )
    signals = joined.selectExpr(
        "* EXCEPT (digest, original)", "(own.doc_id > original) IS TRUE AS is_copy"
    )
    signal_cols = signals.drop("own").columns
    return signals.withColumn("own", F.col("own").dropFields(*signal_cols)).select(
        "own.*", *signal_cols
    )


def _build_prefix_query(letters: list[str], loss_cols: list[str]) -> str:
    """Build a query over `{cells}` for each prefix's last step. `LIMIT ALL` disables Spark's recursion row limit."""

    def build_count_expr(count_field: str, condition: str) -> str:
        return f"aggregate(cells, 0L, (total, cell) -> total + IF({condition}, cell.{count_field}, 0))"

    fails_current = "(cell.mask & bit) <> 0"
    passes_previous = "(cell.mask & applied) = 0"
    metrics = {
        "kept": build_count_expr("n", f"{passes_previous} AND NOT {fails_current}"),
        "removed": build_count_expr("n", f"{passes_previous} AND {fails_current}"),
        "redundant": build_count_expr(
            "n", f"NOT {passes_previous} AND {fails_current}"
        ),
        "unique_fails": build_count_expr("n", "cell.mask = bit"),
        **{
            loss_col: build_count_expr(
                loss_col, f"{passes_previous} AND {fails_current}"
            )
            for loss_col in loss_cols
        },
    }
    filter_structs = ", ".join(
        f"struct('{letter}', {1 << i})" for i, letter in enumerate(letters)
    )
    return f"""
        WITH RECURSIVE steps(part, prefix, applied, {", ".join(metrics)}) AS (
            SELECT part, '', 0, {", ".join(["0L"] * len(metrics))} FROM {{cells}}
            UNION ALL
            SELECT part, concat(prefix, letter), applied | bit, {", ".join(metrics.values())}
            FROM steps JOIN {{cells}} USING (part)
                LATERAL VIEW inline(array({filter_structs})) filters AS letter, bit
            WHERE (applied & bit) = 0
        )
        SELECT * EXCEPT (applied) FROM steps LIMIT ALL
    """
