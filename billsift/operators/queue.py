"""The review queue: validation findings and duplicate pairs merged into one ranked row per invoice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsift.functions.numbers import double, round_exact, share
from billsift.operators.checks import CHECK_ORDER_EXPR, ERROR
from billsift.operators.duplicate_graph import DuplicateGraph
from billsift.operators.frames import cross_join_summaries, union_by_name, aggregate_by
from billsift.operators.numbering import (
    SortOrder,
    with_row_number_by_key,
    with_row_number,
)
from billsift.session import materialize, run_concurrently
from billsift.settings import DEFAULT_PRIORITIES, Priorities

NEEDS_REVIEW = "needs_review"
AUTO_APPROVABLE = "auto_approvable"

DEFAULT_TOP_CASES = 10

INVOICE_DETAIL_COLUMNS = ("invoice_id", "party_name", "invoice_amount")

# An invoice's reasons are sorted by kind (findings, pairs as the earlier record, pairs as the later one), then by
# check order or descending confidence, then by the other record's ID.
_REASON_ORDER = ("kind", "place", "cause", "other_record_id")


def build_finding_reasons(
    findings: DataFrame, priorities: Priorities = DEFAULT_PRIORITIES
) -> DataFrame:
    """Return one review reason per validation finding."""
    return findings.selectExpr(
        "record_id",
        "check_name AS cause",
        "CAST(NULL AS bigint) AS other_record_id",
        "concat_ws(': ', check_name, detail) AS reason",
        f"IF(severity = '{ERROR}', {double(priorities.error)}, {double(priorities.warning)}) AS priority",
        "1 AS kind",
        f"double({CHECK_ORDER_EXPR}) AS place",
    )


def build_duplicate_reasons(pairs: DataFrame) -> DataFrame:
    """Return two review reasons per flagged pair, one for each invoice."""
    unpivoted_pairs = pairs.selectExpr(
        "confidence",
        "stack(2, 2, record_id_a, record_id_b, 3, record_id_b, record_id_a) AS (kind, record_id, other_record_id)",
    )
    return unpivoted_pairs.selectExpr(
        "record_id",
        "'duplicate' AS cause",
        "other_record_id",
        f"""concat(
            'duplicate: likely same bill as record ', other_record_id,
            ' (confidence ', {round_exact("confidence", 2)}, ')'
        ) AS reason""",
        "confidence AS priority",
        "kind",
        "-confidence AS place",
    )


def build_reasons(
    findings: DataFrame, pairs: DataFrame, priorities: Priorities = DEFAULT_PRIORITIES
) -> DataFrame:
    """Union the review reasons from validation findings and duplicate pairs. Either input may be empty."""
    return build_finding_reasons(findings, priorities).union(
        build_duplicate_reasons(pairs)
    )


def rank_reasons(reasons: DataFrame) -> DataFrame:
    """Number each invoice's reasons from `build_reasons` in the order they appear in the queue."""
    numbered = with_row_number_by_key(reasons, "record_id", _REASON_ORDER, "reason_no")
    return numbered.select(
        "record_id", "reason_no", "cause", "other_record_id", "reason", "priority"
    )


def build_queue(
    reasons: DataFrame, invoices: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one row per flagged invoice with its highest priority, concatenated reasons and any `extra_columns`."""
    cases = aggregate_by(
        reasons,
        ["record_id"],
        "max(priority) AS priority",
        "count(*) AS n_problems",
        f"array_join(sort_array(collect_list(struct({', '.join(_REASON_ORDER)}, reason))).reason, ' | ') AS reasons",
    )
    return cases.join(invoices, "record_id", "left").selectExpr(
        "record_id",
        "priority",
        "n_problems",
        *INVOICE_DETAIL_COLUMNS,
        "reasons",
        f"'{NEEDS_REVIEW}' AS verdict",
        *extra_columns,
    )


def compute_case_priorities(reasons: DataFrame) -> DataFrame:
    """Return only the `record_id` and `priority` of each queue row, without building the reason text."""
    return aggregate_by(reasons, ["record_id"], "max(priority) AS priority")


def build_top_cases(reasons: DataFrame, invoices: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` rows of `build_queue`, building the reason text for those rows only."""
    top_ids = F.broadcast(
        get_top_cases(compute_case_priorities(reasons), limit).select("record_id")
    )
    return get_top_cases(
        build_queue(
            *(df.join(top_ids, "record_id", "left_semi") for df in (reasons, invoices))
        ),
        limit,
    )


def get_queue_order() -> SortOrder:
    """Return the queue's sort order: descending priority, then `record_id`."""
    return [F.desc("priority"), "record_id"]


def get_top_cases(queue: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` rows in queue order."""
    return queue.orderBy(*get_queue_order()).limit(limit)


def rank_queue(queue: DataFrame) -> DataFrame:
    """Sort the full queue and add `queue_rank`."""
    return with_row_number(queue, get_queue_order(), "queue_rank")


def top_cases(
    findings: DataFrame,
    graph: DuplicateGraph,
    invoices: DataFrame,
    limit: int = DEFAULT_TOP_CASES,
) -> DataFrame:
    """Rank the top `limit` invoices by priority and return one row per reason, building reason text only for them."""
    findings, graph = run_concurrently(
        findings.sparkSession, lambda: materialize(findings), graph.materialized
    )
    priorities = union_by_name(
        [
            build_finding_reasons(findings),
            graph.standing().withColumnRenamed("confidence", "priority"),
        ]
    )
    # The unpartitioned window and the broadcasts below process at most `limit` rows.
    top_priorities = get_top_cases(compute_case_priorities(priorities), limit)
    top_priorities = materialize(
        top_priorities.selectExpr(
            "*",
            "bigint(row_number() OVER (ORDER BY priority DESC, record_id)) AS case_no",
        )
    )
    top_ids = F.broadcast(top_priorities.select("record_id"))

    reasons = rank_reasons(
        build_reasons(findings, graph.pairs_of(top_ids)).join(top_ids, "record_id")
    )
    cases = F.broadcast(invoices.join(F.broadcast(top_priorities), "record_id"))
    return cases.join(reasons.drop("priority"), "record_id").select(
        "case_no",
        "reason_no",
        "record_id",
        "priority",
        *INVOICE_DETAIL_COLUMNS,
        "reason",
    )


def assign_verdicts(invoices: DataFrame, queue: DataFrame) -> DataFrame:
    """Return one row per invoice with its queue entry, defaulting to auto-approvable if it is not in the queue."""
    return (
        invoices.select("record_id")
        .join(queue, "record_id", "left")
        .selectExpr(
            "record_id",
            f"coalesce(verdict, '{AUTO_APPROVABLE}') AS verdict",
            "coalesce(priority, 0D) AS priority",
            "coalesce(n_problems, 0) AS n_problems",
            "reasons",
        )
    )


def summarize_queue(queue: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return one summary row counting all invoices, those that need review and those that are clean."""
    counts = cross_join_summaries(
        invoices.selectExpr("count(*) AS total_invoices"),
        queue.selectExpr("count(*) AS needs_review"),
    )
    return counts.selectExpr(
        "*",
        "total_invoices - needs_review AS clean",
        f"{share('100 * clean', 'total_invoices')} AS clean_percent",
    )


def count_by_priority_band(queue: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the number of queued invoices per priority band and their percentage of all invoices."""
    band_expr = """CASE
        WHEN priority >= 0.90D THEN 'duplicate (>=0.90)'
        WHEN priority >= 0.80D THEN 'validation error (0.80)'
        ELSE 'warning (<0.80)'
    END AS band"""
    invoice_count = invoices.selectExpr("count(*)").scalar()
    return aggregate_by(queue, [band_expr], "count(*) AS n_invoices").withColumn(
        "percent_of_ledger", F.try_divide(F.expr("100 * n_invoices"), invoice_count)
    )
