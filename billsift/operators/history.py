"""Invoice version history and point-in-time backtesting of payments.

Changes are not replayed one by one. Each invoice version gets a validity interval, and a single search across all
versions finds the matches that were valid at the time of each payment.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from billsift.functions.numbers import double, total
from billsift.functions.text import digest
from billsift.operators.changes import RECENCY_COLUMNS
from billsift.operators.checks import (
    ERROR,
    STANDARD_RULES,
    Rule,
    aggregate_line_sums,
    with_line_sums,
)
from billsift.operators.frames import (
    prepare_skew_join_lookup,
    prefilter_by_keys,
    union_by_name,
    aggregate_by,
)
from billsift.operators.intervals import join_point_in_time
from billsift.operators.numbering import with_row_number_by_key, with_row_number
from billsift.operators.scoring import select_match_fields
from billsift.operators.search import Search
from billsift.schemas import INVOICES, MONEY_SUM
from billsift.session import materialize, run_concurrently
from billsift.settings import (
    DEFAULT_MATCH_SETTINGS,
    DEFAULT_PRIORITIES,
    MatchSettings,
    Priorities,
)


class InvoiceHistory:
    """SCD Type 2 history of `invoices`, with `updates` applied one per step, from 1, in `RECENCY_COLUMNS` order.

    `versions` holds every invoice version with its `change_id` and validity interval, from step `since` (0 for the
    initial snapshot) to step `until` (`end` if still current). `payments` holds the versions that set a `payment_date`
    on a new or unpaid record. Identical updates are deduplicated and unknown ops are ignored.
    """

    def __init__(self, invoices: DataFrame, updates: DataFrame):
        changes = (
            updates.filter("op IN ('upsert', 'delete')")
            .select("op", *RECENCY_COLUMNS, *INVOICES.columns)
            .distinct()
        )
        sequenced = materialize(
            with_row_number_by_key(
                with_row_number(changes, RECENCY_COLUMNS, "since"),
                "record_id",
                ["since"],
                "nth",
            )
        )
        self.end = sequenced.count() + 1
        snapshot = invoices.selectExpr(*INVOICES.columns, "0L AS since", "0L AS nth")
        versions = union_by_name(
            [snapshot, sequenced.filter("op = 'upsert'").drop("op", "changed_at")]
        )
        successors = sequenced.selectExpr(
            "record_id", "nth - 1 AS nth", "since AS until"
        )
        self.versions = (
            versions.join(successors, ["record_id", "nth"], "left")
            .fillna({"until": self.end})
            .drop("nth")
        )
        paid = versions.filter("payment_date IS NOT NULL")
        already_paid = paid.selectExpr("record_id", "nth + 1 AS nth")
        self.payments = (
            paid.filter("nth > 0")
            .join(already_paid, ["record_id", "nth"], "left_anti")
            .drop("nth")
        )


def backtest_payments(
    history: InvoiceHistory,
    line_items: DataFrame,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
    rules: Sequence[Rule] = STANDARD_RULES,
    priorities: Priorities = DEFAULT_PRIORITIES,
) -> DataFrame:
    """Audit each payment against the ledger state immediately after it. Later changes never affect the result.

    Returns one row per `change_id` with `n_findings`, the flagged match count `n_duplicates` (of which `n_already_paid`
    were paid), the highest-confidence `best_match_id` (lowest id on ties) and the queue `priority` (0 if clean).
    """
    payments = materialize(history.payments)
    enriched = with_line_sums(
        payments,
        aggregate_line_sums(prefilter_by_keys(line_items, payments, "record_id")),
    )
    priority_exprs = (
        f"IF({rule.condition}, {double(priorities.error if rule.severity == ERROR else priorities.warning)}, NULL)"
        for rule in rules
    )
    failures_expr = f"CAST(array_compact(array({', '.join(priority_exprs)})) AS array<double>) AS failed"
    checked = enriched.selectExpr("*", failures_expr)
    return checked.join(
        _find_matches_as_of_payment(payments, history, settings), "change_id", "left"
    ).selectExpr(
        "change_id",
        "record_id",
        "invoice_amount",
        "bigint(size(failed)) AS n_findings",
        "coalesce(n_duplicates, 0) AS n_duplicates",
        "coalesce(n_already_paid, 0) AS n_already_paid",
        "best_match_id",
        "greatest(confidence, array_max(failed), 0D) AS priority",
    )


def summarize_backtest(audited: DataFrame) -> DataFrame:
    """Count and sum payments by their most severe audit warning. Amounts are summed regardless of currency."""
    warning_expr = """CASE
        WHEN n_already_paid > 0 THEN 'a likely duplicate was already paid'
        WHEN n_duplicates > 0 THEN 'a likely duplicate was still open'
        WHEN n_findings > 0 THEN 'failed a check'
        ELSE 'none'
    END AS warning"""
    amount_expr = f"CAST({total('invoice_amount')} AS {MONEY_SUM}) AS total_amount"
    return aggregate_by(audited, [warning_expr], "count(*) AS n_payments", amount_expr)


def _find_matches_as_of_payment(
    payments: DataFrame, history: InvoiceHistory, settings: MatchSettings
) -> DataFrame:
    """Return the match counts, best match and its confidence for each payment that had flagged matches.

    Versions are deduplicated by a hash of their match fields (`shape`) before the search, which avoids a quadratic
    number of pairs for invoices with many duplicates or records with many versions.
    """
    match_columns = (
        *settings.block_on,
        "invoice_id",
        "party_name",
        "invoice_amount",
        "invoice_date",
    )
    hash_expr = f"{digest(*match_columns)} AS shape"

    def deduplicate_by_hash(df: DataFrame) -> DataFrame:
        fields = select_match_fields(
            df, settings.block_on, id_column=digest(*match_columns)
        )
        return materialize(
            aggregate_by(fields, fields.columns, "count(*) AS n_intervals")
        )

    payment_fields, version_fields = run_concurrently(
        payments.sparkSession,
        lambda: deduplicate_by_hash(payments),
        lambda: deduplicate_by_hash(history.versions),
    )
    links = Search(settings, payment_fields, version_fields).matches(
        "id_a AS shape", "id_b AS partner", "n_intervals_b AS n_intervals"
    )
    links = materialize(links.select("shape", "partner", "n_intervals", "confidence"))

    # Exclude each version's first step so that a payment cannot match its own record.
    versions = history.versions.selectExpr(
        hash_expr,
        "since + 1 AS since",
        "until",
        "record_id",
        "1L AS n",
        "bigint(payment_date IS NOT NULL) AS n_paid",
    )
    partners = prepare_skew_join_lookup(
        links.select("partner", "n_intervals").distinct()
    )
    active_matches = join_point_in_time(
        payments.selectExpr(hash_expr, "change_id", "since AS moment").join(
            links, "shape"
        ),
        versions.withColumnRenamed("shape", "partner").join(partners, "partner"),
        "partner",
        {"n": "sum", "n_paid": "sum", "record_id": "min"},
        history.end,
    )
    return aggregate_by(
        active_matches,
        ["change_id"],
        "sum(n) AS n_duplicates",
        "sum(n_paid) AS n_already_paid",
        "min_by(record_id, struct(-confidence, record_id)) AS best_match_id",
        "max(confidence) AS confidence",
    )
