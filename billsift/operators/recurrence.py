"""Detect recurring charges (rent, subscriptions), whose equal amounts and consecutive numbers resemble duplicates."""

from pyspark.sql import DataFrame

from billsift.functions.numbers import double
from billsift.operators.frames import aggregate_by

# Month lengths vary by up to three days, and billing dates can shift to avoid weekends.
TOLERANCE_DAYS = 3
MIN_INTERVAL_DAYS = 7


def find_recurring_series(
    invoices: DataFrame, min_dates: int = 4, min_regularity: float = 0.75
) -> DataFrame:
    """Return one row per party and amount billed at a regular interval of at least a week.

    `interval_days` is the lower median of the gaps between billing dates, and `regularity` is the fraction of gaps
    within `TOLERANCE_DAYS` of it. If `n_invoices` exceeds `n_dates`, a date was billed more than once, which the
    recurrence does not explain.
    """
    series_keys = ["party_id", "invoice_amount"]
    daily_counts = aggregate_by(
        invoices.dropna(subset=[*series_keys, "invoice_date"]),
        [*series_keys, "invoice_date"],
        "count(*) AS n",
    )
    # Each series now has one row per date, so window partition size is bounded by the date range, not invoice count.
    previous_date_expr = "lag(invoice_date) OVER (PARTITION BY party_id, invoice_amount ORDER BY invoice_date)"
    series_stats = aggregate_by(
        daily_counts.selectExpr(
            "*", f"bigint(datediff(invoice_date, {previous_date_expr})) AS gap"
        ),
        series_keys,
        "sum(n) AS n_invoices",
        "count(*) AS n_dates",
        "min(invoice_date) AS first_date",
        "max(invoice_date) AS last_date",
        "sort_array(collect_list(gap)) AS gaps",
    )
    regular_gaps_expr = (
        f"filter(gaps, gap -> abs(gap - interval_days) <= {TOLERANCE_DAYS})"
    )
    scored_series = series_stats.filter(f"n_dates >= {min_dates:d}").selectExpr(
        "* EXCEPT (gaps)",
        "get(gaps, int((size(gaps) - 1) DIV 2)) AS interval_days",
        f"try_divide(size({regular_gaps_expr}), size(gaps)) AS regularity",
    )
    return scored_series.filter(
        f"interval_days >= {MIN_INTERVAL_DAYS} AND regularity >= {double(min_regularity)}"
    )
