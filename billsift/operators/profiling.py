"""Lightweight ledger profiling, to run before or instead of a full audit."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame

from billsift.functions.draws import draw
from billsift.functions.numbers import share
from billsift.operators.frames import cross_join_summaries, aggregate_by
from billsift.operators.grading import count_pairs
from billsift.operators.scoring import score_candidates
from billsift.schemas import MONEY
from billsift.settings import DEFAULT_MATCH_SETTINGS, SEED, MatchSettings

CONFIDENCE_BANDS = 20

# Sketch sizes. Distinct counts have a typical error of 0.6%, and percentiles a rank error below 0.1%.
HLL_PRECISION = 15
KLL_SIZE = 4096


def profile_dataset(
    parties: DataFrame,
    invoices: DataFrame,
    line_items: DataFrame,
    ground_truth: DataFrame,
) -> DataFrame:
    """Return one row with each table's row count and the label count as a percentage of the invoice count."""
    tables = {
        "n_parties": parties,
        "n_invoices": invoices,
        "n_lines": line_items,
        "n_labels": ground_truth,
    }
    row_counts = cross_join_summaries(
        *(df.selectExpr(f"count(*) AS {name}") for name, df in tables.items())
    )
    return row_counts.selectExpr(
        "*", f"{share('100 * n_labels', 'n_invoices')} AS labels_percent"
    )


def find_leading_zero_invoices(invoices: DataFrame) -> DataFrame:
    """Return invoices whose invoice number has a leading zero, a common way to bypass exact-match checks."""
    return invoices.filter("startswith(invoice_id, '0')").select(
        "record_id", "invoice_id", "invoice_amount"
    )


def estimate_currency_profile(invoices: DataFrame) -> DataFrame:
    """Count invoices per currency and estimate distinct parties, distinct invoice numbers and amount percentiles.

    Runs in one pass using mergeable sketches. Amounts are sketched as integer cents, so each percentile is an amount
    that occurs in the data.
    """

    def approx_distinct_expr(column: str) -> str:
        # Hash the values first: the sketch ignores empty strings, which must count as a distinct value here.
        return f"hll_sketch_estimate(hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {HLL_PRECISION}))"

    def approx_percentile_expr(percent: int) -> str:
        cents_expr = f"CAST(kll_sketch_get_quantile_bigint(amounts, {percent} / 100) AS decimal(18,0))"
        return f"IF(n_amounts > 0, CAST({cents_expr} / 100 AS {MONEY}), NULL) AS amount_p{percent}"

    sketches = aggregate_by(
        invoices,
        ["upper(currency) AS currency"],
        "count(*) AS n_invoices",
        f"{approx_distinct_expr('party_id')} AS n_parties",
        f"{approx_distinct_expr('invoice_id')} AS n_numbers",
        "count(invoice_amount) AS n_amounts",
        f"kll_sketch_agg_bigint(bigint(invoice_amount * 100), {KLL_SIZE}) AS amounts",
    )
    return sketches.selectExpr(
        "* EXCEPT (n_amounts, amounts)", *map(approx_percentile_expr, (50, 90, 99))
    )


def estimate_confidence_histogram(
    invoices: DataFrame,
    sample_size: int = 120_000,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the fraction of candidate pairs in each of 20 confidence bands from about `sample_size` pairs.

    Invoices are randomly assigned to n buckets and paired only within a bucket. This samples each pair with probability
    1/n, pairwise independently, without enumerating unsampled pairs. At the default sample size, the standard error of
    each fraction is at most about 0.002.
    """
    (total_pairs,) = count_pairs(invoices, settings.block_on, "n").first()
    bucket_expr = draw(
        max(math.ceil(total_pairs / sample_size), 1), seed, "pair sample", "record_id"
    )
    sample = score_candidates(
        invoices, replace(settings, block_on=(*settings.block_on, bucket_expr))
    )
    banded = sample.selectExpr(
        f"least(bigint(rint(confidence * 10000)) * {CONFIDENCE_BANDS} DIV 10000, {CONFIDENCE_BANDS - 1}) AS band"
    )
    share_exprs = ", ".join(
        share(f"count_if(band = {band})", "count(*)")
        for band in range(CONFIDENCE_BANDS)
    )
    return banded.selectExpr(
        f"posexplode(array({share_exprs})) AS (band, share)"
    ).selectExpr("bigint(band) AS band", f"{total_pairs}L AS total_pairs", "share")
