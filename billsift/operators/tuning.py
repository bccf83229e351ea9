"""Grid search over the signal weights."""

from dataclasses import replace

from pyspark.sql import DataFrame

from billsift.functions.numbers import share, total
from billsift.operators.duplicate_graph import DuplicateGraph
from billsift.operators.frames import get_parallelism, union_by_name, aggregate_by
from billsift.operators.grading import score_labelled_pairs
from billsift.schemas import SIGNALS
from billsift.settings import DEFAULT_MATCH_SETTINGS, MatchSettings, Weights

WEIGHT_COLUMNS = ("w_id", "w_name", "w_amount", "w_date")

# Signals have four decimal places, so this scale allows exact integer arithmetic.
_FIXED_POINT_SCALE = 10_000


def evaluate_weight_grid(
    invoices: DataFrame,
    ground_truth: DataFrame,
    step: int = 5,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
) -> DataFrame:
    """Compute flagged pairs, true positives and F1 for all weights that are positive multiples of `step` and sum to 100.

    The ledger is searched once. Every weight is at least `step`, which bounds the combined shortfall of the four signals
    in any flagged pair. Pairs within that bound are counted by signal values, and only those counts, whose cardinality
    barely grows with the ledger, are evaluated against the grid.
    """
    if step < 1 or 100 % step or 4 * step > 100:
        raise ValueError(
            f"step must divide 100 and leave room for four weights: {step}"
        )
    scaled_threshold = round(100 * settings.threshold * _FIXED_POINT_SCALE)
    max_shortfall = 100 * (1 - settings.threshold) / step
    relaxed_settings = replace(
        settings,
        weights=Weights(0.25, 0.25, 0.25, 0.25),
        threshold=1 - max_shortfall / 4 - 2 / _FIXED_POINT_SCALE,
    )

    labelled_pairs = score_labelled_pairs(ground_truth, invoices, settings)
    pair_counts = union_by_name(
        [
            DuplicateGraph.link_counts(invoices, relaxed_settings).select(
                *SIGNALS, "n_pairs"
            ),
            labelled_pairs.selectExpr(
                *SIGNALS, "bigint(is_candidate) AS n_reachable", "1L AS n_true"
            ),
            invoices.sparkSession.sql("SELECT 0L AS n_pairs"),
        ]
    )
    counts_by_signals = aggregate_by(
        pair_counts,
        [
            f"bigint(rint({signal} * {_FIXED_POINT_SCALE})) AS {signal}"
            for signal in SIGNALS
        ],
        *(
            f"sum({column}) AS {column}"
            for column in ("n_pairs", "n_reachable", "n_true")
        ),
    )
    weighted_sum = " + ".join(
        f"{weight} * {signal}"
        for weight, signal in zip(WEIGHT_COLUMNS, SIGNALS, strict=True)
    )
    grid = (
        counts_by_signals.repartition(get_parallelism(invoices))
        .selectExpr(
            "*", f"explode(sequence({step}L, {100 - 3 * step}L, {step}L)) AS w_id"
        )
        .selectExpr(
            "*",
            f"explode(sequence({step}L, {100 - 2 * step} - w_id, {step}L)) AS w_name",
        )
        .selectExpr(
            "*",
            f"explode(sequence({step}L, {100 - step} - w_id - w_name, {step}L)) AS w_amount",
        )
        .selectExpr(
            "*",
            "100 - w_id - w_name - w_amount AS w_date",
            f"{weighted_sum} >= {scaled_threshold} AS is_flagged",
        )
    )
    metrics = aggregate_by(
        grid,
        WEIGHT_COLUMNS,
        f"{total('IF(is_flagged, n_pairs, 0)')} AS flagged",
        f"{total('IF(is_flagged, n_reachable, 0)')} AS true_positives",
        f"{total('n_true')} AS n_true",
    )
    return metrics.selectExpr(
        "* EXCEPT (n_true)", f"{share('2 * true_positives', 'flagged + n_true')} AS f1"
    )
