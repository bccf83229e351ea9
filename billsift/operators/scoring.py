"""Similarity scoring of invoice pairs for duplicate detection."""

import string
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billsift.functions import signals
from billsift.functions.draws import PairSampler, ticket
from billsift.functions.names import has_words, token_sort_key
from billsift.functions.numbers import ROUNDING_TOLERANCE, round_exact
from billsift.functions.similarity import TextBatch, WordSetBatch, similarity
from billsift.functions.text import select_with_barrier
from billsift.functions.tiles import POOL_COLUMNS, compare_tiles, list_tiles, pool_tiles
from billsift.operators.blocks import Blocks, order_pair_sides, add_column_suffix
from billsift.schemas import SCORES, SIGNALS
from billsift.settings import DEFAULT_MATCH_SETTINGS, MatchSettings

RECORD_ID_ALIASES = {"id_a": "record_id_a", "id_b": "record_id_b"}
DIGIT_COUNTS_EXPR = f"{signals.tally('number', string.digits)} AS tally"

_SIGNAL_COLUMNS = [f"{signal} double NOT NULL" for signal in SIGNALS]
_ROUNDED_SCORE_EXPRS = [
    score if score == "amount_sim" else f"{round_exact(score)} AS {score}"
    for score in SCORES
]


def block_key(expressions: Sequence[str]) -> str:
    """Build a struct blocking key from `expressions`. Structs compare field by field with null-safe equality."""
    fields = ", ".join(
        f"{expression} AS key_{index}"
        for index, expression in enumerate(expressions or ["true"])
    )
    return f"struct({fields})"


def with_block_hash(invoices: DataFrame, block_on: Sequence[str]) -> DataFrame:
    """Add or replace `block_hash`, a bigint hash of the blocking key for sorting and looking up invoices by block."""
    return invoices.drop("block_hash").selectExpr(
        "*", f"xxhash64({block_key(block_on)}) AS block_hash"
    )


def select_match_fields(
    invoices: DataFrame,
    block_on: Sequence[str],
    *carried: str,
    id_column: str = "record_id",
) -> DataFrame:
    """Select the invoice fields used for matching, plus the passthrough expressions in `carried`."""
    return invoices.selectExpr(
        f"{id_column} AS id",
        f"{block_key(block_on)} AS block",
        "coalesce(invoice_id, '') AS number",
        "length(coalesce(invoice_id, '')) AS size",
        "party_name AS name",
        "invoice_amount AS amount",
        "unix_date(invoice_date) AS day",
        *carried,
    )


def with_name_similarity(pairs: DataFrame) -> DataFrame:
    """Add `name_sim`, the rounded similarity of `name_a` and `name_b`."""
    unrounded = pairs.withColumn("name_sim", _name_similarity())
    return unrounded.selectExpr(
        *pairs.columns, f"{round_exact('name_sim')} AS name_sim"
    )


def with_scores(
    pairs: DataFrame, settings: MatchSettings, *passthrough_columns: str
) -> DataFrame:
    """Return `passthrough_columns`, the four signals and confidence for pairs that have both sides' match fields."""
    text_scores = pairs.withColumns(
        {
            "id_sim": similarity(TextBatch, "number_a", "number_b"),
            "name_sim": _name_similarity(),
        }
    )
    return text_scores.selectExpr(
        "*",
        f"{signals.amount_match('amount_a', 'amount_b')} AS amount_sim",
        f"{signals.date_proximity('day_a', 'day_b', settings.decay_days)} AS date_sim",
        _confidence(settings),
    ).selectExpr(*passthrough_columns, select_with_barrier(*_ROUNDED_SCORE_EXPRS))


def score_blocks(
    blocks: Blocks,
    settings: MatchSettings,
    prune_settings: MatchSettings | None = None,
    regions: Sequence[tuple] = (),
    draw: PairSampler | None = None,
    pooled: bool = False,
    cutoff: tuple[int, int] | None = None,
) -> DataFrame:
    """Return the IDs, passthrough columns and scores of the pairs within each block.

    Strings are sent to Python once per tile rather than once per pair, making this several times cheaper per pair than
    `with_scores`. With `prune_settings`, pairs that cannot reach its threshold are pruned. If the blocks are search
    cells, `regions` restricts each pair to a single cell. With `draw`, unsampled pairs are dropped before scoring.

    Callers that only count pairs over whole blocks can set `pooled` to aggregate them. Each row then represents
    `n_pairs` pairs with equal scores, weighted by `copies`, and aggregated rows have null IDs and passthrough columns.
    With a `cutoff` range of sampling keys, pairs within the range and pairs listed in `partners` remain individual
    rows, and `is_below` indicates whether an aggregated row falls below the range.
    """
    carried = dict(
        blocks.left.drop(
            "block", "number", "size", "name", "amount", "day", "guest"
        ).dtypes
    )
    digit_counts_expr = DIGIT_COUNTS_EXPR if prune_settings else "0L AS tally"
    cell_fields = ("guest", "block.region") if regions else ()
    fields = [
        "number",
        f"{token_sort_key('name')} AS words",
        digit_counts_expr,
        "amount",
        "day",
        *cell_fields,
        *carried,
    ]
    if draw:
        fields.append(_sampling_struct_expr(draw))
    tiles = blocks.tiles(*fields)
    if not (prune_settings or regions or pooled):
        return _explode_tile_pairs(tiles, settings, carried)
    compare_fn = partial(
        compare_tiles,
        decay_days=settings.decay_days,
        weights=tuple((prune_settings or settings).weights),
        floor=prune_settings.threshold - ROUNDING_TOLERANCE if prune_settings else 0,
        carried=list(carried),
        regions=[(same_amount, max_gap) for same_amount, max_gap, _ in regions],
        pooled=pooled,
        cutoff=cutoff,
    )
    pool_columns = POOL_COLUMNS if pooled else {}
    schema_fields = _SIGNAL_COLUMNS + _pair_schema_fields(carried, pool_columns)
    scored = tiles.mapInArrow(compare_fn, ", ".join(schema_fields)).selectExpr(
        "*", _confidence(settings)
    )
    return order_pair_sides(
        scored, "id", list(carried), *_ROUNDED_SCORE_EXPRS, *pool_columns
    )


def candidate_pairs(
    invoices: DataFrame, settings: MatchSettings = DEFAULT_MATCH_SETTINGS, *carried: str
) -> DataFrame:
    """Return the IDs and `carried` columns of all invoice pairs within each block, with `record_id_a < record_id_b`."""
    keyed_invoices = invoices.selectExpr(
        "record_id AS id", f"{block_key(settings.block_on)} AS block", *carried
    )
    return Blocks(keyed_invoices).pairs().withColumnsRenamed(RECORD_ID_ALIASES)


def score_candidates(
    invoices: DataFrame,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
    *carried: str,
    draw: PairSampler | None = None,
    cutoff: tuple[int, int] | None = None,
) -> DataFrame:
    """Compute the signals and confidence of all `candidate_pairs`, or only those sampled by `draw`.

    Output size is quadratic in block size. When a threshold applies, `linkage` finds the same matches without
    enumerating the other pairs. With a `cutoff`, pairs below and above the range are aggregated as in `score_blocks`.
    """
    fields = select_match_fields(invoices, settings.block_on, *carried)
    scored = score_blocks(
        Blocks(fields), settings, draw=draw, pooled=cutoff is not None, cutoff=cutoff
    )
    return scored.withColumnsRenamed(RECORD_ID_ALIASES)


def pool_candidates(
    invoices: DataFrame,
    settings: MatchSettings,
    *carried: str,
    draw: PairSampler,
    cutoff: tuple[int, int],
) -> DataFrame:
    """Return unscored `candidate_pairs` sampled by `draw`, aggregating those outside `cutoff` as in `score_blocks`."""
    keyed_invoices = invoices.selectExpr(
        "record_id AS id", f"{block_key(settings.block_on)} AS block", *carried
    )
    column_types = dict(keyed_invoices.drop("block").dtypes)
    pool_fn = partial(pool_tiles, carried=list(column_types), cutoff=cutoff)
    tiles = Blocks(keyed_invoices).tiles(*column_types, _sampling_struct_expr(draw))
    pooled_pairs = tiles.mapInArrow(
        pool_fn, ", ".join(_pair_schema_fields(column_types, POOL_COLUMNS))
    )
    return order_pair_sides(
        pooled_pairs, "id", list(column_types), *POOL_COLUMNS
    ).withColumnsRenamed(RECORD_ID_ALIASES)


def join_pair_fields(
    pairs: DataFrame, fields: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `fields` on its `id` to both record IDs of each pair, adding its columns with `_a` and `_b` suffixes."""
    for suffix in ("_a", "_b"):
        pairs = pairs.join(
            add_column_suffix(fields, suffix),
            F.expr(f"record_id{suffix} = id{suffix}"),
            how,
        )
    return pairs


def score_listed_pairs(
    pairs: DataFrame,
    invoices: DataFrame,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
) -> DataFrame:
    """Add scores to the given pairs, ignoring blocking. Pairs that reference an unknown invoice are dropped."""
    return with_scores(
        join_pair_fields(pairs, select_match_fields(invoices, ())),
        settings,
        *pairs.columns,
    )


def _explode_tile_pairs(
    tiles: DataFrame, settings: MatchSettings, carried: dict[str, str]
) -> DataFrame:
    """Explode tiles into one row per pair. Scores shared by many pairs are sent from Python and rounded only once."""
    pairs_field = (
        f"pairs array<struct<{', '.join(_pair_schema_fields(carried, {}))}>> NOT NULL"
    )
    list_fn = partial(list_tiles, decay_days=settings.decay_days, carried=list(carried))
    scored = tiles.mapInArrow(
        list_fn, ", ".join([*_SIGNAL_COLUMNS, pairs_field])
    ).selectExpr("*", _confidence(settings))
    exploded = scored.selectExpr(*_ROUNDED_SCORE_EXPRS, "pairs").selectExpr(
        *SCORES, "inline(pairs)"
    )
    return order_pair_sides(exploded, "id", list(carried), *SCORES)


def _sampling_struct_expr(draw: PairSampler) -> str:
    sampling_key_expr = ticket(draw.seed, draw.purpose, "bigint(id)")
    return f"struct(coalesce(bigint(id), 0L), {sampling_key_expr}, {draw.lowest}, {draw.highest}) AS draw"


def _pair_schema_fields(
    carried: dict[str, str], extra_columns: dict[str, str]
) -> list[str]:
    """Return DDL field definitions for both sides' `carried` columns, followed by `extra_columns`."""
    pair_columns = {
        column + suffix: dtype
        for suffix in ("_a", "_b")
        for column, dtype in carried.items()
    }
    return [
        f"{column} {dtype}" for column, dtype in (pair_columns | extra_columns).items()
    ]


def _name_similarity() -> Column:
    # Most pairs have equal names. Score those in SQL and send nulls to Python to avoid serialization overhead.
    name_tokens = (
        F.expr(f"IF(name_a <> name_b, {token_sort_key(name)}, NULL)")
        for name in ("name_a", "name_b")
    )
    return F.greatest(
        similarity(WordSetBatch, *name_tokens),
        F.expr(f"double(name_a = name_b AND {has_words('name_a')})"),
    )


def _confidence(settings: MatchSettings) -> str:
    """Build the `confidence` expression as a weighted sum of the unrounded signals. Rounding is applied afterwards."""
    return f"{signals.weighted_sum(settings.weights)} AS confidence"
