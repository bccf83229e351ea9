"""Fuzzy matching of near-duplicate names across the whole party master.

Two names score high in one of two ways: their shared words make up most of one of them, or they differ in only a few
characters. Each case has a join key that such a pair is guaranteed to share, so no pair is missed.
"""

import string

from pyspark.sql import DataFrame

from billsift.functions import signals
from billsift.functions.numbers import ROUNDING_TOLERANCE, double
from billsift.functions.text import deletion_variants
from billsift.operators.blocks import Blocks, order_pair_sides
from billsift.operators.frames import get_parallelism, with_group_aggregates
from billsift.operators.parties import build_name_profiles, build_inverted_index
from billsift.operators.scoring import with_name_similarity
from billsift.session import materialize, run_concurrently

MIN_NAME_SIM = 0.90


def find_similar_parties(
    parties: DataFrame, min_name_sim: float = MIN_NAME_SIM
) -> DataFrame:
    """Return pairs of parties with the same direction whose `name_sim` is at least `min_name_sim` and below 1."""
    profiles = (
        build_name_profiles(parties)
        .filter("words <> ''")
        .selectExpr("id AS party_id", "direction", "words")
    )
    party_names = materialize(
        with_group_aggregates(profiles, ["direction", "words"], "min(party_id) AS id")
    )
    names = party_names.filter("party_id = id").select("id", "direction", "words")

    floor = min_name_sim - ROUNDING_TOLERANCE
    word_pairs, letter_pairs = run_concurrently(
        parties.sparkSession,
        lambda: _find_word_overlap_candidates(names, floor),
        lambda: _find_letter_count_candidates(names, floor),
    )
    candidates = order_pair_sides(word_pairs, "id", ["id", "words"]).union(
        order_pair_sides(letter_pairs, "id", ["id", "words"])
    )
    scored = with_name_similarity(
        candidates.distinct().toDF("id_a", "name_a", "id_b", "name_b")
    )
    matches = scored.filter(f"name_sim >= {double(min_name_sim)} AND name_sim < 1")
    for side in ("_a", "_b"):
        matches = matches.join(
            party_names.selectExpr(f"id AS id{side}", f"party_id AS party_id{side}"),
            f"id{side}",
        )
    return order_pair_sides(matches, "party_id", ["party_id"], "name_sim")


def _find_word_overlap_candidates(names: DataFrame, floor: float) -> DataFrame:
    """Use prefix filtering to find candidate pairs whose shared words may cover most of side a.

    Only a few characters of side a can be unshared, so once its rarest words exceed that length, one must be shared.
    """
    postings = build_inverted_index(names).selectExpr(
        "*", "struct(direction, word) AS block"
    )
    max_unshared_length = f"{double(1 - floor / (2 - floor))} * length(words)"
    prefix_postings = postings.selectExpr(
        "*",
        "sum(length(word) + 1) OVER (PARTITION BY id ORDER BY n_uses, word) - length(word) - 1 AS rarer",
    ).filter(f"rarer <= {max_unshared_length}")
    blocks = Blocks(
        *(
            rows.filter("n_uses > 1").select("id", "words", "block")
            for rows in (prefix_postings, postings)
        )
    )
    return blocks.pairs("id_a <> id_b")


def _find_letter_count_candidates(names: DataFrame, floor: float) -> DataFrame:
    """Find candidate pairs whose letter counts are close enough to reach a similarity of `floor`.

    The alphabet is partitioned into enough buckets (the `hands` column) that two such names differ by at most two
    letters in at least one bucket. In that bucket, deleting up to two letters from one name, or one letter from each,
    makes them equal.
    """

    def bucket_count_expr(longer_size: str) -> str:
        return f"int({double(2 * (1 - floor))} * {longer_size}) DIV 3 + 1"

    letter_buckets = (
        names.repartition(get_parallelism(names), "id")
        .selectExpr(
            "*",
            "length(words) AS size",
            f"{signals.tally('words', string.ascii_lowercase)} AS tally",
            "sort_array(split(replace(words, ' '), '')) AS letters",
        )
        .selectExpr(
            "*",
            f"explode(sequence({bucket_count_expr('size')}, {bucket_count_expr(f'size * {double(2 / floor - 1)}')})) AS hands",
        )
        .selectExpr("*", "explode(sequence(0, hands - 1)) AS hand")
        .selectExpr(
            "*",
            "array_join(filter(letters, letter -> ascii(letter) % hands = hand), '') AS held",
        )
        .selectExpr("*", "explode(sequence(0, least(length(held), 2))) AS dropped")
    )
    variants = materialize(
        letter_buckets.selectExpr(
            "* EXCEPT (letters, held)",
            f"{deletion_variants('held', 'dropped')} AS variants",
        )
    ).selectExpr("*", "explode(variants) AS variant")

    def with_block_key(rows: DataFrame, dropped_from_b: str) -> DataFrame:
        key = f"xxhash64(hands, hand, variant, {dropped_from_b}) AS letters"
        return rows.selectExpr(
            "id", "words", "size", "tally", f"struct(direction, {key}) AS block"
        )

    side_a = variants.selectExpr(
        "*", "explode(IF(dropped = 1, array(0, 1), array(0))) AS dropped_from_b"
    )
    blocks = Blocks(
        with_block_key(side_a, "dropped_from_b"),
        with_block_key(variants.filter("dropped < 2"), "dropped"),
    )
    upper_bound = signals.similarity_upper_bound(
        "tally_a", "size_a", "tally_b", "size_b"
    )
    return blocks.pairs(f"{upper_bound} >= {double(floor)} AND id_a <> id_b")
