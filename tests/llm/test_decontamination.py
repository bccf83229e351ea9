"""Tests for SimHash fingerprints, blocking within a Hamming radius, and contamination detection against brute force."""

import random
import re
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest
import regex

from billsift.llm import decontamination, queries, shingle_sieve
from billsift.llm.decontamination import (
    DecontaminationSettings,
    drop_contaminated,
    find_contamination,
)
from billsift.llm.simhash import (
    with_window_fingerprints,
    with_block_keys,
    with_probe_keys,
)
from tests.compare import to_sorted_tuples
from tests.llm.corpora import (
    apply_random_edits,
    make_df,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def brute_force_similarities(rows, items):
    """Return the best similarity over all alignments for each (document, item) pair that reaches 0.8."""

    def tokenize(text):
        return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))

    def make_shingles(tokens):
        return {tokens[pos : pos + 5] for pos in range(max(len(tokens) - 4, 1))}

    tokenized_items = {
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    }
    shingle_freqs = Counter(
        shingle
        for item_tokens in {item_tokens for _, item_tokens in tokenized_items}
        for shingle in make_shingles(item_tokens)
    )
    best = {}
    for doc_id, doc_tokens in ((doc_id, tokenize(text)) for doc_id, text in rows):
        doc_vocab = set(doc_tokens)
        for item_id, item_tokens in (
            item
            for item in tokenized_items
            if len(doc_vocab & set(item[1])) > 0.7 * len(set(item[1]))
        ):
            weights = {
                shingle: 1 / shingle_freqs[shingle]
                for shingle in make_shingles(item_tokens)
            }
            for start in range(1 - len(item_tokens), len(doc_tokens)):
                passage_shingles = make_shingles(
                    doc_tokens[max(start, 0) : start + len(item_tokens)]
                )
                shared_weight = sum(
                    weights.get(shingle, 0) for shingle in passage_shingles
                )
                if (
                    similarity := shared_weight
                    / (sum(weights.values()) + len(passage_shingles - weights.keys()))
                ) >= 0.8:
                    best[doc_id, item_id] = max(
                        similarity, best.get((doc_id, item_id), 0)
                    )
    return best


def find_contaminated_pairs(spark, rows, items, settings=DecontaminationSettings()):
    docs = make_df(spark, rows)
    benchmark = make_df(spark, items, ITEMS_SCHEMA)
    matches = find_contamination(
        with_conflicting_columns(docs), with_conflicting_columns(benchmark), settings
    ).collect()
    assert len(matches) == len(
        {(row.doc_id, row.text_hash, row.item_id) for row in matches}
    )
    return {(row.doc_id, row.item_id): row.similarity for row in matches}


def test_fingerprint_is_bitwise_majority_of_window_hashes(spark):
    rng = random.Random(0)
    sizes = [1, 3, 7, 15, 19, 35, 63]
    hashes = [to_signed_int64(rng.getrandbits(64)) for _ in range(70)]
    schema = pa.schema({"hashes": pa.list_(pa.int64()), "start": pa.int32()})
    starts_df = make_df(spark, [(hashes, n) for n in range(70)], schema)

    def bitwise_majority(window):
        return to_signed_int64(
            sum(
                1 << bit
                for bit in range(64)
                if 2 * sum(value >> bit & 1 for value in window) > len(window)
            )
        )

    expected = [
        (start, size, bitwise_majority(hashes[start : start + size]))
        for start in range(70)
        for size in sizes
        if start + size <= 70
    ]
    assert (
        to_sorted_tuples(
            with_window_fingerprints(starts_df, sizes), "start", "size", "fingerprint"
        )
        == expected
    )


@pytest.mark.parametrize("radius", [3, 7, 9])
def test_fingerprints_within_radius_share_a_join_key(spark, radius):
    rng = random.Random(radius)
    schema = pa.schema({"n": pa.int32(), "size": pa.int32(), "fingerprint": pa.int64()})
    index_rows = [(n, 7, to_signed_int64(rng.getrandbits(64))) for n in range(300)]
    query_rows = [
        (
            n,
            7,
            to_signed_int64(
                fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), radius))
            ),
        )
        for n, _, fingerprint in index_rows
    ]
    index_df = with_probe_keys(make_df(spark, index_rows, schema), radius)
    matched_df = with_block_keys(make_df(spark, query_rows, schema)).join(
        index_df, ["n", "key"]
    )
    assert matched_df.select("n").distinct().count() == 300


@pytest.mark.parametrize(
    "lengths", [(12, 13, 14, 15, 30, 66, 150), (1, 2, 5, 6, 20)], ids=["usual", "tiny"]
)
def test_finds_copies_at_every_offset(spark, many_tasks, lengths):
    items = [(n, random_text(f"item {n}", n).replace("a", "ya")) for n in lengths]
    rows = [
        (
            10 * n + offset,
            f"{random_text(n, offset)} {text.upper().replace(' ', ',\n')}. {random_text(offset, offset % 2 * 9)}",
        )
        for n, text in items
        for offset in range(6)
    ]
    last_text = items[-1][1]
    rows += [
        (5000, f"{random_text('far', 3000)} {last_text}"),
        (5002, f"{last_text} {last_text}"),
    ]
    rows += [(None, last_text), (5001, last_text), (5001, last_text), (5001, "clean")]
    items += [
        items[0],
        (None, last_text),
        (900, None),
        (901, "..."),
        (902, random_text("absent", 20)),
    ]
    actual = find_contaminated_pairs(
        spark,
        rows + make_edge_case_documents(),
        items,
        DecontaminationSettings(index_rows=4000),
    )
    assert (
        actual
        == pytest.approx(
            brute_force_similarities(rows + make_edge_case_documents(), items)
        )
        and len(actual) >= 6 * len(lengths) + 4
    )


def test_verifies_edited_copies_by_shingle_similarity(spark):
    items = [(n, random_text(f"item {n}", 40 + n)) for n in range(40)]
    copies = [apply_random_edits(items[n % 40][1], n, 1 + n // 120) for n in range(240)]
    rows = [
        (n, f"{random_text(n, n % 9)} {copy} {random_text(-n - 1, 9)}")
        for n, copy in enumerate(copies)
    ]
    actual = find_contaminated_pairs(spark, rows, items)
    expected = brute_force_similarities(rows, items)
    assert all(
        0.8 <= similarity <= expected[key] + 1e-9 for key, similarity in actual.items()
    )
    assert 60 < 0.95 * len(expected) <= len(actual) < 200
    assert (
        find_contaminated_pairs(spark, rows, [*items, (99, "three unrelated words")])
        == actual
    )


def random_text_with_common_words(seed, n_words):
    """Generate random text in which about 30% of the words are stop words."""
    rng = random.Random(seed)
    stop_words = [
        "the",
        "the",
        "the",
        "the",
        "of",
        "of",
        "and",
        "to",
        "a",
        "in",
        "is",
        "it",
    ]
    return " ".join(
        rng.choice(stop_words) if rng.random() < 0.3 else word
        for word in random_text(f"rare {seed}", n_words).split()
    )


def coverage(passage, item):
    """Return the fraction of `item` tokens covered by 5-grams in `passage`, assuming no other item shares its shingles."""
    tokens = item.split()
    match_starts = (
        start
        for start in range(len(tokens) - 4)
        if f" {' '.join(tokens[start : start + 5])} " in f" {passage} "
    )
    return len({start + offset for start in match_starts for offset in range(5)}) / len(
        tokens
    )


def test_coverage_finds_single_edit_copies_and_ignores_half_copies(spark):
    items = [(n, random_text_with_common_words(f"item {n}", 15 + n)) for n in range(45)]
    copies = [apply_random_edits(items[n % 45][1], n, 1) for n in range(450)]
    half_copies = [text[: len(text) // 2] for _, text in items]
    rows = [
        (n, f"{random_text_with_common_words(n, n % 9)} {text} {random_text(n, 30)}")
        for n, text in enumerate(copies + half_copies)
    ]
    matches = find_contamination(
        make_df(spark, rows),
        make_df(spark, items, ITEMS_SCHEMA),
        queries.DECONTAMINATION_SETTINGS,
    ).collect()
    assert all(row.doc_id < 450 and row.item_id == row.doc_id % 45 for row in matches)
    assert all(
        0.8
        <= row.similarity
        == pytest.approx(coverage(row.passage, items[row.item_id][1]))
        for row in matches
    )
    edited_ids = {n for n, copy in enumerate(copies) if copy != items[n % 45][1]}
    assert len(edited_ids & {row.doc_id for row in matches}) >= 0.9 * len(edited_ids)


def test_finds_copies_ending_in_short_word_regardless_of_trailing_text(spark):
    items = [
        (n, f"{random_text(f'item {n}', n - 1)} x{n}") for n in (1, 2, 3, 4, 8, 14, 15)
    ]
    rows = [
        (10 * n + offset, f"{random_text(n, offset)} {text} {random_text(offset, 3)}")
        for n, text in items
        for offset in range(4)
    ]
    assert find_contaminated_pairs(
        spark,
        rows + make_edge_case_documents(),
        items,
        queries.DECONTAMINATION_SETTINGS,
    ) == {(n, n // 10): 1.0 for n, _ in rows}


def test_common_words_produce_few_false_positive_candidates(spark):
    items = [
        (n, random_text_with_common_words(f"item {n}", 15 + n % 8)) for n in range(1000)
    ]
    rows = [(n, random_text_with_common_words(n, 400)) for n in range(100)]
    assert len(
        find_contaminated_pairs(
            spark, rows, items, DecontaminationSettings(min_similarity=0)
        )
    ) < 2 * len(rows)


@pytest.mark.parametrize("measure", ["jaccard", "coverage"])
def test_shared_instruction_is_not_contamination(spark, measure):
    instruction = random_text("instruction", 60)
    items = [(n, f"{instruction} {random_text(n, 4)}") for n in range(20)]
    rows = [(1, f"{instruction} {random_text('else', 30)}"), (2, items[7][1])]
    assert find_contaminated_pairs(
        spark, rows, items, DecontaminationSettings(measure=measure)
    ) == {(2, 7): 1.0}


@pytest.mark.parametrize(
    ("sieve_cells", "min_similarity"),
    [(shingle_sieve.SIEVE_CELLS, 0.5), (1, 0.5), (shingle_sieve.SIEVE_CELLS, 0)],
    ids=["sparse sieve", "full sieve", "no sieve"],
)
def test_shuffle_join_matches_broadcast_join(
    spark, monkeypatch, sieve_cells, min_similarity
):
    monkeypatch.setattr(shingle_sieve, "SIEVE_CELLS", sieve_cells)
    items = [
        (n, random_text_with_common_words(f"item {n}", 12 + n % 8)) for n in range(30)
    ]
    # Skew the data: a third of the documents contain the first item.
    copies = [
        apply_random_edits(items[n % 30][1], n, n % 4) if n % 3 else items[0][1]
        for n in range(300)
    ]
    rows = [
        (n, f"{random_text(n, n % 70)} {copy} {random_text(-n - 1, n % 50)}")
        for n, copy in enumerate(copies)
    ]
    docs = make_df(spark, [*rows, rows[0], (None, copies[0]), (None, None)])
    benchmark = make_df(spark, items, ITEMS_SCHEMA)
    settings = replace(queries.DECONTAMINATION_SETTINGS, min_similarity=min_similarity)
    broadcast_df, shuffled_df = (
        find_contamination(docs, benchmark, run_settings)
        for run_settings in (settings, replace(settings, index_rows=0))
    )
    assert (
        to_sorted_tuples(shuffled_df) == to_sorted_tuples(broadcast_df)
        and broadcast_df.count() > 200
    )


def test_large_benchmark_does_not_add_corpus_scans(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = [(n, random_text(f"item {n}", 14)) for n in range(200)]
    docs = make_df(
        spark, [(n, f"{random_text(n, 9)} {items[n][1]}") for n in range(10)]
    )
    matches_df = find_contamination(
        docs.mapInArrow(count_rows, docs.schema),
        make_df(spark, items, ITEMS_SCHEMA),
        DecontaminationSettings(index_rows=5000),
    )
    assert (
        to_sorted_tuples(matches_df, "doc_id", "item_id") == [(n, n) for n in range(10)]
        and rows_read.value == 2 * 10
    )


def test_prefilter_returns_shared_shingle_positions(spark):
    def make_tokenized_df(rows):
        return make_df(spark, rows).selectExpr("doc_id", "split(text, ' ') AS words")

    item = random_text("item", 7)
    docs = make_tokenized_df(
        [
            (1, f"{random_text(1, 900)} {item} {random_text(2, 900)}"),
            (2, f"{random_text(3, 40)} so short"),
            (3, "so"),
        ]
    )
    positions_df = shingle_sieve.find_shared_shingle_positions(
        docs, ["doc_id"], make_tokenized_df([(1, item), (2, "so short")]), 5
    )
    assert to_sorted_tuples(positions_df.distinct()) == [
        (1, 900),
        (1, 901),
        (1, 902),
        (2, 40),
    ]


def test_drops_only_contaminated_rows(spark):
    item = random_text("item", 14)
    clean_rows = [(1, "clean"), (2, None), (None, "clean")]
    docs = with_conflicting_columns(
        make_df(spark, [*clean_rows, (1, item), (3, item), (3, item), (None, item)])
    )
    clean_df = drop_contaminated(docs, make_df(spark, [(0, item)], ITEMS_SCHEMA))
    assert clean_df.columns == docs.columns and Counter(
        to_sorted_tuples(clean_df, "doc_id", "text")
    ) == Counter(clean_rows)


def test_query_on_sample_matches_brute_force_without_python_udfs(
    spark, sample_folder, monkeypatch
):
    plans = []
    original_materialize = decontamination.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    result_df = materialize_spy(queries.benchmark_contamination(spark, sample_folder))
    rows = to_sorted_tuples(
        queries.read_table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    items = to_sorted_tuples(queries.read_table(spark, sample_folder, "benchmark"))
    n_items = Counter(doc_id for doc_id, _ in brute_force_similarities(rows, items))
    assert to_sorted_tuples(result_df, "doc_id", "contaminated", "n_items") == [
        (n, n in n_items, n_items[n]) for n, _ in rows
    ]
    assert n_items and not re.search("Python|Arrow|Pandas", "".join(plans))


def test_empty_documents_or_benchmark(spark):
    assert (
        find_contaminated_pairs(spark, [], [(1, "some item")])
        == find_contaminated_pairs(spark, [(1, "text")], [])
        == {}
    )
    assert (
        find_contaminated_pairs(
            spark, [], [(1, "some item")], DecontaminationSettings(index_rows=0)
        )
        == {}
    )
