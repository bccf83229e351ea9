"""Packed sequences contain every input token exactly once, with little padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from billsift.llm import queries
from billsift.llm.packing import SequencePacker, PackingSettings, Piece, pack_documents
from billsift.llm.tokens import CachingEncoder
from tests.compare import to_sorted_tuples
from tests.llm.corpora import (
    make_df,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\x1c",
    "a",
    "The",
    "'s",
    "1",
    ".",
    "<",
    "é",
    "\U0001f600",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(tokenizer_dir, name):
    tokenizer_json = (tokenizer_dir / name).read_text(encoding="utf-8")
    encoder = CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragment = st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=3)

    @settings(max_examples=1000, deadline=None, database=None)
    @given(
        st.lists(st.lists(fragment, max_size=12).map("".join), min_size=1, max_size=5)
    )
    def assert_same_token_ids(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in encoder.encode(pa.array(texts))
        ] == expected

    assert_same_token_ids()


def pack_lengths(lengths, **options):
    packer = SequencePacker(PackingSettings(length=10, open_windows=2, **options))
    closed_windows = list(
        packer.place(
            Piece(n, 0, length, np.zeros(length)) for n, length in enumerate(lengths)
        )
    )
    return [
        [[len(piece.ids) for piece in window.pieces] for window in windows]
        for windows in (closed_windows, packer.windows)
    ]


def test_packer_uses_best_fit_and_closes_fullest_window_when_none_fits():
    assert pack_lengths([5, 7, 2], max_gap=10) == [[], [[7, 2], [5]]]
    assert pack_lengths([5, 7, 6, 4, 23], max_gap=10) == [
        [[7], [6, 4], [10], [10]],
        [[5, 3]],
    ]
    assert pack_lengths([5, 7, 6], max_gap=2) == [[[7, 3]], [[5], [3]]]


@pytest.mark.parametrize("max_gap", [0, 3, 64])
def test_every_token_is_packed_once(spark, tokenizer_dir, small_batches, max_gap):
    rows = [(n, random_text(n, n * 7 % 45)) for n in range(300)]
    rows += [(n, text and text[:40_000]) for n, text in make_edge_case_documents()]
    tokenizer_path = str(tokenizer_dir / queries.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(token_ids), *token) for token in enumerate(token_ids)
        )

    docs = with_conflicting_columns(make_df(spark, rows, partitions=5))
    sequences = pack_documents(
        docs, tokenizer_path, 1, PackingSettings(64, 4, max_gap)
    ).collect()
    actual = Counter()
    for sequence in sequences:
        token_ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert (
                piece.offset == offset
                and piece.length > 0
                and (max_gap < 64 or piece.start % 64 == 0)
            )
            offset += piece.length
            tokens = enumerate(token_ids[piece.offset : offset], piece.start)
            actual.update((piece.doc_id, piece.doc_tokens, *token) for token in tokens)
        assert offset == len(token_ids) <= 64 and sequence.padding == (
            0 if offset.bit_count() == 1 else 64 - offset
        )
    assert actual == expected
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(64 - len(sequence.ids) // 4 > max_gap for sequence in sequences) <= 1


def test_sequence_ids_are_unique_when_multiple_merges_run_in_one_task(
    spark, tokenizer_dir, many_tasks
):
    docs = make_df(
        spark, [(n, random_text(n, 5 + n % 20)) for n in range(400)], partitions=40
    )
    packed = pack_documents(
        docs, str(tokenizer_dir / queries.TOKENIZER_FILE), 1, PackingSettings(64, 4)
    )
    coalesced = to_sorted_tuples(packed.coalesce(1), "sequence_id", "ids")
    assert coalesced == to_sorted_tuples(packed, "sequence_id", "ids") and len(
        dict(coalesced)
    ) == len(coalesced)


def test_query_checksums_and_fill_rate_on_sample_data(
    spark, sample_folder, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE))
    rows = to_sorted_tuples(
        queries.read_table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    tokens_by_doc = {
        n: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for n, text in rows
    }
    sequence_lengths = defaultdict(int)
    for piece in queries.packed_pieces(spark, sample_folder).collect():
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, tokens_by_doc.values()))
        > 0.985 * 2048 * len(sequence_lengths)
    )


def test_empty_input(spark):
    assert queries.pack_and_explode_pieces(make_df(spark, [])).collect() == []
