"""Line deduplication matches brute force regardless of how the sorted rows are partitioned and batched."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from billsift.llm import queries
from billsift.llm.line_dedup import (
    LineDedupSettings,
    drop_repeated_lines,
    build_keep_bitmaps,
    pack_bitmap,
    unpack_bitmap,
)
from tests.compare import to_sorted_tuples
from tests.llm.corpora import (
    make_df,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)


def brute_force_line_dedup(rows, min_length=40, min_documents=5):
    """Yield (doc_id, original lines, retained lines) for each row."""

    def normalize(line):
        return line.encode().strip().lower().decode()

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add(
                (-1 if doc_id is None else doc_id, repr(text))
            )
    frequent_lines = (
        line
        for line, docs in docs_by_line.items()
        if len(line) >= min_length and len(docs) >= min_documents
    )
    owner_by_line = {line: max(docs_by_line[line])[0] for line in frequent_lines}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        yield doc_id, lines, [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]


def make_corpus():
    """Build a corpus with lines shared by one to nine documents and a footer shared by most.

    Some variants of a line normalize to the same deduplication key and others do not.
    """
    rng = random.Random(0)
    lines_by_doc = {
        n: [random_text(f"own {n}", 8), "short", ""]
        + [random_text("footer", 9)] * (n % 3)
        for n in range(80)
    }
    shared_lines = [
        *(random_text(n, 7) for n in range(60)),
        "é" * 39,
        "é" * 40,
        "É" * 40,
        " " + "x" * 39,
        "x" * 39,
    ]
    for i, line in enumerate(shared_lines):
        for doc_id in rng.sample(range(80), 1 + i % 9 if i < 60 else 6):
            lines_by_doc[doc_id].append(
                rng.choice([line, line.replace("b", "B"), f" \t{line}\r"])
            )
    rows = [
        (n, "\n".join(rng.sample(lines, len(lines))))
        for n, lines in lines_by_doc.items()
    ]
    return [
        *rows,
        *rows[:20],
        (None, random_text("footer", 9)),
        (80, "\n".join([shared_lines[8]] * 30)),
        *make_edge_case_documents(),
    ]


@pytest.mark.parametrize(("partitions", "min_documents"), [(1, 5), (8, 2), (150, 5)])
def test_line_dedup_matches_brute_force(
    spark, configure, small_batches, partitions, min_documents
):
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    docs = with_conflicting_columns(make_df(spark, make_corpus()))
    deduplicated = drop_repeated_lines(
        docs, LineDedupSettings(min_documents=min_documents)
    )
    expected = Counter(
        (n, "\n".join(lines), "mine")
        for n, _, lines in brute_force_line_dedup(make_corpus(), 40, min_documents)
    )
    actual = to_sorted_tuples(deduplicated, "doc_id", "text", "n_lines")
    assert (
        deduplicated.columns == docs.columns
        and Counter((n, text or "", passthrough) for n, text, passthrough in actual)
        == expected
    )
    assert (9000, None, "mine") in actual


def test_shared_line_is_kept_once_for_duplicate_doc_ids(spark):
    docs = make_df(
        spark, [(1, f"{first_line}\n{random_text('line', 9)}") for first_line in "ab"]
    )
    bitmaps = build_keep_bitmaps(docs, LineDedupSettings(min_documents=2)).collect()
    assert [unpack_bitmap(row.keep_bitmap, 2).tolist() for row in bitmaps] == [
        [True, False]
    ]


def test_packed_bitmap_is_compact_and_round_trips():
    bitmap = pack_bitmap(100_000, [5, 99_999])
    assert len(bitmap) < 60 and (~unpack_bitmap(bitmap, 100_000)).nonzero()[
        0
    ].tolist() == [5, 99_999]


def test_query_matches_brute_force_on_sample_data(spark, larger_folder):
    rows = to_sorted_tuples(
        queries.read_table(spark, larger_folder, "documents"), "doc_id", "text"
    )
    assert to_sorted_tuples(queries.deduplicated_lines(spark, larger_folder)) == [
        (
            doc_id,
            len(lines),
            len(lines) - len(retained_lines),
            hashlib.sha256("\n".join(retained_lines).encode()).hexdigest(),
        )
        for doc_id, lines, retained_lines in brute_force_line_dedup(rows)
    ]


@pytest.mark.parametrize("rows", [[], [(1, "short")]], ids=["no rows", "no long line"])
def test_input_without_candidate_lines_is_unchanged(spark, rows):
    assert to_sorted_tuples(drop_repeated_lines(make_df(spark, rows))) == rows
