"""Tests for the text similarity, name normalization and rounding functions used in scoring."""

import csv
import io
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billsift.functions.csv_cells import get_field_by_name, split_record, cast_field
from billsift.functions.names import normalize_name
from billsift.functions.numbers import count_unordered_pairs, round_exact
from billsift.functions.signals import similarity_upper_bound, tally
from billsift.functions.similarity import TextBatch, WordSetBatch
from billsift.functions.text import literal, deletion_variants
from billsift.schemas import MONEY
from tests import brute_force
from tests.ledgers import csv_record


def pairwise_similarities(batch_cls, texts):
    left, right = np.divmod(np.arange(len(texts) ** 2), len(texts))
    return batch_cls(pa.array(texts, pa.string())).similarity(left, right).tolist()


def evaluate_expression(spark, expression, **columns):
    """Evaluate the SQL `expression` on each row of `columns` and return the results in row order."""
    return [
        row[0]
        for row in spark.createDataFrame(pa.table(columns))
        .selectExpr(expression)
        .collect()
    ]


@pytest.mark.parametrize(
    ("a", "b", "expected"),
    [
        ("730514", "730514", 1.0),
        ("730514", "0730514", 0.9231),
        ("730514", "730514-A", 0.8571),
        ("730514", "730914", 0.8333),
        ("123", "00123", 0.75),
        ("730514", "862299", 0.0),
        ("inv-7", "INV-7", 0.4),
        ("7305𝟐", "7305𝟑", 0.8),
        ("", "730514", 0.0),
        ("", "", 0.0),
        (None, None, 0.0),
    ],
)
def test_number_similarity(a, b, expected):
    assert round(pairwise_similarities(TextBatch, [a, b])[1], 4) == expected


@pytest.mark.parametrize(
    ("a", "b", "expected"),
    [
        ("acme", "acme north steel", 1.0),
        ("jones morales", "jones morales", 1.0),
        ("jones morales", "jones moralez", 0.9231),
        ("acme steel", "acme paper", 0.6),
        ("perez", "jones morales", 0.3333),
        ("", "", 0.0),
        (None, "acme", 0.0),
    ],
)
def test_name_similarity(a, b, expected):
    assert round(pairwise_similarities(WordSetBatch, [a, b])[1], 4) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("01\0é𝟐", max_size=40) | st.text(max_size=9),
        min_size=1,
        max_size=8,
    )
)
def test_number_similarity_matches_brute_force(texts):
    assert pairwise_similarities(TextBatch, texts) == [
        brute_force.similarity_ratio(a, b) for a in texts for b in texts
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.sets(st.text("xyz", min_size=1, max_size=4), max_size=5),
        min_size=1,
        max_size=8,
    )
)
def test_name_similarity_matches_brute_force(word_sets):
    names = [" ".join(sorted(words)) for words in word_sets]
    assert pairwise_similarities(WordSetBatch, names) == [
        brute_force.name_similarity(a, b) for a in names for b in names
    ]


@pytest.mark.parametrize("alphabet_size", [2, 254, 255, 256, 400])
def test_similarity_handles_long_texts_and_large_alphabets(alphabet_size):
    rng = random.Random(alphabet_size)
    alphabet = "".join(chr(0x400 + offset) for offset in range(alphabet_size))
    texts = [
        alphabet,
        alphabet[1:],
        *("".join(rng.choices(alphabet[:3], k=size)) for size in (255, 256, 420)),
    ]
    assert pairwise_similarities(TextBatch, texts) == [
        brute_force.similarity_ratio(a, b) for a in texts for b in texts
    ]


def test_similarity_never_exceeds_upper_bound(spark):
    rng = random.Random(1)
    a, b = (
        ["".join(rng.choices("0001289-Aé", k=rng.randint(0, 30))) for _ in range(2000)]
        for _ in range(2)
    )
    digits = "0123456789"
    bound_expr = similarity_upper_bound(
        f"({tally('a', digits)})", "length(a)", f"({tally('b', digits)})", "length(b)"
    )
    for upper_bound, text_a, text_b in zip(
        evaluate_expression(spark, bound_expr, a=a, b=b), a, b, strict=True
    ):
        assert upper_bound >= brute_force.similarity_ratio(text_a, text_b)


def test_normalize_name(spark):
    cases = {
        "Acme Corp": "acme",
        "ACME Corporation Ltd": "acme",
        "Morales, Jones & Co.": "morales jones",
        "Zeta and Alpha and Zeta": "zeta alpha zeta",
        "Group Holdings Ltd": "",
        "Müller GmbH": "m ller gmbh",
        "İnce Coal_Inc": "i nce coal",
        "A.B. L.L.C.": "a b l l c",
        "Zinc Corporations PLC": "zinc corporations plc",
        None: None,
    }
    assert evaluate_expression(spark, normalize_name("name"), name=list(cases)) == list(
        cases.values()
    )
    assert evaluate_expression(
        spark, normalize_name("name"), name=list(cases.values())
    ) == list(cases.values())


@pytest.mark.parametrize("digits", [2, 4])
def test_rounding_matches_python_at_and_near_ties(spark, digits):
    ties = (np.arange(10**digits) + 0.5) / 10**digits
    values = np.concatenate(
        [ties, np.nextafter(ties, 0), np.nextafter(ties, 1), -ties]
    ).tolist()
    assert evaluate_expression(spark, round_exact("x", digits), x=values) == [
        round(value, digits) for value in values
    ]


def test_two_decimal_scores_cast_to_shortest_string(spark):
    values = [hundredths / 100 for hundredths in range(101)]
    assert evaluate_expression(
        spark, f"string({round_exact('x', 2)})", x=values
    ) == list(map(str, values))


def test_pair_count_avoids_intermediate_overflow(spark):
    sizes = [0, 1, 2, 4_000_000_001]
    assert evaluate_expression(spark, count_unordered_pairs("n"), n=sizes) == [
        n * (n - 1) // 2 for n in sizes
    ]


def test_deletion_variants(spark):
    actual = evaluate_expression(
        spark,
        f"sort_array({deletion_variants('t', 'n')})",
        t=["1𝟐13"] * 5,
        n=list(range(5)),
    )
    assert actual == [
        sorted(set(map("".join, itertools.combinations("1𝟐13", 4 - n))))
        for n in range(5)
    ]


def test_literal_escapes_quotes_and_backslashes(spark):
    text = "it's \\ 100% \\n\n"
    assert evaluate_expression(spark, literal(text), x=[1]) == [text]


def test_split_record_matches_csv_module_and_rejects_malformed_records(spark):
    records = [
        "".join(chars)
        for size in range(1, 7)
        for chars in itertools.product('a,"\n', repeat=size)
    ]
    for record, fields in zip(
        records, evaluate_expression(spark, split_record("r"), r=records), strict=True
    ):
        expected = next(csv.reader(io.StringIO(record)))
        quoting_variants = (
            {csv_record([field, "x"])[:-2], csv_record([field], csv.QUOTE_ALL)}
            for field in expected
        )
        well_formed = record in map(",".join, itertools.product(*quoting_variants))
        assert (fields and [field.replace('""', '"') for field in fields]) == (
            expected if well_formed else None
        ), record


def test_long_quoted_field_is_not_truncated(spark):
    text = 'a "b",\r\n\\' * 50_000
    field_expr = get_field_by_name("array('id', 'text')", split_record("r"), "text")
    assert evaluate_expression(spark, field_expr, r=[csv_record(["1", text])]) == [text]


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "bigint",
            ["0", "-007", "9223372036854775807"],
            ["+1", " 1", "1\n", "1.0", "٣", "9223372036854775808", "-"],
        ),
        (
            "date",
            ["2024-02-29", "0001-01-01"],
            ["2025-02-29", "2025-1-01", "0000-01-01", "2025-01-01T00", "20250101"],
        ),
        (
            MONEY,
            ["1", "-0.5", "9" * 16 + ".99"],
            ["1.", ".5", "1.234", "1e3", "1,000", "1" * 17, "NaN"],
        ),
    ],
)
def test_cast_field_requires_strict_format(spark, kind, readable, unreadable):
    is_parsed = evaluate_expression(
        spark, f"{cast_field('cell', kind)} IS NOT NULL", cell=readable + unreadable
    )
    assert is_parsed == [True] * len(readable) + [False] * len(unreadable)
