"""Tests that rank-order n-gram profiles match a reference implementation and identify the sample's languages."""

import unicodedata
from collections import Counter

import pyarrow as pa
import pytest

from billsift.llm import language, queries
from billsift.llm.language import identify_languages, train_language_profiles
from tests.compare import to_sorted_tuples
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_df,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = DOCUMENTS_SCHEMA.append(pa.field("lang", pa.string()))
ALPHABETS = {"aa": "aeiou", "bb": "äéyiö", "cc": "а中\U00020000́ω"}
PROFILE_SIZE = 60


def build_ngram_profile(texts):
    counts = Counter()
    for text in filter(None, texts):
        for word in "".join(
            char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
            for char in text
        ).split():
            counts.update(
                f" {word} "[start : start + n]
                for n in (1, 2, 3)
                for start in range(len(word) + 3 - n)
            )
    del counts[" "]
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:PROFILE_SIZE]
        )
    }


def brute_force_language(text, profiles):
    if not any(map(str.isalpha, text or "")):
        return "und", 0
    doc_profile = build_ngram_profile([text])
    distance, nearest_lang = min(
        (
            sum(
                abs(ranks[ngram] - rank) if ngram in ranks else PROFILE_SIZE
                for ngram, rank in doc_profile.items()
            ),
            lang_code,
        )
        for lang_code, ranks in profiles.items()
    )
    return nearest_lang, pytest.approx(1 - distance / (PROFILE_SIZE * len(doc_profile)))


def test_predictions_match_brute_force(spark, monkeypatch, small_batches):
    monkeypatch.setattr(language, "POSITIONS_AT_ONCE", 5000)
    rows = [
        (
            n,
            random_text(n, 1 + n).translate(str.maketrans("aeiou", vowels)).title()
            + ", 42!",
            lang_code if n % 4 else None,
        )
        for n, (lang_code, vowels) in enumerate([*ALPHABETS.items()] * 15)
    ]
    rows += [
        (doc_id, text and text[:30_000], "aa")
        for doc_id, text in make_edge_case_documents()
    ] + [(99, "א", None)]
    docs = with_conflicting_columns(make_df(spark, rows, LABELLED_SCHEMA))
    profiles = {
        lang_code: build_ngram_profile(
            text for _, text, lang in rows if lang == lang_code
        )
        for lang_code in ALPHABETS
    }
    predictions = identify_languages(
        docs, train_language_profiles(docs, PROFILE_SIZE)
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (row.lang_pred, row.score) == brute_force_language(row.text, profiles)


def test_long_text_is_not_truncated(spark):
    profiles = train_language_profiles(
        make_df(spark, [(1, "abc", "aa"), (2, "xyz", "bb")], LABELLED_SCHEMA), 5
    )
    docs = make_df(spark, [(3, "abc " * 400_000 + "xyz " * 500_000)])
    assert identify_languages(docs, profiles).first().lang_pred == "bb"


def test_held_out_accuracy(spark, larger_folder):
    docs = queries.read_table(spark, larger_folder, "documents")
    held_out_df = queries.language_predictions(spark, larger_folder).filter("held_out")
    label_pairs = to_sorted_tuples(
        held_out_df.join(docs, "doc_id"), "lang", "lang_pred"
    )
    assert sum(lang == predicted for lang, predicted in label_pairs) >= 0.97 * len(
        label_pairs
    )


def test_empty_training_set(spark):
    profiles = train_language_profiles(make_df(spark, [], LABELLED_SCHEMA))
    assert to_sorted_tuples(
        identify_languages(make_df(spark, [(1, "text")]), profiles),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_languages(make_df(spark, []), profiles).collect() == []
