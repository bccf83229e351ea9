"""Tests that diagonal voting finds every occurrence of a license name and detects reworded notices."""

import re
from collections import Counter

import pytest

from billsift.llm import licenses, queries
from billsift.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from billsift.llm.licenses import find_licenses
from tests.compare import row_counts, to_sorted_tuples
from tests.llm.corpora import (
    apply_random_edits,
    make_df,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
    words,
)


def brute_force_license_matches(doc_id, text):
    tokens = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    phrases = [
        (template.label, template.text.lower().encode().split())
        for template in LICENSE_NAMES
    ]
    matches = [
        (start, label)
        for label, phrase in phrases
        for start in range(len(tokens))
        if tokens[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def summary(spark, tmp_path, rows):
    with_conflicting_columns(make_df(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    return queries.license_summary(spark, str(tmp_path))


def test_license_name_detection_matches_brute_force(spark, tmp_path, many_tasks):
    texts = [
        "CC-BY",
        "cc cc by by cc_by CC\nBY",
        "the MIT License; Apache--LICENSE, GNU General Public License",
        "gnu general license, general public license, gnu general x license, gnu general public",
        "gnu general gnu general public license public license",
        "submit license, mit licensed, mİt license, mit license, cc byé, mit",
        f"{random_text('long', 50_000)} mit license",
        "mit license " * 500,
        "Licensed under CC BY-NC 4.0.",
        " ".join(
            f"cc{chr(code_point)}by"
            for code_point in [*range(0x100), 0x2028, 0xFFFF, 0x10000, 0x10FFFF]
        ),
    ]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (2, "cc by"),
        (None, "apache license"),
        *make_edge_case_documents(),
    ]
    summary_df = summary(spark, tmp_path, rows)
    assert row_counts(summary_df.drop("labels", "score")) == Counter(
        brute_force_license_matches(*row) for row in rows
    )
    assert to_sorted_tuples(
        summary_df.where("doc_id IN (3, 8)"), "labels", "score"
    ) == [("", 0.0), ("cc-by,cc-by-nc", 1.0)]


def test_merges_diagonals_shifted_by_edits(spark):
    notice_tokens = words("notice", 40)
    padding = words("lead", 7)
    passages = {
        1: notice_tokens,
        2: [
            *notice_tokens[:10],
            "two",
            "more",
            *notice_tokens[10:25],
            *notice_tokens[26:],
        ],
        3: [notice_tokens[0], "other", *notice_tokens[2:]],
        4: notice_tokens[:20],
        5: [*notice_tokens[20:], *notice_tokens[:20]],
        6: [*notice_tokens, *padding, *notice_tokens],
    }
    rows = [
        (n, " ".join([*padding, *passage, *padding])) for n, passage in passages.items()
    ]
    docs = make_df(spark, [*rows, (7, " ".join(notice_tokens[3:38]))])
    matches_df = find_licenses(
        docs, [LicenseTemplate("own", " ".join(notice_tokens), 0.8)]
    )
    assert to_sorted_tuples(
        matches_df, "doc_id", "start", "stop", "votes", "similarity"
    ) == [
        (1, 7, 47, 37, 1.0),
        (2, 7, 48, 30, 1 - 3 / 40),
        (3, 7, 47, 35, 1 - 1 / 40),
        (6, 7, 47, 37, 1.0),
        (6, 54, 94, 37, 1.0),
        (7, 0, 35, 32, 1 - 5 / 40),
    ]


def test_detects_standard_notices_in_code_comments(spark):
    docs = make_df(
        spark,
        [
            (n, "/* " + notice.text.replace(" the ", "\n * a ", 1))
            for n, notice in enumerate(LICENSE_NOTICES)
        ],
    )
    labels_df = find_licenses(docs).select("doc_id", "label").distinct()
    assert to_sorted_tuples(labels_df) == [
        (n, notice.label) for n, notice in enumerate(LICENSE_NOTICES)
    ]


def word_edit_distance(pattern, passage, anywhere=False):
    """Return the word-level Levenshtein distance from `pattern` to `passage`, or to its closest span if `anywhere` is set."""
    costs = [0 if anywhere else j for j in range(len(passage) + 1)]
    for i, pattern_word in enumerate(pattern, 1):
        prev_costs, costs = costs, [i]
        for j, passage_word in enumerate(passage):
            costs.append(
                min(
                    prev_costs[j] + (pattern_word != passage_word),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return min(costs) if anywhere else costs[-1]


def test_reworded_notice_detection_approximates_brute_force(spark):
    tokenized_notices = [
        re.findall("[a-z0-9]+", notice.text.lower()) for notice in LICENSE_NOTICES
    ]
    texts = [
        apply_random_edits(
            " ".join(tokenized_notices[n % len(LICENSE_NOTICES)]), n, n // 20
        )
        for n in range(200)
    ]
    texts = [
        f"{random_text(n, 9)} {text} {random_text(-n - 1, 9)}".split()
        for n, text in enumerate(texts)
    ]
    matches = find_licenses(
        make_df(spark, list(enumerate(map(" ".join, texts)))), LICENSE_NOTICES
    ).collect()
    for row in matches:
        notice_tokens, passage = (
            tokenized_notices[row.template],
            texts[row.doc_id][row.start : row.stop],
        )
        assert row.similarity == pytest.approx(
            1 - word_edit_distance(notice_tokens, passage) / len(notice_tokens)
        )
    expected = {
        (n, template_id)
        for n, text in enumerate(texts)
        for template_id, notice_tokens in enumerate(tokenized_notices)
        if 1
        - word_edit_distance(notice_tokens, text, anywhere=True) / len(notice_tokens)
        >= LICENSE_NOTICES[template_id].min_similarity - 1e-9
    }
    actual = {(row.doc_id, row.template) for row in matches}
    assert actual <= expected and len(actual) >= 0.9 * len(expected) > 100


def test_empty_input_returns_no_rows_without_python_udfs(spark, tmp_path):
    summary_df = summary(spark, tmp_path, [])
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD",
        summary_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert summary_df.collect() == []


def test_scans_text_column_once_without_python_udfs(spark, tmp_path, monkeypatch):
    plans, original_materialize = [], licenses._stored

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(licenses, "_stored", materialize_spy)
    summary_df = materialize_spy(
        summary(spark, tmp_path, [(1, "under the MIT License")] * 2 + [(2, None)])
    )
    assert to_sorted_tuples(summary_df, "doc_id", "n_words", "n_base") == [
        (1, 4, 1),
        (1, 4, 1),
        (2, 0, 0),
    ]
    assert len(re.findall(r"FileScan parquet \[[^]]*\btext#", "".join(plans))) == 1
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", "".join(plans))


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError):
        find_licenses(make_df(spark, []), [LicenseTemplate("none", "...")])
