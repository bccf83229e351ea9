"""Text metrics match a pure-Python reference, and boilerplate lines are removed by per-host document frequency."""

import random
import re
from collections import Counter

import pyarrow as pa

from billsift.llm import queries
from billsift.llm.quality_rules import (
    QualityRuleSettings,
    apply_quality_rules,
    evaluate_quality_rules,
)
from billsift.llm.text_measures import METRIC_COLUMNS
from tests.compare import row_counts, to_sorted_tuples
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_df,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)

DOCUMENTS_WITH_HOST_SCHEMA = DOCUMENTS_SCHEMA.append(pa.field("host", pa.string()))
SMALL_LIMITS = QualityRuleSettings(max_documents=4, few_documents=2)


def compute_expected_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    base_metrics = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        *base_metrics,
        n_repeated,
        len(words) < 10 or 100 * n_repeated > 20 * len(words),
    )


def test_metrics_match_python_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "b ",
        "A\n",
        "\n",
        "\r\n",
        "\v",
        "\xa0",
        "\x85",
        "<#>",
        "\U0001f600 ",
    ]
    texts = ["".join(rng.choices(fragments[: 3 + n % 9], k=n)) for n in range(150)]
    ngram = random_text("run", 5)
    texts += [f"{ngram} {random_text(n, n)} {ngram}" for n in (39, 40)] + [
        "x " * 30_000,
        f"{random_text(1, 9000)} {random_text(1, 7)}",
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    evaluated = evaluate_quality_rules(
        with_conflicting_columns(make_df(spark, rows)), "doc_id"
    )
    assert row_counts(
        evaluated.select("row.doc_id", *METRIC_COLUMNS, "base_failed")
    ) == Counter(
        (doc_id, *compute_expected_metrics(text or "")) for doc_id, text in rows
    )
    assert evaluated.filter("kept = base_failed").isEmpty()


def test_removes_lines_by_document_count_or_fraction_per_host(spark, many_tasks):
    bodies = {n: random_text(n, 12) for n in range(40)}
    footer = f"Page 1 of {random_text('footer', 40)}"
    notice = "Just four documents hold this"
    large_host_rows = [
        (n, f"{bodies[n]}\n\n  PAGE\t{n * 70} {footer[7:]}\r\n{notice}", "large")
        for n in range(4)
    ]
    large_host_rows += [
        (4, f"{footer}\n{random_text(4, 29)}\n{footer}", "large"),
        (5, f"too few words\n{footer}", "large"),
    ]
    large_host_rows += [(n, bodies[n], "large") for n in range(10, 20)]
    small_host_rows = [(n, f"Menu\n{bodies[n]}", None) for n in range(20, 23)] + [
        (23, f"{footer}\n{notice}", None)
    ]
    duplicate_rows = [(30, bodies[30], "other")] * 9 + [(None, bodies[30], "other")] * 2
    docs = with_conflicting_columns(
        make_df(
            spark,
            [*large_host_rows, *small_host_rows, *duplicate_rows, small_host_rows[0]],
            DOCUMENTS_WITH_HOST_SCHEMA,
        )
    )

    settings = QualityRuleSettings(
        max_documents=4, few_documents=2, max_repeat_percent=100
    )
    affected_docs = evaluate_quality_rules(docs, "host", settings).filter(
        "n_removed_lines > 0"
    )
    assert to_sorted_tuples(
        affected_docs, "row.doc_id", "n_removed_lines", "n_removed_words", "depleted"
    ) == [
        *((n, 1, 43, False) for n in range(4)),
        (4, 2, 86, False),
        (5, 1, 43, True),
        *((n, 1, 1, False) for n in (20, 20, 21, 22)),
    ]
    actual = apply_quality_rules(docs, "host", settings)
    cleaned_rows = [(n, f"{bodies[n]}\n\n{notice}", "large") for n in range(4)] + [
        (4, random_text(4, 29), "large")
    ]
    cleaned_rows += [(n, bodies[n], None) for n in (20, 20, 21, 22)]
    assert actual.columns == docs.columns
    expected = make_df(
        spark,
        [*cleaned_rows, *large_host_rows[6:], small_host_rows[3], *duplicate_rows],
        DOCUMENTS_WITH_HOST_SCHEMA,
    )
    assert row_counts(actual) == row_counts(with_conflicting_columns(expected))


def test_rejects_document_retaining_under_a_quarter_of_its_words(spark):
    rows = [
        (n, f"{random_text(n, n)}\n{random_text('footer', 36)}", "site")
        for n in (11, 12, 13)
    ]
    evaluated = evaluate_quality_rules(
        make_df(spark, rows, DOCUMENTS_WITH_HOST_SCHEMA), "host", SMALL_LIMITS
    )
    assert to_sorted_tuples(
        evaluated.filter("NOT base_failed"), "row.doc_id", "kept"
    ) == [(11, False), (12, True), (13, True)]


def test_query_plan_has_no_python_udfs_or_text_shuffles(spark, tmp_path, many_tasks):
    make_df(spark, make_edge_case_documents()).selectExpr(
        "*", "'a' AS source"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    query_execution = queries.rule_verdicts(spark, str(tmp_path))._jdf.queryExecution()
    formatted_plan = spark._jvm.PythonSQLUtils.explainString(
        query_execution, "formatted"
    )
    assert not re.search("Python|Arrow", formatted_plan)
    assert not re.search(r"\) Exchange\nInput .*\b(text|words|lines)#", formatted_plan)
    assert evaluate_quality_rules(
        make_df(spark, [], DOCUMENTS_WITH_HOST_SCHEMA), "host"
    ).schema["row"].dataType.names == ["doc_id", "host"]


def test_empty_input(spark):
    assert (
        apply_quality_rules(
            make_df(spark, [], DOCUMENTS_WITH_HOST_SCHEMA), "host"
        ).collect()
        == []
    )
