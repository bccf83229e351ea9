"""Remove per-host boilerplate lines and filter out documents with too little content, using only built-in functions.

Menus, footers and notices repeat across a site's pages. Lines are normalised and hashed, their document frequency is
computed per host, and lines above the thresholds are removed. Only hashes and counts are shuffled for this, and each
task pre-aggregates its counts, so neither a large host nor a frequent line causes skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billsift.functions.text import select_with_barrier
from billsift.llm.joins import salted_join
from billsift.llm.text_measures import METRIC_COLUMNS, with_text_metrics, extract_words
from billsift.operators.frames import aggregate_by
from billsift.session import materialize


@dataclass(frozen=True)
class QualityRuleSettings:
    """Thresholds for the base document checks, boilerplate line removal and the `depleted` check.

    A document fails if it has fewer than `min_words` words, or more than `max_repeat_percent` are in repeated n-grams.

    A line is removed if it appears in more than `max_documents` of its host's documents. To cover small hosts, it is
    also removed if that count exceeds both `few_documents` and `max_host_percent` of the host's non-blank documents.

    A document that lost lines is depleted if fewer than `min_words`, or under `min_left_percent`, of its words remain.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_documents: int = 20
    max_host_percent: int = 50
    few_documents: int = 3
    min_left_percent: int = 25

    def __post_init__(self):
        if not 1 <= self.few_documents <= self.max_documents:
            raise ValueError("few_documents must be positive and at most max_documents")


def evaluate_quality_rules(
    docs: DataFrame,
    host: str = "source",
    settings: QualityRuleSettings = QualityRuleSettings(),
) -> DataFrame:
    """Return each input `row` as a struct without its text, the full text's `METRIC_COLUMNS`, and the rule results.

    The results are `base_failed` (failed the base checks), `removed_lines` (zero-based positions), `n_removed_lines`,
    `n_removed_words`, `depleted` and `kept` (neither failed nor depleted). No text is shuffled.

    `host` is a SQL expression, such as `parse_url(url, 'HOST')`; null is treated as a regular host. Lines are split on
    line feeds and compared after lowercasing, collapsing whitespace and replacing numbers with 0. Blank lines are
    always kept, and a count equal to a threshold passes.

    A null or empty text has no words and fails. Rows with the same `doc_id` (including null), host and text count as
    one document, but each gets a result row. Empty input yields empty output. The other input columns are nested in
    `row`, so their names cannot collide with the result columns.
    """
    return _evaluate_rules(docs, F.struct("*").dropFields("text"), host, settings)


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    settings: QualityRuleSettings = QualityRuleSettings(),
) -> DataFrame:
    """Return the rows that pass `evaluate_quality_rules`, with boilerplate lines removed and other columns unchanged."""
    passed = _evaluate_rules(docs, F.struct("*"), host, settings).filter("kept")
    with_lines = passed.selectExpr(
        "row", "removed_lines", select_with_barrier(r"split(row.text, '\n') AS lines")
    )
    retained_lines = "transform(array_except(sequence(0, array_size(lines) - 1), removed_lines), position -> lines[position])"
    cleaned = F.col("row").withField("text", F.array_join(F.expr(retained_lines), "\n"))
    return with_lines.select(cleaned.alias("row")).select("row.*")


def _evaluate_rules(
    docs: DataFrame, row: Column, host: str, settings: QualityRuleSettings
) -> DataFrame:
    key_exprs = (
        f"xxhash64({host})",
        f"xxhash64({host}, doc_id, text)",
        "coalesce(text, '')",
    )
    keyed_docs = docs.select(row, *map(F.expr, key_exprs)).toDF(
        "row", "host", "doc", "text"
    )
    frequent_lines = _find_frequent_lines(keyed_docs, settings)
    removals = aggregate_by(
        frequent_lines,
        ["host", "doc"],
        "collect_list(position) AS positions",
        "sum(line_words) AS lost",
    )
    depleted_expr = f"100 * (n_words - lost) < greatest({100 * settings.min_words}, {settings.min_left_percent} * n_words)"
    return (
        with_text_metrics(keyed_docs)
        .join(removals, ["host", "doc"], "left")
        .selectExpr(
            "row",
            *METRIC_COLUMNS,
            f"n_words < {settings.min_words} OR 100 * n_repeat_words > {settings.max_repeat_percent} * n_words base_failed",
            "coalesce(sort_array(positions), array()) AS removed_lines",
            "bigint(size(removed_lines)) AS n_removed_lines",
            "coalesce(lost, 0) AS n_removed_words",
            f"({depleted_expr}) IS TRUE AS depleted",
            "NOT (base_failed OR depleted) AS kept",
        )
    )


def _find_frequent_lines(
    keyed_docs: DataFrame, settings: QualityRuleSettings
) -> DataFrame:
    """Return the `host`, `doc`, `position` and `line_words` of each line above the document frequency thresholds."""
    lines = keyed_docs.selectExpr(
        "host", "doc", r"posexplode(split(text, '\n')) AS (position, line)"
    )
    tokenized = lines.selectExpr(
        "host",
        "doc",
        "position",
        select_with_barrier(f"{extract_words('line')} AS words"),
    )
    normalised = "regexp_replace(lower(concat_ws(' ', words)), '[0-9]+', '0')"
    hashed = tokenized.filter("size(words) > 0").selectExpr(
        "host",
        "doc",
        "position",
        "size(words) AS line_words",
        f"xxhash64(host, {normalised}) AS line",
    )
    occurrences = materialize(hashed.distinct())

    line_doc_counts = aggregate_by(
        occurrences, ["host", "line"], "count(DISTINCT doc) AS n_holders"
    )
    host_doc_counts = aggregate_by(
        occurrences, ["host"], "count(DISTINCT doc) AS n_documents"
    )
    candidates = materialize(
        line_doc_counts.filter(f"n_holders > {settings.few_documents}")
    )
    frequent_lines = salted_join(candidates, host_doc_counts, "host", ["line"]).filter(
        f"n_holders > {settings.max_documents} OR 100 * n_holders > {settings.max_host_percent} * n_documents"
    )
    return salted_join(occurrences, frequent_lines.select("line"), "line", ["doc"])
