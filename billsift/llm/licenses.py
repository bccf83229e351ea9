"""Detect license text in documents by n-gram diagonal voting, using only built-in Spark functions.

Each document's word n-grams are joined to the template n-grams. A hit votes for a diagonal: the document position at
which its template would start. A verbatim copy puts all its votes on one diagonal, while inserted or deleted words
shift later votes to a nearby one. Nearby diagonals are merged, and their span is verified by word-level edit distance.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.functions.text import literal
from billsift.llm.joins import DOCUMENT_KEY, select_keyed_texts
from billsift.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from billsift.operators.frames import aggregate_by
from billsift.session import scratch_folder

# A word is a run of ASCII letters, digits and non-ASCII characters; A-Z are lowercased. The JVM matches this character
# class several times faster than the equivalent negated class.
WORD_PATTERN = "[a-zA-Z0-9\x80-\U0010ffff]+"
WORDS_EXPR = (
    "regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),"
    f" {literal(WORD_PATTERN)}, 0)"
)
NGRAM_WORDS = 4
# Capped because all templates are broadcast and each of their words needs a character in `_encode_words_as_chars`.
MAX_TEMPLATE_WORDS = 20_000

PASSAGE_KEY = (*DOCUMENT_KEY, "template")


def find_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES
) -> DataFrame:
    """Return one row per passage that matches a template, anywhere in a document.

    The columns are `DOCUMENT_KEY`, `template` (index into `templates`), `label`, `start` and `stop` (zero-based word
    offsets, `stop` exclusive), `votes` and `similarity` (1 - word edit distance / template length). Null and empty
    texts have no matches, and matches in duplicate rows are reported once. Texts are never truncated. Templates that
    match a passage equally well each get a row. Empty input gives empty output. Only `doc_id` and `text` are read.
    """
    return scan_licenses(docs, templates)[1]


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES
) -> tuple[DataFrame, DataFrame]:
    """Return per-row word counts (`DOCUMENT_KEY`, `n_words`) and the `find_licenses` matches from a single scan."""
    template_lengths = [
        len(re.findall(WORD_PATTERN, template.text.lower())) for template in templates
    ]
    if (
        not template_lengths
        or min(template_lengths) < 1
        or sum(template_lengths) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"give templates of one word or more, and of at most {MAX_TEMPLATE_WORDS} words in all"
        )
    short_gram = min(*template_lengths, NGRAM_WORDS)
    template_table = _build_template_table(docs.sparkSession, templates, short_gram)
    doc_ngrams = _document_ngrams(docs, sorted({short_gram, NGRAM_WORDS}))
    joined = doc_ngrams.join(
        F.broadcast(_template_ngrams(template_table)), "gram", "left"
    )
    hits = _stored(_assign_diagonals(joined.filter("template IS NOT NULL OR is_end")))
    word_counts = hits.filter("template IS NULL").selectExpr(
        *DOCUMENT_KEY, "bigint(position) AS n_words"
    )
    return word_counts, _verified(
        _merge_adjacent_diagonals(
            _count_diagonal_hits(hits.filter("template IS NOT NULL"))
        ),
        template_table,
    )


def _stored(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in the shared scratch folder and read them back, so consumers get column pruning."""
    scratch_path = scratch_folder(rows.sparkSession)
    rows.write.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], short_gram: int
) -> DataFrame:
    """Build one row per template with its words (`wording`), n-gram `width` and edit tolerance (`max_edits`)."""
    rows = [
        F.struct(*map(F.lit, (index, *template)))
        for index, template in enumerate(templates)
    ]
    table = (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*rows)))
        .toDF("template", *LicenseTemplate._fields)
    )
    return table.selectExpr(
        "template",
        "label",
        f"{WORDS_EXPR} AS wording",
        f"if(size(wording) > {NGRAM_WORDS}, {NGRAM_WORDS}, {short_gram}) AS width",
        "int(round((1 - min_similarity) * size(wording), 6)) AS max_edits",
    )


def _hash_ngram(words: str, start: str, width: int | str) -> str:
    """Return a SQL expression hashing `width` words from `start`. Null arguments do not affect the hash."""
    word_exprs = (
        f"if({offset} < {width}, get({words}, {start} + {offset}), NULL)"
        for offset in range(NGRAM_WORDS)
    )
    return f"xxhash64({width}, {', '.join(word_exprs)})"


def _template_ngrams(table: DataFrame) -> DataFrame:
    return table.selectExpr(
        "*", "explode(sequence(0, size(wording) - width)) AS place"
    ).selectExpr(
        f"{_hash_ngram('wording', 'place', 'width')} AS gram",
        "template",
        "place",
        "width",
        "max_edits",
        "size(wording) AS length",
        "get(wording, place - 1) AS word_before",
    )


def _document_ngrams(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return the n-gram hashes at each `position`. Those past the last word never match; one is flagged `is_end`."""
    tokenized = select_keyed_texts(docs).selectExpr(
        *DOCUMENT_KEY, f"{WORDS_EXPR} AS words"
    )
    positions = tokenized.selectExpr(
        "*", "explode(sequence(0, size(words))) AS position"
    )
    hash_exprs = ", ".join(_hash_ngram("words", "position", width) for width in widths)
    ngrams = positions.selectExpr(
        "*", f"posexplode(array({hash_exprs})) AS (nth, gram)"
    )
    return ngrams.selectExpr("*", "nth = 0 AND position = size(words) AS is_end")


def _assign_diagonals(hits: DataFrame) -> DataFrame:
    """Compute the `diagonal` that each hit votes for.

    The first hit of a run carries the surrounding words as `context`, to avoid shuffling full texts. Any match
    through that diagonal lies within `max_edits` words of it.
    """
    return hits.selectExpr(
        *PASSAGE_KEY,
        "max_edits",
        "position",
        "position + width AS stop",
        "position - place AS diagonal",
        "greatest(diagonal - max_edits, 0) AS context_start",
        "if(get(words, position - 1) = word_before, NULL, slice(words, context_start + 1, length + 2 * max_edits))"
        " AS context",
    )


def _count_diagonal_hits(hits: DataFrame) -> DataFrame:
    """Count the hits per diagonal."""
    return aggregate_by(
        hits,
        [*PASSAGE_KEY, "max_edits", "diagonal", "context_start"],
        "size(collect_set(position)) AS votes",
        "min(position) AS start",
        "max(stop) AS stop",
        "any_value(context, true) AS context",
    )


def _merge_adjacent_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge diagonals at most `max_edits` apart into bands. Diagonals of exact-match templates are never merged."""
    over_clause = f"OVER (PARTITION BY {', '.join(PASSAGE_KEY)} ORDER BY diagonal)"
    banded = diagonals.selectExpr(
        "*", f"diagonal - lag(diagonal) {over_clause} > max_edits AS after_gap"
    ).selectExpr("*", f"count_if(after_gap) {over_clause} AS band")
    return aggregate_by(
        banded,
        [*PASSAGE_KEY, "band"],
        "sum(votes) AS votes",
        "min(start) AS first_hit",
        "max(stop) AS last_hit",
        "max_by(struct(diagonal, context_start, context), struct(votes, -diagonal)) AS best",
    ).select("*", "best.*")


def _encode_words_as_chars(words: str) -> str:
    """Return SQL encoding each word as one character by its position in `wording`, for word-level edit distance."""
    char_expr = "decode(unhex(hex(array_position(wording, word) + 4096)), 'UTF-16BE')"
    return f"array_join(transform({words}, word -> {char_expr}), '')"


def _verified(bands: DataFrame, table: DataFrame) -> DataFrame:
    """Compare the hit span and the best diagonal's span to the template; keep the closer one if within `max_edits`."""
    candidates = bands.join(F.broadcast(table), "template").selectExpr(
        "*",
        """transform(
            array(array(first_hit, last_hit), array(diagonal, diagonal + size(wording))),
            ends -> struct(
                greatest(ends[0], context_start) AS start, least(ends[1], context_start + size(context)) AS stop
            )
        ) AS spans""",
    )
    passage_expr = (
        "slice(context, span.start - context_start + 1, span.stop - span.start)"
    )
    distance_expr = f"levenshtein({_encode_words_as_chars(passage_expr)}, {_encode_words_as_chars('wording')})"
    best_matches = candidates.selectExpr(
        "*",
        f"inline(array(array_min(transform(spans, span -> struct({distance_expr} AS edits, span.start, span.stop)))))",
    )
    return best_matches.filter("edits <= max_edits").selectExpr(
        *PASSAGE_KEY,
        "label",
        "bigint(start) AS start",
        "bigint(stop) AS stop",
        "votes",
        "1 - edits / size(wording) AS similarity",
    )
