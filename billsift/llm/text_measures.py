"""Compute per-text metrics without a shuffle, using only built-in Spark functions."""

from pyspark.sql import DataFrame

from billsift.functions.text import select_with_barrier

# In Java regexes, whitespace is the space character and the range from tab to carriage return.
WORD_PATTERN = r"\S+"
SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def extract_words(text: str) -> str:
    return f"regexp_extract_all({text}, r'{WORD_PATTERN}', 0)"


def with_text_metrics(df: DataFrame) -> DataFrame:
    """Add the `METRIC_COLUMNS` computed from `text`, which must not be null.

    `word_chars` counts the code points in words, `n_dup_lines` the non-blank lines that duplicate an earlier line, and
    `n_repeat_words` the words covered by any repeated window of `WINDOW_WORDS` words, including its first occurrence.
    """
    nonblank_lines = rf"filter(split(text, '\n'), line -> line RLIKE r'{WORD_PATTERN}')"
    tokenized = df.selectExpr(
        "*",
        select_with_barrier(
            f"{extract_words('text')} AS words", f"{nonblank_lines} AS lines"
        ),
    )
    # A window's key packs its hash followed by its start offset. Window text is only built for duplicate hashes.
    window_hash = " ^ ".join(
        f"shiftleft(hashes[start + {offset}], {offset})"
        for offset in range(WINDOW_WORDS)
    )
    starts = f"array_repeat(0, size(words) - {WINDOW_WORDS - 1})"
    keys = f"sort_array(transform(window_hashes, (hash, start) -> hash & {-(2**31)}L | start))"
    start = f"int(key & {2**31 - 1})"
    window_struct = f"struct(concat_ws(' ', slice(words, {start} + 1, {WINDOW_WORDS})) AS words, {start} AS start)"
    steps = (
        "transform(words, word -> xxhash64(word)) AS hashes",
        f"transform({starts}, (unused, start) -> {window_hash}) AS window_hashes",
        f"IF(size(array_distinct(window_hashes)) < size(window_hashes), {keys}, array()) AS keys",
        f"sort_array(transform({_filter_repeated_entries('keys', 'shiftright({}, 31)')}, key -> {window_struct})) AS windows",
        f"sort_array({_filter_repeated_entries('windows', '{}.words')}.start) AS repeats",
    )
    for step in steps:
        tokenized = tokenized.selectExpr("*", select_with_barrier(step))
    newly_covered = f"transform(repeats, (start, place) -> least(start - get(repeats, place - 1), {WINDOW_WORDS}))"
    return tokenized.selectExpr(
        *df.columns,
        "bigint(size(words)) AS n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
        f"bigint(regexp_count(text, r'{SYMBOL_PATTERN}')) AS n_symbols",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"aggregate({newly_covered}, 0L, (total, n) -> total + n) AS n_repeat_words",
    )


def _filter_repeated_entries(entries: str, key_template: str) -> str:
    """Return SQL that keeps sorted `entries` whose key matches a neighbour's. `key_template` formats the key expression."""
    current_key, prev_key, next_key = map(
        key_template.format,
        ("own", f"get({entries}, place - 1)", f"get({entries}, place + 1)"),
    )
    return (
        f"filter({entries}, (own, place) -> {current_key} IN ({prev_key}, {next_key}))"
    )
