"""Parallel CSV record reader with support for multiline quoted fields.

A task that starts mid-file cannot know whether it starts inside a quoted field. The first pass therefore scans each
split under both initial quote states and keeps only the final states. Chaining these resolves each split's actual
initial state, and a second pass reads the single-line records. If there are multiline records, a third pass reads
their lines, which are the only ones shuffled.

When there are few such lines and record positions are not needed, the first pass collects their line numbers instead,
and no pass needs Python workers.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from billsift.functions.csv_cells import (
    ends_multiline_record,
    starts_multiline_record,
    strip_carriage_return,
)
from billsift.functions.numbers import total
from billsift.operators.frames import BROADCAST_ROWS, aggregate_by
from billsift.session import materialize
from billsift.sources.text_splits import (
    ColumnBatch,
    map_splits,
    read_lines,
    collect_splits_by_file,
    with_split_metadata,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Headers are collected to the driver, so treat one over 1 MiB (e.g. in a file without line feeds) as empty.
HEADER_EXPR = (
    f"IF(octet_length(line) <= {1 << 20}, {strip_carriage_return('line')}, '')"
)

# Limit on how many line numbers of multiline records are collected and broadcast.
MAX_LISTED_LINES = BROADCAST_ROWS

# Possible quote states at the start of a split.
_QUOTE_STATES = ("closed", "open")
_QUOTE_STATE_DDL = "nth bigint, is_edge boolean, " + ", ".join(
    f"runs_on_if_{state} boolean, begun_if_{state} bigint, records_if_{state} bigint, breaks_if_{state} bigint"
    for state in _QUOTE_STATES
)
_JOINED_LINES_EXPR = (
    r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n')"
)
_SPLIT_STARTS_SCHEMA = pa.schema(
    {
        "split": pa.int64(),
        "open": pa.bool_(),
        "lines_before": pa.int64(),
        "records_before": pa.int64(),
    }
)
_SPLIT_EXTENTS_SCHEMA = pa.schema(
    dict.fromkeys(
        ["split", "first_row", "n_rows", "lines_before", "file_start"], pa.int64()
    )
)


def read_records(
    spark: SparkSession, path: str, inch_marks: bool = False, numbered: bool = True
) -> tuple[dict[str, str], DataFrame]:
    """Read the headers and records of the files at `path`. See `assemble_records` for the output.

    `position` is included only if `numbered` is set. With `inch_marks`, quotes in unquoted fields are treated as
    literals.
    """
    flag_exprs = (
        f"{starts_multiline_record('line', inch_marks)} AS opens",
        f"{ends_multiline_record('line', inch_marks)} AS closes",
    )
    lines_df = read_lines(spark, path).selectExpr("*", *flag_exprs)
    if numbered:
        return assemble_records(spark, lines_df)
    headers, records_df = _assemble_records_from_spans(
        spark, lines_df
    ) or assemble_records(spark, lines_df)
    return headers, records_df.drop("position")


def assemble_records(
    spark: SparkSession, lines_df: DataFrame
) -> tuple[dict[str, str], DataFrame]:
    """Return each file's header, and each data `record` with its `file`, starting `line_no` and `n_lines`.

    A record whose first line is flagged `opens` continues through the next line flagged `closes`. Records may end in
    LF or CRLF. `position` is the 1-based index of non-blank records across all files, in file name order.
    """
    flagged_df = lines_df.selectExpr(
        "*", "offset = 0 AS has_header", r"line IN ('', '\r') AS is_blank"
    )
    quote_state_df = _with_quote_state(flagged_df)
    splits_by_file = collect_splits_by_file(
        aggregate_by(
            quote_state_df.filter("is_edge"),
            ["file", "offset", "split"],
            f"max(IF(has_header AND nth = 1, {HEADER_EXPR}, NULL)) AS header",
            f"max(struct({', '.join(quote_state_df.columns[len(flagged_df.columns) :])})) AS last",
        )
    )
    split_starts, n_quoted_newlines = _compute_split_starts(splits_by_file)
    if not n_quoted_newlines:
        # There are no multiline records, so the second pass can skip quote detection.
        quote_state_df = _with_quote_state(
            flagged_df.withColumns({"opens": F.lit(False), "closes": F.lit(False)})
        )

    numbered_df = _with_record_positions(
        quote_state_df, spark.createDataFrame(split_starts)
    )
    records_df = numbered_df.filter("NOT is_part").selectExpr(
        "file", "position", "line_no", "1L AS n_lines", "line"
    )
    if n_quoted_newlines:
        multiline_df = numbered_df.filter("is_part")
        records_df = records_df.union(
            aggregate_by(
                multiline_df,
                ["file", "position"],
                "min(line_no)",
                "count(*)",
                _JOINED_LINES_EXPR,
            )
        )
    headers = {file: splits[0].header for file, splits in splits_by_file.items()}
    return headers, records_df.selectExpr(
        "* EXCEPT (line)", f"{strip_carriage_return('line')} AS record"
    )


def _with_quote_state(flagged_df: DataFrame) -> DataFrame:
    return map_splits(
        flagged_df,
        ["opens", "closes", "has_header", "is_blank"],
        _track_quote_state,
        _QUOTE_STATE_DDL,
    )


def _with_record_positions(
    quote_state_df: DataFrame, split_starts_df: DataFrame
) -> DataFrame:
    """Return each non-header `line` with its `line_no`, record `position` and multiline flag (`is_part`)."""

    def resolve_state_column(prefix: str) -> str:
        return f"IF(open, {prefix}_if_open, {prefix}_if_closed)"

    return with_split_metadata(
        quote_state_df.filter("NOT has_header OR nth > 1"), split_starts_df
    ).selectExpr(
        "file",
        f"records_before + {resolve_state_column('records')} AS position",
        "lines_before + nth AS line_no",
        "line",
        f"{resolve_state_column('runs_on')} OR {resolve_state_column('begun')} < nth AS is_part",
    )


def _track_quote_state(runs: Iterator[ColumnBatch]) -> Iterator[ColumnBatch]:
    """Number a split's lines from 1 as `nth` and track the parser state from each of the `_QUOTE_STATES`.

    For each line and initial quote state, the output contains:

    - `runs_on`: whether the record continues on the next line.
    - `begun`: the line the record started on, or 0 if it started in an earlier split.
    - `records`: the running count of non-blank records started, excluding the header.
    - `breaks`: the running count of line breaks inside quotes.
    """
    zeros = np.zeros((2, 1), int)
    prev_state = {
        "runs_on": np.array([[False], [True]]),
        "begun": zeros,
        "records": zeros,
        "breaks": zeros,
    }
    line_offset = 0
    for batch in runs:
        indices = np.arange(len(batch["opens"]))
        line_numbers = line_offset + 1 + indices
        is_header = batch["has_header"] & (line_numbers == 1)
        opens = batch["opens"] & ~is_header
        # A line with both `opens` and `closes` toggles the quote state. A line with only one sets or clears it.
        toggle_parity = np.logical_xor.accumulate(opens & batch["closes"])
        last_reset_index = np.maximum.accumulate(
            np.where(opens != batch["closes"], indices, -1)
        )
        in_quotes = (
            np.where(
                last_reset_index >= 0,
                (opens ^ toggle_parity)[last_reset_index],
                prev_state["runs_on"],
            )
            ^ toggle_parity
        )
        is_record_start = ~np.hstack([prev_state["runs_on"], in_quotes[:, :-1]])
        line_states = {
            "runs_on": in_quotes,
            "begun": np.maximum.accumulate(
                np.where(is_record_start, line_numbers, prev_state["begun"]), axis=1
            ),
            "records": prev_state["records"]
            + np.cumsum(is_record_start & ~batch["is_blank"] & ~is_header, axis=1),
            "breaks": prev_state["breaks"] + np.cumsum(in_quotes, axis=1),
        }
        state_columns = {
            f"{name}_if_{state}": values[i]
            for i, state in enumerate(_QUOTE_STATES)
            for name, values in line_states.items()
        }
        yield {
            "nth": line_numbers,
            "is_edge": (line_numbers == 1) | (line_numbers == line_numbers[-1]),
            **state_columns,
        }
        line_offset = line_numbers[-1]
        prev_state = {name: values[:, -1:] for name, values in line_states.items()}


def _compute_split_starts(splits_by_file: dict[str, list[Row]]) -> tuple[pa.Table, int]:
    """Compute each split's initial quote state (`open`) and the number of lines and records preceding it.

    Also returns the total number of line breaks inside quotes across all files.
    """
    split_starts = []
    n_records = 0
    n_quoted_newlines = 0
    for file, splits in splits_by_file.items():
        in_quotes, n_lines = False, 0
        for split in splits:
            split_starts.append(
                dict(
                    zip(
                        _SPLIT_STARTS_SCHEMA.names,
                        (split["split"], in_quotes, n_lines, n_records),
                        strict=True,
                    )
                )
            )
            state = _QUOTE_STATES[in_quotes]
            if start_in_split := split.last[f"begun_if_{state}"]:
                last_record_start = n_lines + start_in_split
            n_lines = n_lines + split.last.nth
            n_records = n_records + split.last[f"records_if_{state}"]
            in_quotes = split.last[f"runs_on_if_{state}"]
            n_quoted_newlines = n_quoted_newlines + split.last[f"breaks_if_{state}"]
        if in_quotes:
            raise _unclosed_quote_error(file, last_record_start)
    return pa.Table.from_pylist(split_starts, _SPLIT_STARTS_SCHEMA), n_quoted_newlines


def _assemble_records_from_spans(
    spark: SparkSession, lines_df: DataFrame
) -> tuple[dict[str, str], DataFrame] | None:
    """Assemble records by broadcasting the line spans of the multiline records.

    Returns the same output as `assemble_records` without `position`, or None if `MAX_LISTED_LINES` is exceeded.
    """
    indexed_df = lines_df.selectExpr(
        "*", f"monotonically_increasing_id() % {2**33} AS row"
    )
    split_summaries_df = materialize(
        aggregate_by(
            indexed_df,
            ["file", "offset", "split"],
            "min(row) AS first_row",
            "count(*) AS n_rows",
            f"min_by(IF(offset = 0, {HEADER_EXPR}, NULL), row) AS header",
            "collect_list(IF(opens OR closes, 4 * row + 2 * int(opens) + int(closes), NULL)) AS marks",
        )
    )
    if (
        split_summaries_df.selectExpr(total("size(marks)")).first()[0]
        > MAX_LISTED_LINES
    ):
        return None
    splits_by_file = collect_splits_by_file(split_summaries_df)
    extents, spans = _find_multiline_spans(splits_by_file)
    if sum(last - first + 1 for first, last in spans) > MAX_LISTED_LINES:
        return None

    split_mismatch_expr = "raise_error(concat(file, ' was not split as it was before'))"
    line_no_expr = f"IF(row - first_row BETWEEN 0 AND n_rows - 1, lines_before + row - first_row + 1, {split_mismatch_expr})"
    numbered_df = with_split_metadata(
        indexed_df, spark.createDataFrame(extents)
    ).selectExpr(
        "file",
        f"{line_no_expr} AS line_no",
        "file_start + line_no AS place",
        "1L AS n_lines",
        "line",
    )
    records_df = numbered_df.filter("line_no > 1")
    if spans:
        # Query planning is much faster for one row holding a large array than for many rows.
        spans_df = spark.createDataFrame(pa.table({"spans": [spans]})).selectExpr(
            "explode(spans) AS span"
        )
        span_lines_df = F.broadcast(
            spans_df.selectExpr(
                "span[0] AS begun", "explode(sequence(span[0], span[1])) AS place"
            )
        )
        agg_exprs = (
            "min(line_no) AS line_no",
            "count(*) AS n_lines",
            f"{_JOINED_LINES_EXPR} AS line",
        )
        multiline_df = aggregate_by(
            numbered_df.join(span_lines_df, "place"),
            ["file", "begun AS place"],
            *agg_exprs,
        )
        records_df = records_df.join(span_lines_df, "place", "left_anti").unionByName(
            multiline_df
        )
    headers = {file: splits[0].header for file, splits in splits_by_file.items()}
    return headers, records_df.selectExpr(
        "file", "line_no", "n_lines", f"{strip_carriage_return('line')} AS record"
    )


def _find_multiline_spans(
    splits_by_file: dict[str, list[Row]],
) -> tuple[pa.Table, list[list[int]]]:
    """Return each split's extent and each multiline record's first and last line, numbered across all files."""
    extents, spans, file_start = [], [], 0
    for file, splits in splits_by_file.items():
        start_line, n_lines = None, 0
        for split in splits:
            extent = split["split"], split.first_row, split.n_rows, n_lines, file_start
            extents.append(dict(zip(_SPLIT_EXTENTS_SCHEMA.names, extent, strict=True)))
            for packed_flags in sorted(split.marks):
                line_no = n_lines + packed_flags // 4 - split.first_row + 1
                opens = packed_flags & 2
                closes = packed_flags & 1
                if start_line and closes:
                    spans.append([file_start + start_line, file_start + line_no])
                    start_line = None
                elif not start_line and opens and line_no > 1:
                    start_line = line_no
            n_lines += split.n_rows
        if start_line:
            raise _unclosed_quote_error(file, start_line)
        file_start += n_lines
    return pa.Table.from_pylist(extents, _SPLIT_EXTENTS_SCHEMA), spans


def _unclosed_quote_error(file: str, line_no: int) -> ValueError:
    return ValueError(
        f"{file}, line {line_no}: the record has a quote that is never closed"
    )
