"""Record recovery for malformed CSV files, so a broken quote affects one line rather than the rest of the file.

A line that ends inside a quoted field starts a multiline record only if that record is well-formed: it ends without a
stray quote and has the same field count as the header. A lookahead pass counts the fields between each line and the
end of its record, across split boundaries. The lines are then assembled into records as for any other file.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession

from billsift.functions.csv_cells import (
    ends_multiline_record,
    starts_multiline_record,
    split_record,
    strip_carriage_return,
)
from billsift.sources.csv_records import HEADER_EXPR, assemble_records
from billsift.sources.text_splits import (
    ColumnBatch,
    map_splits,
    read_lines,
    collect_splits_by_file,
    with_split_metadata,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Larger than any header's field count. Added to a record's count to invalidate it on a stray quote or end of file.
_CELL_COUNT_SENTINEL = 2**31
_LOOKAHEAD_SCHEMA = pa.schema(
    {"split": pa.int64(), "n_columns": pa.int64(), "cells_beyond": pa.int64()}
)
_HEADERS_SCHEMA = pa.schema({"file": pa.string(), "header": pa.string()})


def recover_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each `record` at `path` with its `file`, that file's `header`, its starting `line_no` and `n_lines`.

    Every non-header line, including blank lines, belongs to exactly one record. Quotes in unquoted fields are treated
    as literals. A record spans multiple lines only if it is well-formed; otherwise its first line becomes a separate
    record and parsing resumes on the next line. Headers may differ between files.
    """
    lookahead_df = map_splits(
        _with_cell_counts(read_lines(spark, path)),
        ["closes", "cells_added"],
        _count_cells_ahead,
        "is_first boolean, cells_ahead bigint, ends_beyond boolean",
    )
    splits_by_file = collect_splits_by_file(
        lookahead_df.filter("is_first").selectExpr(
            "file",
            "offset",
            "split",
            "cells_added + IF(closes, 0, cells_ahead) AS leading_cells",
            "closes OR NOT ends_beyond AS has_end",
            f"IF(offset = 0, {split_record(HEADER_EXPR, inch_marks=True)}, NULL) AS names",
        )
    )
    opens_expr = "(cells_begun + cells_ahead + IF(ends_beyond, cells_beyond, 0) = n_columns) IS TRUE AS opens"
    lines_df = with_split_metadata(
        lookahead_df, spark.createDataFrame(_compute_split_lookahead(splits_by_file))
    ).selectExpr("*", opens_expr)
    headers, records_df = assemble_records(spark, lines_df)
    headers_table = pa.table(
        [list(headers), list(headers.values())], schema=_HEADERS_SCHEMA
    )
    return records_df.drop("position").join(
        spark.createDataFrame(headers_table).hint("broadcast"), "file"
    )


def _with_cell_counts(lines_df: DataFrame) -> DataFrame:
    """Count each line's fields both as the start of a record and as a continuation line.

    `cells_begun` is the count as a first line, or null unless the line ends inside a quoted field. `cells_added` is
    the number of fields it adds as a continuation line, and `closes` is whether it would then end the record.
    """

    def cell_count_expr(*parts: str) -> str:
        return f"array_size({split_record(f'concat({", ".join(parts)})', inch_marks=True)})"

    quote = """'"'"""
    return lines_df.selectExpr(
        "*", f"{ends_multiline_record('line', inch_marks=True)} AS closes"
    ).selectExpr(
        "*",
        f"IF({starts_multiline_record('line', inch_marks=True)}, {cell_count_expr('line', quote)}, NULL) AS cells_begun",
        f"""CASE
            WHEN NOT contains(line, {quote}) THEN 0
            WHEN closes THEN coalesce({cell_count_expr(quote, strip_carriage_return("line"))} - 1, {_CELL_COUNT_SENTINEL})
            ELSE {cell_count_expr(quote, "line", quote)} - 1
        END AS cells_added""",
    )


def _count_cells_ahead(runs: Iterator[ColumnBatch]) -> Iterator[ColumnBatch]:
    """For each line in a split, count the fields added by subsequent lines through the next closing line.

    `ends_beyond` is true if no closing line follows within the split.
    """
    closes, cells_added = map(
        np.concatenate,
        zip(*((batch["closes"], batch["cells_added"]) for batch in runs)),
    )
    indices = np.arange(len(closes))
    cumulative_cells = np.cumsum(np.append(cells_added, 0))
    end_indices = np.append(indices[closes], len(indices))[np.cumsum(closes)]
    yield {
        "is_first": indices == 0,
        "cells_ahead": cumulative_cells[end_indices] - cumulative_cells[indices],
        "ends_beyond": end_indices == len(indices),
    }


def _compute_split_lookahead(splits_by_file: dict[str, list[Row]]) -> pa.Table:
    """For each split, count the fields that later splits add to a record continuing past its end.

    `n_columns` is the expected field count, or null if the header cannot be parsed or has duplicate names.
    """
    lookahead_rows = []
    for splits in splits_by_file.values():
        header_names = splits[0].names
        cells_beyond = _CELL_COUNT_SENTINEL
        n_columns = (
            len(header_names)
            if header_names and len(set(header_names)) == len(header_names)
            else None
        )
        for split in reversed(splits):
            lookahead_rows.append(
                {
                    "split": split["split"],
                    "n_columns": n_columns,
                    "cells_beyond": cells_beyond,
                }
            )
            cells_beyond = min(
                split.leading_cells + (0 if split.has_end else cells_beyond),
                _CELL_COUNT_SENTINEL,
            )
    return pa.Table.from_pylist(lookahead_rows, _LOOKAHEAD_SCHEMA)
