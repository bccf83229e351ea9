"""Parsing raw CSV records that each come with their own header, and setting aside those that cannot be loaded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from billsift.functions.csv_cells import get_field_by_name, split_record, cast_field
from billsift.functions.text import select_with_barrier
from billsift.operators.frames import get_latest_per_key
from billsift.schemas import MONEY, Table

# Why a well-formed record is rejected, by the type of its first unreadable cell, in order of precedence.
REJECTION_REASON_BY_TYPE = {"bigint": "integer", "date": "date", MONEY: "money"}


def parse_feed(
    feed: DataFrame,
    table: Table,
    origin: Sequence[str] = ("feed_id", "file_name"),
    inch_marks: bool = False,
) -> DataFrame:
    """Each record's `origin` with the typed columns of `table`, or with the `reason` for its rejection.

    The header's names bind the cells. Unknown columns are ignored; absent columns and empty cells are null. With
    `inch_marks`, a quote is text in a cell that starts without one. Works on streams too.
    """
    split = feed.selectExpr(
        *origin,
        "csv_record",
        f"{split_record('csv_header', inch_marks)} AS names",
        f"{split_record('csv_record', inch_marks)} AS cells",
    )
    # This generator also splits the generated code, which as one method is too long for the JVM to compile.
    bound_cells = select_with_barrier(
        "array_size(names) = array_size(cells) AND names = array_distinct(names) AS well_formed",
        *(
            f"{get_field_by_name('names', 'cells', column)} AS {column}_text"
            for column in table.columns
        ),
    )
    texts = split.selectExpr(*origin, "csv_record", bound_cells)
    typed = texts.selectExpr(
        "*",
        *(
            f"{cast_field(f'{column}_text', kind)} AS {column}"
            for column, kind in table.types.items()
        ),
    )
    return typed.selectExpr(
        "*", f"{_rejection_reason_expr(table)} AS reason"
    ).selectExpr(
        *origin,
        select_with_barrier(
            "reason", "nvl2(reason, csv_record, NULL) AS csv_record", *table.columns
        ),
    )


def _rejection_reason_expr(table: Table) -> str:
    cases = [
        "WHEN well_formed IS NOT TRUE THEN 'shape'",
        "WHEN record_id IS NULL THEN 'integer'",
    ]
    for kind, reason in REJECTION_REASON_BY_TYPE.items():
        cases += [
            f"WHEN {column}_text IS NOT NULL AND {column} IS NULL THEN '{reason}'"
            for column in table.columns
            if table.types[column] == kind
        ]
    return f"CASE {' '.join(cases)} END"


def get_accepted_records(parsed: DataFrame) -> DataFrame:
    """The `feed_id` and typed columns of the records that could be loaded. A redelivered one counts once."""
    return _filter_valid_records(parsed).distinct()


def get_rejected_records(parsed: DataFrame, feed: Table) -> DataFrame:
    """The records that could not be loaded, once each, in the layout of the quarantine."""
    return (
        parsed.filter("reason IS NOT NULL")
        .selectExpr(
            f"'{feed.name}' AS feed", "feed_id", "file_name", "reason", "csv_record"
        )
        .distinct()
    )


def get_latest_accepted_records(parsed: DataFrame) -> DataFrame:
    """Per `record_id`, the accepted record that was exported last. A rejected correction replaces nothing."""
    return get_latest_per_key(_filter_valid_records(parsed), ["record_id"], "feed_id")


def _filter_valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NULL").drop("file_name", "reason", "csv_record")
