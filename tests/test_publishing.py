"""Tests that a published delivery is complete, replaces the previous one and matches its control totals."""

from decimal import Decimal

import pytest

from billsift.plans.ingest import attach, export_csv, ingest
from billsift.plans.publish import DELIVERY_TABLES, publish
from billsift.schemas import INVOICES
from billsift.sources.exports import (
    MixedExportError,
    export_tables,
    find_tables,
    complete_pending_swaps,
)
from billsift.sources.folders import Folder
from billsift.sources.parquet import ParquetLedger
from tests.compare import read_csv_rows, to_sorted_tuples
from tests.ledgers import make_df, invoice, line, write_ledger


def compute_expected_totals(folder):
    totals = []
    for table, amount_column, text_column in DELIVERY_TABLES:
        rows = read_csv_rows(f"{folder}/{table.name}.csv")
        sums = sum(Decimal(row[amount_column] or 0) for row in rows), sum(
            len(row[text_column]) for row in rows
        )
        totals.append(
            (
                f"{table.name}.csv",
                len(rows),
                len({row["record_id"] for row in rows}),
                *sums,
            )
        )
    return totals


def test_delivery_fully_replaces_previous_output_and_loads_as_one_ledger(
    spark, awkward_folder, tmp_path
):
    store_folder = tmp_path / "store"
    output_folder = tmp_path / "out"
    export_csv(
        spark, {"parties": ParquetLedger(spark, awkward_folder).parties}, output_folder
    )
    attach(spark, awkward_folder, store_folder)
    assert to_sorted_tuples(
        publish(spark, store_folder, output_folder).rows
    ) == compute_expected_totals(output_folder)
    ranks = [
        int(row["queue_rank"]) for row in read_csv_rows(f"{output_folder}/worklist.csv")
    ]
    assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) > 100

    attach(
        spark,
        write_ledger(tmp_path, {"invoices": [invoice(1)], "line_items": [line(1)]}),
        store_folder,
    )
    expected = [
        ("invoices.csv", 1, 1, 100, 9),
        ("line_items.csv", 1, 1, 100, 5),
        ("worklist.csv", 0, 0, 0, 0),
    ]
    assert (
        to_sorted_tuples(publish(spark, store_folder, output_folder).rows)
        == compute_expected_totals(output_folder)
        == expected
    )
    assert [
        row["n_rows"] for row in read_csv_rows(f"{output_folder}/control_totals.csv")
    ] == ["1", "1", "0"]
    assert to_sorted_tuples(
        ingest(spark, output_folder, tmp_path / "receiver").reports["Rows per table"]()
    ) == [(0, 1, 1, 0, 0.0)]

    make_df(spark, INVOICES, [invoice(2)]).write.parquet(
        f"{tmp_path}/headers/invoices.parquet"
    )
    attach(spark, tmp_path / "headers", store_folder)
    fingerprint_before = Folder(spark, output_folder).fingerprint(".")
    with pytest.raises(FileNotFoundError, match="no line_items"):
        publish(spark, store_folder, output_folder)
    assert Folder(spark, output_folder).fingerprint(".") == fingerprint_before


@pytest.mark.parametrize("n_moves", range(5))
def test_next_export_completes_swap_interrupted_at_any_move(
    spark, tmp_path, monkeypatch, n_moves
):
    def export(version):
        export_tables(
            spark,
            dict.fromkeys("ab", spark.sql(f"SELECT {version} AS edition")),
            tmp_path,
        )

    def move_or_fail(*args):
        if next(remaining_moves, None) is None:
            raise OSError("stopped")
        original_move(*args)

    export(1)
    original_move = Folder.move
    remaining_moves = iter(range(n_moves))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move", move_or_fail)
        export(2)
    with pytest.raises(MixedExportError, match="interrupted"):
        find_tables(spark, tmp_path, "ab")

    with pytest.raises(Exception, match="no third edition"):
        export("raise_error('no third edition')")
    complete_pending_swaps(Folder(spark, tmp_path))
    assert [
        read_csv_rows(path) for path in find_tables(spark, tmp_path, "ab").values()
    ] == [[{"edition": "2"}]] * 2
    assert [
        read_csv_rows(str(path)) for path in tmp_path.glob("_replaced/*/*.csv")
    ] == [[{"edition": "1"}]] * 2
