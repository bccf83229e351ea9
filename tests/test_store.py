"""Tests for atomic store commits and lossless CSV reads and writes."""

import csv
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from billsift.schemas import INVOICES, LINE_ITEMS, Table
from billsift.session import get_shared_folder
from billsift.sources import store as store_module
from billsift.sources.csv_files import read_csv, write_csv
from billsift.sources.store import Store
from tests.compare import read_csv_rows, to_sorted_tuples
from tests.ledgers import day, make_df

NOTES_TABLE = Table("notes", {"id": "bigint", "text": "string"}, key=("id",))


def notes(spark, texts):
    return make_df(
        spark, NOTES_TABLE, [{"id": id_, "text": text} for id_, text in texts.items()]
    )


def test_writes_are_visible_to_readers_only_after_commit(spark, tmp_path):
    writer = Store(spark, tmp_path)
    writer.replace(NOTES_TABLE, notes(spark, {1: "old"}), recipe="first")
    with pytest.raises(FileNotFoundError):
        Store.open(spark, tmp_path)
    writer.commit()

    snapshot_df = Store.open(spark, tmp_path).read(NOTES_TABLE)
    old_folder = writer.path(NOTES_TABLE)
    writer.replace(
        NOTES_TABLE, writer.read(NOTES_TABLE).selectExpr("id", "'new' AS text")
    )
    assert to_sorted_tuples(Store.open(spark, tmp_path).read(NOTES_TABLE)) == [
        (1, "old")
    ]
    assert Store.open(spark, tmp_path).recipe(NOTES_TABLE) == "first"
    writer.commit()
    assert to_sorted_tuples(Store.open(spark, tmp_path).read(NOTES_TABLE)) == [
        (1, "new")
    ]
    assert to_sorted_tuples(snapshot_df) == [(1, "old")]
    assert writer.unused_folders() == [old_folder]


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.append(NOTES_TABLE, notes(spark, {1: "first"}))
    second_writer.append(NOTES_TABLE, notes(spark, {2: "second"}))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()
    assert to_sorted_tuples(Store.open(spark, tmp_path).read(NOTES_TABLE)) == [
        (1, "first")
    ]


def test_upserts_update_delete_and_reinsert_rows_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_UPSERT_FOLDERS", 2)
    store, expected = Store(spark, tmp_path), {1: "a", 2: "b", 3: "c"}
    store.replace(NOTES_TABLE, notes(spark, expected))
    for change in (
        {1: "A", 4: "d"},
        {2: None, 9: None},
        {1: None},
        {2: "B", 4: "D"},
        {},
    ):
        store.upsert(NOTES_TABLE, notes(spark, change), deleted="text IS NULL")
        store.commit()
        expected = {id_: text for id_, text in (expected | change).items() if text}
        assert to_sorted_tuples(
            Store.open(spark, tmp_path).read(NOTES_TABLE)
        ) == sorted(expected.items())
    store.compact(NOTES_TABLE)
    assert to_sorted_tuples(spark.read.parquet(store.path(NOTES_TABLE))) == sorted(
        expected.items()
    )


def test_appended_folders_are_compacted_automatically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "APPENDS_PER_MERGE", 3)
    store = Store(spark, tmp_path)
    store.replace(NOTES_TABLE, notes(spark, {-1: "base"}))
    for note_id in range(10):
        store.append(NOTES_TABLE, notes(spark, {note_id: "added"}))
    assert to_sorted_tuples(store.read(NOTES_TABLE), "id") == [
        (note_id,) for note_id in range(-1, 10)
    ]
    assert (
        len({Path(file).parent for file in store.read(NOTES_TABLE).inputFiles()}) == 3
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "table",
    [NOTES_TABLE, Table("reversed", {"text": "string", "id": "bigint"})],
    ids=["last", "first"],
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, table):
    alphabet = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "\0",
        "#",
        "𝟐",
        "\ufeff",
        "\u2028",
    ]
    texts = dict(
        enumerate(
            "".join(chars)
            for size in (1, 2, 3)
            for chars in product(alphabet, repeat=size)
        )
    )
    texts |= {-1: None, -2: "007", -3: "null", -4: "\\N", -5: "x" * 100_000}
    path = str(tmp_path / "notes")
    write_csv(notes(spark, texts).select(table.columns), path)
    assert {int(row["id"]): row["text"] or None for row in read_csv_rows(path)} == texts
    assert dict(to_sorted_tuples(read_csv(spark, path, table), "id", "text")) == texts


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_maps_columns_by_name_and_preserves_leading_zeros_and_decimals(
    spark, tmp_path, line_end
):
    records = [
        "\ufeffinvoice_amount,batch,party_name,record_id,invoice_id,invoice_date",
        '1234.5,B1,"Smith,\r\n""Jones""",1,0412809,2026-01-01',
        '-0.01,B1,"",2,412809,',
        "",
    ]
    (path := tmp_path / "invoices.csv").write_bytes(line_end.join(records).encode())
    columns = (
        "record_id",
        "invoice_id",
        "party_name",
        "invoice_amount",
        "invoice_date",
        "currency",
    )
    assert to_sorted_tuples(read_csv(spark, str(path), INVOICES), *columns) == [
        (1, "0412809", 'Smith,\r\n"Jones"', Decimal("1234.50"), day(0), None),
        (2, "412809", None, Decimal("-0.01"), None, None),
    ]


@pytest.mark.parametrize("line_ends", [("\n", "\r\n"), ("\r\n", "\n")])
def test_read_csv_handles_files_with_different_line_endings(
    spark, tmp_path, configure, line_ends
):
    configure({"spark.sql.files.minPartitionNum": 1})
    for index, eol in enumerate(line_ends):
        Path(tmp_path, f"{index}.csv").write_bytes(
            f'id,text{eol}{index},"c\r\nx\ny"{eol}{eol}7,plain{eol}'.encode()
        )
    assert to_sorted_tuples(read_csv(spark, str(tmp_path), NOTES_TABLE, "place")) == [
        (1, 0, "c\r\nx\ny"),
        (2, 7, "plain"),
        (3, 1, "c\r\nx\ny"),
        (4, 7, "plain"),
    ]


@pytest.mark.parametrize("split_bytes", [211, 4096])
def test_multiline_csv_file_is_split_across_partitions(
    spark, tmp_path, configure, split_bytes
):
    fields = [
        "plain",
        'a "quote"',
        "two\nlines",
        '\n\n9,"like a record"\r\n',
        "longer than a split\n" * 30,
    ]
    texts = [fields[n * n % 11 % 5] for n in range(60)]
    with (tmp_path / "notes.csv").open("w", newline="") as file:
        csv.writer(file).writerows([NOTES_TABLE.columns, *enumerate(texts)])
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
        }
    )
    notes_df = read_csv(spark, str(tmp_path / "notes.csv"), NOTES_TABLE, "place")
    assert (
        notes_df.rdd.getNumPartitions()
        > (tmp_path / "notes.csv").stat().st_size / split_bytes
        > 2
    )
    assert to_sorted_tuples(notes_df) == [
        (n + 1, n, text) for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(("last_cell", "n_scans"), [("one line", 1), ("two\nlines", 2)])
def test_read_csv_rescans_and_shuffles_only_for_multiline_records(
    spark, tmp_path, configure, last_cell, n_scans
):
    texts = [*(["plain", 'a "quote"', '", '][n % 3] for n in range(80)), last_cell]
    with (tmp_path / "notes.csv").open("w", newline="") as file:
        csv.writer(file).writerows([NOTES_TABLE.columns, *enumerate(texts)])
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 211,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
        }
    )
    notes_df = read_csv(spark, str(tmp_path / "notes.csv"), NOTES_TABLE, "place")
    plan = notes_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("FileScan text"), plan.count("Exchange hashpartitioning")) == (
        n_scans,
        n_scans - 1,
    )
    assert to_sorted_tuples(notes_df) == [
        (n + 1, n, text) for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("max_listed", "in_python"), [(2_000, False), (200, True), (5, True)]
)
@pytest.mark.parametrize("split_bytes", [997, 1 << 27])
def test_read_csv_avoids_python_udf_for_few_embedded_newlines(
    spark, tmp_path, configure, monkeypatch, split_bytes, max_listed, in_python
):
    fields = [
        "plain",
        'a "quote"',
        "two\nlines",
        '\n\n9,"like a record"\r\n',
        "longer than a split\n" * 110,
    ]
    rows = [(n, fields[n % 5]) for n in range(30)]
    for start in (0, 10, 20):
        with (tmp_path / f"{start}.csv").open("w", newline="") as file:
            csv.writer(file).writerows([NOTES_TABLE.columns, *rows[start : start + 10]])
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.minPartitionNum": 1,
        }
    )
    monkeypatch.setattr("billsift.sources.csv_records.MAX_LISTED_LINES", max_listed)
    notes_df = read_csv(spark, str(tmp_path), NOTES_TABLE)
    assert (
        "ArrowEvalPython" in notes_df._jdf.queryExecution().executedPlan().toString()
    ) == in_python
    assert to_sorted_tuples(notes_df) == rows


# These files are synthetic and deliberately malformed.
@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        (["record_id,line_total\n1,12.345\n"], "line_items.line_total is not a valid"),
        (["record_id,line_total\n1,2,3\n"], "Not 2 cells"),
        (["record_id,qty\n1,2\n", "qty,record_id\n3,4\n"], "header does not conform"),
        (['record_id,description\n1,"12"x pipe\n2,"bolt"\n'], "Unescaped quote"),
        (['record_id,description\n1,12" pipe\n2,bolt\n'], "never closed"),
        ([""], "has no column record_id"),
        (["id,qty\n1,2\n"], "has no column record_id"),
    ],
)
def test_read_csv_rejects_malformed_files(spark, tmp_path, files, complaint):
    for index, text in enumerate(files):
        Path(tmp_path, f"{index}.csv").write_text(text)
    with pytest.raises((ValueError, PySparkException, Py4JJavaError), match=complaint):
        read_csv(spark, str(tmp_path), LINE_ITEMS).collect()
