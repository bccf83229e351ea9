"""CSV files are read without checkpointing, errors report line numbers, and salvage resumes after each malformed record.

All test files are synthetic, and most are deliberately corrupted.
"""

import random
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from billsift.plans.ingest import ingest
from billsift.plans.salvage import read_damaged, salvage
from billsift.plans.validate import validate
from billsift.schemas import (
    INVOICES,
    LINE_ITEMS,
    SALVAGED_INVOICES,
    SALVAGED_LINES,
    UNREADABLE_RECORDS,
)
from billsift.sources.csv_files import read_csv
from billsift.sources.damaged_csv import recover_records
from billsift.sources.store import Store
from tests.compare import to_sorted_tuples
from tests.csv_by_hand import parse_records

READ_ERRORS = (ValueError, PySparkException, Py4JJavaError)
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 500,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}
CELLS = {
    "bolt": "bolt",
    '5" pipe': '5" pipe',
    '2"" by 4"': '2"" by 4"',
    '"1/2"" nut, flat"': '1/2" nut, flat',
    '"two\n3"" lines"': 'two\n3" lines',
    '"\n"': "\n",
    '"a,""\r\n\n"",b"': 'a,"\r\n\n",b',
}


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def write_valid_csv(tmp_path, n_records=200):
    cells = random.Random(0).choices(list(CELLS), k=n_records)
    records = "".join(f"{n},{cell},{n}\n" for n, cell in enumerate(cells))
    expected = [(n + 1, n, CELLS[cell]) for n, cell in enumerate(cells)]
    return (
        write(tmp_path / "lines.csv", f"record_id,description,qty\n{records}"),
        expected,
    )


def test_reads_inch_marks_and_multiline_fields_without_checkpointing(
    spark, tmp_path, configure
):
    configure(SMALL_SPLITS_CONF)
    path, expected = write_valid_csv(tmp_path)
    df = read_csv(spark, path, LINE_ITEMS, "place", inch_marks=True)
    assert to_sorted_tuples(df, "place", "record_id", "description") == expected
    # The plan must scan the source file directly, not a checkpoint.
    assert df.inputFiles() == [Path(path).as_uri()]
    assert "ExistingRDD" not in df._jdf.queryExecution().executedPlan().toString()


def test_second_pass_reuses_first_pass_input_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.openCostInBytes": 1,
            "spark.sql.leafNodeDefaultParallelism": 3,
        }
    )
    path, expected = write_valid_csv(tmp_path)
    df = read_csv(spark, path, LINE_ITEMS, "place", inch_marks=True)
    # Simulate a change in executor count, then use the rows in a plan that starts from another DataFrame.
    configure(
        {
            "spark.sql.leafNodeDefaultParallelism": 5,
            "spark.sql.files.maxPartitionBytes": 333,
        }
    )
    joined = spark.range(1, 1000).toDF("place").join(df, "place")
    assert to_sorted_tuples(joined, "place", "record_id", "description") == expected


@pytest.mark.parametrize(
    ("flaw", "complaint"),
    [
        ('7,"open,1', "line 122: the record has a quote that is never closed"),
        ('7,"12"x,1', "line 122: Unescaped quote"),
        ('7,"two\nlines",1,1', "line 122: Not 3 cells"),
        ("7,bolt,many", "line 122: line_items.qty is not a valid bigint: many"),
    ],
)
def test_malformed_record_error_reports_file_and_line(
    spark, tmp_path, configure, flaw, complaint
):
    configure(SMALL_SPLITS_CONF)
    text = (
        "record_id,description,qty\n"
        + '1,"two\nlines",1\n' * 60
        + f"{flaw}\n"
        + "2,bolt,2\n" * 150
    )
    with pytest.raises(READ_ERRORS, match=f"lines.csv, {complaint}"):
        read_csv(
            spark, write(tmp_path / "lines.csv", text), LINE_ITEMS, inch_marks=True
        ).collect()


def test_rejects_duplicate_header_column(spark, tmp_path):
    with pytest.raises(ValueError, match="more than one column qty"):
        read_csv(
            spark,
            write(tmp_path / "lines.csv", "record_id,qty,qty\n1,2,3\n"),
            LINE_ITEMS,
        )


@pytest.mark.parametrize("split_bytes", [97, 2**20])
def test_recovery_matches_reference_parser_regardless_of_split_size(
    spark, tmp_path, configure, split_bytes
):
    rng = random.Random(split_bytes)
    fragments = [
        '"',
        '"',
        '""',
        ",",
        ",",
        ',"',
        '",',
        "\n",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "é",
    ]
    headers = ["a", "a,b", "a,b", "a,b,c\r", '"a",b"', "a,a", '"a', ""]
    texts = [
        f"{header}\n{''.join(rng.choices(fragments, k=500))}\n" for header in headers
    ]
    texts += [
        "a\n" + '"\n' * 201,
        "a,b,c,d\n" + 'a","b\n' * 70 + 'a"\n',
        'a,b\n1,"long\n' + "quiet line\n" * 40 + 'end"\n2,"never\n' + "3,closed\n" * 40,
        "a,b\n",
    ]
    for file_index, text in enumerate(texts):
        write(tmp_path / f"{file_index:02d}.csv", text)
    configure(
        SMALL_SPLITS_CONF
        | {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.maxPartitionNum": 8,
        }
    )
    actual = recover_records(spark, str(tmp_path)).selectExpr(
        "int(substr(file, -6, 2))", "line_no", "n_lines", "record"
    )
    expected = [
        (file_index, *record[:3])
        for file_index, text in enumerate(texts)
        for record in parse_records(text)
    ]
    assert (
        to_sorted_tuples(actual) == expected
        and sum(record[2] > 1 for record in expected) > 110
    )


def test_each_record_is_parsed_or_has_rejection_reason(spark, tmp_path):
    text = 'qty,record_id,description\n1,1,5" pipe\n2,2,"cut off\n3,3,bolt\n\nx,4,"a\r\nb"\r\n5,5,"c\nd"\n6,6\n'
    actual = read_damaged(spark, write(tmp_path / "lines.csv", text), LINE_ITEMS)
    assert to_sorted_tuples(
        actual.selectExpr(
            "line_no", "n_lines", "reason", "coalesce(csv_record, description)"
        )
    ) == [
        (2, 1, None, '5" pipe'),
        (3, 1, "shape", '2,2,"cut off'),
        (4, 1, None, "bolt"),
        (5, 1, "shape", ""),
        (6, 2, "integer", 'x,4,"a\r\nb"'),
        (8, 2, None, "c\nd"),
        (10, 1, "shape", "6,6"),
    ]


def test_salvaged_ledger_can_be_validated_and_rerun_overwrites_it(spark, tmp_path):
    csv_dir = tmp_path / "csv"
    store_dir = tmp_path / "store"
    write(
        csv_dir / "invoices.csv/a.csv",
        'record_id,invoice_amount,party_name\n1,9.00,Acme\n2,1.234,Birch\n3,5,"Ce\n',
    )
    write(
        csv_dir / "invoices.csv/b.csv",
        "currency,invoice_amount,record_id\nusd,10.00,1\n",
    )
    write(
        csv_dir / "line_items.csv", 'record_id,description,line_total\n1,5" pipe,10\n'
    )
    result = salvage(spark, csv_dir, store_dir)
    assert to_sorted_tuples(result.reports["Records"]()) == [
        ("invoices", "loaded", 2),
        ("invoices", "money", 1),
        ("invoices", "shape", 1),
        ("line_items", "loaded", 1),
    ]
    store = Store.open(spark, store_dir)
    assert to_sorted_tuples(
        store.read(SALVAGED_INVOICES), "record_id", "party_name"
    ) == [(1, None), (1, "Acme")]
    assert to_sorted_tuples(
        store.read(INVOICES), "record_id", "invoice_amount", "currency"
    ) == [(1, Decimal(10), "USD")]
    assert to_sorted_tuples(
        store.read(UNREADABLE_RECORDS).selectExpr(
            "right(file, 5)", "line_no", "reason", "csv_record"
        )
    ) == [
        ("a.csv", 3, "money", "2,1.234,Birch"),
        ("a.csv", 4, "shape", '3,5,"Ce'),
    ]
    assert to_sorted_tuples(validate(spark, store_dir).rows, "check_name") == [
        ("missing_po",),
        ("required_fields",),
    ]

    write(csv_dir / "invoices.csv/a.csv", "currency,invoice_amount,record_id\n")
    write(csv_dir / "line_items.csv", 'record_id,description\n1,3" nail\n')
    salvage(spark, csv_dir, store_dir)
    store = Store.open(spark, store_dir)
    assert (
        store.read(UNREADABLE_RECORDS).isEmpty()
        and store.read(SALVAGED_INVOICES).count() == 1
    )
    assert to_sorted_tuples(store.read(SALVAGED_LINES), "description") == [('3" nail',)]

    ingest(spark, csv_dir, store_dir)
    store = Store.open(spark, store_dir)
    assert not store.has(SALVAGED_LINES) and to_sorted_tuples(
        store.read(LINE_ITEMS), "description"
    ) == [('3" nail',)]
