"""Builders for small test ledgers. All names, numbers and malformed records are synthetic."""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from billsift import schemas
from billsift.schemas import INVOICES, LINE_ITEMS

INPUT_TABLES = (
    *schemas.LEDGER_TABLES,
    schemas.PAIR_REVIEWS,
    schemas.INVOICE_UPDATES,
    schemas.INVOICE_FEED,
    schemas.LINE_FEED,
)
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    schemas.MONEY: pa.decimal128(18, 2),
}

BASE_DATE = date(2026, 1, 1)
BASE_TIMESTAMP = datetime(2026, 1, 1, tzinfo=UTC)

PARTY_NAMES = (
    "Acme Corp",
    "ACME Corporation Ltd",
    "Acme Steel",
    "Steel, Acme & Co.",
    "Acme Paper",
    "Morales Jones",
    "Moralez Jones",
    "Morales Jones Hydraulics PLC",
    "Morales Jones Hydraulics Northern Division",
    "Morales Jnoes Hydraulcs PLC",
    "Müller GmbH",
    "Muller GmbH",
    "Ωμέγα GmbH",
    ' "Quoted"\\ name,\nsecond line ',
    "Group Holdings Ltd",
    "",
    None,
)
INVOICE_NUMBERS = (
    "412809",
    "0412809",
    "00412809",
    "412309",
    "412809-A",
    "41280𝟐",
    "123",
    "00123",
    " 0123",
    "000",
    "inv-7",
    "INV-7",
    "SI/FRAME-368715/" + "0123456789" * 7,
    "SI/FRAME-368715/" + "0123456798" * 7,
    " ",
    "",
    None,
)
AMOUNTS = (
    *map(
        Decimal,
        (
            "100.00",
            "100.00",
            "100.00",
            "100.01",
            "0.00",
            "-40.50",
            "9999999999999999.99",
        ),
    ),
    None,
)
DESCRIPTIONS = (
    "Bolts",
    "bolts",
    "Ähre",
    "𝟐 nuts",
    "￮",
    'say "hi",\r\nthen \\"leave\\"',
    "#1",
    "x" * 5000,
    "",
    None,
)
MALFORMED_CELLS = (
    "1e3",
    "12.345",
    " 7",
    "٣",
    "2026-02-30",
    "2026-1-5",
    "9223372036854775808",
    "-",
    "7\n",
)


def invoice(record_id, **changes):
    """Build a valid invoice for 100.00, with `changes` overriding the defaults."""
    return {
        "record_id": record_id,
        "invoice_id": "412809",
        "direction": "AP",
        "party_id": "V1",
        "party_name": "Acme Corp",
        "invoice_date": BASE_DATE,
        "due_date": day(30),
        "invoice_amount": Decimal("100.00"),
        "currency": "USD",
        "payment_terms": "Net 30",
        "po_number": "PO1",
        **changes,
    }


def line(record_id, total="100.00", **changes):
    amount = None if total is None else Decimal(total)
    row = {
        "record_id": record_id,
        "description": "Bolts",
        "qty": 1,
        "unit_price": amount,
        "line_total": amount,
    }
    return row | changes


def day(offset):
    return BASE_DATE + timedelta(days=offset)


def make_arrow_table(table, rows):
    """Build an Arrow table from row dicts using the schema of `table`. Missing columns are null."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in table.types.items()}),
    )


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_ledger(folder, rows_by_table):
    """Write every input table to `folder` as Parquet. Tables missing from `rows_by_table` are written empty."""
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def make_edge_case_ledger(seed=7, size=240):
    """Generate tables from a few edge-case values to cover combinations of nulls, ties, duplicates and near matches."""
    rng = random.Random(seed)
    ids = [-5, 0, *rng.sample(range(2**40, 2**40 + 4 * size), size - 2)]
    ids_with_orphans = [*ids, *range(2**41, 2**41 + size // 8)]
    invoices = [_random_invoice(rng, record_id) for record_id in ids[: size * 2 // 3]]
    labels = []
    for record_id in ids[size * 2 // 3 :]:
        original, generated = rng.choice(invoices), _random_invoice(rng, record_id)
        mutated_cols = rng.sample(
            ["invoice_id", "party_id", "party_name", "invoice_date", "status"],
            rng.randint(0, 1),
        )
        invoices.append(
            {
                **original,
                **{
                    column: generated[column] for column in ["record_id", *mutated_cols]
                },
            }
        )
        labels.append(
            _random_label(rng, *rng.sample([record_id, original["record_id"]], 2))
        )
    for _ in range(size // 8):
        labels.append(
            _random_label(
                rng, rng.choice(ids_with_orphans), rng.choice([*ids_with_orphans, None])
            )
        )
    labels += [
        *labels[:5],
        {**labels[0], "duplicate_of": None},
        {**labels[1], "duplicate_of": labels[1]["record_id"]},
    ]

    lines = [
        line(row["record_id"], row["invoice_amount"])
        for row in invoices
        if rng.random() < 0.85
    ]
    lines += [
        _random_line(rng, rng.choice([ids[3], rng.choice(ids_with_orphans)]))
        for _ in range(size // 2)
    ]
    lines += rng.choices(lines[-size // 2 :], k=size // 4)
    updated_ids = ids_with_orphans[size // 2 :]
    updates = [
        _random_update(rng, change_id, rng.choice(updated_ids), invoices)
        for change_id in range(size)
    ]
    reexported = [
        {**row, "po_number": "PO2"} for row in rng.sample(invoices, size // 8)
    ]
    return {
        "parties": [_random_party(rng, f"V{number}") for number in range(1, size // 4)],
        "invoices": invoices,
        "line_items": lines,
        "ground_truth": labels,
        "pair_reviews": [
            _random_review(rng, review_id, rng.choice(labels))
            for review_id in range(size)
        ],
        "invoice_updates": [*updates, *rng.sample(updates, size // 8)],
        "invoice_feed": _random_feed(rng, INVOICES, [*invoices, *reexported]),
        "line_feed": _random_feed(rng, LINE_ITEMS, lines),
    }


def _random_party(rng, party_id):
    return {
        "party_id": party_id,
        "party_name": rng.choice(PARTY_NAMES),
        "direction": rng.choice(["AP", "AP", "AR", None]),
        "default_payment_terms": rng.choice(["Net 30", "Net 45", None]),
        "gl_account_code": "0500",
    }


def _random_invoice(rng, record_id):
    def random_date():
        return (
            None
            if rng.random() < 0.08
            else day(rng.choice([0, 0, 1, 4, 20, 21, 29, 30, rng.randint(-60, 60)]))
        )

    return invoice(
        record_id,
        invoice_id=rng.choice(INVOICE_NUMBERS[:5] * 3 + INVOICE_NUMBERS),
        direction=rng.choice(["AP", "AP", "AP", "ap", None]),
        party_id=rng.choice(["V1", "V1", "V1", "V1", "V2", "v1", "", None]),
        party_name=rng.choice(PARTY_NAMES[:3] * 4 + PARTY_NAMES),
        invoice_date=random_date(),
        due_date=rng.choice([day(90), day(90), random_date()]),
        payment_date=rng.choice([None, random_date()]),
        invoice_amount=rng.choice(AMOUNTS),
        tax_amount=rng.choice(AMOUNTS),
        currency=rng.choice(["USD", "USD", "usd", " eur", "", None]),
        payment_terms=rng.choice(
            ["Net 15", "Net 30", "net 30", "Due on receipt", None]
        ),
        po_number=rng.choice(["PO1", "PO1", "007", "", None]),
        status=rng.choice(["paid", "Paid", "pending", None]),
        gl_account_code="0875",
    )


def _random_line(rng, record_id):
    return line(
        record_id,
        rng.choice(["5.00", "10.00", "-5.00", None]),
        description=rng.choice(DESCRIPTIONS),
        qty=rng.choice([1, 2, -1, 2**62, None]),
        unit_price=rng.choice([Decimal("5.00"), Decimal("0.07"), None]),
    )


def _random_label(rng, record_id, duplicate_of):
    return {
        "record_id": record_id,
        "problem_family": rng.choice(
            ["duplicate"] * 9 + ["Duplicate", "cleared", None]
        ),
        "problem_type": rng.choice(
            ["exact_duplicate", "leading_zero", "tweaked_number", "repeat_bill", None]
        ),
        "duplicate_of": duplicate_of,
    }


def _random_review(rng, review_id, label):
    id_a, id_b = rng.sample(
        [label["record_id"], label["duplicate_of"] or label["record_id"]], 2
    )
    return {
        "review_id": review_id,
        "record_id_a": id_a,
        "record_id_b": id_b,
        "verdict": rng.choice(
            ["duplicate", "duplicate", "distinct", "unsure", "Distinct", None]
        ),
        "reviewed_at": BASE_TIMESTAMP + timedelta(hours=rng.randint(0, 2)),
    }


def _random_update(rng, change_id, record_id, invoices):
    op = rng.choice(["upsert"] * 7 + ["delete", "delete", "UPSERT"])
    changed_at = BASE_TIMESTAMP + timedelta(
        hours=12 * rng.randint(0, 8), microseconds=rng.choice([0, -1])
    )
    header = (
        {}
        if op == "delete"
        else rng.choice([_random_invoice(rng, record_id), rng.choice(invoices)])
    )
    return {
        **header,
        "record_id": record_id,
        "change_id": change_id,
        "op": op,
        "changed_at": changed_at,
        "received_at": changed_at
        + timedelta(hours=rng.choice([1, 24, 300]), microseconds=rng.randint(0, 1)),
    }


def _random_feed(rng, table, rows):
    """Serialize each row as a CSV record, varying the column layout. About a quarter are deliberately corrupted."""
    layouts = (
        table.columns,
        table.columns[::-1],
        table.columns[:-1],
        ["batch, ref", *table.columns],
    )
    feed = []
    for feed_id, row in enumerate(rows):
        columns = list(rng.choice(layouts))
        cells = [
            "" if row.get(column) is None else str(row[column]) for column in columns
        ]
        if rng.random() < 0.25:
            cells[rng.randrange(len(cells))] = rng.choice(MALFORMED_CELLS)
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        header = csv_record(columns, quoting)
        record = csv_record(cells, quoting)
        if rng.random() < 0.15:
            record = rng.choice(
                [
                    None,
                    "",
                    header,
                    record + ",x",
                    record + '"',
                    record[: len(record) // 2],
                ]
            )
        elif rng.random() < 0.03:
            header = rng.choice(
                [None, csv_record([columns[1], *columns[1:]]), header.upper()]
            )
        feed.append(
            {
                "feed_id": feed_id,
                "file_name": f"export_{feed_id // 50}.csv",
                "received_at": BASE_TIMESTAMP,
                "csv_header": header,
                "csv_record": record,
            }
        )
    return [*feed, *rng.sample(feed, len(feed) // 8)]


def csv_record(cells, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")
