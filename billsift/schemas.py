"""Explicit schemas for all input and output tables. Schemas are never inferred from data."""

from collections.abc import Mapping
from dataclasses import dataclass

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their Spark SQL types, and primary key.

    `looked_up_by` lists the lookup columns when they differ from the primary key.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    looked_up_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )


# Input tables: the ledger and its feeds.

PARTIES = Table(
    "parties",
    {
        "party_id": "string",
        "party_name": "string",
        "direction": "string",
        "default_payment_terms": "string",
        "gl_account_code": "string",
        "cost_center": "string",
    },
    key=("party_id",),
)
INVOICES = Table(
    "invoices",
    {
        "record_id": "bigint",
        "invoice_id": "string",
        "direction": "string",
        "party_id": "string",
        "party_name": "string",
        "invoice_date": "date",
        "due_date": "date",
        "payment_date": "date",
        "invoice_amount": MONEY,
        "tax_amount": MONEY,
        "currency": "string",
        "payment_terms": "string",
        "po_number": "string",
        "status": "string",
        "gl_account_code": "string",
        "cost_center": "string",
    },
    key=("record_id",),
)
LINE_ITEMS = Table(
    "line_items",
    {
        "record_id": "bigint",
        "description": "string",
        "qty": "bigint",
        "unit_price": MONEY,
        "line_total": MONEY,
    },
)
GROUND_TRUTH = Table(
    "ground_truth",
    {
        "record_id": "bigint",
        "problem_family": "string",
        "problem_type": "string",
        "duplicate_of": "bigint",
        "detail": "string",
    },
)
LEDGER_TABLES = (PARTIES, INVOICES, LINE_ITEMS, GROUND_TRUTH)

PAIR_REVIEWS = Table(
    "pair_reviews",
    {
        "review_id": "bigint",
        "record_id_a": "bigint",
        "record_id_b": "bigint",
        "verdict": "string",
        "reviewed_at": "timestamp",
    },
    key=("review_id",),
)
INVOICE_UPDATES = Table(
    "invoice_updates",
    {
        "change_id": "bigint",
        "op": "string",
        "changed_at": "timestamp",
        "received_at": "timestamp",
        **INVOICES.types,
    },
)
_FEED_TYPES = {
    "feed_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp",
    "csv_header": "string",
    "csv_record": "string",
}
INVOICE_FEED = Table("invoice_feed", _FEED_TYPES)
LINE_FEED = Table("line_feed", _FEED_TYPES)

# Tables written by batch jobs.

PAIR_IDS = ("record_id_a", "record_id_b")
SIGNALS = ("id_sim", "name_sim", "amount_sim", "date_sim")
SCORES = (*SIGNALS, "confidence")

STORED_PARTIES = Table(
    PARTIES.name, {**PARTIES.types, "party_name_norm": "string"}, PARTIES.key
)
STORED_INVOICES = Table(
    INVOICES.name,
    {
        **INVOICES.types,
        "party_name_norm": "string",
        "feed_id": "bigint",
        "last_change_id": "bigint",
    },
    INVOICES.key,
)
STORED_LINES = Table(
    LINE_ITEMS.name, {"line_id": "bigint", **LINE_ITEMS.types}, key=("line_id",)
)
VALIDATION_FINDINGS = Table(
    "validation_findings",
    {
        "record_id": "bigint",
        "check_name": "string",
        "severity": "string",
        "detail": "string",
    },
    key=("record_id", "check_name"),
)
DUPLICATE_FINDINGS = Table(
    "duplicate_findings",
    {**dict.fromkeys(PAIR_IDS, "bigint"), **dict.fromkeys(SCORES, "double")},
    key=PAIR_IDS,
)
REVIEW_QUEUE = Table(
    "review_queue",
    {
        "record_id": "bigint",
        "priority": "double",
        "n_problems": "bigint",
        "invoice_id": "string",
        "party_name": "string",
        "invoice_amount": MONEY,
        "reasons": "string",
        "verdict": "string",
    },
    key=("record_id",),
)
WORKLIST = Table(
    "worklist", {"queue_rank": "bigint", **REVIEW_QUEUE.types}, key=("record_id",)
)
BRIEFING = Table(
    "briefing",
    {"section": "string", "item": "string", "value": "double", "note": "string"},
    key=("section", "item"),
)
QUARANTINE = Table(
    "quarantine",
    {
        "feed": "string",
        "feed_id": "bigint",
        "file_name": "string",
        "reason": "string",
        "csv_record": "string",
    },
    key=("feed", "feed_id"),
)
_SOURCE_LOCATION_TYPES = {"file": "string", "line_no": "bigint", "n_lines": "bigint"}
SALVAGED_INVOICES = Table(
    "salvaged_invoices",
    {**_SOURCE_LOCATION_TYPES, **INVOICES.types},
    key=("file", "line_no"),
)
SALVAGED_LINES = Table(
    "salvaged_lines",
    {**_SOURCE_LOCATION_TYPES, **LINE_ITEMS.types},
    key=("file", "line_no"),
)
UNREADABLE_RECORDS = Table(
    "unreadable_records",
    {
        "table_name": "string",
        **_SOURCE_LOCATION_TYPES,
        "reason": "string",
        "csv_record": "string",
    },
    key=("file", "line_no"),
)
APPLIED_CHANGES = Table(
    "applied_changes",
    {"record_id": "bigint", "changed_at": "timestamp", "change_id": "bigint"},
    key=("record_id",),
)

# Tables written by streaming jobs.

INVOICES_BY_BLOCK = Table(
    "invoices_by_block",
    {**INVOICES.types, "block_hash": "bigint"},
    INVOICES.key,
    looked_up_by=("block_hash",),
)
INVOICE_VERSIONS = Table(
    "invoice_versions",
    {"change_id": "bigint", **INVOICES_BY_BLOCK.types},
    ("change_id",),
    looked_up_by=("block_hash",),
)
VERSION_FINDINGS = Table(
    "version_findings",
    {"change_id": "bigint", **VALIDATION_FINDINGS.types},
    key=("change_id", "check_name"),
)
VERSION_PAIRS = Table(
    "version_pairs",
    {
        **dict.fromkeys(("change_id_a", "change_id_b", *PAIR_IDS), "bigint"),
        "confidence": "double",
    },
    key=("change_id_a", "change_id_b"),
)
DUPLICATE_ALERTS = Table(
    "duplicate_alerts",
    {
        **dict.fromkeys(("change_id", "matched_record_id", "record_id"), "bigint"),
        **dict.fromkeys(SCORES, "double"),
    },
    key=("change_id", "matched_record_id"),
)
DAILY_FINDINGS = Table(
    "daily_findings",
    {
        "change_day": "date",
        **dict.fromkeys(
            ("n_versions", "required_fields", "date_sanity", "missing_po", "n_late"),
            "bigint",
        ),
    },
    key=("change_day",),
)
LINE_BALANCES = Table(
    "line_balances",
    {
        "record_id": "bigint",
        "n_lines": "bigint",
        "line_sum": MONEY_SUM,
        "balance": "string",
    },
    key=("record_id",),
)

STORED_TABLES = (
    STORED_PARTIES,
    STORED_INVOICES,
    STORED_LINES,
    GROUND_TRUTH,
    VALIDATION_FINDINGS,
    DUPLICATE_FINDINGS,
    REVIEW_QUEUE,
    QUARANTINE,
    SALVAGED_INVOICES,
    SALVAGED_LINES,
    UNREADABLE_RECORDS,
    APPLIED_CHANGES,
    INVOICES_BY_BLOCK,
    INVOICE_VERSIONS,
    VERSION_FINDINGS,
    VERSION_PAIRS,
    DUPLICATE_ALERTS,
    DAILY_FINDINGS,
    LINE_BALANCES,
)
