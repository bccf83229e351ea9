"""Job that publishes the audited ledger as plain CSV for downstream consumers."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from billsift.functions.numbers import total
from billsift.operators.checks import check_invoices
from billsift.operators.frames import union_by_name
from billsift.operators.linkage import flag_duplicates
from billsift.operators.queue import build_reasons, build_queue, rank_queue
from billsift.plans.ingest import read_ledger
from billsift.plans.result import JobResult
from billsift.schemas import (
    DUPLICATE_FINDINGS,
    INVOICES,
    LEDGER_TABLES,
    LINE_ITEMS,
    MONEY_SUM,
    VALIDATION_FINDINGS,
    WORKLIST,
    Table,
)
from billsift.session import materialize, run_concurrently
from billsift.sources.csv_files import read_csv
from billsift.sources.exports import export_tables, file_name, find_tables
from billsift.sources.store import Store

CONTROL_TOTALS = "control_totals"


class DeliveryTable(NamedTuple):
    """A delivered table and the amount and text columns used for its control totals."""

    table: Table
    amount: str
    text: str


DELIVERY_TABLES = (
    DeliveryTable(INVOICES, "invoice_amount", "party_name"),
    DeliveryTable(LINE_ITEMS, "line_total", "description"),
    DeliveryTable(WORKLIST, "invoice_amount", "reasons"),
)


def publish(spark: SparkSession, store_folder: str, delivery_folder: str) -> JobResult:
    """Export `invoices.csv`, `line_items.csv` and the ranked `worklist.csv`, overwriting the previous delivery.

    Returns their `control_totals`, which are written last as `control_totals.csv`. The previous totals are deleted
    first, so that file always marks a complete delivery. The worklist uses the stored findings; missing validation or
    duplicate findings are computed with the defaults. The store is not modified.
    """
    store = Store.open(spark, store_folder)
    invoices, line_items = read_ledger(store)
    is_validated = store.has(VALIDATION_FINDINGS)
    is_reviewed = store.has(DUPLICATE_FINDINGS)
    findings = (
        store.read(VALIDATION_FINDINGS)
        if is_validated
        else check_invoices(invoices, line_items)
    )
    pairs = store.read(DUPLICATE_FINDINGS) if is_reviewed else flag_duplicates(invoices)
    worklist = rank_queue(build_queue(build_reasons(findings, pairs), invoices))

    tables = {
        INVOICES.name: invoices,
        LINE_ITEMS.name: line_items,
        WORKLIST.name: worklist,
    }
    export_tables(
        spark,
        tables,
        delivery_folder,
        [CONTROL_TOTALS, *(table.name for table in LEDGER_TABLES)],
    )
    totals = materialize(
        control_totals(spark, delivery_folder)
        .repartition(1)
        .sortWithinPartitions("file_name")
    )
    files = find_tables(spark, delivery_folder, [*tables])
    files |= export_tables(spark, {CONTROL_TOTALS: totals}, delivery_folder)
    return JobResult(totals, {"Control totals": lambda: totals}, files)


def control_totals(spark: SparkSession, delivery_folder: str) -> DataFrame:
    """Read back each delivered file and return its row count, distinct invoice count, total amount and text length."""
    paths = find_tables(
        spark, delivery_folder, [spec.table.name for spec in DELIVERY_TABLES]
    )
    if missing := [
        spec.table.name for spec in DELIVERY_TABLES if spec.table.name not in paths
    ]:
        raise FileNotFoundError(
            f"there is no {file_name(missing[0])} in {delivery_folder}"
        )

    def compute_totals(table: Table, amount_column: str, text_column: str) -> DataFrame:
        return read_csv(spark, paths[table.name], table).selectExpr(
            f"'{file_name(table.name)}' AS file_name",
            "count(*) AS n_rows",
            "count(DISTINCT record_id) AS n_records",
            f"CAST({total(amount_column)} AS {MONEY_SUM}) AS total_amount",
            f"{total(f'length({text_column})')} AS text_chars",
        )

    return union_by_name(
        run_concurrently(
            spark, *(partial(compute_totals, *spec) for spec in DELIVERY_TABLES)
        )
    )
