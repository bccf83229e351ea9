"""Changes to invoices, and the differences they make to the audit's results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from billsift.operators.frames import latest_per
from billsift.schemas import INVOICES, PAIR_IDS

# Of two changes to a record, the one that is greater in these columns is the newer, whichever arrives first.
RECENCY = ("changed_at", "change_id")


def invoice_versions(updates: DataFrame) -> DataFrame:
    """Each upsert once, however often it was delivered. Works on streams too."""
    return updates.filter("op = 'upsert'").dropDuplicates(["change_id"])


def deciding_changes(updates: DataFrame) -> DataFrame:
    """Per record, its newest upsert or delete."""
    return latest_per(
        updates.filter("op IN ('upsert', 'delete')"), ["record_id"], *RECENCY
    )


def newer_than(rows: DataFrame, known: DataFrame, *recency: str) -> DataFrame:
    """The `rows` whose record is not in `known`, or is there with lower `recency` columns."""
    stamp = f"struct({', '.join(recency)})"
    compared = rows.join(
        known.selectExpr("record_id", f"{stamp} AS known"), "record_id", "left"
    )
    return compared.filter(f"known IS NULL OR {stamp} > known").drop("known")


def merge_changes(invoices: DataFrame, updates: DataFrame) -> DataFrame:
    """The invoices as they stand after all `updates`."""
    deciding = deciding_changes(updates)
    untouched = invoices.select(INVOICES.columns).join(
        deciding, "record_id", "left_anti"
    )
    return untouched.union(deciding.filter("op = 'upsert'").select(INVOICES.columns))


def differences(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """For each `key` whose row differs, its other columns as structs `old` and `new`; null where there is no row."""
    values = (
        f"struct({', '.join(column for column in old.columns if column not in key)})"
    )
    both = old.selectExpr(*key, f"{values} AS old").join(
        new.selectExpr(*key, f"{values} AS new"), list(key), "full"
    )
    return both.filter("NOT (old <=> new)")


def finding_changes(differing: DataFrame) -> DataFrame:
    """The `differences` of two findings tables as findings opened, closed or changed."""
    return differing.selectExpr(
        "record_id",
        "check_name",
        _change("opened", "closed", "changed"),
        "old.detail AS old_detail",
        "new.detail AS new_detail",
    )


def pair_changes(differing: DataFrame) -> DataFrame:
    """The `differences` of two tables of flagged pairs as pairs added, removed or given another confidence."""
    return differing.filter("NOT (old.confidence <=> new.confidence)").selectExpr(
        *PAIR_IDS,
        _change("added", "removed", "rescored"),
        "old.confidence AS old_confidence",
        "new.confidence AS new_confidence",
    )


def queue_changes(differing: DataFrame) -> DataFrame:
    """The `differences` of two queues as invoices that entered, left, or changed in priority or reasons."""
    return differing.filter(
        "NOT (old.priority <=> new.priority AND old.reasons <=> new.reasons)"
    ).selectExpr(
        "record_id",
        _change("entered", "left", "changed"),
        "old.priority AS old_priority",
        "new.priority AS new_priority",
        "new.reasons AS new_reasons",
    )


def _change(only_new: str, only_old: str, both: str) -> str:
    return f"CASE WHEN old IS NULL THEN '{only_new}' WHEN new IS NULL THEN '{only_old}' ELSE '{both}' END AS change"
