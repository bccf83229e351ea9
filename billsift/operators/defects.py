"""Inject labelled defects into a real ledger, so detectors can be evaluated and trained without existing labels."""

from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from billsift.functions import forgery
from billsift.functions.text import literal, array_literal
from billsift.operators.checks import (
    ERROR,
    any_failure_expr,
    aggregate_line_sums,
    with_line_sums,
)
from billsift.operators.frames import broadcast_if_small, aggregate_by
from billsift.operators.labels import DUPLICATE_FAMILY, INTEGRITY_FAMILY
from billsift.operators.numbering import with_row_number
from billsift.operators.sampling import Lottery
from billsift.schemas import INVOICES, LINE_ITEMS
from billsift.session import materialize, run_concurrently
from billsift.settings import (
    DEFAULT_DEFECT_PLAN,
    DUPLICATE_DEFECTS,
    INTEGRITY_DEFECTS,
    DefectPlan,
)

PROBLEM_TYPES = (*DUPLICATE_DEFECTS, *INTEGRITY_DEFECTS)


class Defect(NamedTuple):
    """SQL expressions for each edited column and for the label's detail, which can read an edit as `new_<column>`."""

    edits: dict[str, str]
    detail: str


def _build_defects(seed: int) -> dict[str, Defect]:
    new_number = forgery.tweaked_number("invoice_id", seed)
    return {
        "exact_duplicate": Defect(
            {}, literal("identical resubmission (same invoice number)")
        ),
        "leading_zero": Defect(
            {"invoice_id": "concat('0', invoice_id)"},
            _note_expr("'0' prefixed to number %s", "invoice_id"),
        ),
        "reworded_vendor": Defect(
            {
                "invoice_id": new_number,
                "party_name": forgery.perturb_name("party_name", seed),
            },
            _note_expr(
                "vendor '%s' -> '%s', number changed", "party_name", "new_party_name"
            ),
        ),
        "tweaked_number": Defect(
            {"invoice_id": new_number},
            literal("same amount+date, different invoice number"),
        ),
        "broken_sum": Defect(
            {"invoice_amount": forgery.perturb_amount("invoice_amount", seed)},
            _note_expr("header %s != sum of line items", "string(invoice_amount)"),
        ),
        "missing_po": Defect(
            {"po_number": "NULL"}, _note_expr("PO %s removed", "po_number")
        ),
        "bad_date": Defect(
            {"due_date": forgery.generate_early_due_date("invoice_date", seed)},
            literal("due_date before invoice_date"),
        ),
    }


def _note_expr(template: str, *values: str) -> str:
    return f"format_string({literal(template)}, {', '.join(values)})"


def _case_by_problem_type(values: dict[str, str], otherwise: str = "NULL") -> str:
    cases = " ".join(
        f"WHEN '{problem_type}' THEN {value}" for problem_type, value in values.items()
    )
    return f"CASE problem_type {cases} ELSE {otherwise} END"


def choose_targets(
    invoices: DataFrame, line_items: DataFrame, plan: DefectPlan = DEFAULT_DEFECT_PLAN
) -> DataFrame:
    """Return one row per defect: `problem_type`, `seq`, `target_id` (clean invoice) and `record_id` (defective record).

    Invoices are sampled without replacement. Duplicates get consecutive ids above all existing ids, including those
    of orphaned line items.
    """
    line_sums = materialize(aggregate_line_sums(line_items))
    eligible = with_line_sums(invoices, line_sums).filter(
        f"party_name IS NOT NULL AND NOT {any_failure_expr(ERROR)}"
    )
    existing_ids = invoices.select("record_id").union(line_sums.select("record_id"))
    candidates, (max_id,) = run_concurrently(
        invoices.sparkSession,
        lambda: materialize(
            eligible.selectExpr("record_id", "po_number IS NOT NULL AS has_po")
        ),
        existing_ids.selectExpr("coalesce(max(record_id), 0)").first,
    )
    quotas, type_index_expr = _sample_problem_types(candidates, plan)
    sampled = candidates.selectExpr(
        f"{type_index_expr} AS kind", "record_id AS target_id"
    ).filter("kind IS NOT NULL")
    offsets = ", ".join(f"{offset}L" for offset in accumulate(quotas, initial=0))
    return with_row_number(sampled, ["kind", "target_id"], "place").selectExpr(
        f"{array_literal(PROBLEM_TYPES)}[kind] AS problem_type",
        f"place - array({offsets})[kind] AS seq",
        "target_id",
        f"IF(kind < {len(DUPLICATE_DEFECTS)}, {max_id}L + place, target_id) AS record_id",
    )


def _sample_problem_types(
    candidates: DataFrame, plan: DefectPlan
) -> tuple[list[int], str]:
    """Return the quota per problem type and an expression for an invoice's `PROBLEM_TYPES` index (null if unsampled).

    `missing_po` is sampled first because it only applies to invoices with a purchase order.
    """
    po_sampler = Lottery(
        candidates, ["record_id"], "has_po", plan.seed, "lost purchase order"
    )
    quotas = {
        name: plan.quota(name, po_sampler.sizes.total()) for name in PROBLEM_TYPES
    }
    quotas["missing_po"] = min(quotas["missing_po"], po_sampler.sizes[True])
    is_po_target = f"has_po AND {po_sampler.winners((True, quotas['missing_po']))[0]}"

    other_types = [name for name in PROBLEM_TYPES if name != "missing_po"]
    other_sampler = Lottery(
        candidates.filter(f"NOT ({is_po_target})"),
        ["record_id"],
        "true",
        plan.seed,
        "defect",
    )
    conditions = other_sampler.winners(
        *((True, quota) for quota in accumulate(quotas[name] for name in other_types))
    )
    cases = zip(["missing_po", *other_types], [is_po_target, *conditions], strict=True)
    when_clauses = " ".join(
        f"WHEN {condition} THEN {PROBLEM_TYPES.index(name)}"
        for name, condition in cases
    )
    return list(quotas.values()), f"CASE {when_clauses} END"


class InjectedLedger:
    """A ledger with defects injected according to `plan`, and their ground truth labels."""

    def __init__(
        self,
        invoices: DataFrame,
        line_items: DataFrame,
        plan: DefectPlan = DEFAULT_DEFECT_PLAN,
    ):
        self._original_invoices = invoices.select(INVOICES.columns)
        self._original_lines = line_items.select(LINE_ITEMS.columns)
        self._forged = materialize(
            _apply_defects(
                choose_targets(invoices, line_items, plan),
                self._original_invoices,
                _build_defects(plan.seed),
            )
        )
        self._copies = self._forged.filter("duplicate_of IS NOT NULL")
        self._edits = self._forged.filter("duplicate_of IS NULL")

    @property
    def answer_key(self) -> DataFrame:
        """Ground truth labels, one per defect, numbered by `seq` within each problem type."""
        return self._forged.select(
            "problem_type",
            "seq",
            "problem_family",
            "record_id",
            "duplicate_of",
            "detail",
        )

    @cached_property
    def invoices(self) -> DataFrame:
        """All invoices, with integrity defects applied and injected duplicates appended."""
        edited_ids = broadcast_if_small(self._edits.select("record_id"))
        unchanged = self._original_invoices.join(edited_ids, "record_id", "left_anti")
        return unchanged.union(self._forged.select(INVOICES.columns))

    @property
    def line_items(self) -> DataFrame:
        """All line items, plus a copy of each duplicated invoice's line items under the duplicate's id."""
        joined = self._original_lines.join(self._copy_ids, "record_id", "left")
        record_id_expr = "explode(nvl2(copy_id, array(record_id, copy_id), array(record_id))) AS record_id"
        return joined.selectExpr(record_id_expr, *LINE_ITEMS.columns[1:])

    @cached_property
    def _copy_ids(self) -> DataFrame:
        return broadcast_if_small(
            self._copies.selectExpr("duplicate_of AS record_id", "record_id AS copy_id")
        )

    def copies(self) -> DataFrame:
        """Return each injected duplicate with its label, match fields and line item count."""
        copied_lines = self._original_lines.join(self._copy_ids, "record_id")
        line_counts = aggregate_by(
            copied_lines, ["copy_id AS record_id"], "count(*) AS n_lines"
        )
        return self._copies.join(line_counts, "record_id", "left").selectExpr(
            "problem_type",
            "seq",
            "record_id",
            "duplicate_of",
            "detail",
            "invoice_id",
            "party_id",
            "party_name",
            "invoice_date",
            "invoice_amount",
            "coalesce(n_lines, 0) AS n_lines",
        )

    def edits(self) -> DataFrame:
        """Return each integrity defect with the modified column and its old and new values as strings."""
        return self._edits.select(
            "problem_type",
            "seq",
            "record_id",
            "column_name",
            "old_value",
            "new_value",
            "detail",
        )


def _apply_defects(
    targets: DataFrame, invoices: DataFrame, defects: dict[str, Defect]
) -> DataFrame:
    """Return the defective invoice and its label for each target."""
    new_values = {}
    for problem_type, defect in defects.items():
        for column, value in defect.edits.items():
            new_values.setdefault(column, {})[problem_type] = value
    edited_columns = {
        name: column for name in INTEGRITY_DEFECTS for column in defects[name].edits
    }

    originals = targets.join(
        invoices.withColumnRenamed("record_id", "target_id"), "target_id"
    )
    new_columns = (
        f"{_case_by_problem_type(values, column)} AS new_{column}"
        for column, values in new_values.items()
    )
    edited = originals.selectExpr("*", *new_columns)
    return edited.selectExpr(
        "problem_type",
        "seq",
        f"IF(record_id = target_id, '{INTEGRITY_FAMILY}', '{DUPLICATE_FAMILY}') AS problem_family",
        "nullif(target_id, record_id) AS duplicate_of",
        f"{_case_by_problem_type({name: defect.detail for name, defect in defects.items()})} AS detail",
        f"{_case_by_problem_type({name: literal(column) for name, column in edited_columns.items()})} AS column_name",
        f"{_case_by_problem_type({name: f'string({column})' for name, column in edited_columns.items()})} AS old_value",
        f"{_case_by_problem_type({name: f'string(new_{column})' for name, column in edited_columns.items()})} AS new_value",
        *(
            f"new_{column} AS {column}" if column in new_values else column
            for column in INVOICES.columns
        ),
    )
