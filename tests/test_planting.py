"""Tests for defect injection: defect counts, the edits applied, and detection by the audit."""

import re
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations
from types import SimpleNamespace

import pytest

from billsift import DefectPlan
from billsift.operators.defects import InjectedLedger
from billsift.operators.drills import (
    evaluate_injected_duplicates,
    evaluate_injected_integrity_defects,
)
from billsift.plans.ingest import ingest
from billsift.plans.plant import inject_defects
from billsift.queries import planting
from billsift.schemas import GROUND_TRUTH, INVOICES, LINE_ITEMS
from billsift.sources.parquet import ParquetLedger
from billsift.sources.store import Store
from tests import brute_force
from tests.compare import (
    assert_same_rows,
    read_csv_rows,
    row_counts,
    run_sql,
    run_reference_sql,
    to_sorted_tuples,
)
from tests.ledgers import make_df, invoice, line

DEFECTS_PER_2000_CLEAN = {
    **dict.fromkeys(
        [
            "exact_duplicate",
            "leading_zero",
            "reworded_vendor",
            "tweaked_number",
            "missing_po",
        ],
        40,
    ),
    "broken_sum": 50,
    "bad_date": 30,
}


def index_by_record_id(table):
    return {row["record_id"]: row for row in table.to_pylist()}


def invoice_number_variants(number):
    substitutions = {
        f"{number[:i]}{digit}{number[i + 1 :]}"
        for i in range(len(number))
        for digit in range(10)
    }
    return {number + "-A"} | (
        substitutions - {number} | {number + "1"}
        if re.fullmatch("[0-9]+", number)
        else set()
    )


def vendor_name_variants(name):
    replacements = [(" and ", " & "), (",", ""), ("Ltd", "Limited")]
    edits = [
        str.upper,
        "{} Inc".format,
        *(lambda text, pair=pair: text.replace(*pair) for pair in replacements),
    ]
    variants = {edit(name) for edit in edits} | {
        second(first(name)) for first, second in permutations(edits, 2)
    }
    return {name + " Ltd" if variant == name else variant for variant in variants}


@pytest.fixture(scope="module", params=["larger_folder", "awkward_folder"])
def run(spark, request):
    folder = request.getfixturevalue(request.param)
    ledger = ParquetLedger(spark, folder)
    injected = InjectedLedger(ledger.invoices, ledger.line_items)
    return SimpleNamespace(
        folder=folder,
        ledger=ledger,
        planted=injected,
        key=injected.answer_key.collect(),
        before=index_by_record_id(run_sql(folder, "FROM invoices")),
        after=index_by_record_id(injected.invoices.toArrow()),
        lines=run_sql(folder, "FROM line_items"),
        findings=run_reference_sql(folder, "job_validate").to_pylist(),
    )


def test_defects_are_injected_into_distinct_clean_invoices_at_expected_rates(run):
    invalid_ids = {
        finding["record_id"]
        for finding in run.findings
        if finding["severity"] == "error"
    }
    clean_ids = {
        record_id
        for record_id, row in run.before.items()
        if row["party_name"] is not None
    } - invalid_ids
    target_ids = [
        label.record_id if label.duplicate_of is None else label.duplicate_of
        for label in run.key
    ]
    assert len(set(target_ids)) == len(target_ids) and set(target_ids) <= clean_ids
    for problem_type, rate in DEFECTS_PER_2000_CLEAN.items():
        labels = sorted(
            (label.record_id, label.seq)
            for label in run.key
            if label.problem_type == problem_type
        )
        assert (
            [seq for _, seq in labels]
            == list(range(1, len(clean_ids) * rate // 2000 + 1))
            != []
        )


def test_duplicates_get_next_unused_ids_and_inherit_line_items(run):
    copy_ids = {
        label.duplicate_of: label.record_id
        for label in run.key
        if label.problem_family == "duplicate"
    }
    next_id = max(*run.before, *run.lines["record_id"].to_pylist()) + 1
    assert sorted(copy_ids.values()) == list(range(next_id, next_id + len(copy_ids)))

    original_lines = row_counts(run.lines)
    copied_lines = Counter(
        {
            (copy_ids[row[0]], *row[1:]): n
            for row, n in original_lines.items()
            if row[0] in copy_ids
        }
    )
    assert row_counts(run.planted.line_items) == original_lines + copied_lines
    n_lines = Counter(row[0] for row in copied_lines.elements())
    expected = [(copy_id, n_lines[copy_id]) for copy_id in sorted(copy_ids.values())]
    assert to_sorted_tuples(run.planted.copies(), "record_id", "n_lines") == expected


def test_each_defect_modifies_only_expected_columns(run):
    expected = dict(run.before)
    for label in run.key:
        old = run.before[
            label.record_id if label.duplicate_of is None else label.duplicate_of
        ]
        new = run.after[label.record_id]
        match label.problem_type:
            case "exact_duplicate":
                edited_columns, detail = (
                    [],
                    "identical resubmission (same invoice number)",
                )
            case "leading_zero":
                edited_columns, detail = [
                    "invoice_id"
                ], f"'0' prefixed to number {old['invoice_id']}"
                assert new["invoice_id"] == "0" + old["invoice_id"]
            case "tweaked_number":
                edited_columns, detail = [
                    "invoice_id"
                ], "same amount+date, different invoice number"
                assert new["invoice_id"] in invoice_number_variants(old["invoice_id"])
            case "reworded_vendor":
                edited_columns = ["invoice_id", "party_name"]
                detail = f"vendor '{old['party_name']}' -> '{new['party_name']}', number changed"
                assert new["invoice_id"] in invoice_number_variants(old["invoice_id"])
                assert new["party_name"] in vendor_name_variants(old["party_name"])
            case "broken_sum":
                edited_columns, detail = [
                    "invoice_amount"
                ], f"header {old['invoice_amount']} != sum of line items"
                assert new["invoice_amount"] - old["invoice_amount"] in (
                    -150,
                    -75,
                    -50,
                    25,
                    80,
                    200,
                )
            case "missing_po":
                edited_columns, detail = ["po_number"], f"PO {old['po_number']} removed"
                assert old["po_number"] is not None and new["po_number"] is None
            case "bad_date":
                edited_columns, detail = ["due_date"], "due_date before invoice_date"
                assert 5 <= (old["invoice_date"] - new["due_date"]).days <= 30
        assert label.detail == detail
        expected[label.record_id] = old | {
            column: new[column] for column in ["record_id", *edited_columns]
        }
    assert run.after == expected
    assert run.planted.invoices.count() == len(expected)


def test_edits_record_old_and_new_values(run):
    edits = run.planted.edits().collect()
    assert len(edits) == sum(label.problem_family == "integrity" for label in run.key)
    for edit in edits:
        values = (
            rows[edit.record_id][edit.column_name] for rows in (run.before, run.after)
        )
        assert [edit.old_value, edit.new_value] == [
            None if value is None else str(value) for value in values
        ]


@pytest.mark.usefixtures("folded_or_not")
def test_detectors_are_evaluated_on_each_injected_duplicate(run):
    copy_ids = {
        label.duplicate_of: label.record_id
        for label in run.key
        if label.problem_family == "duplicate"
    }
    outcomes = evaluate_injected_duplicates(run.planted).collect()
    assert sorted(row.duplicate_of for row in outcomes) == sorted(copy_ids)
    for row in outcomes:
        copy = run.after[copy_ids[row.duplicate_of]]
        confidence = brute_force.scores(run.before[row.duplicate_of], copy)[-1]
        is_exact = row.problem_type == "exact_duplicate"
        assert row[3:] == (
            copy["invoice_id"],
            copy["party_name"],
            confidence,
            confidence >= 0.9,
            is_exact,
        )


def test_checks_detect_every_integrity_defect(run):
    injected_counts = Counter(label.problem_type for label in run.key)
    baseline_counts = Counter(finding["check_name"] for finding in run.findings)
    checks = {
        "bad_date": "date_sanity",
        "broken_sum": "line_item_sum",
        "missing_po": "missing_po",
    }
    assert to_sorted_tuples(evaluate_injected_integrity_defects(run.planted)) == [
        (
            defect,
            check,
            injected_counts[defect],
            injected_counts[defect],
            baseline_counts[check] + injected_counts[defect],
        )
        for defect, check in checks.items()
    ]


@pytest.mark.usefixtures("many_tasks")
def test_export_is_sorted_deterministic_and_ingestible(spark, run, tmp_path):
    repartitioned = run.ledger.invoices.repartition(
        5
    ), run.ledger.line_items.repartition(3)
    result = inject_defects(*repartitioned, tmp_path / "csv")
    assert_same_rows(result.rows, run.planted.answer_key)
    for folder in result.files.values():
        ids = [int(row["record_id"]) for row in read_csv_rows(folder)]
        assert ids == sorted(ids) != []

    ingest(spark, tmp_path / "csv", tmp_path / "store")
    store = Store.open(spark, tmp_path / "store")
    assert_same_rows(
        store.read(GROUND_TRUTH), run.planted.answer_key.select(GROUND_TRUTH.columns)
    )
    assert store.read(INVOICES).count() == len(run.after)
    assert store.read(LINE_ITEMS).count() == run.planted.line_items.count()


def test_counts_and_seed_control_sampling_and_all_edit_variants_occur(spark):
    name = "Ash, Birch and Cedar Ltd"
    rows = [
        invoice(n, party_name=name, po_number="PO1" if n < 7 else None)
        for n in range(2_000)
    ]
    invoices = make_df(spark, INVOICES, rows)
    lines = make_df(spark, LINE_ITEMS, map(line, range(2_000)))
    counts = {
        "reworded_vendor": 900,
        "broken_sum": 200,
        "bad_date": 500,
        "missing_po": 50,
    }
    injected = InjectedLedger(
        invoices, lines, DefectPlan({"leading_zero": 0.0145}, counts, seed=1)
    )
    assert dict(injected.answer_key.groupBy("problem_type").count().collect()) == {
        **counts,
        "missing_po": 7,
        "leading_zero": 29,
    }

    reworded = injected.copies().filter("problem_type = 'reworded_vendor'").collect()
    assert {copy.party_name for copy in reworded} == vendor_name_variants(name)
    assert sum(copy.invoice_id == "412809-A" for copy in reworded) == pytest.approx(
        450, abs=60
    )
    new_values = defaultdict(set)
    for edit in injected.edits().collect():
        new_values[edit.problem_type].add(edit.new_value)
    assert (len(new_values["broken_sum"]), len(new_values["bad_date"])) == (6, 26)

    reseeded = InjectedLedger(
        invoices, lines, DefectPlan({"leading_zero": 0.0145}, counts, seed=2)
    )
    assert to_sorted_tuples(reseeded.answer_key, "duplicate_of") != to_sorted_tuples(
        injected.answer_key, "duplicate_of"
    )


def test_broken_sum_does_not_overflow_max_amount(spark):
    max_amount = Decimal("9999999999999999.99")
    invoices = make_df(
        spark, INVOICES, [invoice(n, invoice_amount=max_amount) for n in range(20)]
    )
    lines = make_df(spark, LINE_ITEMS, [line(n, max_amount) for n in range(20)])
    edits = (
        InjectedLedger(invoices, lines, DefectPlan({"broken_sum": 1})).edits().collect()
    )
    assert len(edits) == 20 and {
        Decimal(edit.new_value) - max_amount for edit in edits
    } <= {-150, -75, -50}


def test_digit_substitution_applies_only_to_ascii_digit_invoice_numbers(spark):
    numbers = ["", "12\n", "١٢", "1 2"]
    invoices = make_df(
        spark, INVOICES, [invoice(n, invoice_id=numbers[n % 4]) for n in range(40)]
    )
    injected = InjectedLedger(
        invoices,
        make_df(spark, LINE_ITEMS, map(line, range(40))),
        DefectPlan({"tweaked_number": 1}),
    )
    assert Counter(copy.invoice_id for copy in injected.copies().collect()) == {
        f"{number}-A": 10 for number in numbers
    }


def test_injection_queries_match_injected_ledger_outputs(spark, sample_folder):
    ledger = ParquetLedger(spark, sample_folder)
    injected = InjectedLedger(ledger.invoices, ledger.line_items)
    expected_by_query = {
        planting.job_plant_defects: injected.answer_key,
        planting.plant_duplicate_copies: injected.copies(),
        planting.plant_integrity_errors: injected.edits(),
        planting.planted_invoices: injected.invoices,
        planting.planted_lines: injected.line_items,
        planting.planted_recall: evaluate_injected_duplicates(injected),
        planting.integrity_vs_answer_key: evaluate_injected_integrity_defects(injected),
    }
    for query, expected in expected_by_query.items():
        assert not expected.isEmpty()
        assert_same_rows(query(spark, sample_folder), expected)


def test_no_defects_are_injected_into_empty_ledger(spark, empty_folder):
    for query in (
        planting.job_plant_defects,
        planting.plant_duplicate_copies,
        planting.plant_integrity_errors,
        planting.planted_invoices,
        planting.planted_lines,
        planting.planted_recall,
    ):
        assert query(spark, empty_folder).isEmpty()
    assert (
        to_sorted_tuples(
            planting.integrity_vs_answer_key(spark, empty_folder), "planted", "flagged"
        )
        == [(0, 0)] * 3
    )
