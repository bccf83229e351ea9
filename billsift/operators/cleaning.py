"""Clean ledger tables and validate their constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsift.functions.names import normalize_name
from billsift.functions.numbers import total
from billsift.operators.frames import union_by_name, aggregate_by, with_group_aggregates
from billsift.operators.numbering import with_row_number
from billsift.schemas import INVOICES, LINE_ITEMS, PARTIES
from billsift.session import materialize

# Columns with a not-null constraint, by table.
NOT_NULL_COLUMNS = {
    PARTIES.name: ("party_id", "party_name", "direction"),
    INVOICES.name: ("record_id", "invoice_id", "direction"),
    LINE_ITEMS.name: ("record_id",),
}


def with_normalized_name(df: DataFrame) -> DataFrame:
    """Add `party_name_norm`: the party name with case normalized and punctuation and legal forms removed."""
    return df.withColumn("party_name_norm", F.expr(normalize_name("party_name")))


def clean_invoices(invoices: DataFrame) -> DataFrame:
    """Uppercase the currency and add the normalized party name. Other columns stay unchanged for validation."""
    return with_normalized_name(invoices.withColumn("currency", F.upper("currency")))


def with_line_ids(line_items: DataFrame) -> DataFrame:
    """Add a consecutive `line_id`, ordered by the line item columns so that ids are stable across reloads."""
    return with_row_number(line_items, LINE_ITEMS.columns, "line_id")


def count_name_variants(invoices: DataFrame) -> DataFrame:
    """Return each party name variant with its invoice count and the number of variants sharing its normalized name."""
    name_counts = aggregate_by(
        invoices.filter("party_name IS NOT NULL"),
        ["party_name"],
        "count(*) AS n_invoices",
    )
    variants = materialize(
        with_normalized_name(name_counts).select(
            "party_name", "party_name_norm", "n_invoices"
        )
    )
    return with_group_aggregates(
        variants, ["party_name_norm"], "count(*) AS n_spellings"
    )


def count_key_violations(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Count not-null and unique violations for `key`, as two rows in the `count_constraint_violations` schema."""
    return aggregate_by(df, [key], "count(*) AS n").selectExpr(
        f"'{table_name}' AS table_name",
        f"'{key}' AS column_name",
        f"""stack(2,
            'not_null', {total(f"IF({key} IS NULL, n, 0)")},
            'unique', count_if({key} IS NOT NULL AND n > 1)
        ) AS (rule, violations)""",
    )


def count_constraint_violations(
    parties: DataFrame, invoices: DataFrame, line_items: DataFrame
) -> DataFrame:
    """Return one row per not-null, unique and foreign key constraint of the ledger, with its violation count."""
    tables = {
        PARTIES.name: parties,
        INVOICES.name: invoices,
        LINE_ITEMS.name: line_items,
    }
    return union_by_name(
        [
            *(_count_null_violations(name, df) for name, df in tables.items()),
            count_key_violations(PARTIES.name, parties, "party_id").filter(
                "rule = 'unique'"
            ),
            count_key_violations(INVOICES.name, invoices, "record_id").filter(
                "rule = 'unique'"
            ),
            _count_foreign_key_violations(INVOICES.name, invoices, parties, "party_id"),
            _count_foreign_key_violations(
                LINE_ITEMS.name, line_items, invoices, "record_id"
            ),
        ]
    )


def _count_null_violations(table_name: str, df: DataFrame) -> DataFrame:
    counts = [
        f"'{column}', 'not_null', count_if({column} IS NULL)"
        for column in NOT_NULL_COLUMNS[table_name]
    ]
    return df.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(counts)}, {', '.join(counts)}) AS (column_name, rule, violations)",
    )


def _count_foreign_key_violations(
    table_name: str, child_df: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    key_counts = aggregate_by(
        child_df.filter(f"{column} IS NOT NULL"), [column], "count(*) AS n"
    )
    return key_counts.join(parent_df, column, "left_anti").selectExpr(
        f"'{table_name}' AS table_name",
        f"'{column}' AS column_name",
        "'reference' AS rule",
        f"{total('n')} AS violations",
    )
