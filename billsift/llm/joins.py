"""Join helpers that handle duplicate ids, null ids and key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsift.operators.frames import union_by_name, aggregate_by

# Results join to documents on id and text hash, so they match the right row even with duplicate or null ids.
DOCUMENT_KEY = ("doc_id", "text_hash")
# Broadcast size limit for changes, and the per-row overhead on top of variable-length values.
BROADCAST_BYTES = 32 << 20
ROW_BYTES = 144
# Size of the Bloom filter that is broadcast when changes exceed the limit, stored as one row per 64 bits.
SIEVE_BITS = 1 << 26


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns and `text`, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(text) AS text_hash",
        "coalesce(text, '') AS text",
    )


def join_to_documents(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join `docs` with `results` on `DOCUMENT_KEY`, dropping the key columns of `results`."""
    join_condition = docs["doc_id"].eqNullSafe(results["doc_id"]) & (
        F.xxhash64(docs["text"]) == results["text_hash"]
    )
    return docs.join(results, join_condition, how).drop(
        *(results[column] for column in DOCUMENT_KEY)
    )


def sparse_join(
    rows: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    how: str,
    value_bytes_expr: str,
) -> DataFrame:
    """Left or anti join wide `rows` with materialized `changes` to a subset of them. The join is null-safe on `keys`.

    `value_bytes_expr` is a SQL expression for the size of a change's variable-length values. Changes within
    `BROADCAST_BYTES` are broadcast to avoid a shuffle. Otherwise a single-hash Bloom filter is broadcast, and only rows
    that pass it are shuffled. If the filter would saturate, all rows are shuffled. All strategies give the same result.
    """
    n_changes, n_bytes = changes.selectExpr(
        "count(*)", f"coalesce(sum({value_bytes_expr}), 0)"
    ).first()
    key_aliases = {key: f"changed_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )

    def join_on_keys(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(
            right.withColumnsRenamed(key_aliases), join_condition, how
        ).drop(*key_aliases.values())

    if n_changes * ROW_BYTES + n_bytes <= BROADCAST_BYTES:
        return join_on_keys(rows, F.broadcast(changes))
    if n_changes > SIEVE_BITS:
        return join_on_keys(rows, changes)
    bit_index = f"pmod(xxhash64({', '.join(keys)}), {SIEVE_BITS})"
    word_index = f"{bit_index} DIV 64 AS sieve_word"
    bloom_filter = aggregate_by(
        changes,
        [word_index],
        f"bit_or(shiftleft(1L, int({bit_index} % 64))) AS sieve_bits",
    )
    with_filter_bits = rows.selectExpr("*", word_index).join(
        F.broadcast(bloom_filter), "sieve_word", "left"
    )
    bit = F.expr(f"getbit(coalesce(sieve_bits, 0), int({bit_index} % 64))")
    unmatched, candidates = (
        with_filter_bits.filter(bit == value).select(rows.columns) for value in (0, 1)
    )
    return union_by_name([join_on_keys(candidates, changes), unmatched])


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join `rows`, which may be skewed on `key`, with a lookup `table` of about one row per key.

    Salting on `salt_columns` spreads each key's rows across all shuffle partitions. Rows of `table` are replicated
    only for the salts that occur. `rows` is scanned twice.
    """
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(*salt_columns), n_salts))
    replicated = salted.select(key, "salt").distinct().join(table, key)
    return salted.join(replicated, [key, "salt"], how).drop("salt")
