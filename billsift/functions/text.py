"""Helpers for building Spark SQL literals and expressions."""

from collections.abc import Iterable


def literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def array_literal(texts: Iterable[str]) -> str:
    """Format `texts` as a Spark SQL array literal."""
    return f"array({', '.join(map(literal, texts))})"


def select_with_barrier(*named_exprs: str) -> str:
    """Select `named_exprs` through a single-row generator that acts as an optimization barrier.

    Catalyst inlines a column's expression into each filter on it, and re-evaluates it for each row of a later
    `explode`. It does neither across a generator.
    """
    return f"inline(array(struct({', '.join(named_exprs)})))"


def digest(*values: str) -> str:
    """Hash `values` into a 128-bit struct. `xxhash64` skips nulls, so a null flag is hashed with each value."""
    hash_args = ", ".join(f"({value}) IS NULL, {value}" for value in values)
    return (
        f"named_struct('high', xxhash64({hash_args}), 'low', xxhash64(1, {hash_args}))"
    )


def deletion_variants(text: str, n_deletions: str) -> str:
    """Generate every distinct string obtained by deleting exactly `n_deletions` characters from `text`."""
    single_deletions = (
        "transform(sequence(1, length(kept)), place -> overlay(kept, '', place, 1))"
    )
    return f"""aggregate(
        array_repeat(0, int({n_deletions})),
        array({text}),
        (texts, step) -> array_distinct(flatten(transform(texts, kept -> {single_deletions})))
    )"""
