"""Numeric expressions for rounding and report metrics."""

# Rounding to four decimal places raises a score by at most 0.00005; the rest covers floating-point error.
ROUNDING_TOLERANCE = 0.00005 + 1e-9


def double(value: float) -> str:
    """Format `value` as a double literal. Spark SQL would parse a bare `0.4` as a decimal."""
    return f"{float(value)!r}D"


def round_exact(value: str, digits: int = 4) -> str:
    """Round a double's exact binary value, half to even, as Python's `round` does.

    Spark's `round` and `bround` use the shortest decimal representation, which can move scores across a threshold.
    Scaling is only ambiguous when it produces an exact tie. The sign of the multiplication's error breaks the tie,
    and splitting the value into its leading 24 bits and the rest recovers that error exactly (Dekker, 1971).
    """
    scale = double(10**digits)
    scaled = f"({value}) * {scale}"
    high_part = f"double(float({value}))"
    error = f"({high_part} * {scale} - {scaled}) + (({value}) - {high_part}) * {scale}"
    return f"rint({scaled} + IF(abs({scaled} - rint({scaled})) = 0.5D, signum({error}) / 4, 0D)) / {scale}"


def share(numerator: str, denominator: str) -> str:
    """Return `numerator / denominator` as a double, or 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


def f1_score(precision: str, recall: str) -> str:
    """Return the harmonic mean of precision and recall, or 0 if both are 0."""
    return share(f"2 * {precision} * {recall}", f"{precision} + {recall}")


def count_unordered_pairs(count: str) -> str:
    """Count the unordered pairs among `count` items. The product is a decimal, so only the result must fit 64 bits."""
    return f"(CAST({count} AS decimal(19,0)) * ({count} - 1) DIV 2)"


def total(value: str) -> str:
    """Sum `value` over a group, returning 0 if there are no non-null values."""
    return f"coalesce(sum({value}), 0)"
