"""Amount and date match signals, the weighted sum of all four signals, and a cheap upper bound on text similarity."""

from collections.abc import Sequence

from billsift.functions.numbers import double
from billsift.schemas import SIGNALS


def amount_match(amount_a: str, amount_b: str) -> str:
    """Score 1 if the amounts are equal or both null, otherwise 0."""
    return f"double({amount_a} <=> {amount_b})"


def date_proximity(day_a: str, day_b: str, decay_days: int) -> str:
    """Score 1 for the same day, decaying linearly to 0 at `decay_days` apart. Score 0 if either day is null."""
    return f"greatest(1 - abs({day_a} - {day_b}) / {double(decay_days)}, 0D)"


def weighted_sum(weights: Sequence[float], signals: Sequence[str] = SIGNALS) -> str:
    """Return the weighted sum of the signals, added from left to right."""
    return " + ".join(
        f"{double(weight)} * ({signal})"
        for weight, signal in zip(weights, signals, strict=True)
    )


def tally(text: str, alphabet: str) -> str:
    """Build a bigint bitmask holding a capped, unary-encoded count of each `alphabet` character in `text`."""
    bits_per_char = 63 // len(alphabet)
    bit_fields = []
    for i, char in enumerate(alphabet):
        count = f"least(octet_length({text}) - octet_length(replace({text}, '{char}')), {bits_per_char})"
        bit_fields.append(f"shiftleft(shiftleft(1L, {count}) - 1, {i * bits_per_char})")
    return " | ".join(bit_fields)


def similarity_upper_bound(mask_a: str, size_a: str, mask_b: str, size_b: str) -> str:
    """Return an upper bound on text similarity from two `tally` bitmasks, assuming all uncounted characters match."""
    uncounted = f"least({size_a} - bit_count({mask_a}), {size_b} - bit_count({mask_b}))"
    return f"2 * (bit_count({mask_a} & {mask_b}) + {uncounted}) / greatest({size_a} + {size_b}, 1)"
