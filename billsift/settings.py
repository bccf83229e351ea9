"""User-configurable settings for invoice matching, finding priorities and defect injection."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple

SEED = 42

# Supported defect types: duplicate invoice submissions and data integrity errors.
DUPLICATE_DEFECTS = (
    "exact_duplicate",
    "leading_zero",
    "reworded_vendor",
    "tweaked_number",
)
INTEGRITY_DEFECTS = ("broken_sum", "missing_po", "bad_date")

# Default fraction of clean invoices that receive each defect.
DEFECT_RATES = {
    "exact_duplicate": 0.02,
    "leading_zero": 0.02,
    "reworded_vendor": 0.02,
    "tweaked_number": 0.02,
    "broken_sum": 0.025,
    "missing_po": 0.02,
    "bad_date": 0.015,
}


class Weights(NamedTuple):
    """Weight of each similarity signal in a pair's confidence score."""

    id_sim: float = 0.40
    name_sim: float = 0.20
    amount_sim: float = 0.25
    date_sim: float = 0.15


@dataclass(frozen=True)
class MatchSettings:
    """Blocking and scoring settings for invoice matching.

    `block_on` lists the blocking keys as Spark SQL expressions. Only invoices equal on all of them (null-safe) are
    compared. Date similarity decays to zero over `decay_days`, and a pair is flagged when its rounded confidence
    is at least `threshold`.
    """

    block_on: tuple[str, ...] = ("party_id",)
    weights: Weights = Weights()
    decay_days: int = 30
    threshold: float = 0.90

    def __post_init__(self) -> None:
        if isinstance(self.block_on, str):
            raise ValueError("block_on takes a tuple of expressions, not one string")
        if min(self.weights) < 0:
            raise ValueError(f"weights must not be negative: {self.weights}")
        if self.decay_days < 1:
            raise ValueError(f"decay_days must be at least 1: {self.decay_days}")


@dataclass(frozen=True)
class Priorities:
    """Queue priority of validation findings by severity. Duplicates use their confidence score instead."""

    error: float = 0.80
    warning: float = 0.30


@dataclass(frozen=True)
class DefectPlan:
    """Number of defects to inject per type: a fixed count if given, otherwise a fraction of the clean invoices."""

    rates: Mapping[str, float] = field(default_factory=DEFECT_RATES.copy)
    counts: Mapping[str, int] = field(default_factory=dict)
    seed: int = SEED

    def __post_init__(self) -> None:
        if unknown_types := {*self.rates, *self.counts} - set(DEFECT_RATES):
            raise ValueError(f"unknown defect types: {sorted(unknown_types)}")
        if any(value < 0 for value in (*self.rates.values(), *self.counts.values())):
            raise ValueError("defect rates and counts must not be negative")

    def quota(self, problem_type: str, n_clean: int) -> int:
        if problem_type in self.counts:
            return self.counts[problem_type]
        # Parse the rate as an exact decimal to avoid floating-point error: 0.29 of 100 must be 29, not 28.
        return math.floor(Fraction(str(self.rates.get(problem_type, 0))) * n_clean)


DEFAULT_MATCH_SETTINGS = MatchSettings()
DEFAULT_PRIORITIES = Priorities()
DEFAULT_DEFECT_PLAN = DefectPlan()
