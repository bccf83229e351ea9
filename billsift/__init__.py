"""Audit payable and receivable invoices on Spark: integrity checks, near-duplicate detection, a ranked review queue."""

from billsift.settings import DefectPlan, MatchSettings, Priorities, Weights

__all__ = ["DefectPlan", "MatchSettings", "Priorities", "Weights"]
