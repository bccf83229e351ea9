"""Predefined ledger queries that use the default settings.

Each query takes a SparkSession and a folder of Parquet tables (see `sources.parquet`) and returns a DataFrame. Queries
that write data use a new folder under `spark.checkpoint.dir`; the input is never modified.
"""

import importlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "loading",
    "validation",
    "party_master",
    "evaluation",
    "worklist",
    "planting",
    "updates",
    "payments",
    "streams",
)


def build_catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions defined in the topic modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if getattr(query, "__module__", None) == module.__name__
        and not name.startswith("_")
    }
