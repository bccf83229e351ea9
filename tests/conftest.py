"""Shared fixtures for the Spark session and test ledgers."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from billsift.operators import copies
from tests.ledgers import make_edge_case_ledger, write_ledger


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # On data this small, query planning and code generation dominate the runtime.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Simulate execution on large data, with multiple tasks per stage and no automatic broadcast joins."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(params=[copies.FOLD_ABOVE_ROWS, 1], ids=["unfolded", "folded"])
def folded_or_not(request, monkeypatch):
    """Run a test a second time with identical invoices collapsed, as happens for heavily duplicated invoices."""
    monkeypatch.setattr(copies, "FOLD_ABOVE_ROWS", request.param)


def sample_tables_path(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_folder():
    return sample_tables_path("sf0.001")


@pytest.fixture(scope="session")
def larger_folder():
    return sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_ledger(tmp_path_factory.mktemp("awkward"), make_edge_case_ledger())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_ledger(tmp_path_factory.mktemp("empty"), {})
