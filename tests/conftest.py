import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.samples import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # The tests rerun the same small plans, so code generation and explain output would otherwise dominate runtime.
        .config("spark.sql.codegen.cache.maxEntries", "10000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a zone with daylight saving time to catch steps that apply the session time zone to wall-clock timestamps.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


class _DataDirs(dict):
    """Resolves the datasets under ``TEST_DATA_DIR`` lazily, only when a test requests them."""

    def __missing__(self, name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
                pytrace=False,
            )
        return str(
            Path(
                os.environ["TEST_DATA_DIR"],
                {"small": "sf0.001", "medium": "sf0.01", "large": "sf0.1"}[name],
            )
        )


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return data directories by name: the external datasets, small edge-case tables, and empty tables."""
    return _DataDirs(
        tangled=write_tables(
            tmp_path_factory.mktemp("tangled"), generate_edge_case_tables(seed=1)
        ),
        empty=write_tables(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture
def settings(spark):
    """Override the session's SQL configuration for one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
