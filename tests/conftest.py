"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from tapewatch.operators.skew import MIN_SLICE_ROWS
from tapewatch.session import build_session, temporary_settings
from tapewatch.sources.tables import SCHEMAS
from tests.awkward_tables import write_edge_case_tables
from tests.builders import START_MS, envelopes, rows


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST to catch results that depend on the time zone.

    Failed tasks are retried once to mimic a cluster.
    """
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        # The tests run many short queries, so the optimizing JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*, 2]", settings)


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def tiny_slices(spark):
    """Lower the minimum slice size so small keys are split like skewed keys in production."""
    with temporary_settings(spark, {MIN_SLICE_ROWS: "5"}):
        yield


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on deliveries and other tables, returning timestamps as ms since START_MS."""

    def normalize_value(value):
        return (
            round(value.timestamp() * 1000) - START_MS
            if isinstance(value, datetime)
            else value
        )

    def run_query(query, deliveries=(), **tables):
        envelopes(spark, list(deliveries)).write.parquet(
            str(tmp_path / "fix_envelopes.parquet")
        )
        for name, table in tables.items():
            spark.createDataFrame(table, SCHEMAS[name]).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return [
            tuple(map(normalize_value, row))
            for row in rows(query(spark, str(tmp_path)))
        ]

    return run_query
