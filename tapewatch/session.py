"""Helpers for creating a SparkSession or working with an externally configured one."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; if `master` is omitted, use the launcher's setting."""
    builder = SparkSession.builder.appName("tapewatch")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the partition count for stages that Spark cannot size automatically.

    Use the configured value if set, otherwise at least one partition per core.
    """
    for key in (
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        SHUFFLE_PARTITIONS,
    ):
        if configured := spark.conf.get(key, None):
            return int(configured)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        return sc.defaultParallelism
    # On a cluster, most executors may not have registered yet.
    return max(sc.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS)))


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap file listing parallelism to avoid one task per small file."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            parallelism(spark)
        )
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings inside a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
