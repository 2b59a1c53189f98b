"""Streaming updates for the tables in `tapewatch.incremental`."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tapewatch.functions.times import MINUTE_MS
from tapewatch.streaming.job import LiveJob


class MaintainedTable(Protocol):
    """A persisted table updated from numbered envelope batches. The last batch may be replayed."""

    def apply(self, envelopes: DataFrame, batch_id: int) -> None:
        """Update the table with one batch."""

    def read(self) -> DataFrame:
        """Read the current contents of the table."""


def maintain(
    envelopes: DataFrame,
    open_table: Callable[[SparkSession, str], MaintainedTable],
    target: str,
    flush_ms: int = MINUTE_MS,
) -> LiveJob:
    """Update `table` incrementally. The job's checkpoint tracks which batches have been applied."""
    job = LiveJob(envelopes.sparkSession, target, flush_ms)
    table = open_table(job.spark, job.path("table"))
    job.for_each_batch("table", envelopes, table.apply, table.read)
    return job
