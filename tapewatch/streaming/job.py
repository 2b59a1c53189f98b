"""Shared infrastructure for streaming jobs: outputs, checkpoints, watermarks and shutdown."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapewatch.functions.times import SECOND_MS
from tapewatch.session import SHUFFLE_PARTITIONS, parallelism, temporary_settings
from tapewatch.sources.storage import Folder, Workspace, read_files

FLUSH_MS = SECOND_MS
HEARTBEAT_MS = 2 * SECOND_MS

# Later than any log time, which has a four-digit year.
_MAX_TIME_MS = 300_000_000_000_000

# Without this setting, session windows are the only aggregation with no map-side combine.
_QUERY_DEFAULTS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

# On a mounted file system a plain rename is atomic and Hadoop already keeps checksums, whereas
# Spark's defaults spawn several OS processes for every checkpoint file.
_MOUNTED_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def is_on_time(max_lag_ms: int) -> Column:
    """Return whether a message arrived at most `max_lag_ms` before or after its log time.

    In an arrival-ordered stream, such messages are out of log order by at most `2 * max_lag_ms`.
    """
    return F.abs(col("arrived_ms") - col("ms")) <= max_lag_ms


def _is_idle(query: StreamingQuery) -> bool:
    """Return whether the query has initialized and its last poll found no new data."""
    status = query.status
    return not (
        status["isDataAvailable"] or status["message"].startswith("Initializing")
    )


class LiveJob:
    """Streaming queries that write under one target directory and are managed together.

    Each output has a name, a directory `<target>/<name>`, and its own checkpoint, so it resumes
    independently of the others. When used as a context manager, the job stops on exit.
    """

    def __init__(self, spark: SparkSession, target: str, flush_ms: int = FLUSH_MS):
        self.spark = spark
        self.queries: list[StreamingQuery] = []
        self._target = target
        self._flush_ms = flush_ms
        self._readers: dict[str, Callable[[], DataFrame]] = {}
        self._heartbeats: Workspace | None = None
        self._last_heartbeat = ""

    def __enter__(self) -> LiveJob:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    def path(self, name: str) -> str:
        """Return the directory of the named output or state."""
        return f"{self._target}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read the current contents of an output."""
        return self._readers[name]()

    def offer(self, name: str, read_fn: Callable[[], DataFrame]) -> None:
        """Register the function that `read` uses to load an output."""
        self._readers[name] = read_fn

    def append(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        flush_within_ms: int | None = None,
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Append a stream to a file sink exactly once. Downstream jobs can read it as a stream.

        Non-file sinks have their own delivery guarantees and do not support `read`.
        """
        path, schema = self.path(name), df.schema
        read_fn = partial(
            read_files, self.spark, path, schema, partition_by, file_format, options
        )
        self.offer(name, read_fn)
        writer = (
            df.writeStream.format(file_format)
            .options(**options or {})
            .option("path", path)
        )
        self._start(name, writer.partitionBy(*partition_by), flush_within_ms)

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        read_fn: Callable[[], DataFrame],
        flush_within_ms: int | None = None,
    ) -> None:
        """Call `process_batch` with each micro-batch and its ID. The last batch may be replayed."""
        self.offer(name, read_fn)
        self._start(name, df.writeStream.foreachBatch(process_batch), flush_within_ms)

    def heartbeats(self) -> DataFrame:
        """Return the job's heartbeats as a stream with an `ms` column."""
        self._heartbeats = self._heartbeats or Workspace(
            self.spark, self.path("heartbeats")
        )
        self._heartbeats.create()
        reader = self.spark.readStream.schema("ms bigint").option(
            "ignoreMissingFiles", True
        )
        return reader.csv(self._heartbeats.uri)

    def with_event_time(self, df: DataFrame, disorder_ms: int) -> DataFrame:
        """Add `event_time` from `ms`, with a watermark that allows rows to be `disorder_ms` late.

        The job's heartbeats are unioned in as rows in which all other columns are null.
        """
        # Spark treats a row exactly on the watermark as late, hence the extra millisecond.
        return (
            df.unionByName(self.heartbeats(), allowMissingColumns=True)
            .withColumn("event_time", timestamp_millis("ms"))
            .withWatermark("event_time", f"{disorder_ms + 1} milliseconds")
        )

    def heartbeat(self, epoch_ms: int) -> None:
        """Advance event time while the source is idle, so that pending results are emitted.

        Each heartbeat replaces the previous one sent by this job.
        """
        if self._heartbeats is not None:
            previous, self._last_heartbeat = self._last_heartbeat, uuid.uuid4().hex
            self._heartbeats.claim(self._last_heartbeat)
            self._heartbeats.publish_text(self._last_heartbeat, f"{epoch_ms}\n")
            self._heartbeats.release(previous)

    def dropped_as_late(self) -> int:
        """Count the groups of rows dropped by the watermark in recent micro-batches."""
        batches = (batch for query in self.queries for batch in query.recentProgress)
        return sum(
            op.numRowsDroppedByWatermark for b in batches for op in b.stateOperators
        )

    def catch_up(self) -> None:
        """Block until all available input has been processed."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self, heartbeat_ms: int | None = HEARTBEAT_MS) -> None:
        """Block until a query terminates or fails, then stop the others.

        While all queries are idle, wall-clock time is sent as a heartbeat every `heartbeat_ms`
        to flush pending results. Pass None when processing historical data.
        """
        idle_since = time.time()
        with self:
            while self.queries and not any(
                query.awaitTermination(0.2) for query in self.queries
            ):
                if not all(map(_is_idle, self.queries)):
                    idle_since = time.time()
                elif (
                    heartbeat_ms is not None
                    and time.time() - idle_since >= heartbeat_ms / 1000
                ):
                    self.heartbeat(int(idle_since * 1000))
                    idle_since = time.time()

    def stop(self) -> None:
        """Stop all queries immediately, preserving pending state for the next run."""
        for query in self.queries:
            query.stop()

    def finish(self) -> LiveJob:
        """Drain a bounded stream: process all input, flush pending results, and stop.

        An event-time job cannot resume afterwards, since every row would be late.
        """
        with self:
            self.catch_up()
            if self._heartbeats is not None:
                self.heartbeat(_MAX_TIME_MS)
                self.catch_up()
        return self

    def _start(
        self, name: str, writer: DataStreamWriter, within_ms: int | None = None
    ) -> None:
        flush_ms = (
            self._flush_ms
            if within_ms is None
            else max(min(self._flush_ms, within_ms), 0)
        )
        writer = writer.option("checkpointLocation", self.path(f"checkpoints/{name}"))
        writer = writer.trigger(processingTime=f"{flush_ms} milliseconds")
        # A query copies the session configuration when it starts.
        defaults = {SHUFFLE_PARTITIONS: str(parallelism(self.spark)), **_QUERY_DEFAULTS}
        if Folder(self.spark, self._target).is_mounted:
            defaults |= _MOUNTED_CHECKPOINT_DEFAULTS
        settings = {
            key: self.spark.conf.get(key, value) for key, value in defaults.items()
        }
        if self._heartbeats is not None:
            # Results finalized by a heartbeat are emitted in a no-data micro-batch.
            settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "true"
        try:
            with temporary_settings(self.spark, settings):
                self.queries.append(writer.start())
        except Exception:
            self.stop()
            raise
