"""Parquet tables that are updated incrementally by batch ID.

Each batch writes its own folder, which is committed once Spark writes the `_SUCCESS` marker. A job
reads only earlier batches and overwrites only the current batch's folder, so retrying a batch
after a crash is idempotent. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from tapewatch.operators.rows import join_null_safe
from tapewatch.sources.storage import (
    Folder,
    Workspace,
    cached,
    read_files,
    create_local_dataframe,
    write_files,
    write_table,
)

FOLDERS_PER_COMPACTION = 16


class _BatchRange(NamedTuple):
    """The inclusive range of batch IDs stored in a folder, and its compaction level."""

    first: int
    last: int
    level: int = 0

    @property
    def name(self) -> str:
        return f"batches={self.first}_{self.last}_{self.level}"

    def covers(self, other: _BatchRange) -> bool:
        return (
            self.level > other.level
            and self.first <= other.first
            and other.last <= self.last
        )


def collect_log_dates(df: DataFrame) -> list[str]:
    """Collect distinct `log_date` values to the driver; one per day keeps the result small."""
    return df.agg(collect_set("log_date").cast("array<string>")).first()[0]


def log_date_filter(dates: Sequence[str]) -> Column:
    """Build a partition pruning predicate on `log_date`."""
    return col("log_date").isin([lit(date).cast("date") for date in dates])


class BatchOutput:
    """Append-only streaming output, stored as a plain Parquet table partitioned by `batch`."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        Folder(spark, path).create()
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)

    def read(self) -> DataFrame:
        """Read all rows written so far."""
        return read_files(self._spark, self._path, self._schema)

    def commit(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any previous attempt."""
        write_files(df, f"{self._path}/batch={batch_id}")


class AppendTable:
    """An append-only table that is compacted periodically because later batches reread it.

    Always read it through this class: folders superseded by compaction are not deleted immediately.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = Workspace(spark, path)
        self._schema = schema
        self._stored_columns = StructType.fromDDL(schema).names
        self._partition_by = partition_by
        self._superseded: list[_BatchRange] = []

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if there is none."""
        return max((batch_range.last for batch_range in self._spans()), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table; pass the in-progress batch ID as `before` for only earlier batches."""
        return self._read(
            [r for r in self._spans() if before is None or r.last < before]
        )

    def commit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, overwriting any previous attempt, and return the stored rows."""
        previous_ranges = [
            r for r in self._spans() if r != _BatchRange(batch_id, batch_id)
        ]
        if previous_ranges and previous_ranges[-1].last >= batch_id:
            raise ValueError(f"{self._folder.uri} is already past batch {batch_id}")
        stored = self._write(df, _BatchRange(batch_id, batch_id))
        self._compact(previous_ranges)
        return stored

    def superseded(self) -> list[str]:
        """List the folders superseded by compaction that are still on disk.

        An instance deletes only the folders it wrote itself. The rest can safely be deleted.
        """
        superseded_ranges = set(self._complete_spans()) - set(self._spans())
        return [f"{self._folder.uri}/{r.name}" for r in sorted(superseded_ranges)]

    def _complete_spans(self) -> list[_BatchRange]:
        matches = (
            re.fullmatch(r"batches=(-?\d+)_(-?\d+)_(\d+)", n)
            for n in self._folder.names()
        )
        batch_ranges = [
            _BatchRange(*map(int, match.groups())) for match in matches if match
        ]
        return [r for r in batch_ranges if self._folder.contains(f"{r.name}/_SUCCESS")]

    def _spans(self) -> list[_BatchRange]:
        committed = self._complete_spans()
        return sorted(
            r for r in committed if not any(other.covers(r) for other in committed)
        )

    def _read(self, batch_ranges: Sequence[_BatchRange]) -> DataFrame:
        if not batch_ranges:
            return create_local_dataframe(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._folder.uri
        )
        folders = [
            f"{self._folder.uri}/{batch_range.name}" for batch_range in batch_ranges
        ]
        return reader.parquet(*folders).select(*self._stored_columns)

    def _write(self, df: DataFrame, batch_range: _BatchRange) -> DataFrame:
        path = self._folder.claim(batch_range.name)
        return write_table(df.select(*self._stored_columns), path, self._partition_by)

    def _reduce(self, df: DataFrame) -> DataFrame:
        return df

    def _compact(self, batch_ranges: Sequence[_BatchRange]) -> None:
        """Merge folders at the same compaction level so the folder count grows logarithmically."""
        for level in {batch_range.level for batch_range in batch_ranges}:
            tier = [
                batch_range
                for batch_range in batch_ranges
                if batch_range.level == level
            ]
            if len(tier) >= FOLDERS_PER_COMPACTION:
                merged = self._reduce(self._read(tier)).hint(
                    "rebalance", *self._partition_by
                )
                self._write(
                    merged, _BatchRange(tier[0].first, tier[-1].last, level + 1)
                )
                # Defer deletion by one compaction so that in-flight reads can finish.
                for batch_range in self._superseded:
                    self._folder.release(batch_range.name)
                self._superseded = tier


class KeyedTable(AppendTable):
    """A merge-on-read table: batches write only changes, and reads return the latest row per key.

    To avoid a full scan per batch, the table is partitioned by `log_date` if that is a key column.
    Otherwise it is hash-partitioned on the first key column into `parts` partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        parts: int = 1,
    ):
        self._keys = keys
        self._dated = "log_date" in keys
        self._part = pmod(xxhash64(keys[0]), lit(parts)).cast("int")
        versioned_schema = f"{schema}, _batch bigint, _deleted boolean, part int"
        super().__init__(
            spark, path, versioned_schema, ["log_date" if self._dated else "part"]
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined to `matching` on all of its columns."""
        versions = super().read(before)
        if matching is not None:
            versions = versions.filter(self._touched_by(matching))
            versions = join_null_safe(versions, matching, matching.columns, "left_semi")
        return (
            self._reduce(versions)
            .filter(~col("_deleted"))
            .drop("_batch", "_deleted", "part")
        )

    def upsert(
        self, df: DataFrame, batch_id: int, deleted: Column | bool = False
    ) -> None:
        """Upsert one row per key, writing a tombstone where `deleted` is true."""
        version_columns = {
            "_batch": lit(batch_id).cast("bigint"),
            "_deleted": lit(deleted),
        }
        versions = df.withColumns({**version_columns, "part": self._part})
        self.commit(
            versions if self._dated else versions.hint("rebalance", "part"), batch_id
        )

    def merge(
        self, df: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge `df` into the table; `combine` must keep the schema and return one row per key."""
        with cached(combine(df)) as changes:
            existing = self.read(before=batch_id, matching=changes.select(*self._keys))
            self.upsert(combine(existing.unionByName(changes)), batch_id)

    def _touched_by(self, df: DataFrame) -> Column:
        if self._dated:
            return log_date_filter(collect_log_dates(df))
        return col("part").isin(df.agg(collect_set(self._part)).first()[0])

    def _reduce(self, df: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*self._keys).orderBy(desc("_batch"))
        ranked = df.withColumn("_age", row_number().over(latest_first))
        return ranked.filter(col("_age") == 1).drop("_age")


class CarryoverState:
    """Recent rows persisted as state from one micro-batch to the next."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Workspace(spark, path)
        self._schema = schema

    def receive(self, batch_id: int) -> DataFrame:
        """Load the previous batch's state, or an empty DataFrame for the first batch."""
        if batch_id == 0:
            return create_local_dataframe(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(f"{self._folder.uri}/batch-{batch_id - 1}")

    def leave(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Save state for the next batch and return the stored rows."""
        stored = write_table(df, self._folder.claim(f"batch-{batch_id}"))
        self._folder.release(f"batch-{batch_id - 2}")
        return stored

    def leave_mark(self, marker: int, batch_id: int) -> None:
        """Save an integer marker, such as a timestamp, alongside this batch's state."""
        Folder(self._spark, f"{self._folder.uri}/batch-{batch_id}").publish_text(
            f"_mark{marker}", ""
        )

    def receive_mark(self, batch_id: int, initial: int) -> int:
        """Load the previous batch's marker, or return `initial` for the first batch."""
        if batch_id == 0:
            return initial
        file_names = Folder(
            self._spark, f"{self._folder.uri}/batch-{batch_id - 1}"
        ).names()
        (marker,) = (
            name.removeprefix("_mark")
            for name in file_names
            if name.startswith("_mark")
        )
        return int(marker)
