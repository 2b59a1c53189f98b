"""A streaming source that tails log files still being appended to.

Spark's file source reads each file only once. This source tracks per-file byte offsets in a table
with one version per micro-batch; the query checkpoint stores only the version ID. Bytes appended
since the last batch are split into ranges for the executors. A line belongs to the range that
contains its line feed, so ranges need not align with line boundaries, and a partially written line
is not emitted until it is complete.
"""

from __future__ import annotations

import posixpath
import random
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fnmatch import fnmatchcase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tapewatch.functions.text import LOG_FILE_GLOB
from tapewatch.session import parallelism
from tapewatch.sources.storage import Folder

BYTES_PER_TASK = 32 * 1024 * 1024

_LOOK_BACK_BYTES = 64 * 1024
_FINGERPRINT_BYTES = 4 * 1024


class _FileOffset(NamedTuple):
    """A file's read progress as of one batch, which covers the bytes from `first` up to `end`."""

    first: int = 0
    end: int = 0
    fingerprint: int = 0
    modified_ns: int = 0


@dataclass
class _ByteRangePartition(InputPartition):
    """The byte ranges read by one task, as (relative path, start offset, end offset)."""

    ranges: list[tuple[str, int, int]]


def _find_line_start(file: pa.NativeFile, position: int) -> int:
    """Return the start offset of the line containing byte `position`."""
    while position > 0:
        chunk_start = max(position - _LOOK_BACK_BYTES, 0)
        newline_index = file.read_at(position - chunk_start, chunk_start).rfind(b"\n")
        if newline_index >= 0:
            return chunk_start + newline_index + 1
        position = chunk_start
    return 0


class _TailReader(DataSourceStreamReader):
    def __init__(
        self, logs: str, offsets: str, pattern: str, task_bytes: int, batch_bytes: int
    ):
        self.location = logs
        self.offsets = offsets
        self.pattern = pattern.replace("[", "[[]")
        self.task_bytes = task_bytes
        self.batch_bytes = batch_bytes
        self._newest: str | None = None
        self._written: list[str] = []

    def initialOffset(self) -> dict[str, str]:
        return {"version": ""}

    def latestOffset(self) -> dict[str, str]:
        """Return a new version ID if there may be new data; `partitions` computes its offsets."""
        if self._newest is not None and not any(
            self._changed(self._load(self._newest))
        ):
            return {"version": self._newest}
        return {"version": uuid.uuid4().hex}

    def partitions(
        self, start: dict[str, str], end: dict[str, str]
    ) -> list[_ByteRangePartition]:
        self._newest = end["version"]
        fs, offsets_dir = FileSystem.from_uri(self.offsets)
        if not fs.get_file_info(f"{offsets_dir}/{self._newest}.parquet").is_file:
            self._store(self._newest, self._advance(self._load(start["version"])))

        partitions = [_ByteRangePartition([])]
        remaining_bytes = self.task_bytes
        for path, (position, stop, *_) in (
            self._load(self._newest).items() if start != end else ()
        ):
            while position < stop:
                if remaining_bytes == 0:
                    partitions.append(_ByteRangePartition([]))
                    remaining_bytes = self.task_bytes
                range_size = min(stop - position, remaining_bytes)
                partitions[-1].ranges.append((path, position, position + range_size))
                position = position + range_size
                remaining_bytes = remaining_bytes - range_size
        return partitions

    def commit(self, end: dict[str, str]) -> None:
        """Delete the offset versions that this reader wrote before `end`."""
        fs, offsets_dir = FileSystem.from_uri(self.offsets)
        while end["version"] in self._written[1:]:
            fs.delete_file(f"{offsets_dir}/{self._written.pop(0)}.parquet")

    def _changed(
        self, file_offsets: dict[str, _FileOffset]
    ) -> Iterator[tuple[str, FileInfo]]:
        """Yield files whose size or mtime differs from `file_offsets`. Lists directories lazily."""
        fs, root = FileSystem.from_uri(self.location)
        pending_dirs = [root]
        while pending_dirs:
            entries = fs.get_file_info(
                FileSelector(pending_dirs.pop(), allow_not_found=True)
            )
            # Randomize the order so that a backlog in one path cannot starve the others.
            for entry in random.sample(entries, len(entries)):
                if entry.base_name.startswith((".", "_")):
                    continue
                if not entry.is_file:
                    pending_dirs.append(entry.path)
                elif fnmatchcase(entry.base_name, self.pattern):
                    path = posixpath.relpath(entry.path, root)
                    prev = file_offsets.get(path, _FileOffset())
                    if (entry.size, entry.mtime_ns) != (prev.end, prev.modified_ns):
                        yield path, entry

    def _advance(self, file_offsets: dict[str, _FileOffset]) -> dict[str, _FileOffset]:
        """Return offsets advanced by up to `batch_bytes`, deferring the rest to later batches."""
        fs, _ = FileSystem.from_uri(self.location)
        next_offsets = {
            path: prev._replace(first=prev.end) for path, prev in file_offsets.items()
        }
        remaining_bytes = self.batch_bytes
        for path, entry in self._changed(file_offsets):
            prev = file_offsets.get(path, _FileOffset())
            with fs.open_input_file(entry.path) as file:
                head = file.read(_FINGERPRINT_BYTES)
            same_file = (
                entry.size >= prev.end
                and zlib.crc32(head[: prev.end]) == prev.fingerprint
            )
            start = prev.end if same_file else 0
            end = min(entry.size, start + remaining_bytes)
            next_offsets[path] = _FileOffset(
                start, end, zlib.crc32(head[:end]), entry.mtime_ns
            )
            remaining_bytes -= end - start
            if remaining_bytes == 0:
                break
        return next_offsets

    def _load(self, version: str) -> dict[str, _FileOffset]:
        if not version:
            return {}
        fs, offsets_dir = FileSystem.from_uri(self.offsets)
        table = pq.ParquetFile(f"{offsets_dir}/{version}.parquet", filesystem=fs).read()
        return {row.pop("path"): _FileOffset(**row) for row in table.to_pylist()}

    def _store(self, version: str, file_offsets: dict[str, _FileOffset]) -> None:
        fs, offsets_dir = FileSystem.from_uri(self.offsets)
        rows = [
            {"path": path, **offset._asdict()} for path, offset in file_offsets.items()
        ]
        fs.create_dir(offsets_dir)
        pq.write_table(
            pa.Table.from_pylist(rows), f"{offsets_dir}/.{version}", filesystem=fs
        )
        fs.move(f"{offsets_dir}/.{version}", f"{offsets_dir}/{version}.parquet")
        self._written.append(version)

    def read(self, partition: _ByteRangePartition) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(self.location)
        for path, start, end in partition.ranges:
            with fs.open_input_file(f"{root}/{path}") as file:
                start = _find_line_start(file, start)
                *lines, _partial_line = file.read_at(end - start, start).split(b"\n")
            if lines:
                line_sizes = np.array([len(line) + 1 for line in lines], np.int64)
                host, file_name = posixpath.split(path)
                yield pa.record_batch(
                    {
                        "host": pa.repeat(host, len(lines)),
                        "file_name": pa.repeat(file_name, len(lines)),
                        "byte_offset": start + line_sizes.cumsum() - line_sizes,
                        "log_line": [line.decode(errors="replace") for line in lines],
                    }
                )


class _TailSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "tapewatch_tail"

    def schema(self) -> str:
        return "host string, file_name string, byte_offset bigint, log_line string"

    def streamReader(self, schema) -> _TailReader:
        path_options = (self.options[name] for name in ("logs", "offsets", "pattern"))
        byte_limits = (int(self.options[name]) for name in ("taskBytes", "batchBytes"))
        return _TailReader(*path_options, *byte_limits)


def tail_log_files(
    spark: SparkSession,
    log_dir: str,
    offsets: str,
    pattern: str = LOG_FILE_GLOB,
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Stream `host`, `file_name`, `byte_offset` and `log_line` from `<log_dir>/<host>/<file>`.

    The `offsets` directory stores each file's read offset; retain it as long as the checkpoint.
    Each batch reads at most `bytes_per_task` per task. A file that shrinks, or whose first bytes
    change, is treated as replaced and reread from the start. Hidden files are skipped, as in
    Spark's built-in sources.
    """
    spark.dataSource.register(_TailSource)
    return spark.readStream.format(_TailSource.name()).load(
        logs=Folder(spark, log_dir).arrow_location,
        offsets=Folder(spark, offsets).arrow_location,
        pattern=pattern,
        taskBytes=bytes_per_task,
        batchBytes=bytes_per_task * parallelism(spark),
    )
