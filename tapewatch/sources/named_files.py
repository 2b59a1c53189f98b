"""Write text files with explicit file names and line ordering.

Spark's built-in writers generate their own file names, but the shippers find logs by name. Here
Spark partitions and sorts the lines, and each task streams its partition to the named files. A
file too large for one task is split into parts that are sorted and rendered in parallel, and only
the resulting bytes are concatenated.
"""

from __future__ import annotations

import logging
import posixpath
import shutil
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, substring_index, xxhash64

from tapewatch.functions.numbers import zero_pad
from tapewatch.operators.ordered import slice_skewed_keys
from tapewatch.session import parallelism
from tapewatch.sources.storage import (
    Folder,
    materialize,
    scratch_folder,
    scratch_scope,
    write_table,
)

log = logging.getLogger(__name__)

_SIZE_COLUMNS = ("lines", "characters", "bytes")
_MANIFEST_SCHEMA = "file_name string, lines bigint, characters bigint, bytes bigint"

# Parts are named `<file name>|<number>`. File names never contain a pipe character.
_PART_SEPARATOR = "|"
_COPY_BUFFER_BYTES = 8 * 1024 * 1024


def write_named_files(
    df: DataFrame,
    target: str,
    order_by: Sequence[str],
    render: Callable[[DataFrame], DataFrame] = lambda df: df,
    line_sep: str = "\n",
) -> DataFrame:
    """Write each row's `log_line` to `<target>/logs/<file_name>`, sorted by `order_by`.

    `df` should be cheap to evaluate repeatedly, and its file names must come from `safe_file_name`.
    Use `render` to build the lines after the shuffle, so that only narrow rows are shuffled.

    Files with the same name are overwritten, and `<target>/manifest` lists this run's files. Files
    are never deleted: those written only by earlier runs are listed in `<target>/outdated`.

    Returns the manifest.
    """
    spark = df.sparkSession
    log_dir = Folder(spark, f"{target}/logs")
    log_dir.create()
    with scratch_scope(spark):
        previous_files = _read_previous_file_names(spark, Folder(spark, target))
        parts_dir = Folder(spark, scratch_folder(spark, "parts"))
        locations = log_dir.arrow_location, parts_dir.arrow_location
        sliced_df = slice_skewed_keys(df, ["file_name"], order_by)
        part_suffix = [] if sliced_df is None else [zero_pad(col("_slice"), 9)]
        # Log names share a prefix, so sorting by their hash first makes most comparisons cheap.
        sorted_df = (
            (sliced_df or df)
            .withColumn("_piece", concat_ws(_PART_SEPARATOR, "file_name", *part_suffix))
            .repartition(parallelism(spark), "_piece")
            .withColumn("_hash", xxhash64("_piece"))
            .sortWithinPartitions("_hash", "_piece", *order_by)
        )
        content = concat("log_line", lit(line_sep)).alias("content")
        lines = render(sorted_df).select("_piece", content)
        stats_df = lines.mapInArrow(
            partial(_write_files_and_parts, *locations), _MANIFEST_SCHEMA
        )
        if sliced_df is not None:
            file_name = substring_index("file_name", _PART_SEPARATOR, 1)
            partitioned_df = stats_df.repartition(parallelism(spark), file_name)
            parts_df = partitioned_df.sortWithinPartitions(file_name, "file_name")
            stats_df = parts_df.mapInArrow(
                partial(_concat_parts, *locations), _MANIFEST_SCHEMA
            )
        manifest = write_table(stats_df, f"{target}/manifest")
        if previous_files is not None:
            outdated_files = previous_files.join(manifest, "file_name", "anti")
            if count := write_table(outdated_files, f"{target}/outdated").count():
                log.warning(
                    "%d files of earlier runs are listed in %s/outdated", count, target
                )
    return manifest


def _read_previous_file_names(spark: SparkSession, target: Folder) -> DataFrame | None:
    """Snapshot the file names recorded by earlier runs on `target`; return None on a first run."""
    tables = [name for name in ("manifest", "outdated") if target.contains(name)]
    if not tables:
        return None
    reader = spark.read.schema("file_name string")
    return materialize(
        reader.parquet(*(f"{target.uri}/{name}" for name in tables)).distinct()
    )


def _group_consecutive_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    """Yield (name, lines) for each run of consecutive lines in the same file or part."""
    for batch in batches:
        runs = pc.run_end_encode(batch["_piece"])
        run_ends = runs.run_ends.to_pylist()
        for name, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
            yield name, batch["content"][start:end]


def _concat_line_bytes(lines: pa.Array) -> pa.Buffer:
    """Concatenate the lines into a single UTF-8 buffer."""
    list_array = pa.ListArray.from_arrays([0, len(lines)], lines)
    return pc.binary_join(list_array, pa.scalar("", lines.type))[0].as_buffer()


@contextmanager
def _atomic_write(fs: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and then move it to `path`, so task retries are safe."""
    temp_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
    fs.create_dir(posixpath.dirname(path))
    with fs.open_output_stream(temp_path) as stream:
        yield stream
    fs.move(temp_path, path)


def _write_files_and_parts(
    files: str, parts: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    destinations = FileSystem.from_uri(files), FileSystem.from_uri(parts)
    manifest_entries = []
    for name, runs in groupby(_group_consecutive_lines(batches), key=itemgetter(0)):
        fs, output_dir = destinations[_PART_SEPARATOR in name]
        entry = {"file_name": name, **dict.fromkeys(_SIZE_COLUMNS, 0)}
        with _atomic_write(fs, f"{output_dir}/{name}") as stream:
            for _, lines in runs:
                entry["lines"] += len(lines)
                entry["characters"] += pc.sum(pc.utf8_length(lines)).as_py()
                entry["bytes"] += stream.write(_concat_line_bytes(lines))
        manifest_entries.append(entry)
    if manifest_entries:
        yield pa.RecordBatch.from_pylist(manifest_entries)


def _concat_parts(
    files: str, parts: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (fs, log_dir), (parts_fs, parts_dir) = FileSystem.from_uri(
        files
    ), FileSystem.from_uri(parts)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    manifest_entries = []
    for name, group in groupby(
        entries, lambda entry: entry["file_name"].split(_PART_SEPARATOR)[0]
    ):
        file_parts = list(group)
        if file_parts[0]["file_name"] != name:
            with _atomic_write(fs, f"{log_dir}/{name}") as stream:
                for part in file_parts:
                    with parts_fs.open_input_file(
                        f"{parts_dir}/{part['file_name']}"
                    ) as part_file:
                        shutil.copyfileobj(part_file, stream, _COPY_BUFFER_BYTES)
        sizes = {
            column: sum(part[column] for part in file_parts) for column in _SIZE_COLUMNS
        }
        manifest_entries.append({"file_name": name, **sizes})
    if manifest_entries:
        yield pa.RecordBatch.from_pylist(manifest_entries)
