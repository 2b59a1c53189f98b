"""Utilities for directories and tables on storage shared by all executors."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StructType

from tapewatch.session import parallelism

_SPLIT_BYTES = 128 * 1024 * 1024

# Overwrite all partitions and write a _SUCCESS marker, regardless of the session defaults.
_FULL_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """A directory on any Hadoop file system that the session is configured for."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(location)
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(path)
        self.uri: str = self._path.toString()

    @property
    def is_mounted(self) -> bool:
        """Whether the directory is on a local or locally mounted file system."""
        return self.uri.startswith("file:")

    @property
    def arrow_location(self) -> str:
        """The location in the format that `pyarrow.fs.FileSystem.from_uri` expects."""
        if self.is_mounted:
            return self.uri.removeprefix("file:")
        return quote(re.sub(r"^s3[an]:", "s3:", self.uri), safe=":/@")

    def _child(self, name: str):
        return self._new_path(f"{self.uri}/{name}")

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def create_temporary_child(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its URI."""
        child = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(child)
        self._fs.deleteOnExit(child)
        return child.toString()

    def contains(self, name: str) -> bool:
        """Return whether a file or directory exists at this relative path."""
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the names of direct children, or an empty list if the directory is missing."""
        if not self._fs.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, so readers never see a partial write."""
        temp_path = self._child(f".{name}.draft")
        stream = self._fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._child(name)):
            raise OSError(f"could not publish {name} in {self.uri}")


class Workspace(Folder):
    """A working directory that only cleans up the subdirectories it owns."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._made_here: set[str] = set()

    def claim(self, name: str) -> str:
        """Return the URI of a subdirectory to write, taking ownership if it does not exist yet."""
        if not self.contains(name):
            self._made_here.add(name)
        return f"{self.uri}/{name}"

    def release(self, name: str) -> None:
        """Delete a subdirectory if this instance owns it; otherwise do nothing."""
        if name in self._made_here:
            self._made_here.remove(name)
            self._fs.delete(self._child(name), True)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tapewatch-"))
    return checkpoint_dir or sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the cluster's `spark.checkpoint.dir`, kept until the application ends."""
    parent = _scratch_scope.get() or _shared_folder(spark)
    return Folder(spark, parent).create_temporary_child(f"tapewatch-{purpose}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in a `with` block when the block exits.

    Intended for long-lived sessions. DataFrames built in the block may read from those
    directories, so run their actions inside it.
    """
    workspace = Workspace(spark, _shared_folder(spark))
    name = f"tapewatch-{uuid.uuid4().hex}"
    token = _scratch_scope.set(workspace.claim(name))
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        workspace.release(name)


def output_folder(spark: SparkSession, target: str | None) -> str:
    """Return `target` if set, or a scratch directory for callers that only need the result."""
    return target or scratch_folder(spark, "output")


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that limits each micro-batch to about one split per task."""
    return spark.readStream.option(
        "maxBytesPerTrigger", _SPLIT_BYTES * parallelism(spark)
    )


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a directory with exactly this schema, even if it has no partitions yet."""
    data_schema = StructType(
        [field for field in schema if field.name not in partition_by]
    )
    df = (
        spark.read.format(file_format)
        .schema(data_schema)
        .options(**options or {})
        .load(path)
    )
    missing_cols = {name: lit(None) for name in partition_by if name not in df.columns}
    return df.withColumns(missing_cols).select(
        [col(f.name).cast(f.dataType) for f in schema]
    )


def write_files(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Overwrite `path` with `rows`, raising `FileExistsError` if it contains unrelated files."""
    output_dir = Folder(rows.sparkSession, path)
    known_prefixes = ("part-", "_", ".", *(f"{name}=" for name in partition_by))
    if unknown := [
        name for name in output_dir.names() if not name.startswith(known_prefixes)
    ]:
        raise FileExistsError(
            f"{output_dir.uri} holds {unknown[0]}, which is not from an earlier run"
        )
    writer = (
        rows.write.format(file_format)
        .mode("overwrite")
        .options(**_FULL_OVERWRITE_OPTIONS)
    )
    writer.options(**options or {}).partitionBy(*partition_by).save(path)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and return the stored table."""
    write_files(rows, path, partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_with_quarantine(rows: DataFrame, path: str, is_invalid: Column) -> DataFrame:
    """Write the tables `outcome=clean` and `outcome=quarantine` under `path` in one pass.

    Returns the stored rows of both, told apart by an `outcome` column.
    """
    outcome = when(is_invalid, "quarantine").otherwise("clean")
    return write_table(rows.withColumn("outcome", outcome), path, ["outcome"])


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute `rows` once and write them to shared storage, so they survive executor loss."""
    return write_table(
        rows, f"{scratch_folder(rows.sparkSession, 'step')}/rows", partition_by
    )


class IterationCheckpointer:
    """Checkpoints each result of an iterative computation, retaining only the latest."""

    def __init__(self, spark: SparkSession):
        self._workspace = Workspace(spark, scratch_folder(spark, "loop"))
        self._count = 0

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` and delete the previous checkpoint, invalidating its DataFrame."""
        self._count += 1
        checkpoint_df = write_table(rows, self._workspace.claim(str(self._count)))
        self._workspace.release(str(self._count - 1))
        return checkpoint_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Build a small, possibly empty DataFrame from literals that the optimizer can inspect."""
    row_type = StructType.fromDDL(schema)
    structs = [struct(*map(lit, row)).cast(row_type) for row in rows]
    df = spark.range(0, 1, 1, 1).select(
        inline(array(*structs).cast(ArrayType(row_type)))
    )
    return df.limit(len(rows))
