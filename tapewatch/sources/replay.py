"""Replay historical rows, unchanged, through the jobs that normally consume them live."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, spark_partition_id

from tapewatch.functions.numbers import integer_divide
from tapewatch.functions.text import safe_file_name
from tapewatch.operators.rows import estimate_task_count
from tapewatch.session import parallelism
from tapewatch.sources.named_files import write_named_files
from tapewatch.sources.storage import Folder, scratch_folder

ARRIVAL_ORDER = ("arrived_at", "record_id")


def replay_steps(
    df: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER, min_steps: int = 2
) -> Iterator[DataFrame]:
    """Split `df` into one or more streaming DataFrames covering consecutive ranges of `order_by`.

    Run the job on each in turn with the same target, letting it catch up each time. Each step is
    one micro-batch of at most one file per task, so more history means more steps, not larger ones.
    A step is a partition directory read by name, so this works on any file system.
    """
    spark = df.sparkSession
    staging_dir = Folder(spark, f"{scratch_folder(spark, 'replay')}/rows")
    num_tasks = estimate_task_count(df)
    tasks_per_step = min(num_tasks, parallelism(spark))
    ranged_df = df.repartitionByRange(
        max(num_tasks, min_steps * tasks_per_step), *order_by
    )
    steps_df = ranged_df.withColumn(
        "step", integer_divide(spark_partition_id(), tasks_per_step)
    )
    steps_df.write.partitionBy("step").parquet(staging_dir.uri)

    steps = [
        int(name.split("=")[1])
        for name in staging_dir.names()
        if name.startswith("step=")
    ]
    for step in sorted(steps) or [0]:
        # The braces make the path a glob; otherwise a resumed job would require its original path.
        yield spark.readStream.schema(df.schema).parquet(
            f"{staging_dir.uri}/{{step={step}}}"
        )


def restore_log_folders(lines: DataFrame) -> str:
    """Rebuild log files from stored lines, one directory per host, and return the root path."""
    spark = lines.sparkSession
    target = Folder(spark, scratch_folder(spark, "log-folders"))
    host_dir = safe_file_name(concat(lit("host-"), "host"))
    # HDFS forbids colons in file names.
    name = safe_file_name(col("file_name"), keep="@:" if target.is_mounted else "@")
    df = lines.select(
        concat_ws("/", host_dir, name).alias("file_name"), "line_no", "log_line"
    )
    write_named_files(df, target.uri, ["line_no"])
    return f"{target.uri}/logs"
