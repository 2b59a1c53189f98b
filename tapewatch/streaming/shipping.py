"""Streaming jobs that ship log lines to their sinks.

`lines` is any stream with `file_name` and `log_line`: use `watch_log_files` for files that arrive
complete, or `tail_log_files` for files still being appended to. None of these jobs shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    from_json,
    length,
    lit,
    map_values,
    octet_length,
    uuid,
)

from tapewatch.functions.numbers import zero_if_null
from tapewatch.functions.records import to_json_record
from tapewatch.functions.text import split_fields, sha256_digest, matches_glob
from tapewatch.operators.envelopes import envelope_to_json, split_log_line
from tapewatch.operators.rows import alias_columns, union_all
from tapewatch.schemas import ENVELOPE_FIELDS, SHORT_ENVELOPE_FIELDS
from tapewatch.sources.logs import scan_raw_lines
from tapewatch.sources.records import SHARDS, with_random_shard
from tapewatch.sources.storage import (
    Folder,
    read_files,
    create_local_dataframe,
    write_files,
)
from tapewatch.streaming.job import FLUSH_MS, LiveJob

# Sink types and their default formats, which a flow can override.
RECORD_STREAM = "record_stream"
FILE_DELIVERY = "file_delivery"
_DEFAULT_FORMATS = {RECORD_STREAM: "parquet", FILE_DELIVERY: "text"}

_RECEIPTS_SCHEMA = (
    "flow_id bigint, sink_name string, kind string, records bigint, keyed_records bigint, "
    "different_lines bigint, line_bytes bigint"
)


def _lines_to_json_records(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    return envelope_to_json(split_log_line(lines), field_names).select("payload")


def ingest_lines(lines: DataFrame, target: str, flush_ms: int = FLUSH_MS) -> LiveJob:
    """Append the stream, with all its columns, to the `lines` table."""
    job = LiveJob(lines.sparkSession, target, flush_ms)
    job.append("lines", lines)
    return job


def ship_as_json(lines: DataFrame, target: str, flush_ms: int = FLUSH_MS) -> LiveJob:
    """Write every line to `records` as a JSON object with the three `fixlog_` fields."""
    job = LiveJob(lines.sparkSession, target, flush_ms)
    job.append("records", _lines_to_json_records(lines, ENVELOPE_FIELDS), "text")
    return job


def ship_to_shards(
    lines: DataFrame, target: str, shards: int = SHARDS, flush_ms: int = FLUSH_MS
) -> LiveJob:
    """Write every line as JSON with short field names to a random `records/shard=<n>` partition."""
    job = LiveJob(lines.sparkSession, target, flush_ms)
    records = with_random_shard(
        _lines_to_json_records(lines, SHORT_ENVELOPE_FIELDS), shards
    )
    job.append("records", records, "text", partition_by=["shard"])
    return job


def ship_raw(lines: DataFrame, target: str, flush_ms: int = FLUSH_MS) -> LiveJob:
    """Write every line to `archive` as unmodified text."""
    job = LiveJob(lines.sparkSession, target, flush_ms)
    job.append("archive", lines.select("log_line"), "text")
    job.offer("archive", partial(scan_raw_lines, job.spark, job.path("archive")))
    return job


@dataclass(frozen=True)
class Flow:
    """Routing configuration that maps a file pattern to a sink and an output format.

    With `field_names` and a `field_delimiter`, each line is split into those fields and sent as a
    JSON object; otherwise it is sent unchanged.

    A sink whose `kind` is `file_delivery` gets one payload per line, spread over shard partitions
    if `random_key` is set. A `record_stream` gets each payload as a `value` with a random `key`,
    in any Spark `format` with its `options`: Parquet by default, or `kafka` for a message bus.
    """

    flow_id: int
    file_pattern: str
    sink_name: str
    random_key: bool = False
    max_buffer_ms: int | None = None
    field_names: Sequence[str] | None = None
    field_delimiter: str | None = None
    kind: str = FILE_DELIVERY
    format: str | None = None
    options: Mapping[str, str] | None = None

    def __post_init__(self) -> None:
        if self.kind not in _DEFAULT_FORMATS:
            raise ValueError(f"flow {self.flow_id} has the unknown kind {self.kind!r}")

    @property
    def converts(self) -> bool:
        """Whether lines are converted to JSON."""
        return bool(self.field_names and self.field_delimiter)

    @property
    def output(self) -> str:
        """The flow's subdirectory within its sink, which isolates flows that share a sink."""
        return f"sink={quote(self.sink_name, safe='')}/flow-{self.flow_id}"

    def pieces(self) -> list[Column]:
        """Return the fields split from `log_line`, or the whole line if it is not converted."""
        line = col("log_line")
        return (
            split_fields(line, len(self.field_names), self.field_delimiter)
            if self.converts
            else [line]
        )

    def payload(self) -> Column:
        """Return the output payload for `log_line`: a JSON object or the raw line."""
        if not self.converts:
            return col("log_line")
        return to_json_record(self.pieces(), [name or "" for name in self.field_names])

    def records(self, lines: DataFrame) -> DataFrame:
        """Convert log lines to the records written to the sink."""
        if self.kind == RECORD_STREAM:
            return lines.select(*alias_columns(key=uuid(), value=self.payload()))
        records = lines.select(self.payload().alias("payload"))
        return with_random_shard(records) if self.random_key else records

    def layout(self) -> dict[str, object]:
        """Return the storage layout as keyword arguments for the library's readers and writers."""
        return {
            "file_format": self.format or _DEFAULT_FORMATS[self.kind],
            "partition_by": (
                ["shard"] if self.random_key and self.kind == FILE_DELIVERY else []
            ),
            "options": self.options,
        }


def read_flows(config_df: DataFrame, max_flows: int = 1_000) -> list[Flow]:
    """Load flows from a table whose column names match the fields of `Flow`.

    Each flow runs as a separate streaming query, so exceeding `max_flows` raises `ValueError`.
    """
    rows = config_df.take(max_flows + 1)
    if len(rows) > max_flows:
        raise ValueError(f"one job can run at most {max_flows} flows")
    return [Flow(**row.asDict()) for row in rows]


def route_flows(
    lines: DataFrame,
    flows: Sequence[Flow],
    target: str,
    journal_by: Sequence[str] = (),
    flush_ms: int = FLUSH_MS,
) -> LiveJob:
    """Run each flow as a separate query. A file is routed to every flow whose pattern it matches.

    A flow flushes within its `max_buffer_ms` or `flush_ms`, whichever is smaller. Delivered text
    carries no reference to its source line. To track lineage for flows that write files, pass the
    columns that identify a line in `journal_by`: each batch is then written to a `batch=<n>`
    directory and afterwards recorded in the `journal` output.
    """
    if len({flow.flow_id for flow in flows}) < len(flows):
        raise ValueError("every flow needs an id of its own")
    job = LiveJob(lines.sparkSession, target, flush_ms)
    if journal_by:
        Folder(job.spark, job.path("journal")).create()
        journal_schema = _build_journal_entries(
            lines, Flow(0, "*", ""), journal_by
        ).schema
        job.offer(
            "journal",
            partial(read_files, job.spark, job.path("journal"), journal_schema),
        )
    for flow in flows:
        matched_lines = lines.filter(matches_glob(col("file_name"), flow.file_pattern))
        if journal_by:
            _deliver_with_journal(job, matched_lines, flow, journal_by)
        else:
            records = flow.records(matched_lines)
            job.append(
                flow.output,
                records,
                flush_within_ms=flow.max_buffer_ms,
                **flow.layout(),
            )
    return job


def build_receipts(job: LiveJob, flows: Sequence[Flow]) -> DataFrame:
    """Return one row of delivery metrics per `route_flows` flow, from its sink's current files.

    For JSON payloads, the line is rebuilt by joining the non-null values with the flow's delimiter.
    """
    receipts = [_build_flow_receipt(job, flow) for flow in flows]
    return union_all(
        [create_local_dataframe(job.spark, [], _RECEIPTS_SCHEMA), *receipts]
    )


def _build_journal_entries(
    lines: DataFrame, flow: Flow, key_cols: Sequence[str]
) -> DataFrame:
    return lines.select(
        lit(flow.flow_id).cast("bigint").alias("flow_id"),
        *key_cols,
        lit(flow.sink_name).alias("sink_name"),
        array(*flow.pieces()).cast("array<string>").alias("pieces"),
    )


def _deliver_with_journal(
    job: LiveJob, lines: DataFrame, flow: Flow, key_cols: Sequence[str]
) -> None:
    sink_dir = job.path(flow.output)
    journal_dir = job.path(f"journal/flow={flow.flow_id}")
    Folder(job.spark, sink_dir).create()

    def write_batch(df: DataFrame, batch_id: int) -> None:
        write_files(flow.records(df), f"{sink_dir}/batch={batch_id}", **flow.layout())
        write_files(
            _build_journal_entries(df, flow, key_cols),
            f"{journal_dir}/batch={batch_id}",
        )

    read_fn = partial(
        read_files, job.spark, sink_dir, flow.records(lines).schema, **flow.layout()
    )
    job.for_each_batch(flow.output, lines, write_batch, read_fn, flow.max_buffer_ms)


def _build_flow_receipt(job: LiveJob, flow: Flow) -> DataFrame:
    if flow.layout()["file_format"] == "text":
        sink_df = scan_raw_lines(job.spark, job.path(flow.output)).toDF("payload")
    else:
        sink_df = job.read(flow.output).withColumnRenamed("value", "payload")
    line = col("payload")
    if flow.converts:
        values = map_values(from_json("payload", "map<string, string>"))
        line = array_join(values, flow.field_delimiter)
    has_key = length("key") > 0 if flow.kind == RECORD_STREAM else lit(False)
    return sink_df.select(*alias_columns(line=line, keyed=has_key)).select(
        *map(lit, (flow.flow_id, flow.sink_name, flow.kind)),
        count("*"),
        count_if("keyed"),
        count_distinct(sha256_digest(col("line"))),
        zero_if_null(F.sum(octet_length("line"))),
    )
