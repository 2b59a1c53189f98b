"""Replay historical data through the streaming jobs.

A replay shows what a live job would have written, which is useful for testing changes. It always
writes to a scratch folder; to persist a job's output, start it from `tapewatch.streaming`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapewatch.functions.text import ARCHIVED_LOG_FILE_GLOB, LOG_FILE_GLOB
from tapewatch.incremental.order_status import OrderStatusTable
from tapewatch.incremental.positions import PositionTable
from tapewatch.incremental.sequence_gaps import SequenceGapTable
from tapewatch.operators.alerts import DEFAULT_ALERT_RULE, AlertRule
from tapewatch.operators.envelopes import parse_records, split_log_line
from tapewatch.schemas import ENVELOPE_FIELDS, SHORT_ENVELOPE_FIELDS
from tapewatch.session import (
    SHUFFLE_PARTITIONS,
    listing_settings,
    parallelism,
    temporary_settings,
)
from tapewatch.sources import tables
from tapewatch.sources.logs import watch_log_files
from tapewatch.sources.replay import replay_steps, restore_log_folders
from tapewatch.sources.storage import scratch_folder
from tapewatch.streaming import alerts, decoding, dedupe, monitors, shipping
from tapewatch.streaming.job import LiveJob
from tapewatch.streaming.maintain import maintain

_Feed = DataFrame | Iterable[DataFrame]


def _replay_envelopes(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    return replay_steps(tables.envelopes(spark, data_dir))


def _stream_log_files(
    spark: SparkSession,
    data_dir: str,
    pattern: str = LOG_FILE_GLOB,
    exact: bool = False,
) -> DataFrame:
    folder = restore_log_folders(tables.log_lines(spark, data_dir, pattern))
    return watch_log_files(spark, folder, pattern, exact)


def _run_to_completion(
    start: Callable[..., LiveJob], feed: _Feed, **options
) -> LiveJob:
    """Run a job to completion on a bounded stream or replay steps, with no trigger delay."""
    *earlier_streams, final_stream = [feed] if isinstance(feed, DataFrame) else feed
    spark = final_stream.sparkSession
    start = partial(start, target=scratch_folder(spark, "live"), flush_ms=0, **options)
    with temporary_settings(spark, _replay_settings(spark)):
        for stream in earlier_streams:
            with start(stream) as job:
                job.catch_up()
        return start(final_stream).finish()


def _run_and_read_output(
    start: Callable[..., LiveJob], feed: _Feed, output: str, **options
) -> DataFrame:
    """Run a job to completion and read the named output."""
    job = _run_to_completion(start, feed, **options)
    with temporary_settings(job.spark, _replay_settings(job.spark)):
        return job.read(output)


def _replay_settings(spark: SparkSession) -> dict[str, str]:
    return {**listing_settings(spark), SHUFFLE_PARTITIONS: str(parallelism(spark))}


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest log files as they arrive and append their lines to a table as envelopes."""
    envelopes = split_log_line(_stream_log_files(spark, data_dir)).select(
        *ENVELOPE_FIELDS
    )
    return _run_and_read_output(shipping.ingest_lines, envelopes, "lines")


def ship_logs_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship each log line as a JSON record and read the delivered records back."""
    records = _run_and_read_output(
        shipping.ship_as_json, _stream_log_files(spark, data_dir), "records"
    )
    return parse_records(records).select(*ENVELOPE_FIELDS)


def ship_logs_to_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship each log line as a JSON record to a random shard and read the shards back."""
    records = _run_and_read_output(
        shipping.ship_to_shards, _stream_log_files(spark, data_dir), "records"
    )
    delivered = parse_records(records).select(
        col("shard").cast("int"), *ENVELOPE_FIELDS
    )
    return delivered.toDF("shard", *SHORT_ENVELOPE_FIELDS)


def ship_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw lines of log files matching `ARCHIVED_LOG_FILE_GLOB`."""
    lines = _stream_log_files(spark, data_dir, ARCHIVED_LOG_FILE_GLOB, exact=True)
    return _run_and_read_output(shipping.ship_raw, lines, "archive")


def route_log_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all configured shipping flows and return the result per flow and log line."""
    flows = shipping.read_flows(tables.shipper_flows(spark, data_dir))
    lines = tables.as_stream(spark, data_dir, "fix_log_lines")
    return _run_and_read_output(
        shipping.route_flows, lines, "journal", flows=flows, journal_by=["line_id"]
    )


def deliver_flows_with_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route random-key flows to record streams and others to files; return delivery counts."""
    flows = [
        replace(flow, kind=shipping.RECORD_STREAM) if flow.random_key else flow
        for flow in shipping.read_flows(tables.shipper_flows(spark, data_dir))
    ]
    lines = tables.as_stream(spark, data_dir, "fix_log_lines")
    return shipping.build_receipts(
        _run_to_completion(shipping.route_flows, lines, flows=flows), flows
    )


def stream_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode incoming envelopes into a table that downstream jobs can read as a stream."""
    envelopes = tables.as_stream(spark, data_dir, "fix_envelopes")
    return _run_and_read_output(decoding.decode_stream, envelopes, "decoded")


def stream_decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode incoming JSON records, quarantining malformed ones."""
    records = tables.as_stream(spark, data_dir, "shipped_records")
    return _run_and_read_output(
        decoding.decode_records, records, "decoded", keep=["record_id"]
    )


def stream_decode_and_alert(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Run the streaming application: decode each message and alert by arrival time."""
    return _run_and_read_output(
        alerts.decode_and_alert, _replay_envelopes(spark, data_dir), "alerts", rule=rule
    )


def stream_event_time_alerts(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Alert by event time, diverting orders outside the ten-second lag tolerance."""
    return _run_and_read_output(
        alerts.event_time_alerts,
        _replay_envelopes(spark, data_dir),
        "alerts",
        rule=rule,
    )


def stream_alerts_on_arrival(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Decode incoming JSON records and evaluate each order immediately, by its arrival time."""
    records = replay_steps(tables.shipped_records(spark, data_dir))
    return _run_and_read_output(alerts.alerts_on_arrival, records, "alerts", rule=rule)


def stream_wall_clock_alerts(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Alert by processing time; replays run faster than real time, so most orders raise alerts."""
    return _run_and_read_output(
        alerts.wall_clock_alerts,
        _replay_envelopes(spark, data_dir),
        "alerts",
        rule=rule,
    )


def stream_dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered messages, retaining state for ten minutes."""
    return _run_and_read_output(
        dedupe.dedupe_records, _replay_envelopes(spark, data_dir), "passed"
    )


def stream_unanswered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when an order gets no fill or reject within five seconds."""
    return _run_and_read_output(
        monitors.unanswered_orders, _replay_envelopes(spark, data_dir), "timeouts"
    )


def stream_session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a summary whenever a session is inactive for more than thirty seconds."""
    return _run_and_read_output(
        monitors.session_activity, _replay_envelopes(spark, data_dir), "stretches"
    )


def stream_symbol_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by symbol over five-minute windows sliding every minute, including late data."""
    envelopes = tables.as_stream(spark, data_dir, "fix_envelopes")
    return _run_and_read_output(monitors.symbol_dashboard, envelopes, "windows")


def stream_missing_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track sequence number gaps awaiting a resend, closing them as messages arrive."""
    envelopes = tables.as_stream(spark, data_dir, "fix_envelopes")
    return _run_and_read_output(
        maintain, envelopes, "table", open_table=SequenceGapTable
    )


def stream_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain net positions from incoming JSON records, applying each execution exactly once."""
    records = tables.as_stream(spark, data_dir, "shipped_records")
    envelopes = parse_records(records).select("record_id", *ENVELOPE_FIELDS)
    return _run_and_read_output(maintain, envelopes, "table", open_table=PositionTable)


def upsert_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day order's current status, handling late, duplicate and out-of-order batches."""
    return _run_and_read_output(
        maintain,
        _replay_envelopes(spark, data_dir),
        "table",
        open_table=OrderStatusTable,
    )
