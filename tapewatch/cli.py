"""Generate, ship, decode and watch FIX order-flow logs."""

from __future__ import annotations

import inspect
import json
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tapewatch import jobs, schemas
from tapewatch.functions.text import LOG_FILE_GLOB
from tapewatch.incremental.order_status import OrderStatusTable
from tapewatch.incremental.positions import PositionTable
from tapewatch.incremental.sequence_gaps import SequenceGapTable
from tapewatch.operators.alerts import DEFAULT_ALERT_RULE, AlertRule
from tapewatch.operators.envelopes import envelope_to_json, parse_records
from tapewatch.operators.generate import (
    DEFAULT_SETTINGS,
    PRESET_SYMBOLS,
    build_session_runs,
)
from tapewatch.plans.catalog import queries
from tapewatch.session import build_session, listing_settings, temporary_settings
from tapewatch.sources.logs import scan_symbol_lines, watch_log_files
from tapewatch.sources.records import watch_records
from tapewatch.sources.storage import file_stream_reader, create_local_dataframe
from tapewatch.sources.tail import tail_log_files
from tapewatch.streaming import alerts, decoding, dedupe, monitors, shipping
from tapewatch.streaming.job import HEARTBEAT_MS, LiveJob
from tapewatch.streaming.maintain import maintain

LOG_SHIPPERS = {
    "json": shipping.ship_as_json,
    "shards": shipping.ship_to_shards,
    "raw": shipping.ship_raw,
    "table": shipping.ingest_lines,
}

STREAMING_JOBS = {
    "decode": decoding.decode_stream,
    "decode-and-alert": alerts.decode_and_alert,
    "alerts-on-arrival": alerts.alerts_on_arrival,
    "event-time-alerts": alerts.event_time_alerts,
    "wall-clock-alerts": alerts.wall_clock_alerts,
    "dedupe": dedupe.dedupe_records,
    "unanswered-orders": monitors.unanswered_orders,
    "session-activity": monitors.session_activity,
    "symbol-dashboard": monitors.symbol_dashboard,
    "order-status": partial(maintain, open_table=OrderStatusTable),
    "net-positions": partial(maintain, open_table=PositionTable),
    "missing-sequences": partial(maintain, open_table=SequenceGapTable),
}


def _rule(args: Namespace) -> AlertRule:
    return AlertRule(args.window_ms, args.threshold)


def _build_job_kwargs(function: Callable, args: Namespace) -> dict[str, object]:
    """The target and the rule, where they were given; it is an error if they cannot be used."""
    given = {"target": args.target, "rule": _rule(args)}
    given = {
        name: value
        for name, value in given.items()
        if value not in (None, DEFAULT_ALERT_RULE)
    }
    if unused := given.keys() - inspect.signature(function).parameters.keys():
        raise SystemExit(f"{args.name} takes no {' and no '.join(sorted(unused))}")
    return given


def _run_streaming_job(job: LiveJob, args: Namespace) -> None:
    wait = partial(job.wait, args.heartbeat_ms or None)
    with job, temporary_settings(job.spark, listing_settings(job.spark)):
        {"stopped": wait, "caught-up": job.catch_up, "finished": job.finish}[
            args.until
        ]()


def _read_log_stream(spark: SparkSession, args: Namespace, exact: bool) -> DataFrame:
    if args.growing:
        return tail_log_files(spark, args.logs, f"{args.target}/offsets", args.pattern)
    return watch_log_files(spark, args.logs, args.pattern, exact)


def generate(spark: SparkSession, args: Namespace) -> None:
    """Write synthetic session logs and print each run's closing report."""
    if args.runs:
        runs = spark.read.schema(schemas.SESSION_RUNS).parquet(args.runs)
    else:
        settings = {name: getattr(args, name) for name in DEFAULT_SETTINGS}
        runs = build_session_runs(
            spark, args.sessions, int(time.time() * 1000), **settings
        )
    if args.tickers:
        symbol_lines = scan_symbol_lines(spark, args.tickers)
    else:
        symbol_lines = create_local_dataframe(
            spark, list(enumerate(PRESET_SYMBOLS, 1)), schemas.SYMBOL_LINES
        )
    jobs.generate_logs(runs, symbol_lines, args.target, args.seed)
    spark.read.parquet(f"{args.target}/report").orderBy("run_id").show(truncate=False)


def export(spark: SparkSession, args: Namespace) -> None:
    """Write a Parquet table of orders as session logs."""
    tickets = spark.read.schema(schemas.ORDER_TICKETS).parquet(args.orders)
    jobs.export_orders(tickets, args.target, args.reject_rate)


def alert(spark: SparkSession, args: Namespace) -> None:
    """Ship, decode and alert on a folder of logs in one batch run."""
    raised = jobs.alerts_from_logs(
        spark, args.logs, args.target, _rule(args), args.pattern
    )
    print(f"{raised.count()} alerts in {args.target}/alerts")


def ship(spark: SparkSession, args: Namespace) -> None:
    """Deliver log lines continuously."""
    lines = _read_log_stream(spark, args, exact=args.form == "raw")
    _run_streaming_job(LOG_SHIPPERS[args.form](lines, args.target), args)


def route(spark: SparkSession, args: Namespace) -> None:
    """Deliver log lines continuously through a list of flows."""
    flows = [
        shipping.Flow(**flow)
        for flow in json.loads(Path(args.flows).read_text("utf-8"))
    ]
    _run_streaming_job(
        shipping.route_flows(
            _read_log_stream(spark, args, exact=True), flows, args.target
        ),
        args,
    )


def live(spark: SparkSession, args: Namespace) -> None:
    """Run a continuous job on delivered records or envelopes."""
    start = STREAMING_JOBS[args.name]
    takes_records = "records" in inspect.signature(start).parameters
    if args.records:
        stream = watch_records(spark, args.records, log_clock=args.clock == "log")
        stream = (
            stream
            if takes_records
            else parse_records(stream).filter("status != 'malformed'")
        )
    else:
        stream = (
            file_stream_reader(spark)
            .schema(schemas.DELIVERED_ENVELOPES)
            .parquet(args.envelopes)
        )
        stream = envelope_to_json(stream) if takes_records else stream
    _run_streaming_job(start(stream, **_build_job_kwargs(start, args)), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a data folder."""
    function = queries()[args.name]
    result = function(spark, args.data, **_build_job_kwargs(function, args))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _add_rule_args(command: ArgumentParser) -> None:
    command.add_argument("--window-ms", type=int, default=DEFAULT_ALERT_RULE.window_ms)
    command.add_argument("--threshold", type=int, default=DEFAULT_ALERT_RULE.threshold)


def _add_streaming_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--until",
        choices=["stopped", "caught-up", "finished"],
        default="stopped",
        help="caught-up can be resumed later; finished also settles whatever is still open",
    )
    command.add_argument(
        "--heartbeat-ms",
        type=int,
        default=HEARTBEAT_MS,
        help="silence after which the clock moves on to the time of day; 0 for old data",
    )


def _add_log_source_args(command: ArgumentParser, pattern: str) -> None:
    command.add_argument("--logs", required=True, help="folder to watch")
    command.add_argument("--pattern", default=pattern, help="file names to pick up")
    command.add_argument(
        "--growing", action="store_true", help="follow files as they grow"
    )
    _add_streaming_args(command)


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(prog="tapewatch", description=__doc__)
    parser.add_argument("--master", help="Spark master; by default the launcher's")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def add(run: Callable[[SparkSession, Namespace], None]) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.add_argument(
            "--target", required=run is not query, help="folder to write under"
        )
        command.set_defaults(run=run)
        return command

    command = add(generate)
    command.add_argument(
        "--runs", help="Parquet table of launch settings, replacing the next four"
    )
    command.add_argument("--sessions", type=int, default=1)
    for name, default in DEFAULT_SETTINGS.items():
        command.add_argument(f"--{name.replace('_', '-')}", type=int, default=default)
    command.add_argument(
        "--tickers", help="CSV file of tickers; by default four preset symbols"
    )
    command.add_argument("--seed", type=int, default=0)

    command = add(export)
    command.add_argument("--orders", required=True)
    command.add_argument("--reject-rate", type=int, default=0)

    command = add(alert)
    command.add_argument("--logs", required=True)
    command.add_argument("--pattern", default=LOG_FILE_GLOB)
    _add_rule_args(command)

    command = add(ship)
    command.add_argument("--form", choices=LOG_SHIPPERS, default="json")
    _add_log_source_args(command, LOG_FILE_GLOB)

    command = add(route)
    command.add_argument(
        "--flows", required=True, help="JSON file with a list of flows"
    )
    _add_log_source_args(command, "*")

    command = add(live)
    command.add_argument("name", choices=STREAMING_JOBS)
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--records", help="folder of JSON records, as `ship` writes it")
    source.add_argument(
        "--envelopes", help="folder of Parquet files with delivered envelopes"
    )
    command.add_argument(
        "--clock",
        choices=["log", "file"],
        default="log",
        help="when a record of --records counts as having arrived: as logged, or with its file",
    )
    _add_rule_args(command)
    _add_streaming_args(command)

    command = add(query)
    command.add_argument("name", choices=queries(), metavar="name", help="see `list`")
    command.add_argument("--data", required=True, help="folder of the stored tables")
    command.add_argument(
        "--output", help="new Parquet table for the result; else it is previewed"
    )
    _add_rule_args(command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in queries().items():
            print(f"{name:28}{inspect.getdoc(function).splitlines()[0]}")
    else:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
