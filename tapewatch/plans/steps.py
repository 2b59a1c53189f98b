"""Standalone queries for inspecting each step of the orders-to-alerts pipeline."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tapewatch.functions import fix
from tapewatch.functions.text import ARCHIVED_LOG_FILE_GLOB, LOG_FILE_GLOB
from tapewatch.operators import (
    alerts,
    decode,
    encode,
    envelopes,
    generate,
    sessions,
    symbols,
)
from tapewatch.plans.exports import REJECT_RATE
from tapewatch.schemas import ENVELOPE_FIELDS
from tapewatch.sources import logs, records, tables
from tapewatch.sources.replay import restore_log_folders
from tapewatch.sources.storage import materialize, output_folder

# From orders to log lines


def scan_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tickers that the generator samples from, including duplicates."""
    return symbols.listed_tickers(tables.symbol_lines(spark, data_dir)).select(
        "line_no", "symbol"
    )


def symbol_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries in the ticker list."""
    return symbols.symbol_count(scan_symbols(spark, data_dir))


def synthetic_orders(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate synthetic orders for each run with valid settings, without writing logs."""
    tickers = scan_symbols(spark, data_dir)
    ticker_count = tickers.count()
    runs = generate.validate_runs(tables.session_runs(spark, data_dir), ticker_count)
    return generate.generate_synthetic_orders(
        runs.filter(isnull("reason")), tickers, ticker_count, seed
    )


def _load_valid_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode.filter_valid_tickets(tables.order_tickets(spark, data_dir))


def session_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequence numbers to each session's valid tickets, starting at 1."""
    sequenced = encode.add_session_sequence(_load_valid_tickets(spark, data_dir))
    return sequenced.select("order_id", "pid", "host", "seq")


def session_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the session, client and broker identifiers for each valid ticket."""
    with_identity = encode.add_session_identity(_load_valid_tickets(spark, data_dir))
    return with_identity.select("order_id", "fixlog_session", "client", "broker")


def flag_rejects(
    spark: SparkSession, data_dir: str, reject_rate: int = REJECT_RATE
) -> DataFrame:
    """Flag the valid tickets that the broker rejects."""
    flagged = encode.flag_rejects(_load_valid_tickets(spark, data_dir), reject_rate)
    return flagged.select("order_id", "reject_draw", "rejected")


def _render_order_legs(
    spark: SparkSession, data_dir: str, reject_rate: int
) -> DataFrame:
    orders = encode.prepare_orders(tables.order_tickets(spark, data_dir), reject_rate)
    return encode.render_legs(encode.explode_order_legs(orders))


def encode_new_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the header and body of each ticket's new order."""
    return (
        _render_order_legs(spark, data_dir, 0)
        .filter("leg = 'order'")
        .select("order_id", "payload")
    )


def encode_execution(
    spark: SparkSession, data_dir: str, reject_rate: int = REJECT_RATE
) -> DataFrame:
    """Encode the header and body of each filled ticket's execution report."""
    fills = _render_order_legs(spark, data_dir, reject_rate).filter(
        "leg = 'reply' and not rejected"
    )
    return fills.select("order_id", "payload")


def encode_reject(
    spark: SparkSession, data_dir: str, reject_rate: int = REJECT_RATE
) -> DataFrame:
    """Encode the header and body of each rejected ticket's business reject."""
    rejects = _render_order_legs(spark, data_dir, reject_rate).filter(
        "leg = 'reply' and rejected"
    )
    return rejects.select("order_id", "payload")


def frame_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the FIX framing of stored messages that have it, correcting the body length."""
    payload = fix.extract_payload(col("fixlog_message"))
    framed = tables.envelopes(spark, data_dir).filter(payload.isNotNull())
    return framed.select(
        "record_id", encode.frame_message(payload).alias("fixlog_message")
    )


def orders_to_log(
    spark: SparkSession, data_dir: str, reject_rate: int = 0
) -> DataFrame:
    """Build the order and reply envelopes for each valid ticket, without writing files."""
    return encode.orders_to_log(tables.order_tickets(spark, data_dir), reject_rate)


def sink_log_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each valid envelope to its session's file in `logs` and read the files back."""
    validated = materialize(
        sessions.validate_session_envelopes(tables.envelopes(spark, data_dir))
    )
    lines = materialize(sessions.session_log_lines(validated))
    folder = logs.sink_log_files(lines, output_folder(spark, target))
    return logs.scan_log_files(spark, folder).select("log_line")


# From log lines to delivered records


def scan_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the stored log folders and read the lines that the shipper would ingest."""
    folder = restore_log_folders(tables.log_lines(spark, data_dir))
    return logs.scan_log_files(spark, folder).select("log_line")


def split_log_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each session log line into timestamp, session and message."""
    lines = tables.log_lines(spark, data_dir, LOG_FILE_GLOB)
    return envelopes.split_log_line(lines).select("line_id", *ENVELOPE_FIELDS)


def envelope_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each session log line as a JSON record."""
    return envelopes.envelope_to_json(split_log_line(spark, data_dir))


def sink_json_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each stored envelope to `records` as JSON and read the records back."""
    path = f"{output_folder(spark, target)}/records"
    records.sink_json_records(tables.envelopes(spark, data_dir), path)
    return records.scan_envelope_json(spark, path).select(*ENVELOPE_FIELDS)


def sink_random_key(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each stored envelope to a random shard of `records` and read the shards back."""
    path = f"{output_folder(spark, target)}/records"
    records.sink_random_key(tables.envelopes(spark, data_dir), path)
    return records.scan_envelope_json(spark, path).select("shard", *ENVELOPE_FIELDS)


def sink_raw_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write lines from files matching `ARCHIVED_LOG_FILE_GLOB` to `archive` and read them back."""
    path = f"{output_folder(spark, target)}/archive"
    logs.sink_raw_lines(tables.log_lines(spark, data_dir, ARCHIVED_LOG_FILE_GLOB), path)
    return logs.scan_raw_lines(spark, path)


def scan_envelope_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered records into envelopes, dropping any that are not a single JSON object."""
    delivered = tables.shipped_records(spark, data_dir).select("record_id", "payload")
    parsed = envelopes.parse_records(delivered)
    return parsed.filter(col("status") != "malformed").select(
        "record_id", *ENVELOPE_FIELDS
    )


# From envelopes to alerts


def _decode_field(
    spark: SparkSession, data_dir: str, name: str, decoder: Callable[[Column], Column]
) -> DataFrame:
    value = decoder(col("fixlog_message")).alias(name)
    return tables.envelopes(spark, data_dir).select("record_id", value)


def extract_tag(spark: SparkSession, data_dir: str, tag: int = 49) -> DataFrame:
    """Extract a tag's value from each message; defaults to SenderCompID (49)."""
    return _decode_field(
        spark, data_dir, "tag_value", lambda message: fix.extract_tag(message, tag)
    )


def decode_message_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's type to a readable name."""
    return _decode_field(spark, data_dir, "MessageType", fix.decode_message_type)


def decode_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's symbol."""
    return _decode_field(spark, data_dir, "Symbol", fix.decode_symbol)


def decode_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's free-text field."""
    return _decode_field(spark, data_dir, "Text", fix.decode_text)


def decode_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's order quantity."""
    return _decode_field(spark, data_dir, "Quantity", fix.decode_quantity)


def decode_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's limit price."""
    return _decode_field(spark, data_dir, "Price", fix.decode_price)


def decode_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each message's notional as price times quantity."""
    return _decode_field(spark, data_dir, "Notional", fix.decode_notional)


def decode_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's side to a readable name."""
    return _decode_field(spark, data_dir, "Side", fix.decode_side)


def decode_side_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's side as 1 or -1."""
    return _decode_field(spark, data_dir, "SideSign", fix.decode_side_sign)


def filter_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter decoded messages to the new orders that the alert rule applies to."""
    decoded = decode.decode_messages(
        tables.envelopes(spark, data_dir), keep=["record_id"]
    )
    return decode.filter_new_orders(decoded)


def _compute_rolling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.rolling_symbol_totals(tables.envelopes(spark, data_dir))


def rolling_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new order with its symbol's rolling one-minute gross quantity."""
    return _compute_rolling_totals(spark, data_dir).select(
        "record_id", "Symbol", "TotalGrossQuantity"
    )


def rolling_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new order with its symbol's rolling one-minute gross notional."""
    return _compute_rolling_totals(spark, data_dir).select(
        "record_id", "Symbol", "TotalGrossNotional"
    )


def rolling_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new order with its symbol's rolling one-minute order count."""
    return _compute_rolling_totals(spark, data_dir).select(
        "record_id", "Symbol", "TotalGrossOrderCount"
    )


def filter_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders above the alert threshold, with the `record_id` that the alert table omits."""
    return alerts.filter_above_threshold(_compute_rolling_totals(spark, data_dir))
