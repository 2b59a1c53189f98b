"""Schemas for the library's input tables and records."""

# An envelope is a log line split into three fields. Shippers use either long or short field names.
ENVELOPE_FIELDS = ("fixlog_timestamp", "fixlog_session", "fixlog_message")
SHORT_ENVELOPE_FIELDS = ("timestamp", "session", "rawFix")

ENVELOPE = "fixlog_timestamp string, fixlog_session string, fixlog_message string"

# One row per delivery of an envelope; the same message can be delivered many times.
DELIVERED_ENVELOPES = f"record_id bigint, arrived_at timestamp, {ENVELOPE}"

SHIPPED_RECORDS = "record_id bigint, arrived_at timestamp, sink_name string, partition_key string, payload string"

LOG_LINES = (
    "line_id bigint, host string, file_name string, line_no bigint, log_line string"
)

ORDER_TICKETS = (
    "order_id bigint, pid string, host string, order_ms bigint, symbol string, "
    "quantity int, price decimal(18,2), side_code int, reject_draw int"
)

SESSION_RUNS = (
    "run_id bigint, pid string, node_name string, started_at timestamp, "
    "run_minutes int, reject_rate int, spacing_ms int, symbols array<string>"
)

SYMBOL_LINES = "line_no bigint, csv_line string"

SHIPPER_FLOWS = (
    "flow_id bigint, file_pattern string, sink_name string, random_key boolean, "
    "max_buffer_ms int, field_names array<string>, field_delimiter string"
)

# Monetary values always use decimals for exact arithmetic, with higher precision for sums.
AMOUNT = "decimal(18,2)"
TOTAL = "decimal(28,2)"
