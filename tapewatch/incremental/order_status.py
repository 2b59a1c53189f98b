"""Track the current status of each day order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, timestamp_millis, when

from tapewatch.functions.layouts import FILL, ORDER_AND_REPLY_TYPES
from tapewatch.functions.times import utc_date
from tapewatch.operators.decode import read_messages
from tapewatch.operators.orders import is_order
from tapewatch.schemas import AMOUNT
from tapewatch.sources.batch_tables import KeyedTable

_KEY_COLUMNS = ["fixlog_session", "log_date", "client_order_id"]
_ORDER_TERM_COLUMNS = ["symbol", "quantity", "price"]
_SCHEMA = (
    "fixlog_session string, log_date date, client_order_id string, status string, "
    f"status_time timestamp, order_time timestamp, symbol string, quantity int, price {AMOUNT}, "
    "record_id bigint"
)


def _resolve_order_status(candidates: DataFrame) -> DataFrame:
    """Keep one message per order, preferring replies, then the latest time, then the highest id."""
    status_columns = ["status_time", "record_id", "status", *_ORDER_TERM_COLUMNS]
    precedence = struct((col("status") != "open").alias("answered"), *status_columns)
    return (
        candidates.groupBy(*_KEY_COLUMNS)
        .agg(F.max(precedence).alias("winner"), F.min("order_time").alias("order_time"))
        .select(
            *_KEY_COLUMNS, "order_time", *(f"winner.{name}" for name in status_columns)
        )
    )


class OrderStatusTable:
    """Order status (`open`, `filled` or `rejected`), keyed by session, log date and order id.

    Status is resolved with a `max` aggregation, so batches may be late, replayed or out of order.
    A late order message never reopens an order that already has a reply.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _SCHEMA, _KEY_COLUMNS)

    def read(self) -> DataFrame:
        """Return the current status of each order."""
        return self._table.read().drop("record_id")

    def apply(self, envelopes: DataFrame, batch_id: int) -> None:
        """Upsert the orders referenced in a batch of envelopes."""
        messages = read_messages(
            envelopes,
            "type",
            *_ORDER_TERM_COLUMNS,
            types=ORDER_AND_REPLY_TYPES,
            required=["fixlog_session", "client_order_id"],
            distinct=False,
        )
        log_time = timestamp_millis("ms")
        reply_status = when(col("type") == FILL, "filled").otherwise("rejected")
        candidates = messages.withColumns(
            {
                "log_date": utc_date(col("ms")),
                "status": when(is_order(), "open").otherwise(reply_status),
                "status_time": log_time,
                "order_time": when(is_order(), log_time),
            }
        )
        self._table.merge(candidates, batch_id, _resolve_order_status)
