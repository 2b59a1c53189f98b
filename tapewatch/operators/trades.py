"""Trades, positions and realized P&L derived from fills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, timestamp_millis, when

from tapewatch.functions import fix
from tapewatch.functions.layouts import FILL
from tapewatch.functions.numbers import sum_amounts
from tapewatch.functions.times import parse_log_time
from tapewatch.operators.decode import read_messages
from tapewatch.operators.ordered import add_window_columns
from tapewatch.schemas import TOTAL

ACCOUNT_KEYS = ["fixlog_session", "symbol"]
_BOOKING_ORDER = ["ms", "record_id"]


def booked_fills(envelopes: DataFrame, *required: str) -> DataFrame:
    """Return deduplicated fills with a valid log time and positive `notional`, excluding resends."""
    fills = read_messages(
        envelopes, "notional", types=[FILL], required=required, resends=False
    )
    return fills.filter(col("notional") > 0)


def execution_reports(envelopes: DataFrame) -> DataFrame:
    """Parse deduplicated execution reports into a typed table of trade identifiers and amounts."""
    message = col("fixlog_message")
    report_cols = {
        "sender": fix.extract_tag(message, 49),
        "broker_order_id": fix.extract_tag(message, 37),
        "client_order_id": fix.extract_tag(message, 41),
        "exec_id": fix.extract_tag(message, 17),
        "last_quantity": fix.decode_quantity(message, 32),
        "cum_quantity": fix.decode_quantity(message, 14),
        "leaves_quantity": fix.decode_quantity(message, 151),
        "last_price": fix.decode_price(message, 31),
        "avg_price": fix.decode_price(message, 6),
    }
    fills = read_messages(
        envelopes,
        *ACCOUNT_KEYS,
        "quantity",
        "price",
        types=[FILL],
        timed=False,
        transacted=fix.extract_tag(message, 60),
        reported_filled=fix.tag_equals(message, 39, "2"),
        **report_cols,
    )
    is_full_fill = (
        col("reported_filled")
        & (col("leaves_quantity") == 0)
        & (col("last_quantity") == col("quantity"))
        & (col("cum_quantity") == col("quantity"))
        & (col("last_price") == col("price"))
        & (col("avg_price") == col("price"))
    )
    return fills.select(
        "record_id",
        *ACCOUNT_KEYS,
        *report_cols,
        timestamp_millis(parse_log_time(col("transacted"))).alias("transact_time"),
        is_full_fill.eqNullSafe(True).alias("full_fill"),
    )


def running_positions(envelopes: DataFrame) -> DataFrame:
    """Compute the position and cash per session and symbol after each fill, starting from zero."""
    fills = booked_fills(envelopes, *ACCOUNT_KEYS, "sign", "quantity")
    deltas = {
        "net_quantity": col("sign") * col("quantity"),
        "cash": -col("sign") * col("notional"),
    }
    return add_window_columns(fills, ACCOUNT_KEYS, _BOOKING_ORDER, sums=deltas).select(
        "record_id",
        *ACCOUNT_KEYS,
        timestamp_millis("ms").alias("log_time"),
        "net_quantity",
        col("cash").cast(TOTAL),
    )


def fifo_realized_pnl(envelopes: DataFrame) -> DataFrame:
    """Compute realized P&L and open inventory per session and symbol using FIFO matching.

    The k-th share bought is matched to the k-th share sold, so the matched shares are the first
    min(bought, sold) on each side. Running sums identify them without pairing individual lots.
    """
    sign, quantity, price, matched = map(col, ("sign", "quantity", "price", "matched"))

    def quantity_for_side(side: int) -> Column:
        return when(sign == side, quantity)

    fills = add_window_columns(
        booked_fills(envelopes, *ACCOUNT_KEYS, "sign", "quantity", "price").drop(
            "notional"
        ),
        ACCOUNT_KEYS,
        _BOOKING_ORDER,
        sums={
            "bought_so_far": quantity_for_side(1),
            "sold_so_far": quantity_for_side(-1),
        },
        totals={"bought": quantity_for_side(1), "sold": quantity_for_side(-1)},
    )
    prior_quantity = (
        when(sign == 1, col("bought_so_far")).otherwise(col("sold_so_far")) - quantity
    )
    remaining_to_match = greatest(least("bought", "sold") - prior_quantity, lit(0))
    return (
        fills.withColumn("matched", least(quantity, remaining_to_match).cast("int"))
        .groupBy(*ACCOUNT_KEYS)
        .agg(
            F.max(least("bought", "sold")).alias("matched_quantity"),
            sum_amounts(-sign * matched * price).alias("realized_pnl"),
            F.sum(sign * quantity).alias("open_quantity"),
            sum_amounts(sign * (quantity - matched) * price).alias("open_cost"),
        )
    )
