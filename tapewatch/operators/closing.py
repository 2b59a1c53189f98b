"""End-of-day processing: closing prices, overnight positions and daily P&L.

Fills are first aggregated by session, symbol and date. Window partitions then hold at most one
row per trading date, regardless of the key's fill volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    size,
    struct,
    when,
)

from tapewatch.functions.numbers import sum_amounts, zero_if_null
from tapewatch.functions.times import utc_date
from tapewatch.operators.skew import salted_join
from tapewatch.operators.trades import ACCOUNT_KEYS, booked_fills
from tapewatch.schemas import TOTAL
from tapewatch.sources.batch_tables import collect_log_dates
from tapewatch.sources.storage import materialize

_VALUE_TYPE = "decimal(38,2)"


def daily_flows(envelopes: DataFrame) -> DataFrame:
    """Aggregate net shares `bought`, `cash_flow` and `last_fill` by session, symbol and date."""
    fills = booked_fills(envelopes, *ACCOUNT_KEYS, "sign", "quantity", "price")
    sign = col("sign")
    return fills.groupBy(*ACCOUNT_KEYS, utc_date(col("ms")).alias("log_date")).agg(
        F.sum(sign * col("quantity")).alias("bought"),
        sum_amounts(-sign * col("notional")).alias("cash_flow"),
        F.max(struct("ms", "record_id", "price")).alias("last_fill"),
    )


def closing_prices(flows: DataFrame) -> DataFrame:
    """Return each symbol's daily closing price, forward-filled over trading dates with no fills."""
    return (
        flows.groupBy("symbol", "log_date")
        .agg(F.max("last_fill")["price"].alias("close_price"))
        .withColumn("days", _trading_dates_until_next_row(flows, ["symbol"]))
        .select("symbol", explode("days").alias("log_date"), "close_price")
    )


def daily_statements(flows: DataFrame, prices: DataFrame) -> DataFrame:
    """Build a statement per session, symbol and trading date with a fill or overnight position."""
    account_window = Window.partitionBy(*ACCOUNT_KEYS).orderBy("log_date")
    close_qty = col("close_quantity")
    days = when(
        close_qty != 0, _trading_dates_until_next_row(flows, ACCOUNT_KEYS)
    ).otherwise(array("log_date"))
    has_fills = col("day") == col("log_date")
    positions = (
        flows.withColumn("close_quantity", F.sum("bought").over(account_window))
        .withColumn("days", days)
        .withColumn("day", explode("days"))
        .select(
            *ACCOUNT_KEYS,
            col("day").alias("log_date"),
            (close_qty - zero_if_null(when(has_fills, col("bought")))).alias(
                "open_quantity"
            ),
            close_qty,
            zero_if_null(when(has_fills, col("cash_flow")))
            .cast(TOTAL)
            .alias("cash_flow"),
        )
    )
    value_change = col("market_value") - zero_if_null(
        lag("market_value").over(account_window)
    )
    return (
        salted_join(materialize(positions), prices, ["symbol", "log_date"])
        .withColumn("market_value", (close_qty * col("close_price")).cast(_VALUE_TYPE))
        .withColumn("day_pnl", (col("cash_flow") + value_change).cast(_VALUE_TYPE))
        .select(
            *ACCOUNT_KEYS,
            "log_date",
            "open_quantity",
            "close_quantity",
            "close_price",
            "cash_flow",
            "market_value",
            "day_pnl",
        )
    )


def _trading_dates_until_next_row(flows: DataFrame, keys: Sequence[str]) -> Column:
    """Return the trading dates from a row's date (inclusive) to its key's next date (exclusive)."""
    calendar = lit(sorted(collect_log_dates(flows))).cast("array<date>")
    next_date = lead("log_date").over(Window.partitionBy(*keys).orderBy("log_date"))
    start_pos = array_position(calendar, col("log_date"))
    end_pos = coalesce(array_position(calendar, next_date), size(calendar) + 1)
    return F.slice(calendar, start_pos.cast("int"), (end_pos - start_pos).cast("int"))
