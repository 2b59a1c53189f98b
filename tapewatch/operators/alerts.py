"""Gross notional alerts for new orders whose symbol exceeds a trailing-window threshold.

An order's window contains all new orders for the same symbol in `[ms - window_ms, ms]`. Buys and
sells both add to the total, duplicate deliveries are counted, and orders with a null symbol are
grouped together. Each breaching order produces one alert.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_millis, unix_millis, when

from tapewatch.functions.layouts import NEW_ORDER
from tapewatch.functions.numbers import sum_amounts
from tapewatch.functions.times import (
    MINUTE_MS,
    SECOND_MS,
    floor_to_interval,
    format_log_time,
)
from tapewatch.operators.decode import filter_new_orders, read_messages
from tapewatch.operators.envelopes import log_ms
from tapewatch.operators.frames import TrailingSum, aggregate_ticks, add_trailing_sums
from tapewatch.operators.rows import block_filter_pushdown, repeat_rows
from tapewatch.operators.skew import salted_join
from tapewatch.schemas import TOTAL
from tapewatch.sources.storage import materialize


@dataclass(frozen=True)
class AlertRule:
    """Alert configuration: a breach occurs when notional within `window_ms` exceeds `threshold`."""

    window_ms: int = MINUTE_MS
    threshold: int = 1_000_000_000

    def __post_init__(self) -> None:
        if self.window_ms < 1 or self.threshold < 0:
            raise ValueError(
                f"{self} needs a positive window and a threshold of at least 0"
            )


DEFAULT_ALERT_RULE = AlertRule()


def new_orders(envelopes: DataFrame, *fields: str, timed: bool = True) -> DataFrame:
    """Return new orders with `symbol`, `notional` and any extra `fields`, without deduplicating."""
    return read_messages(
        envelopes,
        "symbol",
        "notional",
        *fields,
        types=[NEW_ORDER],
        timed=timed,
        distinct=False,
    )


def select_decoded_orders(
    decoded: DataFrame, time_column: str | None = None
) -> DataFrame:
    """Select new orders with a valid timestamp from a decoded table.

    Column names follow `new_orders`. `ms` comes from `time_column` if given, else the log time.
    """
    ms = unix_millis(time_column) if time_column else log_ms()
    orders = filter_new_orders(decoded).select(ms, "Symbol", "Notional", "Quantity")
    orders = block_filter_pushdown(orders.toDF("ms", "symbol", "notional", "quantity"))
    return orders.filter(col("ms").isNotNull())


def aggregate_order_ticks(orders: DataFrame) -> DataFrame:
    """Sum `quantity` and `notional`, and count `orders`, per symbol and millisecond."""
    return aggregate_ticks(
        orders,
        ["symbol"],
        quantity=F.sum("quantity"),
        notional=F.sum("notional"),
        orders=count("*"),
    )


def with_window_totals(symbol_ticks: DataFrame, window_ms: int) -> DataFrame:
    """Add trailing quantity, notional and order count to the output of `aggregate_order_ticks`."""
    totals = add_trailing_sums(
        symbol_ticks,
        ["symbol"],
        TotalGrossQuantity=TrailingSum("quantity", window_ms),
        TotalGrossNotional=TrailingSum("notional", window_ms),
        TotalGrossOrderCount=TrailingSum("orders", window_ms),
    )
    return totals.withColumn(
        "TotalGrossNotional", col("TotalGrossNotional").cast(TOTAL)
    )


def filter_above_threshold(
    totals: DataFrame, threshold: int = DEFAULT_ALERT_RULE.threshold
) -> DataFrame:
    """Keep rows whose trailing gross notional is strictly above the threshold."""
    return totals.filter(col("TotalGrossNotional") > threshold)


def alert_columns() -> list[Column]:
    """Return the alert output columns. The input needs `symbol`, `ms` and the window totals."""
    return [
        col("symbol").alias("TotalGrossNotionalSymbol"),
        col("TotalGrossQuantity"),
        col("TotalGrossNotional").cast(TOTAL),
        col("TotalGrossOrderCount"),
        format_log_time(col("ms")).alias("EventTimeStamp"),
    ]


def build_alerts(totals: DataFrame, threshold: int) -> DataFrame:
    """Build the alert table from `with_window_totals` output, with one row per breaching order."""
    second = floor_to_interval(col("ms"), SECOND_MS).alias("second")
    breaches = filter_above_threshold(totals, threshold).select(
        *alert_columns(), "orders", second
    )
    alerts = repeat_rows(
        breaches, times="orders", number="order", spread_by=col("second")
    )
    return alerts.drop("orders", "order", "second")


def gross_notional_alerts(
    orders: DataFrame, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Compute gross notional alerts from orders with `ms`, `symbol`, `quantity` and `notional`."""
    return build_alerts(
        with_window_totals(aggregate_order_ticks(orders), rule.window_ms),
        rule.threshold,
    )


def trailing_notional(
    orders: DataFrame, window_ms: int, **aggregates: Column
) -> DataFrame:
    """Compute `orders`, `aggregates` and trailing `gross_notional` per symbol and millisecond."""
    symbol_ticks = aggregate_ticks(
        orders, ["symbol"], notional=F.sum("notional"), orders=count("*"), **aggregates
    )
    totals = add_trailing_sums(
        symbol_ticks, ["symbol"], gross=TrailingSum("notional", window_ms)
    )
    return totals.withColumn("gross_notional", col("gross").cast(TOTAL)).drop(
        "notional", "gross"
    )


def find_breaching_ticks(
    orders: DataFrame, rule: AlertRule, **aggregates: Column
) -> DataFrame:
    """Return the `trailing_notional` rows that exceed the rule's threshold."""
    totals = trailing_notional(orders, rule.window_ms, **aggregates)
    return totals.filter(col("gross_notional") > rule.threshold)


def rolling_symbol_totals(
    envelopes: DataFrame, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Return window totals for every new order with a valid log time, breaching or not."""
    orders = materialize(new_orders(envelopes, "quantity"))
    totals = with_window_totals(aggregate_order_ticks(orders), window_ms)
    return salted_join(orders, totals, ["symbol", "ms"]).select(
        "record_id",
        col("symbol").alias("Symbol"),
        timestamp_millis("ms").alias("log_time"),
        "TotalGrossQuantity",
        "TotalGrossNotional",
        "TotalGrossOrderCount",
    )


def net_notional_alerts(
    envelopes: DataFrame, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Return orders whose trailing buy and sell notional differ by more than the threshold."""
    orders = materialize(
        new_orders(envelopes, "sign").dropna(subset=["notional", "sign"])
    )
    notional_by_side = aggregate_ticks(
        orders,
        ["symbol"],
        bought=sum_amounts(when(col("sign") == 1, col("notional"))),
        sold=sum_amounts(when(col("sign") == -1, col("notional"))),
    )
    totals = add_trailing_sums(
        notional_by_side,
        ["symbol"],
        buy_notional=TrailingSum("bought", rule.window_ms),
        sell_notional=TrailingSum("sold", rule.window_ms),
    ).withColumn("net_notional", col("buy_notional") - col("sell_notional"))
    breaches = totals.filter(F.abs("net_notional") > rule.threshold)
    return salted_join(orders, breaches, ["symbol", "ms"]).select(
        "record_id",
        "symbol",
        timestamp_millis("ms").alias("log_time"),
        *(
            col(name).cast(TOTAL)
            for name in ("buy_notional", "sell_notional", "net_notional")
        ),
    )
