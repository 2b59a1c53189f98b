"""Market-wide aggregations across all sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    max_by,
    min_by,
    row_number,
    struct,
    timestamp_millis,
    when,
)

from tapewatch.functions.layouts import FILL, NEW_ORDER, ORDER_AND_REPLY_TYPES, REJECT
from tapewatch.functions.numbers import sum_amounts
from tapewatch.functions.times import HOUR_MS, MINUTE_MS, floor_to_interval, utc_date
from tapewatch.operators.decode import read_messages
from tapewatch.operators.symbols import symbol_sectors
from tapewatch.operators.trades import booked_fills


def minute_bars(envelopes: DataFrame, bar_ms: int = MINUTE_MS) -> DataFrame:
    """Aggregate each symbol's fills into OHLCV bars with a volume-weighted average price."""
    sort_key = struct("ms", "record_id")
    return (
        booked_fills(envelopes, "symbol", "quantity", "price")
        .groupBy(
            "symbol",
            timestamp_millis(floor_to_interval(col("ms"), bar_ms)).alias("bar_start"),
        )
        .agg(
            min_by("price", sort_key).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            max_by("price", sort_key).alias("close_price"),
            count("*").alias("fills"),
            F.sum("quantity").alias("volume"),
            sum_amounts("notional").alias("notional"),
        )
        .withColumn("vwap", col("notional").cast("double") / col("volume"))
    )


def sector_rollup(envelopes: DataFrame, symbol_lines: DataFrame) -> DataFrame:
    """Roll up daily ordered, filled and rejected notional by `grain`: symbol, sector and total.

    Messages are pre-aggregated to one row per day and symbol before joining the ticker list.
    """
    amount_cols = {
        "ordered_notional": NEW_ORDER,
        "filled_notional": FILL,
        "rejected_notional": REJECT,
    }
    messages = read_messages(
        envelopes,
        "type",
        "notional",
        types=ORDER_AND_REPLY_TYPES,
        required=["symbol"],
        resends=False,
    )
    daily_df = messages.groupBy(utc_date(col("ms")).alias("log_date"), "symbol").agg(
        count_if(col("type") == NEW_ORDER).alias("new_orders"),
        *(
            sum_amounts(when(col("type") == code, col("notional"))).alias(name)
            for name, code in amount_cols.items()
        ),
    )
    levels = ["log_date", "sector", "symbol"]
    grain = (
        when(col("sector").isNull(), "total")
        .when(col("symbol").isNull(), "sector")
        .otherwise("symbol")
    )
    return (
        daily_df.join(symbol_sectors(symbol_lines), "symbol", "left")
        .fillna({"sector": "Unknown"})
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(
            F.sum("new_orders").alias("new_orders"),
            *(sum_amounts(c).alias(c) for c in amount_cols),
        )
        .select(
            "log_date",
            grain.alias("grain"),
            "sector",
            "symbol",
            "new_orders",
            *amount_cols,
        )
    )


def top_symbols_by_hour(envelopes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each hour's top symbols by gross order notional, with their share of the total."""
    hour_window = Window.partitionBy("hour_start")
    gross = col("gross_notional")
    return (
        read_messages(envelopes, "notional", types=[NEW_ORDER], required=["symbol"])
        .filter(col("notional") > 0)
        .groupBy(
            timestamp_millis(floor_to_interval(col("ms"), HOUR_MS)).alias("hour_start"),
            "symbol",
        )
        .agg(
            count("*").alias("new_orders"),
            sum_amounts("notional").alias("gross_notional"),
        )
        .select(
            "hour_start",
            row_number()
            .over(hour_window.orderBy(gross.desc(), "symbol"))
            .alias("place"),
            "symbol",
            "new_orders",
            gross,
            (gross.cast("double") / F.sum(gross).over(hour_window)).alias("hour_share"),
        )
        .filter(col("place") <= top_n)
    )
