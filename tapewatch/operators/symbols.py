"""The ticker list, a CSV file of `Symbol,Name,Sector` held as `line_no` and `csv_line`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    element_at,
    lit,
    min_by,
    nullif,
    size,
    split,
    substring_index,
    when,
)

from tapewatch.functions import fix
from tapewatch.functions.layouts import NEW_ORDER
from tapewatch.operators.decode import read_messages

HEADER_TICKER = "Symbol"


def listed_tickers(symbol_lines: DataFrame) -> DataFrame:
    """Extract the text before the first comma as `symbol`, dropping headers and empty symbols.

    Values are not trimmed, unquoted or deduplicated.
    """
    lines = symbol_lines.withColumn("symbol", substring_index("csv_line", ",", 1))
    return lines.filter(~col("symbol").isin("", HEADER_TICKER))


def symbol_count(tickers: DataFrame) -> DataFrame:
    """Return a single row with the number of listings as `symbol_count`."""
    return tickers.agg(count("*").alias("symbol_count"))


def symbol_universe(symbol_lines: DataFrame) -> DataFrame:
    """Return every listing along with the total listing count."""
    tickers = listed_tickers(symbol_lines).select("line_no", "symbol")
    return tickers.withColumn("symbol_count", symbol_count(tickers).scalar())


def symbol_sectors(symbol_lines: DataFrame) -> DataFrame:
    """Return the `sector` from each ticker's first listing, or null if that line has none."""
    fields = split("csv_line", ",")
    sector = when(size(fields) >= 3, nullif(element_at(fields, -1), lit("")))
    first_sector = min_by(sector, "line_no").alias("sector")
    return listed_tickers(symbol_lines).groupBy("symbol").agg(first_sector)


def symbol_coverage(envelopes: DataFrame, symbol_lines: DataFrame) -> DataFrame:
    """Reconcile raw order symbols against the ticker list.

    `status` is `traded`, `idle` or `unlisted`. `decodable` indicates whether the alert rule can
    parse the symbol.
    """
    raw_symbol = fix.extract_tag(col("fixlog_message"), 55)
    orders = read_messages(envelopes, types=[NEW_ORDER], timed=False, symbol=raw_symbol)
    order_symbols = orders.dropna(subset=["symbol"]).select(
        "symbol", lit(False).alias("listing")
    )
    listed_symbols = listed_tickers(symbol_lines).select(
        "symbol", lit(True).alias("listing")
    )
    status = (
        when(col("listings") == 0, "unlisted")
        .when(col("new_orders") == 0, "idle")
        .otherwise("traded")
    )
    return (
        order_symbols.unionByName(listed_symbols)
        .groupBy("symbol")
        .agg(
            count_if("listing").alias("listings"),
            count_if(~col("listing")).alias("new_orders"),
        )
        .withColumn("status", status)
        .withColumn("decodable", col("symbol").rlike(rf"\A{fix.SYMBOL_VALUE}\z"))
    )
