"""Generate synthetic order flow from run settings, for load tests and demos."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    format_string,
    get,
    greatest,
    lit,
    size,
    timestamp_millis,
    unix_millis,
    when,
)

from tapewatch.functions.numbers import deterministic_randint, integer_divide
from tapewatch.functions.text import node_host
from tapewatch.functions.times import MINUTE_MS
from tapewatch.operators.encode import REJECT_DRAWS, flag_rejects
from tapewatch.operators.ordered import add_row_numbers
from tapewatch.operators.rows import repeat_rows
from tapewatch.schemas import AMOUNT

# Defaults for settings that a run does not specify.
DEFAULT_SETTINGS = {"run_minutes": 10, "reject_rate": 0, "spacing_ms": 7}

# A short symbol list that concentrates order flow enough to keep the alert rule firing.
PRESET_SYMBOLS = ("AMZN", "GOOG", "NFLX", "F")

# Orders are for 1 to 100 lots of 100 shares, priced from 5.00 to 10,000.99.
LOT_SIZE = 100
MAX_LOTS = 100
MIN_PRICE_CENTS = 500
MAX_PRICE_CENTS = 1_000_099

_MAX_RUN_MINUTES = 1_440


def build_session_runs(
    spark: SparkSession,
    sessions: int,
    start_ms: int,
    symbols: Sequence[str] = (),
    **settings: int | None,
) -> DataFrame:
    """Build one run per session, each on its own host and starting at `start_ms`.

    `settings` can override any key in `DEFAULT_SETTINGS`.
    """
    if unknown_keys := settings.keys() - DEFAULT_SETTINGS.keys():
        raise ValueError(f"unknown launch settings: {sorted(unknown_keys)}")
    return spark.range(1, sessions + 1).select(
        col("id").alias("run_id"),
        col("id").cast("string").alias("pid"),
        format_string("vm-host-%d.test.invalid", "id").alias("node_name"),
        timestamp_millis(lit(start_ms)).alias("started_at"),
        *(lit(settings.get(name)).cast("int").alias(name) for name in DEFAULT_SETTINGS),
        lit(list(symbols)).cast("array<string>").alias("symbols"),
    )


def validate_runs(runs: DataFrame, ticker_count: int) -> DataFrame:
    """Apply default settings and add `reason`: the first failed check, or null if valid."""
    non_null_symbols = coalesce(array_compact("symbols"), array())
    reason = (
        when(~col("run_minutes").between(0, _MAX_RUN_MINUTES), "bad_run_minutes")
        .when(~col("reject_rate").between(0, 100), "bad_reject_rate")
        .when(col("spacing_ms") < 1, "bad_spacing_ms")
        .when((size("symbols") == 0) & lit(ticker_count == 0), "no_symbols")
    )
    runs_with_defaults = runs.fillna(DEFAULT_SETTINGS).withColumn(
        "symbols", non_null_symbols
    )
    return runs_with_defaults.withColumn("reason", reason)


def generate_synthetic_orders(
    runs: DataFrame, tickers: DataFrame, ticker_count: int, seed: int = 0
) -> DataFrame:
    """Generate an order every `spacing_ms` from the start to the end of each run, inclusive.

    `runs` must have passed `validate_runs`. Runs without a symbol list sample from `tickers`,
    which has `ticker_count` rows of `line_no` and `symbol`. Random values are derived from a hash
    of the seed, run ID and order number, so the output is independent of partitioning.
    """

    def randint(upper_bound: Column | int, salt: str) -> Column:
        return deterministic_randint(upper_bound, seed, salt, "run_id", "seq")

    duration_ms = col("run_minutes").cast("bigint") * MINUTE_MS
    run_plans = runs.withColumn(
        "orders", integer_divide(duration_ms, col("spacing_ms")) + 1
    )
    symbol_index = randint(greatest(size("symbols"), lit(1)), "symbol").cast("int")
    price_cents = (
        randint(MAX_PRICE_CENTS - MIN_PRICE_CENTS + 1, "price") + MIN_PRICE_CENTS
    )
    started_ms = unix_millis("started_at")
    orders = repeat_rows(
        run_plans, times="orders", number="seq", spread_by=col("run_id")
    ).select(
        "run_id",
        "seq",
        "pid",
        node_host(col("node_name")).alias("host"),
        started_ms.alias("started_ms"),
        (started_ms + (col("seq") - 1) * col("spacing_ms")).alias("order_ms"),
        get("symbols", symbol_index).alias("own_symbol"),
        (randint(max(ticker_count, 1), "symbol") + 1).alias("ticker_no"),
        ((randint(MAX_LOTS, "quantity") + 1) * LOT_SIZE).cast("int").alias("quantity"),
        (price_cents.cast("int") * Decimal("0.01")).cast(AMOUNT).alias("price"),
        (randint(2, "side") + 1).cast("int").alias("side_code"),
        randint(REJECT_DRAWS, "reject").cast("int").alias("reject_draw"),
        "reject_rate",
    )
    ticker_lookup = add_row_numbers(tickers, [], ["line_no"], "ticker_no", stored=True)
    return (
        flag_rejects(orders, col("reject_rate"))
        .join(ticker_lookup.select("ticker_no", "symbol"), "ticker_no", "left")
        .withColumn("symbol", coalesce("own_symbol", "symbol"))
        .drop("ticker_no", "own_symbol", "reject_rate")
    )
