"""Learn daily alert limits per symbol from a high percentile of prior days' trailing notional.

Joining each day to all earlier orders would be quadratic in the history size. Instead, a symbol's
amounts are assigned ascending row numbers once, and each day finds its percentile's row number by
radix selection, with one histogram per digit. The search uses only counts, not the underlying
amounts, so the cost is linear in the history size and the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    unix_date,
    when,
)

from tapewatch.functions.layouts import NEW_ORDER
from tapewatch.functions.numbers import zero_if_null, percentile_rank
from tapewatch.functions.times import utc_date
from tapewatch.operators.alerts import DEFAULT_ALERT_RULE, AlertRule, trailing_notional
from tapewatch.operators.decode import read_messages
from tapewatch.operators.ordered import add_row_numbers
from tapewatch.operators.rows import alias_columns
from tapewatch.operators.skew import salted_join
from tapewatch.schemas import TOTAL
from tapewatch.sources.storage import materialize

# Each histogram has up to 2**10 bins, so two passes cover a million amounts and four a trillion.
_DIGIT_BITS = 10

_SYMBOL_DAY_COLUMNS = ["symbol", "log_date"]


def _sum_over_prior_days(count_col: str, *keys: str) -> Column:
    date_window = Window.partitionBy(*keys).orderBy(unix_date("log_date"))
    return zero_if_null(
        F.sum(count_col).over(date_window.rangeBetween(Window.unboundedPreceding, -1))
    )


def _refine_percentile_prefix(
    search_state: DataFrame, amounts: DataFrame, shift: int
) -> DataFrame:
    """Run one radix selection pass, extending each day's `prefix` by one digit.

    `prefix` holds the known leading digits of the percentile's row number (`place`). `rank` is
    the target rank among prior days' orders with that prefix.
    """
    by_prefix = amounts.groupBy(
        *_SYMBOL_DAY_COLUMNS, shiftright("place", shift).alias("prefix")
    )
    first_bin = shiftleft("prefix", _DIGIT_BITS)
    last_bin = least(first_bin + (2**_DIGIT_BITS - 1), shiftright("last_place", shift))
    bins = search_state.withColumn("prefix", explode(sequence(first_bin, last_bin)))
    prior_count = col("earlier")
    count_below = (
        F.sum(prior_count).over(
            Window.partitionBy(*_SYMBOL_DAY_COLUMNS).orderBy("prefix")
        )
        - prior_count
    )
    return (
        bins.unionByName(
            by_prefix.agg(F.sum("orders").alias("orders")), allowMissingColumns=True
        )
        .withColumn("earlier", _sum_over_prior_days("orders", "symbol", "prefix"))
        .filter(isnotnull("rank") & (prior_count > 0))
        .withColumn("rank", col("rank") - count_below)
        .filter(col("rank").between(1, prior_count))
        .select(*search_state.columns)
    )


def _learn_limits(
    trailing_totals: DataFrame, percent: int, min_orders: int
) -> DataFrame:
    amounts = materialize(
        add_row_numbers(
            trailing_totals, ["symbol"], ["gross_notional"], "place", stored=True
        )
    )
    daily_stats = amounts.groupBy(*_SYMBOL_DAY_COLUMNS).agg(
        *alias_columns(orders=F.sum("orders"), place=F.max("place"))
    )
    search_state = (
        daily_stats.withColumn("history", _sum_over_prior_days("orders", "symbol"))
        .withColumn("last_place", F.max("place").over(Window.partitionBy("symbol")))
        .filter(col("history") >= min_orders)
        .withColumn("rank", percentile_rank(col("history"), percent))
        .select(
            *_SYMBOL_DAY_COLUMNS,
            "last_place",
            "rank",
            lit(0).cast("bigint").alias("prefix"),
        )
    )
    num_bits = (amounts.agg(F.max("place")).first()[0] or 1).bit_length()
    for shift in reversed(range(0, num_bits, _DIGIT_BITS)):
        search_state = _refine_percentile_prefix(search_state, amounts, shift)
    amount_lookup = amounts.select(
        "symbol", *alias_columns(prefix=col("place"), learned=col("gross_notional"))
    )
    return search_state.join(amount_lookup, ["symbol", "prefix"]).select(
        *_SYMBOL_DAY_COLUMNS, "learned"
    )


def learned_symbol_limits(
    envelopes: DataFrame,
    rule: AlertRule = DEFAULT_ALERT_RULE,
    percent: int = 99,
    min_orders: int = 20,
) -> DataFrame:
    """Return each symbol's daily limit, with alert counts under that limit and the flat threshold.

    A symbol with fewer than `min_orders` on prior days falls back to the flat threshold.
    """
    gross_notional = col("gross_notional")
    orders = read_messages(
        envelopes, types=[NEW_ORDER], required=["symbol", "notional"]
    )
    trailing_totals = materialize(
        trailing_notional(orders, rule.window_ms).select(
            "symbol",
            utc_date(col("ms")).alias("log_date"),
            gross_notional,
            "orders",
        )
    )

    def count_alerts(limit: Column | int) -> Column:
        return F.sum(when(gross_notional > limit, col("orders")).otherwise(0))

    return (
        salted_join(
            trailing_totals,
            _learn_limits(trailing_totals, percent, min_orders),
            _SYMBOL_DAY_COLUMNS,
            "left",
        )
        .withColumn(
            "notional_limit", coalesce("learned", lit(rule.threshold)).cast(TOTAL)
        )
        .groupBy(*_SYMBOL_DAY_COLUMNS, "notional_limit")
        .agg(
            F.sum("orders").alias("new_orders"),
            count_alerts(col("notional_limit")).alias("learned_alerts"),
            count_alerts(rule.threshold).alias("flat_alerts"),
        )
        .select(
            *_SYMBOL_DAY_COLUMNS,
            _sum_over_prior_days("new_orders", "symbol").alias("training_orders"),
            "notional_limit",
            "new_orders",
            "learned_alerts",
            "flat_alerts",
        )
    )
