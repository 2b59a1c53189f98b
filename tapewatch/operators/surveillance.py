"""Trade surveillance and risk checks beyond the notional limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_millis,
    try_divide,
    when,
    xxhash64,
)

from tapewatch.functions.layouts import (
    CANCEL,
    FILL,
    NEW_ORDER,
    REJECT,
    REPLACE,
    REPLY_TYPES,
)
from tapewatch.functions.times import MINUTE_MS, SECOND_MS, floor_to_interval, utc_date
from tapewatch.operators.decode import read_messages
from tapewatch.operators.encode import filter_valid_tickets
from tapewatch.operators.frames import TrailingSum, aggregate_ticks, add_trailing_sums
from tapewatch.operators.ordered import add_window_columns
from tapewatch.operators.skew import salted_join
from tapewatch.session import parallelism
from tapewatch.sources.storage import materialize

FILLS_PER_TILE = 1_000


def order_to_trade_ratios(envelopes: DataFrame) -> DataFrame:
    """Compute the ratio of new orders, replaces and cancels to fills per session and day.

    A high `requests_per_fill` indicates a session generating traffic without intent to trade. It
    is null on days without fills. Duplicates and resends are excluded.
    """
    request_types = {"new_orders": NEW_ORDER, "replaces": REPLACE, "cancels": CANCEL}
    message_types = {**request_types, "fills": FILL}
    messages = read_messages(
        envelopes,
        "type",
        types=[*message_types.values()],
        required=["fixlog_session"],
        resends=False,
    )
    return (
        messages.groupBy("fixlog_session", utc_date(col("ms")).alias("log_date"))
        .agg(
            *(
                count_if(col("type") == code).alias(name)
                for name, code in message_types.items()
            )
        )
        .withColumn(
            "requests_per_fill", try_divide(sum(map(col, request_types)), "fills")
        )
    )


def double_booked_tickets(tickets: DataFrame, within_ms: int = SECOND_MS) -> DataFrame:
    """Find valid tickets that duplicate the session and terms of one at most `within_ms` earlier.

    `earlier_order_id` is the immediately preceding ticket, so n bookings produce n - 1 rows.
    """
    match_keys = ["pid", "host", "symbol", "quantity", "price", "side_code"]
    order_by = ["order_ms", "order_id"]
    gap_ms = col("order_ms") - col("earlier.order_ms")
    earlier_id = col("earlier.order_id").alias("earlier_order_id")
    previous = {"earlier": struct(*order_by)}
    return (
        add_window_columns(
            filter_valid_tickets(tickets),
            match_keys,
            order_by,
            previous=previous,
            stored=True,
        )
        .filter(gap_ms <= within_ms)
        .select("order_id", earlier_id, gap_ms.alias("gap_ms"), *match_keys)
    )


def reject_storm_alerts(
    envelopes: DataFrame,
    window_ms: int = MINUTE_MS,
    min_replies: int = 20,
    max_reject_percent: int = 20,
) -> DataFrame:
    """Return rejects at which the session's rolling reject rate exceeds `max_reject_percent`."""
    keys = ["fixlog_session"]
    is_reject = col("type") == REJECT
    replies = materialize(
        read_messages(
            envelopes, "type", types=REPLY_TYPES, required=keys, resends=False
        )
    )
    breaching_ticks = add_trailing_sums(
        aggregate_ticks(
            replies, keys, all_here=count("*"), rejects_here=count_if(is_reject)
        ),
        keys,
        replies=TrailingSum("all_here", window_ms),
        rejects=TrailingSum("rejects_here", window_ms),
    ).filter(
        (col("rejects_here") > 0)
        & (col("replies") >= min_replies)
        & (col("rejects") * 100 > col("replies") * max_reject_percent)
    )
    log_time = timestamp_millis("ms").alias("log_time")
    alerts = salted_join(replies.filter(is_reject), breaching_ticks, [*keys, "ms"])
    return alerts.select("record_id", *keys, log_time, "replies", "rejects")


def off_market_orders(
    envelopes: DataFrame,
    lookback_ms: int = 5 * MINUTE_MS,
    max_deviation_percent: int = 10,
) -> DataFrame:
    """Find new orders priced more than `max_deviation_percent` away from the symbol's last fill.

    Only fills within `lookback_ms` before the order are considered.
    """
    messages = read_messages(
        envelopes,
        "type",
        "price",
        "notional",
        types=[NEW_ORDER, FILL],
        required=["symbol"],
        resends=False,
    )
    priced_messages = messages.filter(col("notional") > 0).select(
        "record_id", "symbol", "ms", "price", (col("type") == FILL).alias("is_fill")
    )
    fill_struct = when(col("is_fill"), struct("ms", "record_id", "price"))
    fill_price = col("fill.price")
    price_diff = col("price") - fill_price
    # Orders sort before fills in the same millisecond, so they are never compared to those fills.
    return (
        add_window_columns(
            priced_messages,
            ["symbol"],
            ["ms", "is_fill", "record_id"],
            previous={"fill": fill_struct},
        )
        .filter(~col("is_fill") & (col("ms") - col("fill.ms") <= lookback_ms))
        .filter(F.abs(price_diff) * 100 > fill_price * max_deviation_percent)
        .select(
            "record_id",
            "symbol",
            "price",
            col("fill.record_id").alias("fill_record_id"),
            fill_price.alias("fill_price"),
            (price_diff.cast("double") / fill_price).alias("deviation"),
        )
    )


def self_cross_fills(
    envelopes: DataFrame,
    within_ms: int = 5 * SECOND_MS,
    fills_per_tile: int = FILLS_PER_TILE,
) -> DataFrame:
    """Find potential wash trades: buys and sells with the same session, symbol and quantity.

    A bucketed range join pairs fills at most `within_ms` apart. Each buy is joined only to its own
    and adjacent time buckets, and only if the bucket has a sell in range, so the cost scales with
    the number of output pairs. Large buckets are split into tiles of about `fills_per_tile` buys
    and sells, which are distributed across tasks.
    """
    match_keys = ["fixlog_session", "symbol", "quantity"]
    bucket_keys = [*match_keys, "slot"]
    ms, is_buy = col("ms"), col("sign") == 1
    bucket_ms = within_ms + 1
    margin_ms = when(is_buy, within_ms).otherwise(0)
    buckets = sequence(
        floor_to_interval(ms - margin_ms, bucket_ms),
        floor_to_interval(ms + margin_ms, bucket_ms),
        lit(bucket_ms),
    )
    fills = read_messages(
        envelopes, types=[FILL], required=[*match_keys, "sign"], resends=False
    )
    bucketed_fills = materialize(fills.filter(col("quantity") > 0)).withColumn(
        "slot", explode(buckets)
    )

    side_filters = {"buy": is_buy, "sell": ~is_buy}
    side_stats = [
        struct(
            ceil(count_if(side_filter) / fills_per_tile).alias("tiles"),
            (F.min(when(side_filter, ms)) - within_ms).alias("from_ms"),
            (F.max(when(side_filter, ms)) + within_ms).alias("to_ms"),
        ).alias(side)
        for side, side_filter in side_filters.items()
    ]
    two_sided_buckets = (
        bucketed_fills.groupBy(*bucket_keys)
        .agg(*side_stats)
        .filter("buy.tiles > 0 and sell.tiles > 0")
    )
    candidates = materialize(
        salted_join(bucketed_fills, two_sided_buckets, bucket_keys)
    )
    tile_keys = [*bucket_keys, "buy_tile", "sell_tile"]

    def partition_by_tile(side: str, other_side: str) -> DataFrame:
        stats = col(side)
        other_stats = col(other_side)
        is_in_range = ms.between(other_stats["from_ms"], other_stats["to_ms"])
        fills_in_range = candidates.filter(side_filters[side] & is_in_range)
        return fills_in_range.select(
            *bucket_keys,
            col("record_id").alias(f"{side}_record_id"),
            ms.alias(f"{side}_ms"),
            pmod(xxhash64("record_id"), stats["tiles"]).alias(f"{side}_tile"),
            explode(sequence(lit(0), other_stats["tiles"] - 1)).alias(
                f"{other_side}_tile"
            ),
        ).repartition(parallelism(envelopes.sparkSession), *tile_keys)

    gap_ms = col("sell_ms") - col("buy_ms")
    return (
        partition_by_tile("buy", "sell")
        .join(partition_by_tile("sell", "buy"), tile_keys)
        .filter(F.abs(gap_ms) <= within_ms)
        .select("buy_record_id", "sell_record_id", *match_keys, gap_ms.alias("gap_ms"))
    )
