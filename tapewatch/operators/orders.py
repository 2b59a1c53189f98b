"""Order lifecycle tracking: reply matching, broker latency and replace chains.

A reply *matches* a new order if it has the same session and order id, and is logged from 0 to
`timeout_ms` after it. Ids are reused, so the relationship is many-to-many and a join would produce
every matching pair. Instead, orders and replies are sorted together and matched with window
functions partitioned by session, id and time bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    inline,
    last,
    lit,
    max_by,
    struct,
    timestamp_millis,
    try_divide,
    when,
)

from tapewatch.functions import fix
from tapewatch.functions.layouts import (
    CANCEL,
    FILL,
    NEW_ORDER,
    ORDER_AND_REPLY_TYPES,
    REPLACE,
)
from tapewatch.functions.numbers import zero_if_null
from tapewatch.functions.times import MINUTE_MS, utc_date
from tapewatch.operators.decode import read_messages
from tapewatch.operators.frames import assign_overlapping_buckets
from tapewatch.operators.graphs import resolve_roots
from tapewatch.operators.ordered import add_window_columns
from tapewatch.operators.percentiles import percentile, rank_histogram
from tapewatch.operators.rows import alias_columns
from tapewatch.schemas import TOTAL

REPLY_TIMEOUT_MS = MINUTE_MS

# Order fields that a reply must echo, keyed by their column names in the decoded table.
_ORDER_TERMS = {
    "Symbol": "symbol",
    "Quantity": "quantity",
    "Price": "price",
    "Side": "sign",
}


def is_order() -> Column:
    """Return a predicate that is true for the order rows of `orders_and_replies`."""
    return col("type") == NEW_ORDER


def orders_and_replies(envelopes: DataFrame, *fields: str) -> DataFrame:
    """Return deduplicated, timestamped orders and replies with their match keys and `fields`."""
    return read_messages(
        envelopes,
        "fixlog_session",
        "client_order_id",
        "type",
        *fields,
        types=ORDER_AND_REPLY_TYPES,
    )


def _order_match_window() -> WindowSpec:
    """Partition by match key. A row with a null session or id gets its own partition."""
    has_null_key = col("fixlog_session").isNull() | col("client_order_id").isNull()
    null_key_salt = when(has_null_key, col("record_id"))
    return Window.partitionBy(
        "fixlog_session", "client_order_id", "bucket", null_key_salt
    )


def match_orders(messages: DataFrame, timeout_ms: int = REPLY_TIMEOUT_MS) -> DataFrame:
    """Return each order in `orders_and_replies` with its count of matching replies, `answers`.

    The earliest reply sets `status`, `reply_record_id` and `latency_ms`. Ties are broken by the
    lowest record id.
    """
    # Sort in reverse time order, because Spark only grows a frame efficiently toward later rows.
    negated_ms = col("backward_ms")
    reply = col("reply")
    match_window = _order_match_window().orderBy(
        negated_ms, "is_order", desc("record_id")
    )
    reply_struct = when(~col("is_order"), struct("ms", "record_id", "type"))
    first_reply = last(reply_struct, ignorenulls=True).over(
        match_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def count_replies_from(offset_ms: int) -> Column:
        time_window = _order_match_window().orderBy(negated_ms)
        lookahead_window = time_window.rangeBetween(
            Window.unboundedPreceding, -offset_ms
        )
        return count_if(~col("is_order")).over(lookahead_window)

    status = (
        when(reply.isNull(), "unanswered")
        .when(reply["type"] == FILL, "filled")
        .otherwise("rejected")
    )
    flagged_df = messages.withColumns(
        {"backward_ms": -col("ms"), "is_order": is_order()}
    )
    return (
        assign_overlapping_buckets(flagged_df, negated_ms, timeout_ms)
        .withColumns(
            {
                "reply": first_reply,
                "answers": count_replies_from(0) - count_replies_from(timeout_ms + 1),
            }
        )
        .filter(col("is_order") & ~col("lead_in"))
        .withColumn("reply", when(reply["ms"] - col("ms") <= timeout_ms, reply))
        .select(
            *messages.columns,
            "answers",
            status.alias("status"),
            reply["record_id"].alias("reply_record_id"),
            (reply["ms"] - col("ms")).alias("latency_ms"),
        )
    )


def order_lifecycle(
    envelopes: DataFrame, timeout_ms: int = REPLY_TIMEOUT_MS
) -> DataFrame:
    """Return each new order with its status (`filled`, `rejected` or `unanswered`) and latency."""
    return match_orders(
        orders_and_replies(envelopes, "symbol", "notional"), timeout_ms
    ).select(
        "record_id",
        "fixlog_session",
        "client_order_id",
        "symbol",
        "notional",
        timestamp_millis("ms").alias("order_time"),
        "answers",
        "status",
        "reply_record_id",
        "latency_ms",
    )


def reply_exceptions(
    envelopes: DataFrame, timeout_ms: int = REPLY_TIMEOUT_MS
) -> DataFrame:
    """Find replies that match no order (`orphan`) or differ from their latest match (`mismatch`)."""
    order = col("order")
    messages = orders_and_replies(envelopes, *_ORDER_TERMS.values())
    match_window = _order_match_window().orderBy("ms", ~is_order(), desc("record_id"))
    order_struct = when(is_order(), struct("ms", "record_id", *_ORDER_TERMS.values()))
    latest_order = last(order_struct, ignorenulls=True).over(
        match_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    differences = [
        when(~col(term).eqNullSafe(order[term]), name)
        for name, term in _ORDER_TERMS.items()
    ]
    return (
        assign_overlapping_buckets(messages, col("ms"), timeout_ms)
        .withColumn("order", latest_order)
        .filter(~is_order() & ~col("lead_in"))
        .withColumn("order", when(col("ms") - order["ms"] <= timeout_ms, order))
        .select(
            "record_id",
            "fixlog_session",
            when(order.isNull(), "orphan").otherwise("mismatch").alias("problem"),
            order["record_id"].alias("order_record_id"),
            when(order.isNotNull(), concat_ws(",", *differences)).alias("differing"),
        )
        .filter(~col("differing").eqNullSafe(""))
    )


def broker_service_levels(
    envelopes: DataFrame, timeout_ms: int = REPLY_TIMEOUT_MS
) -> DataFrame:
    """Compute order outcome counts and exact reply latency percentiles per broker and day."""
    keys = ["broker", "log_date"]
    outcomes = ("filled", "rejected", "unanswered")
    histogram = (
        match_orders(orders_and_replies(envelopes, "receiver"), timeout_ms)
        .groupBy(
            *alias_columns(broker=col("receiver"), log_date=utc_date(col("ms"))),
            "latency_ms",
        )
        .agg(
            count("latency_ms").alias("weight"),
            count("*").alias("new_orders"),
            *(
                count_if(col("status") == outcome).alias(outcome)
                for outcome in outcomes
            ),
        )
    )
    # The timeout bounds the number of distinct latencies.
    ranked_df = rank_histogram(histogram, keys, "latency_ms", small_domain=True)
    total_latency_ms = F.sum(col("latency_ms") * col("weight"))
    return ranked_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("new_orders", *outcomes)),
        try_divide(total_latency_ms, F.sum("weight")).alias("mean_ms"),
        percentile("latency_ms", 50).alias("p50_ms"),
        percentile("latency_ms", 99).alias("p99_ms"),
        F.max("latency_ms").alias("max_ms"),
    )


def open_order_exposure(
    envelopes: DataFrame, timeout_ms: int = REPLY_TIMEOUT_MS
) -> DataFrame:
    """Compute each session's peak open order count and peak open notional.

    An order is open from its own millisecond through that of its reply or timeout. No order stays
    open past the timeout, so the sweep-line pass can run independently in each time bucket.
    """
    ms = col("ms")
    notional = zero_if_null("notional")
    messages = orders_and_replies(envelopes, "notional").dropna(
        subset=["fixlog_session"]
    )
    closed_ms = ms + coalesce("latency_ms", lit(timeout_ms)) + 1
    deltas = array(
        struct(*alias_columns(at_ms=ms, orders=lit(1), amount=notional)),
        struct(*alias_columns(at_ms=closed_ms, orders=lit(-1), amount=-notional)),
    )
    running_window = Window.partitionBy("fixlog_session", "bucket").orderBy("at_ms")
    # Running sums in a bucket's lead-in can only undercount, so they never displace a true peak.
    exposure = (
        assign_overlapping_buckets(match_orders(messages, timeout_ms), ms, timeout_ms)
        .filter(closed_ms > col("bucket"))
        .select("fixlog_session", "bucket", inline(deltas))
        .groupBy("fixlog_session", "bucket", "at_ms")
        .agg(
            *alias_columns(
                orders=F.sum("orders"),
                amount=F.sum("amount"),
                opens=F.max("orders") > 0,
            )
        )
        .withColumns(
            {name: F.sum(name).over(running_window) for name in ("orders", "amount")}
        )
        .filter("opens")
    )
    first_peak_ms = max_by("at_ms", struct("amount", -col("at_ms")))
    return exposure.groupBy("fixlog_session").agg(
        F.max("orders").alias("peak_open_orders"),
        F.max("amount").cast(TOTAL).alias("peak_open_notional"),
        timestamp_millis(first_peak_ms).alias("peak_time"),
    )


def order_replace_chains(envelopes: DataFrame) -> DataFrame:
    """Trace each replace or cancel request back to the root of its chain.

    A request's parent is the latest earlier request in the session whose ClOrdID (tag 11) equals
    its OrigClOrdID (tag 41). The chain is `rooted` if it starts with a new order rather than with
    a request whose parent is missing.
    """
    message = col("fixlog_message")
    requests = read_messages(
        envelopes.filter(fix.tag_equals(message, 35, NEW_ORDER, REPLACE, CANCEL)),
        required=["fixlog_session"],
        type_code=fix.extract_tag(message, 35),
        asks_for=fix.extract_tag(message, 41),
        defines=fix.extract_tag(message, 11),
    )
    is_new = col("type_code") == NEW_ORDER
    is_reference = col("role") == "asks_for"
    parent = col("parent")
    order_ids_df = requests.unpivot(
        ["record_id", "ms", "fixlog_session", "type_code"],
        ["asks_for", "defines"],
        "role",
        "id",
    ).filter(when(is_reference, ~is_new).otherwise(col("id").isNotNull()))
    # A request's `asks_for` row sorts before its `defines` row, so it is never its own parent.
    amendments = add_window_columns(
        order_ids_df,
        ["fixlog_session", "id"],
        ["ms", "record_id", "role"],
        previous={
            "parent": when(~is_reference, struct("record_id", is_new.alias("is_new")))
        },
    ).filter(is_reference)
    links = amendments.select(
        col("record_id").alias("node"),
        coalesce(parent["record_id"], "record_id").alias("ancestor"),
        parent.isNotNull().cast("int").alias("depth"),
        coalesce(parent["is_new"], lit(True)).alias("at_root"),
        coalesce(parent["is_new"], lit(False)).alias("rooted"),
        "fixlog_session",
        "type_code",
    )
    return resolve_roots(links, inherited=["rooted"]).select(
        col("node").alias("record_id"),
        "fixlog_session",
        "type_code",
        col("ancestor").alias("root_record_id"),
        "depth",
        "rooted",
    )
