"""Debounce alerts to at most one notification per symbol per cooldown period.

Whether an alert is sent depends on the previous notification, which is a sequential dependency.
Time blocks can still be processed in parallel, because the only state a block needs is the
timestamp of the last notification before it:

1. Summarise each block by mapping each candidate first notification to the resulting last one.
2. Scan these small summaries in order per symbol to get each block's initial state.
3. Assign the alerts in each block to notifications.

A block has at most one row per millisecond, regardless of message volume.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_millis

from tapewatch.functions.times import HOUR_MS, MINUTE_MS, floor_to_interval
from tapewatch.operators.alerts import (
    DEFAULT_ALERT_RULE,
    AlertRule,
    find_breaching_ticks,
    new_orders,
)
from tapewatch.operators.rows import join_null_safe
from tapewatch.session import parallelism
from tapewatch.sources.storage import materialize

_NEVER_NOTIFIED_MS = -(2**62)


def _summarise_block(block: pd.DataFrame, cooldown_ms: int) -> pd.DataFrame:
    """Map each candidate first notification in a block to the resulting last notification.

    When consecutive candidates give the same result, only the latest is needed.
    """
    timestamps = np.sort(block["ms"].to_numpy())
    next_idx = np.searchsorted(timestamps, timestamps + cooldown_ms)
    first_idx = np.arange(min(next_idx[0] + 1, len(timestamps)))
    last_idx = first_idx
    while (has_next := next_idx[last_idx] < len(timestamps)).any():
        last_idx = np.where(has_next, next_idx[last_idx], last_idx)
    summary = pd.DataFrame(
        {"first_ms": timestamps[first_idx], "last_ms": timestamps[last_idx]}
    )
    summary = summary[np.append(last_idx[:-1] != last_idx[1:], True)]
    return summary.assign(symbol=block["symbol"].iat[0], block=block["block"].iat[0])


def _propagate_block_state(
    summaries: Iterator[pd.DataFrame], cooldown_ms: int
) -> Iterator[pd.DataFrame]:
    """Yield the last notification before each block, given summaries sorted by symbol and time."""
    current_key = None
    last_sent_ms = _NEVER_NOTIFIED_MS
    for batch in summaries:
        initial_states = []
        for symbol, block, first_ms, last_ms in batch.itertuples(index=False):
            if current_key != (symbol, block):
                if current_key is not None and current_key[0] != symbol:
                    last_sent_ms = _NEVER_NOTIFIED_MS
                current_key = (symbol, block)
                initial_states.append((symbol, block, last_sent_ms))
            if first_ms >= last_sent_ms + cooldown_ms:
                last_sent_ms = last_ms
        yield pd.DataFrame(initial_states, columns=["symbol", "block", "sent_ms"])


def _debounce_block(
    block: pd.DataFrame, initial_state: pd.DataFrame, cooldown_ms: int
) -> pd.DataFrame:
    """Count a block's alerts, grouped by the latest notification at or before each alert."""
    block = block.sort_values("ms")
    timestamps = block["ms"].to_numpy()
    sent_times = [initial_state["sent_ms"].iat[0]]
    while (next_idx := np.searchsorted(timestamps, sent_times[-1] + cooldown_ms)) < len(
        timestamps
    ):
        sent_times.append(timestamps[next_idx])
    running_counts = np.concatenate([[0], block["orders"].cumsum()])
    counts = np.diff(
        running_counts[[*np.searchsorted(timestamps, sent_times), len(timestamps)]]
    )
    return pd.DataFrame(
        {"symbol": block["symbol"].iat[0], "ms": sent_times, "alerts": counts}
    )


def debounced_alerts(
    envelopes: DataFrame,
    rule: AlertRule = DEFAULT_ALERT_RULE,
    cooldown_ms: int = MINUTE_MS,
    block_ms: int = HOUR_MS,
) -> DataFrame:
    """Return the alerts to send under a per-symbol cooldown, with the number each suppresses.

    `block_ms` only controls partitioning; it does not affect the result.
    """
    if cooldown_ms < 1:
        raise ValueError(f"the wait must be at least 1 ms, got {cooldown_ms}")
    alerts = find_breaching_ticks(
        new_orders(envelopes), rule, record_id=F.min("record_id")
    )
    alerts = materialize(
        alerts.withColumn("block", floor_to_interval(col("ms"), block_ms))
    )
    blocks = (
        alerts.select("symbol", "block", "ms", "orders")
        .repartition(parallelism(envelopes.sparkSession), "symbol", "block")
        .groupBy("symbol", "block")
    )
    initial_states = (
        blocks.applyInPandas(
            lambda block: _summarise_block(block, cooldown_ms),
            "symbol string, block bigint, first_ms bigint, last_ms bigint",
        )
        .repartition("symbol")
        .sortWithinPartitions("symbol", "first_ms")
        .mapInPandas(
            lambda summaries: _propagate_block_state(summaries, cooldown_ms),
            "symbol string, block bigint, sent_ms bigint",
        )
    )
    notifications = (
        blocks.cogroup(initial_states.groupBy("symbol", "block"))
        .applyInPandas(
            lambda block, initial_state: _debounce_block(
                block, initial_state, cooldown_ms
            ),
            "symbol string, ms bigint, alerts bigint",
        )
        .groupBy("symbol", "ms")
        .agg((F.sum("alerts") - 1).alias("held_back"))
    )
    log_time = timestamp_millis("ms").alias("log_time")
    return join_null_safe(alerts, notifications, ["symbol", "ms"]).select(
        "record_id", "symbol", log_time, "gross_notional", "held_back"
    )
