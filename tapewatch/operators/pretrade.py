"""Pre-trade limit check: reject each order that would breach the notional limit.

Rejected orders do not count toward the limit, so each decision depends on the earlier ones and
cannot be expressed as a window function. The work is parallelized as far as possible:

1. Tickets above the limit are rejected up front, and each symbol is split into independent *chains*
   wherever decisions stop depending on earlier ones.
2. Chains are sorted and batched into *blocks*, each summarised by its total and minimum amount.
3. Only the scan over a chain's blocks is sequential. It accepts or rejects a whole block from its
   summary where possible, and otherwise checks only the tickets that could still fit.
4. The notional used before each ticket is a distributed running sum over the accepted tickets.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lag,
    last,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from tapewatch.functions.numbers import sum_amounts, integer_divide
from tapewatch.operators.alerts import DEFAULT_ALERT_RULE, AlertRule
from tapewatch.operators.frames import add_ordered_trailing_sums
from tapewatch.operators.ordered import add_row_numbers
from tapewatch.operators.rows import alias_columns
from tapewatch.operators.skew import salted_join
from tapewatch.schemas import TOTAL
from tapewatch.sources.storage import materialize

# Splitting after a `calm` interval duplicates it, so only every tenth interval is a candidate.
_INTERVALS_PER_CUT = 10


def pretrade_limit_check(
    tickets: DataFrame, rule: AlertRule = DEFAULT_ALERT_RULE, block_size: int = 1_024
) -> DataFrame:
    """Accept or reject each symbol's tickets in order of time and id.

    A ticket is accepted if its notional plus the notional accepted in the trailing window is within
    the threshold. Tickets without a symbol, a time, or a positive quantity and price are dropped.
    `block_size`, the number of tickets per block, does not affect the result.
    """
    notional = (col("quantity") * col("price")).cast(TOTAL)
    ms = col("order_ms")
    # Ticket times are unrestricted, so use the interval's index: its start time could overflow.
    interval = integer_divide(ms, rule.window_ms) - (ms % rule.window_ms < 0).cast(
        "int"
    )
    valid_df = (
        tickets.dropna(subset=["symbol", "order_ms"])
        .filter((col("quantity") > 0) & (col("price") > 0))
        .select(
            "order_id",
            "symbol",
            *alias_columns(ms=ms, interval=interval, notional=notional),
        )
    )
    within_limit = col("notional") <= rule.threshold
    oversized_df = (
        valid_df.filter(~within_limit)
        .drop("interval")
        .withColumn("accepted", lit(False))
    )
    evaluated_df = materialize(
        _evaluate_tickets(valid_df.filter(within_limit), rule, block_size).union(
            oversized_df
        )
    )

    accepted_notional = when(col("accepted"), col("notional")).otherwise(0)
    usage_df = add_ordered_trailing_sums(
        evaluated_df, ["symbol"], ["order_id"], rule.window_ms, used=accepted_notional
    )
    used_before = (
        (col("used").cast(TOTAL) - accepted_notional).cast(TOTAL).alias("used_notional")
    )
    return usage_df.select("order_id", "symbol", "notional", used_before, "accepted")


def _evaluate_tickets(
    tickets: DataFrame, rule: AlertRule, block_size: int
) -> DataFrame:
    chained_df = salted_join(
        tickets, _plan_chains(tickets, rule), ["symbol", "interval"]
    )
    row_index = col("number") - 1
    indexed_df = materialize(
        add_row_numbers(
            chained_df.drop("interval"), ["chain"], ["ms", "order_id"], "number"
        )
        .withColumn("block", integer_divide(row_index, block_size))
        .withColumn("number", (row_index % block_size).cast("int"))
    )
    cents = (col("notional") * 100).cast("bigint").alias("cents")
    sorted_tickets = sort_array(collect_list(struct("number", "ms", cents)))
    blocks = (
        indexed_df.groupBy("chain", "block")
        .agg(
            *alias_columns(
                total=F.sum(cents), least=F.min(cents), tickets=sorted_tickets
            )
        )
        .select("chain", "block", "total", "least", "tickets.ms", "tickets.cents")
        .repartition("chain")
        .sortWithinPartitions("chain", "block")
    )
    evaluate_partition = partial(_evaluate_chains, rule.window_ms, rule.threshold * 100)
    decisions = blocks.mapInArrow(
        evaluate_partition, "chain bigint, block bigint, verdicts array<boolean>"
    )
    return (
        indexed_df.filter(~col("lead_in"))
        .join(decisions, ["chain", "block"])
        .withColumn("accepted", get("verdicts", "number"))
        .select("order_id", "symbol", "ms", "notional", "accepted")
    )


def _plan_chains(tickets: DataFrame, rule: AlertRule) -> DataFrame:
    """Assign each symbol's window-sized intervals to chains, each keyed by one of its order ids.

    An interval is `calm` if its notional plus the previous interval's is within the limit, so its
    decisions need no earlier state. A chain can start after an empty interval, or after a `calm`
    one that is duplicated at the start of the chain as `lead_in`.
    """
    interval = col("interval")
    symbol_window = Window.partitionBy("symbol").orderBy("interval")
    intervals = tickets.groupBy("symbol", "interval").agg(
        F.min("order_id").alias("first_id"),
        sum_amounts("notional").alias("load"),
    )
    is_consecutive = (lag("interval").over(symbol_window) + 1).eqNullSafe(interval)
    previous_notional = when(is_consecutive, lag("load").over(symbol_window)).otherwise(
        0
    )
    is_split_candidate = interval % _INTERVALS_PER_CUT == 0
    is_chain_start = ~col("adjoins") | (
        is_split_candidate & lag("calm").over(symbol_window)
    )
    chain_start_id = when(col("starts"), col("first_id"))
    return (
        intervals.withColumn("adjoins", is_consecutive)
        .withColumn("calm", col("load") + previous_notional <= rule.threshold)
        .withColumn("starts", is_chain_start)
        .withColumn("own", last(chain_start_id, ignorenulls=True).over(symbol_window))
        .withColumn(
            "next", lead(when(col("adjoins"), chain_start_id)).over(symbol_window)
        )
        .unpivot(["symbol", "interval"], ["own", "next"], "role", "chain")
        .dropna(subset=["chain"])
        .withColumn("lead_in", col("role") == "next")
        .drop("role")
    )


class _AcceptedNotionalWindow:
    """Sliding window of a chain's accepted notional, stored as timestamps and prefix sums."""

    def __init__(self, window_ms: int, limit_cents: int):
        self._window_ms = window_ms
        self._limit = limit_cents
        self._times = np.zeros(0, np.int64)
        self._sums = np.zeros(1, np.int64)

    def decide(
        self, ms: np.ndarray, cents: np.ndarray, total_cents: int, min_cents: int
    ) -> np.ndarray:
        """Evaluate the next block, update the window and return a mask of accepted tickets."""
        first_headroom, last_headroom = self._room(ms[[0, -1]])
        if min_cents > last_headroom:
            return np.zeros(len(ms), bool)
        accepted = (
            np.ones(len(ms), bool)
            if total_cents <= first_headroom
            else self._pick(ms, cents)
        )
        self._book(ms[accepted], cents[accepted])
        return accepted

    def _frame_start(self, ms: np.ndarray) -> np.ndarray:
        return (
            np.maximum(ms, np.iinfo(np.int64).min + self._window_ms) - self._window_ms
        )

    def _room(self, ms: np.ndarray) -> np.ndarray:
        """Return the headroom under the limit at each timestamp, counting only earlier blocks."""
        expired = self._sums[np.searchsorted(self._times, self._frame_start(ms))]
        return self._limit - (self._sums[-1] - expired)

    def _pick(self, ms: np.ndarray, cents: np.ndarray) -> np.ndarray:
        slack = self._room(ms) - cents
        candidates = np.flatnonzero(slack >= 0)
        accepted = np.zeros(len(ms), bool)
        active_tickets = deque()
        used_cents = 0
        columns = (candidates, ms[candidates], cents[candidates], slack[candidates])
        for index, ticket_ms, amount, ticket_slack in zip(
            *(column.tolist() for column in columns)
        ):
            while active_tickets and active_tickets[0][0] < ticket_ms - self._window_ms:
                used_cents -= active_tickets.popleft()[1]
            if used_cents <= ticket_slack:
                accepted[index] = True
                active_tickets.append((ticket_ms, amount))
                used_cents += amount
        return accepted

    def _book(self, ms: np.ndarray, cents: np.ndarray) -> None:
        """Record accepted tickets, one entry per millisecond, and evict expired entries."""
        if len(ms):
            is_last_in_ms = np.append(ms[1:] != ms[:-1], True)
            start, end = np.searchsorted(self._times, [self._frame_start(ms[0]), ms[0]])
            new_sums = self._sums[-1] + np.cumsum(cents)[is_last_in_ms]
            self._times = np.concatenate([self._times[start:end], ms[is_last_in_ms]])
            self._sums = (
                np.concatenate([self._sums[start : end + 1], new_sums])
                - self._sums[start]
            )


def _evaluate_chains(
    window_ms: int, limit_cents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-ticket decisions for each block. The input must be sorted by chain and block."""
    current_chain = state = None
    for batch in batches:
        ms, cents = (batch[name].flatten().to_numpy() for name in ("ms", "cents"))
        offsets = np.append(0, np.cumsum(batch["ms"].value_lengths())).tolist()
        summaries = (batch[name].to_pylist() for name in ("chain", "total", "least"))
        accepted = np.zeros(len(ms), bool)
        for block, chain, total_cents, min_cents in zip(
            map(slice, offsets, offsets[1:]), *summaries
        ):
            if chain != current_chain:
                current_chain = chain
                state = _AcceptedNotionalWindow(window_ms, limit_cents)
            accepted[block] = state.decide(
                ms[block], cents[block], total_cents, min_cents
            )
        decisions = pa.ListArray.from_arrays(offsets, accepted)
        yield batch.select(["chain", "block"]).append_column("verdicts", decisions)
