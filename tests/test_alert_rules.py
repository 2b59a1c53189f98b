"""Tests for alert rule boundaries, and for debouncing and limit checks against reference loops."""

from decimal import Decimal
from random import Random

import pytest

from tapewatch.operators.alerts import (
    AlertRule,
    gross_notional_alerts,
    new_orders,
    rolling_symbol_totals,
)
from tapewatch.operators.debounce import debounced_alerts
from tapewatch.operators.pretrade import pretrade_limit_check
from tapewatch.operators.surveillance import self_cross_fills
from tapewatch.plans import sql
from tapewatch.sources import tables
from tests.builders import (
    make_delivery,
    envelopes,
    log_time,
    make_order,
    make_reply,
    rows,
)
from tests.comparison import assert_same_result, run_sql

# Order symbol, time, quantity and price, then its window's total quantity, notional and count.
FRAMES = [
    ("AAA", 0, 10_000, 50_000, 10_000, 500_000_000, 1),
    ("AAA", 30_000, 10_000, 50_000, 20_000, 1_000_000_000, 2),
    ("AAA", 60_000, 100, 1, 20_100, 1_000_000_100, 3),
    ("AAA", 60_001, 100, 1, 10_200, 500_000_200, 3),
    ("BBB", 1_000, 10_000, 60_000, 20_000, 1_200_000_000, 2),
    ("BBB", 1_000, 10_000, 60_000, 20_000, 1_200_000_000, 2),
    ("BBB", 2_000, 100, None, 20_100, 1_200_000_000, 3),
    ("BBB", 200_000, 100, None, 100, None, 1),
    (None, 0, 10_000, 60_000, 10_000, 600_000_000, 1),
    (None, 1, 10_000, 60_000, 20_000, 1_200_000_000, 2),
]


@pytest.fixture
def flow(spark):
    """Return the `FRAMES` orders on alternating sides, plus replies that totals must exclude."""
    orders = [
        make_delivery(ms, make_order(symbol, quantity, price, side=1 + n % 2))
        for n, (symbol, ms, quantity, price, *_) in enumerate(FRAMES)
    ]
    replies = [
        make_delivery(5, make_reply(quantity=10_000, price=10**6, kind=msg_type))
        for msg_type in "8j"
    ]
    return envelopes(spark, orders + replies)


def test_window_frames_include_both_bounds_and_all_ties(flow):
    totals_df = rolling_symbol_totals(flow).drop("Symbol", "log_time")
    assert rows(totals_df) == [(n, *case[4:]) for n, case in enumerate(FRAMES, 1)]


def test_alerts_on_every_order_strictly_above_threshold(flow):
    assert rows(gross_notional_alerts(new_orders(flow, "quantity"))) == [
        (None, 20_000, 1_200_000_000, 2, log_time(1)),
        ("AAA", 20_100, 1_000_000_100, 3, log_time(60_000)),
        ("BBB", 20_000, 1_200_000_000, 2, log_time(1_000)),
        ("BBB", 20_000, 1_200_000_000, 2, log_time(1_000)),
        ("BBB", 20_100, 1_200_000_000, 3, log_time(2_000)),
    ]


def test_window_and_threshold_are_configurable(flow):
    orders_df = new_orders(flow, "quantity").filter("symbol = 'AAA'")
    alerts_df = gross_notional_alerts(
        orders_df, AlertRule(window_ms=30_000, threshold=500_000_000)
    )
    assert rows(alerts_df, "EventTimeStamp") == [
        (log_time(30_000),),
        (log_time(60_000),),
    ]


def test_alert_rule_requires_positive_window():
    with pytest.raises(ValueError, match="positive window"):
        AlertRule(window_ms=0)


@pytest.mark.parametrize("block_ms", [7_000, 100_000, 3_600_000])
def test_debouncing_is_independent_of_block_size(spark, block_ms):
    rng = Random(block_ms)
    orders = [
        (rng.choice(["A", "B", None]), rng.randrange(400) * 2_500) for _ in range(300)
    ]
    suppressed_counts, last_alert = {}, {}
    for record_id, (symbol, ms) in sorted(
        enumerate(orders, 1), key=lambda o: (o[1][1], o[0])
    ):
        if symbol in last_alert and ms < last_alert[symbol][1] + 60_000:
            suppressed_counts[last_alert[symbol][0]] += 1
        else:
            suppressed_counts[record_id], last_alert[symbol] = 0, (record_id, ms)
    source_df = envelopes(
        spark, [make_delivery(ms, make_order(symbol)) for symbol, ms in orders]
    )
    actual_df = debounced_alerts(source_df, AlertRule(threshold=0), block_ms=block_ms)
    assert rows(actual_df, "record_id", "held_back") == sorted(
        suppressed_counts.items()
    )


@pytest.mark.parametrize("block_tickets", [3, 150, 1_000_000])
def test_limit_check_matches_sequential_reference(spark, block_tickets):
    rng = Random(0)
    rule = AlertRule(window_ms=100, threshold=100)
    scenarios = {
        "saturated": (500, 300, 120),
        "mostly calm": (900, 3_000, 30),
        "instant": (400, 1, 9),
    }
    orders = [
        (
            symbol,
            rng.randrange(-span, span) * 5,
            rng.randint(1, max_quantity),
            Decimal(1),
        )
        for symbol, (count, span, max_quantity) in scenarios.items()
        for _ in range(count)
    ]
    orders += [("far out", ms, 60, Decimal(1)) for ms in (-(2**63), 2**63 - 1) * 2]
    tickets = [(order_id, *ticket) for order_id, ticket in enumerate(orders)]
    expected, accepted = [], []
    for order_id, symbol, ms, amount, _ in sorted(tickets, key=lambda t: (t[2], t[0])):
        used_notional = sum(
            a for s, ts, a in accepted if s == symbol and ts >= ms - rule.window_ms
        )
        expected.append(
            (order_id, used_notional, used_notional + amount <= rule.threshold)
        )
        accepted += [(symbol, ms, amount)] if expected[-1][2] else []
    schema = "order_id bigint, symbol string, order_ms bigint, quantity int, price decimal(18,2)"
    actual_df = pretrade_limit_check(
        spark.createDataFrame(tickets, schema), rule, block_tickets
    )
    assert rows(actual_df, "order_id", "used_notional", "accepted") == sorted(expected)


def test_tiled_join_finds_each_self_cross_exactly_once(spark, awkward_data):
    tiled_df = self_cross_fills(tables.envelopes(spark, awkward_data), fills_per_tile=1)
    assert_same_result(
        tiled_df, run_sql(sql.load_statement("self_cross_fills"), awkward_data)
    )
