"""Tests for trading reports on small synthetic inputs with hand-computed results."""

from datetime import date
from decimal import Decimal

from pytest import approx

from tapewatch.functions.times import DAY_MS, HOUR_MS
from tapewatch.plans import alerting, estimates, trading
from tests.builders import (
    make_delivery,
    log_time,
    make_message,
    make_order,
    make_reply,
    with_invalid_timestamp,
)

DAY_1, DAY_2 = date(2024, 1, 1), date(2024, 1, 2)
BILLION = 1_000_000_000
RESENT_FILL = make_message({35: 8, 43: "Y", 38: 100, 44: 99, 54: 2, 55: "AAA"})


def test_broker_service_levels(answer):
    def make_request(ms, order_id):
        return make_delivery(ms, make_message({35: "D", 56: "B", 11: order_id}))

    history = [
        make_request(0, 1),
        make_request(0, 2),
        make_request(0, 3),
        make_request(DAY_MS - 1, 4),
        make_delivery(DAY_MS, make_order()),
    ]
    history += [
        make_delivery(0, make_reply(order_id=1)),
        make_delivery(60_000, make_reply(order_id=2, kind="j")),
        make_delivery(60_000, make_reply(order_id=2)),
        make_delivery(60_001, make_reply(order_id=3)),
        make_delivery(DAY_MS + 2, make_reply(order_id=4)),
    ]
    assert answer(trading.broker_service_levels, history) == [
        (None, DAY_2, 1, 0, 0, 1, None, None, None, None),
        ("B", DAY_1, 4, 2, 1, 1, 20_001.0, 3, 60_000, 60_000),
    ]


def test_execution_report_table(answer):
    fields = {35: 8, 49: "S", 37: "007", 41: "01", 17: "9", 39: 2, 151: 0, 14: 5, 32: 5}
    fields |= {
        6: "1.005",
        31: "1.01",
        38: 5,
        44: "1.01",
        55: "AAA",
        60: f"{log_time(7)}999",
    }
    valid = make_message(fields)
    malformed = make_message(fields | {32: 2**31, 6: "1..2", 60: "noon"})
    history = [make_delivery(0, valid)] * 2 + [
        with_invalid_timestamp(make_delivery(0, malformed)),
        make_delivery(0, make_order()),
    ]
    identifiers = ("1@a", "AAA", "S", "007", "01", "9")
    price = Decimal("1.01")
    assert answer(trading.execution_report_table, history) == [
        (1, *identifiers, 5, 5, 0, price, price, 7, True),
        (3, *identifiers, None, 5, 0, price, None, None, False),
    ]


def test_minute_bars(answer):
    fills = [
        (59_999, 1, 2),
        (0, 1, 5),
        (0, 2, 9),
        (59_999, 4, 3),
        (60_000, 1, 7),
        (1, 5, 0),
    ]
    history = [
        make_delivery(ms, make_reply("AAA", quantity, price))
        for ms, quantity, price in fills
    ]
    history += [
        history[0],
        make_delivery(1, RESENT_FILL),
        make_delivery(1, make_reply(None)),
    ]
    assert answer(trading.minute_bars, history) == [
        ("AAA", 0, 5, 9, 2, 3, 4, 8, 37, 4.625),
        ("AAA", 60_000, 7, 7, 7, 7, 1, 1, 7, 7.0),
    ]


def test_running_positions(answer):
    history = [
        make_delivery(DAY_MS, make_reply(quantity=1, price=4)),
        make_delivery(0, make_reply(quantity=10, price=2)),
        make_delivery(0, make_reply(quantity=15, price=3, side=2)),
        make_delivery(1, RESENT_FILL),
        make_delivery(1, make_reply(side=5)),
        make_delivery(1, make_reply(kind="j")),
        make_delivery(1, make_reply(), None),
    ]
    assert answer(trading.running_positions, history) == [
        (1, "1@a", "AAA", DAY_MS, -4, 21),
        (2, "1@a", "AAA", 0, 10, -20),
        (3, "1@a", "AAA", 0, -5, 25),
    ]


def test_order_replace_chains(answer):
    requests = [("D", "a", None), ("G", "b", "a"), ("G", "b", "b"), ("F", "c", "b")]
    requests += [("G", "d", "e"), ("F", "e", "d"), ("F", "f", "a")]
    history = [
        make_delivery(0, make_message({35: msg_type, 11: order_id, 41: orig_id}))
        for msg_type, order_id, orig_id in requests
    ]
    assert answer(trading.order_replace_chains, history) == [
        (2, "1@a", "G", 1, 1, True),
        (3, "1@a", "G", 1, 2, True),
        (4, "1@a", "F", 1, 3, True),
        (5, "1@a", "G", 5, 0, False),
        (6, "1@a", "F", 5, 1, False),
        (7, "1@a", "F", 1, 1, True),
    ]


def test_sector_rollup(answer):
    tickers = [
        (2, "AAA,A,Later"),
        (1, 'AAA,"A, Inc",Tools'),
        (3, "BBB,Food"),
        (4, "CCC,C,"),
    ]
    messages = [
        make_order(),
        make_reply(price=2),
        RESENT_FILL,
        make_order("BBB", price=None),
        make_reply("CCC", kind="j"),
    ]
    history = [make_delivery(0, message) for message in messages]
    assert answer(trading.sector_rollup, history, symbol_lines=tickers) == [
        (DAY_1, "sector", "Tools", None, 1, 100, 200, 0),
        (DAY_1, "sector", "Unknown", None, 1, 0, 0, 100),
        (DAY_1, "symbol", "Tools", "AAA", 1, 100, 200, 0),
        (DAY_1, "symbol", "Unknown", "BBB", 1, 0, 0, 0),
        (DAY_1, "symbol", "Unknown", "CCC", 0, 0, 0, 100),
        (DAY_1, "total", None, None, 2, 100, 200, 100),
    ]


def test_symbol_coverage(answer):
    tickers = list(enumerate(["Symbol,Name", "AAA,A", "AAA", " BBB,B", ""]))
    history = [make_delivery(0, make_order())] * 2 + [
        with_invalid_timestamp(make_delivery(0, make_order())),
        make_delivery(0, make_order("aa")),
    ]
    assert answer(trading.symbol_coverage, history, symbol_lines=tickers) == [
        (" BBB", 1, 0, "idle", False),
        ("AAA", 2, 2, "traded", True),
        ("aa", 0, 1, "unlisted", False),
    ]


def test_top_symbols_by_hour(answer):
    history = [make_delivery(0, make_order(symbol, 1)) for symbol in "KJIHGFEDCBA"]
    history += [
        make_delivery(HOUR_MS - 1, make_order("K", 5, side=2)),
        make_delivery(HOUR_MS, make_order("A", 3)),
    ]
    tied_rows = [
        (0, rank, symbol, 1, 1, 1 / 16) for rank, symbol in enumerate("ABCDEFGHI", 2)
    ]
    expected = [(0, 1, "K", 2, 6, 6 / 16), *tied_rows, (HOUR_MS, 1, "A", 1, 3, 1.0)]
    assert answer(trading.top_symbols_by_hour, history) == expected


def test_off_market_orders(answer):
    history = [
        make_delivery(0, make_reply(price=50)),
        make_delivery(0, make_reply(price=10), "2@a"),
    ]
    orders = [(0, 20), (1, 11), (1, "11.01"), (2, 9), (300_000, 5), (300_001, 5)]
    history += [make_delivery(ms, make_order(price=price)) for ms, price in orders]
    assert answer(
        trading.off_market_orders, [*history, make_delivery(1, RESENT_FILL)]
    ) == [
        (5, "AAA", Decimal("11.01"), 2, 10, approx(0.101)),
        (7, "AAA", 5, 2, 10, -0.5),
    ]


def test_self_cross_fills(answer):
    sells = [
        make_delivery(ms, make_reply(side=2)) for ms in (-1, 0, 5_000, 10_000, 10_001)
    ]
    unmatched = [
        make_delivery(5_000, message)
        for message in (RESENT_FILL, make_reply(quantity=5, side=2))
    ]
    assert answer(
        trading.self_cross_fills,
        [make_delivery(5_000, make_reply()), *sells, *unmatched],
    ) == [
        (1, 3, "1@a", "AAA", 100, -5_000),
        (1, 4, "1@a", "AAA", 100, 0),
        (1, 5, "1@a", "AAA", 100, 5_000),
    ]


def test_reject_storm_alerts(answer):
    times = (0, 0, 0, 0, 60_000, 60_001)
    history = [
        make_delivery(ms, make_reply(order_id=n, kind="j"))
        for n, ms in enumerate(times)
    ]
    history += [make_delivery(0, make_reply(order_id=n)) for n in range(16)] + [
        make_delivery(0, RESENT_FILL)
    ]
    assert answer(trading.reject_storm_alerts, history) == [(5, "1@a", 60_000, 21, 5)]


def test_net_notional_alerts(answer):
    orders = [(0, BILLION, 1), (60_000, 1, 1), (60_001, BILLION + 1, 2), (60_002, 9, 5)]
    orders += [(60_002, 1, 2)] * 2
    history = [
        make_delivery(ms, make_order(None, 1, price, side))
        for ms, price, side in orders
    ]
    assert answer(alerting.net_notional_alerts, history) == [
        (2, None, 60_000, BILLION + 1, 0, BILLION + 1),
        (5, None, 60_002, 1, BILLION + 3, -BILLION - 2),
        (6, None, 60_002, 1, BILLION + 3, -BILLION - 2),
    ]


def test_unusual_order_sizes(answer):
    sizes = [399, 400, 1_600, 1_601] + [1_000] * 16
    history = [
        make_delivery(ms, make_order(quantity=size)) for ms, size in enumerate(sizes)
    ]
    history += [row | {"fixlog_session": "one order short"} for row in history[:19]]
    assert answer(estimates.unusual_order_sizes, history) == [
        (1, "1@a", 399, 1_000, 100, approx(-6.01)),
        (4, "1@a", 1_601, 1_000, 100, approx(6.01)),
    ]


def test_latency_load_model(answer):
    orders = [
        (0, 5, "1@a"),
        (1_000, 8, "1@a"),
        (5_000, 1_001, "1@a"),
        (0, 1_000, "1@b@c"),
    ]
    history = []
    for n, (ms, latency, session) in enumerate(orders):
        history.append(make_delivery(ms, make_order(order_id=n), session))
        history.append(make_delivery(ms + latency, make_reply(order_id=n), session))
    assert answer(estimates.latency_load_model, history) == [
        ("a", 2, 1.5, 6.5, approx(2.0), approx(3.0)),
        ("b@c", 1, 1.0, 1_000.0, None, None),
    ]
