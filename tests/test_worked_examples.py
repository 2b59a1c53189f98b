"""Tests of boundaries, ties and nulls on small synthetic inputs with hand-computed results."""

from datetime import date
from decimal import Decimal

from tapewatch.functions.times import DAY_MS, HOUR_MS
from tapewatch.plans import alerting, intake, trading
from tests.builders import (
    make_delivery,
    make_timestamp,
    log_time,
    make_message,
    make_order,
    make_reply,
    rows,
    with_invalid_timestamp,
)

DAY_1 = date(2024, 1, 1)
DAY_2 = date(2024, 1, 2)
DAY_4 = date(2024, 1, 4)
MILLION = 1_000_000


def make_order_in_millions(
    millions: int, symbol: str | None = "AAA", order_id: int = 1
) -> str:
    return make_order(symbol, quantity=millions, price=MILLION, order_id=order_id)


def test_session_report(answer):
    history = [
        make_delivery(2_500, "é😀"),
        make_delivery(0, None),
        with_invalid_timestamp(make_delivery(9, "abcd")),
    ]
    history += [make_delivery(7, "x", "")] * 2 + [
        with_invalid_timestamp(make_delivery(0, "", None))
    ]
    assert answer(intake.session_report, history) == [
        (None, None, None, 1, None, None, 28, 28.0),
        ("", log_time(7), log_time(7), 2, 0.0, None, 58, 29.0),
        ("1@a", log_time(0), log_time(2_500), 3, 2.5, 1.2, 90, 30.0),
    ]


def test_order_lifecycle(answer):
    history = [
        make_delivery(0, make_order()),
        make_delivery(10, make_order(quantity=None)),
        make_delivery(60_000, make_reply(kind="j")),
        make_delivery(60_000, make_reply()),
        make_delivery(60_000, make_reply()),
        make_delivery(60_001, make_reply()),
        make_delivery(5, make_order(order_id="01")),
        make_delivery(4, make_reply(order_id="01")),
        make_delivery(0, make_order(), None),
        make_delivery(0, make_reply(), None),
    ]
    assert answer(trading.order_lifecycle, history) == [
        (1, "1@a", "1", "AAA", 100, 0, 2, "rejected", 3, 60_000),
        (2, "1@a", "1", "AAA", None, 10, 3, "rejected", 3, 59_990),
        (7, "1@a", "01", "AAA", 100, 5, 0, "unanswered", None, None),
        (9, None, "1", "AAA", 100, 0, 0, "unanswered", None, None),
    ]


def test_reply_exceptions(answer):
    history = [
        make_delivery(0, make_order(price=None)),
        make_delivery(0, make_order(price=7)),
        make_delivery(0, make_reply(price=None)),
        make_delivery(60_000, make_reply(quantity=5, side=2)),
        make_delivery(60_001, make_reply(price=None)),
    ]
    assert answer(trading.reply_exceptions, history) == [
        (4, "1@a", "mismatch", 1, "Quantity,Price,Side"),
        (5, "1@a", "orphan", None, None),
    ]


def test_open_order_exposure(answer):
    history = [
        make_delivery(0, make_order(order_id=1)),
        make_delivery(10, make_reply(order_id=1)),
        make_delivery(10, make_order(order_id=2, price=None)),
        make_delivery(60_011, make_order(order_id=3, price=5)),
        make_delivery(200_000, make_order(order_id=4, price=5)),
        make_delivery(0, make_order(), "2@a"),
        make_delivery(60_000, make_order(order_id=2), "2@a"),
    ]
    expected = [("1@a", 2, 500, 60_011), ("2@a", 2, 200, 60_000)]
    assert answer(trading.open_order_exposure, history) == expected


def test_fifo_realized_pnl(answer):
    history = [
        make_delivery(0, make_reply(quantity=100, price=10)),
        make_delivery(0, make_reply(quantity=100, price=12)),
        make_delivery(5, make_reply(quantity=150, price=15, side=2)),
        make_delivery(
            6, make_message({35: 8, 43: "Y", 38: 1, 44: 1, 54: 2, 55: "AAA"})
        ),
        make_delivery(9, make_reply("BBB", 10, 7)),
        make_delivery(0, make_reply("BBB", 30, 5, side=2)),
        make_delivery(0, make_reply("CCC", 1, 2)),
        make_delivery(0, make_reply("CCC", 1, 2, side=5)),
    ]
    assert answer(trading.fifo_realized_pnl, history) == [
        ("1@a", "AAA", 150, 650, 50, 600),
        ("1@a", "BBB", 10, -20, -20, -100),
        ("1@a", "CCC", 0, 0, 1, 2),
    ]


def test_end_of_day_close(answer):
    history = [
        make_delivery(0, make_reply(quantity=10, price=5)),
        make_delivery(0, make_reply(quantity=4, price=6, side=2), "2@a"),
        make_delivery(DAY_MS, make_reply("BBB", 1, 3)),
        make_delivery(DAY_MS + 1, make_reply("BBB", 1, 4, side=2)),
        make_delivery(3 * DAY_MS, make_reply(quantity=4, price=8), "2@a"),
        make_delivery(2 * DAY_MS, make_reply(price=99), None),
    ]
    assert answer(trading.end_of_day_close, history) == [
        ("1@a", "AAA", DAY_1, 0, 10, 6, -50, 60, 10),
        ("1@a", "AAA", DAY_2, 10, 10, 6, 0, 60, 0),
        ("1@a", "AAA", DAY_4, 10, 10, 8, 0, 80, 20),
        ("1@a", "BBB", DAY_2, 0, 0, 4, 1, 0, 1),
        ("2@a", "AAA", DAY_1, 0, -4, 6, 24, -24, 0),
        ("2@a", "AAA", DAY_2, -4, -4, 6, 0, -24, 0),
        ("2@a", "AAA", DAY_4, -4, 0, 8, -32, 0, -8),
    ]


def test_run_audit(answer):
    node = "vm-a.test.invalid"
    runs = [
        (2, "1", node, make_timestamp(0), 1, 200, None, None),
        (1, "1", node, make_timestamp(0), 1, None, None, None),
        (3, "1", node, make_timestamp(100_000), None, -5, None, None),
    ]
    history = [
        make_delivery(-1, make_order()),
        make_delivery(0, make_order()),
        make_delivery(60_000, make_reply()),
    ]
    history += [make_delivery(60_001, make_reply(kind="j"))] * 2 + [
        make_delivery(100_000, make_order())
    ]
    assert answer(intake.run_audit, history, session_runs=runs) == [
        (1, "1@a", 1, 1, 1, 1, 0.0, 0.5),
        (2, "1@a", 0, 0, 0, 0, 1.0, None),
        (3, "1@a", 1, 0, 0, 0, 0.0, None),
    ]


def test_validate_messages(answer):
    messages = [
        None,
        "8=X|9=5|35=é|10=000|",
        "8=X|9=6|35=0|10=999|",
        "8=X|9=5|35=0|10=00|",
        make_order(),
    ]
    assert answer(
        intake.validate_messages, [make_delivery(0, message) for message in messages]
    ) == [
        (1, "unframed", None, None, None),
        (2, "ok", 5, 5, None),
        (3, "bad_length", 6, 5, None),
        (4, "unframed", None, None, None),
        (5, "missing_tags", 34, 34, "34,49,56,52,40,59,58,60"),
    ]


def test_recover_log_entries(spark, answer, tmp_path):
    timestamp = "2024-01-01T00:00:00.5"
    message = "8=X|58=a b|10=000|"
    valid_line = f"{timestamp} s {message}"
    lines = [
        valid_line,
        f"junk{timestamp} s 8=cut{valid_line}10=111| more",
        "20240101-00:00:00.5\t s  8=X\x0158=a b\x0110=000\x01",
        valid_line.replace("01-01", "02-30"),
        "# note",
    ]
    log_rows = [(n, "h", "fix.log.1", n, line) for n, line in enumerate(lines, 1)]

    def query(spark, data_dir):
        return intake.recover_log_entries(spark, data_dir, target=data_dir)

    assert answer(
        query, fix_log_lines=[*log_rows, (9, "h", "FIX.LOG.1", 1, valid_line)]
    ) == [
        (1, 1, timestamp, "s", message, False),
        (2, 2, timestamp, "s", message, True),
        (3, 1, timestamp, "s", message, True),
    ]
    quarantine = spark.read.parquet(f"{tmp_path}/envelopes/outcome=quarantine")
    assert rows(quarantine, "line_no", "entry_no", "reason", "text") == [
        (2, 1, "cut_message", f"{timestamp} s 8=cut"),
        (4, 1, "bad_time", lines[3]),
        (5, None, "no_entry", "# note"),
    ]


def test_alert_episodes(answer):
    orders = [
        (0, 1_000),
        (1, 1),
        (60_001, 1_000),
        (90_000, 0),
        (150_001, 2_000),
        (150_001, 1),
    ]
    history = [
        make_delivery(ms, make_order_in_millions(millions, None))
        for ms, millions in orders
    ]
    assert answer(alerting.alert_episodes, history) == [
        (None, 1, 60_001, 2, 1_001 * MILLION, 1),
        (None, 150_001, 150_001, 2, 2_001 * MILLION, 150_001),
    ]


def test_peak_exposure_contributors(answer):
    history = [
        make_delivery(-60_001, make_order_in_millions(100), "too early"),
        make_delivery(-60_000, make_order_in_millions(500), None),
        make_delivery(0, make_order_in_millions(1_500)),
        make_delivery(0, make_order(price=None), "2@a"),
        make_delivery(HOUR_MS, make_order_in_millions(2_000), "equal but later"),
    ]
    assert answer(alerting.peak_exposure_contributors, history) == [
        ("AAA", 0, None, 2_000 * MILLION, 1, 500 * MILLION, 0.25),
        ("AAA", 0, "1@a", 2_000 * MILLION, 1, 1_500 * MILLION, 0.75),
        ("AAA", 0, "2@a", 2_000 * MILLION, 1, 0, 0.0),
    ]


def test_alert_threshold_backtest(answer):
    history = [
        make_delivery(ms, make_order_in_millions(250)) for ms in (0, 10_000, 70_000)
    ]
    result = answer(
        alerting.alert_threshold_backtest,
        [*history, make_delivery(0, make_order_in_millions(251, None))],
    )
    assert len(result) == 15
    assert [row for row in result if any(row[2:])] == [
        (10_000, 250 * MILLION, 2, 2, 2),
        (60_000, 250 * MILLION, 3, 2, 3),
        (300_000, 250 * MILLION, 3, 2, 3),
        (300_000, 500 * MILLION, 1, 1, 1),
    ]


def test_alert_restatement(answer):
    history = [
        *[make_delivery(0, make_order_in_millions(600))] * 2,
        make_delivery(0, make_order_in_millions(600, "BBB")),
        make_delivery(1, make_order_in_millions(600, "BBB"), lag=60_000),
        make_delivery(0, make_order_in_millions(1_001, None)),
        with_invalid_timestamp(make_delivery(0, make_order_in_millions(1, None))),
    ]
    assert answer(alerting.alert_restatement, history) == [
        (1, "AAA", 1_200 * MILLION, 600 * MILLION, "false_alarm"),
        (4, "BBB", 600 * MILLION, 1_200 * MILLION, "missed"),
        (5, None, 1_002 * MILLION, 1_001 * MILLION, "confirmed"),
    ]


def test_linked_alert_sessions(answer):
    orders = [
        (0, "c"),
        (59_999, "b"),
        (120_000, "b"),
        (120_001, "B"),
        (60_000, "a"),
        (60_000, None),
    ]
    history = [
        make_delivery(ms, make_order_in_millions(2_000), session)
        for ms, session in orders
    ]
    expected = [("B", 1, "B", 3), ("a", 1, "a", 1), ("b", 2, "B", 3), ("c", 1, "B", 3)]
    assert answer(alerting.linked_alert_sessions, history) == expected


def test_resend_audit(answer):
    def make_report(ms, poss_dup=None, quantity=None):
        return make_delivery(
            ms, make_message({35: 8, 34: 7, 49: "S", 43: poss_dup, 38: quantity})
        )

    history = [
        make_report(5, "Y"),
        make_report(5),
        make_report(6, "Y", 1),
        make_report(4, "Y"),
        make_report(DAY_MS, "Y"),
    ]
    assert answer(intake.resend_audit, history) == [
        (1, "1@a", "S", 7, 2, "repeat"),
        (3, "1@a", "S", 7, 2, "altered"),
        (4, "1@a", "S", 7, None, "no_original"),
        (5, "1@a", "S", 7, None, "no_original"),
    ]


def test_order_to_trade_ratios(answer):
    history = [
        make_delivery(ms, make_message({35: msg_type}))
        for ms, msg_type in enumerate("DGF88j")
    ]
    history += [
        history[0],
        make_delivery(9, make_message({35: "D", 43: "Y"})),
        make_delivery(DAY_MS, make_order()),
    ]
    expected = [("1@a", DAY_1, 1, 1, 1, 2, 1.5), ("1@a", DAY_2, 1, 0, 0, 0, None)]
    assert answer(trading.order_to_trade_ratios, history) == expected


def test_sink_throughput(answer):
    arrivals = [
        (1, 0, "{}"),
        (1, 0, "{}"),
        (2, 999, None),
        (3, 1_000, "éé"),
        (4, HOUR_MS, ""),
    ]
    records = [
        (n, make_timestamp(ms), "s", None, payload) for n, ms, payload in arrivals
    ]
    expected = [("s", 0, 3, 6, 1, 2, 1, 2, 4), ("s", HOUR_MS, 1, 0, 0, 1, 0, 1, 0)]
    assert answer(intake.sink_throughput, shipped_records=records) == expected


def test_double_booked_tickets(answer):
    bookings = [
        (2, 0, 1),
        (1, 0, 1),
        (3, 1_000, 1),
        (4, 2_001, 1),
        (5, 0, 2),
        (6, 0, None),
    ]
    tickets = [
        (n, "1", "a", ms, "AAA", 100, Decimal(1), side, 0) for n, ms, side in bookings
    ]
    result = answer(trading.double_booked_tickets, order_tickets=tickets)
    assert [row[:3] for row in result] == [(2, 1, 0), (3, 2, 1_000)]
