"""Tests for log and delivery checks on small synthetic inputs with hand-computed results."""

from tapewatch.functions.times import HOUR_MS
from tapewatch.plans import intake
from tests.builders import (
    make_delivery,
    log_time,
    make_message,
    make_order,
    with_invalid_timestamp,
)


def make_log_rows(file_name: str, lines: list[str], first_id: int = 1) -> list[tuple]:
    return [(first_id + i, "h", file_name, i + 1, line) for i, line in enumerate(lines)]


def test_load_symbol_universe(answer):
    lines = ["Symbol,Name", "AAA,A", "", ",B", '"C,D",E', "symbol", "AAA", "Symbol"]
    result = answer(intake.load_symbol_universe, symbol_lines=list(enumerate(lines, 1)))
    assert result == [(2, "AAA", 4), (5, '"C', 4), (6, "symbol", 4), (7, "AAA", 4)]


def test_log_file_inventory(answer):
    lines = [
        f"{log_time(5)} s é",
        "",
        f"{log_time(4)} S",
        f"{log_time(4)}  x",
        "noon t x",
    ]
    log_rows = make_log_rows("fix.log.1", lines) + make_log_rows(
        "FIX.LOG.1", ["#"], first_id=9
    )
    assert answer(intake.log_file_inventory, fix_log_lines=log_rows) == [
        ("h", "FIX.LOG.1", False, 1, 2, 0, 0, None, None, 0),
        ("h", "fix.log.1", True, 5, 29 + 1 + 26 + 27 + 9, 3, 2, 4, 5, 1),
    ]


def test_validate_log_lines(answer):
    timestamp, message = log_time(0), "8=X|10=000|"
    invalid_lines = {
        "blank": "",
        "too_few_pieces": f"{timestamp}\t1@a {message}",
        "bad_time": f"{timestamp}Z 1@a {message}",
        "bad_session": f"{timestamp} 1@ {message}",
        "bad_start": f"{timestamp} 1@a  {message}",
        "bad_end": f"{timestamp} 1@a {message} ",
        "glued": f"{timestamp} 1@a {message}10=000|",
    }
    log_rows = make_log_rows(
        "fix.log.1", [*invalid_lines.values(), *[f"{timestamp} 1@a {message}"] * 2]
    )
    expected = [
        (n, "h", "fix.log.1", n, reason) for n, reason in enumerate(invalid_lines, 1)
    ]
    assert answer(intake.validate_log_lines, fix_log_lines=log_rows) == expected


def test_decode_failure_profile(answer):
    messages = [None, "55=AAA|", "|55=aaa|58=a b|38=|44=1..2|54=5|"] + [
        "|55=a|55=A|38=1|44=.5|"
    ] * 2
    assert answer(
        intake.decode_failure_profile,
        [make_delivery(0, message) for message in messages],
    ) == [
        ("Other", "Price", 5, 2, 2, 1),
        ("Other", "Quantity", 5, 2, 2, 1),
        ("Other", "SideSign", 5, 0, 4, 1),
        ("Other", "Symbol", 5, 2, 2, 1),
        ("Other", "Text", 5, 0, 4, 1),
    ]


def test_message_layout_census(answer):
    history = [
        make_delivery(9, "8=X|35=AE|07=|x1=2|07=b"),
        make_delivery(3, "8=|35=AE|07=a=b|07=|", None),
        make_delivery(5, None),
        make_delivery(6, "text", "2@a"),
    ]
    assert answer(intake.message_layout_census, history) == [
        (None, "", 2, 2, 5, 6, 3),
        ("AE", "8,35,07,07", 2, 1, 3, 9, 1),
    ]


def test_delivery_lag_by_host(answer):
    history = [
        make_delivery(5, "x", "1@a@b", lag)
        for lag in (-1, 0, 1_000, 1_001, 10_000, 10_001)
    ]
    history += [make_delivery(HOUR_MS - 1, "x", "no host", 1)] * 2 + [
        with_invalid_timestamp(make_delivery(0, "x"))
    ]
    assert answer(intake.delivery_lag_by_host, history) == [
        (None, HOUR_MS, 2, 1, 1, 1, 0, 0, 0),
        ("a@b", 0, 6, 1_000, 10_001, 10_001, 1, 3, 1),
    ]


def test_reconcile_logs_with_stream(answer):
    log_entries = ["a x", "a x", "b x", "b y", "c x", "torn"]
    log_rows = make_log_rows(
        "fix.log.1", [f"{log_time(0)} {entry}" for entry in log_entries]
    )
    streamed = [("a", "x"), ("a", "x"), ("a", "z"), ("b", "x"), ("d", "x"), ("e", None)]
    history = [make_delivery(0, message, session) for session, message in streamed]
    assert answer(
        intake.reconcile_logs_with_stream, history, fix_log_lines=log_rows
    ) == [
        ("a", 1, 0, 1, 1, "complete"),
        ("b", 1, 1, 0, 0, "lost_lines"),
        ("c", 0, 1, 0, 0, "never_shipped"),
        ("d", 0, 0, 1, 0, "no_file"),
    ]


def test_sequence_breaks(answer):
    events = [
        (0, 6),
        (0, 5),
        (1, 9),
        (2, 9),
        (3, 2),
        (4, 1),
        (5, 1),
        (6, 2),
        (7, "1" * 19),
    ]
    history = [
        make_delivery(ms, make_message({35: 0, 34: seq, 49: "S"})) for ms, seq in events
    ]
    history.append(make_delivery(8, make_message({35: 0, 34: 50, 49: "S", 43: "Y"})))
    assert answer(intake.sequence_breaks, history) == [
        (3, "1@a", "S", 1, 6, 9, "gap", 2),
        (4, "1@a", "S", 2, 9, 9, "repeat", 0),
        (5, "1@a", "S", 3, 9, 2, "backward", 0),
        (6, "1@a", "S", 4, 2, 1, "reset", 0),
        (7, "1@a", "S", 5, 1, 1, "repeat", 0),
    ]


def test_session_peak_rate(answer):
    events = [(0, "a"), (999, None), (1_000, "b"), (60_000, "😀" * 40)]
    history = [make_delivery(ms, message, None) for ms, message in events * 2]
    assert answer(intake.session_peak_rate, history) == [(None, 2, 999, 68, 3)]
