"""A small data folder in which rare cases are common.

Everything is made up for the tests, and much of it is corrupted on purpose. A few sessions, ids
and symbols share a coarse grid of times around three midnights, so ties, reused ids and gaps of
exactly a window occur all the time.
"""

from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tapewatch.schemas import ENVELOPE_FIELDS, SHORT_ENVELOPE_FIELDS
from tests.builders import (
    ENVELOPES_SCHEMA,
    TIMESTAMP_TYPE,
    START_MS,
    make_timestamp,
    log_time,
    make_message,
)

DAY_MS = 86_400_000

# 2024-03-10T02:30, a clock time that does not exist in the test session's zone.
DST_GAP_MS = 69 * DAY_MS + 9_000_000

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
WORDS = pa.list_(pa.string())


def biased_choice(random: Random, usual: list, rare: list, chance: float = 0.08):
    return random.choice(rare if random.random() < chance else usual)


def random_time_ms(random: Random) -> int:
    centre = biased_choice(random, [0, 0, DAY_MS, 2 * DAY_MS], [DST_GAP_MS], 0.03)
    step = biased_choice(random, list(range(-18, 19)), list(range(-140, 141)), 0.3)
    return centre + step * 5_000 + biased_choice(random, [0], [-1, 1, 999, 1_000], 0.3)


def corrupt(random: Random, text: str) -> str | None:
    return random.choice(
        [
            None,
            "",
            text[: random.randrange(len(text))],
            text + text,
            text + " ",
            text.replace("|", "\x01"),
            text.replace("|9=", "|9=1"),
            text.replace("|55=", "|155="),
            text.replace("|38=", "|38=x|038=7||=3|1234567890=4|38="),
            text.replace("|44=", "|44=|44="),
            text.replace("|35=", "|35=AE|35="),
            text.replace("|54=", '|58=naïve "😀" \\ \t \x85 text|54='),
            text.replace("|54=", "|58=" + "long " * 2_000 + "|54="),
        ]
    )


def generate_request_and_replies(
    random: Random,
) -> list[tuple[int, str | None, str | None]]:
    """A request and up to two replies, as (log time, session, message)."""
    sessions = ["1@a", "1@a", "1@a", "2@a", "3@b"], [
        None,
        "",
        "1@A",
        "nohost",
        "4@",
        "5@é@x/..",
    ]
    ms = random_time_ms(random)
    session = biased_choice(random, *sessions)
    terms = {
        38: biased_choice(
            random, [100, 100, 200, 300, 10_000], [None, 0, "007", -5, 2**31 - 1, 2**31]
        ),
        44: biased_choice(
            random,
            ["50000", "55000.00", "55000.01", "1.5", "25000."],
            [None, ".", "1..2", "0", ".005", "12.345", "-1", "9" * 14, "9" * 17],
        ),
        54: biased_choice(random, [1, 2], [None, 5, 12]),
        55: biased_choice(
            random, ["AAA", "AAA", "B.B", "C"], [None, "aaa", "A1", "NEW", "É"]
        ),
    }
    order_id = biased_choice(random, list(range(1, 12)), [None, "01"])

    def logged(
        at: int, sender: str, fields: dict
    ) -> tuple[int, str | None, str | None]:
        header = {
            34: biased_choice(
                random, list(range(1, 150)), [None, 0, "x", "9" * 18, "9" * 19]
            ),
            49: biased_choice(random, [sender], [None]),
            56: biased_choice(random, ["X", "Y"], [None]),
            52: log_time(at),
            43: biased_choice(random, [None], ["Y", "N"]),
        }
        rest = {40: 2, 59: 0, 58: "Hi", 60: log_time(at)}
        text = make_message({35: None, **header, **terms, **fields, **rest})
        return at, session, corrupt(random, text) if random.random() < 0.08 else text

    kind = biased_choice(random, ["D"], ["G", "G", "G", "F", "5", "0"], 0.3)
    lines = [
        logged(
            ms,
            "CLIENT",
            {35: kind, 11: order_id, 41: random.choice([None, *range(12)])},
        )
    ]
    for _ in range(random.choice([0, 1, 1, 1, 2])):
        delay = random.choice([-1, 0, 0, 7, 1_000, 1_001, 5_000, 5_001, 60_000, 60_001])
        amounts = {14: terms[38], 32: terms[38], 6: terms[44], 31: terms[44]}
        fill = {17: order_id, 39: 2, 151: 0, **amounts}
        slip = biased_choice(random, [{}], [{38: 900}, {54: 2, 55: "C"}, {39: 1}], 0.15)
        kind = random.choice(["8", "8", "8", "j"])
        lines.append(
            logged(ms + delay, "BROKER", {35: kind, 41: order_id, **fill, **slip})
        )
    return lines


def generate_deliveries(random: Random, conversations: int) -> list[dict]:
    found = []
    for ms, session, text in (
        line
        for _ in range(conversations)
        for line in generate_request_and_replies(random)
    ):
        time = log_time(ms)
        no_such_day = "2024-02-30" + time[10:]
        odd_times = [
            None,
            "",
            time + "Z",
            time + "999",
            time[:-2],
            time[:-4],
            no_such_day,
        ]
        pieces = dict(
            zip(
                ENVELOPE_FIELDS,
                (biased_choice(random, [time], odd_times), session, text),
            )
        )
        ms += biased_choice(
            random, [0, 500, 10_000, -10_000], [10_001, -10_001, 1_001, DAY_MS], 0.15
        )
        for _ in range(biased_choice(random, [1], [2, 3, 6], 0.15)):
            found.append({"arrived_at": make_timestamp(ms), **pieces})
            ms += random.choice([0, 1, 400_000, 600_000, 600_001])
    random.shuffle(found)
    return [{"record_id": number, **row} for number, row in enumerate(found, 1)]


def payload(random: Random, row: dict) -> str | None:
    values = [row[piece] for piece in ENVELOPE_FIELDS]
    record = dict(zip(random.choice([ENVELOPE_FIELDS, SHORT_ENVELOPE_FIELDS]), values))
    text = json.dumps(record, ensure_ascii=random.random() < 0.5)
    extras = {"fixlog_session": None, "x": {"session": 1}}
    both = json.dumps({**dict(zip(SHORT_ENVELOPE_FIELDS, values)), **extras})
    odd = [
        None,
        "",
        "{}",
        "7",
        text[:-1],
        f"[{text}]",
        f" {text}\n",
        text + "x",
        text + text,
        both,
    ]
    return biased_choice(
        random, [text], [*odd, json.dumps({**record, "fixlog_timestamp": 12})], 0.15
    )


def generate_log_lines(random: Random, sources: list[dict]) -> list[tuple]:
    files = [
        ("a", "fix.log.2024-01-01T00:00:00.000000"),
        ("a", "fix.log.2024-01-01T00:00:00.000000"),
        ("b", "fix.log.2024-01-01T00:00:00.000000"),
        ("", "fix.log."),
        ("_x/..", "fix.log.__a+b %41 [é]{*}.gz"),
        ("k=v", "fix.log.__" + "long" * 80),
        ("a", "FIX.LOG.1"),
        ("a", "fix_log.1"),
        ("a", "notes[1].out"),
    ]
    counts, lines = dict.fromkeys(files, 0), []
    for line_id, row in enumerate(sources, 1):
        line = " ".join(
            row[piece] for piece in ENVELOPE_FIELDS if row[piece] is not None
        )
        odd = [
            "",
            " ",
            "a b",
            "# note",
            f" {line}",
            line.replace(" ", "\t"),
            line + line,
            "\x00",
        ]
        file = random.choice(files)
        counts[file] += 1
        lines.append((line_id, *file, counts[file], biased_choice(random, [line], odd)))
    random.shuffle(lines)
    return lines


def generate_tickets(random: Random, count: int) -> list[tuple]:
    return [
        (
            order_id,
            biased_choice(random, ["1", "1", "2"], [None, "", "1|"], 0.04),
            biased_choice(random, ["a"], [None, "A", "a b", "é/😀"]),
            biased_choice(
                random,
                [START_MS + random_time_ms(random)],
                [None, -1, 0, 32_503_680_000_000],
                0.03,
            ),
            biased_choice(random, ["AAA", "AAA", "B.B"], [None, "", "aaa", " AAA"]),
            biased_choice(random, [100, 1_000, 10_000], [None, 0, -100, 2**31 - 1]),
            biased_choice(
                random,
                [Decimal("50000.00"), Decimal("0.50"), Decimal("1234.00")],
                [None, Decimal("0.00"), Decimal("-0.05"), Decimal("9" * 16)],
            ),
            biased_choice(random, [1, 2], [None, 12]),
            biased_choice(random, list(range(30)), [None], 0.02),
        )
        for order_id in random.sample(range(1, 10 * count), count)
    ]


def runs(random: Random, count: int) -> list[tuple]:
    return [
        (
            run_id,
            random.choice("11234"),
            biased_choice(
                random, ["vm-a.test.invalid", "vm-b.test.invalid"], ["short", ""], 0.2
            ),
            make_timestamp(random_time_ms(random)),
            random.choice([None, 0, 1, 1, 2, -5, 1_441]),
            random.choice([None, 0, 30, 100, 101, -1]),
            random.choice([0, 3_000, 7_000, 60_000]),
            random.choice([None, [], [None], ["X", None, "Y"]]),
        )
        for run_id in range(1, count + 1)
    ]


SYMBOL_LINES = [
    "Symbol,Name,Sector",
    'AAA,"Three, Inc",Kilns',
    "B.B,Only a name",
    "",
    "AAA,Again,Looms",
    "Symbol",
    ",Nameless,Kilns",
    "C,No sector,",
    "aaa,Lower,Looms",
    "IDLE",
]

FLOWS = [
    (1, "fix.log.*", "intake", False, 1_000, list(ENVELOPE_FIELDS), " "),
    (2, "fix.log.__*", "cold/store", True, None, None, None),
    (3, "fix?log.?", "intake", False, None, ["a.b", "rest"], "|3"),
    (4, "notes[1].*", "notes", False, 5_000, ["whole"], "."),
    (5, "nothing", "notes", False, None, [], ""),
]


def write_edge_case_tables(folder: Path, seed: int) -> None:
    """Write all seven tables into `folder`."""
    random = Random(seed)

    def write(name: str, rows: list[tuple], **columns: pa.DataType) -> None:
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, folder / f"{name}.parquet")

    streamed = generate_deliveries(random, 900)
    elsewhere = generate_deliveries(random, 250) + streamed[:200]
    streamed[-1] |= {"fixlog_message": make_message({35: "D", 58: "two\nlines"})}
    streamed[-2] |= {"fixlog_timestamp": log_time(0) + "\n"}
    pq.write_table(
        pa.Table.from_pylist(streamed, ENVELOPES_SCHEMA),
        folder / "fix_envelopes.parquet",
    )

    records = [
        (n, row["arrived_at"], "s", None, payload(random, row))
        for n, row in enumerate(elsewhere)
    ]
    write(
        "shipped_records",
        records + records[:40],
        record_id=LONG,
        arrived_at=TIMESTAMP_TYPE,
        sink_name=TEXT,
        partition_key=TEXT,
        payload=TEXT,
    )
    write(
        "fix_log_lines",
        generate_log_lines(random, elsewhere),
        line_id=LONG,
        host=TEXT,
        file_name=TEXT,
        line_no=LONG,
        log_line=TEXT,
    )
    write(
        "order_tickets",
        generate_tickets(random, 600),
        order_id=LONG,
        pid=TEXT,
        host=TEXT,
        order_ms=LONG,
        symbol=TEXT,
        quantity=INT,
        price=pa.decimal128(18, 2),
        side_code=INT,
        reject_draw=INT,
    )
    write(
        "session_runs",
        runs(random, 60),
        run_id=LONG,
        pid=TEXT,
        node_name=TEXT,
        started_at=TIMESTAMP_TYPE,
        run_minutes=INT,
        reject_rate=INT,
        spacing_ms=INT,
        symbols=WORDS,
    )
    write("symbol_lines", list(enumerate(SYMBOL_LINES, 1)), line_no=LONG, csv_line=TEXT)
    write(
        "shipper_flows",
        FLOWS,
        flow_id=LONG,
        file_pattern=TEXT,
        sink_name=TEXT,
        random_key=pa.bool_(),
        max_buffer_ms=INT,
        field_names=WORDS,
        field_delimiter=TEXT,
    )
