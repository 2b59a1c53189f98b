"""Tests for parsing FIX fields, timestamps, log lines and JSON. Malformed inputs are synthetic."""

import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tapewatch.functions.text import (
    sha256_digest,
    matches_glob,
    node_host,
    safe_file_name,
)
from tapewatch.functions.times import format_log_time, parse_log_time
from tapewatch.operators.decode import decode_messages
from tapewatch.operators.envelopes import (
    envelope_to_json,
    parse_records,
    split_log_line,
)
from tapewatch.operators.messages import explode_message_fields
from tapewatch.operators.wire import wire_messages
from tapewatch.schemas import ENVELOPE, ENVELOPE_FIELDS, SHORT_ENVELOPE_FIELDS
from tapewatch.session import temporary_settings
from tests.builders import make_delivery, envelopes, make_message, rows

DEFAULT_DECODED_FIELDS = {"MessageType": "Other", "Side": "Other"}

DECODER_CASES = {
    "8=X|35=D|38=100|44=10.50|54=1|55=BRK.B|58=Hi|": {
        "MessageType": "NewOrderSingle",
        "Symbol": "BRK.B",
        "Text": "Hi",
        "Quantity": 100,
        "Price": Decimal("10.50"),
        "Notional": 1050,
        "Side": "Buy",
        "SideSign": 1,
    },
    "|35=8|44=5.|54=2|": {
        "MessageType": "Execution",
        "Price": 5,
        "Side": "Sell",
        "SideSign": -1,
    },
    "8=X|35=j|44=.5|54=5|": {"MessageType": "BusinessReject", "Price": Decimal("0.50")},
    "8=X|35=AE|54=12|55=brk|58=two words|": {},
    "35=D|38=100|55=F": {"Quantity": 100},
    "8=X|135=D|380=0|155=F|": {},
    "|38=100|44=12.345|": {
        "Quantity": 100,
        "Price": Decimal("12.35"),
        "Notional": 1235,
    },
    "|38=-5|44=-1.00|": {},
    "|38=2147483648|44=1..2|": {},
    "|38=١٢|44=99999999999999999|": {},
    "|38=10|44=9999999999999999|": {"Quantity": 10, "Price": 9999999999999999},
    f"|38={'0' * 50}7|44=0.{'9' * 60}|": {"Quantity": 7, "Price": 1, "Notional": 7},
    f"|44={'1' * 100_000}x|44=2|": {"Price": 2},
    "|55=AAA|55=BBB|": {"Symbol": "AAA"},
    "|55=A1|55=BBB|": {"Symbol": "BBB"},
    "|44=|44=2.00|": {},
    "": {},
    None: {},
}

RECORD_CASES = {
    '{"timestamp":"t","session":"s","rawFix":"m"}': ("ok", "t", "s", "m"),
    ' {"fixlog_session":null,"session":"s"}\r\n': ("incomplete", None, "s", None),
    '{"session":"first","session":"last"}': ("incomplete", None, "last", None),
    '{"session":"first","session":null}': ("incomplete", None, None, None),
    '{"SESSION":"s","relay":{"session":"s"}}': ("incomplete", None, None, None),
    '{"timestamp":17,"session":true}': ("incomplete", "17", "true", None),
    '{"rawFix":{"z": [1, "é"]}}': ("incomplete", None, None, '{"z":[1,"é"]}'),
    '{"timestamp":1709562600.123}': ("incomplete", "1709562600.123", None, None),
    '{"session":"1.5E3"}': ("incomplete", None, "1.5E3", None),
    '{"session":"\\u0041\\n","seal":1,"unreadable":2}': (
        "incomplete",
        None,
        "A\n",
        None,
    ),
}

MALFORMED_RECORDS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "[{}]",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
    ),
    *('{},{"seal":"1"}]}', "{'session':'s'}", '{"a":NaN}', '{"a":1,}', '{"a":01}'),
    *('{"session":"\\q"}', '{"session":"\\q}', '{"a":"raw\ttab"}', '{"session":"cut'),
]


def evaluate_expression(spark, expression, texts):
    """Return a dict mapping each input text to the result of the column expression."""
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", expression(col("text"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decoder_parses_valid_fields_and_nulls_invalid_fields(spark, ansi):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        source_df = envelopes(spark, [make_delivery(0, text) for text in DECODER_CASES])
        decoded = decode_messages(source_df).collect()
    assert len(decoded) == len(DECODER_CASES)
    for row in decoded:
        fields = {
            k: v
            for k, v in row.asDict().items()
            if v is not None and k not in ENVELOPE_FIELDS
        }
        assert fields == DEFAULT_DECODED_FIELDS | DECODER_CASES[row.fixlog_message]


def test_log_time_parsing_is_strict_and_truncates_to_milliseconds(spark):
    valid_times = {
        "2024-03-10T02:30:00.1": "2024-03-10T02:30:00.100",
        "2024-02-29T23:59:59.999999": "2024-02-29T23:59:59.999",
        "1969-12-31T23:59:59.9995": "1969-12-31T23:59:59.999",
        "0001-01-01T00:00:00.000": "0001-01-01T00:00:00.000",
        "9999-12-31T23:59:59.000": "9999-12-31T23:59:59.000",
    }
    suffixes = [
        "00:00:00",
        "00:00:00.",
        "00:00:00.1234567",
        "00:00:00.0Z",
        "00:00:00.0\n",
    ]
    invalid_times = [
        f"2024-01-01T{suffix}" for suffix in [*suffixes, "24:00:00.0", "00:00:60.0"]
    ]
    expected = valid_times | dict.fromkeys(
        [None, "", "2023-02-29T00:00:00.0", *invalid_times]
    )
    assert (
        evaluate_expression(
            spark, lambda text: format_log_time(parse_log_time(text)), expected
        )
        == expected
    )


def test_splits_log_lines_on_first_two_spaces(spark):
    lines_df = spark.createDataFrame(
        [("",), ("a\tb",), ("a b",), ("a  c d ",)], "log_line string"
    )
    assert rows(split_log_line(lines_df), *ENVELOPE_FIELDS) == [
        ("", None, None),
        ("a", "", "c d "),
        ("a", "b", None),
        ("a\tb", None, None),
    ]


def test_record_must_be_exactly_one_json_object(spark):
    expected = RECORD_CASES | dict.fromkeys(
        MALFORMED_RECORDS, ("malformed", None, None, None)
    )
    records_df = spark.createDataFrame(
        [(payload,) for payload in expected], "payload string"
    )
    parsed = (
        parse_records(records_df)
        .select("payload", "status", *ENVELOPE_FIELDS)
        .collect()
    )
    assert {payload: tuple(rest) for payload, *rest in parsed} == expected


def test_non_string_json_values_preserve_number_formatting(spark):
    compact_values = [
        "20240304143000.123456",
        "1e400",
        "-0",
        "1.50",
        "[1709562600.123]",
        "true",
    ]
    expected = dict(zip(compact_values, compact_values)) | {
        '{ "a 1": [ 1E+2 , "2.0\\"" ] }': '{"a 1":[1E+2,"2.0\\""]}',
        '"<1.0E7, 5]"': "<1.0E7, 5]",
        **dict.fromkeys(["01", "1.", "-", "{1:2}", "[1 2]"]),
    }
    records = [(source, f'{{"n":-1.5,"timestamp": {source} }}') for source in expected]
    parsed_df = parse_records(
        spark.createDataFrame(records, "source string, payload string")
    )
    assert dict(rows(parsed_df, "source", "fixlog_timestamp")) == expected


@pytest.mark.parametrize("names", [ENVELOPE_FIELDS, SHORT_ENVELOPE_FIELDS])
def test_arbitrary_text_round_trips_through_json(spark, names):
    values = (None, "", '"quoted" \\ \x00\x01\t\n é😀 ')
    records_df = envelope_to_json(spark.createDataFrame([values], ENVELOPE), names)
    payload = records_df.first().payload
    assert "\n" not in payload
    assert json.loads(payload) == dict(zip(names, values))
    assert rows(parse_records(records_df), *ENVELOPE_FIELDS) == [values]


def test_glob_treats_only_star_and_question_mark_as_wildcards(spark):
    expected = {
        "a.[x]😀+": True,
        "a.[x]1+\nrest": True,
        "a.[x]+": False,
        "ab[x]1+": False,
    }
    assert (
        evaluate_expression(
            spark, lambda name: matches_glob(name, "a.[x]?+*"), expected
        )
        == expected
    )


def test_safe_file_names_are_unique_and_prevent_path_traversal(spark):
    texts = [
        "..",
        ".",
        "_a",
        "a/b",
        "a%2Fb",
        "a b",
        "a+b",
        "a.gz",
        "é" * 300,
        "é" * 301,
    ]
    names = evaluate_expression(spark, safe_file_name, texts).values()
    assert len(set(names)) == len(texts)
    assert all("/" not in n and n[0] not in "._" and len(n) < 240 for n in names)


def test_node_host_strips_prefix_and_domain(spark):
    expected = {"vm-b00-n1.test.invalid": "b00-n1", "vm-.test.invalid": "", "box": ""}
    assert evaluate_expression(spark, node_host, expected) == expected


def test_digest_distinguishes_null_from_empty_and_preserves_field_boundaries(spark):
    pairs = [(None, "a"), ("a", None), ("", "a"), ("a", ""), ("a b", "c"), ("a", "b c")]
    pairs_df = spark.createDataFrame(pairs, "x string, y string")
    digests_df = pairs_df.select(sha256_digest(col("x"), col("y")))
    assert digests_df.distinct().count() == len(pairs)


def test_explodes_all_fields_of_large_message(spark):
    fields_df = explode_message_fields(
        envelopes(spark, [make_delivery(0, "1=a|2=b|" * 20_000)])
    )
    assert fields_df.count() == 40_000
    assert fields_df.filter("occurrence != (field_no + 1) div 2").isEmpty()


def test_filtering_fields_by_tag_tolerates_malformed_segments(spark):
    fields_df = explode_message_fields(
        envelopes(spark, [make_delivery(0, "55=A||x|=|055=B=C|1234567890=D")])
    )
    assert rows(fields_df.filter("tag = 55")) == [
        (1, 1, 55, "A", 1),
        (1, 5, 55, "B=C", 2),
    ]


def test_wire_message_has_correct_body_length_and_checksum(spark):
    logged_message = make_message({35: "D", 52: "2024-01-02T03:04:05.678", 58: "é"})
    header_and_body = "8=FIX.4.4|9=36|35=D|52=20240102-03:04:05.678|58=é|".replace(
        "|", "\x01"
    )
    source_df = envelopes(
        spark, [make_delivery(0, logged_message), make_delivery(0, None)]
    )
    assert rows(wire_messages(source_df), "reason", "wire_message") == [
        (None, f"{header_and_body}10={sum(header_and_body.encode()) % 256:03}\x01"),
        ("unframed", None),
    ]
