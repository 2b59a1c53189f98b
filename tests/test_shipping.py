"""Tests for shipping complete and growing log files across restarts. All log data is synthetic."""

import json
import math
import time
from collections import Counter

import pytest

from tapewatch.operators.envelopes import parse_records
from tapewatch.plans import replays, sql, steps
from tapewatch.schemas import ENVELOPE_FIELDS, SHORT_ENVELOPE_FIELDS
from tapewatch.sources.logs import watch_log_files
from tapewatch.sources.records import records_from_kafka
from tapewatch.sources.tail import tail_log_files
from tapewatch.streaming import shipping
from tapewatch.streaming.shipping import Flow
from tests.builders import rows
from tests.comparison import assert_same_result, run_sql


@pytest.fixture
def logs(tmp_path):
    (log_dir := tmp_path / "logs").mkdir()
    return log_dir


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.mark.parametrize(
    ("ship", "output"),
    [
        (shipping.ship_as_json, "records"),
        (shipping.ship_to_shards, "records"),
        (shipping.ship_raw, "archive"),
    ],
)
def test_restart_does_not_drop_or_duplicate_lines(spark, logs, target, ship, output):
    delivered = []
    for second in range(2):
        (logs / f"fix.log.2024-01-01T00:00:0{second}").write_text("a b c\n\na b c\n")
        (logs / f"other.{second}").write_text("ignored\n")
        job = ship(watch_log_files(spark, str(logs)), target, flush_ms=0).finish()
        delivered.append(Counter(rows(job.read(output))))
    assert [counts.total() for counts in delivered] == [3, 6]
    assert delivered[0] <= delivered[1]


@pytest.mark.parametrize(
    ("query", "unsharded"),
    [
        (replays.ship_logs_to_shards, "ship_logs_as_json"),
        (steps.sink_random_key, "sink_json_records"),
    ],
)
def test_sharding_distributes_skewed_session_evenly(
    spark, awkward_data, query, unsharded
):
    records = query(spark, awkward_data).toDF("shard", *ENVELOPE_FIELDS)
    assert_same_result(
        records.drop("shard"), run_sql(sql.load_statement(unsharded), awkward_data)
    )
    shards = Counter(
        int(row.shard) for row in records.filter("fixlog_session = '1@a'").collect()
    )
    total = shards.total()
    assert set(shards) == set(range(8))
    assert all(
        abs(size - total / 8) <= 2 * math.sqrt(total) for size in shards.values()
    )


def test_files_fan_out_to_matching_flows_that_resume_independently(spark, logs, target):
    json_flow = Flow(1, "fix.log.*", "feed", True, 1_000, ["when", "what"], "|")
    raw_flow = Flow(2, "fix.log.__? +%", "cold")
    unmatched_flow = Flow(3, "nothing", "cold")

    def run_flows(*flows):
        lines = watch_log_files(spark, str(logs), "*")
        return shipping.route_flows(lines, flows, target, flush_ms=0).finish()

    (logs / "fix.log.__1 +%").write_text("a|b|c\n")
    run_flows(json_flow)
    (logs / "fix.log.00:00").write_text("d\n")
    job = run_flows(json_flow, raw_flow, unmatched_flow)
    payloads = [
        json.loads(text) for (text,) in rows(job.read(json_flow.output), "payload")
    ]
    assert payloads == [{"when": "a", "what": "b|c"}, {"when": "d", "what": None}]
    assert "shard" in job.read(json_flow.output).columns
    assert rows(job.read(raw_flow.output)) == [("a|b|c",)]
    assert job.read(unmatched_flow.output).isEmpty()


def test_lines_round_trip_through_kafka_format(spark, logs, target, tmp_path):
    (logs / "fix.log.1").write_text("a b c d\n" * 2)
    flow = Flow(
        1, "*", "bus", True, None, SHORT_ENVELOPE_FIELDS, " ", shipping.RECORD_STREAM
    )
    job = shipping.route_flows(
        watch_log_files(spark, str(logs)), [flow], target, flush_ms=0
    )
    # Simulate the topic with a Parquet directory and add the metadata columns Kafka would supply.
    metadata = (
        "'t' AS topic",
        "0 AS partition",
        "hash(key) AS offset",
        "now() AS timestamp",
    )
    messages = (
        job.finish().read(flow.output).selectExpr("binary(value) AS value", *metadata)
    )
    records = parse_records(records_from_kafka(messages))
    assert rows(records, *ENVELOPE_FIELDS) == [("a", "b", "c d")] * 2
    assert len(set(rows(records, "record_id"))) == 2


def test_journal_matches_sink_contents(spark, logs, target):
    flows = [Flow(1, "fix.log.*", "s", True, None, ["a", "b"], "|"), Flow(2, "*", "s")]
    for name, text in {"fix.log.1": "x|y|z\n\n", "other": "x|y|z\n"}.items():
        (logs / name).write_text(text)
        lines = watch_log_files(spark, str(logs), "*")
        job = shipping.route_flows(
            lines, flows, target, ["file_name"], flush_ms=0
        ).finish()
    json_rows, raw_rows = (rows(job.read(flow.output), "payload") for flow in flows)
    sink_rows = [(1, list(json.loads(text).values())) for (text,) in json_rows]
    sink_rows += [(2, [text]) for (text,) in raw_rows]
    assert (
        len(sink_rows) == 5
        and rows(job.read("journal"), "flow_id", "pieces") == sink_rows
    )


@pytest.mark.parametrize("journal_by", [(), ["file_name"]])
def test_flow_flushes_within_its_max_buffer_time(spark, logs, target, journal_by):
    fast_flow = Flow(1, "*", "s", max_buffer_ms=200)
    slow_flow = Flow(2, "*", "s")

    def wait_for_batch(query, batch_id):
        deadline = time.time() + 60
        while not any(
            b.batchId == batch_id and b.numInputRows for b in query.recentProgress
        ):
            assert time.time() < deadline
            time.sleep(0.1)

    (logs / "fix.log.1").write_text("first\n")
    lines = watch_log_files(spark, str(logs))
    with shipping.route_flows(
        lines, [fast_flow, slow_flow], target, journal_by, 10**12
    ) as job:
        for query in job.queries:
            wait_for_batch(query, batch_id=0)
        (logs / "fix.log.2").write_text("second\n")
        wait_for_batch(job.queries[0], batch_id=1)
        assert [job.read(flow.output).count() for flow in (fast_flow, slow_flow)] == [
            2,
            1,
        ]


def test_receipts_report_counts_for_each_sink_type(spark, logs, target, tmp_path):
    flows = [
        Flow(1, "*", "s", True, None, ["a", "a", "b"], "--", "record_stream"),
        Flow(
            2,
            "*",
            "s",
            kind="record_stream",
            format="json",
            options={"compression": "gzip"},
        ),
        Flow(3, "*", "s"),
        Flow(4, "nothing", "s"),
    ]
    (logs / "fix.log.1").write_text(
        "\ufeffé--\n\nx--y--z--\nx--y--z--\n", encoding="utf-8"
    )
    lines = watch_log_files(spark, str(logs), exact=True)
    job = shipping.route_flows(lines, flows, target, flush_ms=0).finish()
    assert rows(shipping.build_receipts(job, flows)) == [
        (1, "s", "record_stream", 4, 4, 3, 25),
        (2, "s", "record_stream", 4, 4, 3, 25),
        (3, "s", "file_delivery", 4, 0, 3, 25),
        (4, "s", "file_delivery", 0, 0, 0, 0),
    ]
    assert list(tmp_path.glob("target/*/flow-2/*.json.gz"))


def test_archive_preserves_byte_order_marks(spark, logs, target):
    (logs / "fix.log.0:0 é%41").write_text("\ufeffa\n\ufeffb\n", encoding="utf-8")
    (logs / "fix.log.1").write_text("\ufeff\nc\n", encoding="utf-8")
    job = shipping.ship_raw(
        watch_log_files(spark, str(logs), exact=True), target, flush_ms=0
    )
    assert rows(job.finish().read("archive")) == [
        ("c",),
        ("\ufeff",),
        ("\ufeffa",),
        ("\ufeffb",),
    ]


def test_rejects_duplicate_flow_ids(spark, logs, target):
    with pytest.raises(ValueError, match="id of its own"):
        shipping.route_flows(
            watch_log_files(spark, str(logs)), [Flow(1, "*", "s")] * 2, target
        )


def test_tail_emits_each_complete_line_exactly_once(spark, logs, target):
    def append_to_log(host, data):
        (logs / host).mkdir(exist_ok=True)
        with open(logs / host / "fix.log.00:00", "ab") as file:
            file.write(data)

    def start_job():
        lines = tail_log_files(
            spark, str(logs), f"{target}/offsets", "*", bytes_per_task=7
        )
        return shipping.ingest_lines(lines, target, flush_ms=0)

    def read_lines(job):
        job.catch_up()
        return rows(job.read("lines"), "host", "byte_offset", "log_line")

    (logs / ".draft").write_text("hidden\n")
    multibyte_char = "é".encode()
    append_to_log("a", b"first line\n\ntorn " + multibyte_char[:1])
    append_to_log("b", b"no end yet")
    with start_job() as job:
        assert read_lines(job) == [("a", 0, "first line"), ("a", 11, "")]
        append_to_log("a", multibyte_char[1:] + b"\nfirst line\nhalf")
        assert read_lines(job)[2:] == [("a", 12, "torn é"), ("a", 20, "first line")]
    append_to_log("a", b" and rest\n")
    append_to_log("b", b"\n")
    with start_job() as job:
        assert read_lines(job)[4:] == [
            ("a", 31, "half and rest"),
            ("b", 0, "no end yet"),
        ]
        (logs / "b" / "fix.log.00:00").write_text("restart\n")
        assert read_lines(job)[6:] == [("b", 0, "restart")]


def test_tail_limits_batch_size_and_reads_replaced_file_from_start(
    spark, logs, tmp_path
):
    old, new = (
        [f"{tag}{n:02}" for n in range(count)]
        for tag, count in [("old", 30), ("new", 31)]
    )
    lines = tail_log_files(
        spark, str(logs), str(tmp_path / "offsets"), bytes_per_task=9
    )
    with shipping.ingest_lines(lines, str(tmp_path), flush_ms=0) as job:
        for content in (old, new):
            (logs / ".draft").write_text("".join(f"{line}\n" for line in content))
            (logs / ".draft").replace(logs / "fix.log.1")
            job.catch_up()
    assert rows(job.read("lines"), "log_line") == [(line,) for line in new + old]
    assert max(batch.numInputRows for batch in job.queries[0].recentProgress) == 12
    assert len(list((tmp_path / "offsets").iterdir())) == 2
