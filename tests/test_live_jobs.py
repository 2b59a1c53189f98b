"""Test streaming job output, including across micro-batches, restarts and crashes."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest

from tapewatch.incremental.order_status import OrderStatusTable
from tapewatch.incremental.sequence_gaps import SequenceGapTable
from tapewatch.operators.alerts import AlertRule
from tapewatch.operators.envelopes import envelope_to_json
from tapewatch.plans import sql
from tapewatch.sources.records import watch_records
from tapewatch.sources.replay import replay_steps
from tapewatch.streaming import alerts, decoding, dedupe, monitors
from tapewatch.streaming.job import LiveJob
from tapewatch.streaming.maintain import maintain
from tapewatch.streaming.shipping import ingest_lines
from tests.builders import (
    START_MS,
    Feed,
    make_delivery,
    make_envelope_table,
    log_time,
    make_order,
    make_reply,
    rows,
)

LARGE_ORDER = make_order(quantity=10_000, price=60_000)
HUGE_ORDER = make_order(quantity=10_000, price=200_000)

JOBS = {
    "stream_decode_and_alert": (alerts.decode_and_alert, "alerts"),
    "stream_event_time_alerts": (alerts.event_time_alerts, "alerts"),
    "stream_dedupe_records": (dedupe.dedupe_records, "passed"),
    "stream_unanswered_orders": (monitors.unanswered_orders, "timeouts"),
    "stream_session_activity": (monitors.session_activity, "stretches"),
    "stream_symbol_dashboard": (monitors.symbol_dashboard, "windows"),
    "stream_missing_sequences": (
        partial(maintain, open_table=SequenceGapTable),
        "table",
    ),
    "upsert_order_status": (partial(maintain, open_table=OrderStatusTable), "table"),
}


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path / "feed")


@pytest.fixture
def start(feed, tmp_path):
    """Return a function that starts a job on the feed, resuming from any existing checkpoint."""
    return lambda job, **options: job(
        feed.stream(), target=str(tmp_path), flush_ms=0, **options
    )


def delete_last_commits(target):
    """Delete each checkpoint's last commit to simulate a crash after a batch wrote its output."""
    for commits_dir in target.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written so far in this Spark session."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def test_alerts_wait_for_watermark_and_include_ties_across_batches(feed, start):
    feed.send(make_delivery(0, LARGE_ORDER), make_delivery(0, None))
    feed.send(make_delivery(0, LARGE_ORDER))
    with start(alerts.decode_and_alert, disorder_ms=0) as job:
        job.catch_up()
        assert job.read("alerts").isEmpty()
        job.heartbeat(START_MS + 1)
        job.catch_up()
        assert (
            rows(job.read("alerts"))
            == [("AAA", 20_000, 1_200_000_000, 2, log_time(0))] * 2
        )
        assert (job.read("decoded").count(), len(job.read("decoded").columns)) == (
            3,
            11,
        )
        feed.send(make_delivery(-1, LARGE_ORDER))
        job.catch_up()
        assert job.read("alerts").count() == 2
        assert rows(job.read("late_orders"), "record_id") == [(4,)]


def test_late_order_is_evaluated_reported_and_counted_in_later_windows(feed, start):
    feed.send(make_delivery(0, LARGE_ORDER), make_delivery(30_000, make_reply()))
    feed.send(make_delivery(5, LARGE_ORDER))
    feed.send(make_delivery(40_000, make_order()))
    job = start(alerts.decode_and_alert).finish()
    alert_rows = rows(job.read("alerts"), "EventTimeStamp", "TotalGrossOrderCount")
    assert alert_rows == [(log_time(5), 2), (log_time(40_000), 3)]
    assert rows(job.read("late_orders"), "record_id", "notional") == [(3, 600_000_000)]


@pytest.mark.parametrize(
    "alerting", [alerts.decode_and_alert, alerts.event_time_alerts]
)
def test_reply_advances_watermark_and_flushes_pending_alert(feed, start, alerting):
    feed.send(make_delivery(0, HUGE_ORDER))
    feed.send(make_delivery(3_600_000, make_reply()))
    with start(alerting) as job:
        job.catch_up()
        assert rows(job.read("alerts"), "EventTimeStamp") == [(log_time(0),)]


def test_heartbeat_flushes_pending_alert_on_idle_stream(feed, start, tmp_path):
    feed.send(make_delivery(int(time.time() * 1000) - START_MS, HUGE_ORDER))
    with ThreadPoolExecutor(1) as pool, start(alerts.decode_and_alert) as job:
        future = pool.submit(job.wait, heartbeat_ms=300)
        deadline = time.time() + 60
        while not list(tmp_path.glob("alerts/*/_SUCCESS")):
            assert time.time() < deadline and not future.done()
            time.sleep(0.1)
    assert job.read("alerts").count() == 1
    assert len(list(tmp_path.glob("heartbeats/[!.]*"))) == 1


def test_alerts_on_arrival_do_not_count_later_orders(spark, feed, tmp_path):
    def run_job():
        records = envelope_to_json(feed.stream())
        with alerts.alerts_on_arrival(records, str(tmp_path), flush_ms=0) as job:
            job.catch_up()
            return rows(
                job.read("alerts"),
                "record_id",
                "TotalGrossOrderCount",
                "EventTimeStamp",
            )

    arrival_times = [0, 0, 60_000, 60_001, 7_200_000]
    history = make_envelope_table(
        [make_delivery(0, LARGE_ORDER, lag=ms) for ms in arrival_times]
    )
    feed.send_table(history.take([0, 0, 1]))
    assert run_job() == [(2, 2, log_time(0))]
    delete_last_commits(tmp_path)
    feed.send_table(history[1:])
    assert run_job() == [
        (2, 2, log_time(0)),
        (3, 3, log_time(60_000)),
        (4, 2, log_time(60_001)),
    ]
    decoded_df = spark.read.parquet(str(tmp_path / "decoded"))
    assert rows(decoded_df, "record_id") == [(1,), (2,), (3,), (4,), (5,)]


def test_wall_clock_alerts_exclude_orders_before_breach(feed, start):
    feed.send(make_delivery(0, make_reply()))
    feed.send(
        make_delivery(2, make_order()),
        make_delivery(0, LARGE_ORDER),
        make_delivery(1, LARGE_ORDER),
    )
    job = start(alerts.wall_clock_alerts).finish()
    assert rows(job.read("alerts"), "record_id", "TotalGrossOrderCount") == [
        (2, 3),
        (4, 2),
    ]


def test_replay_emits_each_row_once_in_ordered_batches(spark, tmp_path):
    batches = []
    source_df = spark.range(0, 100, 1, 1).selectExpr("99 - id AS n")
    for stream in replay_steps(source_df, ["n"], min_steps=3):
        with LiveJob(spark, str(tmp_path), flush_ms=0) as job:
            job.for_each_batch(
                "seen", stream, lambda batch, _: batches.append(rows(batch)), None
            )
            job.catch_up()
    assert len(batches) == 3 and sum(batches, []) == [(n,) for n in range(100)]


def test_invalid_event_times_are_quarantined_and_old_state_evicted(
    spark, feed, start, tmp_path
):
    feed.send(
        make_delivery(0, LARGE_ORDER),
        make_delivery(10**9, LARGE_ORDER, lag=-(10**9)),
        make_delivery(-10_001, LARGE_ORDER, lag=10_001),
        make_delivery(0, LARGE_ORDER) | {"fixlog_timestamp": "soon"},
    )
    feed.send(make_delivery(100_000, LARGE_ORDER), make_delivery(200_000, LARGE_ORDER))
    job = start(alerts.event_time_alerts).finish()
    assert job.read("alerts").isEmpty()
    assert rows(job.read("set_aside"), "record_id", "reason") == [
        (2, "early"),
        (3, "late"),
        (4, "untimed"),
    ]
    state_dirs = sorted((tmp_path / "recent_ticks").iterdir())
    assert len(state_dirs) == 2
    assert (START_MS,) not in rows(spark.read.parquet(str(state_dirs[-1])), "ms")


@pytest.mark.parametrize(("window_ms", "counts"), [(3_600_000, [(2,)]), (1, [])])
def test_wall_clock_alerts_ignore_both_log_and_arrival_time(
    feed, start, window_ms, counts
):
    feed.send(make_delivery(0, LARGE_ORDER))
    feed.send(
        make_delivery(10**10, LARGE_ORDER),
        make_delivery(10**10, make_reply(price=10**9)),
    )
    with start(alerts.wall_clock_alerts, rule=AlertRule(window_ms)) as job:
        job.catch_up()
        assert rows(job.read("alerts"), "TotalGrossOrderCount") == counts


def test_dropped_duplicate_refreshes_dedupe_ttl(feed, start):
    for lag in (0, 600_000, 1_200_000, 1_800_001):
        feed.send(make_delivery(0, "same", lag=lag))
    with start(dedupe.dedupe_records) as job:
        job.catch_up()
        assert rows(job.read("passed"), "record_id") == [(1,), (4,)]


def test_dedupe_does_not_shuffle_unique_message_payloads(spark, feed, start):
    # Use synthetic random payloads so that shuffle compression cannot hide their size.
    payloads = [random.Random(n).randbytes(1_000).hex() for n in range(1_000)]
    feed.send(*(make_delivery(0, payload) for payload in payloads + payloads[:10]))
    bytes_before = get_shuffle_write_bytes(spark)
    job = start(dedupe.dedupe_records).finish()
    assert (
        0 < get_shuffle_write_bytes(spark) - bytes_before < sum(map(len, payloads)) / 10
    )
    assert rows(job.read("passed"), "record_id", "fixlog_message") == list(
        enumerate(payloads, 1)
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_dedupe_is_exact_despite_bitmap_collisions(feed, start, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(dedupe, "_BITMAP_WORDS", 1)
    rng = random.Random(0)
    payloads = [None, "", *map(str, range(300))]
    arrival_times = sorted(
        300_000 * rng.randrange(9) - rng.randrange(2) for _ in range(900)
    )
    deliveries, expected, last_seen = [], [], {}
    for record_id, ms in enumerate(arrival_times, 1):
        payload = rng.choice(payloads)
        deliveries.append(make_delivery(0, payload, lag=ms))
        if payload not in last_seen or ms - last_seen[payload] > 600_000:
            expected.append((record_id, payload))
        last_seen[payload] = ms
    history = make_envelope_table(deliveries)
    for offset in (0, 300, 600):
        duplicate_indices = range(offset, offset + 20)
        feed.send_table(
            history.take([*range(offset, offset + 300), *duplicate_indices])
        )
    job = start(dedupe.dedupe_records).finish()
    assert rows(job.read("passed"), "record_id", "fixlog_message") == expected


def test_timeout_is_emitted_only_after_watermark_passes(feed, start):
    feed.send(
        make_delivery(0, make_order(order_id=1)),
        make_delivery(0, make_order(order_id=2)),
    )
    feed.send(make_delivery(5_000, make_reply(order_id=1), lag=10_000))
    with start(monitors.unanswered_orders) as job:
        job.catch_up()
        assert job.read("timeouts").isEmpty()
        job.heartbeat(START_MS + 60_000)
        job.catch_up()
        assert rows(job.read("timeouts"), "client_order_id") == [("2",)]


def test_heartbeats_close_session_windows_without_creating_new_ones(feed, start):
    feed.send(
        make_delivery(0, "a"), make_delivery(30_000, "b"), make_delivery(60_001, "c")
    )
    with start(monitors.session_activity) as job:
        job.catch_up()
        job.heartbeat(START_MS + 85_000)
        job.catch_up()
        assert rows(job.read("stretches"), "total_msgs") == [(2,)]
        assert rows(job.finish().read("stretches"), "total_msgs") == [(1,), (2,)]


def test_dashboard_with_max_lag_excludes_late_messages(feed, start):
    feed.send(make_delivery(0, make_order()), make_delivery(0, make_order(), lag=2_000))
    job = start(monitors.symbol_dashboard, max_lag_ms=1_000).finish()
    assert rows(job.read("windows"), "symbol", "new_orders") == [("AAA", 1)] * 5


def test_dashboard_accepts_very_late_rows_without_streaming_state(feed, start):
    feed.send(make_delivery(0, make_order()))
    feed.send(make_delivery(10**9, make_order("BBB")))
    feed.send(make_delivery(0, make_reply(), lag=10**9))
    job = start(monitors.symbol_dashboard).finish()
    totals = rows(
        job.read("windows"), "symbol", "new_orders", "fills", "filled_notional"
    )
    assert totals == [("AAA", 1, 1, 100)] * 5 + [("BBB", 1, 0, 0)] * 5
    assert not job.queries[0].lastProgress.stateOperators


def test_file_source_assigns_unique_ids_and_per_record_arrival_times(spark, tmp_path):
    (input_dir := tmp_path / "records").mkdir()
    timestamps = [log_time(0), log_time(0), log_time(10**9), "never"]
    (input_dir / "one").write_text(
        "".join(f'{{"timestamp":"{text}"}}\n' for text in timestamps)
    )
    os.utime(input_dir / "one", (0, START_MS / 1000 + 5))
    job = ingest_lines(
        watch_records(spark, str(input_dir)), str(tmp_path), flush_ms=0
    ).finish()
    result_df = job.read("lines").selectExpr(
        f"unix_millis(arrived_at) - {START_MS}", "record_id"
    )
    arrival_times, ids = zip(*rows(result_df))
    assert arrival_times == (0, 0, 5_000, 5_000) and len(set(ids)) == 4


def test_decoded_output_is_readable_as_streaming_source(spark, tmp_path):
    (input_dir := tmp_path / "records").mkdir()
    for name in ("first", "second"):
        (input_dir / name).write_text('{"rawFix":"|35=D|"}\nnot json\n')
        records = watch_records(spark, str(input_dir))
        job = decoding.decode_records(
            records, str(tmp_path / "one"), flush_ms=0
        ).finish()
    assert rows(job.read("quarantine")) == [("not json",)] * 2
    stream = spark.readStream.schema(job.read("decoded").schema).parquet(
        job.path("decoded")
    )
    downstream_job = decoding.decode_stream(
        stream, str(tmp_path / "two"), flush_ms=0
    ).finish()
    assert (
        rows(downstream_job.read("decoded"), "MessageType") == [("NewOrderSingle",)] * 2
    )
