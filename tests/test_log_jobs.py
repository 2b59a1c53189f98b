"""Test the log-writing jobs: file contents, file names, reruns and quarantined records."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, concat_ws, lit, spark_partition_id

from tapewatch import jobs, schemas
from tapewatch.operators import encode
from tapewatch.operators.decode import decode_messages
from tapewatch.operators.envelopes import split_log_line
from tapewatch.operators.generate import (
    validate_runs,
    build_session_runs,
    generate_synthetic_orders,
)
from tapewatch.plans import exports
from tapewatch.session import SHUFFLE_PARTITIONS, temporary_settings
from tapewatch.sources import tables
from tapewatch.sources.logs import scan_log_files, scan_symbol_lines
from tapewatch.sources.named_files import write_named_files
from tapewatch.sources.storage import create_local_dataframe
from tests.builders import (
    START_MS,
    make_delivery,
    envelopes,
    make_timestamp,
    log_time,
    make_order,
    rows,
)

TICKETS = [
    (7, "18000", "h", START_MS, "F", 7000, Decimal("2995.26"), 1, 10),
    (3, "18000", "h", START_MS + 2, "BRK.B", -5, Decimal("0.50"), 2, 9),
    (8, "18000", "h h", START_MS, "F", 1, Decimal(1), 1, 0),
    (9, "18000", "h", -1, "F", 1, Decimal(1), 1, 0),
    (10, "18000", "h", START_MS, "F", None, Decimal(1), 1, 0),
]

SESSION_LOG = (
    "2024-01-01T00:00:00.001 18000@h 8=FIX4.4|9=171|35=D|34=1|49=CLIENT_18000_h|56=BROKER_18000_h|"
    "52=2024-01-01T00:00:00.001|11=0000000001|38=7000|40=2|44=2995.26|54=1|55=F|59=0|"
    "58=NewOrderSingle|60=2024-01-01T00:00:00.000|10=000|\n"
    "2024-01-01T00:00:00.003 18000@h 8=FIX4.4|9=170|35=D|34=2|49=CLIENT_18000_h|56=BROKER_18000_h|"
    "52=2024-01-01T00:00:00.003|11=0000000002|38=-5|40=2|44=0.50|54=2|55=BRK.B|59=0|"
    "58=NewOrderSingle|60=2024-01-01T00:00:00.002|10=000|\n"
    "2024-01-01T00:00:00.007 18000@h 8=FIX4.4|9=255|35=8|34=1|49=BROKER_18000_h|56=CLIENT_18000_h|"
    "52=2024-01-01T00:00:00.007|37=0000000001|41=0000000001|17=0000000001|39=2|150=F|151=0|"
    "14=7000|32=7000|6=2995.26|31=2995.26|38=7000|40=2|44=2995.26|54=1|55=F|59=0|"
    "58=ExecReportFilled|60=2024-01-01T00:00:00.006|10=000|\n"
    "2024-01-01T00:00:00.009 18000@h 8=FIX4.4|9=201|35=j|34=2|49=BROKER_18000_h|56=CLIENT_18000_h|"
    "52=2024-01-01T00:00:00.009|37=0000000002|41=0000000002|38=-5|40=2|44=0.50|54=2|55=BRK.B|59=0|"
    "45=2|372=D|380=0|58=BusinessReject|60=2024-01-01T00:00:00.008|10=000|\n"
)


def read_log_files(target):
    return {
        path.name: path.read_bytes().decode()
        for path in sorted((target / "logs").iterdir())
    }


def read_stored_table(spark, target, name):
    return spark.read.parquet(str(target / name))


def test_export_writes_exact_bytes_and_is_idempotent(spark, tmp_path):
    tickets = spark.createDataFrame(TICKETS, schemas.ORDER_TICKETS)
    for _ in range(2):
        jobs.export_orders(tickets, str(tmp_path), reject_rate=10)
    assert read_log_files(tmp_path) == {"fix.log.18000@h": SESSION_LOG}
    size = len(SESSION_LOG)
    assert rows(read_stored_table(spark, tmp_path, "manifest")) == [
        ("fix.log.18000@h", 4, size, size)
    ]
    assert rows(
        read_stored_table(spark, tmp_path, "quarantine"), "order_id", "reason"
    ) == [
        (8, "bad_host"),
        (9, "time_out_of_range"),
        (10, "missing_value"),
    ]


def test_task_failure_mid_write_leaves_no_partial_or_duplicate_output(spark, tmp_path):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")
            yield batch

    def render(lines):
        return lines.mapInArrow(fail_first_attempt, lines.schema)

    lines = spark.range(50_000).selectExpr(
        "'fix.log.1' AS file_name", "id", "string(id) log_line"
    )
    write_named_files(lines, str(tmp_path), ["id"], render)
    assert scan_log_files(spark, str(tmp_path / "logs"), "*").count() == 50_000
    assert read_log_files(tmp_path)["fix.log.1"].split() == [
        str(n) for n in range(50_000)
    ]


def test_ids_longer_than_pad_width_are_not_truncated(spark):
    ticket = spark.createDataFrame(TICKETS[:1], schemas.ORDER_TICKETS)
    legs = encode.explode_order_legs(
        encode.flag_rejects(ticket.withColumn("seq", lit(12_345_678_901)))
    )
    assert "|11=12345678901|" in encode.render_legs(legs).first().fixlog_message


def test_rebuild_writes_one_ordered_file_per_session(spark, tmp_path):
    deliveries = [make_delivery(ms, f"m{ms}") for ms in (4, 2, 0, 2, 3, 1)]
    deliveries += [
        make_delivery(0, "x", "1@A"),
        make_delivery(0, "x", ""),
        make_delivery(0, "a\rb"),
    ]
    jobs.rebuild_logs(envelopes(spark, deliveries), str(tmp_path))
    assert read_log_files(tmp_path) == {
        "fix.log.1@A": f"{log_time(0)} 1@A x\n",
        "fix.log.1@a": "".join(f"{log_time(ms)} 1@a m{ms}\n" for ms in range(5)),
    }
    reasons = rows(read_stored_table(spark, tmp_path, "quarantine"), "reason")
    assert reasons == [("line_break",), ("no_session",)]


def test_large_log_is_rendered_in_parallel_into_single_file(
    spark, tiny_slices, tmp_path
):
    def render(lines):
        return lines.withColumn("log_line", concat_ws(" ", "id", spark_partition_id()))

    file_name_expr = "if(id % 1000 = 0, 'fix.log.1x', 'fix.log.1') AS file_name"
    lines = spark.range(3_000).selectExpr(file_name_expr, "id")
    manifest = write_named_files(lines, str(tmp_path), ["id"], render)
    assert rows(manifest, "file_name", "lines") == [
        ("fix.log.1", 2_997),
        ("fix.log.1x", 3),
    ]
    assert list(read_log_files(tmp_path)) == ["fix.log.1", "fix.log.1x"]
    ids, partition_ids = zip(
        *map(str.split, read_log_files(tmp_path)["fix.log.1"].splitlines())
    )
    assert (
        list(map(int, ids)) == [n for n in range(3_000) if n % 1000]
        and len(set(partition_ids)) > 4
    )


def test_half_hour_run_writes_one_time_ordered_file(spark, tmp_path):
    runs = build_session_runs(spark, 1, START_MS, ["F"], run_minutes=30)
    jobs.generate_logs(
        runs, create_local_dataframe(spark, [], schemas.SYMBOL_LINES), str(tmp_path)
    )
    (text,) = read_log_files(tmp_path).values()
    timestamps = [line[:23] for line in text.splitlines()]
    assert len(timestamps) == 514_286 and timestamps == sorted(timestamps)


def test_rerun_on_subset_overwrites_output_and_lists_stale_files_without_deleting(
    spark, tmp_path
):
    deliveries = [
        make_delivery(0, "a"),
        make_delivery(1, "b"),
        make_delivery(0, "c", "2@a"),
    ]
    jobs.rebuild_logs(envelopes(spark, deliveries), str(tmp_path))
    (tmp_path / "logs" / "fix.log.theirs").write_text("keep me")
    for _ in range(2):
        jobs.rebuild_logs(envelopes(spark, deliveries[:1]), str(tmp_path))
    assert read_log_files(tmp_path)["fix.log.1@a"] == f"{log_time(0)} 1@a a\n"
    assert list(read_log_files(tmp_path)) == [
        "fix.log.1@a",
        "fix.log.2@a",
        "fix.log.theirs",
    ]
    assert rows(read_stored_table(spark, tmp_path, "manifest"), "file_name") == [
        ("fix.log.1@a",)
    ]
    assert rows(read_stored_table(spark, tmp_path, "outdated")) == [("fix.log.2@a",)]


def test_generated_logs_contain_exactly_the_expected_orders(
    spark, awkward_data, tmp_path
):
    orders = exports.generate_session_logs(spark, awkward_data, str(tmp_path)).collect()

    expected = []
    symbols_by_run = {}
    invalid_runs = []
    for run in tables.session_runs(spark, awkward_data).toArrow().to_pylist():
        minutes = 10 if run["run_minutes"] is None else run["run_minutes"]
        reject_rate = run["reject_rate"] or 0
        if not (
            0 <= minutes <= 1440 and 0 <= reject_rate <= 100 and run["spacing_ms"] >= 1
        ):
            invalid_runs.append((run["run_id"],))
            continue
        start_ms = START_MS + (run["started_at"] - make_timestamp(0)) // (
            make_timestamp(1) - make_timestamp(0)
        )
        session = f"{run['pid']}@{run['node_name'][3:-13]}"
        timestamps = range(start_ms, start_ms + minutes * 60_000 + 1, run["spacing_ms"])
        expected += [
            (run["run_id"], seq, session, ms) for seq, ms in enumerate(timestamps, 1)
        ]
        run_symbols = set(run["symbols"] or []) - {None}
        symbols_by_run[run["run_id"]] = run_symbols or {
            "AAA",
            "B.B",
            "C",
            "aaa",
            "IDLE",
        }
    assert sorted(row[:4] for row in orders) == sorted(expected)
    assert all(row.symbol in symbols_by_run[row.run_id] for row in orders)
    assert rows(read_stored_table(spark, tmp_path, "quarantine"), "run_id") == sorted(
        invalid_runs
    )

    decoded_df = decode_messages(
        split_log_line(scan_log_files(spark, str(tmp_path / "logs")))
    )
    assert rows(
        decoded_df, "MessageType", "fixlog_timestamp", "Quantity", "Price"
    ) == sorted(
        (
            message_type,
            log_time(row.order_ms - START_MS + delay_ms),
            row.quantity,
            row.price,
        )
        for row in orders
        for message_type, delay_ms in [
            ("NewOrderSingle", 1),
            ("BusinessReject" if row.rejected else "Execution", 7),
        ]
    )

    reports = {
        row.run_id: row
        for row in read_stored_table(spark, tmp_path, "report").collect()
    }
    assert len(read_log_files(tmp_path)) == len(reports) == len(symbols_by_run)
    for name, text in read_log_files(tmp_path).items():
        timestamps, _, messages = zip(*(line.split(" ") for line in text.splitlines()))
        report = reports[int(name.rsplit("-", 1)[1])]
        assert list(timestamps) == sorted(timestamps)
        assert (report.start_time, report.end_time) == (timestamps[0], timestamps[-1])
        assert (report.total_msgs, report.tickers_loaded) == (len(timestamps), 6)
        assert report.total_bytes == sum(len(text) + 28 for text in messages)


def test_random_order_fields_are_uniform_independent_and_reproducible(spark):
    tickers = spark.createDataFrame(
        [(5, "A"), (9, "A"), (2, "B")], "line_no bigint, symbol string"
    )
    runs = validate_runs(
        build_session_runs(spark, 2, START_MS, run_minutes=5, reject_rate=100), 3
    )

    def generate_orders(seed):
        orders = generate_synthetic_orders(runs, tickers, 3, seed)
        orders = orders.withColumn("price", col("price").cast("double"))
        return (
            orders.toArrow()
            .to_pandas()
            .sort_values(["run_id", "seq"], ignore_index=True)
        )

    orders = generate_orders(seed=1)
    assert len(orders) == 2 * (300_000 // 7 + 1)
    assert set(orders.quantity) == set(range(100, 10_001, 100))
    assert 5 <= orders.price.min() < 10 and 10_000 < orders.price.max() <= 10_000.99
    assert orders.price.mean() == pytest.approx(5_003, rel=0.01)
    assert orders.side_code.mean() == pytest.approx(1.5, abs=0.01)
    assert (orders.symbol == "A").mean() == pytest.approx(2 / 3, abs=0.01)
    assert orders.rejected.mean() == pytest.approx(100 / 101, abs=0.002)
    correlations = (
        orders[["quantity", "price", "side_code", "reject_draw", "seq"]].corr().abs()
    )
    assert (correlations > 0.02).sum().sum() == len(correlations)
    with temporary_settings(spark, {SHUFFLE_PARTITIONS: "3"}):
        assert generate_orders(seed=1).equals(orders)
    assert not generate_orders(seed=2).equals(orders)


def test_alerts_from_logs_reads_file_names_with_colons_and_is_idempotent(
    spark, tmp_path
):
    (log_dir := tmp_path / "in").mkdir()
    for name in ("fix.log.2024-01-01T00:00:00.000000", "fix.log.__x", "other.txt"):
        (log_dir / name).write_text(
            f"{log_time(0)} 1@a {make_order(quantity=10_000, price=60_000)}\n\n"
        )
    for _ in range(2):
        alerts = jobs.alerts_from_logs(spark, str(log_dir), str(tmp_path))
    assert rows(alerts) == [("AAA", 20_000, 1_200_000_000, 2, log_time(0))] * 2
    type_counts = Counter(
        row.MessageType
        for row in read_stored_table(spark, tmp_path, "decoded").collect()
    )
    assert type_counts == {"NewOrderSingle": 2, "Other": 2}


def test_ticker_file_preserves_line_order_across_splits(spark, tmp_path):
    lines = [f"T{n},Name,Sector" for n in range(200)]
    (path := tmp_path / "tickers.csv").write_text("\n".join(lines))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert rows(scan_symbol_lines(spark, str(path))) == list(enumerate(lines, 1))
