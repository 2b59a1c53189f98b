"""Tests for incremental tables: batch retries, partial writes, compaction and cleanup."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tapewatch.functions.times import DAY_MS
from tapewatch.incremental.alert_table import AlertTable
from tapewatch.incremental.archive import MessageArchive
from tapewatch.incremental.order_status import OrderStatusTable
from tapewatch.incremental.positions import PositionTable
from tapewatch.incremental.sequence_gaps import SequenceGapTable
from tapewatch.plans import intake
from tapewatch.sources import batch_tables, tables
from tapewatch.sources.batch_tables import AppendTable, KeyedTable
from tapewatch.sources.storage import (
    IterationCheckpointer,
    Workspace,
    scratch_folder,
    scratch_scope,
    create_local_dataframe,
    write_table,
)
from tests.builders import (
    make_delivery,
    envelopes,
    log_time,
    make_message,
    make_order,
    make_reply,
    rows,
)

SCHEMA = "key string, value int"


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.commit(create_local_dataframe(spark, [("a", 0)], SCHEMA), 0)
    table.commit(create_local_dataframe(spark, [("lost", 1)], SCHEMA), 1)
    (tmp_path / "batches=1_1_0" / "_SUCCESS").unlink()
    assert (table.last_batch(), rows(table.read())) == (0, [("a", 0)])
    for _ in range(2):
        table.commit(create_local_dataframe(spark, [("b", 1)], SCHEMA), 1)
    assert rows(table.read()) == [("a", 0), ("b", 1)]
    with pytest.raises(ValueError, match="already past"):
        table.commit(create_local_dataframe(spark, [], SCHEMA), 0)


def test_compaction_keeps_latest_rows_and_limits_directory_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "FOLDERS_PER_COMPACTION", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    expected = {}
    for batch_id in range(12):
        previous_snapshot = {key: value for key, value in expected.items() if value % 5}
        key = ["a", "b", None, f"only {batch_id}"][batch_id % 4]
        expected[key] = batch_id
        updates = create_local_dataframe(spark, [(key, batch_id)], SCHEMA)
        table.upsert(updates, batch_id, deleted=col("value") % 5 == 0)
        assert dict(table.read(before=batch_id).collect()) == previous_snapshot
    assert len(list(tmp_path.iterdir())) <= 7
    reopened = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    active_dirs = {Path(uri).parents[1].name for uri in reopened.read().inputFiles()}
    stale_dirs = {Path(uri).name for uri in reopened.superseded()}
    assert (
        stale_dirs
        and stale_dirs == {path.name for path in tmp_path.iterdir()} - active_dirs
    )


def test_workspace_removes_only_directories_it_owns(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    workspace = Workspace(spark, str(tmp_path))
    for name in ("theirs", "ours"):
        workspace.claim(name)
        (tmp_path / name).mkdir(exist_ok=True)
        workspace.release(name)
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "test")
    second = scratch_folder(spark, "test")
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and base_dir in first


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    outside = scratch_folder(spark, "test")
    with scratch_scope(spark):
        inside = scratch_folder(spark, "test")
    assert [Path(uri.removeprefix("file:")).exists() for uri in (outside, inside)] == [
        True,
        False,
    ]


def test_late_order_updates_only_affected_alerts(spark, tmp_path):
    large_order = make_order(quantity=10_000, price=60_000)
    other_order = make_order("BBB", 10_000, 200_000)
    history = envelopes(
        spark,
        [
            make_delivery(1_000, large_order),
            make_delivery(1_000, other_order),
            make_delivery(-59_000, large_order, lag=3 * DAY_MS),
        ],
    )
    assert AlertTable(spark, str(tmp_path)).refresh(
        history, through=date(2024, 1, 2)
    ) == [date(2024, 1, 1)]
    table = AlertTable(spark, str(tmp_path))
    assert rows(table.read(), "record_id") == [(2,)]
    assert table.refresh(history) == [date(2024, 1, 3)]
    # Simulate a crash after committing the day's orders but before committing its alerts.
    for name in ("alerts", "increments"):
        (max((tmp_path / name).iterdir()) / "_SUCCESS").unlink()
    assert table.refresh(history) == [table.loaded_through()]
    assert table.refresh(history) == []
    assert rows(table.read(), "record_id", "order_count", "settled_on") == [
        (1, 2, date(2024, 1, 3)),
        (2, 1, date(2024, 1, 1)),
    ]
    assert spark.read.parquet(str(max((tmp_path / "alerts").iterdir()))).count() == 1


def test_refresh_completes_partially_loaded_days(spark, tmp_path):
    large_order = make_order(quantity=10_000, price=60_000)
    times = [0, 1_000, 2_000, DAY_MS, DAY_MS - 1]
    history = envelopes(spark, [make_delivery(ms, large_order) for ms in times])
    day_1, day_2 = date(2024, 1, 1), date(2024, 1, 2)
    for last_id, expected_days in [
        (2, [day_1]),
        (4, [day_1, day_2]),
        (5, [day_1]),
        (5, []),
    ]:
        received = history.filter(col("record_id") <= last_id)
        assert AlertTable(spark, str(tmp_path)).refresh(received) == expected_days
    alerts = AlertTable(spark, str(tmp_path)).read()
    assert rows(alerts, "record_id", "order_count", "settled_on") == [
        (2, 2, day_1),
        (3, 3, day_1),
        (4, 2, day_2),
    ]


def test_key_lookup_prunes_unrelated_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], parts=8)
    table.upsert(
        create_local_dataframe(spark, [(str(n), n) for n in range(40)], SCHEMA), 0
    )
    # Corrupt all other partitions so the read fails unless they are pruned.
    unrelated = [
        f
        for f in tmp_path.rglob("*.parquet")
        if 7 not in pq.read_table(f)[1].to_pylist()
    ]
    for path in unrelated:
        path.write_text("made-up damage")
    matched = table.read(matching=create_local_dataframe(spark, [("7",)], "key string"))
    assert len(unrelated) == 7 and rows(matched) == [("7", 7)]


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer, df, files = IterationCheckpointer(spark), spark.range(0, 1, 1, 1), []
    for _ in range(3):
        df = checkpointer.store(df.selectExpr("id + 1 AS id"))
        files += df.inputFiles()
    assert rows(df) == [(3,)]
    assert [Path(uri.removeprefix("file:")).exists() for uri in files] == [
        False,
        False,
        True,
    ]


def test_merge_is_idempotent_for_archive_and_quarantine(spark, tmp_path):
    archive = MessageArchive(spark, str(tmp_path))
    stream = envelopes(
        spark, [make_delivery(0, "a"), make_delivery(0, "a"), make_delivery(0, None)]
    )
    raw_lines = [f"{log_time(0)} 1@a a", f"{log_time(DAY_MS)} 1@a b", "never 1@a c"]
    lines = create_local_dataframe(
        spark, [(line,) for line in raw_lines], "log_line string"
    )
    for _ in range(2):
        archive.merge_envelopes(stream)
        archive.merge_records(
            create_local_dataframe(spark, [("{cut",)], "payload string")
        )
        archive.merge_lines(lines)
    assert rows(archive.read(), "fixlog_message", "log_date", "origin") == [
        ("a", date(2024, 1, 1), "stream"),
        ("b", date(2024, 1, 2), "files"),
    ]
    assert rows(archive.quarantine(), "fixlog_message", "reason") == [
        (None, "missing_piece"),
        ("c", "bad_time"),
        ("{cut", "malformed"),
    ]
    assert list(tmp_path.glob("*/outcome=clean/log_date=2024-01-02"))


def test_order_arriving_after_its_reply_is_not_reopened(spark, tmp_path):
    table = OrderStatusTable(spark, str(tmp_path))
    table.apply(envelopes(spark, [make_delivery(5, make_reply(kind="j"))]), 0)
    table.apply(
        envelopes(
            spark,
            [make_delivery(9, make_order()), make_delivery(9, make_order(order_id=2))],
        ),
        1,
    )
    assert rows(table.read(), "client_order_id", "status") == [
        ("1", "rejected"),
        ("2", "open"),
    ]


def test_executions_are_deduplicated_across_batches_and_retries(spark, tmp_path):
    def make_fill(exec_id, side):
        return make_delivery(
            0, make_message({35: 8, 17: exec_id, 38: 100, 44: 2, 54: side, 55: "AAA"})
        )

    table = PositionTable(spark, str(tmp_path))
    table.apply(envelopes(spark, [make_fill(1, 1), make_fill(1, 1)]), 0)
    for _ in range(2):
        table.apply(envelopes(spark, [make_fill(1, 1), make_fill(2, 2)]), 1)
    assert rows(table.read()) == [("1@a", "AAA", 2, 0, 0, 400)]


def test_late_messages_split_shorten_and_close_gaps(spark, tmp_path):
    table = SequenceGapTable(spark, str(tmp_path))
    steps = [
        ([3, 9], [(4, 8)]),
        ([6, 1], [(2, 2), (4, 5), (7, 8)]),
        ([2, 4, 7, 8, 8], [(5, 5)]),
    ]
    for batch_id, (seq_nums, expected_gaps) in enumerate(steps):
        batch = [
            make_delivery(0, make_message({34: seq_num, 49: "S"}))
            for seq_num in seq_nums
        ]
        table.apply(envelopes(spark, batch), batch_id)
        assert rows(table.read(), "first_missing", "last_missing") == expected_gaps


def test_every_validated_line_is_clean_or_quarantined(spark, small_data, tmp_path):
    invalid = intake.validate_log_lines(spark, small_data, str(tmp_path))
    clean, quarantine = (
        spark.read.parquet(str(tmp_path / "envelopes" / f"outcome={outcome}"))
        for outcome in ("clean", "quarantine")
    )
    assert quarantine.dropna(subset=["log_line", "reason"]).count() == invalid.count()
    assert (
        clean.count() + invalid.count()
        == tables.log_lines(spark, small_data, "fix.log.*").count()
    )
