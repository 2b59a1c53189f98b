"""End-to-end tests that chain CLI commands into typical user workflows."""

import json

import pytest

from tapewatch.cli import main
from tests.builders import log_time, make_order, rows


def run(command: str) -> None:
    main(command.split())


def test_batch_and_streaming_pipelines_match_on_generated_logs(spark, tmp_path):
    def read_table(path):
        return spark.read.parquet(f"{tmp_path}/{path}")

    logs_option = f"--logs {tmp_path}/made/logs"
    run(
        f"generate --sessions 2 --run-minutes 1 --spacing-ms 500 --target {tmp_path}/made"
    )
    assert rows(read_table("made/report"), "fixlog_session", "total_msgs") == [
        ("1@host-1", 242),
        ("2@host-2", 242),
    ]
    run(f"alert {logs_option} --threshold 0 --target {tmp_path}/batch")
    run(
        f"ship {logs_option} --form shards --until caught-up --target {tmp_path}/shipped"
    )
    run(
        f"live decode-and-alert --records {tmp_path}/shipped/records --threshold 0 "
        f"--until finished --target {tmp_path}/live"
    )
    assert rows(read_table("live/decoded")) == rows(read_table("batch/decoded"))
    assert (
        read_table("live/alerts").count() == read_table("batch/alerts").count() == 242
    )


@pytest.mark.parametrize("job", ["decode-and-alert", "alerts-on-arrival"])
def test_shipped_backlog_raises_only_expected_alerts(spark, tmp_path, job):
    (log_dir := tmp_path / "logs").mkdir()
    large_order = make_order(quantity=10_000, price=60_000)
    times = [0, 600_000, 3_600_000, 3_660_000, 7_200_000]
    (log_dir / "fix.log.1").write_text(
        "".join(f"{log_time(ms)} 1@a {large_order}\n" for ms in times)
    )
    run(f"ship --logs {log_dir} --until caught-up --target {tmp_path}")
    run(
        f"live {job} --records {tmp_path}/records --until caught-up --target {tmp_path}/live"
    )
    alerts_df = spark.read.parquet(f"{tmp_path}/live/alerts")
    assert rows(alerts_df, "EventTimeStamp", "TotalGrossOrderCount") == [
        (log_time(3_660_000), 2)
    ]


def test_routes_exported_logs_using_flow_config(spark, small_data, tmp_path):
    flows = [{"flow_id": 1, "file_pattern": "fix.log.*", "sink_name": "all"}]
    (tmp_path / "flows.json").write_text(json.dumps(flows))
    run(f"export --orders {small_data}/order_tickets.parquet --target {tmp_path}")
    run(
        f"route --logs {tmp_path}/logs --flows {tmp_path}/flows.json --until caught-up "
        f"--target {tmp_path}/routed"
    )
    routed_df = spark.read.text(f"{tmp_path}/routed/sink=all/flow-1")
    assert rows(routed_df) == rows(spark.read.text(f"{tmp_path}/logs"))


def test_lists_and_runs_query_by_name(spark, small_data, tmp_path, capsys):
    run("list")
    assert "session_report" in capsys.readouterr().out
    run(f"query session_report --data {small_data} --output {tmp_path}/report")
    assert "msgs_per_sec" in spark.read.parquet(f"{tmp_path}/report").columns
    with pytest.raises(SystemExit, match="takes no rule"):
        run(f"query session_report --data {small_data} --threshold 5")
