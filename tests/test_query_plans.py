"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from tapewatch.operators import alerts, decode
from tapewatch.plans import estimates, intake, steps, trading
from tapewatch.sources import tables


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_executed_plan(df)))


def test_alerts_aggregate_before_first_shuffle_and_use_no_python_udfs(
    spark, small_data
):
    orders = alerts.new_orders(tables.envelopes(spark, small_data), "quantity")
    plan = get_executed_plan(alerts.gross_notional_alerts(orders))
    assert "partial_sum" in plan.rsplit("Exchange ", 1)[1]
    assert plan.count("Window ") == plan.count("Sort ") == 1
    assert "Python" not in plan and "Join" not in plan
    assert "ReadSchema: struct<fixlog_timestamp:string,fixlog_message:string>" in plan


def test_time_independent_query_reads_only_message_column(spark, small_data):
    plan = get_executed_plan(estimates.approx_notional_quantiles(spark, small_data))
    assert "ReadSchema: struct<fixlog_message:string>" in plan


def test_filters_on_decoded_fields_do_not_repeat_tag_extraction(spark, small_data):
    envelopes = tables.envelopes(spark, small_data)
    messages = decode.read_messages(envelopes, required=["symbol", "notional"])
    plan = messages._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"|{tag}=") for tag in (55, 38, 44)] == [1, 1, 1]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (steps.filter_new_orders, 0),
        (intake.message_fields, 0),
        (estimates.sample_whole_orders, 0),
        (intake.session_report, 1),
        (trading.order_lifecycle, 2),
        (trading.reply_exceptions, 2),
    ],
)
def test_number_of_shuffles(spark, small_data, query, expected):
    assert count_shuffles(query(spark, small_data)) == expected


@pytest.mark.parametrize("query", [trading.minute_bars, trading.order_lifecycle])
def test_dedupe_does_not_shuffle_message_payloads(spark, small_data, query):
    result_df = query(spark, small_data)
    plan = spark._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert shuffle_inputs and not any(
        "fixlog_message" in columns for columns in shuffle_inputs
    )


def test_file_name_filter_is_pushed_down_to_scan(spark, small_data):
    assert "StringStartsWith(file_name,fix.log.)" in get_executed_plan(
        steps.split_log_line(spark, small_data)
    )


def test_json_record_is_parsed_once(spark, small_data):
    assert (
        get_executed_plan(steps.scan_envelope_json(spark, small_data)).count(
            "from_json"
        )
        == 1
    )
