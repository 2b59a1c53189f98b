"""Check that every query with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tapewatch.operators.skew import MIN_SLICE_ROWS
from tapewatch.plans import sql
from tapewatch.plans.catalog import queries
from tapewatch.session import temporary_settings
from tests.comparison import assert_same_result, run_sql

QUERIES = queries()

MAIN_CHAIN = [
    "export_orders_to_logs",
    "ship_logs_as_json",
    "read_shipped_records",
    "decode_messages",
    "gross_notional_alerts",
    "session_report",
]


@pytest.fixture(scope="module")
def awkward_results(spark, awkward_data, request):
    """Return a future for each selected query, forcing skew splitting even for small keys.

    The queries run concurrently because each leaves most cores idle on such a small dataset.
    """
    tests = [
        item for item in request.session.items if "awkward_results" in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in tests]

    def run_query(name):
        return QUERIES[name](spark, awkward_data).toArrow()

    with temporary_settings(spark, {MIN_SLICE_ROWS: "5"}), ThreadPoolExecutor(
        4
    ) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", sql.list_statement_names())
def test_query_matches_sql_on_edge_case_data(awkward_data, awkward_results, name):
    expected = run_sql(sql.load_statement(name), awkward_data)
    assert len(expected) > 0
    assert_same_result(awkward_results[name].result(), expected)


@pytest.mark.parametrize("name", MAIN_CHAIN)
def test_query_matches_sql_on_sample_data(spark, medium_data, name):
    assert_same_result(
        QUERIES[name](spark, medium_data),
        run_sql(sql.load_statement(name), medium_data),
    )
