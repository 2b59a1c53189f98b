"""Tests that skew-resistant operators match their standard equivalents and distribute hot keys."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    last,
    lit,
    spark_partition_id,
)

from tapewatch.operators.frames import TrailingSum, aggregate_ticks, add_trailing_sums
from tapewatch.operators.graphs import connected_components, resolve_roots
from tapewatch.operators.ordered import add_row_numbers, add_window_columns
from tapewatch.operators.percentiles import percentile, rank_histogram
from tapewatch.operators.rows import join_null_safe, repeat_rows, repartition_if_small
from tapewatch.operators.skew import salted_join
from tapewatch.session import temporary_settings
from tests.builders import rows


@pytest.fixture
def uncoalesced(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def get_max_task_share(df, column):
    """Return the largest fraction of rows for which a single task computes `column`."""
    partition_stats = (
        df.groupBy(spark_partition_id()).agg(count("*"), F.max(column)).collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


@pytest.mark.parametrize("window_ms", [0, 999, 60_000])
def test_trailing_sums_match_range_window(spark, window_ms):
    rng = Random(window_ms)
    times = [
        n * 30_000 + offset for n in range(-45, 45) for offset in (0, 1, 999, 1_000)
    ]
    values = [
        (rng.choice(["a", None]), rng.choice(times), rng.choice([None, None, 0, 1, -7]))
        for _ in range(500)
    ]
    source_df = spark.createDataFrame(values, "key string, ms bigint, value bigint")
    ticks_df = aggregate_ticks(source_df, ["key"], value=F.sum("value"))
    window = Window.partitionBy("key").orderBy("ms").rangeBetween(-window_ms, 0)
    assert rows(
        add_trailing_sums(ticks_df, ["key"], total=TrailingSum("value", window_ms))
    ) == rows(ticks_df.withColumn("total", F.sum("value").over(window)))


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_columns_match_native_window(spark, tiny_slices, keys):
    rng = Random(0)
    values = [
        (
            rng.choice(["hot"] * 5 + [None, str(n)]),
            n % 7 or None,
            n,
            n if n % 97 == 0 else None,
        )
        for n in range(1_000)
    ]
    source_df = spark.createDataFrame(
        values, "key string, major int, minor int, value bigint"
    )
    value = col("value")
    window = Window.partitionBy(*keys).orderBy("major", "minor")
    expected_df = source_df.select(
        "*",
        coalesce(F.sum(value).over(window), lit(0)),
        coalesce(F.sum(value).over(Window.partitionBy(*keys)), lit(0)),
        last(value, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    actual_df = add_window_columns(
        source_df, keys, ["major", "minor"], {"a": value}, {"b": value}, {"c": value}
    )
    assert rows(actual_df) == rows(expected_df)


def test_row_numbering_distributes_hot_key_with_tied_timestamps(
    spark, tiny_slices, uncoalesced
):
    source_df = spark.range(20_000).select(
        lit("hot").alias("key"), lit(0).alias("ms"), "id"
    )
    numbered_df = add_row_numbers(source_df, ["key"], ["ms", "id"], "number")
    assert numbered_df.filter("number != id + 1").isEmpty()
    assert get_max_task_share(numbered_df, "number") < 0.4


def test_trailing_sums_distribute_hot_key_across_tasks(spark, uncoalesced):
    source_df = spark.range(20_000).selectExpr(
        "'hot' AS key", "id * 2000 AS ms", "1 AS value"
    )
    summed_df = add_trailing_sums(
        source_df, ["key"], total=TrailingSum("value", 60_000)
    )
    assert get_max_task_share(summed_df, "total") < 0.4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_distributes_hot_key_across_tasks(
    spark, tiny_slices, uncoalesced, how
):
    source_df = spark.range(5_000).selectExpr("id", "if(id % 10 = 0, id, NULL) AS key")
    lookup_df = spark.range(100).selectExpr("nullif(id, 0) AS key", "id AS value")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = salted_join(source_df, lookup_df, ["key"], how)
        assert rows(joined_df) == rows(
            join_null_safe(source_df, lookup_df, ["key"], how)
        )
        assert get_max_task_share(joined_df, joined_df.columns[-1]) < 0.4


def test_repeat_rows_distributes_copies_across_tasks(spark):
    source_df = spark.createDataFrame([(0,), (1,), (400_001,)], "times bigint")
    repeated_df = repeat_rows(source_df, "times", "number", spread_by=col("times"))
    counts_df = repeated_df.groupBy("times").agg(
        count("*"), count_distinct("number"), F.max("number")
    )
    assert rows(counts_df) == [(1,) * 4, (400_001,) * 4]
    assert get_max_task_share(repeated_df, "number") < 0.4


def test_repartitions_only_inputs_with_a_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    partition_counts = [
        repartition_if_small(spark.range(0, 99, 1, n)).rdd.getNumPartitions()
        for n in (1, 2, 3 * cores)
    ]
    assert partition_counts == [1, cores if cores >= 4 else 2, 3 * cores]


@pytest.mark.parametrize("small_domain", [False, True])
def test_percentiles_use_nearest_rank(spark, tiny_slices, small_domain):
    histogram_df = spark.range(1, 51).selectExpr(
        "'k' AS key", "id AS value", "2 AS weight"
    )
    ranked_df = rank_histogram(histogram_df, ["key"], "value", small_domain)
    assert rows(
        ranked_df.agg(*(percentile("value", p) for p in (1, 14, 50, 51, 100)))
    ) == [(1, 7, 25, 26, 50)]


def test_resolves_root_of_long_chain(spark):
    edges = [(n, n - 1, 1, n == 1, f"above {n}") for n in range(1, 41)]
    schema = "node int, ancestor int, depth int, at_root boolean, label string"
    resolved_df = resolve_roots(
        spark.createDataFrame(edges, schema), inherited=["label"]
    )
    assert rows(resolved_df) == [(n, 0, n, True, "above 1") for n in range(1, 41)]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    nodes = Random(0).sample(range(1_000), 200)
    paths = [nodes[:120], nodes[120:150]]
    star = nodes[150:]
    edges = [pair for path in paths for pair in zip(path, path[1:])]
    edges += [(star[0], node) for node in star]
    expected = [
        (node, min(component))
        for component in [*paths, star]
        for node in component
        if node != min(component)
    ]
    assert rows(connected_components(spark.createDataFrame(edges))) == sorted(expected)
