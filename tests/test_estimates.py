"""Check sketch error bounds against exact results, and model quality against baselines."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tapewatch.functions.times import DAY_MS
from tapewatch.models import forecast, styles, symbol_limits
from tapewatch.models.reject_risk import RejectRiskModel, build_reply_examples
from tapewatch.operators import sketches
from tapewatch.plans import estimates, sql
from tapewatch.session import temporary_settings
from tapewatch.sources import tables
from tapewatch.sources.storage import materialize
from tests.builders import make_delivery, envelopes, make_order, rows
from tests.comparison import run_sql


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_reference_sql(data_dir: str, statement: str) -> pd.DataFrame:
    return run_sql(
        sql.with_shared_ctes(f"-- uses: messages\n{statement}"), data_dir
    ).to_pandas()


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_within_rank_error_bound(spark, data):
    orders = run_reference_sql(
        data, "SELECT symbol, notional FROM deliveries WHERE kind = 'D'"
    ).dropna()
    result = to_pandas(estimates.approx_notional_quantiles(spark, data)).set_index(
        "symbol"
    )
    assert result.new_orders.to_dict() == orders.symbol.value_counts().to_dict()
    for symbol, values in orders.groupby("symbol").notional:
        for name, p in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            estimate = result.at[symbol, name]
            assert values.min() <= estimate <= values.max()
            assert (values < estimate).sum() <= (p + 0.005) * len(values) + 1
            assert (values <= estimate).sum() >= (p - 0.005) * len(values) - 1


def test_daily_and_total_session_counts_are_within_tolerance(spark, data):
    exact = run_reference_sql(
        data,
        """SELECT symbol, log_date, count(*) AS new_orders, count(DISTINCT fixlog_session) AS exact
           FROM deliveries
           WHERE kind = 'D' AND COLUMNS(['ms', 'symbol', 'fixlog_session']) IS NOT NULL
           GROUP BY symbol, ROLLUP (log_date)""",
    )
    result = to_pandas(estimates.approx_active_sessions(spark, data))
    joined = result.merge(exact)
    assert len(joined) == len(exact) == len(result)
    assert ((joined.sessions - joined.exact).abs() <= 0.05 * joined.exact).all()


@pytest.mark.parametrize("share", [0.001, 0.01])
def test_sketch_finds_all_heavy_hitters_with_bounded_counters(
    spark, medium_data, share
):
    statement = "SELECT fixlog_session, symbol FROM deliveries WHERE kind = 'D'"
    orders = run_reference_sql(medium_data, statement)
    counts = orders.dropna().value_counts()
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}
    ):
        source_df = tables.envelopes(spark, medium_data).repartition(3)
        result = to_pandas(sketches.approx_heavy_pairs(source_df, share)).set_index(
            list(orders)
        )
    assert set(result.total_orders) == {counts.sum()}
    assert set(counts[counts > share * counts.sum()].index) <= set(result.index)
    undercount = counts[result.index] - result.estimated_orders
    assert undercount.between(0, share / 4 * counts.sum()).all()
    assert (counts[result.index] > share / 2 * counts.sum()).all()


def test_approx_rolling_notional_is_bounded_by_exact_and_padded_windows(spark, data):
    bounds = run_reference_sql(
        data,
        """SELECT record_id,
                  coalesce(sum(notional) OVER (timeline RANGE 60000 PRECEDING), 0) AS low,
                  sum(notional) OVER (timeline RANGE BETWEEN 61000 PRECEDING AND 1000 FOLLOWING)
                      AS high
           FROM deliveries WHERE kind = 'D' AND ms IS NOT NULL
           WINDOW timeline AS (PARTITION BY symbol ORDER BY ms)""",
    )
    flagged = to_pandas(estimates.approx_rolling_alerts(spark, data)).merge(
        bounds, validate="1:1"
    )
    assert set(bounds.record_id[bounds.low > 10**9]) <= set(flagged.record_id)
    assert flagged.estimated_notional.between(flagged.low, flagged.high).all()
    assert flagged.estimated_notional.min() > 10**9


def test_sample_keeps_whole_orders_and_is_independent_of_other_rows(spark, medium_data):
    order_key = ["fixlog_session", "client_order_id"]
    population = run_reference_sql(
        medium_data,
        """SELECT record_id, fixlog_session, if(kind = 'D', tag_11, tag_41) AS client_order_id
           FROM deliveries WHERE kind IN ('D', '8', 'j')""",
    ).dropna()
    sample = to_pandas(estimates.sample_whole_orders(spark, medium_data))
    sampled_keys = sample[order_key].drop_duplicates()
    num_keys = len(population[order_key].drop_duplicates())
    assert sorted(sample.record_id) == sorted(population.merge(sampled_keys).record_id)
    assert abs(len(sampled_keys) - num_keys / 10) <= 1.5 * math.sqrt(num_keys)
    subset_df = (
        tables.envelopes(spark, medium_data).where("record_id % 2 = 0").repartition(5)
    )
    assert set(to_pandas(sketches.sample_whole_orders(subset_df)).record_id) == {
        record_id for record_id in sample.record_id if record_id % 2 == 0
    }


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_reject_risk_auc_is_no_worse_than_session_reject_rate(
    spark, medium_data, tmp_path
):
    replies = run_reference_sql(
        medium_data,
        """SELECT record_id, fixlog_session, kind = 'j' AS rejected, record_id % 5 = 0 AS held_out
           FROM messages WHERE kind IN ('8', 'j') AND notional > 0 AND NOT resend""",
    ).dropna()
    result = to_pandas(estimates.reject_risk_model(spark, medium_data, str(tmp_path)))
    scored = result.merge(replies)
    assert len(scored) == len(replies) == len(result)
    training = scored[~scored.held_out]
    held_out = scored[scored.held_out]
    reject_rates = training.groupby("fixlog_session").rejected.mean()
    baseline = held_out.fixlog_session.map(reject_rates).fillna(
        training.rejected.mean()
    )
    auc_by_scorer = {
        "risk": area_under_curve(held_out.risk, held_out.rejected),
        "baseline": area_under_curve(baseline, held_out.rejected),
    }
    assert scored.risk.between(0, 1).all()
    assert auc_by_scorer["risk"] >= auc_by_scorer["baseline"] - 0.02
    assert held_out.risk.mean() == pytest.approx(training.rejected.mean(), abs=0.02)
    reported = dict(
        rows(spark.read.parquet(str(tmp_path / "quality")), "scorer", "auc")
    )
    assert reported == pytest.approx(auc_by_scorer, abs=1e-3)


def test_reject_risk_learns_from_order_features_without_label_leakage(
    spark, small_data, tmp_path
):
    examples = materialize(build_reply_examples(tables.envelopes(spark, small_data)))
    examples = examples.withColumn("rejected", col("side") == -1)
    flipped_examples = examples.withColumn(
        "rejected", col("rejected") != col("held_out")
    )
    predictions = []
    for source_df in (examples, flipped_examples):
        RejectRiskModel.train(source_df, str(tmp_path))
        scored_df = RejectRiskModel.load(spark, str(tmp_path)).score(
            examples.where("held_out")
        )
        predictions.append(to_pandas(scored_df.orderBy("record_id")))
    assert area_under_curve(predictions[0].risk, predictions[0].rejected) > 0.95
    assert np.allclose(predictions[0].risk, predictions[1].risk, rtol=1e-9)


def test_sessions_are_assigned_to_nearest_centroid(spark, data, tmp_path):
    expected = run_reference_sql(
        data,
        """SELECT fixlog_session, ln(count(*)), ln(avg(quantity)), avg((side = 'Buy')::INTEGER),
                  list_max(map_values(histogram(symbol))) / count(*)
           FROM messages
           WHERE kind = 'D' AND fixlog_session IS NOT NULL AND symbol IS NOT NULL AND quantity > 0
           GROUP BY ALL ORDER BY ALL""",
    )
    clustered_df = estimates.session_clusters(spark, data, str(tmp_path))
    result = to_pandas(clustered_df.orderBy("fixlog_session"))
    features = result[list(styles.FEATURES)]
    assert np.allclose(features, expected.iloc[:, 1:])
    scaled = features / features.std(ddof=0)
    centroids = scaled.groupby(result.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    nearest = (
        ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (nearest == result.cluster_id).all()
    saved_model = styles.StyleModel.load(spark, str(tmp_path / "model"))
    assert rows(saved_model.assign(clustered_df)) == rows(clustered_df)


def test_clustering_finds_four_clusters_when_most_sessions_are_identical(spark):
    sizes = [1.0] * 200 + [1.001, 1.002, 9.0]
    sessions = spark.createDataFrame(
        [(size, 0.1, 0.5, 1.0) for size in sizes], styles.FEATURES
    )
    clustered_df = styles.StyleModel.fit(sessions).assign(sessions)
    assert clustered_df.select("cluster_id").distinct().count() == 4


def test_clustering_raises_if_not_converged(spark):
    sessions = spark.createDataFrame(
        [(n**0.5, 0.1, 0.5, 1.0) for n in range(99)], styles.FEATURES
    )
    with pytest.raises(RuntimeError, match="no 4 settled"):
        styles.StyleModel.fit(sessions, attempts=1, iterations=1)


def test_learned_limits_are_exact_and_shuffle_scales_linearly_with_days(
    spark, monkeypatch
):
    monkeypatch.setattr(symbol_limits, "_DIGIT_BITS", 6)
    list_executors = spark._jsc.sc().statusStore().executorList
    shuffle_bytes = []

    def get_shuffle_write_bytes():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return list_executors(True).head().totalShuffleWrite()

    for days in (10, 40):
        prices = np.random.default_rng(days).integers(10_000, 10_100, (days, 100))
        deliveries = [
            make_delivery(
                day * DAY_MS + n * 120_000, make_order(quantity=1, price=price)
            )
            for (day, n), price in np.ndenumerate(prices)
        ]
        bytes_before = get_shuffle_write_bytes()
        limits = symbol_limits.learned_symbol_limits(
            envelopes(spark, deliveries), percent=90
        )
        actual = [
            float(limit) for _, limit in rows(limits, "log_date", "notional_limit")
        ]
        shuffle_bytes.append(get_shuffle_write_bytes() - bytes_before)
        assert actual[1:] == [
            np.sort(prices[:day], None)[90 * day - 1] for day in range(1, days)
        ]
    assert shuffle_bytes[1] < 4.5 * shuffle_bytes[0]


def test_forecast_is_no_worse_than_linear_baseline(spark, medium_data, tmp_path):
    expected = run_reference_sql(
        medium_data,
        """WITH minutes AS (
               SELECT symbol, ms // 60000 AS n, sum(notional) AS notional FROM messages
               WHERE kind = 'D' AND COLUMNS(['ms', 'symbol', 'notional']) IS NOT NULL GROUP BY ALL)
           SELECT a.symbol, a.notional, coalesce(b.notional, 0) AS next_notional,
                  a.n >= quantile_disc(a.n, 0.8) OVER () AS held_out
           FROM minutes AS a LEFT JOIN minutes AS b ON b.symbol = a.symbol AND b.n = a.n + 1
           ORDER BY a.symbol, a.n""",
    )
    forecasts = estimates.notional_forecast(spark, medium_data, str(tmp_path))
    result = to_pandas(forecasts.orderBy("symbol", "minute_start"))
    assert result[list(expected)].equals(expected)
    assert np.isfinite(result.forecast).all() and result.forecast.min() >= 0
    x, y = (
        np.log1p(result[name].astype(float)) for name in ("notional", "next_notional")
    )
    baseline = np.polyval(np.polyfit(x[~result.held_out], y[~result.held_out], 1), x)
    mse, baseline_mse = (
        ((predicted - y)[result.held_out] ** 2).mean()
        for predicted in (np.log1p(result.forecast), baseline)
    )
    assert mse <= baseline_mse
    reported = spark.read.parquet(str(tmp_path / "quality")).first()
    assert (reported.error, reported.baseline_error) == pytest.approx(
        (mse, baseline_mse)
    )


def test_forecast_features_do_not_leak_future_data(spark):
    history = [
        make_delivery(ms, make_order(price=ms + 1))
        for ms in (0, 59_999, 60_000, 300_000)
    ]
    features = [
        rows(
            forecast.build_minute_examples(envelopes(spark, orders)),
            "minute",
            *forecast.FEATURES,
        )
        for orders in (
            history,
            [*history, make_delivery(360_000, make_order(price=10**6))],
        )
    ]
    assert features[0] == features[1][:-1]
