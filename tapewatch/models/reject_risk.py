"""Predict the probability that the broker rejects an order.

A session's smoothed reject rate sets the prior odds. A logistic regression, with those log odds
as its offset, then learns the effect of the order's features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    try_divide,
)

from tapewatch.functions.layouts import REJECT, REPLY_TYPES
from tapewatch.functions.numbers import zero_if_null
from tapewatch.models.linear import LinearModel
from tapewatch.operators.decode import read_messages
from tapewatch.operators.rows import alias_columns
from tapewatch.operators.skew import salted_join
from tapewatch.sources.storage import cached, write_table

ORDER_FEATURES = ("log_quantity", "log_price", "side")

# Hold out one in five examples for evaluation.
_HOLDOUT_MODULUS = 5

# Smooth each session's reject rate with this many pseudo-replies at the overall reject rate.
_PRIOR_REPLIES = 4
_RIDGE_PENALTY = 0.01

# Round scores to this many decimals before ranking, to bound their cardinality.
_SCORE_DECIMALS = 6

_SESSIONS_SCHEMA = "fixlog_session string, replies bigint, rejects bigint"


def build_reply_examples(envelopes: DataFrame) -> DataFrame:
    """Build one example per distinct reply, with order features, `rejected` and `held_out`."""
    replies = read_messages(
        envelopes,
        "type",
        "quantity",
        "price",
        "notional",
        "sign",
        types=REPLY_TYPES,
        required=["fixlog_session"],
        timed=False,
        resends=False,
    )
    return replies.filter(col("notional") > 0).select(
        "record_id",
        "fixlog_session",
        (col("type") == REJECT).alias("rejected"),
        (col("record_id") % _HOLDOUT_MODULUS == 0).alias("held_out"),
        *alias_columns(
            log_quantity=log("quantity"),
            log_price=log("price"),
            side=zero_if_null("sign"),
        ),
    )


def _with_session_stats(examples: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add the session's smoothed `log_odds` and its unsmoothed reject rate as `baseline`."""
    total_replies, total_rejects = sessions.agg(
        *map(F.sum, ("replies", "rejects"))
    ).first()
    overall_rate = total_rejects / total_replies if total_replies else 0.5
    prior = ((total_rejects or 0) + 0.5) / ((total_replies or 0) + 1)
    replies = zero_if_null("replies")
    rejects = zero_if_null("rejects")
    odds = (rejects + _PRIOR_REPLIES * prior) / (
        replies - rejects + _PRIOR_REPLIES * (1 - prior)
    )
    baseline = coalesce(col("rejects") / col("replies"), lit(overall_rate))
    joined = salted_join(examples, sessions, ["fixlog_session"], "left")
    return joined.select(
        *examples.columns, *alias_columns(log_odds=log(odds), baseline=baseline)
    )


@dataclass(frozen=True)
class RejectRiskModel:
    """Per-session reply and reject counts, plus a linear model over the order features."""

    sessions: DataFrame
    terms: LinearModel

    @staticmethod
    def train(examples: DataFrame, path: str) -> None:
        """Fit the model on the training split and save it under `path`."""
        training = examples.filter(~col("held_out"))
        counts = alias_columns(replies=count("*"), rejects=count_if("rejected"))
        sessions = write_table(
            training.groupBy("fixlog_session").agg(*counts), f"{path}/sessions"
        )
        labelled = _with_session_stats(training, sessions).select(
            *ORDER_FEATURES, "log_odds", col("rejected").cast("double").alias("label")
        )
        regression = GeneralizedLinearRegression(
            family="binomial", offsetCol="log_odds", regParam=_RIDGE_PENALTY, tol=1e-3
        )
        with cached(labelled) as df:
            has_both_classes = df.agg(F.min("label") < F.max("label")).first()[0]
            order_model = (
                LinearModel.fit(regression, df, ORDER_FEATURES)
                if has_both_classes
                else LinearModel()
            )
        order_model.save(examples.sparkSession, f"{path}/terms")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RejectRiskModel:
        """Load a model written by `train`."""
        sessions = spark.read.schema(_SESSIONS_SCHEMA).parquet(f"{path}/sessions")
        return cls(sessions, LinearModel.load(spark, f"{path}/terms"))

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the predicted `risk` and a session-only `baseline` for comparison."""
        risk = 1 / (1 + exp(-col("log_odds") - self.terms.predict()))
        return _with_session_stats(examples, self.sessions).withColumn("risk", risk)


def evaluate_risk_scores(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC and mean score on the holdout set for both `risk` and `baseline`."""
    rejects = col("rejects")
    fills = col("fills")
    score = col("score")
    cumulative_fills = F.sum(fills).over(Window.partitionBy("scorer").orderBy(score))
    example_count = F.sum(rejects + fills)
    return (
        scored.filter("held_out")
        .unpivot(["rejected"], ["risk", "baseline"], "scorer", "score")
        .groupBy("scorer", F.round(score, _SCORE_DECIMALS).alias("score"))
        .agg(
            *alias_columns(
                rejects=count_if("rejected"), fills=count_if(~col("rejected"))
            )
        )
        .withColumn("fills_outranked", cumulative_fills - fills / 2)
        .groupBy("scorer")
        .agg(
            example_count.alias("examples"),
            try_divide(
                F.sum(rejects * col("fills_outranked")),
                F.sum(rejects).cast("double") * F.sum(fills),
            ).alias("auc"),
            (F.sum(score * (rejects + fills)) / example_count).alias("mean_score"),
            (F.sum(rejects) / example_count).alias("reject_share"),
        )
    )
