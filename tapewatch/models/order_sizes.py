"""Profile each session's typical order quantity and detect outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from tapewatch.functions.layouts import NEW_ORDER
from tapewatch.operators.decode import read_messages
from tapewatch.operators.generate import LOT_SIZE
from tapewatch.operators.percentiles import percentile, rank_histogram
from tapewatch.operators.rows import join_null_safe
from tapewatch.operators.skew import salted_join


def extract_order_sizes(envelopes: DataFrame) -> DataFrame:
    """Return `record_id`, session and quantity for distinct new orders that have the latter two."""
    required = ["fixlog_session", "quantity"]
    return read_messages(
        envelopes, types=[NEW_ORDER], required=required, timed=False
    ).drop("ms")


def build_size_profiles(orders: DataFrame, min_orders: int = 20) -> DataFrame:
    """Compute the median quantity and median absolute deviation (MAD) per session.

    Sessions with fewer than `min_orders` are skipped. Median and MAD are robust to outliers,
    unlike mean and standard deviation. The MAD (`spread`) is floored at one lot, so a session
    with a constant order size still has some tolerance.
    """
    keys = ["fixlog_session"]
    histogram = orders.groupBy(*keys, "quantity").agg(count("*").alias("weight"))
    ranked = rank_histogram(histogram, keys, "quantity").filter(
        col("population") >= min_orders
    )
    medians = ranked.groupBy(*keys).agg(
        percentile("quantity", 50).alias("usual_quantity")
    )
    abs_deviation = F.abs(col("quantity") - col("usual_quantity")).alias("distance")
    with_medians = join_null_safe(ranked, medians, keys)
    deviations = with_medians.select(*keys, "usual_quantity", abs_deviation, "weight")
    return (
        rank_histogram(deviations, keys, "distance")
        .groupBy(*keys, "usual_quantity")
        .agg(greatest(percentile("distance", 50), lit(LOT_SIZE)).alias("spread"))
    )


def find_outlier_orders(
    orders: DataFrame, profiles: DataFrame, max_score: float = 6
) -> DataFrame:
    """Return orders whose quantity is more than `max_score` * `spread` from the session median.

    `orders` should already be materialized.
    """
    score = (col("quantity") - col("usual_quantity")) / col("spread")
    return (
        salted_join(orders, profiles, ["fixlog_session"])
        .select("record_id", "fixlog_session", "quantity", "usual_quantity", "spread")
        .withColumn("score", score)
        .filter(F.abs("score") > max_score)
    )
