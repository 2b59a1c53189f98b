"""Trading styles: k-means over sessions' activity, order size, buy share and concentration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    log,
    stddev_pop,
    when,
)

from tapewatch.functions.layouts import NEW_ORDER
from tapewatch.operators.decode import read_messages
from tapewatch.sources.storage import create_local_dataframe, write_table

FEATURES = ("log_orders", "log_quantity", "buy_share", "top_symbol_share")

_SCHEMA = "scales array<double>, centres array<array<double>>"


def build_session_features(envelopes: DataFrame) -> DataFrame:
    """Compute the clustering features for each session with at least one valid order."""
    required = ["fixlog_session", "symbol", "quantity"]
    order_count = F.sum("orders")
    return (
        read_messages(
            envelopes, "sign", types=[NEW_ORDER], required=required, timed=False
        )
        .filter(col("quantity") > 0)
        .groupBy("fixlog_session", "symbol")
        .agg(
            count("*").alias("orders"),
            F.sum("quantity").alias("shares"),
            count_if(col("sign") == 1).alias("buys"),
        )
        .groupBy("fixlog_session")
        .agg(
            log(order_count).alias("log_orders"),
            log(F.sum("shares") / order_count).alias("log_quantity"),
            (F.sum("buys") / order_count).alias("buy_share"),
            (F.max("orders") / order_count).alias("top_symbol_share"),
        )
    )


def _scale_features(scales: list[float]) -> list[Column]:
    return [col(name) * scale for name, scale in zip(FEATURES, scales)]


@dataclass(frozen=True)
class StyleModel:
    """Feature scale factors (zero for constant features) and cluster centres in scaled units."""

    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls,
        sessions: DataFrame,
        num_clusters: int = 4,
        seed: int = 0,
        attempts: int = 10,
        iterations: int = 300,
    ) -> StyleModel:
        """Run k-means to convergence, capping `num_clusters` at the number of distinct points.

        Raises RuntimeError if none of the `attempts` converges within `iterations` with all
        clusters non-empty.
        """
        stddev_exprs = [
            when(F.min(name) < F.max(name), stddev_pop(name)) for name in FEATURES
        ]
        distinct_count, *stddevs = sessions.agg(
            count_distinct(*FEATURES), *stddev_exprs
        ).first()
        scales = [1 / stddev if stddev else 0.0 for stddev in stddevs]
        if distinct_count < 2:
            return cls(scales, [[0.0] * len(FEATURES)])
        points = sessions.select(
            array_to_vector(array(*_scale_features(scales))).alias("features")
        )
        k = min(num_clusters, distinct_count)
        # Retry with a new seed: a poor initialization can leave a cluster empty or converge slowly.
        for attempt in range(attempts):
            kmeans = KMeans(
                k=k, maxIter=iterations, initSteps=2 + attempt, seed=seed + attempt
            )
            model = kmeans.fit(points)
            sizes = model.summary.clusterSizes
            if len(sizes) == k and all(sizes) and model.summary.numIter < iterations:
                return cls(
                    scales, sorted(centre.tolist() for centre in model.clusterCenters())
                )
        raise RuntimeError(
            f"{attempts} attempts gave no {k} settled, occupied clusters"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StyleModel:
        """Load a model written by `save`."""
        return cls(*spark.read.schema(_SCHEMA).parquet(path).first())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scale factors and cluster centres as a single-row table."""
        write_table(
            create_local_dataframe(spark, [(self.scales, self.centres)], _SCHEMA), path
        )

    def assign(self, sessions: DataFrame) -> DataFrame:
        """Add the nearest centre's `cluster_id`. Clusters are numbered by increasing activity."""
        point = _scale_features(self.scales)
        distances = array(
            *(
                sum((x - c) ** 2 for x, c in zip(point, centre))
                for centre in self.centres
            )
        )
        nearest = array_position(distances, array_min(distances)) - 1
        return sessions.withColumn("cluster_id", nearest.cast("int"))
