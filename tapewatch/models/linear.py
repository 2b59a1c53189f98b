"""A fitted linear predictor over named feature columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapewatch.sources.storage import create_local_dataframe, write_table

_SCHEMA = "intercept double, features array<string>, weights array<double>"

# Round coefficients for reproducibility: their low-order bits depend on task completion order.
_DECIMALS = 8


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature. The default model predicts zero."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, estimator: Estimator, df: DataFrame, features: Sequence[str]
    ) -> LinearModel:
        """Fit an MLlib linear estimator to `df`, which must not be empty."""
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        model = estimator.fit(assembler.transform(df))
        params = np.around([model.intercept, *model.coefficients], _DECIMALS).tolist()
        return cls(params[0], dict(zip(features, params[1:])))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by `save`."""
        intercept, features, weights = spark.read.schema(_SCHEMA).parquet(path).first()
        return cls(intercept, dict(zip(features, weights)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row table."""
        row = (self.intercept, list(self.weights), list(self.weights.values()))
        write_table(create_local_dataframe(spark, [row], _SCHEMA), path)

    def predict(self) -> Column:
        """Return the prediction as an expression over the feature columns."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))
