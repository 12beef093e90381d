"""Linear models with distributed training, scored as native column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: dict[str, float]

    @classmethod
    def least_squares(
        cls, train_df: DataFrame, features: Sequence[str], label: Column
    ) -> "LinearModel":
        """Fit a linear regression without an intercept, computing the normal equations in a single aggregation.

        Returns the minimum-norm solution if the system is rank-deficient (too few rows or collinear features).
        """
        columns = [*map(F.col, features), label]
        product_sums = (
            F.zeroifnull(F.sum(F.col(name) * column))
            for name in features
            for column in columns
        )
        equations = np.reshape(
            train_df.agg(*product_sums).first(), (len(features), len(columns))
        )
        weights, *_ = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-10)
        return cls(0.0, dict(zip(features, weights.tolist())))

    @classmethod
    def logistic(
        cls, train_df: DataFrame, features: Sequence[str], label: Column
    ) -> "LinearModel":
        """Fit a logistic regression with MLlib. Scores are log-odds, and are all zero if the training set is empty."""
        if train_df.isEmpty():
            return cls(0.0, dict.fromkeys(features, 0.0))
        vectors = array_to_vector(
            F.array(*(F.col(name).cast("double") for name in features))
        )
        estimator = LogisticRegression(
            family="binomial", regParam=1e-4, maxIter=25, tol=1e-4
        )
        model = estimator.fit(
            train_df.select(
                vectors.alias("features"), label.cast("double").alias("label")
            )
        )
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LinearModel":
        weights = dict(
            spark.read.schema("feature string, weight double")
            .parquet(model_dir)
            .collect()
        )
        return cls(weights.pop(_INTERCEPT), weights)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as Parquet with one row per feature. `model_dir` must not already exist."""
        weights = {_INTERCEPT: self.intercept, **self.weights}
        table = pa.table({"feature": list(weights), "weight": list(weights.values())})
        spark.createDataFrame(table).coalesce(1).write.parquet(model_dir)

    def score(self) -> Column:
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
