"""Logistic regression models over named feature columns, stored as small tables and applied as column expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, exp, lit

from tillstream.sources.stored import SnapshotTable

_INTERCEPT = "(intercept)"
_REGULARIZATION = 0.01
_MAX_ITERATIONS = 1000
_NEWTON_TOLERANCE = 0.05


def model_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table that stores a model, with one row per feature."""
    return SnapshotTable(
        spark, path, "position int, feature string, weight double, certainty double"
    )


def train_model(examples: DataFrame, features: Sequence[str], path: str) -> None:
    """Fit a model to rows with a boolean ``label`` and save it, overwriting any existing model."""
    spark = examples.sparkSession
    model_table(spark, path).replace(
        LogisticModel.fit(examples, features).as_rows(spark)
    )


def with_scores(df: DataFrame, path: str, score_col: str) -> DataFrame:
    """Add a saved model's predicted probability as ``score_col``. ``df`` must contain the model's feature columns."""
    return df.withColumn(
        score_col, LogisticModel.load(model_table(df.sparkSession, path)).probability()
    )


@dataclass(frozen=True)
class LogisticModel:
    """Intercept and feature weights, with the precision (inverse variance) of each in ``certainties``."""

    features: Sequence[str]
    weights: Sequence[float]
    certainties: Sequence[float]

    @classmethod
    def constant(cls, features: Sequence[str], probability: float) -> "LogisticModel":
        """Create an intercept-only model that predicts the same probability for every row."""
        weights = [math.log(probability / (1 - probability))] + [0.0] * len(features)
        return cls(list(features), weights, [1.0] * len(weights))

    @classmethod
    def fit(cls, examples: DataFrame, features: Sequence[str]) -> "LogisticModel":
        """Train on rows with a boolean ``label``. Fall back to a constant model if either class is missing."""
        total, positives = examples.agg(count("*"), count_if("label")).first()
        if positives in (0, total):
            return cls.constant(features, (positives + 1) / (total + 2))
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(examples)
        labelled = vectors.select("features", col("label").cast("double"))
        fitted = LogisticRegression(
            regParam=_REGULARIZATION, maxIter=_MAX_ITERATIONS
        ).fit(labelled)
        if fitted.summary.totalIterations >= _MAX_ITERATIONS:
            raise RuntimeError(
                f"training hasn't converged after {_MAX_ITERATIONS} steps"
            )
        weights = [fitted.intercept, *fitted.coefficients.toArray().tolist()]
        return cls(list(features), weights, [1.0] * len(weights))

    @classmethod
    def load(cls, table: SnapshotTable, before: str | None = None) -> "LogisticModel":
        """Load a saved model. See ``SnapshotTable.read`` for ``before``."""
        rows = sorted(table.read(before).collect())
        if not rows:
            raise FileNotFoundError(f"there is no model in {table.folder.path}")
        return cls(
            [row.feature for row in rows[1:]],
            [row.weight for row in rows],
            [row.certainty for row in rows],
        )

    def as_rows(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame for the model table."""
        columns = {
            "position": list(range(len(self.weights))),
            "feature": [_INTERCEPT, *self.features],
            "weight": self.weights,
            "certainty": self.certainties,
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(1)

    def probability(self) -> Column:
        """Return the predicted probability as a column expression."""
        logit = sum(
            term * weight
            for term, weight in zip(self._terms(), self.weights, strict=True)
        )
        return 1 / (1 + exp(-logit))

    def updated(self, examples: DataFrame, decay_rate: float) -> "LogisticModel":
        """Return a model updated on new labelled rows only, using the current weights as a Gaussian prior.

        This is the batch update of Chapelle and Li, "An Empirical Evaluation of Thompson Sampling" (2011). Each
        Newton step runs one aggregation. Precisions decay towards 1 by ``decay_rate``, so the model keeps adapting.
        """
        prior_weights = np.array(self.weights)
        prior_precision = 1 + (np.array(self.certainties) - 1) * (1 - decay_rate)
        model = self
        for _ in range(_MAX_ITERATIONS):
            gradient, hessian = model._derivatives(examples)
            step = np.linalg.solve(
                hessian + np.diag(prior_precision),
                gradient + prior_precision * (model.weights - prior_weights),
            )
            step_norm = np.abs(step).max()
            weights = model.weights - step / max(1.0, step_norm)
            model = LogisticModel(
                self.features,
                weights.tolist(),
                (prior_precision + hessian.diagonal()).tolist(),
            )
            if step_norm < _NEWTON_TOLERANCE:
                return model
        raise RuntimeError(f"the update hasn't converged after {_MAX_ITERATIONS} steps")

    def _terms(self) -> list[Column]:
        return [lit(1.0), *[col(name) for name in self.features]]

    def _derivatives(self, examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Compute the gradient and Hessian of the log loss over ``examples``."""
        terms = [f"x{position}" for position in range(len(self.weights))]
        df = examples.select(
            self.probability(), col("label").cast("double"), *self._terms()
        ).toDF("p", "y", *terms)
        gradient_exprs = [f"sum((p - y) * {term})" for term in terms]
        hessian_exprs = [
            f"sum(p * (1 - p) * {term} * {other})" for term in terms for other in terms
        ]
        sums = np.array(
            [
                value or 0.0
                for value in df.selectExpr(*gradient_exprs, *hessian_exprs).first()
            ]
        )
        return sums[: len(terms)], sums[len(terms) :].reshape(len(terms), len(terms))
