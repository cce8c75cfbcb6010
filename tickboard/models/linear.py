"""Linear models: fitted by Spark ML, then applied as plain column expressions."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.session import reliable_checkpoint
from tickboard.sources.files import HadoopPath

_REG_PARAM = 1e-3

# Round for reproducibility: further digits depend on task completion order, not on the data.
_WEIGHT_DECIMALS = 4


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature column and an intercept."""

    weights: dict[str, float]
    intercept: float

    def prediction(self) -> Column:
        """Return the weighted sum of a row's features plus the intercept."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Convert the prediction from log odds to a probability."""
        return 1 / (1 + F.exp(-self.prediction()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a JSON file."""
        HadoopPath(spark, path).write_text(json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by :meth:`save`."""
        return cls(**json.loads(HadoopPath(spark, path).read_text()))


def fit_classifier(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit a logistic regression on a boolean ``label``.

    Falls back to the smoothed base rate unless both classes are present.
    """
    training_data = _prepare_training_data(df, features, label)
    total, positives = training_data.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positives in (0, total):
        return LinearModel({}, math.log((positives + 1) / (total - positives + 1)))
    spark_model = LogisticRegression(regParam=_REG_PARAM, maxIter=30, tol=1e-4).fit(
        training_data
    )
    return _to_linear_model(spark_model, features)


def fit_regression(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit a ridge regression.

    If ``label`` is constant the model predicts that constant; if ``df`` is empty it predicts 0.
    """
    training_data = _prepare_training_data(df, features, label)
    min_label, max_label = training_data.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return LinearModel({}, min_label or 0.0)
    return _to_linear_model(
        LinearRegression(regParam=_REG_PARAM, solver="normal").fit(training_data),
        features,
    )


def _prepare_training_data(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    vector = array_to_vector(
        F.array(*[F.col(name).cast("double") for name in features])
    )
    target = F.col(label).cast("double")
    return reliable_checkpoint(
        df.select(vector.alias("features"), target.alias("label"))
    )


def _to_linear_model(spark_model, features: Sequence[str]) -> LinearModel:
    weights = [
        round(float(weight), _WEIGHT_DECIMALS)
        for weight in spark_model.coefficients.toArray()
    ]
    return LinearModel(
        dict(zip(features, weights)), round(spark_model.intercept, _WEIGHT_DECIMALS)
    )
