"""Logistic regression on named columns, shared by the binary classification jobs."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LikelihoodModel:
    """Model weights by feature name. Scoring uses column expressions, so it also works on streams."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> "LikelihoodModel":
        """Fit on a boolean ``label_col``. Returns an intercept-only model if either class is missing."""
        positives, negatives = _count_labels(examples, label_col)
        if not (positives and negatives):
            return cls(math.log((positives + 1) / (negatives + 1)), {})
        training = examples.select(
            array_to_vector(F.array(*feature_cols).cast("array<double>")).alias(
                "features"
            ),
            F.col(label_col).cast("double").alias("label"),
        )
        # Regularization acts like a fixed prior: it weakens as the training set grows.
        reg_param = 1e-3 + 5 / (positives + negatives)
        model = LogisticRegression(regParam=reg_param, maxIter=50, tol=1e-5).fit(
            training
        )
        return cls(
            model.intercept, dict(zip(feature_cols, map(float, model.coefficients)))
        )

    def score(self) -> Column:
        """Return the predicted probability of the positive class."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def area_under_roc(scored: DataFrame, label_col: str) -> float | None:
    """Return the ROC AUC of ``score`` for a boolean ``label_col``, or ``None`` if a class is missing."""
    if not all(_count_labels(scored, label_col)):
        return None
    examples = scored.select("score", F.col(label_col).cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(examples)


def _count_labels(examples: DataFrame, label_col: str) -> tuple[int, int]:
    return tuple(
        examples.agg(
            F.count_if(F.col(label_col)), F.count_if(~F.col(label_col))
        ).first()
    )
