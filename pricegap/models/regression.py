"""Linear and logistic models, fitted on Spark and applied as plain column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, lit, when

from pricegap.functions.records import coalesce_zero
from pricegap.session import checkpoint

# Weights are rounded to this many decimals so that results do not depend on task completion order.
_DECIMALS = 6


@dataclass(frozen=True)
class LinearScore:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def value(self) -> Column:
        terms = (
            col(name).cast("double") * weight for name, weight in self.weights.items()
        )
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        return sigmoid(self.value())


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def fit_logistic(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    reg_param: float = 1e-3,
) -> LinearScore:
    """Fit a logistic regression for a boolean ``label_col`` on low-cardinality features.

    Duplicate examples are aggregated into weights first, so each iteration reads only distinct rows. A pseudo-example
    of weight 0.5 is added per class, so the fit succeeds even if the data is empty or has a single class.
    """
    label = col(label_col).cast("double").alias("label")
    weighted = examples.groupBy(*feature_cols, label).agg(count("*").alias("weight"))
    prior = examples.sparkSession.sql(
        "SELECT explode(array(0D, 1D)) AS label, 0.5D AS weight"
    )
    training_data = checkpoint(
        weighted.unionByName(prior, allowMissingColumns=True).hint("rebalance")
    )
    vectors = training_data.withColumn(
        "features", array_to_vector(array(*map(_to_double_or_zero, feature_cols)))
    )
    model = LogisticRegression(weightCol="weight", regParam=reg_param, tol=1e-4).fit(
        vectors
    )
    return _to_linear_score(
        feature_cols, model.intercept, *model.coefficients.toArray()
    )


def fit_linear(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    reg_param: float = 1e-3,
) -> LinearScore:
    """Fit a ridge regression. One aggregation builds the normal equations, so the input is never cached or reread."""
    inputs = [lit(1.0), *map(_to_double_or_zero, feature_cols)]
    sums = examples.agg(
        *(
            coalesce_zero(F.sum(left * right))
            for left in inputs
            for right in [*inputs, _to_double_or_zero(label_col)]
        )
    )
    equations = np.reshape(sums.first(), (len(inputs), -1))
    return _to_linear_score(
        feature_cols,
        *np.linalg.solve(
            equations[:, :-1] + reg_param * np.eye(len(inputs)), equations[:, -1]
        )
    )


def _to_double_or_zero(name: str) -> Column:
    return coalesce_zero(col(name).cast("double"))


def _to_linear_score(feature_cols: Sequence[str], *coefficients: float) -> LinearScore:
    intercept, *weights = (round(float(value), _DECIMALS) for value in coefficients)
    return LinearScore(intercept, dict(zip(feature_cols, weights)))
