"""Fit, save and apply the supervised models. Features are SQL expressions evaluated on each example row."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_REGULARISATION = 1e-4

# Spark estimators stop silently at their iteration limit. Set it high enough that only convergence ends a fit.
MAX_ITERATIONS = 2**31 - 1


def _with_features(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    features_sql = ", ".join(f"zeroifnull(double({feature}))" for feature in features)
    return examples.withColumn(
        "features", array_to_vector(F.expr(f"array({features_sql})"))
    )


def _build_training_set(
    examples: DataFrame,
    features: Sequence[str],
    label_expr: str,
    prior_labels: Sequence[float],
) -> DataFrame:
    """Return the labelled examples plus one pseudo-example with all-zero features for each of `prior_labels`.

    These smooth a small training set, and give a new site with no history a neutral model instead of an error.
    """
    prior_df = examples.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(prior_labels))).alias("label")
    )
    observed_df = _with_features(examples, features).selectExpr(
        f"double({label_expr}) AS label", "features"
    )
    return observed_df.union(_with_features(prior_df, ["0"] * len(features)))


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression on the boolean column ``label``. Null features become 0, so 0 should be a typical value."""

    features: Sequence[str]

    def train(self, examples: DataFrame, path: str) -> None:
        """Fit the model and save it to `path`, which must not already exist."""
        training_df = _build_training_set(examples, self.features, "label", [0.0, 1.0])
        LogisticRegression(
            regParam=_REGULARISATION, maxIter=MAX_ITERATIONS, tol=1e-4
        ).fit(training_df).save(path)

    def score(self, examples: DataFrame, path: str) -> DataFrame:
        """Add ``score``, the positive-class probability from the model saved at `path`."""
        predictions = LogisticRegressionModel.load(path).transform(
            _with_features(examples, self.features)
        )
        return predictions.select(
            *examples.columns, vector_to_array(F.col("probability"))[1].alias("score")
        )


@dataclass(frozen=True)
class ChangeModel:
    """A linear regression on the difference between the `target` and `baseline` columns."""

    features: Sequence[str]
    baseline: str
    target: str

    def train(self, examples: DataFrame, path: str) -> None:
        """Fit the model and save it to `path`, which must not already exist."""
        training_df = _build_training_set(
            examples, self.features, f"{self.target} - {self.baseline}", [-1.0, 1.0]
        )
        LinearRegression(regParam=_REGULARISATION, solver="normal").fit(
            training_df
        ).save(path)

    def forecast(self, examples: DataFrame, path: str) -> DataFrame:
        """Add ``forecast``, the target as predicted by the model saved at `path`."""
        predictions = LinearRegressionModel.load(path).transform(
            _with_features(examples, self.features)
        )
        return predictions.selectExpr(
            *examples.columns, f"{self.baseline} + prediction AS forecast"
        )
