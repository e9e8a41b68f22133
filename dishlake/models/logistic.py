"""Train, save and load a logistic regression on numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlake.sources.scratch import materialize


@dataclass(frozen=True)
class Logistic:
    """An MLlib model and the names of its feature columns, which must be non-null."""

    model: LogisticRegressionModel
    features: Sequence[str]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], label_col: str, path: str
    ) -> "Logistic":
        """Train on the binary (0 or 1) ``label_col`` and save the model to ``path``.

        Duplicates are aggregated into weighted rows and materialized, as MLlib scans its input repeatedly.
        One row per class at the origin, with weight 0.5, acts as a prior so that the model is defined
        even for single-class or empty training data.
        """
        weighted = materialize(
            train_df.groupBy(*features, F.col(label_col).alias("label")).count()
        )
        prior = train_df.sparkSession.range(0, 2, 1, 1).select(
            *(F.lit(0.0) for _ in features), "id", F.lit(0.5)
        )
        vectors = weighted.union(prior).withColumn(
            "features", array_to_vector(F.array(*features))
        )
        model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5).fit(
            vectors
        )
        model.write().overwrite().save(path)
        return cls(model, features)

    @classmethod
    def load(cls, path: str, features: Sequence[str]) -> "Logistic":
        """Load the model from ``path``."""
        return cls(LogisticRegressionModel.load(path), features)

    def probability(self) -> Column:
        """Return the probability of label 1 as a column expression that needs no feature vector."""
        weights = zip(self.features, self.model.coefficients.toArray().tolist())
        log_odds = sum(
            (F.col(name) * weight for name, weight in weights),
            F.lit(self.model.intercept),
        )
        return 1 / (1 + F.exp(-log_odds))
