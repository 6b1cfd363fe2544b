"""Regression on numeric features with per-hub and per-courier effects.

Courier cardinality is too high to give each courier a regression coefficient. The regression is
therefore fitted first, and each entity's effect is its mean residual, shrunk toward zero for small
samples. Effects are stored in tables and joined at scoring time; unseen entities get zero effect.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dropmart.session import create_single_row_df
from dropmart.sources.folders import materialize
from dropmart.sources.tables import Table

_ENTITY_COLUMNS = ("hub_id", "courier_id")

# A small ridge penalty keeps constant or duplicate features from making the fit singular.
_RIDGE_PENALTY = 1e-4


def model_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores a model, with one ``weight`` per ``part`` and ``term``."""
    schema = StructType.fromDDL("term string, weight double, part string")
    return Table(spark, path, schema, partition_by=["part"])


@dataclass(frozen=True)
class EffectsModel:
    """Model specification. Input rows need ``hub_id``, ``courier_id`` and finite, non-null features.

    Attributes:
        is_logistic: Whether the label is binary (0 or 1) and the prediction is a probability.
        damping: Shrinkage strength: the effective sample size at which an entity's effect is halved.
    """

    features: Sequence[str]
    label: str
    is_logistic: bool
    damping: float

    def fit(self, training_df: DataFrame) -> DataFrame:
        """Fit the model and return its weights for :func:`model_table`, all zero for empty input."""
        df = materialize(
            training_df.select(*_ENTITY_COLUMNS, *self.features, self.label)
        )
        coefficients = self._regress(df)
        weights = _regression_weights(df.sparkSession, coefficients)
        df = df.withColumn("_score", self._linear_score(coefficients))
        for entity_col in _ENTITY_COLUMNS:
            effects_df = materialize(self._effects(df, entity_col))
            df = _add_effect(df, entity_col, effects_df)
            weights = weights.unionByName(effects_df)
        return weights

    def predict(self, weights: DataFrame, df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions to ``df`` as ``output_col``, using fitted or stored ``weights``."""
        coefficients_df = weights.filter("part = 'regression'").select("term", "weight")
        df = df.withColumn(
            "_score", self._linear_score(dict(coefficients_df.collect()))
        )
        for entity_col in _ENTITY_COLUMNS:
            df = _add_effect(
                df, entity_col, weights.filter(F.col("part") == entity_col)
            )
        return df.withColumn(output_col, self._prediction()).drop("_score")

    def _regress(self, df: DataFrame) -> dict[str, float]:
        terms = ["intercept", *self.features]
        if df.isEmpty():
            return dict.fromkeys(terms, 0.0)
        regression = GeneralizedLinearRegression(
            family="binomial" if self.is_logistic else "gaussian",
            labelCol=self.label,
            regParam=_RIDGE_PENALTY,
            tol=1e-2,
        )
        feature_vector = array_to_vector(F.array(*self.features))
        model = regression.fit(df.withColumn("features", feature_vector))
        return dict(zip(terms, [model.intercept, *map(float, model.coefficients)]))

    def _linear_score(self, coefficients: dict[str, float]) -> Column:
        terms = (F.col(name) * coefficients[name] for name in self.features)
        return sum(terms, F.lit(coefficients["intercept"]))

    def _prediction(self) -> Column:
        return F.expr("1 / (1 + exp(-_score))" if self.is_logistic else "_score")

    def _effects(self, df: DataFrame, entity_col: str) -> DataFrame:
        """Estimate entity effects with one damped Newton step (the exact ridge fit for a linear model)."""
        predicted = self._prediction()
        hessian = (
            F.sum(predicted * (1 - predicted)) if self.is_logistic else F.count("*")
        )
        effect = F.sum(F.col(self.label) - predicted) / (hessian + self.damping)
        return (
            df.filter(F.col(entity_col).isNotNull())
            .groupBy(F.col(entity_col).alias("term"))
            .agg(effect.alias("weight"), F.lit(entity_col).alias("part"))
        )


def _regression_weights(
    spark: SparkSession, coefficients: dict[str, float]
) -> DataFrame:
    terms = F.map_from_arrays(
        F.lit(list(coefficients)), F.lit(list(coefficients.values()))
    )
    weights = create_single_row_df(spark, F.explode(terms).alias("term", "weight"))
    return weights.withColumn("part", F.lit("regression"))


def _add_effect(df: DataFrame, entity_col: str, effects_df: DataFrame) -> DataFrame:
    joined_df = df.join(
        effects_df.select(F.col("term").alias(entity_col), "weight"), entity_col, "left"
    )
    return joined_df.withColumn("_score", F.expr("_score + zeroifnull(weight)")).drop(
        "weight"
    )
