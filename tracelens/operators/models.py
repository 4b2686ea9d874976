"""Fitting and scoring linear models with ``pyspark.ml``.

Training runs as Spark ML jobs (one distributed gradient aggregation per
iteration). Scoring does not need the model object: a fitted linear model is
a weight per feature, so scores are a plain column expression
``w . x + b`` that stays inside whole-stage code generation and never sends
rows through Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tracelens.operators.schema import col

FEATURES_VECTOR = "features"


@dataclass(frozen=True)
class LinearWeights:
    """Weights of a linear model, one per named feature, plus an intercept."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float = 0.0

    def margin(self, columns: Sequence[str] | None = None) -> Column:
        """The column expression ``sum(w_i * x_i) + intercept`` (x cast to double)."""
        names = list(columns) if columns is not None else list(self.features)
        expr: Column | None = None
        for name, w in zip(names, self.weights):
            term = col(name).cast("double") * F.lit(float(w))
            expr = term if expr is None else expr + term
        if expr is None:
            expr = F.lit(0.0)
        return expr + F.lit(float(self.intercept))

    def table(self, spark: SparkSession, intercept_term: str | None = "intercept") -> DataFrame:
        """The weights as a ``(term, weight)`` table."""
        rows = [(f, float(w)) for f, w in zip(self.features, self.weights)]
        if intercept_term is not None:
            rows.append((intercept_term, float(self.intercept)))
        schema = StructType([StructField("term", StringType(), False), StructField("weight", DoubleType(), True)])
        return spark.createDataFrame(rows, schema)


def assemble(df: DataFrame, features: Sequence[str], output: str = FEATURES_VECTOR) -> DataFrame:
    """Add a vector column of the features, in order, as doubles."""
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error").transform(df)


def fit_logistic(df: DataFrame, features: Sequence[str], label: str = "label", *, max_iter: int = 10,
                 fit_intercept: bool = False, reg_param: float = 0.0, elastic_net: float = 0.0,
                 standardization: bool = True, tol: float = 1e-6,
                 weight_col: str | None = None) -> LogisticRegressionModel:
    """Binary logistic regression by L-BFGS (OWL-QN with an L1 share).

    The defaults are the trace model's: no intercept, no penalty, 10
    iterations, tolerance 1e-6. ``label`` must hold 0/1 values.
    """
    vectors = assemble(df.select(*[col(c) for c in features], col(label),
                                 *([col(weight_col)] if weight_col else [])), features)
    return fit_logistic_vectors(vectors, label, max_iter=max_iter, fit_intercept=fit_intercept,
                                reg_param=reg_param, elastic_net=elastic_net,
                                standardization=standardization, tol=tol, weight_col=weight_col)


def fit_logistic_vectors(df: DataFrame, label: str = "label", vector: str = FEATURES_VECTOR, *,
                         max_iter: int = 10, fit_intercept: bool = False, reg_param: float = 0.0,
                         elastic_net: float = 0.0, standardization: bool = True, tol: float = 1e-6,
                         weight_col: str | None = None) -> LogisticRegressionModel:
    """``fit_logistic`` over an existing vector column."""
    lr = LogisticRegression(featuresCol=vector, labelCol=label, family="binomial",
                            maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net,
                            fitIntercept=fit_intercept, standardization=standardization, tol=tol)
    if weight_col is not None:
        lr.setWeightCol(weight_col)
    return lr.fit(df)


def fit_least_squares(df: DataFrame, features: Sequence[str], label: str, *,
                      fit_intercept: bool = False) -> LinearRegressionModel:
    """Exact least squares by the normal equations: one pass to aggregate X'X and X'y."""
    lr = LinearRegression(featuresCol=FEATURES_VECTOR, labelCol=label, solver="normal",
                          regParam=0.0, elasticNetParam=0.0, fitIntercept=fit_intercept,
                          standardization=False)
    return lr.fit(assemble(df.select(*[col(c) for c in features], col(label)), features))


def weights_of(model, features: Sequence[str]) -> LinearWeights:
    """Weights and intercept of a fitted linear or logistic model."""
    return LinearWeights(tuple(features), tuple(float(w) for w in model.coefficients.toArray()),
                         float(model.intercept))


def probability(margin: Column) -> Column:
    """Logistic probability of class 1 for a margin."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def predict_class(margin: Column) -> Column:
    """1.0 when the margin is strictly above 0 (probability strictly above 0.5), else 0.0."""
    return F.when(margin > F.lit(0.0), F.lit(1.0)).otherwise(F.lit(0.0))


def score_logistic(df: DataFrame, weights: LinearWeights, columns: Sequence[str] | None = None) -> DataFrame:
    """Add ``margin``, ``probability`` and ``prediction`` columns."""
    scored = df.withColumn("margin", weights.margin(columns))
    return scored.withColumn("probability", probability(F.col("margin"))) \
                 .withColumn("prediction", predict_class(F.col("margin")))


def score_linear(df: DataFrame, weights: LinearWeights, output: str = "prediction") -> DataFrame:
    """Add the linear prediction ``w . x + b``."""
    return df.withColumn(output, weights.margin())


def gradient_descent_least_squares(df: DataFrame, features: Sequence[str], label: str, *,
                                   iterations: int = 10, step: float = 0.2,
                                   tol: float = 0.001) -> list[LinearWeights]:
    """Plain full-batch gradient descent on the squared loss, without intercept.

    Iteration i (from 1) moves the weights by ``step / sqrt(i)`` times the
    mean gradient ``mean((w . x - y) x)``, starting from zero, and stops early
    when the weights move by less than ``tol`` times their norm (at least 1).
    Each iteration is one distributed aggregation; only the few weights and
    sums travel to the driver. Returns the weights after every iteration.
    ``df`` should be persisted by the caller.
    """
    names = list(features)
    w = [0.0] * len(names)
    history: list[LinearWeights] = []
    for i in range(1, iterations + 1):
        current = LinearWeights(tuple(names), tuple(w))
        diff = current.margin() - col(label).cast("double")
        sums = df.agg(F.count(F.lit(1)).alias("n"),
                      *[F.sum(diff * col(f).cast("double")).alias(f"g{j}") for j, f in enumerate(names)]).first()
        n = sums["n"]
        if not n:
            break
        rate = step / (i ** 0.5)
        new_w = [w[j] - rate * (sums[f"g{j}"] / n) for j in range(len(names))]
        moved = sum((a - b) ** 2 for a, b in zip(new_w, w)) ** 0.5
        norm = sum(a * a for a in new_w) ** 0.5
        w = new_w
        history.append(LinearWeights(tuple(names), tuple(w)))
        if i > 1 and moved < tol * max(norm, 1.0):
            break
    return history
