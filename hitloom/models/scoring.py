"""Shared model utilities: the result type, logistic regression fitting and ROC AUC evaluation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_REG_PARAM = 0.01
_SCORE_DECIMALS = 4


class ModelResult(NamedTuple):
    """A model's output and a single row of evaluation ``metrics``."""

    result: DataFrame
    metrics: DataFrame


def fit_logistic_regression(
    training: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression to a boolean ``label_col`` and return it as an expression over ``feature_cols``.

    Iteratively reweighted least squares (IRLS) needs only a few passes over the data. If the training
    data doesn't contain both classes, no model is fitted and every row scores 0.5.
    """
    if training.select(label_col).distinct().count() < 2:
        return F.lit(0.5)
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(training)
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_REG_PARAM, tol=1e-3
    )
    model = regression.fit(
        assembled.select("features", F.col(label_col).cast("double").alias("label"))
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def compute_roc_auc(scored: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return the ``positives`` and ``negatives`` counts and the ROC AUC, which is null if either class is missing.

    Scores are binned in steps of 0.0001 to bound the number of points on the curve.
    """
    bins = scored.groupBy(F.round(score_col, _SCORE_DECIMALS).alias("step")).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("step")) - F.col("negatives") / 2
    )
    return bins.withColumn("wins", F.col("positives") * negatives_below).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.try_divide(
            F.try_divide(F.sum("wins"), F.sum("positives")), F.sum("negatives")
        ).alias("area_under_roc"),
    )
