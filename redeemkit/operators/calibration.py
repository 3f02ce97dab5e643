"""Probabilities that agree with observed rates: isotonic regression of the label on the score.

Rows are first counted per distinct score, so the fit sees one weighted point per score.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_calibration(scored: DataFrame, score: str = "prob", label: str = "label") -> IsotonicRegressionModel | None:
    """The rate of ``label`` as a function of ``score`` that never falls and fits best by squares; None without rows."""
    rates = scored.groupBy(score).agg(F.avg(F.col(label).cast("double")).alias("rate"), F.count("*").cast("double").alias("weight"))
    if rates.isEmpty():
        return None
    return IsotonicRegression(featuresCol=score, labelCol="rate", weightCol="weight", predictionCol="calibrated").fit(rates)


def calibrate(scored: DataFrame, calibration: IsotonicRegressionModel | None) -> DataFrame:
    """``scored`` with ``calibrated``; between two known scores it lies on the line between their rates."""
    if calibration is None:
        return scored.withColumn("calibrated", F.lit(None).cast("double"))
    return calibration.transform(scored)
