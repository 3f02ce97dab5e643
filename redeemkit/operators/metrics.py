"""Evaluation of scored rows: ROC AUC and accuracy.

The exact AUC uses MLlib's evaluator without binning: it sorts the distinct
scores across the cluster, accumulates per-partition class counts and takes
the trapezoid area, which equals the pairwise definition with ties counted one
half.  Class counts come from one DataFrame aggregation, which also decides
when AUC is undefined (a class is absent).
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

#: Threshold points of the ROC curve in MLlib's default evaluator.
DEFAULT_BINS = 1000

_AUC_SCHEMA = StructType(
    [
        StructField("positives", LongType(), False),
        StructField("negatives", LongType(), False),
        StructField("auc", DoubleType(), True),
    ]
)


def class_counts(scored: DataFrame, label: str = "label") -> tuple[int, int]:
    row = scored.agg(
        F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")
    ).first()
    return int(row["p"]), int(row["n"])


def area_under_roc(scored: DataFrame, label: str = "label", raw: str = "rawPrediction", bins: int = 0) -> float:
    """ROC AUC of ``raw`` (a margin vector or a double) against ``label``; ``bins=0`` is exact."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=raw, labelCol=label, metricName="areaUnderROC", numBins=bins
    )
    return float(evaluator.evaluate(scored.withColumn(label, F.col(label).cast("double"))))


def group_auc(scored: DataFrame, *groups: str, label: str = "label", score: str = "score") -> DataFrame:
    """The exact ROC AUC within each of the ``groups``, ties counted one half; NULL where a label is absent.

    Rows are first counted per distinct score, so a large group costs one row per score.
    """
    counts = scored.groupBy(*groups, score).agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n"))
    lower = Window.partitionBy(*groups).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("n").over(lower), F.lit(0))
    won = counts.select(*groups, "p", "n", (F.col("p") * (below + F.col("n") / 2)).alias("won"))
    return won.groupBy(*groups).agg(F.try_divide(F.sum("won"), F.sum("p").cast("double") * F.sum("n")).alias("auc"))


def mean_group_auc(scored: DataFrame, group: str, label: str = "label", score: str = "score") -> float | None:
    """The plain mean of the ROC AUCs within each ``group`` that has both labels; None without any."""
    return group_auc(scored, group, label=label, score=score).agg(F.avg("auc")).first()[0]


def auc_report(scored: DataFrame, label: str = "label", raw: str = "rawPrediction", bins: int = 0) -> DataFrame:
    """One row: positives, negatives and the AUC (NULL when a class is absent)."""
    positives, negatives = class_counts(scored, label)
    auc = area_under_roc(scored, label, raw, bins) if positives and negatives else None
    spark = scored.sparkSession
    return spark.createDataFrame([(positives, negatives, auc)], _AUC_SCHEMA)


def accuracy_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: rows, correctly predicted rows and their share (NULL for no rows)."""
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(prediction).cast("double") == F.col(label).cast("double")).alias("correct"),
    )
    return agg.withColumn("accuracy", F.try_divide(F.col("correct"), F.col("rows")))


def validation_metrics(scored: DataFrame, iterations: int, label: str = "label") -> DataFrame:
    """One row: validation rows, exact AUC of the probability, accuracy and the model's iteration count.

    Row, class and correct counts come from one aggregation; the AUC from one
    distributed evaluation.
    """
    lab = F.col(label)
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("prediction").cast("double") == lab.cast("double")).alias("correct"),
        F.count_if(lab == 1).alias("p"),
        F.count_if(lab == 0).alias("n"),
    ).first()
    rows = int(agg["rows"])
    accuracy = agg["correct"] / rows if rows else None
    auc = area_under_roc(scored, label, raw="probability") if agg["p"] and agg["n"] else None
    schema = StructType(
        [
            StructField("validation_rows", LongType(), False),
            StructField("auc", DoubleType(), True),
            StructField("accuracy", DoubleType(), True),
            StructField("iterations", IntegerType(), False),
        ]
    )
    return scored.sparkSession.createDataFrame([(rows, auc, accuracy, int(iterations))], schema)


def validation_auc(scored: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    """One row: positives, negatives and the exact ROC AUC of ``score``."""
    return auc_report(scored, label, score, bins=0)


def validation_accuracy(scored: DataFrame, label: str = "label") -> DataFrame:
    """One row: rows, correct predictions and accuracy."""
    return accuracy_report(scored, label)
