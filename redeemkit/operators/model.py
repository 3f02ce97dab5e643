"""The redemption model: a logistic regression on the six filled inputs.

Fitting is MLlib's distributed L-BFGS/OWL-QN: every iteration is one
tree-aggregated pass over the cached training rows, and only the coefficient
vector lives on the driver.  Scoring is a row-wise projection.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from redeemkit.schemas import MODEL_INPUTS

#: Fitting settings: at most 10 iterations, regularisation 0.01, elastic-net mixing 0.5.
MAX_ITER = 10
REG_PARAM = 0.01
ELASTIC_NET = 0.5

#: Default seed and training share of the random split.
SPLIT_SEED = 42
TRAIN_FRACTION = 0.8


def assemble_features(df: DataFrame, inputs: Sequence[str] = MODEL_INPUTS, output: str = "features") -> DataFrame:
    """The filled inputs packed, in order, into one vector column; no encoding or scaling."""
    return VectorAssembler(inputCols=list(inputs), outputCol=output, handleInvalid="error").transform(df)


def features_as_array(df: DataFrame, column: str = "features") -> DataFrame:
    """A vector column turned into ARRAY<DOUBLE>."""
    return df.withColumn(column, vector_to_array(F.col(column)))


def with_split(df: DataFrame, fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED, column: str = "split") -> DataFrame:
    """Each row drawn at random to 'train' with probability ``fraction``, else 'validation'.

    The draw depends on the seed and on the row's partition and position, not
    on its values, so repeated rows may land on different sides.  It is stable
    when the input is recomputed from the same files; jobs that reuse the split
    write it out once.
    """
    return df.withColumn(column, F.when(F.rand(seed) < fraction, "train").otherwise("validation"))


def keyed_split(df: DataFrame, key: str, fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED, column: str = "split") -> DataFrame:
    """Each row's side drawn from its non-negative integer ``key`` instead of its position.

    Two steps of the Lehmer generator (multiplier 48271, modulus 2^31 - 1)
    seeded by ``seed`` give a number 0 to 99 per key; below ``fraction`` * 100
    is 'train'.  The same key lands on the same side for any data layout.
    """
    modulus, mult = 2147483647, 48271
    k = F.col(key).cast("bigint")
    draw = F.pmod(F.pmod(k * mult + seed, F.lit(modulus)) * mult, F.lit(modulus)) % 100
    return df.withColumn(column, F.when(draw < int(round(fraction * 100)), "train").otherwise("validation"))


def split_train_validation(
    df: DataFrame, fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED, key: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """The 'train' and 'validation' sides: at random, or by ``key`` when given (layout-independent)."""
    labelled = keyed_split(df, key, fraction, seed) if key else with_split(df, fraction, seed)
    train, validation = split_sides(labelled)
    return train.drop("split"), validation.drop("split")


def split_sides(df: DataFrame, column: str = "split") -> tuple[DataFrame, DataFrame]:
    """The 'train' and 'validation' rows of a split table."""
    return df.where(F.col(column) == "train"), df.where(F.col(column) == "validation")


def fit_redemption_model(
    train: DataFrame,
    max_iter: int = MAX_ITER,
    reg_param: float = REG_PARAM,
    elastic_net: float = ELASTIC_NET,
    features: str = "features",
    label: str = "label",
) -> LogisticRegressionModel:
    """Binary logistic regression with intercept and internal standardisation, no class weights."""
    lr = LogisticRegression(
        featuresCol=features,
        labelCol=label,
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        family="binomial",
        standardization=True,
        fitIntercept=True,
    )
    return lr.fit(train.withColumn(label, F.col(label).cast("double")))


def model_iterations(model: LogisticRegressionModel) -> int:
    return int(model.summary.totalIterations)


def coefficient_table(spark: SparkSession, model: LogisticRegressionModel, inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Seven rows: the intercept and each input's coefficient, on the original scale, with the iteration count."""
    iterations = model_iterations(model)
    rows = [("intercept", float(model.intercept), iterations)]
    rows += [(name, float(w), iterations) for name, w in zip(inputs, model.coefficients.toArray())]
    schema = StructType(
        [
            StructField("term", StringType(), False),
            StructField("coefficient", DoubleType(), False),
            StructField("iterations", IntegerType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def coefficients_of(model: LogisticRegressionModel, inputs: Sequence[str] = MODEL_INPUTS) -> tuple[float, dict[str, float]]:
    """The fitted intercept and coefficients by input name."""
    return float(model.intercept), dict(zip(inputs, map(float, model.coefficients.toArray())))


def coefficients_from_table(table: DataFrame, inputs: Sequence[str] = MODEL_INPUTS) -> tuple[float, dict[str, float]]:
    """The intercept and weights stored in a coefficient table (``term``, ``coefficient``), e.g. for scoring streams.

    The table has one row per term, so reading it is bounded by the number of inputs.
    """
    terms = {r["term"]: float(r["coefficient"]) for r in table.select("term", "coefficient").collect()}
    missing = [t for t in ("intercept", *inputs) if t not in terms]
    if missing:
        raise ValueError(f"coefficient table lacks {missing}")
    return terms["intercept"], {name: terms[name] for name in inputs}


def margin(intercept: float, weights: Mapping[str, float]) -> Column:
    """intercept + sum of weight * input, as a native expression."""
    m = F.lit(float(intercept))
    for name, w in weights.items():
        m = m + F.col(name).cast("double") * F.lit(float(w))
    return m


def score_with_coefficients(df: DataFrame, intercept: float, weights: Mapping[str, float], threshold: float = 0.5) -> DataFrame:
    """Rows scored by a linear model given as coefficients, in MLlib's output shape.

    Adds ``rawPrediction`` [-m, m] and ``probability`` [1 - p, p] as vectors and
    ``prediction`` 1.0 when p > ``threshold``.  Scoring from the exported
    coefficient table needs no model object, so it also serves streams.
    """
    m = margin(intercept, weights)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-m))
    cut = math.log(threshold / (1.0 - threshold))
    return (
        df.withColumn("_m", m)
        .withColumn("rawPrediction", array_to_vector(F.array(-F.col("_m"), F.col("_m"))))
        .withColumn("probability", array_to_vector(F.array(F.lit(1.0) - p, p)))
        .withColumn("prediction", F.when(F.col("_m") > cut, 1.0).otherwise(0.0))
        .drop("_m")
    )


def score(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """``rawPrediction``, ``probability`` and ``prediction`` added by the fitted model."""
    return model.transform(df)


def positive_probability(column: str = "probability") -> Column:
    """The positive-class probability of a probability vector, NULL when absent or too short."""
    vector = F.col(column)
    return F.when(vector.isNotNull(), F.get(vector_to_array(vector), 1))


def scored_arrays(scored: DataFrame) -> DataFrame:
    """Scored rows with ``raw_prediction`` and ``probability`` as ARRAY<DOUBLE>."""
    return scored.withColumn("raw_prediction", vector_to_array(F.col("rawPrediction"))).withColumn(
        "probability", vector_to_array(F.col("probability"))
    ).drop("rawPrediction")


def prediction_table(scored: DataFrame) -> DataFrame:
    """The saved predictions: IDs, receipt date, positive probability and integer class."""
    return scored.select(
        "User_id",
        "Merchant_id",
        "Coupon_id",
        "Date_received",
        positive_probability().alias("prob"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def submission_table(scored: DataFrame) -> DataFrame:
    """Submission rows: user, coupon, receipt date and probability of use, 0.0 when unscored."""
    return scored.select(
        "User_id",
        "Coupon_id",
        "Date_received",
        F.coalesce(positive_probability(), F.lit(0.0)).alias("Probability"),
    )


def prediction_summary(predictions: DataFrame) -> DataFrame:
    """One row: scored rows, predicted positives and their share (0.0 for no rows), in one pass."""
    agg = predictions.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("prediction") == 1).alias("predicted_positive"),
    )
    return agg.withColumn(
        "positive_ratio", F.coalesce(F.try_divide(F.col("predicted_positive"), F.col("total")), F.lit(0.0))
    )
