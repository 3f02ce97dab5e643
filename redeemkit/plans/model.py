"""The redemption model jobs: split, fit, validate, score and export."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit import schemas, session
from redeemkit.functions import valid_date
from redeemkit.operators import calibration, features, metrics, model
from redeemkit.operators.usage import has_coupon
from redeemkit.plans._common import log, offline_log, report, scoring_log
from redeemkit.sources.csv_io import profile_tables, write_csv, write_single_csv

#: Settings compared by ``redemption_model_selection``: regularisation, and elastic-net mixing.
REGULARISATIONS = (0.001, 0.01, 0.1)
MIXINGS = (0.0, 0.5, 1.0)


def split_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offline log with each row's random side, drawn before any other column is added."""
    return model.with_split(offline_log(spark, tables_dir))


def training_rows(split: DataFrame, mode: str = "reference") -> DataFrame:
    """Filled training rows of a split log, model inputs not yet assembled.

    Corrected mode trains only on real coupon receipts: a coupon is present
    and the receipt date is a real calendar date.
    """
    rows = split
    if mode == "corrected":
        rows = rows.where(has_coupon() & valid_date(F.col("Date_received")).isNotNull())
    return features.fill_features(features.build_features(rows, True, mode))


@dataclass
class FittedSplit:
    """A fitted model with the written split it was fitted on."""

    model: LogisticRegressionModel
    train: DataFrame
    validation: DataFrame

    @property
    def iterations(self) -> int:
        return model.model_iterations(self.model)


def fit_on_split(spark: SparkSession, tables_dir: str, mode: str = "reference", keep_log_columns: bool = False) -> FittedSplit:
    """Fits the model on the 'train' side; both sides read one written table, so they stay disjoint.

    Only the model inputs, label and side are written unless ``keep_log_columns``
    asks for the log's own columns too, so the copy stays narrow.
    """
    rows = training_rows(split_log(spark, tables_dir), mode)
    if not keep_log_columns:
        rows = rows.select(*schemas.MODEL_INPUTS, "label", "split")
    written = session.materialize(rows, f"training_rows_{mode}")
    train, validation = model.split_sides(model.assemble_features(written))
    return FittedSplit(model.fit_redemption_model(train), train, validation)


def train_validation_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every offline row with its random side, 'train' (about 80%) or 'validation'."""
    return split_log(spark, tables_dir)


def fit_redemption_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted model's intercept and coefficients with its iteration count."""
    fitted = fit_on_split(spark, tables_dir)
    session.drop_written(fitted.train)
    return model.coefficient_table(spark, fitted.model)


def scored_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validation rows scored by the fitted model."""
    fitted = fit_on_split(spark, tables_dir, keep_log_columns=True)
    scored = model.scored_arrays(model.score(fitted.model, fitted.validation))
    return scored.select(*schemas.OFFLINE_COLUMNS, "label", "raw_prediction", "probability", "prediction")


def model_validation_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation rows, exact ROC AUC, accuracy and iterations of the fitted model."""
    fitted = fit_on_split(spark, tables_dir)
    found = metrics.validation_metrics(model.score(fitted.model, fitted.validation), fitted.iterations)
    one_row = spark.createDataFrame(found.collect(), found.schema)
    session.drop_written(fitted.train)
    return one_row


def redemption_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of receipt: how well a model of the receipts whose outcome was known by then ranks that month's.

    A receipt's outcome is known once its redemption horizon has passed.  There is one fit
    per calendar month that has earlier receipts to learn from; all months are then scored
    and measured in one pass, each receipt by its own month's coefficients.
    """
    rows = offline_log(spark, tables_dir).withColumn("day", valid_date(F.col("Date_received")))
    inputs = ("Coupon_id", "day", *schemas.MODEL_INPUTS, "label")
    written = session.materialize(training_rows(rows, "corrected").select(*inputs), "backtest_rows")
    known = model.assemble_features(written)
    per_day = {r["day"]: r["count"] for r in written.groupBy("day").count().collect()}
    fits = []
    for first in sorted({day.replace(day=1) for day in per_day}):
        learnt_until = first - timedelta(days=features.HORIZON_DAYS)
        n_train = sum(n for day, n in per_day.items() if day < learnt_until)
        if n_train:
            fitted = model.fit_redemption_model(known.where(F.col("day") < F.lit(learnt_until)))
            fits.append((f"{first:%Y-%m}", n_train, float(fitted.intercept), fitted.coefficients.toArray().tolist()))
    found = _backtest_months(written, spark.createDataFrame(fits, "receipt_month string, train_rows long, intercept double, weights array<double>"))
    result = spark.createDataFrame(found.collect(), found.schema)
    session.drop_written(written)
    return result


def _score_by_table(rows: DataFrame, fits: DataFrame, key: str) -> DataFrame:
    """``rows`` once for every row of the small table ``fits`` (intercept, weights) with their ``key``, with a ``score``.

    Scores are rounded, so that rows of equal probability tie whatever the last bit of their sums.
    """
    terms = [F.col(name).cast("double") * F.get("weights", F.lit(k)) for k, name in enumerate(schemas.MODEL_INPUTS)]
    probability = 1 / (1 + F.exp(-(reduce(Column.__add__, terms) + F.col("intercept"))))
    return rows.join(F.broadcast(fits), key).withColumn("score", F.round(probability, 12))


def _backtest_months(rows: DataFrame, fits: DataFrame) -> DataFrame:
    """One row per month of ``fits``: how its coefficients rank and classify that month's ``rows``."""
    scored = _score_by_table(rows.withColumn("receipt_month", F.date_format("day", "yyyy-MM")), fits, "receipt_month")
    scored = scored.select(F.col("receipt_month").alias("month"), "Coupon_id", "label", "score")
    counts = scored.groupBy("month").agg(
        F.count("*").alias("validation_rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.avg(((F.col("score") > 0.5).cast("int") == F.col("label")).cast("int")).alias("accuracy"),
    )
    coupon_auc = metrics.group_auc(scored, "month", "Coupon_id").groupBy("month").agg(F.avg("auc").alias("coupon_auc"))
    joined = fits.withColumnRenamed("receipt_month", "month").join(counts, "month").join(metrics.group_auc(scored, "month"), "month").join(coupon_auc, "month")
    return joined.select("month", "train_rows", "validation_rows", "positives", "auc", "coupon_auc", "accuracy").orderBy("month")


def compare_settings(rows: DataFrame, folds: int = 5, regularisations: Sequence[float] = REGULARISATIONS, mixings: Sequence[float] = MIXINGS) -> DataFrame:
    """(regularisation, mixing, auc, selected): each setting's mean ROC AUC over the ``fold`` s of assembled ``rows``.

    Each fold is ranked by the model fitted on the others; folds that lack a label are left
    out.  Of settings that do equally well the more regularised one is selected, and without any
    figure the model's usual setting.
    """
    settings = [(float(r), float(m)) for r in regularisations for m in mixings]
    fits = []
    for fold in range(folds):
        train = rows.where(F.col("fold") != fold).select("features", "label").persist()
        if not train.isEmpty():
            for r, m in settings:
                fitted = model.fit_redemption_model(train, reg_param=r, elastic_net=m)
                fits.append((fold, r, m, float(fitted.intercept), fitted.coefficients.toArray().tolist()))
        train.unpersist()
    spark = rows.sparkSession
    fitted = spark.createDataFrame(fits, "fold int, regularisation double, mixing double, intercept double, weights array<double>")
    scored = _score_by_table(rows.drop("features"), fitted, "fold")
    per_setting = metrics.group_auc(scored, "fold", "regularisation", "mixing").groupBy("regularisation", "mixing").agg(F.avg("auc").alias("auc"))
    found = {(r["regularisation"], r["mixing"]): r["auc"] for r in per_setting.collect()}
    known = [s for s in settings if found.get(s) is not None]
    best = max(known, key=lambda s: (found[s], *s)) if known else (model.REG_PARAM, model.ELASTIC_NET)
    return spark.createDataFrame([(*s, found.get(s), s == best) for s in settings], "regularisation double, mixing double, auc double, selected boolean")


def redemption_model_selection(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Compares nine settings of the model by cross-validation; scores and exports the test receipts with the best one."""
    out = output_dir or session.output_dir(spark, "redemption_model_selection")
    rows = training_rows(offline_log(spark, tables_dir), "corrected").select(*schemas.MODEL_INPUTS, "label")
    written = session.materialize(rows.withColumn("fold", F.floor(F.rand(model.SPLIT_SEED) * 5).cast("int")), "selection_rows")
    assembled = model.assemble_features(written)
    compared = compare_settings(assembled)
    best = compared.where("selected").first()
    fitted = model.fit_redemption_model(assembled, reg_param=best["regularisation"], elastic_net=best["mixing"])
    write_single_csv(model.prediction_table(model.score(fitted, scoring_rows(spark, tables_dir, "corrected"))), f"{out}/predictions")
    log.info("regularisation %s and mixing %s selected; predictions written to %s", best["regularisation"], best["mixing"], out)
    session.drop_written(written)
    return compared


def calibrated_predictions(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validation rows and test receipts with the fitted probability and one that agrees with observed rates."""
    out = output_dir or session.output_dir(spark, "calibrated_predictions")
    fitted = fit_on_split(spark, tables_dir, "corrected", keep_log_columns=True)
    parts = []
    for name, rows, label in (("validation", fitted.validation, F.col("label")), ("test", scoring_rows(spark, tables_dir, "corrected"), F.lit(None))):
        scored = model.score(fitted.model, rows)
        parts.append(scored.select(F.lit(name).alias("log"), "User_id", "Merchant_id", "Coupon_id", "Date_received", label.cast("int").alias("label"), model.positive_probability().alias("prob")))
    scored = session.materialize(parts[0].union(parts[1]), "scored_rows")
    session.drop_written(fitted.train)
    found = calibration.calibrate(scored, calibration.fit_calibration(scored.where("log = 'validation'")))
    write_single_csv(found.where("log = 'test'").drop("log", "label"), f"{out}/calibrated_predictions")
    log.info("calibrated predictions written to %s", out)
    return found


def scoring_rows(spark: SparkSession, tables_dir: str, mode: str = "reference") -> DataFrame:
    """Filled, assembled test receipts."""
    return model.assemble_features(features.fill_features(features.build_features(scoring_log(spark, tables_dir), False, mode)))


def export_predictions(scored: DataFrame, out: str, single_file: bool = True) -> DataFrame:
    """Writes the predictions and the submission as headed CSV; returns the predictions.

    Each export is one file by default; with ``single_file=False`` each is a
    folder of parts written in parallel, for outputs too large for one writer.
    The predictions are persisted once so that both exports and the summary
    read them without scoring again.
    """
    predictions = model.prediction_table(scored).persist()
    write = write_single_csv if single_file else (lambda df, path: write_csv(df, path, header=True))
    write(predictions, f"{out}/predictions")
    submission = predictions.select(
        "User_id", "Coupon_id", "Date_received", F.coalesce(F.col("prob"), F.lit(0.0)).alias("Probability")
    )
    write(submission, f"{out}/submission")
    log.info("predictions and submission written to %s", out)
    return predictions


def predict_redemptions(
    spark: SparkSession, tables_dir: str, mode: str = "reference", output_dir: str | None = None, single_file: bool = True
) -> DataFrame:
    """The whole model job; returns one prediction row per test receipt.

    The returned predictions stay cached (both exports and the summary read
    them); call ``unpersist()`` on them when done.
    """
    out = output_dir or session.output_dir(spark, f"redemption_prediction_{mode}")
    if mode == "reference":
        report("model inputs", profile_inputs_of(spark, tables_dir), 2)
    fitted = fit_on_split(spark, tables_dir, mode)
    report("validation", metrics.validation_metrics(model.score(fitted.model, fitted.validation), fitted.iterations), 1)
    scored = model.score(fitted.model, scoring_rows(spark, tables_dir, mode))
    predictions = export_predictions(scored, out, single_file)
    report("prediction summary", model.prediction_summary(predictions), 1)
    session.drop_written(fitted.train)
    return predictions


def profile_inputs_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_tables(offline_records=offline_log(spark, tables_dir), offline_test=scoring_log(spark, tables_dir))


def redemption_prediction_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The model job with the established features: fit, validate, score and export."""
    return predict_redemptions(spark, tables_dir, "reference", output_dir)


def redemption_prediction_run_corrected(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The model job with corrected features, trained only on real coupon receipts."""
    return predict_redemptions(spark, tables_dir, "corrected", output_dir)
