"""The redemption model: split, fit, scoring and metrics, checked by their properties."""

import math

import pytest
from pyspark.sql import functions as F

from redeemkit.operators import metrics, model
from redeemkit.plans import model as model_jobs
from redeemkit.schemas import MODEL_INPUTS


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    return model_jobs.fit_on_split(spark, sf001, keep_log_columns=True)


def test_split_is_disjoint_complete_and_near_80_percent(spark, sf001):
    split = model_jobs.train_validation_split(spark, sf001)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    total = spark.read.parquet(f"{sf001}/offline_records.parquet").count()
    assert sum(counts.values()) == total
    assert abs(counts["train"] / total - 0.8) < 0.03


def test_fit_iterations_and_validation_quality(spark, fitted):
    assert 1 <= fitted.iterations <= 10
    intercept, weights = model.coefficients_of(fitted.model)
    assert all(math.isfinite(w) for w in [intercept, *weights.values()])
    scored = model.score(fitted.model, fitted.validation)
    m = metrics.validation_metrics(scored, fitted.iterations).first()
    assert m["auc"] >= 0.65
    share = scored.agg(F.avg("label")).first()[0]
    assert m["accuracy"] >= max(share, 1 - share) - 0.01


def test_probability_is_the_sigmoid_of_the_margin(spark, fitted):
    intercept, weights = model.coefficients_of(fitted.model)
    scored = model.score(fitted.model, fitted.validation).limit(200).collect()
    for r in scored:
        m = intercept + sum(weights[c] * float(r[c]) for c in MODEL_INPUTS)
        assert r["rawPrediction"][1] == pytest.approx(m, abs=1e-9)
        assert r["probability"][1] == pytest.approx(1 / (1 + math.exp(-m)), abs=1e-9)
        assert r["prediction"] == (1.0 if m > 0 else 0.0)


def test_score_with_coefficients_matches_the_model(spark, fitted):
    intercept, weights = model.coefficients_of(fitted.model)
    a = model.prediction_table(model.score(fitted.model, fitted.validation.withColumn("Merchant_id", F.lit("m"))))
    b = model.prediction_table(model.score_with_coefficients(fitted.validation.withColumn("Merchant_id", F.lit("m")), intercept, weights))
    got = sorted((r["User_id"], round(r["prob"], 9), r["prediction"]) for r in a.collect())
    want = sorted((r["User_id"], round(r["prob"], 9), r["prediction"]) for r in b.collect())
    assert got == want


def test_one_prediction_per_test_receipt(spark, sf001):
    out = model_jobs.redemption_prediction_run(spark, sf001)
    assert out.count() == spark.read.parquet(f"{sf001}/offline_test.parquet").count()
    assert out.where((F.col("prob") < 0) | (F.col("prob") > 1)).count() == 0


def _pairwise_auc(rows):
    pos = [s for s, l in rows if l == 1]
    neg = [s for s, l in rows if l == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_counts_ties_as_half(spark):
    rows = [(0.1, 0), (0.4, 1), (0.4, 0), (0.35, 1), (0.8, 1), (0.8, 0), (0.2, 0), (0.9, 1), (0.1, 1)]
    df = spark.createDataFrame(rows, "score double, label int").repartition(3)
    got = metrics.auc_report(df, raw="score").first()
    assert (got["positives"], got["negatives"]) == (5, 4)
    assert got["auc"] == pytest.approx(_pairwise_auc(rows), abs=1e-12)


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([(0.1, 1), (0.3, 1)], "score double, label int")
    assert metrics.auc_report(df, raw="score").first()["auc"] is None


def test_accuracy_report(spark):
    df = spark.createDataFrame([(1.0, 1), (0.0, 1), (0.0, 0)], "prediction double, label int")
    r = metrics.accuracy_report(df).first()
    assert (r["rows"], r["correct"]) == (3, 2) and r["accuracy"] == pytest.approx(2 / 3)
    assert metrics.accuracy_report(df.limit(0)).first()["accuracy"] is None


def test_submission_probability_is_never_null(spark):
    from pyspark.ml.functions import array_to_vector

    df = spark.createDataFrame([("u", "c", "d", [0.3, 0.7]), ("v", "c", "d", None), ("w", "c", "d", [1.0])], "User_id string, Coupon_id string, Date_received string, p array<double>")
    df = df.withColumn("probability", F.when(F.col("p").isNotNull(), array_to_vector("p")))
    got = {r["User_id"]: r["Probability"] for r in model.submission_table(df).collect()}
    assert got == {"u": 0.7, "v": 0.0, "w": 0.0}


def test_corrected_model_validation_auc(spark, sf001):
    fitted = model_jobs.fit_on_split(spark, sf001, "corrected")
    assert fitted.train.count() >= 10_000
    m = metrics.validation_metrics(model.score(fitted.model, fitted.validation), fitted.iterations).first()
    assert m["auc"] >= 0.58


def test_corrected_training_rows_hold_real_receipts(spark, sf001):
    fitted = model_jobs.fit_on_split(spark, sf001, "corrected", keep_log_columns=True)
    bad = fitted.train.where(F.col("Coupon_id").isNull() | F.col("Coupon_id").isin("null", "", "fixed") | (F.col("month") == 0))
    assert bad.count() == 0


def test_scored_validation_rows(spark, sf001):
    scored = model_jobs.scored_validation(spark, sf001)
    split = model_jobs.train_validation_split(spark, sf001)
    assert scored.count() == split.where("split = 'validation'").count()
    rows = scored.limit(500).collect()
    for r in rows:
        m = r["raw_prediction"][1]
        assert r["raw_prediction"][0] == -m
        assert r["probability"][1] == pytest.approx(1 / (1 + math.exp(-m)), abs=1e-12)
        assert 0.0 <= r["probability"][1] <= 1.0 and r["prediction"] == (1.0 if r["probability"][1] > 0.5 else 0.0)


def test_coefficient_table_round_trip(spark, fitted):
    table = model.coefficient_table(spark, fitted.model)
    intercept, weights = model.coefficients_from_table(table)
    assert (intercept, weights) == model.coefficients_of(fitted.model)
    assert {r["iterations"] for r in table.collect()} == {fitted.iterations}


def test_split_is_the_same_on_every_computation(spark, sf001):
    from collections import Counter

    first = Counter(map(tuple, model_jobs.train_validation_split(spark, sf001).collect()))
    second = Counter(map(tuple, model_jobs.train_validation_split(spark, sf001).collect()))
    assert first == second
    fitted = model_jobs.fit_on_split(spark, sf001, keep_log_columns=True)
    assert fitted.train.count() == sum(n for row, n in first.items() if row[-1] == "train")
