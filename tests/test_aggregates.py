"""Edge cases of the usage, month-phase and ratio aggregations, and exact rounding."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from redeemkit.functions import half_up_ratio
from redeemkit.operators import model, usage

# Rows below are made up for each test; malformed values are malformed on purpose.
OFFLINE = "User_id string, Merchant_id string, Coupon_id string, Discount_rate string, Distance string, Date_received string, Date string"
SUMMARY = "Merchant_id string, negative_count bigint, normal_count bigint, positive_count bigint"


def _offline(spark, dates, coupon="c1"):
    return spark.createDataFrame([("u", "m", coupon, None, None, None, d) for d in dates], OFFLINE)


def test_month_phase_boundaries(spark):
    df = _offline(spark, ["20160110", "20160111", "20160120", "20160121"])
    r = usage.coupon_month_phases(df).first()
    assert (r["early_prob"], r["mid_prob"], r["late_prob"]) == (0.25, 0.5, 0.25)
    df = _offline(spark, ["20160110", "20160111", "20160120", "20160121", "201601xx"])
    r = usage.coupon_month_phases(df).first()
    assert (r["early_prob"], r["mid_prob"], r["late_prob"]) == (0.2, 0.4, 0.2)


def test_month_phase_days_without_calendar(spark):
    df = _offline(spark, ["20210200", "20210230", "20211340", "202103 4", "2021-3-x", "2021-03-04"])
    days = sorted((r["day_of_month"] is None, r["day_of_month"]) for r in usage.dated_redemptions(df).collect())
    assert [d for _, d in days] == [0, 4, 30, 40, None]


def test_merchant_with_only_other_rows_is_absent(spark):
    rows = [("u", "a", "0", "fixed", "null", "x", "null"), ("u", "b", "0", "c", "1", "x", "20160101"), ("u", None, "0", "c", "1", "x", "null")]
    df = spark.createDataFrame(rows, "User_id string, Merchant_id string, Action string, Coupon_id string, Discount_rate string, Date_received string, Date string")
    got = {r["Merchant_id"]: tuple(r)[1:] for r in usage.merchant_summary(df).collect()}
    assert got == {"b": (0, 0, 1), None: (1, 0, 0)}


def test_ratio_rounds_half_up_and_drops_zero_totals(spark):
    df = spark.createDataFrame([("m1", 743, 0, 57), ("m2", 0, 0, 0), ("m3", 1, 1, 1)], SUMMARY)
    got = {r["Merchant_id"]: r["positive_ratio"] for r in usage.merchant_ratios(df).collect()}
    assert got == {"m1": 0.0713, "m3": 0.3333}


def test_merchants_sort_as_text_with_null_first(spark):
    df = spark.createDataFrame([(m, 1, 1, 1) for m in ["2", "10", "1", None]], SUMMARY)
    assert [r["Merchant_id"] for r in usage.merchants_by_id(df, 10).collect()] == [None, "1", "10", "2"]


def test_top_merchants_break_ties_by_id(spark):
    ids = [f"m{i:02d}" for i in range(11)]
    df = spark.createDataFrame([(m, 0, 0, 5) for m in reversed(ids)], SUMMARY)
    top = usage.top_merchants(usage.merchant_ratios(df), 10).collect()
    assert [r["Merchant_id"] for r in top] == ids[:10]
    assert [r["rank"] for r in top] == list(range(1, 11))


def test_summary_counts_are_strict_digit_runs(spark):
    texts = ["12", "-1", "+3", " 12", "3.0", "1,204", "n/a", "", None, "１２", "99999999999999999999"]
    df = spark.createDataFrame([("m", t, "0", "0") for t in texts], "Merchant_id string, negative_count string, normal_count string, positive_count string")
    got = [r["negative_count"] for r in usage.summary_counts(df).collect()]
    assert got == [12, -1, 3] + [None] * 8


def test_prediction_summary_of_no_rows(spark):
    df = spark.createDataFrame([], "prediction int")
    r = model.prediction_summary(df).first()
    assert (r["total"], r["predicted_positive"], r["positive_ratio"]) == (0, 0, 0.0)


def test_redemption_total_of_empty_log_is_zero(spark):
    df = spark.createDataFrame([], "User_id string, Merchant_id string, Action string, Coupon_id string, Discount_rate string, Date_received string, Date string")
    assert usage.redemption_total(df).first()["redemptions"] == 0


def _half_up(n: int, d: int) -> float:
    q = Fraction(abs(n), d) * 10000
    whole = int(q + Fraction(1, 2))
    return (1 if n > 0 else -1 if n < 0 else 0) * whole / 10000


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-5000, 5000), st.integers(1, 5000)), min_size=1, max_size=40))
def test_half_up_ratio_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r[0] for r in df.select(half_up_ratio("n", "d")).collect()]
    assert got == [_half_up(n, d) for n, d in pairs]


def test_half_up_ratio_ties(spark):
    df = spark.createDataFrame([(57, 800), (1, 8), (-1, 8), (0, 3), (5, 0)], "n bigint, d bigint")
    assert [r[0] for r in df.select(half_up_ratio("n", "d")).collect()] == [0.0713, 0.125, -0.125, 0.0, None]
