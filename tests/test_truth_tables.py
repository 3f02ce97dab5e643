"""Truth tables of the missing-value rules and of every feature, in both modes."""

import math

import pytest
from pyspark.sql import functions as F

from redeemkit.operators import features as feat
from redeemkit.operators import usage

NULL = None


def _values(spark, column, values, expr):
    df = spark.createDataFrame([(v,) for v in values], f"{column} string")
    return [r[0] for r in df.select(expr).collect()]


def _pairs(spark, rows, expr):
    df = spark.createDataFrame(rows, "a string, b string")
    return [r[0] for r in df.select(expr).collect()]


# Made-up values for this test; the malformed ones are malformed on purpose.
ROW_CLASSES = [
    # Coupon_id, Date, class, kept as a redemption, kept by the month phases
    ("c1", "20160105", "positive", 1, 1),
    ("c1", "null", "negative", 0, 0),
    ("c1", "", "negative", 0, 0),
    ("c1", NULL, "negative", 0, 0),
    ("c1", "2016", "positive", 1, 0),
    ("null", "20160105", "normal", 0, 0),
    (NULL, "20160105", "normal", 0, 0),
    ("", "20160105", "normal", 0, 1),
    ("fixed", "20160105", "normal", 0, 1),
    ("fixed", "null", "other", 0, 0),
    ("NULL", "20160105", "positive", 1, 1),
    (" null", "20160105", "positive", 1, 1),
]


def test_row_classes(spark):
    rows = [(c, d, "m") for c, d, *_ in ROW_CLASSES]
    df = spark.createDataFrame(rows, "Coupon_id string, Date string, Merchant_id string")
    classes = [r["class"] for r in usage.classify_consumption(df).collect()]
    assert classes == [c for *_, c, _, _ in ROW_CLASSES]
    redeemed = {(r["Coupon_id"], r["Date"]) for r in usage.redemptions(df).collect()}
    assert redeemed == {(c, d) for c, d, _, k, _ in ROW_CLASSES if k}
    phases = {(r["Coupon_id"],) for r in usage.dated_redemptions(df.withColumn("Date", F.col("Date"))).collect()}
    assert phases == {(c,) for c, d, _, _, k in ROW_CLASSES if k}


def test_normalized_online_is_idempotent(spark):
    rows = [(c, d, "x", "null", "r", "y", "z") for c, d, *_ in ROW_CLASSES]
    df = spark.createDataFrame(rows, "Coupon_id string, Date string, Merchant_id string, Discount_rate string, Action string, User_id string, Date_received string")
    once = usage.normalized_online(df)
    twice = usage.normalized_online(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    got = [(r["Coupon_id"], r["Date"], r["Discount_rate"]) for r in once.collect()]
    assert ("NULL", "20160105", "null") in got and (None, "20160105", "null") in got
    assert (" null", "20160105", "null") in got


DISCOUNTS = [
    # text, reference, coupon type, corrected, corrected coupon type
    (NULL, NULL, 0, NULL, 0),
    ("null", NULL, 0, NULL, 0),
    ("", NULL, 1, NULL, 1),
    ("fixed", NULL, 1, NULL, 1),
    ("0.75", 0.75, 1, 0.25, 1),
    ("0.9 ", 0.9, 1, 0.1, 1),
    ("20:1", 1.0, 1, 0.05, 2),
    ("200:20", 20.0, 1, 0.1, 2),
    ("150:20", 20.0, 1, 20 / 150, 2),
    ("x:5", 5.0, 1, NULL, 2),
    ("5:", NULL, 1, NULL, 2),
    ("100:10:00", 0.1, 2, 0.1, 2),
    ("100:10:zz", 0.1, 2, 0.1, 2),
    ("0:5:00", NULL, 2, NULL, 2),
    ("1:2:3:4", NULL, NULL, NULL, NULL),
    ("150：20", NULL, 1, NULL, 1),
    ("1.5", 1.5, 1, NULL, 1),
    ("-0.1", -0.1, 1, NULL, 1),
    ("nan:5:00", NULL, 2, NULL, 2),
    (":", NULL, 1, NULL, 2),
]


@pytest.mark.parametrize("mode,col,typecol", [("reference", 1, 2), ("corrected", 3, 4)])
def test_discounts(spark, mode, col, typecol):
    texts = [d[0] for d in DISCOUNTS]
    nums = _values(spark, "Discount_rate", texts, feat.discount_rate_num(mode=mode))
    types = _values(spark, "Discount_rate", texts, feat.coupon_type(mode=mode))
    for row, n, t in zip(DISCOUNTS, nums, types):
        want = row[col]
        assert (n is None) == (want is None), row
        if want is not None:
            assert n == pytest.approx(want), row
        assert t == row[typecol], row


DISTANCES = [
    ("0", 0.0), ("2.5", 2.5), ("-1", -1.0), ("10.5", 10.5), ("1e1", 10.0), (" 3", 3.0), ("2.0", 2.0),
    ("far", 11.0), ("null", 11.0), ("", 11.0), (NULL, 11.0), ("1d", 11.0), ("1_0", 11.0),
]


def test_distances(spark):
    got = _values(spark, "Distance", [d for d, _ in DISTANCES] + ["NaN"], feat.distance_num())
    assert got[:-1] == [w for _, w in DISTANCES]
    assert math.isnan(got[-1])


LABELS = [
    # received, used, reference, corrected
    ("20160101", "20160101", 1, 1),
    ("20160101", "20160116", 1, 1),
    ("20160101", "20160117", 0, 0),
    ("20160110", "20160109", 0, 0),
    ("20160131", "20160201", 0, 1),
    ("20161231", "20170101", 0, 1),
    ("20201231", "20210101", 0, 1),
    ("20160220", "20160230", 1, 0),
    ("null", "20160101", 0, 0),
    ("20160101", NULL, 0, 0),
    ("20160101", "", 0, 0),
    ("2021-03-04", "2021-03-05", 0, 0),
    (" 20160101", "20160102 ", 1, 0),
]


@pytest.mark.parametrize("mode,col", [("reference", 2), ("corrected", 3)])
def test_labels(spark, mode, col):
    got = _pairs(spark, [(r, u) for r, u, *_ in LABELS], feat.redemption_label("a", "b", mode))
    assert got == [row[col] for row in LABELS]


DATES = [
    # received, month, weekday, weekend, year end, corrected month, weekday, weekend, year end
    ("20160102", 1, 3, 0, 0, 1, 6, 1, 0),
    ("20160105", 1, 6, 1, 0, 1, 2, 0, 0),
    ("20160107", 1, 1, 0, 0, 1, 4, 0, 0),
    ("20161113", 11, 7, 1, 1, 11, 7, 1, 1),
    ("20161340", 13, 6, 1, 0, NULL, NULL, 0, 0),
    ("20210230", 2, 3, 0, 0, NULL, NULL, 0, 0),
    ("20211131", 11, 4, 0, 1, NULL, NULL, 0, 0),
    ("20210103", 1, 4, 0, 0, 1, 7, 1, 0),
    ("20210104", 1, 5, 0, 0, 1, 1, 0, 0),
    ("abcdefgh", NULL, NULL, 0, 0, NULL, NULL, 0, 0),
    ("2O210115", NULL, NULL, 0, 0, NULL, NULL, 0, 0),
    ("2016", NULL, NULL, 0, 0, NULL, NULL, 0, 0),
    (" 20210304", NULL, NULL, 0, 0, NULL, NULL, 0, 0),
    ("2021-03-04", NULL, NULL, 0, 0, NULL, NULL, 0, 0),
    (NULL, NULL, NULL, 0, 0, NULL, NULL, 0, 0),
]


@pytest.mark.parametrize("mode,offset", [("reference", 1), ("corrected", 5)])
def test_date_features(spark, mode, offset):
    texts = [d[0] for d in DATES]
    exprs = [feat.receipt_month(mode=mode), feat.receipt_weekday(mode=mode), feat.weekend_flag(mode=mode), feat.year_end_flag(mode=mode)]
    for k, e in enumerate(exprs):
        got = _values(spark, "Date_received", texts, e)
        assert got == [d[offset + k] for d in DATES], (mode, k)


def test_build_features_keeps_rows_and_order(spark):
    rows = [("u", "m", "c", "150:20", "1", "20210105", "20210110")] * 3 + [("u", "m", None, None, None, None, None)]
    df = spark.createDataFrame(rows, "User_id string, Merchant_id string, Coupon_id string, Discount_rate string, Distance string, Date_received string, Date string")
    out = feat.build_features(df)
    assert out.count() == 4
    assert out.columns[7:] == ["discount_rate_num", "distance_num", "label", "month", "weekday", "is_weekend", "is_end_of_year", "coupon_type"]
    filled = feat.fill_features(out).collect()
    assert all(r[c] is not None for r in filled for c in ("discount_rate_num", "month", "weekday"))
    assert filled[-1]["coupon_type"] == 0 and filled[-1]["distance_num"] == 11.0


def test_fill_replaces_nan(spark):
    df = spark.createDataFrame([(float("nan"), None, 1, 2, 3, 4, None)], "discount_rate_num double, distance_num double, month int, weekday int, is_weekend int, is_end_of_year int, coupon_type int")
    r = feat.fill_features(df).first()
    assert r["discount_rate_num"] == 0.0 and r["distance_num"] == 0.0 and r["coupon_type"] is None


OFFLINE_SCHEMA = "User_id string, Merchant_id string, Coupon_id string, Discount_rate string, Distance string, Date_received string, Date string"


@pytest.mark.parametrize("mode", ["reference", "corrected"])
def test_build_features_agrees_with_each_feature(spark, mode):
    rows = [("u", "m", "c", d[0], dist, dt[0], lab[1]) for d, (dist, _), dt, lab in zip(DISCOUNTS, DISTANCES * 2, DATES + DATES, LABELS * 2)]
    df = spark.createDataFrame(rows, OFFLINE_SCHEMA)
    built = feat.build_features(df, True, mode).collect()
    single = df.select(
        feat.discount_rate_num(mode=mode).alias("discount_rate_num"),
        feat.distance_num().alias("distance_num"),
        feat.redemption_label(mode=mode).alias("label"),
        feat.receipt_month(mode=mode).alias("month"),
        feat.receipt_weekday(mode=mode).alias("weekday"),
        feat.weekend_flag(mode=mode).alias("is_weekend"),
        feat.year_end_flag(mode=mode).alias("is_end_of_year"),
        feat.coupon_type(mode=mode).alias("coupon_type"),
    ).collect()
    for b, s in zip(built, single):
        for c in s.asDict():
            x, y = b[c], s[c]
            assert (x is None and y is None) or x == y or (isinstance(x, float) and math.isnan(x) and math.isnan(y)), (c, b, s)


def test_keyed_split_is_layout_independent(spark):
    from redeemkit.operators import model

    df = spark.range(2000).withColumnRenamed("id", "row_id")
    a = {r["row_id"]: r["split"] for r in model.keyed_split(df, "row_id").collect()}
    b = {r["row_id"]: r["split"] for r in model.keyed_split(df.repartition(7), "row_id").collect()}
    assert a == b
    assert abs(sum(v == "train" for v in a.values()) / 2000 - 0.8) < 0.03
    k = 1234
    draw = ((k * 48271 + 42) % 2147483647 * 48271 % 2147483647) % 100
    assert a[k] == ("train" if draw < 80 else "validation")
