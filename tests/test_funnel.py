"""The shop funnel and the lag distribution on hand-built rows, odd ones included."""

import pytest

from redeemkit.operators import funnel, rates

OFFLINE = "User_id string, Merchant_id string, Coupon_id string, Discount_rate string, Distance string, Date_received string, Date string"

# Made-up offline rows for these tests; odd values are odd on purpose.
ROWS = [
    ("u1", "s1", "c1", "0.9", "2", "20210131", "20210201"),   # used after 1 calendar day
    ("u1", "s1", "c1", "0.9", "NaN", "20210101", "20210120"),  # used after 19 days, NaN distance
    ("u2", "s1", "c2", "0.9", "inf", "20210101", "null"),      # unused, infinite distance
    ("u2", "s1", "null", "null", "null", "null", "20210105"),  # purchase without coupon
    ("u3", "s2", "fixed", "fixed", "1", "20210101", "20210102"),  # a fixed-price deal, no coupon
    ("u3", "s2", "c3", "20:1", " 4", "20210110", "20210108"),  # use before receipt: lag -2
    ("u3", "s2", "c3", "20:1", "far", "20210230", "20210301"),  # not a real receipt date
]


def test_funnel(spark):
    got = {r["Merchant_id"]: r for r in funnel.merchant_redemption_funnel(spark.createDataFrame(ROWS, OFFLINE)).collect()}
    s1, s2 = got["s1"], got["s2"]
    assert (s1["receipts"], s1["used_in_horizon"], s1["coupon_free_purchases"]) == (3, 1, 1)
    assert s1["use_rate"] == pytest.approx(1 / 3) and s1["mean_distance"] == 2.0
    assert (s2["receipts"], s2["used_in_horizon"], s2["coupon_free_purchases"]) == (2, 0, 1)
    assert s2["mean_distance"] == 4.0


def test_lags(spark):
    got = {r["lag_days"]: r["redemptions"] for r in funnel.redemption_lag_days(spark.createDataFrame(ROWS, OFFLINE)).collect()}
    assert got == {1: 1, 19: 1, -2: 1}


def test_user_rates_use_the_model_label(spark):
    got = {r["User_id"]: (r["received"], r["redeemed"]) for r in rates.user_label_rates(spark.createDataFrame(ROWS, OFFLINE)).collect()}
    assert got == {"u1": (2, 0), "u2": (1, 0), "u3": (2, 0)}


def test_weekday_rates_use_calendar_days(spark):
    got = {r["weekday"]: (r["received"], r["redeemed"]) for r in rates.weekday_label_rates(spark.createDataFrame(ROWS, OFFLINE)).collect()}
    assert got == {7: (2, 1), 5: (2, 0), None: (1, 0)}


def test_discount_rates_group_offers_as_stored(spark):
    got = {r["Discount_rate"]: (r["received"], r["redeemed"]) for r in rates.discount_label_rates(spark.createDataFrame(ROWS, OFFLINE)).collect()}
    assert got == {"0.9": (3, 0), "20:1": (2, 0)}
