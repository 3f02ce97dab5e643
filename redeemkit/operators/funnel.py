"""Shop funnels and redemption lags of the offline log.

The funnel compares shops beyond their positive share: how many coupons they
hand out, how many are used within the label horizon (calendar days), how much
coupon-free trade they see and how far their coupon holders live.  The lag
distribution shows how long receipts take to be used, which is what the
15-day horizon of the label cuts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemkit.functions import loose_double, valid_date
from redeemkit.operators.features import HORIZON_DAYS
from redeemkit.operators.usage import has_coupon, has_use_date


def calendar_lag() -> F.Column:
    """Calendar days from receipt to use, NULL unless both are real yyyyMMdd dates."""
    return F.datediff(valid_date(F.col("Date")), valid_date(F.col("Date_received")))


def merchant_redemption_funnel(offline: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per shop: coupon receipts, those used 0 to ``horizon`` calendar days later, their share,
    coupon-free purchases, and the mean readable, finite distance of the receipts.

    One aggregation with map-side partial sums, so a shop holding a large
    share of the log is no hot spot.
    """
    coupon, used = has_coupon(), has_use_date()
    distance = loose_double(F.col("Distance"))
    known = coupon & distance.isNotNull() & ~F.isnan(distance) & ~F.abs(distance).eqNullSafe(F.lit(float("inf")))
    agg = offline.groupBy("Merchant_id").agg(
        F.count_if(coupon).alias("receipts"),
        F.count_if(coupon & calendar_lag().between(0, horizon)).alias("used_in_horizon"),
        F.count_if(~coupon & used).alias("coupon_free_purchases"),
        F.avg(F.when(known, distance)).alias("mean_distance"),
    )
    return agg.select(
        "Merchant_id",
        "receipts",
        "used_in_horizon",
        F.try_divide(F.col("used_in_horizon"), F.col("receipts")).cast("double").alias("use_rate"),
        "coupon_free_purchases",
        "mean_distance",
    )


def redemption_lag_days(offline: DataFrame) -> DataFrame:
    """Rows with a coupon and two real dates, per calendar-day lag from receipt to use (negative lags kept)."""
    lag = calendar_lag()
    return (
        offline.where(has_coupon())
        .select(lag.alias("lag_days"))
        .where(F.col("lag_days").isNotNull())
        .groupBy("lag_days")
        .agg(F.count(F.lit(1)).alias("redemptions"))
    )
