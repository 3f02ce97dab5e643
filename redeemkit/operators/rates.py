"""Redemption rates of the offline log under the model's label, by coupon, type and distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemkit.operators.features import coupon_type, distance_num, receipt_weekday, redemption_label
from redeemkit.operators.usage import has_coupon


def label_rates(rows: DataFrame, key: Column, key_name: str, count_name: str = "rows", mode: str = "reference") -> DataFrame:
    """Per ``key`` value (NULL one group): its rows, those labelled 1 and their unrounded share."""
    label = redemption_label(mode=mode)
    grouped = rows.select(key.alias(key_name), label.alias("label")).groupBy(key_name).agg(
        F.count(F.lit(1)).alias(count_name), F.sum("label").cast("bigint").alias("redeemed")
    )
    return grouped.withColumn("rate", F.try_divide(F.col("redeemed"), F.col(count_name)).cast("double"))


def coupon_label_rates(offline: DataFrame) -> DataFrame:
    """Per coupon: receipts, receipts redeemed within 15 days and their share."""
    return label_rates(offline.where(has_coupon()), F.col("Coupon_id"), "Coupon_id", "received")


def coupon_type_label_rates(offline: DataFrame) -> DataFrame:
    """Per coupon type (0 none, 1 rate, 2 threshold, NULL odd): rows, redeemed and share."""
    return label_rates(offline, coupon_type(), "coupon_type")


def distance_label_rates(offline: DataFrame) -> DataFrame:
    """Per distance among rows with a coupon (NaN one group): rows, redeemed and share."""
    return label_rates(offline.where(has_coupon()), distance_num(), "distance_num")


def user_label_rates(offline: DataFrame) -> DataFrame:
    """Per user: coupon receipts, those redeemed within 15 days (model label) and the share.

    A single bulk user may hold a large share of the receipts; the
    aggregation's map-side partial counts keep that user off one reducer.
    """
    return label_rates(offline.where(has_coupon()), F.col("User_id"), "User_id", "received")


def discount_label_rates(offline: DataFrame) -> DataFrame:
    """Per discount offer as stored (e.g. '150:20', '0.9'), over rows with a coupon: receipts, redeemed, share."""
    return label_rates(offline.where(has_coupon()), F.col("Discount_rate"), "Discount_rate", "received")


def weekday_label_rates(offline: DataFrame) -> DataFrame:
    """Per ISO weekday of receipt (NULL for no real date), over rows with a coupon: receipts,
    uses within 15 calendar days, and the share."""
    return label_rates(
        offline.where(has_coupon()), receipt_weekday(mode="corrected"), "weekday", "received", mode="corrected"
    )
