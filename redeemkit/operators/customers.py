"""What customers did before and after: history at receipt, return visits, and behaviour across channels.

Rows are first counted per customer, shop or coupon and day.  A hot key therefore costs
partial counts on the map side, and its later steps see one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redeemkit.functions import valid_date
from redeemkit.operators.features import redemption_label
from redeemkit.operators.usage import consumption_class, has_coupon

#: Classes of online rows; a user has the first one found among theirs.
ONLINE_CLASSES = ("positive", "negative", "normal", "other")

#: The keys that share a history, by the prefix of their columns.
HISTORIES = {
    "user": ("User_id",),
    "merchant": ("Merchant_id",),
    "coupon": ("Coupon_id",),
    "user_merchant": ("User_id", "Merchant_id"),
}


def customer_returns(offline: DataFrame) -> DataFrame:
    """Per shop, customers won with a coupon and without one, and how many of each came back on a later day.

    A visit has a real date.  A customer is won by coupon when any visit on their first day used one.
    """
    visits = offline.select("Merchant_id", "User_id", valid_date(F.col("Date")).alias("day"), has_coupon().alias("coupon"))
    customers = (
        visits.where("day is not null")
        .groupBy("Merchant_id", "User_id")
        .agg(F.min("day").alias("first"), F.max("day").alias("last"), F.min(F.when(F.col("coupon"), F.col("day"))).alias("first_coupon"))
    )
    won = F.coalesce(F.col("first_coupon") == F.col("first"), F.lit(False))
    back = F.col("last") > F.col("first")
    return customers.groupBy("Merchant_id").agg(
        F.count_if(won).alias("coupon_customers"),
        F.count_if(won & back).alias("coupon_returned"),
        F.count_if(~won).alias("plain_customers"),
        F.count_if(~won & back).alias("plain_returned"),
    )


def redemption_by_online_class(online: DataFrame, offline: DataFrame) -> DataFrame:
    """Offline coupon receipts and their redemption, by what the same users do online ('none' for nothing)."""
    place = F.array_position(F.array(*map(F.lit, ONLINE_CLASSES)), consumption_class())
    seen = online.select("User_id", place.alias("place")).groupBy("User_id").agg(F.min("place").cast("int").alias("place"))
    receipts = (
        offline.where(has_coupon())
        .select("User_id", redemption_label().alias("label"))
        .groupBy("User_id")
        .agg(F.count("*").alias("received"), F.sum("label").alias("redeemed"))
    )
    named = F.coalesce(F.get(F.array(*map(F.lit, ONLINE_CLASSES)), F.col("place") - 1), F.lit("none"))
    per_class = receipts.join(seen, "User_id", "left").groupBy(named.alias("online_class"))
    counted = per_class.agg(F.count("User_id").alias("users"), F.sum("received").alias("received"), F.sum("redeemed").alias("redeemed"))
    return counted.withColumn("rate", F.col("redeemed") / F.col("received"))


def receipt_history(offline: DataFrame, scoring: DataFrame) -> DataFrame:
    """Every coupon receipt with the receipts and uses known before its day, per entry of ``HISTORIES``.

    Test receipts get a history but are not part of any.  Counts are NULL without a real receipt date.
    """
    ids = ["User_id", "Merchant_id", "Coupon_id", "Date_received"]
    train = offline.where(has_coupon()).select(F.lit("train").alias("log"), *ids, valid_date(F.col("Date")).alias("used_on"))
    test = scoring.select(F.lit("test").alias("log"), *ids, F.lit(None).cast("date").alias("used_on"))
    rows = train.union(test).withColumn("day", valid_date(F.col("Date_received")))
    # Days of test receipts are events that count nothing, so that every day asked for has its sums.
    events = F.array(
        F.struct(F.col("day"), (F.col("log") == "train").cast("long").alias("received"), F.lit(0).cast("long").alias("used")),
        F.struct(F.col("used_on").alias("day"), F.lit(0).cast("long").alias("received"), F.lit(1).cast("long").alias("used")),
    )
    found = rows.drop("used_on")
    for name, keys in HISTORIES.items():
        daily = rows.select(*keys, F.explode(events).alias("event")).select(*keys, "event.*").where("day is not null")
        daily = daily.groupBy(*keys, "day").agg(F.sum("received").alias("received"), F.sum("used").alias("used"))
        before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        known = daily.select(*keys, "day", *[F.sum(c).over(before).alias(f"{name}_{c}") for c in ("received", "used")])
        found = found.join(known, [*keys, "day"], "left")
    counts = [f"{name}_{c}" for name in HISTORIES for c in ("received", "used")]
    return found.select("log", *ids, *[F.when(F.col("day").isNotNull(), F.coalesce(c, F.lit(0))).alias(c) for c in counts])
