"""Customers' ways through the shops: coupons behind purchases, spells of visits, how long coupons stay unused.

Rows are first reduced to days.  Windows therefore run over the days of a key, of which a
very active customer has no more than anyone else, and never over its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redeemkit.functions import valid_date
from redeemkit.operators.features import HORIZON_DAYS
from redeemkit.operators.usage import has_coupon, has_use_date


def attribute_purchases(offline: DataFrame) -> DataFrame:
    """Every purchase with the last coupon its customer had received from the shop by that day, used or not.

    A purchase has a real date.  Of several coupons received on the same day, the least Coupon_id counts.
    """
    keys = ["User_id", "Merchant_id"]
    coupon = F.when(has_coupon(), F.col("Coupon_id"))
    rows = offline.select(*keys, "Date", coupon.alias("used_coupon"), valid_date("Date").alias("day"), valid_date("Date_received").alias("got"))
    # Days of purchases are events without a coupon, so that every day asked for has its answer.
    bought = F.struct(F.col("day"), F.lit(None).cast("string").alias("coupon"))
    received = F.struct(F.when(F.col("used_coupon").isNotNull(), F.col("got")).alias("day"), F.col("used_coupon").alias("coupon"))
    events = rows.select(*keys, F.explode(F.array(bought, received)).alias("event")).select(*keys, "event.*")
    daily = events.where("day is not null").groupBy(*keys, "day").agg(F.min("coupon").alias("coupon"))
    by_day = Window.partitionBy(*keys).orderBy("day")
    last = F.last(F.when(F.col("coupon").isNotNull(), F.struct("coupon", F.col("day").alias("got"))), ignorenulls=True)
    known = daily.select(*keys, "day", last.over(by_day).alias("last"))
    found = rows.drop("got").where("day is not null").join(known, [*keys, "day"], "left")
    return found.select(
        *keys,
        "Date",
        "used_coupon",
        F.col("last.coupon").alias("last_coupon"),
        F.date_format("last.got", "yyyyMMdd").alias("last_received"),
        F.date_diff("day", "last.got").alias("days_since"),
    )


def visit_spells(offline: DataFrame, longest_pause: int = HORIZON_DAYS) -> DataFrame:
    """Each customer's runs of visits, to any shops, whose days follow one another by ``longest_pause`` days at most."""
    visits = offline.select("User_id", "Merchant_id", valid_date("Date").alias("day"), has_coupon().alias("coupon")).where("day is not null")
    daily = visits.groupBy("User_id", "Merchant_id", "day").agg(F.count("*").alias("visits"), F.count_if("coupon").alias("coupon_visits"))
    days = daily.groupBy("User_id", "day").agg(F.sum("visits").alias("visits"), F.sum("coupon_visits").alias("coupon_visits"))
    by_day = Window.partitionBy("User_id").orderBy("day")
    pause = F.date_diff("day", F.lag("day").over(by_day))
    begun = days.withColumn("begins", F.when(pause.isNull() | (pause > longest_pause), F.col("day")))
    placed = begun.withColumn("first_day", F.last("begins", ignorenulls=True).over(by_day))
    spells = placed.groupBy("User_id", "first_day").agg(
        F.max("day").alias("last_day"), F.count("*").alias("visit_days"), F.sum("visits").alias("visits"), F.sum("coupon_visits").alias("coupon_visits")
    )
    shops = daily.join(placed.select("User_id", "day", "first_day"), ["User_id", "day"]).select("User_id", "first_day", "Merchant_id").distinct()
    counted = shops.groupBy("User_id", "first_day").agg(F.count("*").alias("shops"))
    return spells.join(counted, ["User_id", "first_day"])


def coupon_survival(offline: DataFrame) -> DataFrame:
    """Per discount and day after receipt: the chance that a coupon is still unused, by the Kaplan-Meier estimate.

    Unused coupons are observed until the log ends, so coupons received late do not count as failures.
    There is a row for every day after which a coupon of the discount was used.
    """
    rows = offline.select("Discount_rate", has_coupon().alias("coupon"), has_use_date().alias("dated"), valid_date("Date_received").alias("got"), valid_date("Date").alias("day"))
    end = rows.agg(F.max(F.greatest("got", "day"))).first()[0]
    days = F.when(~F.col("dated"), F.date_diff(F.lit(end).cast("date"), "got")).otherwise(F.date_diff("day", "got"))
    observed = rows.where("coupon and got is not null").select("Discount_rate", "dated", days.alias("day")).where("day >= 0")
    counts = observed.groupBy("Discount_rate", "day").agg(F.count("*").alias("left"), F.count_if("dated").alias("used"))
    later = Window.partitionBy("Discount_rate").orderBy(F.desc("day"))
    at_risk = counts.withColumn("at_risk", F.sum("left").over(later)).where("used > 0")
    share = F.product((F.col("at_risk") - F.col("used")) / F.col("at_risk"))
    so_far = Window.partitionBy("Discount_rate").orderBy("day")
    return at_risk.select("Discount_rate", "day", "at_risk", "used", share.over(so_far).alias("unused_share"))
