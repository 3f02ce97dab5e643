"""What a coupon brings afterwards: customers won with one against similar customers of the same shop won without."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redeemkit.functions import valid_date
from redeemkit.operators.features import with_distance
from redeemkit.operators.ranking import rank_within
from redeemkit.operators.usage import has_coupon
from redeemkit.session import drop_written, materialize

#: What is known of a customer on their first day at a shop; the score is fitted on these.
INPUTS = ("first_day", "visit_days", "coupons", "distance")

#: Scores of matched customers differ by this much at most.
CALIPER = 0.01

#: Distance of a visit that names none.
UNKNOWN_DISTANCE = 11.0


def shop_customers(offline: DataFrame) -> DataFrame:
    """Every customer of every shop: whether a coupon won them, the ``INPUTS``, and on how many later days they returned.

    ``first_day`` counts days since 1970.  ``visit_days`` and ``coupons`` are the days with visits to
    other shops and the coupons received from other shops before it; ``distance`` is the least of that day.
    """
    keys = ["User_id", "Merchant_id"]
    far = F.nanvl(F.col("distance_num").cast("double"), F.lit(UNKNOWN_DISTANCE))
    rows = with_distance(offline).select(*keys, has_coupon().alias("coupon"), far.alias("distance"), valid_date("Date").alias("day"), valid_date("Date_received").alias("got"))
    visit = F.struct("day", F.lit(True).alias("visited"), "coupon", "distance", F.lit(0).alias("received"))
    receipt = F.struct(F.when(F.col("coupon"), F.col("got")).alias("day"), F.lit(False).alias("visited"), F.lit(False).alias("coupon"), F.lit(None).cast("double").alias("distance"), F.lit(1).alias("received"))
    events = rows.select(*keys, F.explode(F.array(visit, receipt)).alias("event")).select(*keys, "event.*").where("day is not null")
    daily = events.groupBy(*keys, "day").agg(
        F.bool_or("visited").alias("visited"), F.bool_or("coupon").alias("coupon"), F.min("distance").alias("distance"), F.sum("received").alias("received")
    )
    first = F.min(F.when(F.col("visited"), F.col("day"))).over(Window.partitionBy(*keys))
    on_first, before_first = F.col("day") == F.col("first"), F.col("day") < F.col("first")
    customers = (
        daily.withColumn("first", first)
        .where("first is not null")
        .groupBy(*keys, "first")
        .agg(
            F.bool_or(on_first & F.col("coupon")).alias("coupon"),
            F.min(F.when(on_first, F.col("distance"))).alias("distance"),
            F.sum(F.when(before_first, F.col("received")).otherwise(0)).alias("own_coupons"),
            F.count_if(F.col("visited") & (F.col("day") > F.col("first"))).alias("returns"),
        )
    )
    days = daily.groupBy("User_id", "day").agg(F.bool_or("visited").alias("visited"), F.sum("received").alias("received"))
    before = Window.partitionBy("User_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select("User_id", F.col("day").alias("first"), F.count_if("visited").over(before).alias("visit_days"), F.coalesce(F.sum("received").over(before), F.lit(0)).alias("all_coupons"))
    coupons = F.col("all_coupons") - F.col("own_coupons")
    return customers.join(known, ["User_id", "first"]).select(*keys, "coupon", F.unix_date("first").alias("first_day"), "visit_days", coupons.alias("coupons"), "distance", "returns")


def with_coupon_score(customers: DataFrame) -> DataFrame:
    """``customers`` with ``score``, the probability that a coupon won them, by a logistic regression on the inputs."""
    if customers.isEmpty():
        return customers.withColumn("score", F.lit(None).cast("double"))
    packed = VectorAssembler(inputCols=list(INPUTS), outputCol="inputs").transform(customers).withColumn("won", F.col("coupon").cast("double"))
    fitted = LogisticRegression(featuresCol="inputs", labelCol="won", family="binomial", regParam=0.0, maxIter=200, tol=1e-10).fit(packed)
    return fitted.transform(packed).select(*customers.columns, vector_to_array("probability")[1].alias("score"))


def match_customers(customers: DataFrame, caliper: float = CALIPER) -> DataFrame:
    """(won, plain): coupon customers beside plain ones of the same shop with a score within ``caliper``, one to one.

    Both are structs of the columns of ``customers``; those left without a partner stand beside NULL,
    and no two of them could still be matched.  Scores are cut into cells as wide as the caliper.
    Customers of one cell meet in random order, so those left over are like the matched ones,
    and all of one kind.  Then neighbouring cells meet, from their common border outwards:
    once the k-th of both sides are too far apart, so are all that follow.
    """
    cell = F.floor(F.col("score") / caliper)
    by_chance = F.xxhash64("User_id", "Merchant_id")
    steps = [(cell, by_chance)]
    for shift in (0, 1):
        upper = F.pmod(cell + shift, F.lit(2)) == 1
        steps.append((F.floor((cell + shift) / 2), F.when(upper, F.col("score")).otherwise(-F.col("score"))))
    left, pairs = customers, None
    for group, order in steps:
        met = _meet(left, group, order, caliper)
        matched = F.col("won").isNotNull() & F.col("plain").isNotNull()
        pairs = met.where(matched) if pairs is None else pairs.union(met.where(matched))
        left = met.where(~matched).select(F.coalesce("won", "plain").alias("customer")).select("customer.*")
    return pairs.union(met.where(~matched))


def _meet(customers: DataFrame, group: Column, order: Column, caliper: float) -> DataFrame:
    """The k-th coupon customer of each shop and group beside the k-th plain one, if their scores are close enough."""
    ranked = rank_within(customers.withColumn("group", group), ["Merchant_id", "group", "coupon"], [order, F.col("User_id")], "place")
    place, customer = F.struct("Merchant_id", "group", "place"), F.struct(*customers.columns)
    won = ranked.where("coupon").select(place.alias("won_place"), customer.alias("won"))
    plain = ranked.where("not coupon").select(place.alias("plain_place"), customer.alias("plain"))
    close = F.abs(F.col("won.score") - F.col("plain.score")) <= caliper
    met = materialize(won.join(plain, (F.col("won_place") == F.col("plain_place")) & close, "full").select("won", "plain"), "matched")
    drop_written(ranked)
    return met


def balance(customers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per input, by how many standard deviations coupon customers exceed plain ones: among all, and among the matched."""

    def values(rows: DataFrame) -> DataFrame:
        named = F.array(*[F.struct(F.lit(c).alias("input"), F.col(c).cast("double").alias("value")) for c in INPUTS])
        return rows.select("coupon", F.explode(named).alias("named")).select("coupon", "named.*")

    gap = F.avg(F.when(F.col("coupon"), F.col("value"))) - F.avg(F.when(~F.col("coupon"), F.col("value")))
    matched = pairs.where("won is not null and plain is not null").select(F.explode(F.array("won", "plain")).alias("customer")).select("customer.*")
    before = values(customers).groupBy("input").agg(F.stddev("value").alias("deviation"), gap.alias("before"))
    after = values(matched).groupBy("input").agg(gap.alias("after"))
    return before.join(after, "input", "left").select("input", *[F.try_divide(c, "deviation").alias(c) for c in ("before", "after")])
