"""How shops relate through their customers: shared customers, recommendations, reach and shifts in demand."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redeemkit.functions import valid_date
from redeemkit.operators.usage import has_coupon

#: Customers of more shops than this are compared shop by shop, not by joining all pairs of their shops.
MANY_SHOPS = 1000


def shop_customers(offline: DataFrame) -> DataFrame:
    """The distinct customers of each shop: users with a visit on a real date."""
    return offline.where(valid_date("Date").isNotNull()).select("Merchant_id", "User_id").distinct()


def shop_affinity(customers: DataFrame, least_percent: int = 1, many_shops: int = MANY_SHOPS) -> DataFrame:
    """All pairs of shops of which ``least_percent`` of the customers of either are customers of both.

    ``customers`` is a table as of ``shop_customers``.  Pairs of shops meet through the customers they
    share.  A customer of very many shops would join most shops with each other, so these
    customers are kept as a short list with each shop.  Pairs that share no others can only be alike enough
    if both shops are small for the number of such customers they have, and only those are joined through them.
    """
    shops_of = customers.groupBy("User_id").agg((F.count("*") > many_shops).alias("busy"))
    rows = customers.join(shops_of, "User_id")
    shops = rows.groupBy("Merchant_id").agg(F.count("*").alias("customers"), F.collect_list(F.when(F.col("busy"), F.col("User_id"))).alias("busy_users"))
    side = lambda df, name: df.select("User_id", F.col("Merchant_id").alias(name))

    usual = rows.where("not busy")
    joined = side(usual, "merchant_a").join(side(usual, "merchant_b"), "User_id").where("merchant_a < merchant_b")
    shared = joined.groupBy("merchant_a", "merchant_b").agg(F.count("*").alias("shared"))
    # 100 * shared >= least_percent * (a + b - shared), where shared is at most the number of busy users of either.
    small = shops.where(F.col("customers") * least_percent < F.size("busy_users") * (100 + least_percent))
    crowd = small.select("Merchant_id", F.explode("busy_users").alias("User_id"))
    through_busy = side(crowd, "merchant_a").join(side(crowd, "merchant_b"), "User_id").where("merchant_a < merchant_b")
    pairs = shared.union(through_busy.select("merchant_a", "merchant_b").distinct().withColumn("shared", F.lit(0).cast("long")))
    pairs = pairs.groupBy("merchant_a", "merchant_b").agg(F.sum("shared").alias("shared"))

    for s in ("a", "b"):
        pairs = pairs.join(shops.toDF(f"merchant_{s}", f"customers_{s}", f"busy_{s}"), f"merchant_{s}")
    both = pairs.withColumn("shared", F.col("shared") + F.size(F.array_intersect("busy_a", "busy_b")))
    either = F.col("customers_a") + F.col("customers_b") - F.col("shared")
    alike = both.where(100 * F.col("shared") >= least_percent * either)
    return alike.select("merchant_a", "merchant_b", "customers_a", "customers_b", "shared", (F.col("shared") / either).alias("similarity"))


def recommend_shops(customers: DataFrame, affinity: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` shops per customer that they have not visited, by summed similarity to those they have."""
    ways = [affinity.select(F.col(a).alias("Merchant_id"), F.col(b).alias("other"), "similarity") for a, b in (("merchant_a", "merchant_b"), ("merchant_b", "merchant_a"))]
    near = customers.join(ways[0].union(ways[1]), "Merchant_id")
    scores = near.groupBy("User_id", F.col("other").alias("Merchant_id")).agg(F.round(F.sum("similarity"), 9).alias("score"))
    new = scores.where("score > 0").join(customers, ["User_id", "Merchant_id"], "left_anti")
    best = Window.partitionBy("User_id").orderBy(F.desc("score"), "Merchant_id")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("User_id", "rank", "Merchant_id", "score")


def daily_reach(offline: DataFrame, precision: int = 12) -> DataFrame:
    """(Merchant_id, day, sketch): a mergeable summary of each shop's customers on each day.

    Sketches are HyperLogLog with 2 ** ``precision`` registers; 12 gives a standard error of 1.6%.
    """
    # Sketches pass over empty texts, so they are given hashes of the users.
    visits = offline.select("Merchant_id", F.xxhash64("User_id").alias("user"), valid_date("Date").alias("day")).where("day is not null")
    return visits.groupBy("Merchant_id", "day").agg(F.hll_sketch_agg("user", F.lit(precision)).alias("sketch"))


def reach(daily: DataFrame, *groups: str | Column) -> DataFrame:
    """Distinct customers by every combination of ``groups``, from the summaries of ``daily_reach``; NULL stands for all."""
    return daily.cube(*groups).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("customers"))


def best_cuts(at: np.ndarray, counts: np.ndarray, length: int, cut_cost: float) -> list[int]:
    """Where to cut a series of ``length`` days, with ``counts`` events on the days ``at``, so that its runs and cuts cost least.

    A run of d days with s events costs -2 s ln(s / d), its share of a Poisson likelihood.  A cut
    among days without events costs least at either end of them, so only days beside
    events are tried: the work depends on the days with events, not on the span of the log.
    """
    order = np.argsort(at)
    days = np.unique(np.r_[0, at, at + 1, length])
    total = np.r_[0.0, np.cumsum(counts[order])][np.searchsorted(at[order], days)]
    least, came_from = np.zeros(len(days)), np.zeros(len(days), np.int64)
    least[0] = -cut_cost
    for end in range(1, len(days)):
        s = total[end] - total[:end]
        cost = least[:end] + cut_cost - 2 * s * np.log(np.where(s > 0, s, 1) / (days[end] - days[:end]))
        came_from[end] = cost.argmin()
        least[end] = cost[came_from[end]]
    cuts, k = [], int(came_from[-1])
    while k > 0:
        cuts.append(int(days[k]))
        k = int(came_from[k])
    return cuts[::-1]


def demand_shifts(offline: DataFrame, cut_cost: float = 15.0) -> DataFrame:
    """(Merchant_id, shift_day, level_before, level_after): days on which a shop's daily redemptions changed level.

    Each shop's series runs from the first to the last redemption of any shop; it is cut where
    the levels on both sides explain it better by more than ``cut_cost``.
    """
    used = offline.where(has_coupon()).select("Merchant_id", valid_date("Date").alias("day")).where("day is not null")
    daily = used.groupBy("Merchant_id", "day").agg(F.count("*").alias("n"))
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    length = (last - first).days + 1 if first else 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for shop, at, n in zip(*(c.to_pylist() for c in batch.columns)):
                cuts = best_cuts(np.array(at), np.array(n), length, cut_cost)
                edges = np.r_[0, cuts, length]
                levels = (np.histogram(at, edges, weights=n)[0] / np.diff(edges)).tolist()
                rows += [(shop, *row) for row in zip(cuts, levels, levels[1:])]
            kinds = (pa.string(), pa.int32(), pa.float64(), pa.float64())
            arrays = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(arrays, ["Merchant_id", "at", "level_before", "level_after"])

    # One short row per shop: it has no more entries than the shop has days with redemptions.
    place = F.date_diff("day", F.lit(first).cast("date"))
    series = daily.groupBy("Merchant_id").agg(F.collect_list(F.struct(place.alias("at"), "n")).alias("x")).select("Merchant_id", "x.at", "x.n")
    found = series.mapInArrow(run, "Merchant_id string, at int, level_before double, level_after double")
    return found.select("Merchant_id", F.date_add(F.lit(first).cast("date"), F.col("at")).alias("shift_day"), "level_before", "level_after")
