"""Coupon usage and merchant consumption analyses of the coupon logs.

Every row counts: the logs have no key and identical rows are separate events.
Aggregations group by their key once; Spark combines partial counts on the map
side, so a merchant or coupon holding a large share of the rows costs one
partial count per task, not a hot shuffle partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemkit.functions import (
    COUPON_ABSENT,
    DATE_ABSENT,
    PHASE_COUPON_ABSENT,
    half_up_ratio,
    is_present,
    loose_int,
    null_if_missing,
    strict_count,
)
from redeemkit.operators.ranking import top_k

CLASSES = ("negative", "normal", "positive")


# Projections and filters ---------------------------------------------------


def normalize_missing(df: DataFrame, tokens_by_column: Mapping[str, Sequence[str]]) -> DataFrame:
    """Each named column with its missing-value tokens turned into NULL; other columns unchanged."""
    return df.withColumns({c: null_if_missing(c, tokens) for c, tokens in tokens_by_column.items()})


def normalized_online(online: DataFrame) -> DataFrame:
    """The online log with 'no coupon' and 'not used' spellings as NULL."""
    return normalize_missing(online, {"Coupon_id": COUPON_ABSENT, "Date": DATE_ABSENT})


def has_coupon(coupon: str = "Coupon_id", tokens: Sequence[str] = COUPON_ABSENT) -> Column:
    """The row names a coupon: its Coupon_id is not NULL and not one of ``tokens``."""
    return is_present(coupon, tokens)


def has_use_date(date: str = "Date", tokens: Sequence[str] = DATE_ABSENT) -> Column:
    """The row has a use date: its Date is not NULL and not one of ``tokens``."""
    return is_present(date, tokens)


def redemptions(log: DataFrame, coupon_tokens: Sequence[str] = COUPON_ABSENT, date_tokens: Sequence[str] = DATE_ABSENT) -> DataFrame:
    """Rows in which a real coupon was used: a coupon and a use date are present."""
    return log.where(has_coupon("Coupon_id", coupon_tokens) & has_use_date("Date", date_tokens))


def consumption_class(
    coupon: str = "Coupon_id",
    date: str = "Date",
    coupon_tokens: Sequence[str] = COUPON_ABSENT,
    date_tokens: Sequence[str] = DATE_ABSENT,
) -> Column:
    """'positive' (coupon used), 'negative' (coupon unused), 'normal' (purchase without coupon) or 'other'."""
    c, d = has_coupon(coupon, coupon_tokens), has_use_date(date, date_tokens)
    return (
        F.when(c & d, "positive").when(c, "negative").when(d, "normal").otherwise("other")
    )


def classify_consumption(log: DataFrame) -> DataFrame:
    """Every row with its consumption ``class``."""
    return log.withColumn("class", consumption_class())


# Aggregations ---------------------------------------------------------------


def redemption_total(online: DataFrame) -> DataFrame:
    """One row: the number of redemptions; 0 for an empty log."""
    return redemptions(online).agg(F.count(F.lit(1)).alias("redemptions"))


def coupon_redemption_counts(online: DataFrame) -> DataFrame:
    """Redemptions per coupon; coupons never redeemed are absent."""
    return redemptions(online).groupBy("Coupon_id").agg(F.count(F.lit(1)).alias("count"))


def coupon_order() -> tuple[Column, Column]:
    """Rank order of coupon counts: count descending, then Coupon_id as text."""
    return F.desc("count"), F.asc("Coupon_id")


def ranked_coupons(counts: DataFrame) -> DataFrame:
    """Every coupon count with its 1-based rank by count, then Coupon_id as text."""
    return top_k(counts, coupon_order(), None).select("Coupon_id", "count", "rank")


def top_coupons(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most redeemed coupons, ties broken by Coupon_id."""
    return top_k(counts, coupon_order(), k)


def merchant_class_counts(log: DataFrame) -> DataFrame:
    """Rows per (merchant, class), leaving out class 'other'."""
    return (
        log.select("Merchant_id", consumption_class().alias("class"))
        .where(F.col("class") != "other")
        .groupBy("Merchant_id", "class")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def merchant_summary(log: DataFrame) -> DataFrame:
    """Negative, normal and positive rows per merchant in one aggregation.

    A merchant whose rows are all 'other' is absent; a NULL Merchant_id is one group.
    """
    cls = F.col("class")
    return (
        log.select("Merchant_id", consumption_class().alias("class"))
        .where(cls != "other")
        .groupBy("Merchant_id")
        .agg(*[F.count_if(cls == c).alias(f"{c}_count") for c in CLASSES])
    )


def merchants_by_id(summary: DataFrame, k: int | None = 10) -> DataFrame:
    """Summary rows in Merchant_id text order (NULL first), the first ``k`` ranked."""
    return top_k(summary, (F.asc_nulls_first("Merchant_id"),), k)


def with_totals(summary: DataFrame) -> DataFrame:
    """The summary with ``total_count``, the sum of its three counts (NULL on overflow)."""
    total = F.try_add(F.try_add(F.col("negative_count"), F.col("normal_count")), F.col("positive_count"))
    return summary.withColumn("total_count", total)


def merchant_ratios(summary: DataFrame) -> DataFrame:
    """Positive share of each summary row with a positive total, rounded half-up to 4 places."""
    return with_totals(summary).where(F.col("total_count") > 0).select(
        "Merchant_id",
        half_up_ratio("positive_count", "total_count").alias("positive_ratio"),
        "positive_count",
        "total_count",
    )


def top_merchants(ratios: DataFrame, k: int = 10, tie_breakers: Sequence[Column] = ()) -> DataFrame:
    """The ``k`` rows with the highest rounded ratio, ties by Merchant_id (NULL first), then ``tie_breakers``."""
    order = (F.desc("positive_ratio"), F.asc_nulls_first("Merchant_id"), *tie_breakers)
    return top_k(ratios, order, k)


# Exported summary ------------------------------------------------------------


def summary_counts(summary_text: DataFrame) -> DataFrame:
    """A text summary with its counts read as optionally signed ASCII digit runs, else NULL."""
    return summary_text.select(
        F.col("Merchant_id").cast("string").alias("Merchant_id"),
        *[strict_count(F.col(c).cast("string")).alias(c) for c in ("negative_count", "normal_count", "positive_count")],
    )


def active_merchants(summary: DataFrame) -> DataFrame:
    """Rows whose three counts are known and whose total is above 0, with ``total_count``."""
    known = F.col("negative_count").isNotNull() & F.col("normal_count").isNotNull() & F.col("positive_count").isNotNull()
    return with_totals(summary).where(known & (F.col("total_count") > 0))


def merchant_positive_ratio(summary: DataFrame) -> DataFrame:
    """Positive share of every active summary row."""
    return merchant_ratios(active_merchants(summary).drop("total_count"))


# Month phases ------------------------------------------------------------------


def dated_redemptions(offline: DataFrame, coupon_tokens: Sequence[str] = PHASE_COUPON_ABSENT) -> DataFrame:
    """Offline rows with a coupon and an 8-character use date, as (Coupon_id, day_of_month).

    By default '' and 'fixed' count as coupons here.  The day is characters 7
    and 8 of the date read as an integer, NULL when not a number, without a
    calendar check.
    """
    date = F.col("Date")
    kept = offline.where(
        is_present("Coupon_id", coupon_tokens) & is_present(date, DATE_ABSENT) & (F.length(date) == 8)
    )
    return kept.select("Coupon_id", loose_int(F.substring(date, 7, 2)).cast("int").alias("day_of_month"))


PHASES = ("early", "mid", "late")


def phase_counts(dated: DataFrame) -> DataFrame:
    """Exact per-coupon counts of dated redemptions: all, early (day <= 10), mid (11-20), late (> 20)."""
    day = F.col("day_of_month")
    return dated.groupBy("Coupon_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(day <= 10).alias("early"),
        F.count_if((day > 10) & (day <= 20)).alias("mid"),
        F.count_if(day > 20).alias("late"),
    )


def phase_shares(counts: DataFrame) -> DataFrame:
    """Shares of each phase, rounded half-up to 4 places; rows without a day count only in ``n``."""
    return counts.select(
        "Coupon_id", *[half_up_ratio(p, "n").alias(f"{p}_prob") for p in PHASES]
    )


def coupon_month_phases(offline: DataFrame) -> DataFrame:
    """Per coupon, the shares of its dated redemptions early, mid and late in the month."""
    return phase_shares(phase_counts(dated_redemptions(offline)))


def phases_by_coupon(phases: DataFrame, k: int | None = 10) -> DataFrame:
    """Month-phase shares in Coupon_id text order, the first ``k`` ranked."""
    return top_k(phases, (F.asc_nulls_first("Coupon_id"),), k)


def preview(df: DataFrame, columns: Sequence[str], order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a fixed order (ascending, NULL first), projected to ``columns``."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in order_by]).limit(n).select(*columns)
