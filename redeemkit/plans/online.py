"""Jobs over the online log: redemptions, coupon usage and merchant consumption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit import session
from redeemkit.operators import usage
from redeemkit.plans import _sql as _q
from redeemkit.plans._common import log, online_log, report
from redeemkit.sources.csv_io import read_merchant_summary, write_count_lines, write_csv

#: Session view under which the merchant job publishes its summary.
SUMMARY_VIEW = "online_consumption_table"


def normalized_online(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online rows with the coupon and use-date missing spellings turned into NULL."""
    return usage.normalized_online(online_log(spark, tables_dir))


def online_redemptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online rows in which a real coupon was used."""
    return usage.redemptions(online_log(spark, tables_dir))


def redemption_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of online coupon redemptions."""
    return usage.redemption_total(online_log(spark, tables_dir))


def top_coupons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most redeemed online coupons, ranked."""
    return usage.top_coupons(usage.coupon_redemption_counts(online_log(spark, tables_dir)), 10)


def consumption_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every online row with its consumption class."""
    return usage.classify_consumption(online_log(spark, tables_dir))


def merchant_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online rows per merchant and class, class 'other' left out."""
    return usage.merchant_class_counts(online_log(spark, tables_dir))


def merchants_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten merchants of the online consumption summary by Merchant_id."""
    return usage.merchants_by_id(usage.merchant_summary(online_log(spark, tables_dir)), 10)


def top_merchants_from_online(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten merchants with the highest positive share, straight from the online log."""
    ratios = usage.merchant_ratios(usage.merchant_summary(online_log(spark, tables_dir)))
    return usage.top_merchants(ratios, 10)


def coupon_usage_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The coupon-usage job: rank every redeemed coupon, save the ranked counts, report total and top ten.

    The log is scanned once; the ranked counts are written once, so the total,
    the top ten and the ``Coupon_id,count`` lines all read the small result.
    The lines go to ``<output_dir>/coupon_counts``, which must not exist yet.
    """
    out = output_dir or session.output_dir(spark, "coupon_usage")
    ranked = usage.ranked_coupons(usage.coupon_redemption_counts(online_log(spark, tables_dir)))
    total = ranked.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("redemptions")).first()["redemptions"]
    log.info("redemptions: %d", total)
    report("top coupons by redemptions", ranked.where(F.col("rank") <= 10).orderBy("rank"))
    write_count_lines(ranked.orderBy(*usage.coupon_order()), f"{out}/coupon_counts", "Coupon_id", "count")
    log.info("coupon counts written to %s/coupon_counts", out)
    return ranked


def publish_merchant_summary(spark: SparkSession, summary: DataFrame, path: str) -> DataFrame:
    """Fixes the summary as a written table, exports it as headerless CSV and names it as a session view."""
    fixed = session.materialize(summary, "merchant_summary")
    write_csv(fixed, path, header=False)
    fixed.createOrReplaceTempView(SUMMARY_VIEW)
    return fixed


def merchant_consumption_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The merchant job: per-merchant class counts, saved, published as a view and reported.

    One aggregation over the log; the small summary is written once and then
    written to ``<output_dir>/merchant_summary``, registered as
    ``online_consumption_table`` and its first ten merchants by ID logged.
    """
    out = output_dir or session.output_dir(spark, "merchant_consumption")
    summary = publish_merchant_summary(
        spark, usage.merchant_summary(online_log(spark, tables_dir)), f"{out}/merchant_summary"
    )
    report("merchants by id", usage.merchants_by_id(summary, 10))
    return summary


def merchant_summary_roundtrip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The online merchant summary written as headerless CSV and read back by position."""
    out = output_dir or session.output_dir(spark, "merchant_roundtrip")
    path = f"{out}/merchant_summary"
    write_csv(usage.merchant_summary(online_log(spark, tables_dir)), path, header=False)
    return read_merchant_summary(spark, path, header=False)


# Reference SQL (DuckDB) restating each job over the tables as views. ----------


_REDEEMED = f"{_q.coupon_present()} AND {_q.date_present()}"

NORMALIZED_ONLINE_SQL = f"""
SELECT User_id, Merchant_id, Action,
       CASE WHEN {_q.coupon_present()} THEN Coupon_id END AS Coupon_id,
       Discount_rate, Date_received,
       CASE WHEN {_q.date_present()} THEN Date END AS Date
FROM online_records
"""

ONLINE_REDEMPTIONS_SQL = f"SELECT {_q.ONLINE} FROM online_records WHERE {_REDEEMED}"

REDEMPTION_TOTAL_SQL = f"SELECT COUNT(*) AS redemptions FROM online_records WHERE {_REDEEMED}"

_COUPON_COUNTS = f"SELECT Coupon_id, COUNT(*) AS count FROM online_records WHERE {_REDEEMED} GROUP BY Coupon_id"

COUPON_USAGE_REPORT_SQL = f"""
SELECT Coupon_id, count,
       CAST(row_number() OVER (ORDER BY count DESC, Coupon_id ASC) AS INTEGER) AS rank
FROM ({_COUPON_COUNTS}) c
"""

TOP_COUPONS_SQL = f"""
SELECT rank, Coupon_id, count FROM ({COUPON_USAGE_REPORT_SQL}) r WHERE rank <= 10 ORDER BY rank
"""

CONSUMPTION_CLASSES_SQL = f"SELECT {_q.ONLINE}, {_q.consumption_class()} AS class FROM online_records"

MERCHANT_CLASS_COUNTS_SQL = f"""
SELECT Merchant_id, class, COUNT(*) AS count
FROM (SELECT Merchant_id, {_q.consumption_class()} AS class FROM online_records) c
WHERE class <> 'other'
GROUP BY Merchant_id, class
"""


def merchant_summary_sql(table: str) -> str:
    """Negative, normal and positive rows per merchant of ``table``."""
    return f"""
SELECT Merchant_id,
       COUNT_IF(class = 'negative') AS negative_count,
       COUNT_IF(class = 'normal') AS normal_count,
       COUNT_IF(class = 'positive') AS positive_count
FROM (SELECT Merchant_id, {_q.consumption_class()} AS class FROM {table}) c
WHERE class <> 'other'
GROUP BY Merchant_id
"""


MERCHANT_CONSUMPTION_REPORT_SQL = merchant_summary_sql("online_records")
MERCHANT_SUMMARY_ROUNDTRIP_SQL = MERCHANT_CONSUMPTION_REPORT_SQL

MERCHANTS_BY_ID_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY Merchant_id ASC NULLS FIRST) AS INTEGER) AS rank,
       Merchant_id, negative_count, normal_count, positive_count
FROM ({MERCHANT_CONSUMPTION_REPORT_SQL}) s
ORDER BY Merchant_id ASC NULLS FIRST
LIMIT 10
"""

TOP_MERCHANTS_FROM_ONLINE_SQL = f"""
WITH t AS (
  SELECT Merchant_id, positive_count, negative_count + normal_count + positive_count AS total_count
  FROM ({MERCHANT_CONSUMPTION_REPORT_SQL}) s
), r AS (
  SELECT Merchant_id, {_q.half_up('positive_count', 'total_count')} AS positive_ratio, positive_count, total_count
  FROM t WHERE total_count > 0
)
SELECT CAST(row_number() OVER (ORDER BY positive_ratio DESC, Merchant_id ASC NULLS FIRST) AS INTEGER) AS rank,
       Merchant_id, positive_ratio, positive_count, total_count
FROM r
ORDER BY positive_ratio DESC, Merchant_id ASC NULLS FIRST
LIMIT 10
"""
