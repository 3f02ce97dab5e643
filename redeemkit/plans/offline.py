"""Jobs over the offline log: month phases, the merchant summary and redemption rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from redeemkit import session
from redeemkit.operators import funnel, rates, usage
from redeemkit.plans import _sql as _q
from redeemkit.plans._common import offline_log, report
from redeemkit.plans.online import merchant_summary_sql
from redeemkit.sources.csv_io import write_csv


def offline_merchant_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative, normal and positive offline rows per shop."""
    return usage.merchant_summary(offline_log(spark, tables_dir))


def dated_redemptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline rows used by the month-phase analysis, as coupon and day of month."""
    return usage.dated_redemptions(offline_log(spark, tables_dir))


def phases_by_coupon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten coupons of the month-phase shares by Coupon_id, ranked."""
    return usage.phases_by_coupon(usage.coupon_month_phases(offline_log(spark, tables_dir)), 10)


def coupon_time_distribution_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The month-phase job: per-coupon early, mid and late shares, saved in Coupon_id order and reported."""
    out = output_dir or session.output_dir(spark, "coupon_time_distribution")
    phases = session.materialize(usage.coupon_month_phases(offline_log(spark, tables_dir)), "month_phases")
    report("month phases by coupon", usage.phases_by_coupon(phases, 10))
    write_csv(phases.orderBy("Coupon_id"), f"{out}/coupon_time_distribution", header=False)
    return phases


def coupon_label_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coupon: receipts, those redeemed within 15 days, and the share."""
    return rates.coupon_label_rates(offline_log(spark, tables_dir))


def coupon_type_label_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coupon type: rows, those redeemed within 15 days, and the share."""
    return rates.coupon_type_label_rates(offline_log(spark, tables_dir))


def user_label_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: coupon receipts, those redeemed within 15 days, and the share."""
    return rates.user_label_rates(offline_log(spark, tables_dir))


def discount_label_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per discount offer: coupon receipts, those redeemed within 15 days, and the share."""
    return rates.discount_label_rates(offline_log(spark, tables_dir))


def weekday_label_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per true weekday of receipt: coupon receipts, uses within 15 calendar days, and the share."""
    return rates.weekday_label_rates(offline_log(spark, tables_dir))


def merchant_redemption_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop: receipts, uses within 15 calendar days and their share, coupon-free purchases, mean distance."""
    return funnel.merchant_redemption_funnel(offline_log(spark, tables_dir))


def redemption_lag_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline redemptions per calendar-day lag between receipt and use."""
    return funnel.redemption_lag_days(offline_log(spark, tables_dir))


def distance_label_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distance, over rows with a coupon: rows, those redeemed within 15 days, and the share."""
    return rates.distance_label_rates(offline_log(spark, tables_dir))


# Reference SQL (DuckDB) restating each job over the tables as views. ----------


OFFLINE_MERCHANT_SUMMARY_SQL = merchant_summary_sql("offline_records")

DATED_REDEMPTIONS_SQL = f"""
SELECT Coupon_id, CAST({_q.loose_int('substr(Date, 7, 2)')} AS INTEGER) AS day_of_month
FROM offline_records
WHERE Coupon_id IS NOT NULL AND Coupon_id <> 'null' AND {_q.date_present()} AND length(Date) = 8
"""

COUPON_TIME_DISTRIBUTION_REPORT_SQL = f"""
WITH c AS (
  SELECT Coupon_id, COUNT(*) AS n,
         COUNT_IF(day_of_month <= 10) AS early,
         COUNT_IF(day_of_month > 10 AND day_of_month <= 20) AS mid,
         COUNT_IF(day_of_month > 20) AS late
  FROM ({DATED_REDEMPTIONS_SQL}) d
  GROUP BY Coupon_id
)
SELECT Coupon_id, {_q.half_up('early', 'n')} AS early_prob, {_q.half_up('mid', 'n')} AS mid_prob,
       {_q.half_up('late', 'n')} AS late_prob
FROM c
"""

PHASES_BY_COUPON_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY Coupon_id ASC NULLS FIRST) AS INTEGER) AS rank,
       Coupon_id, early_prob, mid_prob, late_prob
FROM ({COUPON_TIME_DISTRIBUTION_REPORT_SQL}) p
ORDER BY Coupon_id ASC NULLS FIRST
LIMIT 10
"""


def _rates_sql(key: str, key_name: str, count_name: str, where: str, mode: str = "reference") -> str:
    return f"""
SELECT {key_name}, COUNT(*) AS {count_name}, CAST(SUM(label) AS BIGINT) AS redeemed,
       CAST(SUM(label) AS DOUBLE) / COUNT(*) AS rate
FROM (SELECT {key} AS {key_name}, {_q.label(mode=mode)} AS label FROM offline_records WHERE {where}) l
GROUP BY {key_name}
"""


COUPON_LABEL_RATES_SQL = _rates_sql("Coupon_id", "Coupon_id", "received", _q.coupon_present())
COUPON_TYPE_LABEL_RATES_SQL = _rates_sql(_q.coupon_type(), "coupon_type", "rows", "TRUE")
DISTANCE_LABEL_RATES_SQL = _rates_sql(_q.distance(), "distance_num", "rows", _q.coupon_present())

USER_LABEL_RATES_SQL = _rates_sql("User_id", "User_id", "received", _q.coupon_present())
DISCOUNT_LABEL_RATES_SQL = _rates_sql("Discount_rate", "Discount_rate", "received", _q.coupon_present())
WEEKDAY_LABEL_RATES_SQL = _rates_sql(
    _q.weekday(mode="corrected"), "weekday", "received", _q.coupon_present(), mode="corrected"
)

_KNOWN_DISTANCE = _q.loose_double("Distance")
_LAG = f"date_diff('day', {_q.valid_date('Date_received')}, {_q.valid_date('Date')})"

MERCHANT_REDEMPTION_FUNNEL_SQL = f"""
SELECT Merchant_id, receipts, used_in_horizon,
       CASE WHEN receipts > 0 THEN CAST(used_in_horizon AS DOUBLE) / receipts END AS use_rate,
       coupon_free_purchases, mean_distance
FROM (
  SELECT Merchant_id,
         COUNT_IF({_q.coupon_present()}) AS receipts,
         COUNT_IF({_q.coupon_present()} AND {_LAG} BETWEEN 0 AND 15) AS used_in_horizon,
         COUNT_IF(NOT {_q.coupon_present()} AND {_q.date_present()}) AS coupon_free_purchases,
         AVG(CASE WHEN {_q.coupon_present()} AND {_KNOWN_DISTANCE} IS NOT NULL AND NOT isnan({_KNOWN_DISTANCE})
                       AND NOT isinf({_KNOWN_DISTANCE}) THEN {_KNOWN_DISTANCE} END) AS mean_distance
  FROM offline_records GROUP BY Merchant_id
) f
"""

REDEMPTION_LAG_DAYS_SQL = f"""
SELECT lag_days, COUNT(*) AS redemptions
FROM (SELECT {_LAG} AS lag_days FROM offline_records WHERE {_q.coupon_present()}) l
WHERE lag_days IS NOT NULL
GROUP BY lag_days
"""
