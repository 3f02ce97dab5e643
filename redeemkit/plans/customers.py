"""Jobs about customers over time and across channels, and the logs they come from in one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.operators import customers
from redeemkit.plans import _sql as _q
from redeemkit.plans._common import offline_log, online_log, scoring_log


def coupon_customer_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop: customers won with and without a coupon, and how many of each returned on a later day."""
    return customers.customer_returns(offline_log(spark, tables_dir))


def cross_channel_redemption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline coupon redemption by what the same users do online."""
    return customers.redemption_by_online_class(online_log(spark, tables_dir), offline_log(spark, tables_dir))


def receipt_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every coupon receipt with the earlier receipts and uses of its user, shop and coupon."""
    return customers.receipt_history(offline_log(spark, tables_dir), scoring_log(spark, tables_dir))


def all_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The online, offline and test logs as text in one table; empty values are NULL."""
    logs = {"online": online_log, "offline": offline_log, "test": scoring_log}
    columns = ("User_id", "Merchant_id", "Action", "Coupon_id", "Discount_rate", "Distance", "Date_received", "Date")
    parts = []
    for name, load in logs.items():
        rows = load(spark, tables_dir)
        value = lambda c: F.nullif(F.col(c), F.lit("")) if c in rows.columns else F.lit(None).cast("string")
        parts.append(rows.select(F.lit(name).alias("log"), *[value(c).alias(c) for c in columns]))
    return reduce(DataFrame.union, parts)


# Reference SQL (DuckDB) restating each job over the tables as views. ----------

COUPON_CUSTOMER_RETURN_SQL = f"""
WITH v AS (
  SELECT Merchant_id, User_id, {_q.valid_date('Date')} AS day, {_q.coupon_present()} AS coupon FROM offline_records
), f AS (
  SELECT *, rank() OVER (PARTITION BY Merchant_id, User_id ORDER BY day) AS nth FROM v WHERE day IS NOT NULL
), c AS (
  SELECT Merchant_id, User_id, bool_or(coupon AND nth = 1) AS won, bool_or(nth > 1) AS back FROM f GROUP BY ALL
)
SELECT Merchant_id, COUNT_IF(won), COUNT_IF(won AND back), COUNT_IF(NOT won), COUNT_IF(NOT won AND back)
FROM c GROUP BY Merchant_id
"""

CROSS_CHANNEL_REDEMPTION_SQL = f"""
WITH o AS (SELECT User_id, {_q.consumption_class()} AS class FROM online_records),
r AS (
  SELECT User_id, {_q.label()} AS label,
         CASE WHEN User_id IN (SELECT User_id FROM o WHERE class = 'positive') THEN 'positive'
              WHEN User_id IN (SELECT User_id FROM o WHERE class = 'negative') THEN 'negative'
              WHEN User_id IN (SELECT User_id FROM o WHERE class = 'normal') THEN 'normal'
              WHEN User_id IN (SELECT User_id FROM o) THEN 'other' ELSE 'none' END AS online_class
  FROM offline_records WHERE {_q.coupon_present()}
)
SELECT online_class, COUNT(DISTINCT User_id), COUNT(*), SUM(label)::BIGINT, SUM(label)::DOUBLE / COUNT(*)
FROM r GROUP BY online_class
"""


def _known_before(date: str, *keys: str) -> str:
    same = " AND ".join(f"e.{k} = r.{k}" for k in keys)
    return f"CASE WHEN r.got IS NOT NULL THEN (SELECT COUNT(*) FROM c e WHERE {same} AND e.{date} < r.got) END"


RECEIPT_HISTORY_FEATURES_SQL = f"""
WITH c AS (
  SELECT *, {_q.valid_date('Date_received')} AS got, {_q.valid_date('Date')} AS used
  FROM offline_records WHERE {_q.coupon_present()}
), r AS (
  SELECT 'train' AS log, User_id, Merchant_id, Coupon_id, Date_received, got FROM c
  UNION ALL
  SELECT 'test', User_id, Merchant_id, Coupon_id, Date_received, {_q.valid_date('Date_received')} FROM offline_test
)
SELECT log, User_id, Merchant_id, Coupon_id, Date_received,
       {", ".join(_known_before(d, *keys) for keys in customers.HISTORIES.values() for d in ("got", "used"))}
FROM r
"""

ALL_LOGS_SQL = """
SELECT 'online', nullif(User_id, ''), nullif(Merchant_id, ''), nullif(Action, ''), nullif(Coupon_id, ''),
       nullif(Discount_rate, ''), NULL, nullif(Date_received, ''), nullif(Date, '') FROM online_records
UNION ALL
SELECT 'offline', nullif(User_id, ''), nullif(Merchant_id, ''), NULL, nullif(Coupon_id, ''),
       nullif(Discount_rate, ''), nullif(Distance, ''), nullif(Date_received, ''), nullif(Date, '') FROM offline_records
UNION ALL
SELECT 'test', nullif(User_id, ''), nullif(Merchant_id, ''), NULL, nullif(Coupon_id, ''),
       nullif(Discount_rate, ''), nullif(Distance, ''), nullif(Date_received, ''), NULL FROM offline_test
"""
