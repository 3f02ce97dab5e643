"""Jobs over the re-imported merchant consumption summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit import session
from redeemkit.operators import usage
from redeemkit.plans import _sql as _q
from redeemkit.plans._common import report, summary_text
from redeemkit.sources.csv_io import write_csv

def summary_tie_breakers():
    """Tie-breakers after ratio and Merchant_id when ranking summary rows."""
    return F.desc("total_count"), F.desc("positive_count")


def merchant_summary_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary with its counts read as integers; every row kept."""
    return usage.summary_counts(summary_text(spark, tables_dir))


def active_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows with known counts and a positive total, with ``total_count``."""
    return usage.active_merchants(usage.summary_counts(summary_text(spark, tables_dir)))


def merchant_positive_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive share of every active summary row."""
    return usage.merchant_positive_ratio(usage.summary_counts(summary_text(spark, tables_dir)))


def top_merchant_ratio_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The merchant ratio job: the ten summary rows with the highest positive share, saved and reported."""
    out = output_dir or session.output_dir(spark, "merchant_ratio")
    ratios = usage.merchant_positive_ratio(usage.summary_counts(summary_text(spark, tables_dir)))
    top = session.materialize(usage.top_merchants(ratios, 10, summary_tie_breakers()), "top_merchants")
    export = top.orderBy("rank").select(
        "Merchant_id", F.col("positive_ratio").cast("decimal(24,4)"), "positive_count", "total_count"
    )
    write_csv(export, f"{out}/top_merchants", header=False)
    report("top merchants by positive ratio", top.orderBy("rank"))
    return top


# Reference SQL (DuckDB) restating each job over the tables as views. ----------


MERCHANT_SUMMARY_RELOAD_SQL = f"""
SELECT Merchant_id,
       {_q.strict_count('negative_count')} AS negative_count,
       {_q.strict_count('normal_count')} AS normal_count,
       {_q.strict_count('positive_count')} AS positive_count
FROM consumption_summary
"""

ACTIVE_MERCHANTS_SQL = f"""
SELECT Merchant_id, negative_count, normal_count, positive_count,
       negative_count + normal_count + positive_count AS total_count
FROM ({MERCHANT_SUMMARY_RELOAD_SQL}) s
WHERE negative_count IS NOT NULL AND normal_count IS NOT NULL AND positive_count IS NOT NULL
  AND negative_count + normal_count + positive_count > 0
"""

MERCHANT_POSITIVE_RATIO_SQL = f"""
SELECT Merchant_id, {_q.half_up('positive_count', 'total_count')} AS positive_ratio, positive_count, total_count
FROM ({ACTIVE_MERCHANTS_SQL}) a
"""

TOP_MERCHANT_RATIO_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY positive_ratio DESC, Merchant_id ASC, total_count DESC, positive_count DESC)
            AS INTEGER) AS rank,
       Merchant_id, positive_ratio, positive_count, total_count
FROM ({MERCHANT_POSITIVE_RATIO_SQL}) r
ORDER BY positive_ratio DESC, Merchant_id ASC, total_count DESC, positive_count DESC
LIMIT 10
"""
