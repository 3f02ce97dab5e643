"""SQL over the coupon tables named as session views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from redeemkit.plans._common import offline_log, online_log, summary_text
from redeemkit.sources.csv_io import query_views

#: Rows and redemptions of each log and the rows of the exported summary.
SOURCE_OVERVIEW_SQL = """
SELECT 'online_records' AS source, COUNT(*) AS row_count,
       COUNT_IF(Coupon_id IS NOT NULL AND Coupon_id NOT IN ('null', '', 'fixed')
                AND Date IS NOT NULL AND Date NOT IN ('null', '')) AS redemptions
FROM online_records
UNION ALL
SELECT 'offline_records', COUNT(*),
       COUNT_IF(Coupon_id IS NOT NULL AND Coupon_id NOT IN ('null', '', 'fixed')
                AND Date IS NOT NULL AND Date NOT IN ('null', ''))
FROM offline_records
UNION ALL
SELECT 'consumption_summary', COUNT(*), CAST(NULL AS BIGINT)
FROM consumption_summary
"""


def sql_over_views(spark: SparkSession, tables_dir: str, sql: str = SOURCE_OVERVIEW_SQL) -> DataFrame:
    """Runs ``sql`` over the online log, the offline log and the summary named as views."""
    return query_views(
        spark,
        sql,
        online_records=online_log(spark, tables_dir),
        offline_records=offline_log(spark, tables_dir),
        consumption_summary=summary_text(spark, tables_dir),
    )


#: The overview statement restated for DuckDB, where it runs as written.
SQL_OVER_VIEWS_SQL = SOURCE_OVERVIEW_SQL
