"""Batch ingest of the raw online feed: records, quarantine and the per-file audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from redeemkit import session
from redeemkit.operators import feed
from redeemkit.sources.tables import load_table


def ingest_to_tables(feed_df: DataFrame, records_path: str, quarantine_path: str) -> None:
    """Appends a feed's records to the online log table and its rejects to the quarantine table.

    The lines are de-duplicated once, into a table that both appends read and that goes afterwards.
    """
    lines = session.materialize(feed.first_deliveries(feed_df), "feed_lines")
    classified = feed.classify_lines(lines)
    feed.records(classified).write.mode("append").parquet(records_path)
    feed.rejects(classified).write.mode("append").parquet(quarantine_path)
    session.drop_written(lines)


def online_feed_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The feed ingest job: records appended to ``<output_dir>/online_log``, rejects to ``<output_dir>/quarantine``.

    Returns the online log as it stands afterwards: each file line once, from its first delivery.
    """
    out = output_dir or session.output_dir(spark, "online_feed_ingest")
    ingest_to_tables(load_table(spark, tables_dir, "online_feed"), f"{out}/online_log", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/online_log")


def online_feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of the feed without exactly seven fields, with the reason."""
    return feed.ingest(load_table(spark, tables_dir, "online_feed"))[1]


def online_feed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: deliveries and how its lines split into header, records, rejects and empty lines."""
    return feed.file_audit(load_table(spark, tables_dir, "online_feed"))


# Reference SQL (DuckDB) restating each job over the tables as views. ----------
#
# DuckDB's regular expressions have no lookahead, so the reference splits a
# line at its quotes instead: commas in the odd-numbered quote segments lie
# inside quotes and are masked before splitting at the remaining commas.

_LINES = """
WITH first AS (
  SELECT file_name, line_no, min(ingested_at) AS ingested_at, arg_min(line, ingested_at) AS line
  FROM online_feed GROUP BY file_name, line_no
), stripped AS (
  SELECT file_name, line_no, ingested_at,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM first
), masked AS (
  SELECT *, array_to_string(list_transform(string_split(text, '"'),
              lambda seg, i: CASE WHEN i % 2 = 0 THEN replace(seg, ',', chr(1)) ELSE seg END), '"') AS masked
  FROM stripped
), split AS (
  SELECT *, list_transform(string_split(masked, ','), lambda f: replace(f, chr(1), ',')) AS fields
  FROM masked
), classed AS (
  SELECT *, CAST(len(fields) AS INTEGER) AS field_count,
         CASE WHEN line_no = 1 THEN 'header' WHEN text = '' THEN 'empty'
              WHEN len(fields) = 7 THEN 'record' ELSE 'reject' END AS kind
  FROM split
)
"""

_FIELD = """(CASE WHEN (CASE WHEN length(fields[{i}]) >= 2 AND prefix(fields[{i}], '"') AND suffix(fields[{i}], '"')
      THEN replace(substr(fields[{i}], 2, length(fields[{i}]) - 2), '""', '"') ELSE fields[{i}] END) <> ''
 THEN (CASE WHEN length(fields[{i}]) >= 2 AND prefix(fields[{i}], '"') AND suffix(fields[{i}], '"')
      THEN replace(substr(fields[{i}], 2, length(fields[{i}]) - 2), '""', '"') ELSE fields[{i}] END) END)"""

_NAMES = ("User_id", "Merchant_id", "Action", "Coupon_id", "Discount_rate", "Date_received", "Date")

ONLINE_FEED_INGEST_SQL = (
    _LINES
    + "SELECT file_name, line_no, ingested_at, "
    + ", ".join(f"{_FIELD.format(i=i + 1)} AS {n}" for i, n in enumerate(_NAMES))
    + "\nFROM classed WHERE kind = 'record'"
)

ONLINE_FEED_REJECTS_SQL = (
    _LINES
    + """SELECT file_name, line_no, text AS line, field_count,
       CASE WHEN field_count < 7 THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason
FROM classed WHERE kind = 'reject'"""
)

ONLINE_FEED_FILE_AUDIT_SQL = (
    _LINES
    + """, per_line AS (
  SELECT file_name, min(ingested_at) AS first_ingested_at, COUNT(*) AS lines,
         COUNT_IF(kind = 'record') AS records, COUNT_IF(kind = 'reject') AS rejects,
         COUNT_IF(kind = 'empty') AS empty_lines,
         coalesce(bool_or(kind = 'header' AND prefix(text, chr(65279))), FALSE) AS has_bom
  FROM classed GROUP BY file_name
), deliveries AS (
  SELECT file_name, CAST(COUNT(DISTINCT ingested_at) AS INTEGER) AS deliveries FROM online_feed GROUP BY file_name
)
SELECT p.file_name, d.deliveries, p.first_ingested_at, p.lines, p.records, p.rejects, p.empty_lines, p.has_bom
FROM per_line p JOIN deliveries d USING (file_name)"""
)
