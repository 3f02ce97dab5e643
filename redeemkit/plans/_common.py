"""Helpers shared by the jobs: loading logs and logging small reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit import schemas
from redeemkit.sources.tables import load_log, load_table

log = logging.getLogger("redeemkit")


def online_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The online log, seven text columns bound by position."""
    return load_log(spark, tables_dir, "online_records")


def offline_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offline log, its seven columns taken by name as text."""
    df = load_table(spark, tables_dir, "offline_records")
    return df.select(*[F.col(c).cast("string").alias(c) for c in schemas.OFFLINE_COLUMNS])


def scoring_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The test receipts, their six columns taken by name as text."""
    df = load_table(spark, tables_dir, "offline_test")
    return df.select(*[F.col(c).cast("string").alias(c) for c in schemas.SCORING_COLUMNS])


def summary_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The re-imported merchant summary, four text columns bound by position."""
    return load_log(spark, tables_dir, "consumption_summary")


def report(title: str, df: DataFrame, limit: int = 10) -> None:
    """Logs at most ``limit`` rows of an already small result."""
    rows = df.limit(limit).collect()
    log.info("%s (%d rows shown)", title, len(rows))
    for r in rows:
        log.info("  %s", ", ".join("" if v is None else str(v) for v in r))
