"""Loading the stored coupon tables.

Tables are Parquet files named ``<table>.parquet`` inside one folder; logs may be CSV.  Logs are
bound to their fixed text schema by position, as a headed CSV with a schema is,
so a renamed or retyped column in an export cannot shift the analyses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit import schemas
from redeemkit.session import path_exists
from redeemkit.sources.csv_io import read_typed_csv


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table ``name``.

    A coupon log may also be a headed CSV file or folder ``<name>.csv``; it is read
    where there is no Parquet table, its text columns bound by position.  Many tasks share a
    large file unless its values hold line breaks.
    """
    path = table_path(tables_dir, name)
    csv = path.removesuffix(".parquet") + ".csv"
    if name in _LOG_COLUMNS and not path_exists(spark, path) and path_exists(spark, csv):
        return read_typed_csv(spark, csv, schemas.text_schema(_LOG_COLUMNS[name]))
    return spark.read.parquet(path)


def bind_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The first ``len(columns)`` columns renamed by position and read as text."""
    if len(df.columns) < len(columns):
        raise ValueError(f"expected {len(columns)} columns, found {df.columns}")
    return df.select(*[F.col(f"`{src}`").cast("string").alias(dst) for src, dst in zip(df.columns, columns)])


_LOG_COLUMNS = {
    "online_records": schemas.ONLINE_COLUMNS,
    "offline_records": schemas.OFFLINE_COLUMNS,
    "offline_test": schemas.SCORING_COLUMNS,
    "consumption_summary": schemas.SUMMARY_COLUMNS,
}


def load_log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A coupon log with its fixed text columns bound by position."""
    return bind_text_columns(load_table(spark, tables_dir, name), _LOG_COLUMNS[name])
