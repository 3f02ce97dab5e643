"""Streaming ingest of the raw online feed, and running aggregates over it.

Ingest: each micro-batch takes a delivery's lines, keeps each (file_name,
line_no) once with its earliest delivery, drops the pairs already in the
records or quarantine table, and appends the rest.  The tables are partitioned
by the file's day, so the check against earlier batches reads only the days the
batch touches.  Replaying a batch after a failure finds its rows already
written and appends nothing, so the sink is exactly-once.

Running aggregates (``*_from_records``) read the records table as a stream.  Every line
is there once, however late it or a redelivery came, so they need only a stateful
aggregation with map-side partial counts, which no hot key or group of copies can
overload.  The changed rows of each batch go into a keyed table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from redeemkit.operators import feed as feed_ops
from redeemkit.operators import usage
from pyspark.sql.types import StringType, StructField, StructType

from redeemkit.schemas import FEED_SCHEMA, ONLINE_COLUMNS
from redeemkit.session import drop_written, materialize, path_exists
from redeemkit.streaming.upsert import read_upserted, upsert

#: Partition column of the ingested tables: the day in the file name.
FEED_DAY = "feed_day"

_KEY_SCHEMA = StructType([FEED_SCHEMA["file_name"], FEED_SCHEMA["line_no"]])

def feed_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """The feed files landing in ``source_dir`` as a stream, oldest file first.

    ``files_per_batch`` bounds a micro-batch (one delivery at a time by
    default); ``None`` takes every file that has landed.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def feed_day(file_name: Column) -> Column:
    """The yyyyMMdd day in a feed file name, or 'unknown' for a name without one."""
    day = F.regexp_extract(file_name, r"_([0-9]{8})_", 1)
    return F.when(day != "", day).otherwise(F.lit("unknown"))


def _existing_keys(spark: SparkSession, path: str, days: list[str]) -> DataFrame | None:
    """Keys already in the table, reading only the partitions of ``days`` (no full listing)."""
    present = [p for d in days if path_exists(spark, p := f"{path}/{FEED_DAY}={d}")]
    if not present:
        return None
    return spark.read.schema(_KEY_SCHEMA).option("basePath", path).parquet(*present).select("file_name", "line_no")


def ingest_batch(batch: DataFrame, records_path: str, quarantine_path: str) -> None:
    """Appends a batch's new records and rejects, skipping lines already ingested.

    The batch is de-duplicated once, into a table that both appends read.
    """
    spark = batch.sparkSession
    days = [r[FEED_DAY] for r in batch.select(feed_day(F.col("file_name")).alias(FEED_DAY)).distinct().collect()]
    if not days:
        return
    lines = feed_ops.first_deliveries(batch)
    for path in (records_path, quarantine_path):
        seen = _existing_keys(spark, path, days)
        if seen is not None:
            lines = lines.join(seen, ["file_name", "line_no"], "left_anti")
    written = materialize(lines, "feed_batch_lines")
    classified = feed_ops.classify_lines(written)
    records = feed_ops.records(classified).withColumn(FEED_DAY, feed_day(F.col("file_name")))
    rejects = feed_ops.rejects(classified).withColumn(FEED_DAY, feed_day(F.col("file_name")))
    records.write.mode("append").partitionBy(FEED_DAY).parquet(records_path)
    rejects.write.mode("append").partitionBy(FEED_DAY).parquet(quarantine_path)
    drop_written(written)


def start_feed_ingest(
    spark: SparkSession,
    source_dir: str,
    records_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Starts the ingest of ``source_dir`` into the records and quarantine tables.

    Files are taken oldest first; a micro-batch holds at most
    ``files_per_batch`` of them, or all that have landed when ``None``.
    """
    writer = (
        feed_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(lambda df, _: ingest_batch(df, records_path, quarantine_path))
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """An ingested records or quarantine table without its partition column."""
    return spark.read.parquet(path).drop(FEED_DAY)


def _start_upsert(
    aggregated: DataFrame, table_path: str, keys: list[str], checkpoint_path: str, available_now: bool
) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch: upsert(df, table_path, keys, batch))
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


#: Columns of the ingested records table as written by ``start_feed_ingest``.
RECORDS_TABLE_SCHEMA = StructType(
    [FEED_SCHEMA["file_name"], FEED_SCHEMA["line_no"], FEED_SCHEMA["ingested_at"]]
    + [StructField(c, StringType(), True) for c in ONLINE_COLUMNS]
    + [StructField(FEED_DAY, StringType(), True)]
)


def records_stream(spark: SparkSession, records_path: str, files_per_batch: int | None = None) -> DataFrame:
    """New rows of the ingested records table as a stream; each line is there once already."""
    reader = spark.readStream.schema(RECORDS_TABLE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(records_path).drop(FEED_DAY)


def start_coupon_usage_counts_from_records(
    spark: SparkSession,
    records_path: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Per-coupon redemption counts kept from the records the ingest stream appends.

    The ingest already took each line once, so this needs no de-duplication
    state, and its aggregation combines counts map-side: no key, however hot,
    meets in one task.
    """
    counts = usage.coupon_redemption_counts(records_stream(spark, records_path, files_per_batch))
    return _start_upsert(counts, table_path, ["Coupon_id"], checkpoint_path, available_now)


def start_merchant_summary_from_records(
    spark: SparkSession,
    records_path: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """The merchant consumption summary kept from the records the ingest stream appends."""
    summary = usage.merchant_summary(records_stream(spark, records_path, files_per_batch))
    return _start_upsert(summary, table_path, ["Merchant_id"], checkpoint_path, available_now)


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current rows of a table kept by one of the running aggregates."""
    return read_upserted(spark, table_path)
