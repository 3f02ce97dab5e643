"""Streams over the offline logs: month-phase counts and scoring of test receipts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from redeemkit import schemas
from redeemkit.operators import features, model, usage
from redeemkit.streaming.upsert import read_upserted, upsert


def log_stream(spark: SparkSession, source_dir: str, columns, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of a text log landing in ``source_dir`` as a stream."""
    reader = spark.readStream.schema(schemas.text_schema(columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_month_phase_counts(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keeps exact per-coupon phase counts of the streaming offline log in a keyed table.

    State holds counts, not shares, so shares stay exact however the rows are
    batched; nothing is dropped as late.
    """
    stream = log_stream(spark, source_dir, schemas.OFFLINE_COLUMNS, files_per_batch)
    counts = usage.phase_counts(usage.dated_redemptions(stream))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch: upsert(df, table_path, ["Coupon_id"], batch))
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def month_phase_shares(spark: SparkSession, table_path: str) -> DataFrame:
    """Current per-coupon early, mid and late shares from the kept counts."""
    return usage.phase_shares(read_upserted(spark, table_path))


def start_scoring(
    spark: SparkSession,
    source_dir: str,
    output_path: str,
    checkpoint_path: str,
    intercept: float,
    weights: Mapping[str, float],
    available_now: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Scores test receipts as they land with a linear model given as coefficients.

    Appends one prediction row per receipt to a Parquet table through the file
    sink, whose commit log makes every batch land exactly once.
    """
    stream = log_stream(spark, source_dir, schemas.SCORING_COLUMNS, files_per_batch)
    rows = features.fill_features(features.build_features(stream, False, "reference"))
    scored = model.score_with_coefficients(rows, intercept, weights)
    predictions = model.prediction_table(scored)
    writer = predictions.writeStream.format("parquet").option("path", output_path).option(
        "checkpointLocation", checkpoint_path
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.outputMode("append").start()


def read_predictions(spark: SparkSession, output_path: str) -> DataFrame:
    """The predictions appended so far."""
    return spark.read.parquet(output_path).select(
        "User_id", "Merchant_id", "Coupon_id", "Date_received", F.col("prob"), F.col("prediction")
    )
