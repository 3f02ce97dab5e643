"""Ingest of the raw daily online CSV files into online log records.

A file may be delivered more than once, line for line the same, with a later
``ingested_at``.  Each (file_name, line_no) is taken once, from its earliest
delivery, with one aggregation keyed by the pair; the keys are near-unique, so
no group is hot, and copies that sit in the same task collapse on the map side
before the shuffle.  Lines are then classed and split on the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemkit.schemas import ONLINE_COLUMNS
from redeemkit.sources.feed import BOM, clean_fields, raw_fields, strip_cr

#: Fields of a well-formed data line.
RECORD_FIELDS = len(ONLINE_COLUMNS)

RECORD_COLUMNS = ("file_name", "line_no", "ingested_at", *ONLINE_COLUMNS)
REJECT_COLUMNS = ("file_name", "line_no", "line", "field_count", "reason")


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Each (file_name, line_no) once, with the line and time of its earliest delivery."""
    return feed.groupBy("file_name", "line_no").agg(
        F.min("ingested_at").alias("ingested_at"), F.min_by("line", "ingested_at").alias("line")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``text`` (one trailing CR removed), ``fields`` and ``kind``.

    ``kind`` is 'header' for line 1, 'empty', 'record' for exactly seven
    fields, or 'reject'.
    """
    text = strip_cr(F.col("line"))
    staged = lines.withColumn("text", text).withColumn("fields", raw_fields(F.col("text")))
    kind = (
        F.when(F.col("line_no") == 1, "header")
        .when(F.col("text") == "", "empty")
        .when(F.size("fields") == RECORD_FIELDS, "record")
        .otherwise("reject")
    )
    return staged.withColumn("field_count", F.size("fields").cast("int")).withColumn("kind", kind)


def records(classified: DataFrame) -> DataFrame:
    """Record lines as online log rows; empty fields, quoted or not, are NULL."""
    fields = clean_fields(F.col("fields"))
    return classified.where(F.col("kind") == "record").select(
        "file_name",
        "line_no",
        "ingested_at",
        *[F.get(fields, i).alias(name) for i, name in enumerate(ONLINE_COLUMNS)],
    )


def rejects(classified: DataFrame) -> DataFrame:
    """Data lines without exactly seven fields, with their field count and the reason."""
    reason = F.when(F.col("field_count") < RECORD_FIELDS, "too_few_fields").otherwise("too_many_fields")
    return classified.where(F.col("kind") == "reject").select(
        "file_name", "line_no", F.col("text").alias("line"), "field_count", reason.alias("reason")
    )


def ingest(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records and the quarantined rejects of a feed."""
    classified = classify_lines(first_deliveries(feed))
    return records(classified), rejects(classified)


def file_audit(feed: DataFrame) -> DataFrame:
    """Per file: deliveries, first delivery, lines and their split into records, rejects and empty lines."""
    kind = F.col("kind")
    per_line = classify_lines(first_deliveries(feed)).groupBy("file_name").agg(
        F.min("ingested_at").alias("first_ingested_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == "record").alias("records"),
        F.count_if(kind == "reject").alias("rejects"),
        F.count_if(kind == "empty").alias("empty_lines"),
        F.coalesce(F.bool_or((kind == "header") & F.col("text").startswith(BOM)), F.lit(False)).alias("has_bom"),
    )
    deliveries = (
        feed.select("file_name", "ingested_at")
        .distinct()
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).cast("int").alias("deliveries"))
    )
    return per_line.join(deliveries, "file_name").select(
        "file_name", "deliveries", "first_ingested_at", "lines", "records", "rejects", "empty_lines", "has_bom"
    )
