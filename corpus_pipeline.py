"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, tables_dir) and gets what the one before kept.
All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.llm import line_crf, packing, quality_rules, secret_scan, simhash
from redeemkit.session import drop_written, materialize
from redeemkit.sources.tables import load_table


def pass_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the base checks or the learned rules reject."""
    return quality_rules.keep_good(docs, quality_rules.learn_rules(docs, load_table(spark, tables_dir, "labels")))


def pass_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents of low quality, by a classifier trained on the labelled part of the raw documents."""
    raw, labels = (load_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return line_crf.keep_good(docs, line_crf.learn_field(raw, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets by a mark, and brings the stored text length up to date."""
    clean = secret_scan.redact(docs, secret_scan.train())
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of each piece of a document in training sequences of 4096 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", pass_rules),
    ("quality classifier", pass_classifier),
    ("SimHash near-duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; the result of each is written before the next one reads it.

    Only the last result stays; those before are deleted once the next one is written.
    """
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        kept = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
        drop_written(docs)
        docs = kept
    return docs
