"""The corpus operators applied to the stored tables, one function of (session, folder) per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.llm import bpe_stream, inner_product, lexical_search, line_crf, packing, piece_merges, secret_scan, simhash, url_filter, warc
from redeemkit.llm import quality_rules as rules
from redeemkit.session import materialize, output_dir
from redeemkit.sources.tables import load_table

#: Sections of the crawled sites that are taken or left.
SITE_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its statistics, the rule that rejects it (0: none) and whether it is kept."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    learned = rules.learn_rules(docs, load_table(spark, tables_dir, "labels"))
    return rules.judge(docs, learned).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its 64-bit fingerprint in hexadecimal and the smallest document id of its group."""
    groups = simhash.near_duplicates(load_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def best_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document, its place in a training sequence of at most 4096 tokens."""
    return packing.pack_documents(load_table(spark, tables_dir, "documents"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, digests of its token ids and of the text decoded from them."""
    return bpe_stream.round_trip_digests(load_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, whether the site rules allow its URL, and by which rule."""
    return url_filter.judge_urls(load_table(spark, tables_dir, "pages"), SITE_RULES)


def warc_revisits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the pages as web archives that store each payload once; returns what the archives hold."""
    path = output_dir(spark, "archives")
    warc.write_archives(warc.resolve_revisits(load_table(spark, tables_dir, "pages")), path)
    return warc.follow_revisits(materialize(warc.read_archives(spark, path, payloads=False), "archive-records"))


def top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    return inner_product.top_products(load_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, a quality score learned from two thirds of the labels; the rest are held out."""
    docs, labels = (load_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    field = line_crf.learn_field(docs, labels.where(~held_out))
    scores = line_crf.score_documents(docs, field)
    held_out = F.coalesce(held_out, F.lit(False))
    score = F.col("quality_score")
    return scores.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per secret found in a document, where it stands and how sure the forest is."""
    return secret_scan.find_secrets(load_table(spark, tables_dir, "documents"), secret_scan.train())


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, digests of its SentencePiece ids and of the text decoded from them."""
    return piece_merges.round_trip_digests(load_table(spark, tables_dir, "documents"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that suit each benchmark item best by the terms they share."""
    return lexical_search.rank_documents(*(load_table(spark, tables_dir, t) for t in ("documents", "benchmark")))
