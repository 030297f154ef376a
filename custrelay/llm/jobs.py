"""Corpus jobs over a folder of tables; each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custrelay.llm import (divergence, importance, jaccard, language, mixing, neighbours, packing, quality_rules, spelling,
                           tokens, url_rules, vector_search, warc)
from custrelay.llm.tables import written
from custrelay.session import read_table, scratch_path


def outlier_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    return quality_rules.judge_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *quality_rules.STATISTICS, "base_failed", "kept", "distance")


def importance_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's importance weight and whether it is drawn as training text."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return importance.resample_documents(docs, labels).select("doc_id", "log_weight", "sample_key", "kept")


def language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.fit_languages(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).select("doc_id", "held_out", "lang_pred", "score", "mixture")


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document; ``tokenizer_dir`` defaults to the variable ``TOKENIZER_DIR``."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokens.count_tokens(read_table(spark, tables_dir, "documents"), model).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit")


def sequence_packing(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences; a checksum stands for each piece's ids."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), vocabulary).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mixing.with_copies(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest inner products with all other vectors, for every twentieth vector."""
    vectors = vector_search.rounded_vectors(read_table(spark, tables_dir, "embeddings"))
    return vector_search.search_largest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


# Host, beginning of the path, verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which rule decides on every page's url, and what it says."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def revisit_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record in web archives that store each payload once."""
    folder = scratch_path(spark, "archives")
    captured, deduplicated = f"{folder}/captured", f"{folder}/deduplicated"
    warc.write_captures(read_table(spark, tables_dir, "pages"), captured)
    warc.deduplicate(spark, captured, deduplicated)
    heads = written(warc.read_archives(spark, deduplicated, payloads=False).drop("payload"), "record-headers")
    return warc.resolve(heads).select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                      "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their four-word shingles."""
    return jaccard.similar_groups(read_table(spark, tables_dir, "documents"), words=4, percent=85)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest inner products found by hashing, for every twentieth vector."""
    vectors = neighbours.usable_vectors(read_table(spark, tables_dir, "embeddings"))
    return neighbours.search_nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frequent word of the documents with the common form that it is a variant of."""
    return spelling.group_spellings(read_table(spark, tables_dir, "documents"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and in which."""
    return divergence.audit_sources(read_table(spark, tables_dir, "documents"))
