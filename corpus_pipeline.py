"""From raw documents to packed training sequences.

Each stage works on all that its predecessor kept. Results are written as
Parquet to the cluster's shared folder and read again by the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custrelay.llm import importance, jaccard, language, mixing, packing
from custrelay.llm.tables import bound_batches, written
from custrelay.session import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn by their resemblance to text labelled good."""
    bound_batches(spark)
    return importance.drawn_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text in any language, and which it is; those without letters go."""
    bound_batches(spark)
    return language.documents_in_a_language(docs, language.fit_languages(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    bound_batches(spark)
    return jaccard.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned out to the target weights of their sources.

    What a source has in each language counts as a source of its own, so that
    no language of a source is crowded out by another.
    """
    parts = docs.withColumn("_source", F.col("source")).withColumn("source", F.concat_ws("/", "language", "source"))
    return mixing.mix_documents(parts).withColumn("source", F.col("_source")).drop("_source")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in training sequences."""
    bound_batches(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
